"""Reference SQL for each query, used by the tests to verify the Spark implementation.

The statements live in the `sql` folder of the query's package. They target DuckDB and favor
obvious correctness over speed. `${name}` in a statement expands to the contents of another SQL file.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL statement."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a query's SQL and expand its placeholders. The SQL expects views named after the shop's tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: load_statement(identifier)
            for identifier in template.get_identifiers()
        }
    )
