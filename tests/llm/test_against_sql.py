"""Test that queries with a SQL equivalent return the same results as DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.statements import load_statement
from tests.support import assert_same_rows, collect_rows

SQL_QUERY_NAMES = sorted(
    path.stem for path in Path(queries.__file__).parent.glob("sql/*.sql")
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, medium_shop, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_shop}/{table}.parquet'"
            )
        expected = connection.sql(load_statement(name))
        result = getattr(queries, name)(spark, str(medium_shop))
        assert result.columns == expected.columns
        assert_same_rows(collect_rows(result), expected.fetchall())
