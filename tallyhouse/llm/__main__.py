"""Command-line interface for the corpus operators: `python -m tallyhouse.llm QUERY FOLDER OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Run an operator on the tables of a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "folder" in inspect.signature(query).parameters
        ):
            query_parser = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            query_parser.add_argument("folder", help="folder that holds the tables")
            query_parser.add_argument("output", help="new folder for the result")
            query_parser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        SparkSession.getActiveSession() or build_session(), options.folder
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
