"""Command-line interface: `python -m tallyhouse JOB SOURCE [OUTPUT] [options]`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import Job, all_jobs, summary
from tallyhouse.session import build_session
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.shop import open_shop, register_views

SOURCE_HELP = "folder of landed tables, or output folder that holds a database"

# Parsers for the job parameter types that can be set from the command line.
OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job on the tables of a multi-store shop."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="result rows to print (default: 50)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    sql_parser = subparsers.add_parser(
        "sql", help="Answer a Spark SQL query over the shop's tables."
    )
    sql_parser.add_argument("source", help=SOURCE_HELP)
    sql_parser.add_argument("query")

    for name, job in all_jobs().items():
        job_parser = subparsers.add_parser(
            name,
            help=summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument("source", help=SOURCE_HELP)
        job_parser.add_argument(
            "output", nargs="?", help="folder to publish the result in"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and param.annotation in OPTION_PARSERS:
                flag = f"--{param.name.replace('_', '-')}"
                converter = OPTION_PARSERS[param.annotation]
                job_parser.add_argument(
                    flag,
                    type=converter,
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def run_job(
    spark: SparkSession, job: Job, source: str, output: str | None, **options: Any
) -> DataFrame:
    """Run a job. Unless it writes its own output, publish the result under its name when `output` is set."""
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, output, **options)
    result = job(spark, source, **options)
    if output is None:
        return result
    with OutputFolder(spark, output).publish(job.__name__) as version:
        return version.write(job.__name__, result)


def run_command(spark: SparkSession, command: str, **options: Any) -> DataFrame:
    """Run a subcommand with its parsed options and return the result."""
    if command == "sql":
        register_views(open_shop(spark, options["source"]))
        return spark.sql(options["query"])
    return run_job(spark, all_jobs()[command], **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    row_limit = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        run_command(spark, **options).show(row_limit, truncate=60)
    except FileNotFoundError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
