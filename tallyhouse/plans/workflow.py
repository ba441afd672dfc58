"""End-to-end pipelines that publish reports from landed files, or from new checkouts and open returns.

Each stage publishes to its own subfolder of `output`. A rerun skips the stages that have already
published and resumes from there, so new data requires a new output folder.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.money import amount
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.booking import OrderBook, checkout_booking
from tallyhouse.plans.load import LOAD_REPORT, database_load
from tallyhouse.plans.reports import HEADLINES, analysis_report_pack
from tallyhouse.plans.settlement import SETTLEMENT_REPORT, refund_settlement
from tallyhouse.quality.validation import validation_report
from tallyhouse.schema import DATABASE
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.shop import TABLES_LABEL, Source, open_shop

VALIDATION_REPORT = "validation_report"


def load_validate_analyse(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Load the landed tables, validate the loaded data and publish the reports.

    The stages publish to `database`, `validation` and `reports` under `output`. An interrupted run
    resumes after the last published stage. Validation failures do not block the reports.

    Returns the loaded row counts, check results and report headlines in one DataFrame.
    """
    run_folder = OutputFolder.at(spark, output, "workflow")
    [database] = _stage_folders(run_folder, "database")
    if not database.versions():
        database_load(spark, source, database.path)
    row_counts = _format_stage_results(
        "load", database.read(LOAD_REPORT), "table_name", "loaded_rows"
    )
    return union_by_name([row_counts, *_validate_and_analyse(run_folder)])


def book_settle_analyse(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Book the new checkouts and settle the open returns, then validate and report on the combined tables.

    The stages publish to `bookings`, `refunds`, `database`, `validation` and `reports` under `output`.
    An interrupted run resumes after the last published stage. `database` holds the existing rows, including
    invalid ones, plus the booked and settled rows, and can be used as the source of any other job.

    Returns the checkout and return counts by outcome, the check results and the report headlines.
    """
    shop = open_shop(spark, source)
    run_folder = OutputFolder.at(spark, output, "trading-run")
    bookings, refunds, database = _stage_folders(
        run_folder, "bookings", "refunds", "database"
    )
    order_book = OrderBook(bookings)
    if not bookings.versions():
        checkout_booking(spark, shop, bookings.path)
    if not refunds.versions():
        refund_settlement(spark, order_book.added_to(shop), refunds.path)
    if not database.versions():
        combined_tables = {
            **order_book.added_to(shop),
            **{name: refunds.read(name) for name in ("order_returns", "return_items")},
        }
        with database.publish(TABLES_LABEL) as version:
            version.write_all(
                {table.name: combined_tables[table.name] for table in DATABASE}
            )

    booking_counts = _count_outcomes(
        "book", order_book.journal(), ("booked", "rejected")
    )
    settlement_counts = _count_outcomes(
        "settle", refunds.read(SETTLEMENT_REPORT), ("settled", "held", "untouched")
    )
    return union_by_name(
        [booking_counts, settlement_counts, *_validate_and_analyse(run_folder)]
    )


def _stage_folders(run_folder: OutputFolder, *names: str) -> list[OutputFolder]:
    return [
        OutputFolder(run_folder.spark, f"{run_folder.path}/{name}") for name in names
    ]


def _validate_and_analyse(run_folder: OutputFolder) -> Iterable[DataFrame]:
    database, validation, reports = _stage_folders(
        run_folder, "database", "validation", "reports"
    )
    if not validation.versions():
        with validation.publish("validation") as version:
            version.write(
                VALIDATION_REPORT, validation_report(run_folder.spark, database.path)
            )
    if not reports.versions():
        analysis_report_pack(run_folder.spark, database.path, reports.path)
    return (
        _format_stage_results(
            "validate", validation.read(VALIDATION_REPORT), "check_name", "result"
        ),
        _format_stage_results(
            "analyse",
            reports.read(HEADLINES),
            "report",
            "headline",
            "position",
            "subject",
        ),
    )


def _count_outcomes(stage: str, rows: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    counts = rows.agg(
        *named_columns(
            **{
                outcome: f"count_if(outcome = {literal(outcome)})"
                for outcome in outcomes
            }
        )
    )
    return _format_stage_results(
        stage, counts.unpivot([], list(outcomes), "outcome", "rows"), "outcome", "rows"
    )


def _format_stage_results(
    stage: str,
    rows: DataFrame,
    name: str,
    result: str,
    position: str = "1",
    subject: str = "CAST(NULL AS STRING)",
) -> DataFrame:
    return rows.select(
        *named_columns(
            stage=literal(stage),
            name=name,
            position=position,
            subject=subject,
            result=amount(result),
        )
    )
