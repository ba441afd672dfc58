"""Streaming jobs that process checkouts."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.times import hour_of
from tallyhouse.plans.booking import OrderBook
from tallyhouse.schema import CHECKOUTS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.outputs import Location, OutputFolder, Version
from tallyhouse.sources.shop import open_shop
from tallyhouse.streaming.runner import (
    await_all,
    read_stream,
    start,
    without_redeliveries,
)

HOURLY_CHECKOUTS = KeyedTable(
    "hourly_checkouts",
    ("store_id", "hour_start"),
    "store_id bigint, hour_start timestamp_ntz, checkout_count bigint, cancelled bigint, units bigint",
)


def stream_checkout_booking(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Book checkouts as they arrive, exactly once across redeliveries and restarts.

    Every micro-batch is booked like a batch run, using the prices and promotions at processing time, and is
    checked against the same journal. Returns the outcome of every checkout so far.
    """
    order_book = OrderBook(OutputFolder.at(spark, output, "booking-stream"))

    def book_batch(version: Version, batch_df: DataFrame) -> None:
        order_book.book(
            version, ChainMap({"checkouts": batch_df}, open_shop(spark, source))
        )

    await_all(
        start(
            read_stream(spark, source, CHECKOUTS), order_book.folder, book_batch, every
        )
    )
    return order_book.journal().select(
        "checkout_id",
        "outcome",
        "line_count",
        "order_subtotal",
        "discount_total",
        "order_total",
        "amount_paid",
    )


def stream_store_hourly_checkouts(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    max_delay_hours: int = 72,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of checkouts, cancellations and units ordered per store.

    A checkout received more than `max_delay_hours` after it was placed is excluded and appended to
    the output folder `<output>/too_late`. Lateness depends only on the row's own timestamps, so unlike
    with a watermark, the result is independent of micro-batch boundaries.
    """
    folder = OutputFolder.at(spark, output, "hourly-checkouts")
    checkouts = read_stream(spark, source, CHECKOUTS)
    is_late = f"received_at > timestampadd(HOUR, {max_delay_hours:d}, order_datetime)"

    units = "aggregate(basket.quantity, 0L, (units, quantity) -> units + greatest(quantity, 0))"
    hourly_counts = (
        checkouts.filter(f"NOT {is_late}")
        .select(
            "checkout_id",
            "store_id",
            *named_columns(
                hour_start=hour_of("order_datetime"),
                is_cancelled="order_status = 'cancelled'",
                units=units,
            ),
        )
        .transform(without_redeliveries, "checkout_id")
        .groupBy("store_id", "hour_start")
        .agg(
            *named_columns(
                checkout_count="count(*)",
                cancelled="count_if(is_cancelled)",
                units="coalesce(sum(if(is_cancelled, 0, units)), 0)",
            )
        )
    )

    def write_late_checkouts(version: Version, batch_df: DataFrame) -> None:
        version.write("checkouts", batch_df)

    late_checkouts = without_redeliveries(checkouts.filter(is_late), "checkout_id")
    await_all(
        start(hourly_counts, folder, HOURLY_CHECKOUTS.upsert, every),
        start(
            late_checkouts,
            OutputFolder(spark, f"{folder.path}/too_late"),
            write_late_checkouts,
            every,
        ),
    )
    return HOURLY_CHECKOUTS.read(folder)
