"""Incrementally update the customer segment table from batches of checkouts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.facts import customer_orders
from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.rules import LIVE_ORDER, segment_of
from tallyhouse.operators.rows import build_id_range_predicate
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.shop import Source, open_shop

SEGMENT_TABLE = KeyedTable(
    "customer_segments",
    ("customer_id",),
    "customer_id bigint, orders bigint, last_order_at timestamp_ntz, customer_segment string,"
    " previous_segment string, merge_action string",
)
MERGED_CHECKOUTS = "merged_checkouts"


def customer_segment_upsert(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Merge new checkouts into the segment table in `output` without reaggregating the order history.

    The table is backfilled from booked orders only if it does not exist yet. Each merge writes only the
    changed customers, along with the processed checkout IDs, so replaying all or part of a batch is
    idempotent.

    Returns the segment table. `previous_segment` is based on booked orders only, and is null if there are
    none. `merge_action` is 'inserted' for customers found only in checkouts, 'updated' for those found in
    both sources and 'unchanged' otherwise, regardless of how the checkouts were batched.
    """
    shop = open_shop(spark, source)
    folder = OutputFolder.at(spark, output, "segments")
    if not folder.versions():
        segment_columns = named_columns(
            customer_segment=segment_of("orders"),
            previous_segment=segment_of("orders"),
            merge_action="'unchanged'",
        )
        with folder.publish("history") as version:
            SEGMENT_TABLE.upsert(
                version,
                _aggregate_by_customer(customer_orders(shop)).select(
                    "*", *segment_columns
                ),
            )

    new_checkouts = shop["checkouts"].filter(
        f"{LIVE_ORDER} AND customer_id IS NOT NULL"
    )
    new_checkouts = new_checkouts.select(
        "checkout_id", "customer_id", "order_datetime"
    ).distinct()
    if previous_merges := [
        version for version in folder.versions() if version.label == "merge"
    ]:
        processed = folder.read_versions(
            MERGED_CHECKOUTS, previous_merges, new_checkouts.schema
        )
        new_checkouts = new_checkouts.join(
            processed.filter(
                build_id_range_predicate(shop["checkouts"], "checkout_id")
            ),
            "checkout_id",
            "left_anti",
        )
    with folder.publish("merge") as version:
        batch = version.write(MERGED_CHECKOUTS, new_checkouts)
        SEGMENT_TABLE.upsert(
            version,
            _merge_segments(
                _aggregate_by_customer(batch), SEGMENT_TABLE.read(folder, batch)
            ),
        )
    return SEGMENT_TABLE.read(folder)


def _aggregate_by_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        *named_columns(orders="count(*)", last_order_at="max(order_datetime)")
    )


def _merge_segments(batch: DataFrame, existing: DataFrame) -> DataFrame:
    order_count_expr = "orders + coalesce(stored.orders, 0)"
    return batch.join(
        existing.select("customer_id", *named_columns(stored="struct(*)")),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        *named_columns(
            orders=order_count_expr,
            last_order_at="greatest(last_order_at, stored.last_order_at)",
            customer_segment=segment_of(order_count_expr),
            previous_segment="stored.previous_segment",
            merge_action="if(stored.previous_segment IS NULL, 'inserted', 'updated')",
        ),
    )
