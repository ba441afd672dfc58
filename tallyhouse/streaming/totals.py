"""Streaming jobs that maintain running totals per order, return or customer.

Each micro-batch accesses only its own keys, either in Spark's state store or in the matching id ranges of a table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sort_array
from pyspark.sql.internal import InternalFunction

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import named_columns, sum_columns
from tallyhouse.functions.rules import (
    OCCASIONAL_FROM,
    REPEAT_FROM,
    RISKY_DISCOUNT_SHARE,
    capped_refund,
    is_deep_discount,
    segment_of,
)
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.rows import build_id_range_predicate, union_by_name
from tallyhouse.orders.refunds import collected_payments, with_refund_due
from tallyhouse.schema import ORDER_PROMOTIONS, RETURN_ITEMS, STORE_ORDERS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.outputs import Location, OutputFolder, Version
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop, open_shop
from tallyhouse.streaming.runner import (
    await_all,
    read_stream,
    start,
    without_redeliveries,
)

STACKING_ALERTS = KeyedTable(
    "alerts",
    ("order_id",),
    "order_id bigint, store_id bigint, order_subtotal decimal(18, 2), promos_used bigint,"
    " total_discount decimal(18, 2), last_applied_at timestamp_ntz",
)
REFUND_TOTALS = KeyedTable(
    "refund_totals",
    ("return_id",),
    "return_id bigint, item_count bigint, item_refund_total decimal(18, 2), refund_due decimal(18, 2)",
)
CUSTOMER_SEGMENTS = KeyedTable(
    "customer_segments",
    ("customer_id",),
    "customer_id bigint, orders bigint, spend decimal(18, 2), customer_segment string,"
    " occasional_since timestamp_ntz, repeat_since timestamp_ntz",
)


def stream_stacking_alerts(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    share: float = RISKY_DISCOUNT_SHARE,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert as soon as a live order's stacked promotions exceed `share` of its subtotal.

    An alert is retracted if a later correction brings the order back under the threshold. Returns the
    active alerts.
    """
    folder = OutputFolder.at(spark, output, "stacking-alerts")
    promotions = read_stream(spark, source, ORDER_PROMOTIONS)
    promo_totals = facts.promotion_totals(
        promotions, last_applied_at="max(applied_datetime)"
    ).filter("promos_used > 1")

    def write_batch(version: Version, updates: DataFrame) -> None:
        updates = materialize(updates)
        orders = facts.live_orders(open_shop(spark, source)).filter(
            build_id_range_predicate(updates, "order_id")
        )
        STACKING_ALERTS.upsert(
            version,
            orders.join(updates, "order_id"),
            withdraw_if=f"NOT {is_deep_discount(share)}",
        )

    await_all(start(promo_totals, folder, write_batch, every))
    return STACKING_ALERTS.read(folder)


def stream_refund_totals(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update the refund due for each return as its items arrive, capped at the amount paid.

    An item with no refund amount falls back to the price paid for its order line, or 0 if that is unknown.
    Items are aggregated even if their return has not arrived yet; the return appears in the result once it has.
    """
    folder = OutputFolder.at(spark, output, "refund-totals")
    items = without_redeliveries(
        read_stream(spark, source, RETURN_ITEMS).drop("item_reason_detail"),
        "return_item_id",
    )
    item_measures = named_columns(
        item_count="1L", item_refund_total="coalesce(refund_amount, refund_due, 0)"
    )

    def write_batch(version: Version, batch: DataFrame) -> None:
        shop = open_shop(spark, source)
        new_items = materialize(batch)
        priced = with_refund_due(
            new_items,
            shop["order_items"].filter(
                build_id_range_predicate(new_items, "order_item_id")
            ),
        )
        partials = union_by_name(
            [
                priced.select("return_id", *item_measures),
                REFUND_TOTALS.read(folder, new_items),
            ]
        )
        item_totals = materialize(
            partials.groupBy("return_id").agg(
                *sum_columns("item_count", "item_refund_total")
            )
        )
        REFUND_TOTALS.upsert(version, _with_capped_refund(item_totals, shop))

    await_all(start(items, folder, write_batch, every))
    totals = REFUND_TOTALS.read(folder)
    pending = materialize(totals.filter("refund_due IS NULL").drop("refund_due"))
    return totals.unionByName(
        _with_capped_refund(pending, open_shop(spark, source))
    ).filter("refund_due IS NOT NULL")


def _with_capped_refund(item_totals: DataFrame, shop: Shop) -> DataFrame:
    """Add the capped `refund_due` to per-return item totals; it is null until the return has arrived."""
    headers = (
        shop["order_returns"]
        .filter(build_id_range_predicate(item_totals, "return_id"))
        .select("return_id", "order_id")
    )
    returns = materialize(item_totals.join(headers, "return_id", "left"))
    payments = collected_payments(shop).filter(
        build_id_range_predicate(returns, "order_id")
    )
    refund_due_expr = f"if(order_id IS NULL, NULL, {capped_refund('item_refund_total', 'coalesce(amount_paid, 0)')})"
    returns_with_payments = Groups.of(returns, "order_id").lookup(
        returns, payments, "return_id", "left"
    )
    return returns_with_payments.select(
        *item_totals.columns, *named_columns(refund_due=refund_due_expr)
    )


def stream_customer_segments(
    spark: SparkSession,
    source: Location,
    output: Location | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's order count, spend, segment and segment entry times.

    The entry times are those of the second and sixth orders by event time, not arrival time, so a
    late-arriving order can move them earlier. They only require a customer's six earliest order times in state.
    """
    folder = OutputFolder.at(spark, output, "segment-stream")
    segment_columns = named_columns(
        customer_segment=segment_of("orders"),
        occasional_since=f"try_element_at(first_times, {OCCASIONAL_FROM})",
        repeat_since=f"try_element_at(first_times, {REPEAT_FROM})",
    )
    earliest_order_times = _collect_smallest("order_datetime", REPEAT_FROM).alias(
        "first_times"
    )
    customers = (
        facts.customer_orders(
            {"store_orders": read_stream(spark, source, STORE_ORDERS)}
        )
        .groupBy("customer_id")
        .agg(
            *named_columns(orders="count(*)", spend="sum(order_total)"),
            earliest_order_times,
        )
        .select("*", *segment_columns)
    )
    await_all(start(customers, folder, CUSTOMER_SEGMENTS.upsert, every))
    return CUSTOMER_SEGMENTS.read(folder)


def _collect_smallest(column: str, count: int) -> Column:
    """Aggregate a column's `count` smallest values into a sorted array. Spark SQL does not expose this yet."""
    return sort_array(InternalFunction.collect_top_k(col(column), count, reverse=True))
