"""Settle returns that still have items without a refund amount."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import first_label, named_columns
from tallyhouse.functions.money import amount
from tallyhouse.functions.rules import capped_refund
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.rows import cast_to_schema, prefilter_by_bitmap, update_by_key
from tallyhouse.orders.refunds import (
    distinct_return_items,
    returnable_orders,
    with_refund_due,
)
from tallyhouse.schema import ORDER_RETURNS, RETURN_ITEMS
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop, Source, open_shop

SETTLEMENT_REPORT = "settlement_report"


def refund_settlement(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Compute refunds for open return items and update each affected return's total, capped at the amount paid.

    A return is 'settled' if its order was delivered and paid and all its open items belong to that order.
    Otherwise it is 'held' unchanged for manual review, or 'untouched' if it has no open items.

    The updated `order_returns` and `return_items` are published atomically, so readers never see a total
    without its items, and settlement is idempotent. Their amount columns are widened to fit any
    refund. Returns the outcome of each return.
    """
    shop = open_shop(spark, source)
    open_items = distinct_return_items(shop).filter("refund_amount IS NULL")
    refunds_due = materialize(
        with_refund_due(
            open_items,
            prefilter_by_bitmap(shop["order_items"], open_items, "order_item_id"),
        )
    )

    with OutputFolder.at(spark, output, "refunds").publish("settlement") as version:
        outcomes = version.write(
            SETTLEMENT_REPORT, _compute_return_outcomes(spark, shop, refunds_due)
        )
        settled_returns = outcomes.filter("outcome = 'settled'").select(
            "return_id", "refund_total"
        )
        settled_items = refunds_due.join(settled_returns, "return_id").selectExpr(
            "return_item_id", "refund_due AS refund_amount"
        )
        returns = cast_to_schema(shop["order_returns"], ORDER_RETURNS.booked_schema)
        items = cast_to_schema(
            shop["return_items"].distinct(), RETURN_ITEMS.booked_schema
        )
        version.write_all(
            {
                "order_returns": update_by_key(returns, settled_returns, "return_id"),
                "return_items": update_by_key(items, settled_items, "return_item_id"),
            }
        )
    return outcomes


def _compute_return_outcomes(
    spark: SparkSession, shop: Shop, refunds_due: DataFrame
) -> DataFrame:
    """Compute each return's settlement outcome from the `refunds_due` for all open items."""
    priced_totals = (
        distinct_return_items(shop)
        .groupBy("return_id")
        .agg(*named_columns(priced="sum(refund_amount)"))
    )
    is_single_order = (
        "count(line_order) = count(*) AND min(line_order) = max(line_order)"
    )
    open_totals = refunds_due.groupBy("return_id").agg(
        *named_columns(open_items="count(*)", due="sum(refund_due)"),
        *named_columns(items_order=f"if({is_single_order}, min(line_order), NULL)"),
    )
    eligible_orders = returnable_orders(spark, shop).select(
        "order_id", "payment_id", "amount_paid"
    )
    can_settle = "items_order = order_id AND payment_id IS NOT NULL"
    outcome_conditions = {"untouched": "open_items IS NULL", "settled": can_settle}
    items_total_expr = "coalesce(priced, 0) + if(outcome = 'settled', due, 0)"
    capped_total_expr = capped_refund(items_total_expr, "amount_paid")
    return (
        Groups.of(shop["order_returns"], "order_id")
        .lookup(shop["order_returns"], eligible_orders, "return_id", "left")
        .join(priced_totals, "return_id", "left")
        .join(open_totals, "return_id", "left")
        .select("*", *named_columns(outcome=first_label(outcome_conditions, "held")))
        .select(
            "return_id",
            "outcome",
            *named_columns(
                items_priced="if(outcome = 'settled', open_items, 0)",
                item_refund_total=amount(items_total_expr),
                refund_total=amount(
                    f"if(outcome = 'settled', {capped_total_expr}, refund_total)"
                ),
            ),
        )
    )
