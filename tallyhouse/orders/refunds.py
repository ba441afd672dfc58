"""Return eligibility and refund calculation."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.money import amount
from tallyhouse.functions.rules import COLLECTED_PAYMENT, DELIVERED_ORDER, ITEM_REFUND
from tallyhouse.sources.shop import Shop, Source, open_shop


def distinct_return_items(shop: Shop) -> DataFrame:
    """Drop the free-text column from the return items and deduplicate them."""
    return shop["return_items"].drop("item_reason_detail").distinct()


def collected_payments(shop: Shop) -> DataFrame:
    """Return the `payment_id` and `amount_paid` of each order's first collected payment."""
    first_payment_aggs = named_columns(
        payment_id="min(payment_id)",
        amount_paid=amount("min_by(amount_paid, payment_id)"),
    )
    return (
        shop["payments"]
        .filter(COLLECTED_PAYMENT)
        .groupBy("order_id")
        .agg(*first_payment_aggs)
    )


def returnable_orders(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders eligible for return (delivered and paid), with the amount paid."""
    shop = open_shop(spark, source)
    delivered_df = (
        shop["store_orders"]
        .filter(DELIVERED_ORDER)
        .select("order_id", "customer_id", "order_datetime")
    )
    return delivered_df.join(collected_payments(shop), "order_id")


def with_refund_due(return_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Join return items to their order lines, adding the order id (`line_order`), purchase price and `refund_due`.

    All three are null if there is no matching order line.
    """
    lines = order_items.select(
        "order_item_id",
        *named_columns(
            line_order="order_id",
            unit_price_at_purchase=amount("unit_price_at_purchase"),
        )
    )
    return return_items.join(lines, "order_item_id", "left").select(
        "*", *named_columns(refund_due=ITEM_REFUND)
    )


def item_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate refunds for return items with no `refund_amount`, at purchase price, excluding discounts and tax."""
    shop = open_shop(spark, source)
    refunds = with_refund_due(
        distinct_return_items(shop).filter("refund_amount IS NULL"), shop["order_items"]
    )
    return refunds.select(
        "return_item_id",
        "return_id",
        "order_item_id",
        "return_quantity",
        "unit_price_at_purchase",
        "refund_due",
    )
