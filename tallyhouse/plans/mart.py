"""Sales star schema for ad hoc analysis not covered by the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import facts
from tallyhouse.analytics.allocation import with_line_discounts
from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.money import amount, amount_or_zero
from tallyhouse.functions.rules import ACCEPTED_RETURN
from tallyhouse.functions.times import day_of
from tallyhouse.operators.groups import Groups
from tallyhouse.orders.refunds import distinct_return_items
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.shop import Shop, Source, open_shop

SALES = "fact_sales"


def sales_mart(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish `fact_sales` and its dimensions `dim_store`, `dim_product` and `dim_customer`.

    The fact table has one row per line of a live order. Each row includes its allocated order discount,
    exact to the cent, and its accepted returns, so amounts can be summed without double counting.
    Foreign keys with no matching dimension row are set to null. Cost and net contribution are null when
    the cost is unknown. All four tables are replaced atomically. Returns the fact table.
    """
    shop = open_shop(spark, source)
    tables = {
        SALES: _build_sales_fact(shop),
        "dim_store": shop["stores"],
        "dim_product": shop["products"].join(shop["categories"], "category_id", "left"),
        "dim_customer": shop["customers"],
    }
    with OutputFolder.at(spark, output, "sales-mart").publish("mart") as version:
        return version.write_all(tables)[SALES]


def _build_sales_fact(shop: Shop) -> DataFrame:
    orders = facts.live_orders(shop).select(
        "order_id", "store_id", "customer_id", "order_datetime"
    )
    orders = _nullify_unmatched_keys(
        _nullify_unmatched_keys(orders, shop["stores"], "store_id"),
        shop["customers"],
        "customer_id",
    )
    products = shop["products"].select(
        "product_id",
        "category_id",
        "unit_cost",
        *named_columns(known_product="product_id"),
    )
    products = _nullify_unmatched_keys(products, shop["categories"], "category_id")
    returns_by_line = (
        distinct_return_items(shop)
        .join(shop["order_returns"].filter(ACCEPTED_RETURN), "return_id", "left_semi")
        .groupBy("order_item_id")
        .agg(
            *named_columns(units="sum(return_quantity)", refunded="sum(refund_amount)")
        )
    )
    lines = shop["order_items"].select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total"
    )
    return (
        Groups.of(lines, "product_id")
        .lookup(
            with_line_discounts(lines, orders, shop), products, "order_item_id", "left"
        )
        .join(returns_by_line, "order_item_id", "left")
        .select(
            "order_item_id",
            "order_id",
            *named_columns(
                order_date=day_of("order_datetime"),
                store_id="store_id",
                customer_id="customer_id",
                product_id="known_product",
                category_id="category_id",
                quantity="quantity",
                revenue=amount("line_total"),
                cost=amount("quantity * unit_cost"),
                discount="allocated_discount",
                units_returned="coalesce(units, 0)",
                refunds=amount_or_zero("refunded"),
            ),
        )
        .select(
            "*",
            *named_columns(
                net_contribution=amount("revenue - cost - discount - refunds")
            ),
        )
    )


def _nullify_unmatched_keys(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Set `key` to null in rows that have no match in the dimension table."""
    joined = df.join(dimension.selectExpr(key, f"{key} AS known"), key, "left")
    return joined.drop(key).withColumnRenamed("known", key)
