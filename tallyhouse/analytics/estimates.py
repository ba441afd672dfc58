"""Approximate dashboard metrics, computed in a single pass that shuffles only small sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.money import amount
from tallyhouse.functions.times import month_of
from tallyhouse.operators.frequent import heavy_hitters
from tallyhouse.sources.shop import Source, open_shop


def approx_category_reach(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate each category's distinct orders and customers per month ('YYYY-MM') and overall ('all').

    HyperLogLog sketches with 2^`precision` registers are built per month (a standard error of 0.8%
    by default) and merged for the overall estimate, so order lines are scanned only once.
    """
    shop = open_shop(spark, source)
    monthly_sketches = (
        facts.live_lines(shop)
        .join(facts.categorised_products(shop), "product_id")
        .groupBy("category_id", *named_columns(month=month_of("order_datetime")))
        .agg(
            *named_columns(
                lines="count(*)",
                orders=f"hll_sketch_agg(order_id, {precision:d})",
                customers=f"hll_sketch_agg(customer_id, {precision:d})",
            )
        )
    )
    return (
        monthly_sketches.select(
            "*",
            *named_columns(
                period="explode(array(date_format(month, 'yyyy-MM'), 'all'))"
            ),
        )
        .groupBy("category_id", "period")
        .agg(
            *named_columns(
                line_count="sum(lines)",
                approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
                approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the median, p90 and p99 order value per store, for orders with and without a promotion.

    Each estimate is an actual order total with a relative rank error of at most `rank_error` in its group.
    """
    shop = open_shop(spark, source)
    quantiles = f"percentile_approx(order_total, array(0.5D, 0.9D, 0.99D), {ceil(1 / rank_error)})"
    return (
        facts.with_promotion_use(facts.live_orders(shop), shop)
        .groupBy("store_id", "used_any_promo")
        .agg(*named_columns(orders="count(*)", quantiles=quantiles))
        .select(
            "*",
            *named_columns(
                p50=amount("quantiles[0]"),
                p90=amount("quantiles[1]"),
                p99=amount("quantiles[2]"),
            ),
        )
        .drop("quantiles")
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find products that account for more than `share` of all order lines, with estimated line counts."""
    lines = open_shop(spark, source)["order_items"]
    return heavy_hitters(lines, "product_id", share).withColumnRenamed(
        "estimate", "approx_lines"
    )
