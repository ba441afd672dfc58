"""Product reports: sales, return rates, price history and ABC classification.

Lines are aggregated by product before joining the products table, so best sellers do not skew the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import first_label, literal, named_columns
from tallyhouse.functions.money import (
    amount,
    amount_or_zero,
    average,
    to_cents,
    from_cents,
    percent,
    total,
)
from tallyhouse.functions.times import month_of
from tallyhouse.operators.ranking import ranked
from tallyhouse.sources.shop import Shop, Source, open_shop


def _product_sales(shop: Shop) -> DataFrame:
    return (
        facts.live_lines(shop)
        .groupBy("product_id")
        .agg(*named_columns(units_sold="sum(quantity)", revenue=total("line_total")))
        .join(shop["products"], "product_id")
        .select("*", *named_columns(cost=amount("units_sold * unit_cost")))
        .select("*", *named_columns(gross_margin=amount("revenue - cost")))
    )


def product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units, revenue, cost and gross margin for each product sold, using its current unit cost."""
    sales = _product_sales(open_shop(spark, source))
    return sales.select("product_id", "units_sold", "revenue", "cost", "gross_margin")


def product_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units and refunds of accepted returns per product; `refunds` is null if all refund amounts are null."""
    return (
        facts.accepted_return_items(open_shop(spark, source))
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *named_columns(
                units_returned="sum(return_quantity)", refunds=total("refund_amount")
            )
        )
    )


def product_return_rates(
    spark: SparkSession, source: Source, *, min_units: int = 30, top: int = 20
) -> DataFrame:
    """Rank products by unit return rate, with their margin before and after refunds.

    Products with fewer than `min_units` units sold are excluded as too low-volume to rank.
    """
    shop = open_shop(spark, source)
    units_returned = "coalesce(units_returned, 0)"
    return (
        _product_sales(shop)
        .filter(f"units_sold >= {min_units:d}")
        .join(product_returns(spark, shop), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "units_sold",
            *named_columns(
                units_returned=units_returned,
                return_rate_pct=percent(units_returned, "units_sold"),
                gross_margin_before_refunds="gross_margin",
                total_refunds=amount_or_zero("refunds"),
                net_margin_after_refunds=amount("gross_margin - coalesce(refunds, 0)"),
            ),
        )
        .orderBy(desc("return_rate_pct"), "product_id")
        .limit(top)
    )


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's monthly selling prices with its previous month with sales and its list price.

    The average is weighted by quantity. Giveaways and corrections (non-positive price or quantity)
    are excluded because they do not reflect the selling price.
    """
    shop = open_shop(spark, source)
    monthly_prices = (
        facts.live_lines(shop)
        .filter("quantity > 0 AND unit_price_at_purchase > 0")
        .groupBy("product_id", *named_columns(order_month=month_of("order_datetime")))
        .agg(
            *named_columns(
                units="sum(quantity)",
                min_price=amount("min(unit_price_at_purchase)"),
                max_price=amount("max(unit_price_at_purchase)"),
                avg_price=average(
                    from_cents(f"sum(quantity * {to_cents('unit_price_at_purchase')})"),
                    "sum(quantity)",
                ),
            )
        )
    )
    return monthly_prices.join(shop["products"], "product_id").select(
        *monthly_prices.columns,
        *named_columns(
            previous_avg_price="lag(avg_price) OVER (PARTITION BY product_id ORDER BY order_month)",
            gap_to_list=amount("avg_price - unit_price"),
        ),
    )


def product_revenue_classes(
    spark: SparkSession, source: Source, *, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, ranked by descending revenue.

    Class A contains the top products needed to reach `a_share` of total revenue, and class B those
    needed to reach `b_share`. The remaining products are class C.
    """
    revenues = (
        product_sales(spark, source)
        .filter("revenue > 0")
        .select("product_id", "revenue")
    )
    prior_total = amount("running_revenue - revenue")
    grand_total = amount("total_revenue")
    classes = {
        "A": f"{prior_total} < {literal(a_share)} * {grand_total}",
        "B": f"{prior_total} < {literal(b_share)} * {grand_total}",
    }
    return ranked(revenues, [desc("revenue"), "product_id"], sums=["revenue"]).select(
        "product_id",
        "revenue",
        "position",
        *named_columns(
            cumulative_revenue=amount("running_revenue"),
            revenue_class=first_label(classes, "C"),
        ),
    )
