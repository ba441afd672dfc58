"""Category reports: refund breakdown and net margin after cost, promotions and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first

from tallyhouse.analytics import facts
from tallyhouse.analytics.allocation import order_category_sales
from tallyhouse.functions.columns import first_label, literal, named_columns
from tallyhouse.functions.money import (
    amount,
    amount_or_zero,
    from_cents,
    percent,
    pro_rata,
)
from tallyhouse.sources.shop import Source, open_shop


def category_refunds(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate accepted refunds by category and return reason, using 'unknown' for null reasons."""
    shop = open_shop(spark, source)
    return (
        facts.accepted_return_items(shop)
        .join(shop["products"], "product_id")
        .join(shop["categories"], "category_id")
        .groupBy(
            "category_id",
            *named_columns(reason="coalesce(return_reason_group, 'unknown')"),
            "category_name",
        )
        .agg(
            *named_columns(
                return_count="count(DISTINCT return_id)",
                units_returned="sum(return_quantity)",
                refunds=amount_or_zero("sum(refund_amount)"),
            )
        )
        .select(
            "*",
            *named_columns(
                category_total=amount("sum(refunds) OVER (PARTITION BY category_id)")
            ),
        )
        .select("*", *named_columns(share_pct=percent("refunds", "category_total")))
    )


def category_net_margin(
    spark: SparkSession, source: Source, *, risk_pct: float = 30
) -> DataFrame:
    """Compute category margin net of cost, allocated discounts and refunds, lowest percentage first.

    A category is 'At Risk' if its margin is below `risk_pct` percent of revenue. The label is assigned
    before rounding, so 29.996% shows as 30.00 and is still at risk.
    """
    shop = open_shop(spark, source)
    refunds = (
        facts.accepted_return_items(shop)
        .groupBy("product_id")
        .agg(*named_columns(refunded="sum(refund_amount)"))
        .join(shop["products"], "product_id")
        .groupBy("category_id")
        .agg(*named_columns(refunded=amount("sum(refunded)")))
    )
    discount_share = pro_rata(
        *map(from_cents, ("order_discount", "revenue", "order_revenue"))
    )
    discount_share = f"CASE WHEN order_revenue = 0 THEN NULL WHEN order_discount = 0 THEN 0 ELSE {discount_share} END"
    # A decimal scale of 8 is sufficient downstream, and rounds sums such as 1/3 + 2/3 back to a whole number.
    sales = (
        order_category_sales(shop)
        .groupBy("category_id")
        .agg(
            *named_columns(
                gross_revenue=from_cents("sum(revenue)"),
                total_cost=from_cents("sum(cost)"),
                discounts=f"CAST(sum({discount_share}) AS DECIMAL(24, 8))",
            )
        )
    )
    net = "gross_revenue - total_cost - discounts - coalesce(refunded, 0)"
    return (
        sales.join(refunds, "category_id", "left")
        .join(shop["categories"], "category_id")
        .select(
            "*",
            *named_columns(
                net=net,
                net_pct=f"try_divide(CAST(100 * ({net}) AS DECIMAL(24, 6)), gross_revenue)",
            ),
        )
        .select(
            "category_id",
            "category_name",
            "gross_revenue",
            "total_cost",
            *named_columns(
                promo_discounts_allocated=amount("discounts"),
                refunds=amount_or_zero("refunded"),
                net_contribution_margin=amount("net"),
                net_margin_pct=amount("net_pct"),
                margin_status=first_label(
                    {"At Risk": f"net_pct < {literal(risk_pct)}"}, "Healthy"
                ),
            ),
        )
        .orderBy(asc_nulls_first("net_margin_pct"), "category_id")
    )
