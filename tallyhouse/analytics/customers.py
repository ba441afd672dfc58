"""Customer segmentation, lifetime value and cohort retention. Guest orders are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.money import average, from_cents, percent, total
from tallyhouse.functions.rules import SEGMENT_RANK, segment_of
from tallyhouse.functions.times import month_number, month_of
from tallyhouse.operators.ranking import ranked
from tallyhouse.sources.shop import Source, open_shop


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Segment customers by live order count: 'One-Time' (1), 'Occasional' (2 to 5) or 'Repeat' (6 or more)."""
    counts = (
        facts.customer_orders(open_shop(spark, source))
        .groupBy("customer_id")
        .agg(*named_columns(orders="count(*)"))
    )
    return counts.select("*", *named_columns(customer_segment=segment_of("orders")))


def segment_aov(spark: SparkSession, source: Source) -> DataFrame:
    """Compare average order value and promotion usage across customer segments.

    Orders are aggregated by customer and then by segment. This avoids joining segments back to orders,
    which would be skewed by high-volume customers.
    """
    shop = open_shop(spark, source)
    customer_totals = (
        facts.with_promotion_use(facts.customer_orders(shop), shop)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                placed="count(*)",
                spend=total("order_total"),
                promos="sum(promos_used)",
                promoted="sum(used_any_promo)",
            )
        )
    )
    return (
        customer_totals.groupBy(*named_columns(customer_segment=segment_of("placed")))
        .agg(
            *named_columns(
                customers="count(*)",
                orders="sum(placed)",
                avg_order_value=average("sum(spend)", "sum(placed)"),
                avg_promos_per_order=average("sum(promos)", "sum(placed)"),
                pct_orders_with_promo=percent("sum(promoted)", "sum(placed)"),
            )
        )
        .orderBy(expr(SEGMENT_RANK))
    )


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers and assign deciles by net contribution (revenue minus cost, discounts and refunds)."""
    net_contribution = " - ".join(
        f"sum({column})" for column in facts.CONTRIBUTION_PARTS
    )
    customers = (
        facts.order_contributions(open_shop(spark, source))
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                orders="count(*)",
                first_order_at="min(order_datetime)",
                last_order_at="max(order_datetime)",
                revenue=from_cents("sum(revenue)"),
                net_contribution=from_cents(net_contribution),
            )
        )
    )
    return ranked(customers, [desc("net_contribution"), "customer_id"]).select(
        *customers.columns,
        *named_columns(
            value_rank="position",
            value_decile="CAST(1 + 10 * (position - 1) DIV row_count AS INT)",
        ),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention as the fraction of each cohort that places an order.

    Cohorts are defined by the month of the first order and whether that order used a promotion. Each
    customer is aggregated to one row, whose collected set is bounded by the number of calendar months.
    """
    shop = open_shop(spark, source)
    active_months = f"collect_set({month_of('order_datetime')})"
    first_orders = (
        facts.customer_orders(shop)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                earliest="min(struct(order_datetime, order_id))", months=active_months
            )
        )
        .select(
            "months",
            "earliest.order_id",
            *named_columns(cohort_month=month_of("earliest.order_datetime")),
        )
    )
    cohort_keys = ("cohort_month", "first_used_promo")
    activity = (
        facts.with_promotion_use(first_orders, shop)
        .select(
            "cohort_month",
            *named_columns(first_used_promo="promos_used > 0", month="explode(months)"),
        )
        .groupBy(
            *cohort_keys,
            *named_columns(
                months_since=f"{month_number('month')} - {month_number('cohort_month')}"
            ),
        )
        .agg(*named_columns(active_customers="count(*)"))
    )
    # Every member is active in the cohort's first month, so the maximum count equals the cohort size.
    cohort_size = f"max(active_customers) OVER (PARTITION BY {', '.join(cohort_keys)})"
    return activity.select(
        *cohort_keys,
        "months_since",
        *named_columns(cohort_size=cohort_size),
        "active_customers",
    ).select("*", *named_columns(retention="active_customers / cohort_size"))
