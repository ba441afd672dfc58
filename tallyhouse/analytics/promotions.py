"""Promotion reports: discount cost, stacking, sales impact and redemption.

An order's discount is always the sum of its applied promotions, not the total stored on the order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.money import (
    amount,
    average,
    to_cents,
    exact_percent,
    from_cents,
    percent,
    total,
)
from tallyhouse.functions.rules import (
    MEETS_MIN_SPEND,
    RISKY_DISCOUNT_SHARE,
    is_deep_discount,
    promotion_valid_at,
)
from tallyhouse.functions.times import day_of
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.periods import join_periods, find_overlapping_periods
from tallyhouse.orders.offers import eligible_order_counts
from tallyhouse.sources.shop import Shop, Source, open_shop


def order_promo_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each live order with its applied promotion count and total discount."""
    shop = open_shop(spark, source)
    totals = named_columns(
        order_subtotal=amount("order_subtotal"), order_total=amount("order_total")
    )
    return facts.with_promotion_use(
        facts.live_orders(shop).select("order_id", "customer_id", *totals), shop
    )


def promo_vs_nonpromo_aov(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the average order value of live orders with and without a promotion."""
    return (
        order_promo_usage(spark, source)
        .groupBy("used_any_promo")
        .agg(
            *named_columns(
                orders="count(*)",
                avg_order_value=average("sum(order_total)", "count(*)"),
            )
        )
    )


def promo_discount_ratio(
    spark: SparkSession, source: Source, *, top: int = 20
) -> DataFrame:
    """Rank promotions by total discount as a percentage of their orders' subtotals.

    An order's full subtotal is counted once per promotion application, so subtotals are not additive
    across promotions. A discount may cover shipping, so the ratio can exceed 100%.
    """
    shop = open_shop(spark, source)
    usage = (
        shop["order_promotions"]
        .groupBy("order_id", "promo_id")
        .agg(
            *named_columns(
                applications="count(*)", discount=total("discount_amount_applied")
            )
        )
        .join(facts.live_orders(shop), "order_id")
        .groupBy("promo_id")
        .agg(
            *named_columns(
                orders_using_promo="count(*)",
                total_discount_given=amount("sum(discount)"),
                subtotal_on_orders=amount("sum(applications * order_subtotal)"),
            )
        )
    )
    return (
        shop["promotions"]
        .select("promo_id", "promo_code", "promo_type")
        .join(usage, "promo_id")
        .select(
            "*",
            *named_columns(
                discount_to_revenue_pct=percent(
                    "total_discount_given", "subtotal_on_orders"
                )
            ),
        )
        .orderBy(desc_nulls_last("discount_to_revenue_pct"), "promo_id")
        .limit(top)
    )


def _stacked_orders(shop: Shop, promo_totals: DataFrame) -> DataFrame:
    """Return live orders with more than one applied promotion, based on per-order `promo_totals`."""
    return promo_totals.filter("promos_used > 1").join(
        facts.live_orders(shop), "order_id"
    )


def stacked_promo_orders(
    spark: SparkSession, source: Source, *, share: float = RISKY_DISCOUNT_SHARE
) -> DataFrame:
    """List orders to review because their stacked discounts exceed `share` of the subtotal."""
    shop = open_shop(spark, source)
    promo_ids = (
        "array_join(CAST(sort_array(collect_set(promo_id)) AS ARRAY<STRING>), ',')"
    )
    return (
        _stacked_orders(
            shop, facts.promotion_totals(shop["order_promotions"], promo_ids=promo_ids)
        )
        .filter(is_deep_discount(share))
        .select(
            "order_id",
            "store_id",
            *named_columns(order_subtotal=amount("order_subtotal")),
            "promos_used",
            "total_discount",
            *named_columns(discount_pct=percent("total_discount", "order_subtotal")),
            "promo_ids",
        )
    )


def promo_stacking_risk(
    spark: SparkSession, source: Source, *, share: float = RISKY_DISCOUNT_SHARE
) -> DataFrame:
    """Return a one-row summary of margin leakage from stacked discounts above `share` of the subtotal.

    `avg_discount_pct` is the unweighted mean of per-order percentages, so small and large orders count equally.
    """
    shop = open_shop(spark, source)
    discount_pct = (
        f"CAST({exact_percent('total_discount', 'order_subtotal')} AS DECIMAL(28, 12))"
    )
    return (
        _stacked_orders(shop, facts.promotions_per_order(shop))
        .filter(is_deep_discount(share))
        .agg(
            *named_columns(
                high_risk_orders="count(*)",
                avg_discount_amount=average("sum(total_discount)", "count(*)"),
                avg_discount_pct=amount(f"round(avg({discount_pct}), 10)"),
            )
        )
    )


def overlapping_promotions(
    spark: SparkSession, source: Source, *, share: float = RISKY_DISCOUNT_SHARE
) -> DataFrame:
    """Find same-store promotion pairs with overlapping date ranges, and count the orders that stacked them.

    `high_risk_orders` counts orders that used both and whose total discount exceeds `share` of the subtotal.
    Promotions within an order are also paired only if their date ranges overlap.
    """
    shop = open_shop(spark, source)
    promos = shop["promotions"].select("promo_id", "store_id", "start_date", "end_date")
    stacked_orders = _stacked_orders(shop, facts.promotions_per_order(shop))
    stacked_orders = stacked_orders.select(
        "order_id", *named_columns(high_risk=is_deep_discount(share))
    )
    applied_promos = shop["order_promotions"].select("order_id", "promo_id")
    stacked_promos = Groups.of(applied_promos, "order_id").lookup(
        applied_promos.distinct(), stacked_orders, "promo_id"
    )
    usage = (
        find_overlapping_periods(
            stacked_promos.join(promos, "promo_id"),
            ["order_id", "high_risk", "store_id"],
            "promo_id",
        )
        .groupBy("lower_id", "higher_id")
        .agg(*named_columns(together="count(*)", risky="count_if(high_risk)"))
    )
    return (
        find_overlapping_periods(promos, ["store_id"], "promo_id")
        .join(usage, ["lower_id", "higher_id"], "left")
        .select(
            *named_columns(promo_a="lower_id", promo_b="higher_id"),
            "store_id",
            "overlap_start",
            "overlap_end",
            *named_columns(
                orders_with_both="coalesce(together, 0)",
                high_risk_orders="coalesce(risky, 0)",
            ),
        )
    )


def promo_before_during(spark: SparkSession, source: Source) -> DataFrame:
    """Compare store sales during each promotion with the immediately preceding period of equal length.

    All live orders are included, whether or not they used the promotion. Orders are pre-aggregated by
    store and day, so each promotion joins to at most one row per day regardless of order volume.
    """
    shop = open_shop(spark, source)
    promos = (
        shop["promotions"]
        .filter("end_date > start_date")
        .select("promo_id", "store_id", "start_date", "end_date")
    )
    daily_sales = (
        facts.live_orders(shop)
        .groupBy("store_id", *named_columns(day=day_of("order_datetime")))
        .agg(
            *named_columns(
                orders="count(*)", subtotal=f"sum({to_cents('order_subtotal')})"
            )
        )
    )
    baseline_start = "date_sub(start_date, datediff(end_date, start_date))"
    period_sales = (
        join_periods(
            daily_sales,
            promos,
            ["store_id"],
            "day",
            baseline_start,
            last_day="date_sub(end_date, 1)",
        )
        .groupBy("promo_id")
        .agg(
            *named_columns(
                orders_before="sum(orders) FILTER (WHERE day < start_date)",
                orders_during="sum(orders) FILTER (WHERE day >= start_date)",
                subtotal_before="sum(subtotal) FILTER (WHERE day < start_date)",
                subtotal_during="sum(subtotal) FILTER (WHERE day >= start_date)",
            )
        )
    )
    return (
        promos.join(period_sales, "promo_id", "left")
        .fillna(0)
        .select(
            "promo_id",
            "store_id",
            "orders_before",
            "orders_during",
            *named_columns(
                subtotal_before=from_cents("subtotal_before"),
                subtotal_during=from_cents("subtotal_during"),
                change_pct=percent(
                    "subtotal_during - subtotal_before", "subtotal_before"
                ),
            ),
        )
    )


def promo_redemption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each promotion's redemption rate: the percentage of eligible live orders that used it.

    A low rate suggests poor visibility, while having no eligible orders suggests that the eligibility
    criteria are too strict.
    """
    shop = open_shop(spark, source)
    orders = facts.live_orders(shop)
    promos = shop["promotions"]
    redemptions = (
        shop["order_promotions"]
        .join(orders, "order_id")
        .join(promos, ["promo_id", "store_id"])
        .filter(f"{promotion_valid_at('order_datetime')} AND {MEETS_MIN_SPEND}")
        .groupBy("promo_id")
        .agg(*named_columns(redeemed_orders="count(DISTINCT order_id)"))
    )
    return (
        promos.select("promo_id", "store_id")
        .join(eligible_order_counts(orders, promos), "promo_id", "left")
        .join(redemptions, "promo_id", "left")
        .fillna(0, ["eligible_orders", "redeemed_orders"])
        .select(
            "*",
            *named_columns(
                redemption_pct=percent("redeemed_orders", "eligible_orders")
            ),
        )
    )
