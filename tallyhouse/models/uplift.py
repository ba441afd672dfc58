"""Causal uplift estimation for promotions.

Uses an imputation-based difference-in-differences estimator. On baseline days with no active promotion
(`quiet` in column names), a store's orders are modelled as a store rate times a day factor shared by
all stores. The day factor absorbs seasonality, weekday effects and growth. Both are fitted on baseline
days only, then used to predict the counterfactual on promotion days.

Only the day factors, one value per date, are collected to the driver or broadcast.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallyhouse.analytics import facts
from tallyhouse.functions.columns import double_array_literal, named_columns
from tallyhouse.functions.money import amount, amount_or_zero
from tallyhouse.functions.times import day_of
from tallyhouse.models.convergence import require_convergence
from tallyhouse.operators.periods import join_periods
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.app import with_app_orders
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop, Source, open_shop

FITTING_TOLERANCE = 0.002


def promo_causal_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each promotion's incremental orders and margin, net of seasonality and discount cost.

    Days with overlapping promotions are attributed equally among them to avoid double counting.

    - `attributed_orders`: the promotion's share of its store's live orders while it was active.
    - `expected_orders`: the same share of the store's counterfactual orders without any promotion.
    - `extra_orders`, `extra_orders_stderr`: their difference, and its Poisson standard error.
    - `discount_cost`: the total discount the promotion applied to live orders.
    - `extra_margin`: the gross margin above expectation, minus the discount cost.

    Estimates are null for stores with no baseline orders to compare against.
    """
    shop = open_shop(spark, source)
    promotions = shop["promotions"].select(
        "promo_id", "store_id", "start_date", "end_date"
    )
    timeline, baseline_orders = _with_date_index(
        materialize(_timeline(shop, promotions))
    )
    stores = materialize(_baseline_sales(timeline))
    factors = _fit_day_factors(stores, baseline_orders)

    cumsum = _cumulative_factors(factors)
    promo_days = timeline.filter("running > 0").select(
        "*", *named_columns(exposure=f"{cumsum}[next_slot] - {cumsum}[slot]")
    )
    shares = {
        name: f"sum({name} / running)" for name in ("orders", "margin", "exposure")
    }
    attributed = (
        join_periods(
            promo_days,
            promotions,
            ["store_id"],
            "day",
            last_day="date_sub(end_date, 1)",
        )
        .groupBy("promo_id")
        .agg(*named_columns(**shares, variance="sum(exposure / running / running)"))
    )
    discounts = (
        shop["order_promotions"]
        .join(facts.live_orders(shop), "order_id", "left_semi")
        .groupBy("promo_id")
        .agg(*named_columns(discount="sum(discount_amount_applied)"))
    )
    margin_uplift_cents = "margin - rate * exposure * quiet_margin / quiet_orders"
    return (
        promotions.join(
            _with_rates(stores, factors).drop("switches"), "store_id", "left"
        )
        .join(attributed, "promo_id", "left")
        .join(discounts, "promo_id", "left")
        .fillna(0, [*shares, "variance"])
        .select(
            "promo_id",
            "store_id",
            *named_columns(
                attributed_orders="orders",
                expected_orders="rate * exposure",
                extra_orders="orders - rate * exposure",
                extra_orders_stderr="sqrt(rate * variance + pow(rate * exposure, 2) / quiet_orders)",
                discount_cost=amount_or_zero("discount"),
                extra_margin=amount(
                    f"({margin_uplift_cents}) / 100 - coalesce(discount, 0)"
                ),
            ),
        )
    )


def app_promo_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each promotion's incremental orders and margin in the app, using `promo_causal_uplift`."""
    return promo_causal_uplift(spark, with_app_orders(open_shop(spark, source)))


def _timeline(shop: Shop, promotions: DataFrame) -> DataFrame:
    """Build one row per store and day with an order or a promotion start or end.

    `running` is the number of active promotions, valid until `next_day`.
    """
    sales = facts.order_contributions(shop, with_deductions=False).select(
        "store_id",
        *named_columns(
            day=day_of("order_datetime"), orders="1", margin="revenue - cost"
        ),
    )
    promo_events = promotions.filter("start_date < end_date").selectExpr(
        "store_id", "stack(2, start_date, 1, end_date, -1) AS (day, change)"
    )
    window = "OVER (PARTITION BY store_id ORDER BY day)"
    return (
        union_by_name([sales, promo_events])
        .groupBy("store_id", "day")
        .agg(
            *named_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in ("orders", "margin", "change")
                }
            )
        )
        .select(
            "*",
            *named_columns(
                running=f"sum(change) {window}", next_day=f"lead(day) {window}"
            ),
        )
    )


def _with_date_index(timeline: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the timeline with a dense date index (`slot`), and the baseline order count for each date."""
    daily_orders = (
        timeline.groupBy("day")
        .agg(*named_columns(quiet="sum(if(running = 0, orders, 0))"))
        .toArrow()
        .sort_by("day")
    )
    date_index = pa.table(
        {
            "day": daily_orders["day"],
            "slot": pa.array(range(len(daily_orders)), pa.int32()),
        }
    )
    calendar = broadcast(timeline.sparkSession.createDataFrame(date_index))
    indexed_timeline = timeline.join(calendar, "day").join(
        calendar.toDF("next_day", "next_slot"), "next_day", "left"
    )
    return indexed_timeline, daily_orders["quiet"].to_numpy().astype(float)


def _baseline_sales(timeline: DataFrame) -> DataFrame:
    """Aggregate each store's baseline orders and margin, and its transitions into (+1) and out of (-1) baseline."""
    is_baseline = "running = 0"
    was_baseline = "running - change = 0"
    transition = f"INT({is_baseline}) - INT({was_baseline})"
    return (
        timeline.groupBy("store_id")
        .agg(
            *named_columns(
                quiet_orders="sum(orders) FILTER (WHERE running = 0)",
                quiet_margin="sum(margin) FILTER (WHERE running = 0)",
                switches=f"sort_array(collect_list(struct(slot, {transition} AS turn)) FILTER (WHERE {transition} <> 0))",
            )
        )
        .filter("quiet_orders > 0")
    )


def _cumulative_factors(factors: np.ndarray) -> str:
    """Return a SQL array of prefix sums: for each date index, the sum of the factors of all earlier days."""
    return double_array_literal(np.cumsum([0.0, *factors]))


def _with_rates(stores: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add each store's `rate`: its baseline orders divided by the sum of its baseline days' factors."""
    merge_expr = f"(total, switch) -> total - switch.turn * {_cumulative_factors(factors)}[switch.slot]"
    return stores.select(
        "*",
        *named_columns(
            rate=f"quiet_orders / aggregate(switches, {factors.sum()}D, {merge_expr})"
        ),
    )


def _fit_day_factors(stores: DataFrame, baseline_orders: np.ndarray) -> np.ndarray:
    """Alternately update store rates and day factors until convergence (iterative proportional fitting)."""
    factors = baseline_orders
    if not factors.any():
        return factors
    # Every store starts in baseline. A cumulative sum of rates over transitions gives each day's baseline rate.
    transitions_expr = "inline(array_prepend(switches, struct(0 AS slot, 1 AS turn)))"
    for iteration in count(1):
        transitions = _with_rates(stores, factors).selectExpr("rate", transitions_expr)
        rate_changes = (
            transitions.groupBy("slot")
            .agg(*named_columns(change="sum(turn * rate)"))
            .toArrow()
        )
        baseline_rate = np.cumsum(
            np.bincount(
                rate_changes["slot"], rate_changes["change"], minlength=len(factors)
            )
        )
        new_factors = np.divide(
            baseline_orders,
            baseline_rate,
            out=np.zeros_like(factors),
            where=baseline_orders > 0,
        )
        factors, delta = new_factors, np.abs(new_factors - factors).sum()
        if delta <= FITTING_TOLERANCE * factors.sum():
            return factors
        require_convergence("the fit of the day factors", iteration)
