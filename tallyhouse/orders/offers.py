"""Promotion eligibility, selection and discount calculation.

A promotion is eligible if it belongs to the order's store, is valid at the order time and has a minimum
spend no greater than the order's subtotal. Its stored status is often stale and is ignored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tallyhouse.functions.money import amount, chargeable_amount, pro_rata
from tallyhouse.functions.rules import MEETS_MIN_SPEND, STACK_LIMIT, promotion_valid_at
from tallyhouse.functions.times import day_of, midnight
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.periods import join_periods
from tallyhouse.operators.ranking import with_least_so_far
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop

# Normalize order times to noon, except for exactly midnight, when promotions ending that day are still valid.
DAY_START = midnight(day_of("order_datetime"))
EVALUATION_TIME = f"if(order_datetime = {DAY_START}, order_datetime, timestampadd(HOUR, 12, {DAY_START})) AS moment"
STORE_TIME_KEY = ("store_id", "moment")
OFFER_LIMIT = f"greatest(0, least(promo_slots, {STACK_LIMIT}))"


def _join_active_offers(
    events: DataFrame, promotions: DataFrame, time_col: str
) -> DataFrame:
    offers = promotions.drop("promo_code", "promo_status")
    return join_periods(events, offers, ["store_id"], day_of(time_col)).filter(
        promotion_valid_at(time_col)
    )


def eligible_pairs(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return one row per order and eligible promotion, with the columns of both."""
    return _join_active_offers(orders, promotions, "order_datetime").filter(
        MEETS_MIN_SPEND
    )


def _build_eligibility_sequence(
    orders: DataFrame, promotions: DataFrame, *key_cols: str
) -> DataFrame:
    """Union orders with active promotions and rank them by subtotal or minimum spend within each store and day.

    An order qualifies for exactly the promotions ranked before it, which `running_offers` counts. For a
    promotion, `orders_above` counts the orders ranked after it. This avoids a many-to-many join.
    """
    orders_df = orders.selectExpr(
        *key_cols,
        "store_id",
        EVALUATION_TIME,
        "order_subtotal AS amount",
        "0 AS offers",
    )
    active_df = _join_active_offers(
        orders_df.select(*STORE_TIME_KEY).distinct(), promotions, "moment"
    )
    combined_df = union_by_name(
        [
            orders_df,
            active_df.selectExpr(
                *STORE_TIME_KEY, "promo_id", "min_spend AS amount", "1 AS offers"
            ),
        ]
    )
    combined_df = materialize(combined_df.filter("amount IS NOT NULL"))
    return (
        Groups.of(combined_df, *STORE_TIME_KEY)
        .ranked(combined_df, ["amount", desc("offers"), "promo_id"], sums=["offers"])
        .select(
            "*",
            *named_columns(
                orders_above="(row_count - total_offers) - (position - running_offers)"
            ),
        )
        .select(
            *key_cols, *STORE_TIME_KEY, "promo_id", "running_offers", "orders_above"
        )
    )


def eligible_order_counts(orders: DataFrame, promotions: DataFrame) -> DataFrame:
    """Count `eligible_orders` per promotion, omitting promotions that have none."""
    eligible_df = _build_eligibility_sequence(orders, promotions).filter(
        "promo_id IS NOT NULL AND orders_above > 0"
    )
    return eligible_df.groupBy("promo_id").agg(
        *named_columns(eligible_orders="sum(orders_above)")
    )


def with_first_offers(
    checkouts: DataFrame, promotions: DataFrame, raw_checkouts: DataFrame
) -> DataFrame:
    """Add `offers`: the eligible promotions, oldest first, capped by `promo_slots` and the stack limit.

    To avoid joining or attaching every active promotion to each checkout, the oldest eligible promotions
    are computed once per store, day and minimum spend threshold. An as-of lookup then sorts checkouts
    among the thresholds by subtotal and matches each to the highest threshold it meets.
    `raw_checkouts` supplies the stores and days without triggering the pricing computation.
    """
    store_times = raw_checkouts.selectExpr("store_id", EVALUATION_TIME)
    spend_window = Window.partitionBy(*STORE_TIME_KEY).orderBy("amount", "offer")
    thresholds = (
        _join_active_offers(
            store_times.distinct(), promotions.filter("min_spend IS NOT NULL"), "moment"
        )
        .selectExpr(
            *STORE_TIME_KEY,
            "min_spend AS amount",
            "struct(promo_id, promo_type, promo_value) AS offer",
        )
        .transform(with_least_so_far, "offer", STACK_LIMIT, spend_window)
        .select(
            *STORE_TIME_KEY,
            "amount",
            "least_so_far",
            row_number().over(spend_window).alias("step"),
        )
    )
    keyed_checkouts = checkouts.selectExpr(
        "*", EVALUATION_TIME, "order_subtotal AS amount"
    )
    asof_window = "OVER (PARTITION BY store_id, moment, _salt ORDER BY amount, step NULLS LAST ROWS UNBOUNDED PRECEDING)"
    return (
        union_by_name(
            Groups.of(store_times, *STORE_TIME_KEY).salted(
                keyed_checkouts, thresholds, "checkout_id"
            )
        )
        .select(
            "*", *named_columns(oldest=f"last(least_so_far) IGNORE NULLS {asof_window}")
        )
        .filter("step IS NULL")
        .selectExpr(
            *checkouts.columns,
            f"slice(coalesce(oldest, array()), 1, {OFFER_LIMIT}) AS offers",
        )
    )


def sample_offers(
    orders: DataFrame, promotions: DataFrame, sample_size: int, draws: RandomDraws
) -> DataFrame:
    """Sample up to `sample_size` eligible promotions per order; ineligible ones do not affect the sample.

    Each day's promotions are ranked by minimum spend. An order qualifies for the first `candidates` of them
    and samples from those ranks. Returns the key columns of `draws` and each `pick_no` with its `promo_id`.
    """
    eligibility_df = materialize(
        _build_eligibility_sequence(orders, promotions, *draws.key).filter(
            "running_offers > 0"
        )
    )
    ranked_offers = eligibility_df.filter("promo_id IS NOT NULL").selectExpr(
        *STORE_TIME_KEY, "running_offers AS drawn", "promo_id"
    )
    sample_expr = draws.sample("offer", f"{sample_size:d}", "candidates")
    return (
        eligibility_df.filter("promo_id IS NULL")
        .selectExpr(*draws.key, *STORE_TIME_KEY, "running_offers AS candidates")
        .selectExpr("*", f"posexplode({sample_expr}) AS (slot, drawn)")
        .join(ranked_offers, [*STORE_TIME_KEY, "drawn"])
        .selectExpr(*draws.key, "slot + 1 AS pick_no", "promo_id", "candidates")
    )


def with_discounts(orders: DataFrame) -> DataFrame:
    """Replace each order's `offers` with the resulting `discounts` and their `discount_total`.

    Discounts are additive and never compound. If their sum exceeds subtotal plus shipping, each is
    prorated and rounded independently, so the total can differ from that cap by a cent.
    """
    uncapped_amount = chargeable_amount(
        "CASE offer.promo_type WHEN 'percent' THEN order_subtotal * offer.promo_value * 0.01"
        " WHEN 'fixed' THEN offer.promo_value ELSE shipping_fee END"
    )
    uncapped_struct = f"struct(offer.promo_id, {uncapped_amount} AS worth)"
    capped_amount = f"if(claimed > cap, {amount(pro_rata('cap', 'claim.worth', 'claimed'))}, claim.worth)"
    discount_struct = f"struct(claim.promo_id, claim.worth AS uncapped_discount, {capped_amount} AS discount_amount_applied)"
    return (
        orders.select(
            "*", *named_columns(claims=f"transform(offers, offer -> {uncapped_struct})")
        )
        .select(
            "*",
            *named_columns(
                claimed=_array_sum_expr("claims.worth"),
                cap=chargeable_amount("order_subtotal + shipping_fee"),
            ),
        )
        .select(
            "*",
            *named_columns(discounts=f"transform(claims, claim -> {discount_struct})"),
        )
        .select(
            "*",
            *named_columns(
                discount_total=_array_sum_expr("discounts.discount_amount_applied")
            ),
        )
        .drop("offers", "claims", "claimed", "cap")
    )


def _array_sum_expr(array_expr: str) -> str:
    return f"aggregate({array_expr}, {amount('0')}, (total, part) -> {amount('total + part')})"


def eligible_promotions(spark: SparkSession, source: Source) -> DataFrame:
    """Join each booked order to its eligible promotions and flag whether each was applied."""
    shop = open_shop(spark, source)
    applied_df = (
        shop["order_promotions"]
        .selectExpr("order_id", "promo_id", "TRUE AS applied")
        .distinct()
    )
    return (
        eligible_pairs(shop["store_orders"], shop["promotions"])
        .join(applied_df, ["order_id", "promo_id"], "left")
        .selectExpr(
            "order_id", "promo_id", "store_id", "applied IS NOT NULL AS was_applied"
        )
    )


def select_promotions(
    spark: SparkSession, source: Source, *, k: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of up to `k` eligible promotions per order, capped by the stack limit."""
    shop = open_shop(spark, source)
    sample_size = max(0, min(k, STACK_LIMIT))
    return sample_offers(
        shop["store_orders"],
        shop["promotions"],
        sample_size,
        RandomDraws("order_id", seed=seed),
    )
