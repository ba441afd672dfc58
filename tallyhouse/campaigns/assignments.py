"""Random assignments for customers and orders, used in campaigns, experiments and scheduling.

Results are deterministic for a given seed, regardless of input order or partitioning.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tallyhouse.functions.rules import OPTED_IN
from tallyhouse.operators.codes import CodeFormat, with_unique_codes
from tallyhouse.operators.ranking import ranked
from tallyhouse.operators.sampling import ParentPool, with_cohorts, with_random_parent
from tallyhouse.sources.shop import Source, open_shop

GROUP_WEIGHTS = MappingProxyType({"a": 0.50, "b": 0.35, "c": 0.15})
FOLLOW_UP_AFTER = (timedelta(days=2), timedelta(days=45))


def assign_weighted(
    spark: SparkSession,
    source: Source,
    *,
    weights: Mapping[str, float] = GROUP_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each customer to a weighted random group. Assignments are stable as customers are added or removed."""
    group_expr = RandomDraws("customer_id", seed=seed).weighted("group", weights)
    return open_shop(spark, source)["customers"].select(
        "customer_id", *named_columns(group_name=group_expr)
    )


def assign_uniform(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each order a delay of 1 to 120 minutes, a price jitter within 5% and a follow-up in 2 to 45 days."""
    draws = RandomDraws("order_id", seed=seed)
    follow_up_seconds = draws.integer(
        "follow-up", *(int(bound.total_seconds()) for bound in FOLLOW_UP_AFTER)
    )
    return open_shop(spark, source)["store_orders"].select(
        "order_id",
        *named_columns(
            delay_minutes=f"CAST({draws.integer('delay', 1, 120)} AS INT)",
            price_factor=draws.number("price factor", 0.95, 1.05),
            follow_up_at=f"timestampadd(SECOND, {follow_up_seconds}, order_datetime)",
        ),
    )


def assign_foreign_key(
    spark: SparkSession,
    source: Source,
    *,
    hot_share: float = 0.1,
    hot_weight: float = 0.4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each customer a random existing store, for example to feature in a mailing.

    With probability `hot_weight`, sample from the oldest `hot_share` of stores; otherwise from all stores.
    """
    shop = open_shop(spark, source)
    stores = ranked(shop["stores"].select("store_id"), ["store_id"])
    pools = [ParentPool(hot_weight, hot_share), ParentPool(1 - hot_weight)]
    customers = shop["customers"].select("customer_id")
    return with_random_parent(
        customers, stores, RandomDraws("customer_id", seed=seed), "store", pools
    )


def split_cohorts(
    spark: SparkSession,
    source: Source,
    *,
    shares: Sequence[float] = (0.2, 0.5),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split customers into cohorts of exactly the given shares, plus a final cohort for the remainder."""
    customers = open_shop(spark, source)["customers"].select("customer_id")
    return with_cohorts(customers, shares, RandomDraws("customer_id", seed=seed))


def assign_unique_codes(
    spark: SparkSession, source: Source, *, letters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each opted-in customer a unique promo code that does not collide with existing promotions."""
    shop = open_shop(spark, source)
    customers = shop["customers"].filter(OPTED_IN).select("customer_id")
    draws = RandomDraws("customer_id", seed=seed)
    return with_unique_codes(
        customers, "promo_code", shop["promotions"], CodeFormat(letters=letters), draws
    )
