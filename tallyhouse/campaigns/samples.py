"""Exact-size samples for spot checks and showcases. Sampling is deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.draws import DEFAULT_SEED, RandomDraws
from tallyhouse.functions.rules import ACTIVE_PRODUCT
from tallyhouse.operators.sampling import draw_exactly, sample_k_per_group
from tallyhouse.orders.refunds import returnable_orders
from tallyhouse.sources.shop import Source, open_shop


def sample_per_group(
    spark: SparkSession, source: Source, *, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `k` active products per store without replacement, or all of them if a store has fewer."""
    active_products = (
        open_shop(spark, source)["products"]
        .filter(ACTIVE_PRODUCT)
        .select("store_id", "product_id")
    )
    sampled_products = sample_k_per_group(
        active_products, "store_id", k, RandomDraws("product_id", seed=seed)
    )
    return sampled_products.selectExpr(
        "store_id", "draw_no", "product_id", "group_size AS catalog_size"
    )


def sample_exact(
    spark: SparkSession,
    source: Source,
    *,
    fraction: float = 0.10,
    cap: int = 8000,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an exact `fraction` of returnable orders, rounded down and limited to `cap` rows."""
    population = returnable_orders(spark, source).select("order_id")
    return draw_exactly(population, fraction, RandomDraws("order_id", seed=seed), cap)
