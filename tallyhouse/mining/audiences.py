"""Customer overlap between stores. A store's audience is the set of customers with live orders there."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.facts import customer_orders
from tallyhouse.functions.columns import named_columns
from tallyhouse.operators.communities import find_communities
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.overlaps import find_similar_sets
from tallyhouse.sources.app import with_app_orders
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop, Source, open_shop


def _audiences(shop: Shop) -> DataFrame:
    return customer_orders(shop).selectExpr(
        "store_id AS set_id", "customer_id AS element"
    )


def similar_stores(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.15,
    min_audience: int = 20
) -> DataFrame:
    """Find all store pairs whose audiences have a Jaccard similarity of at least `min_similarity`.

    The result is exact and includes resellers. Stores with fewer than `min_audience` customers are excluded.
    """
    return find_similar_sets(
        _audiences(open_shop(spark, source)), min_similarity, min_audience
    ).selectExpr(
        "set_a AS store_a",
        "set_b AS store_b",
        "size_a AS customers_a",
        "size_b AS customers_b",
        "similarity",
    )


def store_communities(
    spark: SparkSession, source: Source, *, min_share: float = 0.02
) -> DataFrame:
    """Detect communities of stores that share customers, to identify partners for joint promotions.

    Customers contribute less edge weight the more stores they use, so resellers do not merge communities.
    Stores are merged if they share at least `min_share` of their edge weight and clearly more than expected
    for their sizes, so hub stores do not merge communities either. No customers are excluded.

    Returns every store with its `community_id` (the lowest store id in the community) and `community_size`.
    """
    shop = open_shop(spark, source)
    stores = shop["stores"].selectExpr("store_id AS set_id")
    communities = find_communities(
        _audiences(shop).join(stores, "set_id", "left_semi"), min_share
    )
    columns = named_columns(
        store_id="set_id", community_id="coalesce(community, set_id)"
    )
    assignments = materialize(
        stores.join(communities, "set_id", "left").select(columns)
    )
    return Groups.of(assignments, "community_id").with_totals(
        assignments, community_size="count(*)"
    )


def app_store_communities(
    spark: SparkSession, source: Source, *, min_share: float = 0.02
) -> DataFrame:
    """Run `store_communities` on app orders to group stores by shared app customers."""
    return store_communities(
        spark, with_app_orders(open_shop(spark, source)), min_share=min_share
    )
