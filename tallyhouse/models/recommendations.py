"""Personalised product recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallyhouse.analytics.facts import live_lines
from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import estimate_task_count
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Source, open_shop

# Prior pseudo-counts, in purchases: for platform-wide popularity, and for a small store's unobserved products.
PLATFORM_PRIOR = 6
STORE_PRIOR = 5

# Each product appears in two paginated popularity rankings: its store's and the platform's.
RANKING_SCOPES = "explode(array(STRING(store_id), 'platform'))"
PAGE_SIZE = 16


def product_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 10,
    cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Recommend the `top` products per customer, ranked by score, excluding those they bought before `cutoff`.

    Customers tend to return to stores they know. A product's score is the customer's purchases from
    its store times its share of that store's buyers, plus a prior times its share of the platform's.

    Within one store, and across all stores a customer has never used, score order equals popularity
    order. For a customer who has bought n products in a ranking, only its first n + `top` entries are
    needed. This gives the exact top-k over the whole catalogue at a cost linear in the purchase history.
    """
    shop = open_shop(spark, source)
    history = materialize(
        live_lines(shop)
        .filter(f"customer_id IS NOT NULL AND order_datetime < {literal(cutoff)}")
        .groupBy("customer_id", "product_id")
        .agg(*named_columns(purchases="count(*)"))
        .join(shop["products"].select("product_id", "store_id"), "product_id")
    )
    page_requests = materialize(
        history.select("*", *named_columns(chart=RANKING_SCOPES))
        .groupBy("customer_id", "chart")
        .agg(*named_columns(places=f"count(*) + {top:d}", purchases="sum(purchases)"))
        .select(
            "*",
            *named_columns(page=f"explode(sequence(0, (places - 1) DIV {PAGE_SIZE}))"),
        )
    )
    # Avoid a broadcast join: the pages contain the catalogue twice and are far larger in memory than on disk.
    pages = materialize(_ranking_pages(history)).hint("merge")
    estimated_rows = PAGE_SIZE * page_requests.count()
    candidates = (
        Groups.of(page_requests, "chart", "page")
        .lookup(page_requests, pages, "customer_id", yields=estimated_rows)
        .selectExpr("customer_id", "places", "purchases", "inline(entries)")
        .filter("position <= places")
        .selectExpr(
            "customer_id", "product_id", "purchases * store_share + prior AS score"
        )
    )
    purchased = history.selectExpr("customer_id", "product_id", "TRUE AS owned")
    partition_keys = (
        ["customer_id", "product_id"]
        if Groups.of(history, "customer_id").hot
        else ["customer_id"]
    )
    unpurchased = (
        union_by_name([candidates, purchased])
        .repartition(estimate_task_count(spark, estimated_rows), *partition_keys)
        .groupBy("customer_id", "product_id")
        .agg(*named_columns(score="max(score)", owned="max(owned)"))
        .filter("owned IS NULL")
    )
    recommendations = top_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_id"], top
    )
    return recommendations.select("customer_id", "position", "product_id")


def _ranking_pages(history: DataFrame) -> DataFrame:
    """Rank products by buyer count within each scope (`chart`) and collect the `entries` of each `page`."""
    popularity = history.groupBy("store_id", "product_id").agg(
        *named_columns(buyers="count(*)")
    )
    listings = materialize(
        popularity.select("product_id", "buyers", *named_columns(chart=RANKING_SCOPES))
    )
    store_share = f"if(chart = 'platform', 0, buyers / (total_buyers + {STORE_PRIOR}))"
    prior = f"{PLATFORM_PRIOR} * buyers / {max(history.count(), 1)}"
    return (
        Groups.of(listings, "chart")
        .ranked(listings, [desc("buyers"), "product_id"], sums=["buyers"])
        .groupBy("chart", *named_columns(page=f"(position - 1) DIV {PAGE_SIZE}"))
        .agg(
            *named_columns(
                entries=f"collect_list(struct(position, product_id, {store_share} store_share, {prior} prior))"
            )
        )
    )
