"""Market basket analysis. A basket is the set of distinct products in a live order."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.facts import live_orders
from tallyhouse.functions.columns import named_columns
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.pairs import join_in_blocks
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.shop import Shop, Source, open_shop

# Baskets with more products than this are treated as large. Affects performance only, not results.
LARGE_BASKET_THRESHOLD = 32


def basket_items(shop: Shop, by_order: Groups, *order_columns: str) -> DataFrame:
    """Return one row per distinct (`order_id`, `product_id`) in live orders, with the basket's `size`.

    `order_columns` lists additional order columns to include.
    """
    order_lines = shop["order_items"].select("order_id", "product_id")
    order_lines = by_order.gather(
        order_lines.filter("product_id IS NOT NULL"), order_lines.count()
    )
    items = by_order.lookup(
        order_lines.distinct(),
        live_orders(shop).select("order_id", *order_columns),
        "product_id",
    )
    return by_order.with_totals(items, size="count(*)")


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 20,
    max_size: int = 4,
    bulky_above: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find potential bundles: all itemsets of 2 to `max_size` products in at least `min_orders` baskets.

    `lift` is the ratio of an itemset's observed support to its expected support under independence.

    Uses Apriori: itemsets are extended one product at a time, and pruned if they cannot be frequent.
    Large baskets (more than `bulky_above` products) contribute to candidate generation only the
    products that are frequent among large baskets alone. A frequent itemset containing any other
    product must also occur in a regular basket, so it is generated there, and that product's few
    large baskets are looked up afterwards to complete the support count.
    """
    shop = open_shop(spark, source)
    items = materialize(basket_items(shop, Groups.of(shop["order_items"], "order_id")))
    basket_count = items.select("order_id").distinct().count()
    is_large = f"size > {bulky_above:d}"
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(*named_columns(own_baskets="count(*)", skipped=f"count_if({is_large})"))
        .filter(f"own_baskets >= {min_orders:d}")
        .select(
            "*",
            *named_columns(
                deferred=f"if(skipped < {min_orders:d}, struct(skipped, product_id), NULL)"
            ),
        )
    )
    eligible_items = items.join(frequent_products, "product_id").filter(
        f"NOT {is_large} OR deferred IS NULL"
    )
    candidates = _generate_candidate_itemsets(eligible_items, min_orders, max_size)

    lift = f"aggregate(counts, orders / {basket_count}, (lift, own) -> lift * {basket_count} / own)"
    return (
        union_by_name(
            [candidates, _deferred_occurrences(candidates, items.filter(is_large))]
        )
        .groupBy("members")
        .agg(*named_columns(orders="sum(support)"))
        .filter(f"orders >= {min_orders:d}")
        .select("*", *named_columns(product_id="explode(members)"))
        .join(frequent_products, "product_id")
        .groupBy("members", "orders")
        .agg(*named_columns(counts="sort_array(collect_list(own_baskets))"))
        .select(
            *named_columns(
                product_ids="array_join(CAST(members AS ARRAY<STRING>), ',')",
                set_size="size(members)",
            ),
            "orders",
            *named_columns(lift=lift),
        )
    )


def _generate_candidate_itemsets(
    items: DataFrame, min_orders: int, max_size: int
) -> DataFrame:
    """Return the sorted `members` and partial `support` of each candidate itemset of two or more products.

    `deferred` identifies the member with the fewest skipped baskets, an upper bound on the support not
    yet counted. Candidates are generated by joining itemsets that differ only in their last product.
    A block join distributes the candidates of a single large basket across many tasks.
    """
    occurrences = items.select(
        "order_id", "size", "deferred", *named_columns(members="array(product_id)")
    )
    candidates_by_level = []
    for size in range(2, max_size + 1):
        prefixes = occurrences.select(
            "*",
            *named_columns(
                stem=f"slice(members, 1, {size - 2})", last="element_at(members, -1)"
            ),
        )
        extensions = prefixes.selectExpr(
            "order_id", "size", "stem", "last AS added", "deferred AS also_deferred"
        )
        extended_columns = named_columns(
            members="members || array(added)", deferred="least(deferred, also_deferred)"
        )
        pairs = join_in_blocks(
            prefixes, extensions, ["order_id", "stem"], size="size", spread_by="last"
        )
        extended_occurrences = pairs.filter("last < added").select(
            "order_id", "size", *extended_columns
        )
        candidates = materialize(
            extended_occurrences.groupBy("members", "deferred")
            .agg(*named_columns(support="count(*)"))
            .filter(f"support + coalesce(deferred.skipped, 0) >= {min_orders:d}")
        )
        candidates_by_level.append(candidates)
        if size == max_size or candidates.isEmpty():
            break
        occurrences = materialize(
            extended_occurrences.join(candidates, "members", "left_semi")
        )
    return union_by_name(candidates_by_level)


def _deferred_occurrences(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return a row with `support` 1 for each skipped basket that contains all `members` of a candidate."""
    return (
        candidates.select("members", "deferred.product_id")
        .join(large_basket_items, "product_id")
        .select("members", "order_id", *named_columns(product_id="explode(members)"))
        .join(large_basket_items, ["order_id", "product_id"], "left_semi")
        .groupBy("members", "order_id")
        .count()
        .filter("count = size(members)")
        .select("members", *named_columns(support="1L"))
    )
