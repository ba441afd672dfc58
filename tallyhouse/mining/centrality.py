"""PageRank on the product co-purchase graph, with cost linear in the number of basket items.

Two products share one edge per basket that contains both, so a basket of k products implies O(k^2)
edges. Edges are materialized only for small baskets. In a larger basket, a product receives the
basket total minus its own contribution, which takes two aggregations regardless of basket size.

Edges are partitioned once; each iteration shuffles only scores. Products are indexed by store, so
map-side aggregation combines most of a product's incoming contributions before the shuffle.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import named_columns
from tallyhouse.mining.baskets import basket_items
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.pairs import join_in_blocks
from tallyhouse.operators.ranking import ranked
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import estimate_task_count
from tallyhouse.sources.scratch import loop_steps, materialize, materialize_result
from tallyhouse.sources.shop import Source, open_shop

STEPS_BETWEEN_CHECKS = 2
# Baskets with more products than this are treated as giant. Affects performance only, not results.
GIANT_ABOVE = 256
# Baskets above this size are pooled (summed per basket) instead of expanded into pairs. Affects performance only.
POOLING_THRESHOLD = 8
# `position` is a dense product index; each bitmap word covers 64 products.
BITMAP_WORD_INDEX = "shiftright(position, 6)"


def copurchase_product_rank(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 0.009,
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph and count its `neighbours`.

    The score is the weighted PageRank, with a relative error of at most `tolerance` per product.
    Products that were only ever bought alone have no edges and are omitted.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must be from 0 to below 1, and the tolerance above 0"
        )
    shop = open_shop(spark, source)
    by_order = Groups.of(shop["order_items"], "order_id")
    items = materialize(basket_items(shop, by_order, "store_id").filter("size > 1"))
    products = materialize_result(_index_products, items)
    product_index = products.drop("weight").hint("merge")
    indexed_items = materialize(
        items.drop("store_id").join(product_index, "product_id")
    )
    scores = materialize_result(
        _page_rank, indexed_items, products, by_order, damping, tolerance
    )
    neighbours = materialize_result(_neighbour_counts, indexed_items, products)
    return neighbours.join(scores.hint("merge"), "position").select(
        "product_id", "neighbours", "score"
    )


def _index_products(items: DataFrame) -> DataFrame:
    """Return each product's index (`position`), total edge `weight`, and a hash of its giant baskets (`kind`)."""
    giant_filter = f"FILTER (WHERE size > {GIANT_ABOVE})"
    hashes = (
        f"coalesce(bit_xor(xxhash64({salt}, order_id)) {giant_filter}, 0)"
        for salt in (0, 1)
    )
    aggregates = named_columns(
        kind=f"array({', '.join(hashes)})", home="min(store_id)", weight="sum(size - 1)"
    )
    indexed_products = ranked(
        items.groupBy("product_id").agg(*aggregates), ["kind", "home", "product_id"]
    )
    return indexed_products.select("product_id", "kind", "weight", "position")


def _build_edges(items: DataFrame) -> DataFrame:
    """Build edges from `position` to `target`, weighted by the number of shared `baskets`.

    Pooled baskets instead produce one row per product, with the `order_id` and the product itself as target.
    """
    num_partitions = estimate_task_count(items.sparkSession, items.count())
    pairwise_edges = (
        items.filter(f"size <= {POOLING_THRESHOLD}")
        .repartition(num_partitions, "order_id")
        .groupBy("order_id")
        .agg(*named_columns(basket="collect_list(position)"))
        .selectExpr("basket", "explode(basket) AS position")
        .selectExpr("position", "explode(array_remove(basket, position)) AS target")
        .repartition(num_partitions, "position", "target")
        .groupBy("position", "target")
        .agg(*named_columns(baskets="count(*)"))
    )
    pooled_edges = items.filter(f"size > {POOLING_THRESHOLD}").selectExpr(
        "position", "position AS target", "order_id"
    )
    return union_by_name([pairwise_edges, pooled_edges]).sortWithinPartitions(
        "position", "target"
    )


def _page_rank(
    items: DataFrame,
    products: DataFrame,
    by_order: Groups,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Compute the PageRank `score` per `position`. `residual` is its change under one plain power iteration."""
    edges = materialize(_build_edges(items)).select(
        "*", *named_columns(word=BITMAP_WORD_INDEX)
    )
    uniform_score, total_weight = products.selectExpr(
        "1 / greatest(count(*), 1)", "coalesce(sum(weight), 1)"
    ).first()
    initial_score = (
        f"{(1 - damping) * uniform_score}D + {damping / total_weight}D * weight"
    )
    state = products.select(
        "position",
        "weight",
        *named_columns(score=initial_score, previous=initial_score),
    )
    state_aggregates = named_columns(
        **{name: f"max({name})" for name in ("weight", "score", "previous")},
        residual=f"{(1 - damping) * uniform_score}D + {damping}D * sum(received) - max(score)",
    )

    def propagate_scores(current_state: DataFrame) -> DataFrame:
        share_map = named_columns(
            shares="map_from_entries(collect_list(struct(position, share)))"
        )
        edge_shares = current_state.select(
            "position", *named_columns(word=BITMAP_WORD_INDEX, share="score / weight")
        )
        shares_by_word = edge_shares.repartition("word").groupBy("word").agg(*share_map)
        messages = join_edges(shares_by_word).selectExpr(
            "target", "baskets", "order_id", "shares[position] AS sent"
        )
        direct = messages.filter("order_id IS NULL").selectExpr(
            "target AS position", "baskets * sent AS received"
        )
        basket_totals = by_order.with_totals(
            messages.filter("order_id IS NOT NULL"), pooled="sum(sent)"
        )
        pooled = basket_totals.selectExpr(
            "target AS position", "pooled - sent AS received"
        )
        return (
            union_by_name([current_state, direct, pooled])
            .groupBy("position")
            .agg(*state_aggregates)
        )

    with Groups.of(edges, "word").repeated_lookup(
        edges, "target, order_id"
    ) as join_edges, loop_steps() as run_step:
        for iteration, omega in enumerate(_chebyshev_weights(damping), 1):
            state = run_step(propagate_scores, state)
            if iteration % STEPS_BETWEEN_CHECKS == 0 and _has_converged(
                state, uniform_score, damping, tolerance
            ):
                return materialize(
                    state.selectExpr("position", "score + residual AS score")
                )
            next_score = f"previous + {omega}D * (score + residual - previous)"
            state = state.selectExpr(
                "position", "weight", f"{next_score} AS score", "score AS previous"
            )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which cut iterations to under a third on an undirected graph."""
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega


def _has_converged(
    state: DataFrame, uniform_score: float, damping: float, tolerance: float
) -> bool:
    """Return whether the residuals guarantee that every score is within the tolerance.

    Uniform residuals propagate just as the scores do, while residuals proportional to weight are
    stationary. Each component is amplified by 1 / (1 - damping) and is allotted half of the
    tolerance, so a residual is acceptable if it is below the sum of the two error budgets.
    """
    error_budget = (1 - damping) * tolerance / 2
    excess_per_weight = f"(abs(residual) / {error_budget}D - {uniform_score}D) / weight"
    return state.selectExpr(
        f"coalesce(max({excess_per_weight}) <= min(score / weight), TRUE)"
    ).first()[0]


def _neighbour_counts(placed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Count the distinct other products that share a basket with each product.

    Baskets are encoded as bitmaps over the dense product index, in 64-bit words. Products in the same
    giant baskets share a `kind`, so the union of those baskets is computed once per kind. A product's
    remaining baskets, whose size is bounded, are only probed against that union.
    """
    is_giant = f"size > {GIANT_ABOVE}"
    bits = named_columns(bits="bit_or(shiftleft(1L, INT(position & 63)))")
    union = named_columns(bits="bit_or(bits)")
    bitmaps = materialize(
        placed.groupBy("order_id", "size", *named_columns(word=BITMAP_WORD_INDEX)).agg(
            *bits
        )
    )

    giant_baskets = (
        placed.filter(is_giant).select("kind", "order_id", "size").distinct()
    )
    giant_bitmaps = join_in_blocks(
        bitmaps.filter(is_giant),
        giant_baskets,
        ["order_id"],
        size="size",
        spread_by="word",
    )
    kind_bitmaps = materialize(
        giant_bitmaps.groupBy("kind", "word")
        .agg(*union)
        .withColumnRenamed("bits", "covered")
    )
    kind_counts = materialize(
        kind_bitmaps.groupBy("kind").agg(
            *named_columns(found="sum(bit_count(covered))")
        )
    )
    extra_counts = (
        placed.filter(f"NOT {is_giant}")
        .join(bitmaps.filter(f"NOT {is_giant}").hint("merge"), "order_id")
        .groupBy("position", "kind", "word")
        .agg(*union)
        .join(kind_bitmaps, ["kind", "word"], "left")
        .selectExpr("position", "bit_count(bits & ~coalesce(covered, 0)) AS found")
    )
    counts = union_by_name(
        [
            numbered.join(kind_counts, "kind", "left").select(
                "position", "product_id", "found"
            ),
            extra_counts,
        ]
    )
    return counts.groupBy("position").agg(
        *named_columns(product_id="max(product_id)", neighbours="sum(found) - 1")
    )
