"""Community detection over sets with shared elements, without generating all pairs for frequent elements.

Each element contributes a total edge weight (`votes`) of 2, split evenly over the ordered pairs of its sets.
An element in thousands of sets therefore still counts, but adds negligible weight to any one pair.
Communities are merged iteratively: each merges with a neighbour whose edge weight is significantly higher
than expected by chance, and the result is treated as a single set in the next iteration.
"""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.functions.columns import named_columns, sum_columns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.pairs import join_in_blocks
from tallyhouse.sources.scratch import materialize, materialize_result

# Minimum ratio of observed to expected edge weight for a merge.
MIN_LIFT = 1.5
# Many small weights are stronger evidence than one large weight. This caps the resulting score multiplier.
MAX_DILUTION = 30
# A merge requires an edge weight whose probability by chance is below 1 / set_count ** STRICTNESS.
STRICTNESS = 1.5
# Tolerance applied to upper bounds so that rounding errors never prune a valid candidate.
_MARGIN = 1 + 1e-6


def find_communities(memberships: DataFrame, min_share: float) -> DataFrame:
    """Assign a `community` (its minimum set id) to each set that shares an element with another.

    The input has `set_id` and `element` columns. A community merges into another only if that one accounts
    for at least `min_share` of its edge weight. Each iteration selects the same merge targets as an
    all-pairs comparison would, and iteration stops only when no community has a target.
    """
    memberships = materialize(memberships.select("set_id", "element").distinct())
    shared = (
        Groups.of(memberships, "element")
        .with_totals(memberships, spread="count(*)")
        .filter("spread > 1")
    )
    ties = materialize(
        shared.selectExpr("set_id AS community", "element", "spread", "1L AS sets")
    )
    all_votes, set_count = ties.selectExpr(
        "2 * count(DISTINCT element)", "count(DISTINCT community)"
    ).first()
    labels = ties.selectExpr("community AS set_id", "community").distinct()

    while True:
        merge_edges = materialize_result(
            _best_partners, ties, min_share, all_votes, STRICTNESS * log(set_count + 1)
        )
        if merge_edges.isEmpty():
            return labels
        merges = materialize(
            connected_components(merge_edges).selectExpr(
                "node AS community", "component"
            )
        )
        labels = materialize(_relabel_communities(labels, merges))
        ties = materialize(
            _relabel_communities(ties, merges)
            .groupBy("community", "element", "spread")
            .agg(*sum_columns("sets"))
        )


def _relabel_communities(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = df.join(merges, "community", "left")
    return merged.withColumn("community", coalesce("component", "community")).drop(
        "component"
    )


def _deterministic_sum(expr: str) -> str:
    """Build a SQL sum that uses decimals so that the result is independent of row order."""
    return f"DOUBLE(sum(CAST({expr} AS DECIMAL(20, 18))))"


def _best_partners(
    ties: DataFrame, min_share: float, all_votes: int, least_surprise: float
) -> DataFrame:
    """Return the highest-scoring merge target `b` for each community `a` that has a significant one.

    `ties` holds the community-element memberships. b's share of a's edge weight is a weighted mean, over
    a's elements, of b's share of each element's other sets. The mean can reach `min_share` only if at least
    one membership does. Only these strong memberships generate candidate pairs, and an element has at most
    about 1 / `min_share` of them. Weak memberships are then joined for pairs that could still be significant.
    """
    volumes = materialize(
        ties.groupBy("community").agg(
            *named_columns(volume=_deterministic_sum("2 * sets / spread"))
        )
    )
    sources = ties.selectExpr(
        "community AS a",
        "element",
        "spread",
        "2 * sets / spread / (spread - 1) AS share",
    )
    targets = ties.selectExpr("community AS b", "element", "spread", "sets")
    is_strong = f"sets * {_MARGIN}D >= {min_share}D * (spread - 1)"
    strong = targets.filter(is_strong)
    weak = targets.filter(f"NOT ({is_strong})").drop("spread")
    votes_expr = _deterministic_sum("share * sets")
    squares_expr = _deterministic_sum("pow(share * sets, 2)")

    def filter_significant(
        pairs: DataFrame, votes_expr: str, squares_expr: str
    ) -> DataFrame:
        # `surprise` is a Poisson log-likelihood ratio. It increases with `votes` and decreases with `squares`.
        score_multiplier = f"least(try_divide(votes, squares), {MAX_DILUTION})"
        return (
            pairs.select("*", *named_columns(votes=votes_expr, squares=squares_expr))
            .filter(
                f"votes >= greatest({min_share}D * volume_a, {MIN_LIFT} * by_chance) AND by_chance > 0"
            )
            .select(
                "*",
                *named_columns(
                    surprise=f"{score_multiplier} * (votes * ln(votes / by_chance) - votes + by_chance)"
                ),
            )
            .filter(f"surprise >= {least_surprise}D")
        )

    max_weak_counts = weak.groupBy("element").agg(*named_columns(sets="max(sets)"))
    sources_with_weak = materialize(
        sources.join(materialize(max_weak_counts), "element")
    )
    pair_stats = (
        join_in_blocks(sources, strong, ["element"], size="spread", spread_by="a")
        .filter("a <> b")
        .groupBy("a", "b")
        .agg(*named_columns(strong_votes=votes_expr, strong_squares=squares_expr))
        .join(volumes.toDF("b", "volume_b"), "b")
        .join(volumes.toDF("a", "volume_a"), "a")
        .join(
            sources_with_weak.groupBy("a").agg(
                *named_columns(most_weak_votes=votes_expr)
            ),
            "a",
            "left",
        )
        .select(
            "*",
            *named_columns(
                by_chance=f"volume_a / greatest({all_votes} - volume_a, 1) * volume_b"
            ),
        )
    )
    pruned_pairs = filter_significant(
        pair_stats,
        f"(strong_votes + coalesce(most_weak_votes, 0)) * {_MARGIN}D",
        "strong_squares",
    )
    candidates = materialize(
        pruned_pairs.select(
            "a", "b", "strong_votes", "strong_squares", "volume_a", "by_chance"
        )
    )

    weak_totals = (
        candidates.join(sources_with_weak.drop("sets"), "a")
        .join(weak, ["b", "element"])
        .groupBy("a", "b")
        .agg(*named_columns(weak_votes=votes_expr, weak_squares=squares_expr))
    )
    significant_pairs = filter_significant(
        candidates.join(weak_totals, ["a", "b"], "left"),
        "strong_votes + coalesce(weak_votes, 0)",
        "strong_squares + coalesce(weak_squares, 0)",
    )
    return significant_pairs.groupBy("a").agg(
        *named_columns(b="max_by(b, struct(surprise, -b))")
    )
