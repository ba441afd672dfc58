"""Exact Jaccard set-similarity join that avoids an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.operators.groups import Groups
from tallyhouse.operators.pairs import join_in_blocks
from tallyhouse.sources.scratch import materialize

# An element is frequent if it occurs in more than this many sets. Affects performance only, not results.
FREQUENT_ELEMENT_THRESHOLD = 32


def find_similar_sets(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    min_shared: int = 1,
    frequency_cutoff: int = FREQUENT_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Find set pairs with a Jaccard similarity of at least `threshold`, given `set_id` and `element` rows.

    Returns `set_a` < `set_b`, their sizes `size_a` and `size_b` (at least `min_size`), the intersection
    size `shared` (at least `min_shared`), and the `similarity`.

    Candidate pairs are generated from rare elements, which bounds the pairs per input row. A frequent
    element would produce nearly a cross join, so it is only checked for candidates that could still
    reach the threshold. It generates candidates itself only for sets in which it and the more frequent
    elements could reach the threshold on their own (prefix filtering).
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )

    def meets_threshold(
        shared: str, size_a: str = "size_a", size_b: str = "size_b"
    ) -> str:
        return f"{shared} >= greatest({min_shared:d}, {literal(threshold)} * ({size_a} + {size_b} - ({shared})))"

    memberships = materialize(memberships.select("set_id", "element").distinct())
    sizes = materialize(
        memberships.groupBy("set_id")
        .agg(*named_columns(size="count(*)"))
        .filter(f"size >= {min_size:d}")
    )
    memberships = materialize(
        Groups.of(memberships, "element").with_totals(
            memberships.join(sizes, "set_id"), spread="count(*)"
        )
    )
    frequent_elements = memberships.filter(f"spread > {frequency_cutoff:d}")
    frequent_counts = frequent_elements.groupBy("set_id").agg(
        *named_columns(widespread="count(*)")
    )
    prefix_elements = (
        Groups.of(frequent_elements, "set_id")
        .ranked(frequent_elements, [desc("spread"), "element"])
        .filter(
            meets_threshold("position", "size", f"greatest(position, {min_size:d})")
        )
    )

    rare_elements = memberships.filter(f"spread BETWEEN 2 AND {frequency_cutoff:d}")
    matches = _candidate_pairs(rare_elements, counted=1).unionByName(
        _candidate_pairs(prefix_elements, counted=0)
    )
    pair_columns = ["set_a", "set_b", "size_a", "size_b"]
    candidates = matches.groupBy(pair_columns).agg(
        *named_columns(shared="sum(counted)")
    )
    for side in "ab":
        counts = frequent_counts.selectExpr(
            f"set_id AS set_{side}", f"widespread AS widespread_{side}"
        )
        candidates = candidates.join(counts, f"set_{side}", "left")
    max_shared = "shared + least(coalesce(widespread_a, 0), coalesce(widespread_b, 0))"
    candidates = materialize(
        candidates.filter(meets_threshold(max_shared)).select(*pair_columns, "shared")
    )

    return (
        candidates.unionByName(
            _common_elements(candidates, frequent_elements).select(
                *pair_columns, *named_columns(shared="1")
            )
        )
        .groupBy(pair_columns)
        .agg(*named_columns(shared="sum(shared)"))
        .filter(meets_threshold("shared"))
        .select("*", *named_columns(similarity="shared / (size_a + size_b - shared)"))
    )


def _candidate_pairs(memberships: DataFrame, counted: int) -> DataFrame:
    a, b = (
        memberships.selectExpr(
            "element", "spread", f"set_id AS set_{side}", f"size AS size_{side}"
        )
        for side in "ab"
    )
    joined = join_in_blocks(a, b, ["element"], size="spread", spread_by="set_a")
    return (
        joined.filter("set_a < set_b")
        .drop("element", "spread")
        .select("*", *named_columns(counted=str(counted)))
    )


def _common_elements(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per pair and shared element, by scanning the smaller set and probing the larger."""
    sides = named_columns(
        walked="if(size_a < size_b, set_a, set_b)",
        probed="if(size_a < size_b, set_b, set_a)",
    )
    return (
        pairs.select("*", *sides)
        .join(memberships.selectExpr("set_id AS walked", "element"), "walked")
        .join(
            memberships.selectExpr("set_id AS probed", "element"),
            ["probed", "element"],
            "left_semi",
        )
    )
