"""Deterministic random sampling of DataFrames.

Results depend only on the seed and the row keys, never on row order or partitioning. For per-row
random values, see `functions.draws`.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.draws import RandomDraws
from tallyhouse.operators.ranking import Ordering, ranked, top_per_group

MAX_TOP_K_ROWS = 100_000


def _sample_size_expr(fraction: float, count_expr: str) -> str:
    """Build SQL for floor(fraction * count), using decimals because 0.29 * 100 < 29 in binary floating point."""
    return f"CAST(floor({literal(fraction)} * {count_expr}) AS BIGINT)"


def _random_order(draws: RandomDraws) -> Ordering:
    return [expr(draws.ticket("shuffle")), *draws.key]


def with_random_position(df: DataFrame, draws: RandomDraws) -> DataFrame:
    """Add each row's `position` in a random order, and the `row_count`."""
    return ranked(df, _random_order(draws))


def draw_exactly(
    df: DataFrame, fraction: float, draws: RandomDraws, cap: int | None = None
) -> DataFrame:
    """Sample exactly min(floor(fraction * n), cap) of the n rows without replacement, numbered by `draw_no`."""
    size = df.selectExpr(_sample_size_expr(fraction, "count(*)")).first()[0]
    size = max(0, size if cap is None else min(size, cap))
    # Small samples use a per-partition top-k, so only the selected rows are sorted and materialized.
    candidates = (
        df.orderBy(*_random_order(draws)).limit(size) if size <= MAX_TOP_K_ROWS else df
    )
    return (
        with_random_position(candidates, draws)
        .filter(f"position <= {size}")
        .select(*named_columns(draw_no="position"), *df.columns)
    )


def sample_k_per_group(
    df: DataFrame, group_by: str, k: int, draws: RandomDraws
) -> DataFrame:
    """Sample min(k, group size) rows per group without replacement, adding `draw_no` and `group_size`."""
    sampled_df = top_per_group(
        df, [group_by], [expr(draws.ticket("pick")), *draws.key], k
    )
    sizes = df.groupBy(group_by).agg(*named_columns(group_size="count(*)"))
    return sampled_df.withColumnRenamed("position", "draw_no").join(sizes, group_by)


def with_cohorts(
    df: DataFrame, shares: Sequence[float], draws: RandomDraws
) -> DataFrame:
    """Assign a random 1-based `cohort`: exactly floor(share * n) rows per share, with the rest in a final cohort."""
    bounds = accumulate(
        (_sample_size_expr(share, "row_count") for share in shares),
        lambda acc, size: f"{acc} + {size}",
    )
    cohort = " + ".join(["1", *(f"if(position > {bound}, 1, 0)" for bound in bounds)])
    return with_random_position(df, draws).select(
        *df.columns, *named_columns(cohort=cohort)
    )


class ParentPool(NamedTuple):
    """A sampling pool of the first `share` of the ranked parents, selected in proportion to `weight`."""

    weight: float
    share: float = 1


def with_random_parent(
    df: DataFrame,
    parents: DataFrame,
    draws: RandomDraws,
    label: str,
    pools: Sequence[ParentPool] = (ParentPool(1),),
) -> DataFrame:
    """Join each row to a random parent by selecting a pool by weight, then sampling uniformly within it.

    `parents` must be numbered by `ranked` or `with_random_position`. Each row uses a random position as its
    join key, so `parents` can be as large as `df`. Every pool has at least one parent; if `parents` is empty,
    the parent columns are null.
    """
    first_row = parents.select("row_count").first()
    parent_count = str(first_row.row_count if first_row else 1)
    positions = [
        draws.integer(
            label, 1, f"greatest(1, {_sample_size_expr(pool.share, parent_count)})"
        )
        for pool in pools
    ]
    pool_index = draws.weighted(
        f"{label} pool", {index: pool.weight for index, pool in enumerate(pools)}
    )
    assigned_df = df.select(
        "*", *named_columns(_drawn=f"array({', '.join(positions)})[{pool_index}]")
    )
    parents_by_position = parents.withColumnRenamed("position", "_drawn").drop(
        "row_count"
    )
    return assigned_df.join(parents_by_position, "_drawn", "left").drop("_drawn")
