"""Distributed row numbers and running sums that avoid sorting an entire table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import array_literal, named_columns
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

Ordering = Sequence[str | Column]

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 16

_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def ranked(
    rows: DataFrame, order_by: Ordering, sums: Sequence[str] = (), series: str = "0"
) -> DataFrame:
    """Assign global row numbers in the given order.

    Adds `position` (consecutive, from 1) and `row_count`, plus `running_x` (including the current row)
    and `total_x` for each column `x` in `sums`. The summed columns must not contain nulls.

    Rows are range-partitioned, numbered within each partition, and offset by the totals of the
    preceding partitions. Partition boundaries come from a sample, so the partitions are
    materialized to keep them stable across task retries.

    `series` restarts the numbering for each value of a non-null, *low-cardinality* expression.
    The broadcast has one row per partition plus one per series. For many groups, see `Groups.ranked`.
    """
    ordering = ["_series", *order_by]
    partitioned_df = materialize(
        rows.select("*", *named_columns(_series=series))
        .repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .select(
            "*",
            *named_columns(
                _slice="spark_partition_id()", _row="monotonically_increasing_id()"
            ),
        )
    )

    series_window = "OVER (PARTITION BY _series)"
    preceding_window = "OVER (PARTITION BY _series ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_window = (
        "OVER (PARTITION BY _series, _slice ORDER BY _row ROWS UNBOUNDED PRECEDING)"
    )
    offsets = (
        partitioned_df.groupBy("_series", "_slice")
        .agg(
            *named_columns(
                _first_row="min(_row)",
                _rows="count(*)",
                **{x: f"sum({x})" for x in sums},
            )
        )
        .select(
            "_series",
            "_slice",
            *named_columns(
                _shift=f"coalesce(sum(_rows) {preceding_window}, 0) - _first_row",
                row_count=f"sum(_rows) {series_window}",
            ),
            *named_columns(
                **{
                    f"_before_{x}": f"coalesce(sum({x}) {preceding_window}, 0)"
                    for x in sums
                }
            ),
            *named_columns(**{f"total_{x}": f"sum({x}) {series_window}" for x in sums}),
        )
    )
    return partitioned_df.join(broadcast(offsets), ["_series", "_slice"]).select(
        *rows.columns,
        *named_columns(position="_row + _shift + 1"),
        "row_count",
        *named_columns(
            **{f"running_{x}": f"_before_{x} + sum({x}) {running_window}" for x in sums}
        ),
        *[f"total_{x}" for x in sums],
    )


def range_partition_id(keys: DataFrame) -> Column:
    """Build a range id that is non-decreasing in the key, with a few ranges per shuffle partition.

    The key is all columns of `keys`, in ascending order. Boundaries come from a sample whose size depends
    only on the partition count. They are embedded as literals, so they are stable across task retries.
    """
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(keys.sparkSession)
    key = struct(*keys.columns)
    sample = keys.sample(
        min(1.0, SAMPLES_PER_RANGE * num_ranges / max(keys.count(), 1)), seed=0
    )
    quantiles = F.filter(
        sort_array(collect_list(key)),
        lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0,
    )
    [bounds_json] = sample.agg(
        to_json(quantiles, _MICROSECOND_TIMESTAMP_FORMATS)
    ).first()
    bounds = from_json(
        lit(bounds_json), ArrayType(keys.schema), _MICROSECOND_TIMESTAMP_FORMATS
    )
    search_steps = lit([2**power for power in reversed(range(num_ranges.bit_length()))])
    return aggregate(
        search_steps,
        lit(0),
        lambda acc, step: when(
            try_element_at(bounds, acc + step) <= key, acc + step
        ).otherwise(acc),
    )


def with_running_counts(
    rows: DataFrame,
    order_by: Sequence[str],
    range_id: Column,
    counts: Mapping[str, str],
) -> tuple[DataFrame, dict[str, int]]:
    """Add a running sum for each non-negative, non-null expression in `counts`, and also return the totals.

    `range_id` is a `range_partition_id` over the `order_by` columns. Unlike `ranked`, this computes, shuffles
    and writes the rows only once and returns a plain scan, which suits expensive inputs that feed many tables.
    """
    running_window = f"OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    local_sums = named_columns(
        **{name: f"sum({count}) {running_window}" for name, count in counts.items()}
    )
    materialized_df = materialize(
        rows.withColumn("_range", range_id).select("*", *local_sums)
    )

    range_totals = materialized_df.groupBy("_range").agg(
        *named_columns(**{name: f"max({name})" for name in counts})
    )
    by_range = {row["_range"]: row for row in range_totals.collect()}
    global_sums, totals = {}, {}
    for name in counts:
        sizes = (
            by_range[index][name] if index in by_range else 0
            for index in range(max(by_range, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(sizes, initial=0)
        global_sums[name] = expr(f"{name} + {array_literal(offsets)}[_range]")
    return materialized_df.withColumns(global_sums).drop("_range"), totals


def with_least_so_far(
    rows: DataFrame, column: str, count: int, window: WindowSpec
) -> DataFrame:
    """Add `least_so_far`, a sorted array of the `count` smallest non-null values in the window up to the current row.

    Each rank is a running minimum. The larger of the current value and that minimum becomes the
    candidate for the next rank, so no row needs to store more than `count` values.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    rank_columns = [f"_least_{n}" for n in range(count)]
    df, candidate = rows, col(column)
    for rank_column in rank_columns:
        df = df.withColumn(rank_column, F.min(candidate).over(preceding_window))
        candidate = when(
            isnotnull(column) & isnotnull(rank_column), greatest(column, rank_column)
        )
    smallest_values = F.slice(
        sort_array(array_compact(array(column, *rank_columns))), 1, count
    )
    return df.withColumn("least_so_far", smallest_values).drop(*rank_columns)


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    For limits up to 1,000, Spark applies the group limit within each input partition before the shuffle,
    so even a very large group sends only a few rows per partition to the task that ranks it.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {limit:d}")
