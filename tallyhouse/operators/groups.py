"""Skew-aware windows and lookup joins that distribute hot keys across multiple tasks.

Adaptive query execution (AQE) handles a skewed join of two plain tables, but cannot split a window or
a join against an unmaterialized aggregate. For those, `Groups` detects hot keys by sampling and processes
them separately. Without hot keys it uses a regular window or join. Sampling affects only the query plan,
never the results.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number

from tallyhouse.functions.columns import named_columns
from tallyhouse.operators.ranking import Ordering, ranked
from tallyhouse.session import get_shuffle_partitions, estimate_task_count
from tallyhouse.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 30

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Groups:
    """A grouping key, the hashes of its hot values, and statistics collected during skew detection.

    `rough_count` estimates the total row count (0 if the sample is too small). `is_unique` is true only if verified.
    """

    key: tuple[str, ...]
    hot: tuple[int, ...] = ()
    rough_count: int = 0
    is_unique: bool = False

    @classmethod
    def of(cls, df: DataFrame, *key: str) -> "Groups":
        """Detect hot keys, meaning those with more rows than an average shuffle partition.

        There are fewer hot keys than partitions. Pass the cheapest DataFrame that reflects the key distribution.
        """
        return cls.of_each(df, [key])[key]

    @classmethod
    def of_each(
        cls, df: DataFrame, keys: Iterable[tuple[str, ...]], row_id: str | None = None
    ) -> dict[tuple[str, ...], "Groups"]:
        """Detect skew for several grouping keys in a single pass.

        If one of the keys is an id column, pass it as `row_id` to compute `is_unique` in the same pass.
        """
        keys, num_partitions = list(dict.fromkeys(keys)), get_shuffle_partitions(
            df.sparkSession
        )
        keys_df = df.select(sorted(set().union(*keys)))
        observation = Observation()
        # The trailing NULL is counted once per row, which gives the sample size.
        hashes = f"{', '.join(map(_hash_expr, keys))}, NULL"
        counts = (
            _count_sample_and_ids(keys_df, hashes, row_id, observation)
            if row_id
            else _count_sample(keys_df, hashes)
        )
        top_counts = (
            counts.filter(f"count > {MIN_SAMPLED_ROWS}")
            .orderBy(desc("count"))
            .take(len(keys) * num_partitions + 1)
        )
        sample_size = top_counts[0]["count"] if top_counts else 0
        hot_keys = sorted(
            (index, key_hash)
            for index, key_hash, size in top_counts
            if size > sample_size / num_partitions
        )
        groups_by_key = {
            key: cls(
                key,
                tuple(key_hash for index, key_hash in hot_keys if index == key_index),
                rough_count=round(sample_size / SAMPLE_FRACTION),
                is_unique=key == (row_id,) and observation.get["repeated"] == 0,
            )
            for key_index, key in enumerate(keys)
        }
        for key in (key for key in keys if groups_by_key[key].hot):
            log.info(
                "spreading out %d hot group(s) of %s",
                len(groups_by_key[key].hot),
                ", ".join(key),
            )
        return groups_by_key

    def split_by(self, df: DataFrame, *extra_columns: str) -> "Groups":
        """Extend the grouping key with extra columns, resampling only if the current key is skewed."""
        return (
            Groups.of(df, *self.key, *extra_columns)
            if self.hot
            else Groups((*self.key, *extra_columns))
        )

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "inner",
        *,
        yields: int = 0,
    ) -> DataFrame:
        """Join each row to its group's row in `lookup_df`; `how` must be "inner" or a left join type.

        Hot keys are salted using the `spread_by` columns. If the result will be exploded, pass the
        expected row count after the explode as `yields` to scale the join's parallelism.
        """
        join_keys = [*self.key, "_salt"] if self.hot else list(self.key)
        if self.hot:
            df, lookup_df = self.salted(df, lookup_df, spread_by)
        return (
            (_repartition_by_key(df, join_keys, yields) if yields else df)
            .join(lookup_df, join_keys, how)
            .drop("_salt")
        )

    @contextmanager
    def repeated_lookup(
        self, df: DataFrame, spread_by: str
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable inner `lookup` that shuffles and caches `df` once, then shuffles only the lookup side.

        Pass a materialized table so that partitions are cheap to recompute after executor loss.
        """
        num_tasks = estimate_task_count(df.sparkSession, df.count())
        join_keys = [*self.key, "_salt"] if self.hot else list(self.key)
        salted_df, _ = self.salted(df, df, spread_by)
        cached_df = salted_df.repartition(num_tasks, *join_keys).persist(
            StorageLevel.DISK_ONLY
        )

        def lookup(lookup_df: DataFrame) -> DataFrame:
            _, replicated_df = self.salted(df, lookup_df, spread_by)
            return cached_df.join(
                replicated_df.repartition(num_tasks, *join_keys).hint("shuffle_hash"),
                join_keys,
            ).drop("_salt")

        try:
            # Spark only uses a cache's partitioning once the cache is populated.
            cached_df.count()
            yield lookup
        finally:
            cached_df.unpersist()

    def salted(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add a hash-based `_salt` to hot keys in `df`, and replicate their `lookup_df` rows for each salt."""
        if not self.hot:
            return df.withColumn("_salt", lit(0)), lookup_df.withColumn("_salt", lit(0))
        num_salts = get_shuffle_partitions(df.sparkSession)
        # Equal numbers of different types hash differently, and both sides must agree on which keys are hot.
        lookup_df = lookup_df.withColumns(
            {name: col(name).try_cast(df.schema[name].dataType) for name in self.key}
        )
        salted_df = df.select(
            "*",
            *named_columns(
                _salt=f"if({self._is_hot}, pmod(hash({spread_by}), {num_salts}), 0)"
            ),
        )
        replicated_df = lookup_df.select(
            "*",
            *named_columns(
                _salt=f"explode(sequence(0, if({self._is_hot}, {num_salts - 1}, 0)))"
            ),
        )
        return salted_df, replicated_df

    def gather(self, df: DataFrame, estimated_rows: int = 0) -> DataFrame:
        """Repartition by the key once so that downstream operations on that key avoid a shuffle.

        If the key is skewed, return `df` unchanged so that partial aggregation runs before the shuffle.
        Pass `estimated_rows` to scale downstream parallelism with the data size.
        """
        return df if self.hot else _repartition_by_key(df, self.key, estimated_rows)

    def with_totals(self, df: DataFrame, **aggregates: str) -> DataFrame:
        """Add group-level aggregates to every row, such as ``weight="sum(line_total)"``."""
        over_clause = f"OVER (PARTITION BY {', '.join(self.key)})"
        window_columns = named_columns(
            **{name: f"{expr} {over_clause}" for name, expr in aggregates.items()}
        )
        if not self.hot:
            return df.select("*", *window_columns)
        # The input is read three times, and the hot-key filter must not be pushed down into upstream joins.
        df = materialize(df)
        hot_df = df.filter(self._is_hot).select(
            "*", *named_columns(_group=self._packed_key)
        )
        # Safe to broadcast: one row per hot key, so fewer rows than shuffle partitions.
        hot_totals = broadcast(
            hot_df.groupBy("_group").agg(*named_columns(**aggregates))
        )
        non_hot_df = df.filter(f"NOT {self._is_hot}").select("*", *window_columns)
        return non_hot_df.unionByName(hot_df.join(hot_totals, "_group").drop("_group"))

    def ranked(
        self, df: DataFrame, order_by: Ordering, sums: Sequence[str] = ()
    ) -> DataFrame:
        """Add the same columns as `ranking.ranked`, computed within each group."""
        group_window = Window.partitionBy(*self.key)
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_columns = [
            row_number().over(running_window).cast("long").alias("position"),
            count("*").over(group_window).alias("row_count"),
            *[F.sum(x).over(running_window).alias(f"running_{x}") for x in sums],
            *[F.sum(x).over(group_window).alias(f"total_{x}") for x in sums],
        ]
        if not self.hot:
            return df.select("*", *window_columns)
        non_hot_df = df.filter(f"NOT {self._is_hot}").select("*", *window_columns)
        return non_hot_df.unionByName(
            ranked(df.filter(self._is_hot), order_by, sums, series=self._packed_key)
        )

    @property
    def _is_hot(self) -> str:
        return f"({_hash_expr(self.key)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hot)}))"

    @property
    def _packed_key(self) -> str:
        """The key as a non-null struct expression, so that rows with a null key also form a group."""
        return f"struct({', '.join(self.key)})"


def _count_sample(df: DataFrame, hashes: str) -> DataFrame:
    """Count the values of each expression in `hashes` over a sample. `key_no` is the expression's 0-based index."""
    values = df.sample(SAMPLE_FRACTION, seed=0).selectExpr(
        f"posexplode(array({hashes})) AS (key_no, value)"
    )
    return values.groupBy("key_no", "value").count()


def _count_sample_and_ids(
    df: DataFrame, hashes: str, row_id: str, observation: Observation
) -> DataFrame:
    """Like `_count_sample`, but also count *all* ids (`key_no` -1) and report duplicates in the `repeated` metric."""
    values = (
        df.selectExpr("*", f"rand(0) < {SAMPLE_FRACTION} AS _sampled")
        .selectExpr(
            f"posexplode(if(_sampled, array({row_id}, {hashes}), array({row_id}))) AS (place, value)"
        )
        .selectExpr("place - 1 AS key_no", "value")
    )
    duplicates = values.groupBy("key_no", "value").count().filter("count > 1")
    return duplicates.observe(
        observation, *named_columns(repeated="count_if(key_no < 0)")
    ).filter("key_no >= 0")


def _repartition_by_key(
    df: DataFrame, key: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by key, letting Spark pick the partition count only if `estimated_rows` fits in one task per core."""
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, estimated_rows)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*key)
    # With fewer partitions than the session's shuffle setting, a join would trigger another shuffle.
    return df.repartition(max(num_tasks, get_shuffle_partitions(spark)), *key)


def _hash_expr(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"
