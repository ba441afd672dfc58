"""Spark session setup with the settings that the jobs are tuned for.

The jobs return the same results on any session. These settings only improve performance or tidy the output.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions (e.g. a best seller or a busy store) even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and limits each task to roughly `ROWS_PER_TASK` rows.

    AQE sizes tasks by compressed bytes, which greatly underestimates the memory needed for narrow rows.
    """
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))
