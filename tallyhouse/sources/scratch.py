"""Materialize intermediate results on the cluster's shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallyhouse/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, into a scratch table that lasts until the application or `scratch_scope` ends.

    A table is used instead of `checkpoint()` because it gives Spark accurate size statistics for choosing
    broadcast joins. A checkpoint keeps the size estimate of its source plan, which can be too low,
    and which grows without bound when a loop joins checkpoints to each other.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression="zstd")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if scope := _current_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(func: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `func(*args)`, then delete the intermediate scratch tables it created."""
    with ExitStack() as intermediate_scope:
        with _use_scope(intermediate_scope):
            result = func(*args)
        return materialize(result)


@contextmanager
def loop_steps() -> Iterator[Callable[..., DataFrame]]:
    """Yield a `materialize_result` for loops. Each table is deleted once the next is written, and the last on exit."""
    with ExitStack() as previous_scope:

        def materialize_step(
            func: Callable[..., DataFrame], *args: object
        ) -> DataFrame:
            with _use_scope(ExitStack()) as step_scope:
                result = materialize_result(func, *args)
            previous_scope.close()
            previous_scope.push(step_scope)
            return result

        yield materialize_step


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block when it exits. Intended for long-running applications."""
    with ExitStack() as scope, _use_scope(scope):
        yield


@contextmanager
def _use_scope(scope: ExitStack) -> Iterator[ExitStack]:
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
