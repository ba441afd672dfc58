"""Read landed files as streams and publish each micro-batch exactly once."""

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schema import Table
from tallyhouse.sources import files
from tallyhouse.sources.outputs import Location, OutputFolder, Version
from tallyhouse.sources.scratch import scratch_scope

# Maximum input size per micro-batch when processing a backlog. The session config can override the default.
BATCH_BYTES_SETTING = "spark.tallyhouse.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 16 * 2**30

# State is retained for the lifetime of its key, so store it on disk instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, landing_path: Location, table: Table) -> DataFrame:
    """Read a landed table's Parquet files as a stream, using the table's declared schema."""
    folder = os.fspath(landing_path).rstrip("/")
    if not files.exists(spark, f"{folder}/{table.name}.parquet"):
        raise FileNotFoundError(f"table '{table.name}' is missing from {folder}")
    # The file source requires a directory or a glob pattern; a glob also matches a single-file table.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder) + f"/{{{table.name}.parquet}}"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(table.landed_schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def without_redeliveries(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by key across micro-batches, keeping the first delivery.

    Spark shuffles all rows with the same key to one task, so each Arrow batch is deduplicated before
    the shuffle. This prevents a producer that keeps resending one row from stalling a micro-batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    stream: DataFrame,
    folder: OutputFolder,
    write_batch: Callable[[Version, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with a new output version and each batch's new or updated rows.

    Spark replays a batch that was in flight when the query stopped. The replay is skipped if its version
    was already published; otherwise, no output from the first attempt was ever visible.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if any(version.label == label for version in folder.versions()):
            # Stateful operators only commit their state once the batch has been computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), folder.publish(label) as version:
            write_batch(version, batch)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder.path}/_stream"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(stream.sparkSession):
        return writer.foreachBatch(publish_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings while a query starts."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
