"""Utilities for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets
from tallyhouse.llm.tables import columns_except
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096

# Applied only if not already set on the session. Neither setting affects results.
DEFAULT_SETTINGS = {
    # Text lengths vary too much for a row limit alone to bound the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Every step materializes its output, so its shuffle files can be deleted to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Batches = Iterator[pa.RecordBatch]
_initialised_contexts = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Apply the default settings and ship this library to the executors once per application."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if spark.sparkContext not in _initialised_contexts:
        fs, folder = files.resolve_hadoop_path(spark, new_scratch_path(spark, "code"))
        path = f"{fs.makeQualified(folder).toString()}/tallyhouse-{uuid4().hex}.zip"
        stream = fs.create(files.resolve_hadoop_path(spark, path)[1], False)
        stream.write(_zip_library())
        stream.close()
        fs.deleteOnExit(folder)
        spark.sparkContext.addPyFile(path)
        _initialised_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    def add_entry(entry: Traversable, name: str) -> None:
        if entry.is_dir():
            for child in entry.iterdir():
                add_entry(child, f"{name}/{child.name}")
        elif name.endswith(".py"):
            archive.writestr(name, entry.read_bytes())

    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        add_entry(resources.files("tallyhouse"), "tallyhouse")
    return buffer.getvalue()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, so that tasks can open it."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def open_storage(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and a path within it, for use inside tasks."""
    if path.startswith("file:"):
        return FileSystem.from_uri("/" + path.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def annotate(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to slices of `inputs`, sized by the first input."""
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.concat_arrays(
            [_to_batch(result, arrow_schema).to_struct_array() for result in results]
        )

    # Wrap the UDF in a generator so it runs once per row, even if its columns are filtered or reused downstream.
    output_columns = inline(array(arrow_udf(compute_in_slices, output_schema)(*inputs)))
    return df.select(*columns_except(df, *output_schema.names), output_columns)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield one sequence of columns per output batch."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (_to_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def map_shards(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to key-sorted shards of about `shard_bytes`, never splitting a key across shards.

    Unlike a grouped map UDF, this processes thousands of small groups per call. The caller must
    ensure that no single key has a large group.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df,
        lambda batches: map(func, _iter_shards(batches, key, shard_bytes)),
        schema,
    )


def _iter_shards(batches: Batches, key: str, shard_bytes: int) -> Batches:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        offsets = run_offsets(batch[key].to_numpy())
        shards = list(
            _slices_from_offsets(
                offsets, max(1, shard_bytes * len(batch) // batch.nbytes), len(offsets)
            )
        )
        for shard in shards[:-1]:
            yield batch[offsets[shard.start] : offsets[shard.stop]]
        pending = [batch[offsets[shards[-1].start] :]]
    yield from pending


def iter_slices(column: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a text or list column, each a single row or at most `max_size` in total length."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return _slices_from_offsets(
        lengths_to_offsets(lengths.fill_null(0).to_numpy()), max_size, SLICE_ROWS
    )


def slice_batches(batches: Batches, max_size: int = SLICE_BYTES) -> Batches:
    """Split batches into slices bounded by the size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_size)
    )


def _slices_from_offsets(
    offsets: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def _to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
