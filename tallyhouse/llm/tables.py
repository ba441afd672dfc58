"""Shared DataFrame helpers for the corpus operators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

MAX_LABELS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def utf8(name: str = "text") -> Column:
    """Cast a column to UTF-8 bytes aliased as `text`, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary").alias("text")


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in `excluded`, quoting their names to handle special characters."""
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Mark `results` as the build side of a shuffle hash join with the texts.

    Results are the smaller side but grow with the corpus, so they are never broadcast. A hash join also
    avoids sorting the texts.
    """
    return results.hint("shuffle_hash")


def join_results(
    df: DataFrame, results: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Left join `results` onto `df`. Result columns replace any existing columns with the same names."""
    result_cols = [name for name in results.columns if name != join_key]
    input_cols = columns_except(df, *result_cols)
    return (
        df.select(input_cols)
        .join(hint_shuffle_hash(results), join_key, "left")
        .select(*input_cols, *result_cols)
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the maximum `content_col` value for each id. Rows with a null id are all kept."""
    non_null_df = df.filter(col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    record = struct(*columns_except(df))
    deduped = non_null_df.groupBy(id_col).agg(
        max_by(record, struct(content_col, to_json(record))).alias("chosen")
    )
    return deduped.select("chosen.*").union(df.filter(col(id_col).isNull()))


@dataclass(frozen=True)
class SampleLimits:
    """The maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


def balanced_sample(df: DataFrame, limits: SampleLimits) -> list[tuple[object, bytes]]:
    """Sample distinct `(label, text)` pairs within `limits`, in a pseudo-random order that depends only on the data.

    `df` must have `id`, `label` and binary `text` columns. Labels get equal quotas, and a rare label's
    unused quota is redistributed to the others. Texts are never truncated.
    """
    spark = df.sparkSession
    label_counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a model can tell at most {MAX_LABELS} labels apart")
    if not label_counts:
        return []
    label_size = create_map(*(lit(value) for row in label_counts for value in row))[
        col("label")
    ]
    hashed_df = df.select(
        "label", "text", xxhash64("id", "label", "text").alias("ticket")
    )
    expected_rank = ((col("ticket") / 2.0**64 + 0.5) * label_size).alias("rank")
    candidates = hashed_df.select(expected_rank, "ticket", octet_length("text")).filter(
        col("rank") <= limits.rows
    )

    sampled_hashes = []
    remaining_bytes = limits.text_bytes
    for _, row_hash, size in (
        candidates.orderBy("rank", "ticket").limit(limits.rows).collect()
    ):
        if size <= remaining_bytes:
            sampled_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = spark.range(1).select(
        explode(from_json(lit(str(sampled_hashes)), "array<long>")).alias("ticket")
    )
    sample = (
        hashed_df.join(broadcast(sample_keys), "ticket", "left_semi")
        .distinct()
        .collect()
    )
    return list(
        dict.fromkeys(
            (row.label, bytes(row.text))
            for row in sorted(sample, key=lambda row: row.ticket)
        )
    )
