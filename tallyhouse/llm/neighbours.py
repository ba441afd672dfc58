"""Approximate nearest neighbour search by inner product, using multiprobe LSH with exact reranking."""

from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm.multiprobe import HashTables
from tallyhouse.llm.tables import deduplicate_by_id
from tallyhouse.llm.tasks import prepare_session
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_result

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
_NORM = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
_NARROWEST, _WIDEST = 2.0**-6, 2.0**10


@dataclass(frozen=True)
class MultiProbeConfig:
    """LSH index settings. The slot width is tuned on at most `tuning_queries` queries against all vectors."""

    tables: int = 32
    lines: int = 16
    probes: int = 64
    target_recall: float = 0.96
    tuning_queries: int = 200
    seed: int = 0
    # Maximum number of vector and query elements per task. These do not affect the result.
    shard_values: int = 1 << 20
    block_values: int = 1 << 20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    probing: MultiProbeConfig = MultiProbeConfig(),
) -> DataFrame:
    """Return each query's approximate top `count` vectors by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `embedding` columns, and a query never matches the vector with its own id.
    Every vector is indexed. The index is sharded by id, which spreads skewed buckets across all shards,
    and each query block probes every shard. Bucket sizes are not capped. The slot width is the smallest at
    which sampled queries reach `target_recall` against brute force; the measured recall is returned as
    `sampled_recall`. Queries with too few candidates fall back to brute force.

    Scores are exact, in double precision, and ties go to the smaller id. Rows with a null id are ignored, as
    are vectors that are null, empty, zero or contain a null or non-finite element. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the maximum embedding. Empty input returns no rows.
    """
    prepare_session(vectors.sparkSession)
    return materialize_result(_search, vectors, queries, count, probing)


def _search(
    vectors: DataFrame, queries: DataFrame, count: int, probing: MultiProbeConfig
) -> DataFrame:
    vectors = _valid_vectors(vectors)
    queries = _valid_vectors(queries)
    dimensions = vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 1
    grid = _TileGrid(vectors, dimensions, count, probing)
    tables, recall = _fit_tables(grid, queries)

    results = materialize(grid.search(queries, tables))
    complete_ids = results.filter(col("rank") == count).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
    if not fallback_queries.isEmpty():
        results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        ).union(grid.search(fallback_queries, None))
    return results.withColumn("sampled_recall", lit(recall))


def _valid_vectors(df: DataFrame) -> DataFrame:
    return materialize(
        deduplicate_by_id(
            df.select("vec_id", "embedding"), "vec_id", "embedding"
        ).filter(_IS_VALID_VECTOR)
    )


@dataclass(frozen=True)
class _TileGrid:
    """Cogroups every vector shard with every query block."""

    vectors: DataFrame
    dimensions: int
    count: int
    probing: MultiProbeConfig

    def search(self, queries: DataFrame, tables: HashTables | None) -> DataFrame:
        """Return the top `count` LSH candidates per query, or search by brute force if `tables` is None."""
        spark = queries.sparkSession
        dimensions = self.dimensions
        count = self.count
        num_shards = self.vectors.count() * dimensions // self.probing.shard_values + 1
        num_blocks = queries.count() * dimensions // self.probing.block_values + 1

        def group_by_tile(
            df: DataFrame,
            hash_col: str,
            num_splits: int,
            explode_col: str,
            num_replicas: int,
        ) -> GroupedData:
            hashed_df = df.withColumn(hash_col, pmod(F.hash("vec_id"), lit(num_splits)))
            replicated_df = hashed_df.withColumn(
                explode_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return replicated_df.repartition(
                get_shuffle_partitions(spark), "shard", "block"
            ).groupBy("shard", "block")

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _top_k_in_tile(shard, block, tables, dimensions, count)

        sides = group_by_tile(
            self.vectors, "shard", num_shards, "block", num_blocks
        ), group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        tile_results = GroupedData.cogroup(*sides).applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return tile_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= count)


def _top_k_in_tile(
    shard: pa.Table,
    block: pa.Table,
    tables: HashTables | None,
    dimensions: int,
    count: int,
) -> pa.Table:
    ids, vectors = _to_ids_and_matrix(shard.sort_by("vec_id"), dimensions)
    query_ids, queries = _to_ids_and_matrix(block, dimensions)
    candidates = (
        tables.candidates(vectors, queries)
        if tables and len(ids)
        else repeat(np.arange(len(ids)))
    )
    # Prefilter in float32, dropping only candidates that miss the cutoff by more than the rounding error bound.
    vectors_f32 = (vectors / np.linalg.norm(vectors, axis=1).max(initial=0)).astype(
        np.float32
    )
    tolerance = 2 * (dimensions + 2) * np.finfo(np.float32).eps
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, rows in zip(query_ids, queries, candidates, strict=False):
        rows = rows[ids[rows] != query_id]
        if len(rows) > count:
            approx_scores = vectors_f32.take(rows, axis=0) @ (
                query / np.linalg.norm(query)
            ).astype(np.float32)
            rows = rows[
                approx_scores >= np.partition(approx_scores, -count)[-count] - tolerance
            ]
        # Unlike matmul, einsum rounds identical vectors the same way at any row position, which preserves ties.
        scores = np.einsum("vd,d->v", vectors[rows], query)
        top_k = np.argsort(-scores, kind="stable")[:count]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _to_ids_and_matrix(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    embeddings = table["embedding"].combine_chunks()
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy().astype(np.int64), matrix


def _fit_tables(grid: _TileGrid, queries: DataFrame) -> tuple[HashTables, float]:
    """Binary search for the smallest slot width that reaches the target recall on sampled queries."""
    probing = grid.probing
    largest_norm = grid.vectors.selectExpr(f"max({_NORM})").first()[0] or 1.0
    tables = HashTables.draw(
        grid.dimensions,
        largest_norm,
        probing.tables,
        probing.lines,
        probing.probes,
        probing.seed,
    )

    sample = materialize(
        queries.orderBy(xxhash64("vec_id")).limit(probing.tuning_queries)
    )
    ground_truth = broadcast(grid.search(sample, None).select("query_id", "vec_id"))
    pairs = grid.vectors.join(ground_truth, "vec_id").toArrow()
    if not len(pairs):
        return tables, 1.0
    sample_ids, sample_vectors = _to_ids_and_matrix(
        sample.toArrow().sort_by("vec_id"), grid.dimensions
    )
    query_indices = np.searchsorted(sample_ids, pairs["query_id"].to_numpy())
    neighbours = _to_ids_and_matrix(pairs, grid.dimensions)[1]

    def compute_recall(width: float) -> float:
        trial_tables = replace(tables, width=width)
        probes = trial_tables.probe_keys(sample_vectors)
        buckets = trial_tables.bucket_keys(neighbours)
        hits = [
            (probes[query_indices, table] == buckets[:, table, None]).any(axis=1)
            for table in range(probing.tables)
        ]
        return float(np.any(hits, axis=0).mean())

    low, high = _NARROWEST, _WIDEST
    while high > 1.02 * low:
        mid = (low * high) ** 0.5
        if compute_recall(mid) >= probing.target_recall:
            high = mid
        else:
            low = mid
    return replace(tables, width=high), compute_recall(high)
