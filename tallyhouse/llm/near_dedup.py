"""Near-duplicate clustering with similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. A bucket can hold a large part of the corpus,
so these steps preserve its connectivity without enumerating all of its pairs:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each bucket member with the bucket's most central member. This connects most components.
3. In buckets that still span several components, prune members with too many exclusive shingles to
   reach the threshold. This eliminates buckets caused only by shared boilerplate.
4. Compare each remaining member outside the bucket's largest component with all others, in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import offsets_to_row_indices, run_offsets
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.sketches import band_keys, shingle_sets, similarity_sketches
from tallyhouse.llm.tables import (
    join_results,
    deduplicate_by_id,
    hint_shuffle_hash,
    utf8,
)
from tallyhouse.llm.tasks import Batches, map_partitions, map_shards, slice_batches
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.scratch import materialize, materialize_result

# Fixed cost per document on top of its shingle count, so that tiles of tiny documents are also bounded.
_ROW_OVERHEAD = 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The defaults miss an 80% similar pair three times in a million."""

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    # Approximate number of shingles on each side of a comparison tile. Does not affect the result.
    tile_load: int = 250_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's minimum id) and `kept` (true for that id).

    Each document is represented by its set of shingles: word n-grams split on ASCII whitespace, with A to Z
    lowercased. A text shorter than one n-gram has a single shingle. Two documents are linked if the Jaccard
    similarity of their full sets is greater than or equal to `similarity.percent`.

    Null or blank texts have an empty set and no links. Rows with a null id are not compared: they are kept,
    with null in the other two columns. Rows are deduplicated by id, keeping the maximum text value.
    Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), utf8())
    clustered_df = join_results(docs, materialize_result(_group, texts, similarity))
    return clustered_df.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def _group(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    sketched = materialize(
        map_partitions(texts, partial(_sketch_batches, similarity), schema)
    )
    representatives = materialize(
        sketched.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    members = materialize_result(
        _bucket_members,
        sketched.join(representatives, expr("doc_id = node"), "left_semi"),
    )
    candidates = materialize(_get_member_texts(members, texts))

    groups = connected_components(
        _verify_candidates(_star_tiles(members, similarity), candidates, similarity)
    )
    tiles = materialize_result(
        _remaining_tiles, members, groups, candidates, similarity
    )
    if not tiles.isEmpty():
        groups = connected_components(
            _verify_candidates(tiles, candidates, similarity).union(groups)
        )

    doc_nodes = sketched.join(representatives, "digest", "left").withColumn(
        "node", coalesce("node", "doc_id")
    )
    component_id = coalesce("component", "node").alias("component_id")
    return doc_nodes.join(groups, "node", "left").select(
        "doc_id", "n_shingles", component_id
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        hint_shuffle_hash(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _sketch_batches(similarity: SimilarityConfig, batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        sets = shingle_sets(Texts.of(batch["text"]), similarity.shingle_words)
        keys = band_keys(
            similarity_sketches(sets, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * similarity.bands, keys.ravel()
        )
        digests = [
            xxhash.xxh3_128_digest(sets.elements[start:end])
            for start, end in pairwise(sets.bounds)
        ]
        yield batch["doc_id"], np.diff(sets.bounds), digests, buckets


def _bucket_members(sketched: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets with each bucket's `centre`: its member with the most collisions."""
    load = (col("n_shingles") + _ROW_OVERHEAD).alias("load")
    entries = sketched.select(
        "doc_id", "n_shingles", load, explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("bucket_load")
    )
    doc_window = Window.partitionBy("doc_id")
    total_bucket_size = F.sum("size").over(doc_window)
    star_load = F.sum("bucket_load").over(doc_window)
    centrality = struct(
        total_bucket_size.alias("company"), "doc_id", star_load.alias("load")
    )
    collisions = entries.join(materialize(bucket_stats.filter("size > 1")), "bucket")
    members = materialize(
        collisions.select(*entries.columns, centrality.alias("standing"))
    )
    centres = materialize(
        members.groupBy("bucket").agg(F.max("standing").alias("best"))
    )
    return members.join(centres, "bucket").selectExpr(
        *entries.columns, "best.doc_id centre", "best.load star_load"
    )


def _block_count(load_col: str, similarity: SimilarityConfig) -> Column:
    return ceil(col(load_col) / similarity.tile_load)


def _block_id(load_col: str, similarity: SimilarityConfig) -> Column:
    return pmod(xxhash64("doc_id"), _block_count(load_col, similarity))


def _star_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each centre with the other members of its buckets, split into tiles by load."""
    tile = xxhash64("centre", _block_id("star_load", similarity)).alias("tile")
    endpoints = expr("stack(2, centre, true, doc_id, false) AS (doc_id, probes)")
    return (
        members.filter("doc_id <> centre")
        .select(tile, endpoints)
        .distinct()
        .withColumn("component", col("doc_id"))
    )


def _remaining_tiles(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles covering every same-bucket pair that spans two components and could still meet the threshold."""
    labelled_df = members.filter("doc_id <> centre").join(
        groups.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled_df = labelled_df.selectExpr(
        "bucket",
        "doc_id",
        "n_shingles",
        "load",
        "coalesce(component, doc_id) AS component",
    )
    unresolved_df = materialize(
        labelled_df.join(
            materialize(_cross_group_buckets(labelled_df).select("bucket", "smallest")),
            "bucket",
        )
    )

    max_intersection = col("n_shingles") - coalesce("own_shingles", lit(0))
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    counts_df = unresolved_df.join(
        _count_exclusive_shingles(_get_member_texts(unresolved_df, texts), similarity),
        "doc_id",
        "left",
    )
    candidates = materialize(
        counts_df.filter(100 * max_intersection >= similarity.percent * min_union)
    )

    remaining_df = candidates.join(
        materialize(_cross_group_buckets(candidates).drop("smallest")), "bucket"
    )
    sides = []
    for df, hash_col, explode_col in (
        remaining_df.filter("component <> core"),
        "strays",
        "everyone",
    ), (remaining_df, "everyone", "strays"):
        block_ids = explode(
            sequence(lit(0), _block_count(explode_col, similarity) - 1)
        ).alias(explode_col)
        replicated_df = df.select(
            "bucket",
            "doc_id",
            "component",
            _block_id(hash_col, similarity).alias(hash_col),
            block_ids,
        )
        tile = xxhash64("bucket", "strays", "everyone").alias("tile")
        sides.append(
            replicated_df.select(
                tile, "doc_id", "component", lit(hash_col == "strays").alias("probes")
            )
        )
    return (
        DataFrame.union(*sides)
        .groupBy("tile", "doc_id", "component")
        .agg(F.max("probes").alias("probes"))
    )


def _cross_group_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets, deduplicated by membership, with their total and non-`core` loads."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"),
        F.min("n_shingles").alias("smallest"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        max_by("component", struct("load", "component")).alias("core"),
        F.sum("load").alias("everyone"),
        (F.sum("load") - F.max("load")).alias("strays"),
        F.min("smallest").alias("smallest"),
        bit_xor("roster").alias("roster"),
    )
    return (
        buckets.filter("strays > 0")
        .groupBy(*buckets.columns[1:])
        .agg(F.min("bucket").alias("bucket"))
    )


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles that appear in no other document in `texts`."""

    def count_frequencies(batches: Batches) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            sets = shingle_sets(Texts.of(batch["text"]), similarity.shingle_words)
            shingles, first_indices, counts = np.unique(
                sets.elements, return_index=True, return_counts=True
            )
            yield shingles.view(np.int64), batch["doc_id"].take(
                offsets_to_row_indices(sets.bounds)[first_indices]
            ), counts

    partial_counts = map_partitions(
        texts, count_frequencies, "shingle long, doc_id long, holders long"
    )
    shingles = partial_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    )
    return (
        shingles.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own_shingles"))
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components where a row flagged `probes` meets the threshold with another in its tile."""
    tile_texts = texts.join(hint_shuffle_hash(tiles), "doc_id")
    return map_shards(
        tile_texts, "tile", partial(_find_edges_in_shard, similarity), "a long, b long"
    )


def _find_edges_in_shard(
    similarity: SimilarityConfig, shard: pa.RecordBatch
) -> np.ndarray:
    """Return only edges that merge two components, so each tile yields fewer edges than it has rows."""
    sets = shingle_sets(Texts.of(shard["text"]), similarity.shingle_words)
    encoded = pa.array(sets.elements).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    probe_mask = np.zeros(len(encoded.dictionary), np.int32)
    is_probe = shard["probes"].to_numpy(zero_copy_only=False)
    components = shard["component"].to_numpy().copy()

    edges = []
    for start, stop in pairwise(run_offsets(shard["tile"].to_numpy())):
        offsets = sets.bounds[start : stop + 1]
        tile_shingles = shingle_ids[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        sizes, labels = np.diff(offsets), components[start:stop]
        for probe in np.flatnonzero(is_probe[start:stop]):
            probe_shingles = tile_shingles[offsets[probe] : offsets[probe + 1]]
            probe_mask[probe_shingles] = 1
            overlap = np.add.reduceat(
                probe_mask.take(tile_shingles), offsets[:-1], dtype=np.int32
            ).astype(np.int64)
            probe_mask[probe_shingles] = 0
            is_similar = 100 * overlap >= similarity.percent * (
                sizes + sizes[probe] - overlap
            )
            if matched_labels := set(
                labels[is_similar & (labels != labels[probe])].tolist()
            ):
                edges.extend((labels[probe], label) for label in matched_labels)
                labels[np.isin(labels, list(matched_labels))] = labels[probe]
    return np.array(edges, np.int64).reshape(-1, 2).T
