"""Shard the sliding windows of a corpus so identical windows are co-located, without shuffling every window.

A window's anchor is the minimum hash of its short n-grams (a minimizer; Roberts et al., 2004), so
identical windows have the same anchor. Consecutive windows usually share an anchor and are shuffled
together as one span of text, called a stretch. Every window belongs to exactly one stretch. A stretch
whose anchor occurs only once cannot contain a duplicate window, so it can be pruned using anchors alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    flatten_structs,
    ngram_hashes,
    mix64,
    concat_ranges,
    run_offsets,
    sliding_minimum,
)
from tallyhouse.llm.tables import hint_shuffle_hash, utf8
from tallyhouse.llm.tasks import Batches, map_partitions, map_shards, slice_batches
from tallyhouse.llm.texts import Texts
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_result

MAX_STRETCHES_PER_ANCHOR = 2048

_LOCATION_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("recurs", "?"),
        ("doc_id", "<i8"),
    ]
)
_CACHE_FRIENDLY_BYTES = 1 << 16
_SLICES_PER_FLUSH = 256
_TEXT_BYTES_PER_BUCKET = 8 << 20
_STRETCH_SCHEMA = "anchor long, doc_id long, start int, text binary, has_twin boolean"


class Stretches(NamedTuple):
    """Stretches as byte ranges within their source rows. `echoes` flags those that may contain a window twice."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `size` words or bytes, anchored by n-grams of length `gram` (at least 8 for bytes)."""

    of_words: bool
    size: int
    gram: int

    def finer(self) -> "Windows":
        """Return a copy with longer n-grams, so fewer distinct windows share an anchor."""
        return replace(self, gram=self.size - (self.size - self.gram) // 3)

    def cut(self, texts: Texts) -> Stretches:
        """Split each text into stretches: bounded-length runs of windows that share an anchor."""
        if self.of_words:
            words = texts.words()
            ngrams = ngram_hashes(words.hashes(), self.gram)
            offsets = words.bounds
        else:
            ngrams = ngram_hashes(texts.octets.copy(), self.gram, covered=8)
            offsets = texts.bounds
        ngrams_per_window = self.size - self.gram + 1
        anchors = sliding_minimum(ngrams, ngrams_per_window)

        eligible_rows = np.flatnonzero(np.diff(offsets) >= self.size)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[eligible_rows]] = is_boundary[
            offsets[eligible_rows + 1] - self.size + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        num_splits = -(-np.diff(boundaries) // ngrams_per_window)
        first = (
            np.repeat(boundaries[:-1], num_splits)
            + concat_ranges(np.zeros_like(num_splits), num_splits) * ngrams_per_window
        )
        stop = np.minimum(
            first + ngrams_per_window, np.repeat(boundaries[1:], num_splits)
        )
        rows = np.searchsorted(offsets, first, "right") - 1
        in_bounds = first + self.size <= offsets[rows + 1]
        rows = rows[in_bounds]
        first = first[in_bounds]
        stop = stop[in_bounds]

        # If the anchor is unchanged after its n-gram slides out of the window, that n-gram occurs twice.
        anchor_repeats = np.flatnonzero(
            (ngrams[: len(anchors)] == anchors) & ~is_boundary[1:]
        )
        may_repeat = np.searchsorted(anchor_repeats, first) < np.searchsorted(
            anchor_repeats, stop
        )
        last = stop + self.size - 2
        starts, ends = (
            (words.starts[first], words.ends[last])
            if self.of_words
            else (first, last + 1)
        )
        return Stretches(
            rows,
            starts - texts.bounds[rows],
            ends - starts,
            anchors[first].view(np.int64),
            may_repeat,
        )


def find_candidate_stretches(
    docs: DataFrame, windows: Windows, crowd: int = MAX_STRETCHES_PER_ANCHOR
) -> DataFrame:
    """Return the stretches that may contain a duplicate window, as `anchor`, `doc_id`, `start` and `text`.

    To limit skew, no anchor has more than `crowd` stretches. Stretches of a more frequent anchor are first
    deduplicated by text: every copy after the first in the corpus is flagged `is_later` and given its own
    anchor, and all copies are flagged `has_twin`. The remaining stretches are re-split using longer n-grams
    and finally whole windows. Among stretches not flagged `is_later`, identical windows still share an anchor.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), utf8())
    stretches = materialize_result(_recurring_stretches, texts, windows)
    resolved_dfs = []
    for finer in (windows.finer(), replace(windows, gram=windows.size), None):
        hot_anchors = materialize(
            stretches.groupBy("anchor")
            .count()
            .filter(col("count") > crowd)
            .select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        skewed_stretches = materialize(
            stretches.join(hot_anchors, "anchor", "left_semi")
        )
        deduped = materialize(_deduplicate_by_text(skewed_stretches))
        duplicates = skewed_stretches.join(
            deduped, ["doc_id", "start"], "left_anti"
        ).withColumns(
            {
                "anchor": xxhash64("doc_id", "start"),
                "has_twin": lit(True),
                "is_later": lit(True),
            }
        )
        resolved_dfs += [
            duplicates,
            stretches.join(hot_anchors, "anchor", "left_anti").withColumn(
                "is_later", lit(False)
            ),
        ]
        stretches = (
            materialize(
                map_partitions(
                    deduped, partial(_resplit_stretches, finer), _STRETCH_SCHEMA
                )
            )
            if finer
            else deduped
        )
    return reduce(
        DataFrame.unionByName,
        resolved_dfs,
        stretches.withColumn("is_later", lit(False)),
    )


def spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's byte ranges into `removed_spans`. The array size is bounded by the document length."""
    return spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("removed_spans")
    )


def _recurring_stretches(texts: DataFrame, windows: Windows) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        4 * get_shuffle_partitions(texts.sparkSession),
    )
    # Each anchor's representative location depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    packed = map_partitions(
        sorted_texts,
        partial(_emit_locations, windows, buckets),
        "bucket long, marks binary",
    )
    locations = map_shards(
        packed,
        "bucket",
        _recurring_locations,
        "doc_id long, start int, length int, anchor long",
    )
    sorted_locations = sort_array(
        collect_list(struct("start", "length", "anchor"))
    ).alias("marks")
    locations_by_doc = materialize(
        locations.repartition("doc_id").groupBy("doc_id").agg(sorted_locations)
    )
    return map_partitions(
        texts.join(hint_shuffle_hash(locations_by_doc), "doc_id"),
        _extract_stretches,
        _STRETCH_SCHEMA,
    )


def _emit_locations(
    windows: Windows, buckets: int, batches: Batches
) -> Iterator[tuple]:
    """Yield stretch locations packed by bucket.

    In each flush, only one representative per anchor is bucketed by anchor; the rest are bucketed by document id.
    """

    def compute_locations(batch: pa.RecordBatch) -> np.ndarray:
        stretches = windows.cut(Texts.of(batch["text"]))
        fields = (
            stretches.anchors,
            stretches.starts,
            stretches.lengths,
            stretches.echoes,
            batch["doc_id"].to_numpy()[stretches.rows],
        )
        return np.rec.fromarrays(fields, _LOCATION_DTYPE)

    for chunks in batched(
        map(compute_locations, slice_batches(batches, _CACHE_FRIENDLY_BYTES)),
        _SLICES_PER_FLUSH,
    ):
        locations = np.concatenate(chunks)
        representatives = _flag_recurring(locations)
        bucket_ids = mix64(locations["doc_id"].view(np.uint64)) % buckets
        bucket_ids[representatives] = locations["anchor"][representatives] % buckets
        order = np.argsort(bucket_ids, kind="stable")
        locations, group_offsets = locations.take(order), run_offsets(bucket_ids[order])
        yield bucket_ids[order[group_offsets[:-1]]], [
            locations[a:b].tobytes() for a, b in pairwise(group_offsets)
        ]


def _flag_recurring(locations: np.ndarray) -> np.ndarray:
    """Set `recurs` in place on locations that share an anchor, and return one representative index per anchor."""
    order = np.argsort(locations["anchor"])
    group_offsets = run_offsets(locations["anchor"][order])
    group_sizes = np.diff(group_offsets)
    locations["recurs"][order[np.repeat(group_sizes > 1, group_sizes)]] = True
    return order[group_offsets[:-1]]


def _recurring_locations(parcels: pa.RecordBatch) -> list[np.ndarray]:
    locations = Texts.of(parcels["marks"]).data.copy().view(_LOCATION_DTYPE)
    _flag_recurring(locations)
    return [
        locations[name][locations["recurs"]]
        for name in ("doc_id", "start", "length", "anchor")
    ]


def _extract_stretches(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        rows, starts, lengths, anchors = flatten_structs(
            batch["marks"], "start", "length", "anchor"
        )
        substrings = _extract_byte_ranges(batch["text"], rows, starts, lengths)
        yield anchors, batch["doc_id"].take(rows), starts, substrings, np.zeros(
            len(rows), bool
        )


def _deduplicate_by_text(stretches: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct("doc_id", "start", "anchor")).alias("first")
    has_duplicate = (bool_or("has_twin") | (count("*") > 1)).alias("has_twin")
    return (
        stretches.groupBy("text")
        .agg(first_occurrence, has_duplicate)
        .select("first.*", "text", "has_twin")
    )


def _resplit_stretches(windows: Windows, batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches, _CACHE_FRIENDLY_BYTES):
        rows, starts, lengths, anchors, _ = windows.cut(Texts.of(batch["text"]))
        substrings = _extract_byte_ranges(batch["text"], rows, starts, lengths)
        parents = batch.drop_columns("text").take(rows)
        yield anchors, parents["doc_id"], parents[
            "start"
        ].to_numpy() + starts, substrings, parents["has_twin"]


def _extract_byte_ranges(
    column: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    texts = column.to_pylist()
    byte_ranges = zip(
        rows.tolist(), starts.tolist(), (starts + lengths).tolist(), strict=True
    )
    return [texts[row][start:end] for row, start, end in byte_ranges]
