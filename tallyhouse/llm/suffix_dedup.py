"""Deduplicate long byte substrings across a corpus with per-shard suffix arrays, keeping first occurrences."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    flatten_structs,
    merge_spans,
    concat_ranges,
    build_struct_lists,
    sum_by_row,
)
from tallyhouse.llm.bwt import build_bwt, suffix_array
from tallyhouse.llm.stretches import (
    MAX_STRETCHES_PER_ANCHOR,
    Windows,
    find_candidate_stretches,
    spans_by_document,
)
from tallyhouse.llm.tables import join_results, deduplicate_by_id, utf8
from tallyhouse.llm.tasks import annotate, map_shards, qualify_path
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.scratch import materialize_result, get_scratch_root

_MIN_LENGTH = 8
_SHARD_BYTES = 2 << 20
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start:long,end:long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    work_folder: str | None = None,
    crowd: int = MAX_STRETCHES_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence in the corpus.

    Occurrences are ordered by document id, then start offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Adds `n_bytes`, `n_removed`, `removed_spans`
    (maximal byte ranges) and `kept`, which is binary because a removal can split a multi-byte character.

    The text is partitioned so identical substrings land in the same shard (see `stretches`). Each shard
    builds its Burrows-Wheeler transform and longest common prefix (LCP) array using files in `work_folder`,
    which defaults to the shared scratch directory. Duplicates are adjacent suffixes with a common prefix
    of at least `length` bytes; hashes are used only for routing.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their full text.
    Rows that share an id are deduplicated to the one whose text sorts last. Empty input gives an empty result.
    """
    if length < _MIN_LENGTH:
        raise ValueError(f"length must be at least {_MIN_LENGTH}")
    docs = deduplicate_by_id(docs)
    folder = qualify_path(
        docs.sparkSession, work_folder or get_scratch_root(docs.sparkSession)
    )
    spans = materialize_result(_find_repeats, docs, length, folder, crowd)
    return annotate(
        join_results(docs, spans),
        [utf8(), col("removed_spans")],
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_repeats(docs: DataFrame, length: int, folder: str, crowd: int) -> DataFrame:
    windows = Windows(of_words=False, size=length, gram=max(_MIN_LENGTH, length // 3))
    stretches = find_candidate_stretches(docs, windows, crowd)
    candidates = stretches.filter("NOT is_later").select(
        "anchor", "doc_id", "start", "text"
    )
    search_shard = partial(_repeats_in_shard, windows, folder)
    matched_spans = map_shards(
        candidates,
        "anchor",
        search_shard,
        "doc_id long, start int, end int",
        _SHARD_BYTES,
    )
    known_duplicates = stretches.filter("is_later").selectExpr(
        "doc_id", "start", "start + octet_length(text) AS end"
    )
    return spans_by_document(
        matched_spans.union(known_duplicates).repartition("doc_id")
    )


def _repeats_in_shard(
    windows: Windows, folder: str, shard: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    _, unique_rows = np.unique(
        shard["text"].dictionary_encode().indices.to_numpy(), return_index=True
    )
    texts = Texts.of(shard["text"].take(unique_rows))
    starts, ends = _candidate_spans(texts, windows.finer())
    positions = concat_ranges(starts, ends - starts)
    repeats = positions[
        _later_occurrences(
            Texts(texts.data[positions], lengths_to_offsets(ends - starts)),
            windows.size,
            folder,
        )
    ]
    text_indices, starts, ends = merge_spans(
        repeats, repeats + windows.size, texts.bounds
    )

    # Identical stretches are indexed only once; every copy after the first is removed in full.
    duplicate_rows = np.delete(np.arange(len(shard)), unique_rows)
    rows = np.concatenate((unique_rows[text_indices], duplicate_rows))
    starts = np.concatenate(
        (starts - texts.bounds[text_indices], np.zeros_like(duplicate_rows))
    )
    ends = np.concatenate(
        (
            ends - texts.bounds[text_indices],
            np.diff(Texts.of(shard["text"]).bounds)[duplicate_rows],
        )
    )
    base_offsets = shard["start"].to_numpy()[rows]
    return shard["doc_id"].to_numpy()[rows], base_offsets + starts, base_offsets + ends


def _candidate_spans(texts: Texts, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans whose anchor occurs more than once. Only these can contain duplicate windows."""
    stretches = windows.cut(texts)
    _, group_ids, counts = np.unique(
        stretches.anchors, return_inverse=True, return_counts=True
    )
    is_candidate = (counts[group_ids] > 1) | stretches.echoes
    starts = texts.bounds[stretches.rows] + stretches.starts
    return merge_spans(
        starts[is_candidate], (starts + stretches.lengths)[is_candidate], texts.bounds
    )[1:]


def _later_occurrences(texts: Texts, length: int, folder: str) -> np.ndarray:
    """Return the start positions of `length`-byte substrings that also occur at an earlier position."""
    bwt = build_bwt(texts, folder)
    starts = suffix_array(bwt, texts)
    is_group_start = bwt.prefixes < length
    first_occurrences = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
    return starts[starts > first_occurrences[np.cumsum(is_group_start) - 1]]


def _remove_spans(column: pa.Array, spans: pa.Array) -> tuple:
    texts = Texts.of(column)
    rows, starts, ends = flatten_structs(spans, "start", "end")
    rows, starts, ends = merge_spans(
        texts.bounds[rows] + starts, texts.bounds[rows] + ends, texts.bounds
    )
    merged_spans = build_struct_lists(
        rows,
        len(texts),
        start=starts - texts.bounds[rows],
        end=ends - texts.bounds[rows],
    )
    deduped_texts = texts.without(starts, ends).to_arrow()
    return (
        np.diff(texts.bounds),
        sum_by_row(rows, ends - starts, len(texts)),
        merged_spans,
        deduped_texts,
    )
