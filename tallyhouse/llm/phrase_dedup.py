"""Remove every occurrence of long repeated phrases using sharded Aho-Corasick automata."""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.llm.arrays import (
    flatten_structs,
    merge_spans,
    build_struct_lists,
    sum_by_row,
    window_starts,
)
from tallyhouse.llm.automata import PhraseAutomaton
from tallyhouse.llm.stretches import (
    MAX_STRETCHES_PER_ANCHOR,
    Windows,
    find_candidate_stretches,
    spans_by_document,
)
from tallyhouse.llm.tables import join_results, deduplicate_by_id, utf8
from tallyhouse.llm.tasks import annotate, map_shards
from tallyhouse.llm.texts import Texts
from tallyhouse.sources.scratch import materialize_result

# Small enough for a shard's automaton to fit in the CPU cache.
_SHARD_BYTES = 1 << 17
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>, kept_text binary"


def remove_repeated_phrases(
    docs: DataFrame, window: int = 35, crowd: int = MAX_STRETCHES_PER_ANCHOR
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed,
    including the first and repeats within a document, and windows are matched on the original input.
    Adds `n_words`, `n_removed`, `removed_spans` (maximal spans as byte offsets) and `kept_text` (the text
    without those spans and their trailing whitespace).

    All documents are streamed to the shards that own their windows (see `stretches`). Each shard verifies
    repeated passages by exact word comparison and compiles them into one automaton, which finds their
    occurrences in the shard's text. No automaton grows with the corpus, and hashes are used only for routing.

    Null texts have no words and stay null. Rows with a null id are not compared and keep their full text.
    Rows are deduplicated by id, keeping the maximum text value. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs)
    spans = materialize_result(_find_phrases, docs, window, crowd)
    cleaned_df = annotate(
        join_results(docs, spans),
        [utf8(), col("removed_spans")],
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return cleaned_df.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept_text").cast("string"))
    )


def _find_phrases(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    candidates = find_candidate_stretches(
        docs, Windows(of_words=True, size=window, gram=-(-window // 4)), crowd
    )
    search = partial(_occurrences_in_shard, window)
    matches = map_shards(
        candidates.drop("is_later"),
        "anchor",
        search,
        "doc_id long, start int, end int",
        _SHARD_BYTES,
    )
    return spans_by_document(matches.repartition("doc_id"))


def _occurrences_in_shard(
    window: int, shard: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = Texts.of(shard["text"]).words()
    encoded = words.to_arrow().dictionary_encode()
    word_ids = encoded.indices.to_numpy()

    passages = _find_repeated_passages(
        word_ids, words.bounds, shard["has_twin"].to_numpy(zero_copy_only=False), window
    )
    _, *occurrences = PhraseAutomaton(
        word_ids, len(encoded.dictionary), *passages
    ).find(word_ids, words.bounds)
    rows, starts, ends = merge_spans(*occurrences, words.bounds)
    base_offsets = shard["start"].to_numpy()[rows] - words.texts.bounds[rows]
    return (
        shard["doc_id"].take(rows),
        base_offsets + words.starts[starts],
        base_offsets + words.ends[ends - 1],
    )


def _find_repeated_passages(
    word_ids: np.ndarray, offsets: np.ndarray, has_twin: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of one copy of each repeated passage. Each repeated window is in exactly one.

    Two windows are merged only if they always occur together, so every occurrence of a window
    is part of an occurrence of its whole passage.
    """
    starts = window_starts(offsets, window)
    rows = np.searchsorted(offsets, starts, "right") - 1
    window_ids = _factorise_rows(sliding_window_view(word_ids, window)[starts])
    _, first_indices, counts = np.unique(
        window_ids, return_index=True, return_counts=True
    )
    is_repeated = counts > 1
    is_repeated[window_ids[has_twin[rows]]] = True

    pair_counts = np.bincount(
        window_ids[:-1][(np.diff(window_ids) == 1) & (np.diff(rows) == 0)],
        minlength=len(counts) - 1,
    )
    is_boundary = np.ones(len(counts) + 1, bool)
    is_boundary[1:-1] = pair_counts < np.maximum(counts[:-1], counts[1:])
    return (
        starts[first_indices[is_repeated & is_boundary[:-1]]],
        starts[first_indices[is_repeated & is_boundary[1:]]] + window,
    )


def _factorise_rows(windows: np.ndarray) -> np.ndarray:
    """Assign each matrix row an integer id in order of first appearance. Identical rows share an id."""
    row_type = pa.binary(windows.shape[1] * windows.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(windows), [None, pa.py_buffer(windows)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def _remove_spans(column: pa.Array, spans: pa.Array) -> tuple:
    texts = Texts.of(column)
    words = texts.words()
    rows, starts, ends = flatten_structs(spans, "start", "end")
    start_word, end_word = (
        np.searchsorted(words.starts, texts.bounds[rows] + offsets)
        for offsets in (starts, ends)
    )
    rows, start_word, end_word = merge_spans(start_word, end_word, words.bounds)

    starts, ends = words.starts[start_word], words.ends[end_word - 1]
    merged_spans = build_struct_lists(
        rows,
        len(texts),
        start=starts - texts.bounds[rows],
        end=ends - texts.bounds[rows],
    )
    next_word_starts = np.minimum(
        np.append(words.starts, len(texts.data))[end_word], texts.bounds[rows + 1]
    )
    kept_text = texts.without(starts, next_word_starts).to_arrow()
    return (
        np.diff(words.bounds),
        sum_by_row(rows, end_word - start_word, len(texts)),
        merged_spans,
        kept_text,
    )
