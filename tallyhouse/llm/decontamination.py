"""Benchmark contamination detection: find benchmark questions and answers in a corpus using Aho-Corasick."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, octet_length, pmod, xxhash64

from tallyhouse.llm.arrays import (
    flatten_structs,
    merge_spans,
    concat_ranges,
    build_struct_lists,
    sum_by_row,
)
from tallyhouse.llm.automata import PhraseAutomaton
from tallyhouse.llm.tables import utf8
from tallyhouse.llm.tasks import annotate
from tallyhouse.llm.texts import ALPHANUMERIC, Texts, Words
from tallyhouse.sources.scratch import materialize

_HITS_TYPE = "array<struct<start:long,end:long,first_word:long,end_word:long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hits {_HITS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items.

    Text is split into words (runs of ASCII letters, digits and non-ASCII characters), with ASCII letters
    lowercased. Each n-gram of `window` words in any of an item's `item_columns` (e.g. question and
    answer) is a pattern. A shorter field with at least one word is a single pattern. Adds these columns:

    - `n_words`, `n_hit` (the number of words covered by any match) and `contaminated`;
    - `item_ids`: the distinct IDs of matched items, as sorted strings;
    - `hits`: the merged match spans, as byte offsets into the original text and as word positions.

    The automaton needs about 400 times its input size in memory on each worker, so the benchmark is
    broadcast in shards of up to roughly `automaton_bytes`. Each shard takes one scan of the corpus;
    sharding does not affect the result.

    Null or empty text has no words, and an empty benchmark matches nothing. Items with a null ID still
    match but are omitted from `item_ids`. Duplicate items count once. Each document row is processed
    independently and in full, regardless of ID or length, so duplicate rows get identical results.
    """
    text_column = explode(array(*map(utf8, item_columns))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), text_column)
    shard_count = (
        items.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // automaton_bytes + 1

    result = docs.withColumns(
        {"item_ids": array().cast("array<string>"), "hits": array().cast(_HITS_TYPE)}
    )
    for shard_id in range(shard_count):
        shard = (
            items.filter(
                pmod(xxhash64("item_id", "text"), lit(shard_count)) == shard_id
            )
            .distinct()
            .collect()
        )
        result = _scan_documents(
            materialize(result) if shard_id else result, _Benchmark(shard, window)
        )
    return result.withColumn("contaminated", col("n_hit") > 0)


def _scan_documents(docs: DataFrame, benchmark: "_Benchmark") -> DataFrame:
    broadcast_benchmark = docs.sparkSession.sparkContext.broadcast(benchmark)
    inputs = utf8(), col("item_ids"), col("hits")
    return annotate(
        docs,
        inputs,
        lambda *columns: broadcast_benchmark.value.search(*columns),
        _RESULT_SCHEMA,
    )


def _normalise(texts: pa.Array) -> Words:
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


class _Benchmark:
    """Benchmark items, lazily compiled into an automaton on each worker's first search."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._texts = [bytes(text) for _, text in items]
        self._window = window

    @cached_property
    def _compiled(self) -> tuple[pa.Array, PhraseAutomaton, dict[int, set[str]]]:
        words = _normalise(pa.array(self._texts, pa.binary()))
        encoded = words.to_arrow().dictionary_encode()
        word_counts = np.diff(words.bounds)
        lengths = np.minimum(word_counts, self._window)
        pattern_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        item_indices = np.repeat(np.arange(len(word_counts)), pattern_counts)
        starts = concat_ranges(words.bounds[:-1], pattern_counts)
        code_count = len(encoded.dictionary) + 1
        automaton = PhraseAutomaton(
            encoded.indices.to_numpy(),
            code_count,
            starts,
            starts + lengths[item_indices],
        )
        item_ids_by_pattern: dict[int, set[str]] = {}
        for pattern_id, item_index in zip(
            automaton.numbers.tolist(), item_indices.tolist(), strict=True
        ):
            if self._ids[item_index] is not None:
                item_ids_by_pattern.setdefault(pattern_id, set()).add(
                    self._ids[item_index]
                )
        return encoded.dictionary, automaton, item_ids_by_pattern

    def search(
        self, texts: pa.Array, previous_ids: pa.Array, previous_hits: pa.Array
    ) -> tuple:
        """Search a batch of texts and merge the matches with those from previous scans."""
        vocabulary, automaton, item_ids_by_pattern = self._compiled
        words = _normalise(texts)
        codes = (
            pc.index_in(words.to_arrow(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        pattern_ids, starts, ends = automaton.find(codes, words.bounds)

        item_ids = [set(ids) for ids in previous_ids.to_pylist()]
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        for row, pattern_id in set(
            zip(rows.tolist(), pattern_ids.tolist(), strict=True)
        ):
            item_ids[row].update(item_ids_by_pattern.get(pattern_id, ()))

        rows, first_words, end_words = flatten_structs(
            previous_hits, "first_word", "end_word"
        )
        starts = np.concatenate((starts, words.bounds[rows] + first_words))
        ends = np.concatenate((ends, words.bounds[rows] + end_words))
        rows, starts, ends = merge_spans(starts, ends, words.bounds)
        hits = build_struct_lists(
            rows,
            len(texts),
            start=words.starts[starts] - words.texts.bounds[rows],
            end=words.ends[ends - 1] - words.texts.bounds[rows],
            first_word=starts - words.bounds[rows],
            end_word=ends - words.bounds[rows],
        )
        return (
            np.diff(words.bounds),
            sum_by_row(rows, ends - starts, len(texts)),
            list(map(sorted, item_ids)),
            hits,
        )
