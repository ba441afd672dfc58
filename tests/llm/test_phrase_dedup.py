"""Test phrase deduplication against brute-force n-gram counts."""

import pyarrow as pa
import pytest

from tallyhouse.llm import phrase_dedup
from tallyhouse.llm.automata import PhraseAutomaton
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tests.llm import brute_force
from tests.llm.corpora import documents, repetitive_corpus
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(("window", "crowd"), [(35, 2048), (10, 3)])
def test_removal_matches_brute_force_and_leaves_other_texts_unchanged(
    spark, window, crowd
):
    corpus = repetitive_corpus(seed=window)
    expected = brute_force.repeated_phrases(corpus, window)
    result = remove_repeated_phrases(documents(spark, corpus.items()), window, crowd)
    actual = collect_rows(result, "doc_id n_words n_removed removed_spans kept_text")
    assert len(actual) == len(corpus)
    for doc_id, n_words, n_removed, spans, kept_text in actual:
        assert brute_force.split_on_whitespace(kept_text) == expected[
            doc_id
        ] and n_words - n_removed == len(expected[doc_id])
        assert (
            sum(
                len(corpus[doc_id].encode()[span["start"] : span["end"]].split())
                for span in spans
            )
            == n_removed
        )
        assert n_removed or kept_text == corpus[doc_id]


def test_automaton_compiles_each_phrase_once_and_finds_all_occurrences(monkeypatch):
    texts = ["a b c d", "x a b c", "b c d y", "p q r s", "z p q r s", "k l m", "u v w"]
    words = " ".join(texts).split()
    compiled_phrases = []

    def automaton_spy(codes, code_count, starts, ends):
        compiled_phrases.extend(
            " ".join(words[start:end]) for start, end in zip(starts, ends, strict=True)
        )
        return PhraseAutomaton(codes, code_count, starts, ends)

    monkeypatch.setattr(phrase_dedup, "PhraseAutomaton", automaton_spy)
    shard = pa.RecordBatch.from_pylist(
        [
            {
                "doc_id": n,
                "start": 0,
                "text": text.encode(),
                "has_twin": text == "k l m",
            }
            for n, text in enumerate(texts)
        ]
    )
    doc_ids, starts, ends = phrase_dedup._occurrences_in_shard(3, shard)
    actual = [
        (n, texts[n][start:end])
        for n, start, end in zip(doc_ids.to_pylist(), starts, ends, strict=True)
    ]
    assert actual == list(
        enumerate(["a b c d", "a b c", "b c d", "p q r s", "p q r s", "k l m"])
    )
    assert compiled_phrases == ["a b c", "b c d", "p q r s", "k l m"]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (1, "p q r"),
        (1, "p q r"),
        (None, "a b c"),
        (2, "keep\na  b c\nthis"),
        (3, "a b c"),
    ]
    actual = collect_rows(
        remove_repeated_phrases(documents(spark, rows), 3), "doc_id kept_text"
    )
    assert_same_rows(
        actual, [(1, "p q r"), (None, "a b c"), (2, "keep\nthis"), (3, "")]
    )
    assert remove_repeated_phrases(documents(spark, [])).isEmpty()
