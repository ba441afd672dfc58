"""Test the Burrows-Wheeler transform (BWT) against sorted suffixes, and substring deduplication against brute force."""

import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bwt import build_bwt, suffix_array
from tallyhouse.llm.queries import suffix_array_dedup
from tallyhouse.llm.stretches import Windows, find_candidate_stretches
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import documents, repetitive_corpus, sha256
from tests.support import assert_same_rows, collect_rows


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("ab\0", max_size=12).map(str.encode), max_size=8))
@example([bytes(range(256)) * 2, bytes(range(256)) * 2])
def test_bwt_produces_correct_suffix_and_lcp_arrays(tmp_path_factory, strings):
    texts = Texts.of(pa.array(strings, pa.binary()))
    folder = tmp_path_factory.mktemp("tape")
    suffixes = sorted(
        (text[pos:], row, pos)
        for row, text in enumerate(strings)
        for pos in range(len(text) + 1)
    )
    bwt = build_bwt(texts, folder.as_uri())
    assert suffix_array(bwt, texts).tolist() == [
        texts.bounds[row] + pos for _, row, pos in suffixes
    ]
    sorted_suffixes = [suffix for suffix, _, _ in suffixes]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes, strict=False)
    ]
    assert bwt.prefixes.tolist() == expected_lcp and not list(folder.iterdir())


@given(st.lists(st.text("ab", max_size=60), max_size=5))
def test_spans_cover_each_window_once_and_equal_windows_share_anchor(strings):
    spans = Windows(of_words=False, size=14, gram=9).cut(
        Texts.of(pa.array(strings, pa.string()))
    )
    positions, anchor_by_window = [], {}
    for row, start, length, anchor, may_repeat in zip(*spans, strict=True):
        windows = [
            strings[row][pos : pos + 14] for pos in range(start, start + length - 13)
        ]
        positions += [(row, start + offset) for offset in range(len(windows))]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (row, pos) for row, text in enumerate(strings) for pos in range(len(text) - 13)
    ]


def test_boilerplate_line_does_not_cause_anchor_skew(spark):
    line = "This line stands in every document, each time between different text."
    texts = [
        f"{sha256(str(i % 250))} {line} {sha256(str(-i % 250))}" for i in range(400)
    ]
    texts += [line * 2] * 200
    spans_df = find_candidate_stretches(
        documents(spark, enumerate(texts)), Windows(False, 100, 33), crowd=20
    )
    assert spans_df.groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 20


@pytest.mark.parametrize(("length", "crowd"), [(100, 2048), (30, 3)])
def test_dedup_matches_brute_force(spark, length, crowd):
    corpus = repetitive_corpus(seed=length)
    deduped_df = remove_repeated_bytes(
        documents(spark, corpus.items()), length, crowd=crowd
    )
    actual = collect_rows(
        deduped_df.selectExpr("doc_id", "n_removed", "size(removed_spans)", "kept")
    )
    assert {
        doc_id: tuple(rest) for doc_id, *rest in actual
    } == brute_force.repeated_bytes(corpus, length)
    assert set(collect_rows(deduped_df, "start `a.b`")) == {("given", "given")}


def test_dedup_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [
        (2, "repeated text"),
        (2, "repeated text"),
        (2, "another"),
        (None, "repeated text"),
        (3, "a repeated text"),
    ]
    actual = collect_rows(
        remove_repeated_bytes(documents(spark, rows), 8), "doc_id kept"
    )
    assert_same_rows(
        actual, [(2, b"repeated text"), (None, b"repeated text"), (3, b"a ")]
    )
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()


def test_dedup_query_matches_brute_force_on_sample_corpus(
    spark, sample_folder, sample_corpus
):
    expected = [
        (
            doc_id,
            num_removed + len(retained_bytes),
            num_removed,
            num_spans,
            sha256(retained_bytes),
        )
        for doc_id, (
            num_removed,
            num_spans,
            retained_bytes,
        ) in brute_force.repeated_bytes(sample_corpus, 100).items()
    ]
    assert_same_rows(collect_rows(suffix_array_dedup(spark, sample_folder)), expected)
