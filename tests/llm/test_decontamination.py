"""Test automaton-based contamination detection against a brute-force n-gram lookup."""

import random

import pytest

from tallyhouse.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_words
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 900])
def test_matches_brute_force_with_single_or_multiple_scans(spark, automaton_bytes):
    rng = random.Random(5)
    sources = [random_words(rng, length) for length in (1, 3, 9, 10, 11, *[25] * 10)]
    items = [*enumerate(map(" ".join, sources)), (99, " ".join(sources[5][3:]))]
    items += [(None, "two words"), (7, None), (8, "?")]
    long_doc = random_words(rng, 90_000) + sources[6]
    first_half = sources[3][:4]
    second_half = sources[3][4:]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, (long_doc, first_half, second_half))]
    for _ in range(80):
        benchmark_words = [
            word
            for source in rng.sample(sources, 2)
            for word in source[rng.choice((0, 0, 1, 15)) :]
        ]
        words = (
            random_words(rng, 5)
            + benchmark_words
            + random_words(rng, rng.randint(0, 5))
        )
        texts.append(
            rng.choice((" ", ",\n", " -- ", "_"))
            .join(words)
            .replace("a", rng.choice("aA"))
        )
    corpus = dict(enumerate(texts))

    benchmark = make_df(spark, "item_id long, text string", items + items[:3])
    result = find_contamination(
        documents(spark, corpus.items()), benchmark, automaton_bytes=automaton_bytes
    )
    expected = brute_force.contamination(corpus, items, 10).items()
    assert_same_rows(
        collect_rows(result, "doc_id n_words n_hit item_ids contaminated"),
        [
            (doc_id, n_words, n_hit, item_ids, n_hit > 0)
            for doc_id, (n_words, n_hit, item_ids) in expected
        ],
    )


def test_question_and_answer_match_offsets_refer_to_original_text(spark):
    text = "Größe: WHAT is,  two plus two?! Well... it's FOUR."
    item = "q", "What is two plus two", "It s four"
    benchmark = make_df(spark, "item_id string, question string, answer string", [item])
    result = find_contamination(
        documents(spark, [(None, text)] * 2),
        benchmark,
        item_columns=("question", "answer"),
    )
    matches = [
        [text.encode()[hit["start"] : hit["end"]] for hit in hits]
        for (hits,) in collect_rows(result, "hits")
    ]
    assert matches == [[b"WHAT is,  two plus two", b"it's FOUR"]] * 2


def test_empty_tables(spark):
    no_items, one_item = (
        make_df(spark, "item_id long, text string", rows) for rows in ([], [(1, "a")])
    )
    assert collect_rows(
        find_contamination(documents(spark, [(1, "a b")]), no_items), "n_words n_hit"
    ) == [(2, 0)]
    assert find_contamination(documents(spark, []), one_item).isEmpty()
