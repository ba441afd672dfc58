"""Test sketches against exact Jaccard similarity, and near-duplicate clusters against an all-pairs comparison."""

import random

import numpy as np
import pytest

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tallyhouse.llm.sketches import EMPTY_BIN, PackedSets, similarity_sketches
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_words
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_sketches_are_dense_unbiased_and_no_noisier_than_independent_hashes(size):
    hash_blocks = np.random.default_rng(size).integers(
        2**64, size=(300, 3, size), dtype=np.uint64
    )
    sets = PackedSets(
        hash_blocks[:, [0, 1, 1, 2]].ravel(), lengths_to_offsets([2 * size] * 600)
    )
    sketches = similarity_sketches(sets, 160)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all() and abs(estimates.mean() - 1 / 3) < 0.01
    assert estimates.std() < 1.1 * (1 / 3 * 2 / 3 / 160) ** 0.5


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        [edited[position]] = random_words(rng, 1)
    return edited


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(85), SimilarityConfig(80, tile_load=30_000)]
)
def test_matches_brute_force_including_chains_and_clusters_without_a_centre(
    spark, similarity
):
    rng = random.Random(similarity.percent)
    base_doc = random_words(rng, 120)
    boilerplate = random_words(rng, 80)
    long_doc = random_words(rng, 90_000)
    texts = [long_doc, apply_random_edits(rng, long_doc, 50), *[base_doc] * 60]
    for _ in range(90):
        variant = apply_random_edits(rng, base_doc, rng.randint(1, 4))
        texts += [
            variant,
            apply_random_edits(rng, variant, 1),
            boilerplate + random_words(rng, rng.randint(3, 30)),
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    # Pairs with a Jaccard similarity of exactly 85%, exactly 80% and just below 80%.
    for size, n_shared in (24, 21), (24, 20), (104, 83):
        texts += [
            words := random_words(rng, size),
            [word.capitalize().replace("É", "é") for word in words[:n_shared]],
        ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    corpus = dict(zip(rng.sample(range(-9, 10**5), len(texts)), texts, strict=True))

    result = find_near_duplicates(documents(spark, corpus.items()), similarity)
    expected = brute_force.near_duplicates(corpus, similarity.percent).items()
    assert_same_rows(
        collect_rows(result, "doc_id n_shingles component_id kept bucket"),
        [
            (doc_id, size, component_id, doc_id == component_id, "given")
            for doc_id, (size, component_id) in expected
        ],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result = find_near_duplicates(
        documents(spark, [(1, "a"), (1, "a"), (None, "a"), (2, "A"), (2, None)])
    )
    assert_same_rows(
        collect_rows(result, "doc_id component_id kept"),
        [(1, 1, True), (None, None, True), (2, 1, False)],
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_when_graph_exceeds_per_task_edge_limit(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(700, 1000)]
    edges = [*chain, *star, *(rng.sample(range(2000, 2300), 2) for _ in range(120))]
    result = connected_components(
        make_df(spark, "a long, b long", [*edges, (5, 5), (None, 5)]), edges_per_task=40
    )
    assert dict(collect_rows(result)) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
