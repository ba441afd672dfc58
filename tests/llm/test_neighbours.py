"""Test approximate nearest neighbour search against brute-force inner products."""

import numpy as np
import pytest

from tallyhouse.llm.multiprobe import HashTables, perturbation_sets
from tallyhouse.llm.neighbours import MultiProbeConfig, nearest_neighbours
from tallyhouse.llm.queries import embedding_neighbours
from tallyhouse.llm.tables import read_table
from tests.llm.corpora import make_df, with_clashing_columns
from tests.support import collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def assert_good_recall(result, vectors, query_ids, k):
    """Assert that ranks and scores are correct and recall@k is at least 0.9. Vector ids must be row indices."""
    inner_products = vectors.astype(float)[query_ids] @ vectors.astype(float).T
    inner_products[range(len(query_ids)), query_ids] = -np.inf
    queries, ranks, ids, scores = np.array(
        sorted(collect_rows(result, "query_id rank vec_id score"))
    ).T.reshape(4, -1, k)
    assert (
        (queries.T == query_ids).all()
        and (ranks == range(1, k + 1)).all()
        and (np.diff(scores) <= 0).all()
    )
    np.testing.assert_allclose(
        scores, np.take_along_axis(inner_products, ids.astype(int), axis=1), rtol=1e-12
    )
    assert (scores >= np.sort(inner_products)[:, [-k]] - 1e-12).mean() >= 0.9


def test_probes_cross_nearest_boundaries_first_and_at_most_one_per_projection():
    sets = perturbation_sets(lines=3, count=100)
    assert (
        len(np.unique(sets, axis=0)) == len(sets) == 3**3
        and not (sets * sets[:, ::-1]).any()
    )
    assert [list(np.flatnonzero(row)) for row in sets[:4]] == [[], [0], [1], [0, 1]]


def test_candidates_cover_query_cluster_with_few_false_positives():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 30, axis=0) + rng.normal(
        0, 0.1, (3000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = list(
        HashTables.draw(32, 1.0, tables=16, lines=12, probes=32, seed=0).candidates(
            vectors, vectors[::30]
        )
    )
    assert (
        np.mean(
            [
                (indices // 30 == cluster).sum()
                for cluster, indices in enumerate(candidates)
            ]
        )
        > 29
    )
    assert np.mean(list(map(len, candidates))) < 60


def test_recall_across_shards_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    config = MultiProbeConfig(shard_values=20_000, block_values=8000)
    result = nearest_neighbours(df, df.filter("vec_id % 5 = 0"), 10, config)
    assert_good_recall(result, vectors, range(0, 3000, 5), 10)


def test_handles_invalid_vectors_ties_duplicate_rows_and_too_few_candidates(spark):
    invalid = [None, [], [0, 0], [1, None], [1, float("nan")], [float("-inf"), 1]]
    valid = [(0, [1, 0]), (3, [2, 5]), (2, [2]), (2, [2]), (1, [-1, 0])]
    df = with_clashing_columns(
        make_df(spark, VECTOR_SCHEMA, [*valid, *enumerate(invalid, 10), (None, [9, 9])])
    )
    result = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(collect_rows(result, "query_id rank vec_id score")) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, -1),
    ]
    assert (
        nearest_neighbours(df.limit(0), df).isEmpty()
        and nearest_neighbours(df, df.limit(0)).isEmpty()
    )


def test_embedding_neighbours_recall_on_sample_vectors(spark, sample_folder):
    rows = collect_rows(
        read_table(spark, sample_folder, "embeddings"), "vec_id embedding"
    )
    vectors = np.array([vector for _, vector in sorted(rows)])
    result = embedding_neighbours(spark, sample_folder)
    assert_good_recall(result, vectors, range(0, len(vectors), 20), 20)
    assert result.first().sampled_recall == pytest.approx(0.97, abs=0.02)
