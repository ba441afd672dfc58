"""Test the toxicity model's gradients against finite differences, and its scores on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.recurrent import forward, initial_weights
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.toxicity import (
    TrainingConfig,
    fit_network,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_words
from tests.support import collect_rows

# Placeholder for a toxic word in the synthetic test data.
TOXIC_TERM = "grumbl"


def test_gradients_match_finite_differences_and_padding_has_no_effect():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    logits, backward = forward(weights, inputs, mask)
    gradients, d_inputs = backward(d_logits)
    for values, expected in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            delta = (forward(weights, inputs, mask)[0] - logits) @ d_logits
            values[index] -= 1e-6
            assert delta / 1e-6 == pytest.approx(expected[index], abs=1e-4)
    assert forward(weights, inputs[:3, :, 1:2], mask[:3, 1:2])[0] == pytest.approx(
        logits[1]
    )


def test_detects_unseen_variant_of_toxic_term_at_any_position(spark):
    rng = random.Random(1)

    def make_text(length, toxic_pos=None, suffix=""):
        words = random_words(rng, length)
        return " ".join(
            TOXIC_TERM + suffix if pos == toxic_pos else word
            for pos, word in enumerate(words)
        )

    texts = [
        make_text(90, None if n % 4 else rng.randrange(90), *random_words(rng, 1))
        for n in range(300)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(300)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    labels_df = make_df(spark, "doc_id long, toxic int", label_rows)
    model = train_toxicity_model(
        documents(spark, enumerate(texts)),
        labels_df,
        TrainingConfig(updates_per_stage=50),
    )

    toxic_texts = [
        make_text(length, pos, "zzz")
        for length, pos in ((1, 0), (33, 32), (64, 31), (100_000, 99_999))
    ]
    clean_texts = [*EDGE_CASE_TEXTS, make_text(3), make_text(100_000)]
    rows = [(1, text) for text in toxic_texts * 2] + [
        (None, text) for text in clean_texts
    ]
    scored_rows = collect_rows(
        score_toxicity(documents(spark, rows), model), "doc_id text score predicted"
    )
    assert [predicted for *_, predicted in scored_rows] == [1] * 8 + [0] * len(
        clean_texts
    )
    assert all(
        0 <= score <= 1 and (text or score == 0) for _, text, score, _ in scored_rows
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_learns_rare_stem_from_three_examples_with_varied_suffixes():
    rng = random.Random(2)

    def make_text(*stems):
        words = random_words(rng, 90) + [
            stem + random_words(rng, 1)[0] for stem in stems
        ]
        return " ".join(rng.sample(words, len(words))).encode()

    # A second synthetic toxic term, representing a low-resource language with few labelled examples.
    rare_stems = ["snorkw"] * 4
    toxic_texts = [make_text(TOXIC_TERM) for _ in range(40)] + [
        make_text(*rare_stems) for _ in range(3)
    ]
    model = fit_network(
        [(1, text) for text in toxic_texts] + [(0, make_text()) for _ in range(250)]
    )
    flagged = (
        model.score(
            pa.array(
                [make_text(*rare_stems) for _ in range(50)]
                + [make_text() for _ in range(200)]
            )
        )[0]
        >= 0.5
    )
    assert flagged[:50].mean() > 0.9 and flagged[50:].mean() < 0.03


@pytest.mark.parametrize("verdicts", [[], [(1, 0)], [(2, 1)]])
def test_predicts_non_toxic_without_positive_training_examples(spark, verdicts):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity_model(
        docs_df, make_df(spark, "doc_id long, toxic int", verdicts)
    )
    assert collect_rows(score_toxicity(docs_df, model), "predicted") == [(0,), (0,)]


def test_held_out_auc_recall_and_false_positive_rate(spark, large_shop):
    labels_df = read_table(spark, large_shop, "labels")
    scored_df = (
        toxicity_scores(spark, large_shop).filter("held_out").join(labels_df, "doc_id")
    )
    scores, predicted, labels = np.array(
        collect_rows(scored_df, "score predicted toxic")
    ).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() > 0.93
    assert predicted[labels == 1].mean() > 0.8 and predicted[labels == 0].mean() < 0.03
