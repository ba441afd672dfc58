"""Test language identification on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tallyhouse.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tallyhouse.llm.queries import language_id
from tallyhouse.llm.tables import SampleLimits, balanced_sample, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic languages that differ only in letter frequency.
LETTERS = {"aa": "aaabcde", "bb": "abbbcde", "cc": "abcccde"}


def generate_texts(language, rng, n_texts, n_words):
    return [
        " ".join(random_words(rng, n_words, LETTERS[language])) for _ in range(n_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (text, language)
        for language in LETTERS
        for text in generate_texts(language, rng, 300, 40)
    ]
    rows += [(None, "aa"), ("", "dd"), ("unlabelled", None)]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    return train_language_model(
        with_clashing_columns(docs), TrainingConfig(updates=200, l1=0.3)
    )


def test_model_is_sparse_and_scores_are_calibrated(model):
    rng = random.Random(2)
    cases = [
        (lang, text)
        for lang in LETTERS
        for n_words in (1, 4, 15, 40)
        for text in generate_texts(lang, rng, 200, n_words)
    ]
    predicted, scores = model.predict(pa.array([text.encode() for _, text in cases]))
    is_correct = np.equal(predicted, [lang for lang, _ in cases])
    assert (
        0.7 < is_correct.mean() < 0.99 and abs(scores.mean() - is_correct.mean()) < 0.04
    )
    assert len(model.weights) - 1 < np.count_nonzero(
        model.idf
    ) and model.languages == list(LETTERS)


def test_handles_edge_cases_and_scores_long_text_in_full(spark, model):
    rng = random.Random(3)
    long_text = " ".join(
        generate_texts("aa", rng, 1, 2000) + generate_texts("cc", rng, 1, 120_000)
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    actual = collect_rows(
        identify_languages(documents(spark, rows), model), "text lang_pred score"
    )
    assert (
        len(actual) == len(rows) and actual[-1] == actual[-2] and actual[-1][1] == "cc"
    )
    for text, language, score in actual:
        assert (
            0 < score <= 1 and language in LETTERS
            if any(map(str.isalpha, text or ""))
            else language == "und"
        )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(
        make_df(spark, "doc_id long, text string, lang string", [])
    )
    assert collect_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model),
        "lang_pred score",
    ) == [("und", 0)]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "INT(id % 100 = 0) AS label", "binary(lpad(id, 10, ' ')) AS text"
    )
    sample = balanced_sample(df, SampleLimits(rows=300, text_bytes=2000))
    assert len(sample) == 200 and sum(label for label, _ in sample) == 50
    assert (
        balanced_sample(df.repartition(7), SampleLimits(rows=200, text_bytes=10**6))
        == sample
    )


def test_held_out_documents_are_identified_without_label_leakage(
    spark, medium_shop, tmp_path
):
    docs = read_table(spark, medium_shop, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    masked_docs = docs.withColumn(
        "lang", when(is_held_out, "hidden").otherwise(col("lang"))
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = language_id(spark, str(tmp_path)).join(docs, "doc_id")
    assert_same_rows(
        collect_rows(result.select(col("held_out") == is_held_out)),
        [(True,)] * docs.count(),
    )
    assert (
        result.filter("held_out").selectExpr("avg(INT(lang = lang_pred))").first()[0]
        > 0.98
    )
