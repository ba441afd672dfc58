"""Test the corpus pipeline on synthetic documents designed to exercise every stage."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.llm.queries import default_piece_model
from tests.llm.corpora import make_df, random_words, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, doc_rows, benchmark_rows):
    with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, doc_rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)

    def make_text(num_words, alphabet="abcdeéf"):
        return " ".join(random_words(rng, num_words, alphabet))

    passage = make_text(60)
    question = make_text(12)
    prefix = make_text(50)
    suffix = make_text(50)
    clean = {
        n: f" {make_text(99, 'uvwxyz' if n % 2 else 'abcdeéf')}\n" for n in range(40)
    } | {None: make_text(90_000)}
    contaminated = f"{make_text(40)} {question.title()}!".replace("É", "é")
    dropped = [None, "12 34", clean[0], clean[2] + "and more", passage, contaminated]
    texts = clean | {100: f"{prefix} {passage}", 102: f"{passage}\n{suffix}"}
    texts |= {200 + 2 * i: text for i, text in enumerate(dropped)}
    doc_rows = [
        (n, text, "odd" if n and n % 2 else "even", None, text and len(text))
        for n, text in texts.items()
    ]

    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, doc_rows + doc_rows[:2], [(1, question)])
    )
    tokenizer = SentencePieceProcessor(model_file=default_piece_model())
    expected = clean | {100: f"{prefix} ", 102: suffix}
    assert_same_rows(
        collect_rows(
            result_df, "doc_id text n_chars token_ids score kept others `a.b`"
        ),
        [
            (n, text, len(text), tokenizer.encode(text, add_eos=True), *["given"] * 4)
            for n, text in expected.items()
        ],
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [], [])
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_dfs = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(df.isEmpty() for df in result_dfs) and all(
        df.dtypes == docs_df.dtypes for df in result_dfs[:-1]
    )


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(spark):
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "words", None, None, None), (2, "42", None, None, None)],
    )
    assert collect_rows(
        corpus_pipeline.keep_identified_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]
