"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and handles
empty input. All stages except the last preserve the input columns, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct, when

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.queries import default_piece_model, token_digests
from tallyhouse.llm.tables import columns_except, read_table
from tallyhouse.sources.scratch import materialize_result

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    Null texts and texts without letters are dropped. If no document has a `lang`, all other rows are kept.
    Rows are evaluated independently, so duplicate rows get the same result.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _apply_stage(
        docs,
        lambda texts: identify_languages(texts, model).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% similarity on five-word shingles).

    Documents with no words or a null id are kept. Among rows sharing an id, only the maximum text is considered.
    """
    return _apply_stage(docs, lambda texts: find_near_duplicates(texts).filter("kept"))


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 35-word phrases that occur more than once, and drop documents that lose all their words.

    `n_chars` is recomputed for modified documents. All others, including those with null or empty text or
    a null id, are unchanged. Among rows sharing an id, the one with the maximum text is kept.
    """

    def deduplicate_phrases(texts: DataFrame) -> DataFrame:
        deduped = remove_repeated_phrases(texts).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
        if "n_chars" in docs.columns:
            length = char_length("kept_text").cast(docs.schema["n_chars"].dataType)
            n_chars = when(col("n_removed") > 0, length).otherwise(
                col("others.n_chars")
            )
            deduped = deduped.withColumn(
                "others", col("others").withField("n_chars", n_chars)
            )
        return deduped.withColumn("text", col("kept_text"))

    return _apply_stage(docs, deduplicate_phrases)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a `benchmark` item, or contain a shorter item in full.

    Null and empty texts are kept. Rows are evaluated independently, so duplicate rows get the same result.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_stage(
        docs,
        lambda texts: find_contamination(texts, benchmark).filter("NOT contaminated"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add EOS-terminated `token_ids`, the token count, and digests of the ids and the decoded text.

    Null or empty text encodes to just the EOS id. Existing columns with the same names are overwritten.
    """
    encoded = encode_pieces(docs, default_piece_model(), round_trip=True)
    return encoded.withColumns(token_digests()).drop("decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_phrases),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs


def _apply_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to ids and texts, packing the other columns into a struct to avoid name collisions."""
    packed = docs.select(
        "doc_id", "text", struct(*columns_except(docs, "text")).alias("others")
    )
    return transform(packed).select("text", "others.*").select(columns_except(docs))
