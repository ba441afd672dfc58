"""Run each operator on its full input table with production settings, reducing large outputs to digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.phrase_dedup import remove_repeated_phrases
from tallyhouse.llm.pieces import encode_pieces
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.llm.url_filter import ALLOW, BLOCK, filter_urls
from tallyhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tallyhouse.sources.scratch import new_scratch_path

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def default_piece_model() -> str:
    """Return the path of the 32,000-piece model, located via the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests() -> dict[str, Column]:
    """Return column expressions for the token count and the SHA-256 digests of `token_ids` and `decoded`."""
    return {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256),
        "decoded_sha256": sha2("decoded", 256),
    }


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that have an earlier occurrence in the corpus."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with an end-of-sequence token, then decode it."""
    docs = read_table(spark, folder, "documents")
    digests = token_digests()
    encoded = encode_pieces(docs, model_path or default_piece_model(), round_trip=True)
    return encoded.withColumns(digests).select("doc_id", *digests)


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% five-word shingle similarity and flag the first in each cluster as `kept`."""
    clustered = find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(percent=85)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of 35-word phrases that appear more than once in the corpus."""
    deduped = remove_repeated_phrases(read_table(spark, folder, "documents"), window=35)
    normalised_text = trim(
        regexp_replace("kept_text", r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws("", normalised_text), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by applying `URL_RULES` to its URL and aliases."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `output` (a scratch path by default), then read back and describe each record."""
    output = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), output)
    return resolve_revisits(read_warc(spark, output))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), count=20
    ).orderBy("query_id", "rank")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a fifth of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_windows"
    )
