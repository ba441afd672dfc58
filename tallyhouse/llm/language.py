"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal and elastic-net regularisation (McMahan et al., 2013), and the
probabilities are then calibrated with temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets
from tallyhouse.llm.tables import SampleLimits, balanced_sample, utf8
from tallyhouse.llm.tasks import (
    Batches,
    annotate,
    map_partitions,
    slice_batches,
    iter_slices,
)
from tallyhouse.llm.texts import decode_text

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

_HASH_FACTOR = np.uint32(0x9E3779B1)
_NGRAM_SENTINEL = np.iinfo(np.uint32).max
_EXCERPT_SIZES = 8, 24, 96
_CALIBRATION_INTERVAL = 5

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `sample` limits the size of the labelled training sample."""

    sample: SampleLimits = SampleLimits(rows=6000, text_bytes=12 << 20)
    updates: int = 600
    batch_size: int = 64
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size is bounded by `FEATURES` times the number of languages, regardless of corpus size."""

    languages: list[str]
    idf: np.ndarray
    # Maps each feature to its row in `weights`. Features pruned by the L1 penalty share row 0, which is all zeros.
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text_array: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(text_array), np.zeros(len(text_array))
        texts = [decode_text(text) for text in text_array.to_pylist()]
        offsets, features, values = _tf_idf(texts, self.idf)
        weights = self.weights.take(self.weight_rows[features], axis=0)
        logits = np.array(
            [values[a:b] @ weights[a:b] for a, b in pairwise(offsets.tolist())],
            np.float64,
        )
        probabilities = _softmax(logits / self.temperature)
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        predictions = zip(probabilities.argmax(axis=1), has_letter, strict=True)
        languages = [
            self.languages[label] if is_valid else UNDETERMINED
            for label, is_valid in predictions
        ]
        return languages, probabilities.max(axis=1) * has_letter


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the `text` of documents that have a `lang` label.

    Document frequencies are computed over all labelled documents. The weights are fitted on a bounded,
    class-balanced sample, augmented with short excerpts so that the model also handles short texts.
    A fifth of each language's sample is held out for temperature calibration.
    """
    labelled_df = docs.filter("lang IS NOT NULL AND text <> ''").select(
        col("doc_id").alias("id"), col("lang").cast("string").alias("label"), utf8()
    )
    idf = _inverse_document_frequencies(labelled_df.select("text"))
    sample = balanced_sample(labelled_df, config.sample)
    languages = sorted({language for language, _ in sample})

    rng = np.random.default_rng(config.seed)
    training, calibration = [], []
    for label, language in enumerate(languages):
        for count, text in enumerate(
            (decode_text(text) for name, text in sample if name == language), start=1
        ):
            starts = rng.integers(
                np.maximum(len(text) - np.array(_EXCERPT_SIZES), 0) + 1
            )
            excerpts = [
                text[start : start + size]
                for start, size in zip(starts, _EXCERPT_SIZES, strict=True)
            ]
            (training if count % _CALIBRATION_INTERVAL else calibration).extend(
                (label, part) for part in [text, *excerpts]
            )

    weights = _fit_ftrl(
        *_vectorise_examples(training, idf), len(languages), config, rng
    )
    is_nonzero = weights.any(axis=1)
    return LanguageModel(
        languages=languages,
        idf=idf,
        weight_rows=(np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        weights=np.vstack(
            (np.zeros((1, len(languages)), np.float32), weights[is_nonzero])
        ),
        temperature=_fit_temperature(*_vectorise_examples(calibration, idf), weights),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, using the full text as the only input.

    Null texts and texts without letters get `und` and 0, as do all texts if the model had no training
    data. Ties go to the first language in sort order. Each row is scored independently, regardless of
    its id or length, so duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        [utf8()],
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, features and counts of a slice's hashed n-grams. Padding gives every text at least one."""
    padded = [f" {text.lower()} " for text in texts]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    rows = np.repeat(row_keys[:-1], lengths)
    ends = lengths_to_offsets(lengths)[1:]

    keys = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15) + np.roll(code_points, -shift)) * _HASH_FACTOR
        np.bitwise_or(rows, hashes >> 32 - FEATURE_BITS, out=keys[shift])
        for offset_from_end in range(1, shift + 1):
            keys[shift, ends - offset_from_end] = _NGRAM_SENTINEL
    keys = keys.ravel()
    keys.sort()
    runs = run_offsets(keys[: np.searchsorted(keys, row_keys[-1])])
    unique_keys = keys[runs[:-1]]
    return (
        np.searchsorted(unique_keys, row_keys),
        (unique_keys & FEATURES - 1).astype(np.int32),
        np.diff(runs),
    )


def _tf_idf(
    texts: Sequence[str], idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return (
        offsets,
        features,
        values / np.repeat(np.maximum(norms, 1e-9), np.diff(offsets)),
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF, with zero for unseen features. An extra trailing feature counts the documents."""

    def count_frequencies(batches: Batches) -> Iterator[tuple]:
        frequencies = np.zeros(FEATURES + 1, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                frequencies,
                _count_ngrams(
                    [decode_text(text) for text in batch["text"].to_pylist()]
                )[1],
                1,
            )
            frequencies[FEATURES] += len(batch)
        yield np.flatnonzero(frequencies), frequencies[frequencies > 0]

    counts = (
        map_partitions(texts, count_frequencies, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(FEATURES + 1)
    frequencies[counts[0].to_numpy()] = counts[1].to_numpy()
    doc_frequencies = frequencies[:FEATURES]
    num_docs = frequencies[FEATURES]
    return np.where(
        doc_frequencies > 0, 1 + np.log((1 + num_docs) / (1 + doc_frequencies)), 0
    ).astype(np.float32)


def _vectorise_examples(
    examples: Sequence[tuple[int, str]], idf: np.ndarray
) -> tuple[list[SparseVector], np.ndarray]:
    texts = [text for _, text in examples]
    vectors = []
    for batch_slice in iter_slices(pa.array(texts, pa.string())):
        offsets, features, values = _tf_idf(texts[batch_slice], idf)
        vectors.extend((features[a:b], values[a:b]) for a, b in pairwise(offsets))
    return vectors, np.array([label for label, _ in examples], np.int64)


def _fit_ftrl(
    vectors: list[SparseVector],
    labels: np.ndarray,
    num_classes: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    z, grad_sq_sum = np.zeros((2, FEATURES, num_classes), np.float32)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(z[features]) * np.maximum(
            np.abs(z[features]) - config.l1, 0
        )
        return -thresholded / (
            (config.smoothing + np.sqrt(grad_sq_sum[features])) / config.learning_rate
            + config.l2
        )

    for _ in range(config.updates if vectors else 0):
        batch = rng.integers(len(vectors), size=config.batch_size)
        features, values = zip(*(vectors[index] for index in batch), strict=True)
        active_features, columns = np.unique(
            np.concatenate(features), return_inverse=True
        )
        design_matrix = np.zeros((len(batch), len(active_features)), np.float32)
        design_matrix[
            np.repeat(np.arange(len(batch)), list(map(len, features))), columns
        ] = np.concatenate(values)

        weights = compute_weights(active_features)
        errors = _softmax(np.einsum("ef,cf->ec", design_matrix, weights.T.copy()))
        errors[np.arange(len(batch)), labels[batch]] -= 1
        gradient = np.einsum("ec,ef->cf", errors, design_matrix).T
        old_sq_sum = grad_sq_sum[active_features]
        grad_sq_sum[active_features] = new_sq_sum = old_sq_sum + gradient**2
        z[active_features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
            / config.learning_rate
            * weights
        )
    return compute_weights(slice(None))


def _fit_temperature(
    vectors: list[SparseVector], labels: np.ndarray, weights: np.ndarray
) -> float:
    """Find the temperature that minimises log loss. Label smoothing of 1 / (n + 1) stops it collapsing to zero."""
    if not vectors:
        return 1.0
    logits = np.array(
        [values @ weights[features] for features, values in vectors], np.float64
    )
    label_smoothing = 1 / (len(labels) + 1)
    num_classes = weights.shape[1]
    targets = (
        np.eye(num_classes)[labels] * (1 - label_smoothing)
        + label_smoothing / num_classes
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
