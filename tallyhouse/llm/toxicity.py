"""Toxicity scoring with a bidirectional gated recurrent network over sliding windows of text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tallyhouse.llm.lexicon import Lexicon, EncodedTexts
from tallyhouse.llm.recurrent import Adam, Weights, forward, initial_weights, sigmoid
from tallyhouse.llm.tables import SampleLimits, balanced_sample, utf8
from tallyhouse.llm.tasks import annotate
from tallyhouse.sources.scratch import materialize, scratch_scope

WINDOW = 32
STRIDE = 24

_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `sample` limits the size of the labelled training set."""

    sample: SampleLimits = SampleLimits(rows=6000, text_bytes=12 << 20)
    word_size: int = 8
    character_size: int = 4
    hidden_size: int = 12
    stages: int = 4
    updates_per_stage: int = 120
    batch_size: int = 72
    learning_rate: float = 0.03
    weight_decay: float = 0.02
    # Input noise keeps the network from overfitting to the exact spelling of a small training set.
    input_noise: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose size is independent of the corpus."""

    lexicon: Lexicon
    weights: Weights

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum window probability and the window count for each text."""
        windows = _Windows(EncodedTexts.of(column.to_pylist()), self.lexicon)
        scores = np.zeros(len(column))
        np.maximum.at(
            scores,
            windows.texts,
            sigmoid(windows.logits(self.weights).astype(np.float64)),
        )
        return scores, np.diff(windows.bounds)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents whose `toxic` value in `labels` is 0 or 1.

    Other values and labels with no matching document are ignored. Conflicting labels resolve to toxic.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_scope():
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(
                F.max("toxic").cast("int").alias("label")
            )
        )
        # Sample the ids first so they are small enough to broadcast, which avoids shuffling the texts.
        ids_by_class = (doc_labels.filter(col("label") == label) for label in (0, 1))
        sampled_ids = DataFrame.union(
            *(
                ids.orderBy(xxhash64("doc_id")).limit(config.sample.rows)
                for ids in ids_by_class
            )
        )
        examples = materialize(
            docs.select("doc_id", utf8()).join(broadcast(sampled_ids), "doc_id")
        )
        return fit_network(
            balanced_sample(examples.withColumnRenamed("doc_id", "id"), config.sample),
            config,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, `n_windows` and `predicted` (1 if `score` >= 0.5), using only the full text as input.

    The score is the maximum over overlapping windows that cover every word. A text with no words,
    such as a null or empty one, scores 0. A model trained without toxic examples scores all texts near 0.
    Rows are scored independently, regardless of id or length, so duplicate rows get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = annotate(
        docs,
        [utf8()],
        lambda texts: broadcast_model.value.score(texts),
        "score double, n_windows long",
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_network(
    sample: Sequence[tuple[int, bytes]], config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on `(label, text)` pairs with multiple-instance learning: a label applies to its text's top-scoring window.

    Top windows are reselected at each stage, initially by lexicon score. Each batch samples equally from
    the top windows of toxic texts, the top windows of non-toxic texts, and all windows of non-toxic texts.
    """
    labels = np.array([label for label, _ in sample], np.int64)
    encoded = EncodedTexts.of([text for _, text in sample])
    lexicon = Lexicon.select(encoded, labels)
    rng = np.random.default_rng(config.seed)
    input_size = config.word_size + config.character_size
    weights = initial_weights(input_size, config.hidden_size, rng)
    weights["characters"] = np.zeros((256, config.character_size), np.float32)
    weights["keys"] = np.outer(
        lexicon.leanings, rng.normal(0, 0.1, config.word_size)
    ).astype(np.float32)

    windows = _Windows(encoded, lexicon)
    targets = labels[windows.texts]
    if not targets.any():
        weights["output_bias"] -= 20
        return ToxicityModel(lexicon, weights)

    optimiser = Adam(weights, config.weight_decay)
    for stage in range(config.stages):
        scores = windows.logits(weights) if stage else windows.leanings(lexicon)
        top_windows = np.lexsort((-scores, windows.texts))[
            np.unique(windows.bounds)[:-1]
        ]
        pools = (
            top_windows[targets[top_windows] == 1],
            top_windows[targets[top_windows] == 0],
            np.flatnonzero(targets == 0),
        )
        learning_rate = config.learning_rate * (1 - stage / config.stages)
        for _ in range(config.updates_per_stage):
            batch = np.concatenate(
                [
                    rng.choice(pool, config.batch_size // 3)
                    for pool in pools
                    if len(pool)
                ]
            )
            noise = config.input_noise * rng.standard_normal(
                (WINDOW, input_size, len(batch)), np.float32
            )
            optimiser.step(
                windows.gradients(weights, batch, targets[batch], noise), learning_rate
            )
    return ToxicityModel(lexicon, weights)


class _Windows:
    """Sliding windows over a batch of texts, with embedding lookup and forward and backward passes."""

    def __init__(self, encoded: EncodedTexts, lexicon: Lexicon) -> None:
        self._spelling = encoded
        self._key_rows = lexicon.rows(encoded)
        lengths = np.diff(encoded.bounds)
        counts = np.where(lengths > 0, 1 - np.minimum(WINDOW - lengths, 0) // STRIDE, 0)
        self.bounds = lengths_to_offsets(counts)
        self.texts = offsets_to_row_indices(self.bounds)
        # Shift each text's last window back so that it is full length.
        max_offsets = np.maximum(lengths - WINDOW, 0)[self.texts]
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * STRIDE, max_offsets
        )
        self._starts, self._lengths = (
            encoded.bounds[self.texts] + offsets,
            np.minimum(lengths, WINDOW)[self.texts],
        )

    def logits(self, weights: Weights) -> np.ndarray:
        word_ids = np.arange(len(self._spelling.words))
        embeddings = np.vstack(
            [
                self._embed(weights, batch)
                for batch in _split_batches(word_ids, WINDOW * _WINDOW_BATCH_SIZE)
            ]
        )
        logits = []
        for batch in _split_batches(np.arange(len(self.texts)), _WINDOW_BATCH_SIZE):
            word_ids, mask = self._words_in(batch)
            logits.append(
                forward(weights, embeddings.take(word_ids, axis=0).mT, mask)[0]
            )
        return np.concatenate(logits)

    def leanings(self, lexicon: Lexicon) -> np.ndarray:
        word_scores = lexicon.leanings[self._key_rows].sum(axis=1)[
            self._spelling.numbers
        ]
        prefix_sums = np.concatenate(([0], np.cumsum(word_scores, dtype=np.float64)))
        return prefix_sums[self._starts + self._lengths] - prefix_sums[self._starts]

    def gradients(
        self,
        weights: Weights,
        window_ids: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
    ) -> Weights:
        """Return the gradients of the mean log loss over the given windows."""
        word_ids, mask = self._words_in(window_ids)
        inputs = self._embed(weights, word_ids.ravel()).reshape(*word_ids.shape, -1).mT
        logits, backward = forward(weights, inputs + noise, mask)
        gradients, d_inputs = backward(
            ((sigmoid(logits) - targets) / len(window_ids)).astype(logits.dtype)
        )

        d_keys, d_char_means = np.hsplit(
            d_inputs.mT.reshape(word_ids.size, -1), [weights["keys"].shape[1]]
        )
        word_positions, key_ids, char_ids, lengths = self._inputs_of(word_ids.ravel())
        d_chars = np.repeat(d_char_means / lengths[:, None], lengths, axis=0)
        for name, ids, d_embeddings in ("keys", key_ids, d_keys[word_positions]), (
            "characters",
            char_ids,
            d_chars,
        ):
            gradients[name] = np.column_stack(
                [
                    np.bincount(ids, column, len(weights[name]))
                    for column in d_embeddings.T
                ]
            )
        return gradients

    def _words_in(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = np.arange(WINDOW)[:, None]
        mask = steps < self._lengths[window_ids]
        return self._spelling.numbers[self._starts[window_ids] + steps * mask], mask

    def _inputs_of(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each in-vocabulary key's word position and embedding index, plus the words' bytes and lengths."""
        key_rows = self._key_rows[word_ids]
        words = self._spelling.words
        word_positions, key_types = np.nonzero(key_rows)
        lengths = words.bounds[word_ids + 1] - words.bounds[word_ids]
        return (
            word_positions,
            key_rows[word_positions, key_types],
            words.data[concat_ranges(words.bounds[word_ids], lengths)],
            lengths,
        )

    def _embed(self, weights: Weights, word_ids: np.ndarray) -> np.ndarray:
        """Concatenate each word's summed word and affix embeddings with its mean character embedding."""
        word_positions, key_ids, char_ids, lengths = self._inputs_of(word_ids)
        key_sums = np.zeros(
            (len(word_ids), weights["keys"].shape[1]), weights["keys"].dtype
        )
        np.add.at(key_sums, word_positions, weights["keys"][key_ids])
        char_sums = np.add.reduceat(
            weights["characters"].take(char_ids, axis=0),
            lengths_to_offsets(lengths)[:-1],
        )
        return np.hstack(
            (key_sums, char_sums / lengths[:, None].astype(key_sums.dtype))
        )


def _split_batches(values: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.array_split(values, len(values) // batch_size + 1)
