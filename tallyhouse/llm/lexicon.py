"""Word- and character-level input features for the toxicity network."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import offsets_to_row_indices, run_offsets
from tallyhouse.llm.texts import ALPHANUMERIC, Texts, decode_text

# Byte lengths of the word prefixes and suffixes that can have an embedding.
AFFIX_SIZES = range(3, 9)
KEYS_PER_WORD = 1 + 2 * len(AFFIX_SIZES)

# Punctuation and spaces from the Unicode General Punctuation and Latin-1 blocks.
_UNICODE_SEPARATORS = r"[\x{2000}-\x{206F}\x{A0}¡«»¿]"
_MIN_EVIDENCE = 10.0
_MIN_TOXIC_TEXTS = 3
_MAX_VOTES_PER_TEXT = 4
_COMMON_DOC_FREQUENCY = 200
_MAX_KEYS_PER_KIND = 2000


class EncodedTexts(NamedTuple):
    """Texts dictionary-encoded as indices into `words`; text `i` is `numbers[bounds[i]:bounds[i + 1]]`."""

    words: Texts
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Self:
        """Lowercase the texts, split them into alphanumeric tokens and dictionary-encode the tokens."""
        lowercased = pc.utf8_lower(pa.array(map(decode_text, texts), pa.large_string()))
        words = Texts.of(
            pc.replace_substring_regex(lowercased, _UNICODE_SEPARATORS, " ")
        ).words(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        return cls(
            Texts.of(encoded.dictionary), encoded.indices.to_numpy(), words.bounds
        )

    def keys(self, kind: int) -> np.ndarray:
        """Return each distinct word's hash (kind 0), or its packed prefix or suffix (0 if the word is too short)."""
        if kind == 0:
            return self.words.words().hashes()
        starts = self.words.bounds[:-1]
        ends = self.words.bounds[1:]
        size = AFFIX_SIZES[(kind - 1) // 2]
        is_suffix = kind % 2 == 0
        return self.words.packed(
            np.maximum(ends - size, 0) if is_suffix else starts, size
        ) * (ends - starts >= size)


@dataclass(frozen=True)
class Lexicon:
    """The embedding vocabulary for each kind of key, and the log odds of label 1 for each embedding row.

    There are few labelled texts relative to the vocabulary, so embedding every word would overfit.
    Only frequent words get an embedding, along with words and affixes whose association with label 1
    passes a likelihood-ratio test. Row 0 represents all out-of-vocabulary keys.
    """

    keys: list[np.ndarray]
    leanings: np.ndarray

    @classmethod
    def select(cls, encoded: EncodedTexts, labels: np.ndarray) -> Self:
        """Select the vocabulary from labelled texts, counting each key once per distinct word in a text.

        Several forms of a stem in one text are stronger evidence than a single word, so a stem can be learned
        from only a few texts. Counts are capped per text and key so that no long text dominates.
        """
        vocab_size = max(len(encoded.words), 1)
        text_ids, word_ids = np.divmod(
            _distinct(
                offsets_to_row_indices(encoded.bounds) * vocab_size + encoded.numbers
            ),
            vocab_size,
        )
        selected_keys = []
        selected_log_odds = [np.zeros(1)]
        for kind in range(KEYS_PER_WORD):
            keys, key_ids = np.unique(encoded.keys(kind), return_inverse=True)
            text_key_pairs, form_counts = np.unique(
                text_ids * vocab_size + key_ids[word_ids], return_counts=True
            )
            pair_text_ids, pair_key_ids = np.divmod(text_key_pairs, vocab_size)
            counts, is_toxic = (
                np.minimum(form_counts, _MAX_VOTES_PER_TEXT),
                labels[pair_text_ids],
            )
            total, positive, toxic_doc_freq = (
                np.bincount(pair_key_ids, w, len(keys))
                for w in (counts, counts * is_toxic, is_toxic)
            )
            base_rate = (positive.sum() + 1) / (total.sum() + 2)
            llr = _log_ratio(positive, total * base_rate) + _log_ratio(
                total - positive, total * (1 - base_rate)
            )
            log_odds = np.log((positive + 1) / (total - positive + 1))
            is_significant = (llr >= _MIN_EVIDENCE) & (
                toxic_doc_freq >= _MIN_TOXIC_TEXTS
            )
            is_predictive = (
                is_significant & (log_odds > 0) & (positive > total * base_rate)
            )
            candidates = np.flatnonzero(
                (keys != 0)
                & (is_predictive | ((kind == 0) & (total >= _COMMON_DOC_FREQUENCY)))
            )
            top_indices = candidates[
                np.argsort(-llr[candidates], kind="stable")[:_MAX_KEYS_PER_KIND]
            ]
            selected_keys.append(keys[top_indices])
            selected_log_odds.append((log_odds * is_predictive)[top_indices])
        return cls(selected_keys, np.concatenate(selected_log_odds).astype(np.float32))

    def rows(self, encoded: EncodedTexts) -> np.ndarray:
        """Look up the embedding row for each distinct word and kind of key."""
        rows = np.zeros((len(encoded.words), KEYS_PER_WORD), np.uint16)
        offset = 1
        for kind, keys in enumerate(self.keys):
            rows[:, kind] = (
                pc.index_in(encoded.keys(kind), pa.array(keys))
                .fill_null(-offset)
                .to_numpy()
                + offset
            )
            offset += len(keys)
        return rows


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_offsets(values)[:-1]]


def _log_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(np.maximum(observed, 1) / expected)
