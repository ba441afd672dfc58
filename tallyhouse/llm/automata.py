"""Aho-Corasick automata over dictionary-encoded word sequences."""

from itertools import chain

import ahocorasick
import numpy as np

_DIGIT_BITS = 6


class PhraseAutomaton:
    """Finds every occurrence of the phrases `codes[starts[i]:ends[i]]`, where all codes are below `code_count`.

    Each word code is encoded as a few base-64 digits. This gives a smaller trie than raw characters
    and keeps the fan-out low, which matters because the library scans child nodes linearly.
    The first digit uses a separate symbol range, so a match cannot start mid-word.
    """

    def __init__(
        self, codes: np.ndarray, code_count: int, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        self._digits = max(1, -(-(code_count - 1).bit_length() // _DIGIT_BITS))
        encoded = self._spell(codes)
        spans = zip(
            (starts * self._digits).tolist(),
            (ends * self._digits).tolist(),
            strict=True,
        )
        phrase_to_id: dict[str, int] = {}
        # Duplicate phrases share an ID.
        self.numbers = np.array(
            [
                phrase_to_id.setdefault(encoded[a:b], len(phrase_to_id))
                for a, b in spans
            ],
            np.int64,
        )
        self._lengths = np.array(
            [len(phrase) // self._digits for phrase in phrase_to_id], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase, phrase_id in phrase_to_id.items():
            self._automaton.add_word(phrase, phrase_id)
        self._automaton.make_automaton()

    def find(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase ID, start and end of each match that does not cross a row boundary."""
        matches = self._automaton.iter(self._spell(codes)) if len(self._lengths) else ()
        last_positions, phrase_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = (last_positions + 1) // self._digits
        starts = ends - self._lengths[phrase_ids]
        within_row = ends <= offsets[np.searchsorted(offsets, starts, "right")]
        return phrase_ids[within_row], starts[within_row], ends[within_row]

    def _spell(self, codes: np.ndarray) -> str:
        base = 1 << _DIGIT_BITS
        symbols = np.empty((len(codes), self._digits), np.uint8)
        for digit in range(self._digits):
            symbols[:, digit] = (codes >> digit * _DIGIT_BITS & base - 1) + (
                1 if digit else 1 + base
            )
        return symbols.tobytes().decode("latin-1")
