"""Text batches stored as one contiguous UTF-8 byte array, with vectorized word tokenization."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# Word-byte lookup tables: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value > 127 for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 32
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def decode_text(text: bytes | None) -> str:
    """Decode UTF-8, treating null as empty and substituting one replacement character per invalid byte."""
    try:
        return (text or b"").decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a single buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased, preserving byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy with spans of `data` removed. Spans must be sorted, disjoint and each within one text."""
        edges = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        return Texts(
            self.data[keep_mask],
            self.bounds
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)],
        )

    @cached_property
    def octets(self) -> np.ndarray:
        """The 8-byte window starting at each position, as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each range into a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def words(self, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Tokenize each text into maximal runs of word bytes."""
        word_mask = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        mid_word = np.zeros(len(word_mask) + 1, bool)
        mid_word[1:-1] = word_mask[1:] & word_mask[:-1]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~mid_word[:-1])
        ends = np.flatnonzero(word_mask & ~mid_word[1:]) + 1
        return Words(
            self, word_mask, starts, ends, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Words:
    """Word spans: word `j` is `texts.data[starts[j]:ends[j]]`, and text `i` has words `bounds[i]:bounds[i + 1]`."""

    texts: Texts
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return Texts(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.texts.packed(self.starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.texts.packed(
                    self.starts[pending] + offset, lengths[pending] - offset
                )
            )
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.texts.data[self.starts[index] : self.ends[index]]
            )
        return hashes
