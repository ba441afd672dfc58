"""SentencePiece tokenization: a backtracking BPE encoder and its decoder.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the BPE encoding
of its own text. The encoder therefore scans left to right, tries the longest match first, and
backtracks when no piece is compatible with the previous one. Each prefix has only one valid encoding,
so failed positions are never retried, which keeps the running time linear.
"""

import re
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.piece_model import SPACE, PieceType, PieceModel
from tallyhouse.llm.tables import utf8
from tallyhouse.llm.tasks import annotate
from tallyhouse.llm.texts import Texts, decode_text

_REMEMBERED = 340_000
_MAX_CACHED_LENGTH = 64
_SENTINEL = -1


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text into a `token_ids` column, matching the SentencePiece library exactly.

    With `round_trip`, also decode the ids into a `decoded` column in the same pass. Null text is treated
    as empty, and empty text yields only the requested start and end ids. Rows are encoded independently,
    regardless of id or length, so duplicate rows get identical results. Ties between merges with equal
    scores are broken leftmost first.
    """
    codec = _broadcast_codec(docs, model_path)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = codec.value.encode(texts, add_start, add_end)
        return (ids, codec.value.decode(ids)) if round_trip else (ids,)

    return annotate(
        docs,
        [utf8()],
        encode_batch,
        "token_ids array<int>" + (", decoded string" if round_trip else ""),
    )


def decode_pieces(rows: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Control ids, null ids and null arrays produce no text."""
    codec = _broadcast_codec(rows, model_path)
    ids = array_compact(coalesce(col("token_ids").cast("array<int>"), F.array()))
    return annotate(
        rows, [ids], lambda id_lists: (codec.value.decode(id_lists),), "decoded string"
    )


def _broadcast_codec(rows: DataFrame, model_path: str) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(
        PieceCodec(PieceModel.read(model_path))
    )


class PieceCodec:
    """Encoder and decoder for Arrow columns. Lookup tables are built lazily on the worker."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    @cached_property
    def _encoder(self) -> "_Encoder":
        return _Encoder(self.model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        def piece_to_bytes(text: str, piece_type: int) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes([int(text.strip("<>"), 16)])
            special_surfaces = {
                PieceType.CONTROL: b"",
                PieceType.UNKNOWN: self.model.unknown_surface,
            }
            return special_surfaces.get(piece_type, text.replace(SPACE, " ").encode())

        return pa.array(
            map(piece_to_bytes, self.model.texts, self.model.kinds), pa.large_binary()
        )

    def encode(self, texts: pa.Array, add_start: bool, add_end: bool) -> pa.Array:
        """Encode each text in a column of UTF-8 bytes as a list of token ids."""
        prefix = array("i", [self.model.start_id] if add_start else []).tobytes()
        suffix = array("i", [self.model.end_id] if add_end else []).tobytes()
        rows = [
            prefix + self._encoder.packed_ids(decode_text(text)) + suffix
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(rows), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) // ids.itemsize for row in rows]), ids
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        surfaces = Texts.of(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(offsets):
            byte_start = surfaces.bounds[start] + self._opens_with_dummy_space(
                ids[start:end]
            )
            texts.append(
                decode_text(surfaces.data[byte_start : surfaces.bounds[end]].tobytes())
            )
        return texts

    def _opens_with_dummy_space(self, ids: np.ndarray) -> bool:
        non_control = (
            self.model.texts[piece]
            for piece in ids
            if self.model.kinds[piece] != PieceType.CONTROL
        )
        return self.model.dummy_prefix and next(non_control, "").startswith(SPACE)


class _BoundedCache(dict):
    """A memoization cache that evicts the newest half when full, since frequent keys tend to appear early."""

    def __init__(
        self,
        function: Callable,
        should_cache: Callable[[Hashable], bool] = lambda _: True,
    ) -> None:
        self._function = function
        self._worth_keeping = should_cache

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _REMEMBERED:
            for _ in range(_REMEMBERED // 2):
                self.popitem()
        result = self._function(key)
        if self._worth_keeping(key):
            self[key] = result
        return result


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        ids_by_type = {piece_type: {} for piece_type in PieceType}
        for piece, (text, piece_type) in enumerate(
            zip(model.texts, model.kinds, strict=True)
        ):
            ids_by_type[piece_type][text] = piece
        self._ids = ids_by_type[PieceType.NORMAL]
        self._byte_ids = [
            ids_by_type[PieceType.BYTE][f"<0x{value:02X}>"] for value in range(256)
        ]
        self._sizes = [len(text) for text in model.texts]
        self._next_shorter = [self._longest_proper_prefix(text) for text in model.texts]
        self._automaton = ahocorasick.Automaton()
        for text, piece in self._ids.items():
            self._automaton.add_word(text, (len(text) - 1, piece))
        self._automaton.make_automaton()
        self._segments = _segment_pattern(list(self._ids)).findall
        self._compatible = _BoundedCache(self._merges_back)
        self._encoded = _BoundedCache(
            self._encode_segment, lambda segment: len(segment) <= _MAX_CACHED_LENGTH
        )

    def packed_ids(self, text: str) -> bytes:
        escaped = (SPACE if text and self._model.dummy_prefix else "") + text.replace(
            " ", SPACE
        )
        return b"".join(map(self._encoded.__getitem__, self._segments(escaped)))

    def _encode_segment(self, segment: str) -> bytes:
        if len(segment) == 1 and segment not in self._ids:
            return array(
                "i", [self._byte_ids[value] for value in segment.encode()]
            ).tobytes()
        return array("i", self._backtrack(segment)).tobytes()

    def _backtrack(self, segment: str) -> list[int]:
        length = len(segment)
        sizes = self._sizes
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_match = [_SENTINEL] * (length + 1)
        for last_index, (distance_to_start, piece) in self._automaton.iter(segment):
            longest_match[last_index - distance_to_start] = piece

        failed_bitset = bytearray(length // 8 + 1)
        token_ids = [_SENTINEL]
        position = 0
        piece = longest_match[0]
        vocab_size = len(sizes)
        while position < length:
            end = position + sizes[piece]
            if (
                compatible[token_ids[-1] * vocab_size + piece]
                and not failed_bitset[end >> 3] >> (end & 7) & 1
            ):
                token_ids.append(piece)
                position, piece = end, longest_match[end]
                continue
            while next_shorter[piece] == _SENTINEL:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = token_ids.pop()
                position -= sizes[piece]
            piece = next_shorter[piece]
        return token_ids[1:]

    def _merges_back(self, pair_key: int) -> bool:
        """Check whether BPE reproduces a pair of pieces, or a lone first piece, from their characters."""
        expected = [
            self._model.texts[piece]
            for piece in divmod(pair_key, len(self._sizes))
            if piece != _SENTINEL
        ]
        symbols = list("".join(expected))
        ids = self._ids
        scores = self._model.scores
        while merges := [
            (-scores[ids[a + b]], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in ids
        ]:
            _, i = min(merges)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == expected

    def _longest_proper_prefix(self, text: str) -> int:
        prefixes = (text[:size] for size in range(len(text) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), _SENTINEL
        )


def _segment_pattern(pieces: list[str]) -> re.Pattern:
    """Build a regex that splits at boundaries no piece spans: before spaces and between disjoint character sets."""
    alphabets: list[set[str]] = []
    for piece in pieces:
        chars = set(piece.lstrip(SPACE))
        if (
            len(piece) > 1
            and chars
            and not any(chars <= alphabet for alphabet in alphabets)
        ):
            merged = chars.union(
                *(alphabet for alphabet in alphabets if alphabet & chars)
            )
            alphabets = [
                merged,
                *(alphabet for alphabet in alphabets if not alphabet & chars),
            ]
    runs = "|".join(
        f"[{re.escape(''.join(sorted(chars)))}]+"
        for chars in sorted(alphabets, key=len, reverse=True)
    )
    return re.compile(f"{SPACE}*(?:{runs or SPACE})|{SPACE}+|.", re.DOTALL)
