"""Parse the vocabulary and settings from a SentencePiece protobuf model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import Self

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECE, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _START_ID, _END_ID, _UNKNOWN_SURFACE = (
    3,
    24,
    35,
    41,
    42,
    44,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by piece id, with its encoding and decoding settings."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    start_id: int
    end_id: int
    dummy_prefix: bool
    unknown_surface: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a BPE model with byte fallback and no normalisation. Raise `ValueError` for unsupported models."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_iter_protobuf_fields(payload))
            for number, payload in fields
            if number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        texts = [piece[_TEXT].decode() for piece in pieces]
        piece_types = [piece.get(_KIND, PieceType.NORMAL.value) for piece in pieces]
        normal = {
            text
            for text, piece_type in zip(texts, piece_types, strict=True)
            if piece_type == PieceType.NORMAL
        }
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "trims spaces": normaliser.get(_TRIM_SPACES, 1),
            "leaves spaces unmarked": not normaliser.get(_ESCAPE_SPACES, 1),
            "has spaces after text": trainer.get(_SPACE_AS_SUFFIX)
            or any(SPACE in t.lstrip(SPACE) for t in normal),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
            "has pieces with unknown characters": not normal.issuperset(
                "".join(normal)
            ),
        }
        if errors := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"cannot encode exactly with {path}: it {' and '.join(errors)}"
            )
        return cls(
            texts=texts,
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=piece_types,
            start_id=trainer.get(_START_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte = message[offset]
            value, shift, offset = value | (byte & 127) << shift, shift + 7, offset + 1
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
