"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, as numbered in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"

_BPE_MODEL_TYPE = 2
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: pieces, scores and types indexed by ID, with space markers replaced by spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    leading_space: bool = True
    unknown_text: str = " ⁇ "

    @classmethod
    def read(cls, path: str) -> PieceModel:
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a serialized model protobuf. Raise ``ValueError`` if its tokenization cannot be reproduced exactly."""
        fields = list(_fields(data))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3, 5)
        )
        piece_types = tuple(entry.get(3, NORMAL) for entry in entries)
        unsupported = {
            "is not of the merge type": trainer.get(3) != _BPE_MODEL_TYPE,
            "puts spaces at the end of words": trainer.get(24),
            "rewrites characters": normalizer.get(2) or denormalizer.get(2),
            "removes extra spaces": normalizer.get(4, True),
            "leaves spaces unmarked": not normalizer.get(5, True)
            or any(b" " in entry[1] for entry in entries),
            "has user-defined or unused pieces": set(piece_types)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {' and '.join(reasons)}")
        return cls(
            tuple(entry[1].decode().replace(SPACE_MARKER, " ") for entry in entries),
            tuple(struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries),
            piece_types,
            bool(normalizer.get(3, True)),
            trainer[44].decode() if 44 in trainer else cls.unknown_text,
        )


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message: an int for varints, otherwise raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (_FIXED_WIRE_TYPE_SIZES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value
