"""Parse a SentencePiece ``.model`` file, which is a single protobuf message."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

# Field numbers and enum values of the public schema, sentencepiece_model.proto.
PIECES = 1
TRAINER_SPEC = 2
NORMALIZER_SPEC = 3
DENORMALIZER_SPEC = 5
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACE = 4
ESCAPE_WHITESPACE = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, LENGTH_DELIMITED = 0, 2
FIXED_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and settings for encoding and decoding. Piece ids are indices into ``pieces``."""

    serialized: bytes
    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model file. The path only needs to be accessible from the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model with word-start markers. Others raise ``ValueError``."""
        fields = list(_iter_fields(serialized))
        trainer, normalizer, denormalizer = (
            dict(_iter_fields(dict(fields).get(field_num, b"")))
            for field_num in (TRAINER_SPEC, NORMALIZER_SPEC, DENORMALIZER_SPEC)
        )
        algorithm = trainer.get(MODEL_TYPE, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(WHITESPACE_AS_SUFFIX) or not normalizer.get(
            ESCAPE_WHITESPACE, True
        ):
            raise ValueError(
                "only models that put a marker before each word are supported"
            )
        if denormalizer.get(CHARACTER_MAP):
            raise ValueError("models with denormalisation rules are not supported")
        return cls(
            serialized=serialized,
            pieces=tuple(
                _parse_piece(value)
                for field_num, value in fields
                if field_num == PIECES
            ),
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(CHARACTER_MAP, b""),
            add_dummy_prefix=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespace=bool(normalizer.get(REMOVE_EXTRA_WHITESPACE, True)),
        )

    @property
    def unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message))
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_TYPE, NORMAL))


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_num, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
            yield field_num, value
            continue
        if wire_type == LENGTH_DELIMITED:
            size, offset = _read_varint(message, offset)
        else:
            size = FIXED_BYTES.get(wire_type)
        if size is None or offset + size > len(message):
            raise ValueError("not a SentencePiece model")
        yield field_num, message[offset : offset + size]
        offset += size


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("not a SentencePiece model")
