"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import sentencepiece

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, in that order.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARK_IS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_RULES = 2
_ADDS_PREFIX = 3
_SQUEEZES_SPACES = 4
_ESCAPES_SPACES = 5
_UNIGRAM, _BPE = 1, 2


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A parsed SentencePiece model, with `pieces`, `scores` and `kinds` indexed by piece id.

    `merges` is true for BPE models, which use scores as merge priorities. Unigram models sum the scores.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    rules: dict[str, str]
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ValueError if its encoding would differ from SentencePiece's."""
        fields = list(_fields(model_proto))
        pieces = [
            dict(_fields(value)) for field_num, value in fields if field_num == _PIECE
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(field_num, b"")))
            for field_num in (_TRAINER, _NORMALISER)
        )
        kinds = [piece.get(_KIND, PieceType.NORMAL.value) for piece in pieces]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if (
            algorithm not in (_UNIGRAM, _BPE)
            or trainer.get(_MARK_IS_SUFFIX)
            or not normaliser.get(_ESCAPES_SPACES, 1)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported"
            )
        if {PieceType.USER_DEFINED, PieceType.UNUSED} & set(kinds):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        rules = (
            sentencepiece.SentencePieceNormalizer(model_proto=model_proto).decompile()
            if normaliser.get(_RULES)
            else []
        )
        return cls(
            pieces=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            merges=algorithm == _BPE,
            rules=dict(rules),
            adds_prefix=bool(normaliser.get(_ADDS_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZES_SPACES, 1)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }
