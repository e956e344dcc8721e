"""Parses the fields of a SentencePiece model file that are needed for encoding and decoding."""

import struct
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
_UNIGRAM, _BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the model's list of pieces."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary and its normaliser settings."""

    pieces: list[Piece]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_blanks: bool


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting features that would be encoded incorrectly."""
    pieces, submessages = [], {}
    for field_number, value in _iter_protobuf_fields(content):
        submessages[field_number] = fields = dict(_iter_protobuf_fields(value))
        if field_number == 1:
            (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
            pieces.append(Piece(fields[1].decode(), score, fields.get(3, NORMAL)))
    trainer_spec = submessages.get(2, {})
    normaliser_spec = submessages.get(3, {})
    model_type = trainer_spec.get(3, _UNIGRAM)
    whitespace_as_suffix = trainer_spec.get(24)
    if (
        model_type not in (_UNIGRAM, _BPE)
        or whitespace_as_suffix
        or not normaliser_spec.get(5, True)
    ):
        raise ValueError(
            "only unigram and BPE models that mark the start of words are supported"
        )
    if {piece.kind for piece in pieces} - {
        NORMAL,
        UNKNOWN,
        CONTROL,
        USER_DEFINED,
        BYTE,
    }:
        raise ValueError("unused pieces are not supported")
    if any(piece.kind == USER_DEFINED and " " in piece.text for piece in pieces):
        raise ValueError("user-defined pieces with unmarked spaces are not supported")
    return PieceModel(
        pieces,
        is_bpe=model_type == _BPE,
        character_map=normaliser_spec.get(2, b""),
        adds_prefix=bool(normaliser_spec.get(3, True)),
        squeezes_blanks=bool(normaliser_spec.get(4, True)),
    )
