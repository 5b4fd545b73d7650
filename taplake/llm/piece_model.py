"""Parse the vocabulary and normalization rules from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

import sentencepiece

SPACE_MARKER = "▁"


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Protobuf field numbers for the model, piece, trainer and normalizer messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces``, ``scores`` and ``kinds`` are indexed by piece id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    rules: dict[str, str]
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE or unigram model. It must use the space marker as a prefix and contain no unused pieces."""
        model_proto = Path(path).read_bytes()
        fields = list(_fields(model_proto))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        pieces = [entry[_TEXT].decode() for entry in entries]
        kinds = [entry.get(_KIND, int(PieceType.NORMAL)) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or PieceType.UNUSED in kinds:
            raise ValueError(
                f"{path} is not a BPE or unigram model without unused pieces"
            )
        if any(
            " " in piece and kind == PieceType.USER_DEFINED
            for piece, kind in zip(pieces, kinds, strict=True)
        ):
            raise ValueError(
                f"{path} has a user-defined piece with a space that is not marked"
            )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(f"{path} does not mark spaces at the start of pieces")
        has_rules = normalizer_spec.get(_CHARACTER_MAP)
        return cls(
            pieces=pieces,
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            merges_pairs=model_type == _BPE,
            rules=(
                dict(
                    sentencepiece.SentencePieceNormalizer(
                        model_proto=model_proto
                    ).decompile()
                )
                if has_rules
                else {}
            ),
            adds_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
