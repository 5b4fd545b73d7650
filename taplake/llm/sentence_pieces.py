"""Encode and decode document tables with a SentencePiece model compiled into transducers.

The model is compiled once and serialized with the tasks, so only the driver needs the model file. Each task splits
its texts at safe piece boundaries and computes the shortest path once per distinct word. No shuffle is needed.
"""

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit

from taplake.llm.arrays import (
    slice_by_bytes,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
)
from taplake.llm.frames import unique_column_name
from taplake.llm.piece_model import SPACE_MARKER, PieceType, PieceModel
from taplake.llm.segments import BATCH_BYTES, SegmentBoundaries, SegmentCache
from taplake.llm.tokenizing import sanitize_text
from taplake.llm.transducers import END, START, PieceTransducer, to_code_points

# Prepended to every text. No other segment starts with it, because texts are never split before this character.
_START_MARKER = "^"
_LATTICE_BYTES = 1 << 18
_DECODE_ROWS = 256


def encode_pieces(
    docs: DataFrame, model_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add each full text's token ``ids``, without BOS or EOS, and ``round_trips``: whether they decode back to it.

    A text round-trips unless the model's normalizer changes it, it contains the model's space marker, or it has an
    unknown character and the model lacks byte fallback. A null text is treated as empty and has no ids. Rows are
    encoded independently, regardless of document id, and empty input gives empty output. A user-defined piece
    always maps to one id; overlaps are resolved by leftmost-longest match.
    """
    model = PieceModel.load(model_path)
    transducer = PieceTransducer(model)
    decoder = _Decoder(model)
    boundaries = _boundaries(model)
    cache = SegmentCache(docs.sparkSession)

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for rows in slice_by_bytes(segments, _LATTICE_BYTES):
            joined = END + END.join(segments[rows].to_numpy(zero_copy_only=False)) + END
            encoded.append(
                to_list_array(
                    *transducer(
                        to_code_points(
                            joined.replace(END + _START_MARKER, END + START)
                        )[1:]
                    )
                )
            )
        return pa.concat_arrays(encoded)

    @arrow_udf("ids array<int>, round_trips boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_bytes(batch, batch_bytes):
                ids = to_list_array(
                    *cache.ids(batch[rows], boundaries, encode_segments, batch_bytes)
                )
                texts = pc.binary_slice(
                    batch[rows].cast(pa.binary()),
                    len(_START_MARKER),
                    np.iinfo(np.int32).max,
                )
                round_trips = pc.equal(decoder(ids).cast(pa.binary()), texts)
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "round_trips"]
                )

    result_col = unique_column_name(docs, "encoded")
    encoded = docs.withColumn(
        result_col, encode(concat(lit(_START_MARKER), sanitize_text(col("text"))))
    )
    return encoded.withColumns(
        {name: col(result_col)[name] for name in ("ids", "round_trips")}
    ).drop(result_col)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, matching the SentencePiece library's output.

    Control pieces produce no output, and each invalid UTF-8 byte becomes U+FFFD. Null and out-of-vocabulary ids
    decode as the unknown piece. A null or empty array decodes to an empty string.
    """
    decoder = _Decoder(PieceModel.load(model_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(decoder, batches)

    return encoded.withColumn("text", decode("ids"))


class _Decoder:
    """Decodes token ids by mapping each id to the bytes of its piece."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes([int(piece[1:-1], 16)])
            special_surfaces = {
                PieceType.UNKNOWN: model.unknown_surface,
                PieceType.CONTROL: "",
            }
            return special_surfaces.get(
                piece_type, piece.replace(SPACE_MARKER, " ")
            ).encode()

        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        self._squeezes_spaces = model.squeezes_spaces
        has_prefix = model.adds_prefix or model.squeezes_spaces
        self._may_be_prefix = [
            has_prefix and piece.startswith(SPACE_MARKER) for piece in model.pieces
        ]

    def __call__(self, rows: pa.ListArray) -> pa.Array:
        slices = (
            rows[start : start + _DECODE_ROWS]
            for start in range(0, len(rows), _DECODE_ROWS)
        )
        return pa.array(
            itertools.chain.from_iterable(map(self._texts, slices)), pa.string()
        )

    def _texts(self, rows: pa.ListArray) -> Iterator[str]:
        ids = rows.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = flatten_to_bytes(self._surfaces.take(ids))
        control_positions = np.flatnonzero(offsets[1:] == offsets[:-1])
        for first, end in itertools.pairwise(
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy()).tolist()
        ):
            byte_start = offsets[first]
            for position in range(first, end):
                byte_start += self._may_be_prefix[ids[position]]
                if byte_start < offsets[position + 1] or (
                    byte_start > offsets[first] and not self._squeezes_spaces
                ):
                    break
            # Split at control pieces so that the bytes on either side are not decoded as one character.
            splits = offsets[
                control_positions[slice(*control_positions.searchsorted([first, end]))]
            ].clip(byte_start)
            byte_ranges = itertools.pairwise([byte_start, *splits, offsets[end]])
            yield "".join(
                _decode_utf8(data[low:high].tobytes()) for low, high in byte_ranges
            )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def _boundaries(model: PieceModel) -> SegmentBoundaries:
    """Allow splits between two characters that appear in no normalization rule and are not adjacent in any piece."""
    pieces = model.ids_of(PieceType.NORMAL) | model.ids_of(PieceType.USER_DEFINED)
    bigrams = {pair for piece in pieces for pair in itertools.pairwise(piece)}
    rule_chars = set("".join(model.rules))
    unsafe_chars = rule_chars | {" ", SPACE_MARKER, _START_MARKER, "\uffff"}
    delimiters = {" ": SPACE_MARKER, "\n": "\n", ",": ",", ".": "."}
    # Without byte fallback, consecutive unknown characters merge into one id.
    encodable_symbols = delimiters.values() if model.ids_of(PieceType.BYTE) else pieces
    return SegmentBoundaries(
        {
            character: lambda prev, symbol=symbol: prev not in unsafe_chars
            and (prev, symbol) not in bigrams
            for character, symbol in delimiters.items()
            if character not in rule_chars and symbol in encodable_symbols
        }
    )
