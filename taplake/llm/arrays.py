"""Arrow and NumPy helpers for vectorized operations on variable-length rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row in a flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row for each element of a flattened ragged array."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply :func:`slice_by_size` to the byte length of each text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy binary array with one element per pair of consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of a byte array where element ``i`` is the little-endian uint64 starting at byte ``i``."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span ``data[starts[i]:ends[i]]``, independent of its position in ``data``."""
    lengths = ends - starts
    lane_counts = np.maximum((lengths + 7) >> 3, 1)
    span_idx, lane_idx = ragged_indices(lane_counts)
    lanes = unaligned_uint64_view(np.pad(data, (0, 8)))[starts[span_idx] + 8 * lane_idx]
    lanes <<= (8 * np.maximum(8 * lane_idx + 8 - lengths[span_idx], 0)).astype(
        np.uint64
    )
    lanes += (lane_idx + lengths[span_idx]).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return np.add.reduceat(mix64(lanes), lengths_to_offsets(lane_counts)[:-1])
