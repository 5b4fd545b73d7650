"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the lowest bits of every value. A continuation bitmap flags the values that have more bits, and the
next level stores their next chunks in the same order. A value's index in the next level is therefore its rank (the
number of set bits before it), which a rank directory provides in constant time.

Everything is stored as little-endian 64-bit words: the number of levels, each level's width and count, and then for
each level its packed chunks and, except for the last, its bitmap and its rank directory.
"""

from dataclasses import dataclass

import numpy as np

from taplake.llm.arrays import unaligned_uint64_view

MAX_LEVELS = 3

# The rank directory stores two words per eight-word bitmap block: the absolute rank and seven 9-bit relative ranks.
_BLOCK_WORDS = 8
_BITS_PER_FLAG = 1 + 2 / _BLOCK_WORDS


def choose_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size of ``values``, using at most :data:`MAX_LEVELS` levels."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(int(np.count_nonzero(values >= 1 << bit)) for bit in range(1, max_bits)),
    ]

    def find_best_split(
        start_bit: int, levels_left: int
    ) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (counts_by_bit[start_bit] * (max_bits - start_bit), (max_bits - start_bit,))
        ]
        for end_bit in range(start_bit + 1, max_bits if levels_left > 1 else 0):
            cost, widths = find_best_split(end_bit, levels_left - 1)
            candidates.append(
                (
                    cost
                    + counts_by_bit[start_bit] * (end_bit - start_bit + _BITS_PER_FLAG),
                    (end_bit - start_bit, *widths),
                )
            )
        return min(candidates)

    return find_best_split(0, MAX_LEVELS)[1]


def encode(values: np.ndarray, widths: tuple[int, ...] | None = None) -> bytes:
    """Encode unsigned 32-bit integers as directly addressable codes."""
    widths = widths or choose_chunk_widths(values)
    if not all(1 <= width <= 32 for width in widths) or int(
        values.max(initial=0)
    ) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold these numbers")
    header, parts = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += width, len(values)
        parts.append(_pack_bits(values & (1 << width) - 1, width))
        if level < len(widths):
            values = values >> width
            has_more_bits = values != 0
            bitmap = np.packbits(
                np.pad(has_more_bits, (0, -len(values) % (64 * _BLOCK_WORDS))),
                bitorder="little",
            )
            parts += bitmap, _build_rank_directory(bitmap.view("<u8"))
            values = values.compress(has_more_bits)
    return b"".join([np.array(header, "<u8"), *parts])


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack every 64 chunks into ``width`` words. A trailing padding word keeps all 8-byte reads in bounds."""
    columns = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.copy()
    words = np.zeros((width, columns.shape[1]), "<u8")
    for chunk_index, column in enumerate(columns):
        word_index, shift = divmod(chunk_index * width, 64)
        words[word_index] |= column.astype(np.uint64) << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> 64 - shift
    return np.pad(words.T.ravel(), (0, 1))


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    prefix_counts = (
        np.bitwise_count(bitmap)
        .reshape(-1, _BLOCK_WORDS)
        .cumsum(axis=1, dtype=np.uint64)
    )
    shifted_counts = prefix_counts[:, :-1] << 9 * np.arange(
        _BLOCK_WORDS - 1, dtype=np.uint64
    )
    return (
        np.column_stack(
            [
                prefix_counts[:, -1].cumsum() - prefix_counts[:, -1],
                shifted_counts.sum(axis=1),
            ]
        )
        .astype("<u8")
        .ravel()
    )


@dataclass(frozen=True)
class _Level:
    width: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self.packed[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
        ).astype(np.uint32) & (1 << self.width) - 1

    def marks(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def marks_before(self, indices: np.ndarray) -> np.ndarray:
        word_indices = indices >> 6
        block_rank, packed_counts = self.directory[word_indices // _BLOCK_WORDS].T
        # For the first word of a block, the shift selects the unused top bit of the packed counts, which is 0.
        rank_in_block = (
            packed_counts >> (9 * ((word_indices - 1) % _BLOCK_WORDS)).view(np.uint64)
            & 511
        )
        rank_in_word = np.bitwise_count(
            self.bitmap[word_indices]
            & (np.uint64(1) << (indices & 63).view(np.uint64)) - 1
        )
        return (block_rank + rank_in_block + rank_in_word).view(np.int64)


class AddressableCodes:
    """Zero-copy reader for codes in bytes or a memory-mapped file. Each lookup reads a few words per level."""

    def __init__(self, buffer, offset: int = 0):
        def read_words(num_words: int) -> np.ndarray:
            nonlocal offset
            offset += 8 * num_words
            return np.frombuffer(buffer, "<u8", num_words, offset - 8 * num_words)

        level_headers = read_words(2 * int(read_words(1)[0])).reshape(-1, 2).tolist()
        self._length, self._levels = level_headers[0][1], []
        for level, (width, count) in enumerate(level_headers, 1):
            packed = unaligned_uint64_view(
                read_words(-(-count // 64) * width + 1).view(np.uint8)
            )
            num_blocks = (
                -(-count // (64 * _BLOCK_WORDS)) if level < len(level_headers) else 0
            )
            self._levels.append(
                _Level(
                    width,
                    packed,
                    read_words(num_blocks * _BLOCK_WORDS),
                    read_words(2 * num_blocks).reshape(-1, 2),
                )
            )

    def __len__(self) -> int:
        return self._length

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"Places must be from 0 to {len(self) - 1}")
        return self._read(indices, _Level.marks_before)

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values in ``[start, end)``. They are contiguous, so each level needs only one rank query."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"A range must lie within 0 and {len(self)}")
        return self._read(
            np.arange(start, end),
            lambda level, indices: level.marks_before(indices[:1])
            + np.arange(len(indices)),
        )

    def _read(self, indices: np.ndarray, rank_fn, depth: int = 0) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks(indices)
        if depth + 1 < len(self._levels):
            continuation_positions = np.flatnonzero(level.marks(indices))
            values[continuation_positions] |= (
                self._read(
                    rank_fn(level, indices[continuation_positions]), rank_fn, depth + 1
                )
                << level.width
            )
        return values
