"""Split texts at safe token boundaries, so that work is balanced by bytes and repeated words are encoded once."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from taplake.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    hash_spans,
)

BATCH_BYTES = 4 << 20

_UNICODE_PLANE_SIZE = 1 << 16


class SegmentBoundaries:
    """Finds the positions where a text can be split without changing its tokenization.

    ``rules`` maps an ASCII character to a predicate on the preceding character. Characters outside the Basic
    Multilingual Plane are evaluated as U+FFFF.
    """

    def __init__(self, rules: Mapping[str, Callable[[str], bool]]):
        self._rule_of_byte = np.zeros(256, np.uint8)
        self._is_safe = np.zeros((len(rules) + 1, _UNICODE_PLANE_SIZE), bool)
        for rule_id, (character, can_split_after) in enumerate(rules.items(), 1):
            self._rule_of_byte[ord(character)] = rule_id
            self._is_safe[rule_id] = [
                can_split_after(chr(code)) for code in range(_UNICODE_PLANE_SIZE)
            ]

    def batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield segments in batches of about ``batch_bytes``, with each text's segment offsets within the batch.

        A long text spans several batches. A batch only exceeds the target size when a span has no safe boundary.
        """
        data, offsets = flatten_to_bytes(texts)
        start, scan_bytes = 0, batch_bytes
        while start < len(data):
            splits = self._cuts(
                data, offsets, start, min(start + scan_bytes, len(data))
            )
            if len(splits) > 1:
                yield to_binary_array(data[start:], splits - start), np.searchsorted(
                    splits[:-1], offsets
                )
                start, scan_bytes = int(splits[-1]), batch_bytes
            else:
                scan_bytes *= 2

    def _cuts(
        self, data: np.ndarray, offsets: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        rule_ids = self._rule_of_byte[data[start + 1 : end]]
        candidates = np.flatnonzero(rule_ids != 0)
        is_split = np.zeros(end - start + 1, bool)
        is_split[1:][candidates] = self._is_safe[
            rule_ids[candidates], _code_point_ending_at(data, candidates + start)
        ]
        is_split[offsets[(offsets > start) & (offsets <= end)] - start] = True
        is_split[0] = True
        return np.flatnonzero(is_split) + start


def _code_point_ending_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    codes = data[positions].astype(np.uint16)
    multibyte = np.flatnonzero(codes >= 0x80)
    last, second, third = (
        data.take(positions[multibyte] - lag, mode="clip").astype(np.uint16)
        for lag in range(3)
    )
    low = (second & 0x3F) << 6 | (last & 0x3F)
    codes[multibyte] = np.where(
        second >= 0xC0,
        low,
        np.where(third >= 0xE0, (third & 0x0F) << 12 | low, _UNICODE_PLANE_SIZE - 1),
    )
    return codes


@dataclass(frozen=True)
class _SegmentIndex:
    """Hash index of ``segments`` in insertion order, with their ``hashes`` and positions (``places``) sorted by hash.

    Each segment is hashed once, on insertion. Arrow's built-in lookups would rehash all of them on every call.
    """

    segments: pa.Array
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def empty(cls, data_type: pa.DataType) -> "_SegmentIndex":
        return cls(
            pa.array([], data_type), np.empty(0, np.uint64), np.empty(0, np.int32)
        )

    def including(
        self, distinct_segments: pa.Array
    ) -> tuple["_SegmentIndex", np.ndarray]:
        """Return a new index with any missing segments added, and each input segment's position in it."""
        data, offsets = flatten_to_bytes(distinct_segments)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        hashes = hashes[order]
        slots = np.searchsorted(self.hashes, hashes)
        positions = np.zeros(len(order), np.int32)
        is_new = np.ones(len(order), bool)
        if len(self.segments):
            positions[order] = self.places.take(slots, mode="clip")
            # The hash lookup only finds a candidate, so compare the bytes to confirm the match.
            is_new = np.array(
                pc.not_equal(self.segments.take(positions), distinct_segments), bool
            )
        segments = pa.concat_arrays([self.segments, distinct_segments.filter(is_new)])
        positions[is_new] = np.arange(len(self.segments), len(segments))
        added = is_new[order]
        all_hashes = np.insert(self.hashes, slots[added], hashes[added])
        return (
            _SegmentIndex(
                segments,
                all_hashes,
                np.insert(self.places, slots[added], positions[order[added]]),
            ),
            positions,
        )

    def first(self, count: int) -> "_SegmentIndex":
        keep_mask = self.places < count
        return _SegmentIndex(
            self.segments[:count], self.hashes[keep_mask], self.places[keep_mask]
        )


class SegmentCache:
    """Per-worker cache of computed segment values, holding at most ``max_bytes`` of segments.

    A Python worker reuses its copy of a broadcast variable across tasks, so the cache is stored in an initially
    empty broadcast dict and lasts until the job ends. Results never depend on the cache contents.
    """

    def __init__(self, spark: SparkSession, max_bytes: int = 12 << 20):
        self._store = spark.sparkContext.broadcast({})
        self._max_bytes = max_bytes

    def look_up(
        self, segments: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each segment. ``compute`` receives the deduplicated cache misses as strings."""
        cache = self._store.value
        cached_index = cache.get("index") or _SegmentIndex.empty(segments.type)
        dict_encoded = pc.dictionary_encode(segments)
        index, positions = cached_index.including(dict_encoded.dictionary)
        # Arrow's allocator would otherwise retain the hash table's memory, which NumPy and tokenizers cannot reuse.
        pa.default_memory_pool().release_unused()
        values = compute(index.segments[len(cached_index.segments) :].cast(pa.string()))
        if len(cached_index.segments):
            values = pa.concat_arrays([cache["values"], values])
        # Frequent segments tend to appear early, so evict the newer half when the cache is full.
        if index.segments.total_values_length > self._max_bytes:
            _, offsets = flatten_to_bytes(index.segments)
            index = index.first(np.searchsorted(offsets[1:], self._max_bytes // 2))
        cache.update(index=index, values=values[: len(index.segments)])
        return values.take(positions).take(dict_encoded.indices)

    def ids(
        self,
        texts: pa.Array,
        boundaries: SegmentBoundaries,
        encode: Callable[[pa.Array], pa.ListArray],
        batch_bytes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets, using ``encode`` to tokenize segments."""

        # Store ids as binary: Arrow's take copies a binary value in one operation, but a list element by element.
        def encode_as_bytes(segments: pa.Array) -> pa.Array:
            encoded = encode(segments)
            ids = np.asarray(encoded.flatten(), np.int32)
            return to_binary_array(
                ids, lengths_to_offsets(encoded.value_lengths().to_numpy())
            )

        id_chunks = [np.empty(0, np.int32)]
        offsets = np.zeros(len(texts) + 1, np.int64)
        for segments, segment_offsets in boundaries.batches(texts, batch_bytes):
            data, byte_offsets = flatten_to_bytes(
                self.look_up(segments, encode_as_bytes)
            )
            id_chunks.append(data.view(np.int32))
            offsets += byte_offsets[segment_offsets] // 4
        return np.concatenate(id_chunks), offsets
