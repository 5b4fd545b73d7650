"""Detect near-duplicate documents with SimHash, using a table of Hamming distances to pivot fingerprints.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their
distance. Candidate pairs are pruned by the largest such difference, and only the remaining pairs are verified.

The table also provides the blocking keys. Its first pivot is zero, and each *cell pivot* sets two bits of its own,
so flipping a bit changes exactly one *delta*: the distance to a cell pivot minus the distance to the first pivot.
With the cell pivots split into ``max_distance + 2`` bands, near duplicates match on every delta in at least two
bands. Each pair of bands therefore buckets the rows into cells, and every near-duplicate pair shares at least one.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from taplake.llm.arrays import slice_by_bytes, lengths_to_offsets, ragged_indices
from taplake.llm.frames import unique_column_name
from taplake.llm.words import Words
from taplake.operators.joins import null_safe_lookup
from taplake.operators.linking import connected_components, spanning_stars
from taplake.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TILE_ROWS = 2048
HASH_SEED = 42

_CELL_PIVOTS = [3 << bit for bit in range(0, 64, 2)]
# Cell pivots are close together. These pseudorandom pivots prune most pairs that share a cell by chance.
_SPREAD_PIVOTS = [xxhash.xxh64_intdigest(bytes([i])) for i in range(15)]
_PIVOTS = (
    np.array([0, *_SPREAD_PIVOTS, *_CELL_PIVOTS], np.uint64).view(np.int64).tolist()
)

_SLICE_BYTES = 1 << 18
_MAX_BUFFERED_EDGES = 1 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are runs of ``shingle_words`` words, ASCII-lowercased and joined by a space. Duplicate shingles count.
    A shorter text forms a single shingle, and a text that is null or has no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [
                _compute_fingerprints(texts[rows], shingle_words)
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
            ]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Texts without words share fingerprint 0
    and so belong to one group. Duplicate rows are preserved. Rows with a null id are linked like any other, and
    ``component_id`` is null only if every id in the group is null. Empty input gives empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = _with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        max_distance,
        tile_rows,
    )
    component_ids = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    components = null_safe_lookup(roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return null_safe_lookup(fingerprints, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last), unchanged, from each :func:`find_near_duplicate_groups` group.

    Ties on id are broken by a digest of the text. If both id and text are equal, only one copy is kept.
    """
    digest = unhex(
        md5(concat_ws(" ", coalesce(col("doc_id").cast("string"), lit("")), "text"))
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")
    )
    fingerprints = docs.select(
        sort_key.alias("first"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    roots = _with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min("first").alias("first")),
        max_distance,
        tile_rows,
    )
    digest_col = unique_column_name(docs, "digest")
    row_number_col = unique_column_name(docs, "copy")
    representatives = (
        roots.groupBy("root")
        .agg(F.min("first")["digest"].alias(digest_col))
        .select(digest_col)
    )
    return (
        docs.withColumn(digest_col, digest)
        .join(representatives, digest_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(digest_col).orderBy(digest_col)),
        )
        .filter(col(row_number_col) == 1)
        .drop(digest_col, row_number_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Build edges from a ``child`` to a lower ``parent`` with the same components as the near-duplicate graph.

    ``fingerprints`` must be unique on ``fingerprint``. Cells larger than ``tile_rows`` are split into tiles, and each
    pair of tiles forms a block, which limits skew without missing any pair. Tasks return only spanning edges.
    """
    if not 0 <= max_distance <= len(_CELL_PIVOTS) - 2 or tile_rows < 1:
        raise ValueError(
            f"max_distance must be from 0 to {len(_CELL_PIVOTS) - 2}, and tile_rows positive"
        )
    distances = [
        bit_count(col("fingerprint").bitwiseXOR(lit(pivot).cast("long")))
        for pivot in _PIVOTS
    ]
    deltas = [distance - distances[0] for distance in distances[-len(_CELL_PIVOTS) :]]
    band_hashes = [
        xxhash64(lit(band), *deltas[band :: max_distance + 2])
        for band in range(max_distance + 2)
    ]
    cells = array(
        *(xxhash64(*band_pair) for band_pair in itertools.combinations(band_hashes, 2))
    )
    members = fingerprints.select("fingerprint", explode(cells).alias("cell"))
    shared_cells = members.groupBy("cell").count().filter("count > 1")

    num_tiles = ceil(col("count") / tile_rows)
    tile = pmod(xxhash64("fingerprint"), num_tiles)
    other_tile = col("other")
    paired_tiles = when(num_tiles == 1, array(tile)).otherwise(
        array_remove(sequence(lit(0), num_tiles - 1), tile)
    )
    blocks = (
        null_safe_lookup(members, shared_cells, ["cell"], "inner")
        .withColumn("other", explode(paired_tiles))
        .select(
            xxhash64("cell", least(tile, other_tile), greatest(tile, other_tile)).alias(
                "block"
            ),
            "fingerprint",
        )
        .repartition("block")
        .sortWithinPartitions("block", distances[1], "fingerprint")
        .withColumn("distances", array(*distances).cast("array<tinyint>"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_blocks(batches):
            yield pa.record_batch(
                list(_find_edges_in_blocks(batch, max_distance)), ["child", "parent"]
            )

    return blocks.mapInArrow(find_edges, "child long, parent long")


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Add ``root``, the lowest fingerprint in the connected component, to a table of distinct fingerprints."""
    fingerprints = materialize(fingerprints, "distinct-fingerprints")
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, tile_rows)
    )
    joined = fingerprints.join(roots, col("fingerprint") == col("child"), "left")
    return joined.select(
        *fingerprints.columns, coalesce("parent", "fingerprint").alias("root")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts)).single_spaced()
    non_empty = np.flatnonzero(words.counts)
    shingle_counts = np.maximum(words.counts[non_empty] - shingle_words + 1, 1)
    text_index, shingle_index = ragged_indices(shingle_counts)
    first_word = words.firsts[non_empty][text_index] + shingle_index
    last_word = (
        np.minimum(first_word + shingle_words, words.firsts[non_empty + 1][text_index])
        - 1
    )
    data = words.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    bounds = zip(
        memoryview(words.starts[first_word]),
        memoryview(words.ends[last_word]),
        strict=True,
    )
    hashes = np.fromiter(
        (hash_fn(data[start:end], HASH_SEED) for start, end in bounds),
        np.uint64,
        len(first_word),
    )

    # Each sum counts two bit positions at once, one in each 32-bit lane of a long.
    shingle_offsets = lengths_to_offsets(shingle_counts)[:-1]
    lane_mask = np.uint64(1 << 32 | 1)
    packed_counts = np.stack(
        [
            np.add.reduceat(hashes >> bit & lane_mask, shingle_offsets)
            for bit in range(32)
        ],
        axis=1,
    )
    bit_counts = np.hstack([packed_counts & 0xFFFFFFFF, packed_counts >> 32])
    fingerprints = np.zeros(len(texts), np.int64)
    fingerprints[non_empty] = (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
    return fingerprints


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a block boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        blocks = combined["block"].to_numpy()
        last_block_start = int(np.searchsorted(blocks, blocks[-1]))
        yield combined[:last_block_start]
        pending = [combined[last_block_start:]]
    yield from pending


def _find_edges_in_blocks(batch: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Scan all blocks at once, comparing each row with later rows within ``max_distance`` on the sort pivot."""
    blocks = batch["block"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    distances = batch["distances"].flatten().to_numpy().reshape(-1, len(_PIVOTS))
    sort_keys = np.cumsum(np.diff(blocks, prepend=0) != 0) * 128 + distances[:, 1]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    edges = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    left = np.arange(len(sort_keys))
    for offset in range(1, window_sizes.max(initial=0)):
        left = left[window_sizes[left] > offset]
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        edges.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
        num_buffered += edges[-1].shape[1]
        if num_buffered > _MAX_BUFFERED_EDGES:
            edges = [spanning_stars(np.hstack(edges))]
            num_buffered = 0
    return spanning_stars(np.hstack(edges))
