"""Exact substring deduplication using suffix trees partitioned by prefix.

Following ERA (Mansour et al., 2011), the corpus suffix tree is partitioned by variable-length prefixes: a prefix
is extended one word at a time while too many suffixes start with it. The subtrees are assigned to groups that fit
in task memory. Each leaf is shuffled with the words of its windows (about three times the corpus size in total),
so one compressed shuffle makes each subtree self-contained and matches are verified on words rather than hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from taplake.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    ragged_indices,
    mix64,
)
from taplake.llm.frames import get_shuffle_partitions, unique_column_name
from taplake.llm.suffix_trees import (
    Leaves,
    choose_leaves,
    shared_prefix_length,
    is_duplicated,
    repeated_windows,
)
from taplake.llm.words import RollingHasher, Words
from taplake.session import session_defaults
from taplake.sources.storage import materialize, scratch_scope

LEAVES_PER_GROUP = 1 << 16

_SLICE_BYTES = 1 << 20
_BLOCK_WORDS = 1 << 18
_SHUFFLE_BUFFER_BYTES = 24 << 20
# Leaves whose average word size exceeds this get a proportionally higher weight when sizing groups.
_WORD_BYTES = 10
# Enough samples to detect hot prefixes, i.e. those that would fill a quarter of a group.
_SAMPLES_PER_GROUP = 128
# Cap the plan sent to every task at a few tens of megabytes. The plan only affects load balancing.
_MAX_HOT_PREFIXES = 1 << 21
_MAX_COMMON_WINDOWS = 1 << 16
_MAX_COMMON_WINDOW_BYTES = 1 << 10

# Shuffle record for a leaf. An empty passage marks windows that are already known to be repeated.
_LEAF_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "text_hash")]
    + [
        (name, "<i4")
        for name in ("start", "windows", "lead", "head_hash", "passage_bytes")
    ]
)
_SPANS_SCHEMA = "doc_id long, text_hash long, start int, end int"

# Without this, Spark keeps the leaf shuffle files on executor disks while the texts are shuffled.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_spans(
    docs: DataFrame,
    window_size: int,
    group_leaves: int = LEAVES_PER_GROUP,
    with_counts: bool = True,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``.

    ``with_counts`` adds the ``n_words`` (word count before removal) and ``n_removed`` columns.

    Every occurrence, including the first, is removed along with its trailing whitespace; the remaining text is
    unchanged. Null texts and texts shorter than ``window_size`` words are preserved. Rows with a null or duplicate
    id are treated as ordinary documents, so the text of a duplicate row counts as repeated. Empty input produces
    empty output.
    """
    key_col, spans_col, result_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "spans", "result")
    )
    spans_df = (
        find_repeated_spans(docs, window_size, group_leaves)
        .groupBy(struct("doc_id", "text_hash").alias(key_col))
        .agg(collect_list(struct("start", "end")).alias(spans_col))
    )
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans_df = materialize(spans_df, "repeats")
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    output_cols = ("text", "n_words", "n_removed") if with_counts else ("text",)
    # A shuffle hash join streams the texts, whereas a sort-merge join would sort and spill them.
    return (
        docs.join(
            spans_df.hint("shuffle_hash"),
            struct(*_document_key()) == col(key_col),
            "left",
        )
        .withColumn(result_col, remove_spans_udf("text", spans_col))
        .withColumns({name: col(result_col)[name] for name in output_cols})
        .drop(key_col, spans_col, result_col)
    )


def find_repeated_spans(
    docs: DataFrame, window_size: int, group_leaves: int = LEAVES_PER_GROUP
) -> DataFrame:
    """Return the maximal word spans ``[start, end)`` covered by repeated windows.

    A window of ``window_size`` words is repeated if the same sequence occurs at any other position in the corpus.
    Documents are keyed by ``doc_id`` (0 if null) and ``text_hash``, the ``xxhash64`` of the text. Each task holds
    about ``group_leaves`` leaves in memory at a time; this setting does not affect the result.
    """
    if window_size < 1 or group_leaves < 1:
        raise ValueError("window and group_leaves must be positive")
    texts_df = docs.select(*_document_key(), "text")
    plan = _plan_prefixes(texts_df, window_size, group_leaves)
    unmerged_spans_df = (
        texts_df.mapInArrow(
            lambda batches: _serialize_blocks(_iter_blocks(batches, window_size), plan),
            "subtree int, parcel binary",
        )
        .repartitionById(get_shuffle_partitions(docs), "subtree")
        .groupBy("subtree")
        .applyInArrow(
            lambda group: _find_repeats_in_subtrees(
                group["parcel"].to_pylist(), window_size
            ),
            _SPANS_SCHEMA,
        )
    )
    window_spec = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        unmerged_spans_df.withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("doc_id", "text_hash", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def _document_key() -> tuple[Column, Column]:
    """Return the composite join key ``(doc_id, text_hash)``.

    Identical texts have identical spans, so the hash is enough to distinguish rows that share an id. The id
    spreads copies of the same text across partitions.
    """
    return coalesce(col("doc_id").cast("long"), lit(0)).alias("doc_id"), xxhash64(
        "text"
    ).alias("text_hash")


class _Block:
    """A size-limited range of words from a batch of documents, with the leaves for its windows."""

    def __init__(
        self, documents: pa.RecordBatch, all_words: Words, first: int, window_size: int
    ):
        words = all_words.between(
            first, first + _BLOCK_WORDS + window_size - 1
        ).single_spaced()
        self.window = window_size
        self._documents = documents
        self._document_of_word = words.texts
        self._first_words = all_words.firsts - first
        self._data = words.data.tobytes()
        self._offsets = np.append(words.starts, len(words.data))
        self.hasher = RollingHasher(words)
        self.leaves = choose_leaves(self.hasher, self._document_of_word, window_size)

    def passages(self, leaves: Leaves) -> Iterator[bytes]:
        starts = self._offsets[leaves.first]
        ends = self._offsets[leaves.first + leaves.windows + self.window - 1]
        return (
            self._data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )

    def records(self, leaves: Leaves) -> np.ndarray:
        doc_idx = self._document_of_word[leaves.first]
        records = np.zeros(len(doc_idx), _LEAF_DTYPE)
        for name in ("doc_id", "text_hash"):
            records[name] = self._documents[name].to_numpy()[doc_idx]
        records["start"] = leaves.first - self._first_words[doc_idx]
        records["windows"], records["lead"] = (
            leaves.windows,
            leaves.suffix - leaves.first,
        )
        records["head_hash"] = self.hasher.at(
            leaves.suffix, shared_prefix_length(self.window)
        ).astype(np.int32)
        return records


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[_Block]:
    """Yield blocks overlapping by ``window_size - 1`` words, so each window of a long text is in exactly one."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
            words = Words.of(batch["text"][rows])
            for first in range(0, len(words) - window_size + 1, _BLOCK_WORDS):
                yield _Block(batch[rows], words, first, window_size)


def _expand_leaves_to_windows(leaves: Leaves) -> Leaves:
    """Return one leaf per window, with its suffix starting at the window's first word."""
    leaf_idx, positions = ragged_indices(leaves.windows)
    starts = leaves.first[leaf_idx] + positions
    return Leaves(starts, starts, np.ones_like(starts))


def _find_member_runs(
    is_member: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaf index, start position and length of each run of flagged windows.

    ``is_member`` has one flag for each window of each leaf.
    """
    leaf_idx, positions = (
        values[is_member] for values in ragged_indices(window_counts)
    )
    run_starts = np.flatnonzero(
        (np.diff(leaf_idx, prepend=-1) != 0) | (np.diff(positions, prepend=0) != 1)
    )
    return (
        leaf_idx[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(leaf_idx)),
    )


@dataclass(frozen=True)
class _PrefixPlan:
    """A plan that partitions the tree at the shortest prefixes that are not hot (hashes listed in ``crowded``).

    A prefix longer than :func:`shared_prefix_length` could send identical windows to different groups. If a prefix
    is still hot at that length, each window gets its own leaf and is partitioned by the hash of the whole window.
    No prefix can split copies of a single window, but those in ``common`` were already sampled at least twice
    and can skip tree construction.
    """

    groups: int
    crowded: np.ndarray
    common: frozenset[bytes]

    def deal(
        self, block: _Block
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
        """Yield the block's leaves in batches of ``(partition hashes, records, passages)``."""
        leaves = block.leaves
        prefix_hashes = np.zeros(len(leaves.suffix), np.uint64)
        is_hot = np.ones(len(leaves.suffix), bool)
        for length in range(1, shared_prefix_length(block.window) + 1):
            prefix_hashes[is_hot] = extended_hashes = block.hasher.at(
                leaves.suffix[is_hot], length
            )
            is_hot[is_hot] = self.crowded.searchsorted(
                extended_hashes, "right"
            ) > self.crowded.searchsorted(extended_hashes)
        cold_leaves = leaves[~is_hot]
        hot_leaves = leaves[is_hot]
        yield prefix_hashes[~is_hot], block.records(cold_leaves), list(
            block.passages(cold_leaves)
        )

        window_leaves = _expand_leaves_to_windows(hot_leaves)
        is_common = np.fromiter(
            map(self.common.__contains__, block.passages(window_leaves)), bool
        )
        candidates = window_leaves[~is_common]
        yield block.hasher.at(candidates.suffix, block.window), block.records(
            candidates
        ), list(block.passages(candidates))

        leaf_idx, positions, length = _find_member_runs(is_common, hot_leaves.windows)
        starts = hot_leaves.first[leaf_idx] + positions
        known_repeats = block.records(Leaves(starts, starts, length))
        yield mix64(
            (known_repeats["doc_id"] + starts).astype(np.uint64)
        ), known_repeats, [b""] * len(known_repeats)


def _plan_prefixes(
    texts_df: DataFrame, window_size: int, group_leaves: int
) -> _PrefixPlan:
    """Size the groups by sampling leaves, like a range partitioner. Each task gets the same number of groups."""
    sample_rate = min(1.0, _SAMPLES_PER_GROUP / group_leaves)
    prefix_length = shared_prefix_length(window_size)

    def sample_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for block in _iter_blocks(batches, window_size):
            sample = block.leaves[rng.random(len(block.leaves.suffix)) < sample_rate]
            hashes = np.stack(
                [
                    block.hasher.at(sample.suffix, length + 1)
                    for length in range(prefix_length)
                ],
                axis=1,
            )
            windows = pa.array(
                block.passages(_expand_leaves_to_windows(sample)), pa.binary()
            )
            prefixes = to_list_array(
                hashes.ravel().view(np.int64),
                np.arange(len(hashes) + 1) * prefix_length,
            )
            yield pa.record_batch(
                {
                    "prefixes": prefixes,
                    "windows": to_list_array(
                        windows, lengths_to_offsets(sample.windows)
                    ),
                }
            )

    n_partitions = get_shuffle_partitions(texts_df)
    weight = greatest(
        octet_length(col("windows")[0]) / (_WORD_BYTES * window_size), lit(1)
    ).alias("weight")
    short_windows = F.filter(
        "windows", lambda words: octet_length(words) <= _MAX_COMMON_WINDOW_BYTES
    )
    with scratch_scope(texts_df.sparkSession):
        sample_df = materialize(
            texts_df.mapInArrow(
                sample_leaves, "prefixes array<long>, windows array<binary>"
            ),
            "leaves",
        )
        total_weight = sample_df.select(weight).agg(F.sum("weight")).first()[0] or 0
        n_groups = n_partitions * (
            int(total_weight / sample_rate / group_leaves / n_partitions) + 1
        )
        prefixes_df = sample_df.select(explode("prefixes").alias("value"), weight)
        hot_prefixes = _find_frequent_values(
            prefixes_df, max(3, total_weight / n_groups / 4), _MAX_HOT_PREFIXES
        )
        windows_df = sample_df.select(
            explode(short_windows).alias("value"), lit(1).alias("weight")
        )
        common_windows = _find_frequent_values(windows_df, 2, _MAX_COMMON_WINDOWS)
    return _PrefixPlan(
        n_groups,
        np.sort(hot_prefixes.to_numpy().astype(np.uint64)),
        frozenset(common_windows.to_pylist()),
    )


def _find_frequent_values(
    sample_df: DataFrame, min_weight: float, limit: int
) -> pa.ChunkedArray:
    """Return each ``value`` whose total ``weight`` is at least ``min_weight``.

    The threshold is doubled until at most ``limit`` values qualify.
    """
    totals_df = sample_df.groupBy("value").agg(F.sum("weight").alias("weight"))
    totals_df = materialize(totals_df.filter(col("weight") >= min_weight), "commonest")
    while (
        frequent_df := totals_df.filter(col("weight") >= min_weight)
    ).count() > limit:
        min_weight *= 2
    return frequent_df.toArrow()["value"]


def _serialize_blocks(
    blocks: Iterable[_Block], plan: _PrefixPlan
) -> Iterator[pa.RecordBatch]:
    """Buffer the blocks' leaves and emit one compressed payload per group on each flush."""
    group_ids = []
    records = []
    passages = []
    buffered_bytes = 0
    for block in blocks:
        for partition_hashes, batch_records, batch_passages in plan.deal(block):
            batch_records["passage_bytes"] = list(map(len, batch_passages))
            group_ids.append((partition_hashes % plan.groups).astype(np.int32))
            records.append(batch_records)
            passages += batch_passages
            buffered_bytes += batch_records.nbytes + int(
                batch_records["passage_bytes"].sum()
            )
        if buffered_bytes >= _SHUFFLE_BUFFER_BYTES:
            yield _serialize_leaves(
                np.concatenate(group_ids), np.concatenate(records), passages
            )
            group_ids = []
            records = []
            passages = []
            buffered_bytes = 0
    if buffered_bytes:
        yield _serialize_leaves(
            np.concatenate(group_ids), np.concatenate(records), passages
        )


def _serialize_leaves(
    group_ids: np.ndarray, records: np.ndarray, passages: list[bytes]
) -> pa.RecordBatch:
    order = np.argsort(group_ids, kind="stable")
    subtrees, group_starts = np.unique(group_ids[order], return_index=True)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = bytearray()
    offsets = [0]
    for leaf_idx in np.split(order, group_starts[1:]):
        parts = (
            len(leaf_idx).to_bytes(8),
            records[leaf_idx].tobytes(),
            *map(passages.__getitem__, leaf_idx.tolist()),
        )
        payloads += compressor.compress(b"".join(parts))
        offsets.append(len(payloads))
    payload_array = to_binary_array(
        np.frombuffer(payloads, np.uint8), np.array(offsets)
    )
    return pa.record_batch({"subtree": subtrees, "parcel": payload_array})


def _deserialize_leaves(payloads: Iterable[bytes]) -> tuple[np.ndarray, pa.Array]:
    decompressor = zstandard.ZstdDecompressor()
    records = bytearray()
    data = bytearray()
    for payload in map(decompressor.decompress, payloads):
        records_end = 8 + int.from_bytes(payload[:8]) * _LEAF_DTYPE.itemsize
        records += payload[8:records_end]
        data += payload[records_end:]
    records = np.frombuffer(records, _LEAF_DTYPE)
    return records, to_binary_array(
        np.frombuffer(data, np.uint8), lengths_to_offsets(records["passage_bytes"])
    )


def _find_repeats_in_subtrees(payloads: list[bytes], window_size: int) -> pa.Table:
    records, passages = _deserialize_leaves(payloads)
    is_known_repeat = records["passage_bytes"] == 0
    # A leaf with a unique prefix hash branches too close to the root to be part of a repeat.
    is_candidate = is_duplicated(records["head_hash"].copy()) & ~is_known_repeat
    candidates = records[is_candidate]
    is_repeated = repeated_windows(
        passages.filter(is_candidate),
        candidates["lead"],
        candidates["windows"],
        window_size,
    )
    leaf_idx, positions, run_lengths = _find_member_runs(
        is_repeated, candidates["windows"]
    )
    repeats = candidates[leaf_idx]
    repeats["start"] += positions
    repeats["windows"] = run_lengths
    spans = np.concatenate([repeats, records[is_known_repeat]])
    columns = {name: spans[name].copy() for name in ("doc_id", "text_hash", "start")}
    return pa.table(
        columns | {"end": spans["start"] + spans["windows"] + (window_size - 1)}
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for all_texts, all_spans in batches:
        for rows in slice_by_bytes(all_texts, _SLICE_BYTES):
            texts, spans = all_texts[rows], all_spans[rows]
            words, (data, offsets) = Words.of(texts), flatten_to_bytes(texts)
            text_idx, _ = ragged_indices(spans.value_lengths().fill_null(0).to_numpy())
            word_starts, word_ends = (
                words.firsts[text_idx] + field.to_numpy()
                for field in spans.flatten().flatten()
            )
            byte_starts = words.starts[word_starts]
            byte_ends = np.minimum(
                np.append(words.starts, len(data))[word_ends], offsets[text_idx + 1]
            )

            coverage_deltas = np.zeros(len(data) + 1, np.int8)
            coverage_deltas[byte_starts] += 1
            coverage_deltas[byte_ends] -= 1
            retained_bytes = data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0]
            n_removed_bytes, n_removed_words = (
                np.bincount(text_idx, lengths, len(texts)).astype(np.int64)
                for lengths in (byte_ends - byte_starts, word_ends - word_starts)
            )
            deduped_texts = to_binary_array(
                retained_bytes, offsets - lengths_to_offsets(n_removed_bytes)
            ).view(pa.string())
            nullable_texts = deduped_texts.take(
                pa.array(np.arange(len(texts)), mask=np.array(texts.is_null()))
            )
            yield pa.StructArray.from_arrays(
                [nullable_texts, words.counts, n_removed_words],
                ["text", "n_words", "n_removed"],
            )
