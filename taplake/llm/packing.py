"""Pack documents into training sequences using best-fit bin packing over a length histogram.

Best-fit decreasing treats equal-length chunks as interchangeable, so it only needs their counts (Krell et al.,
"Efficient Sequence Packing without Cross-contamination", 2021). Histogram and plan sizes are bounded by the sequence
length rather than the corpus size. Each chunk is then assigned a planned slot by its rank among chunks of that length.
"""

import bisect
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from taplake.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    lengths_to_offsets,
    ragged_indices,
)
from taplake.llm.frames import unique_column_name, with_rank
from taplake.llm.tokenizing import TextEncoder, sanitize_text
from taplake.sources.storage import materialize


class SlotRun(NamedTuple):
    """Slots for ``pieces`` equal-length chunks: ``per_sequence`` in each sequence of a range, starting at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def chunk_documents(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split documents longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Every chunk after a document's first has ``capacity`` tokens. Null or empty text
    produces only the EOS token. Each row is treated as a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = TextEncoder(docs_df.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], encoder.batch_bytes):
                ids, offsets = encoder.documents(batch["text"][row_slice], eos_id)
                doc_lengths = np.diff(offsets)
                doc_idx, chunk_idx = ragged_indices(-(-doc_lengths // capacity))
                end = (doc_lengths[doc_idx] - 1) % capacity + 1 + chunk_idx * capacity
                length = np.minimum(end, capacity)
                columns = {
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                }
                doc_id = batch["doc_id"][row_slice].take(doc_idx)
                yield pa.record_batch(
                    {
                        "doc_id": doc_id,
                        **columns,
                        "ids": to_binary_array(ids, lengths_to_offsets(length)),
                    }
                )

    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both zero-based and without gaps.

    ``chunks_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an
    error. Additional columns pass through one shuffle. Equal-length chunks are ordered by a hash of their id, so
    packing is deterministic. Empty input produces no sequences.
    """
    chunks_df = materialize(chunks_df, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    run_col = unique_column_name(chunks_df, "run")
    rank_col = unique_column_name(chunks_df, "rank")
    plan_df = chunks_df.sparkSession.createDataFrame(
        pa.table(list(runs.T), SlotRun._fields)
    )
    run = col(run_col)
    slot_idx = col(rank_col) - run["first_rank"]
    slot_columns = {
        "sequence_id": run["first_sequence"]
        + call_function("div", slot_idx, run["per_sequence"]),
        "offset": run["offset"] + slot_idx % run["per_sequence"] * run["length"],
    }
    join_condition = (
        (col("length") == run["length"]) & (slot_idx >= 0) & (slot_idx < run["pieces"])
    )
    return (
        with_rank(chunks_df, rank_col, ["length"], [col("doc_id"), col("piece")])
        .join(broadcast(plan_df.select(struct("*").alias(run_col))), join_condition)
        .withColumns(slot_columns)
        .drop(run_col, rank_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the chunk ``offsets`` for attention masks."""
    chunks = array_sort(collect_list(struct("offset", "ids")))
    ids = aggregate(
        chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), chunks["offset"].alias("offsets")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Build a packing plan by running best-fit decreasing on a histogram of chunk lengths.

    Sequences with identical layouts are handled as one range. Each length splits off at most two ranges and visits
    each range once, so the plan has at most ``2 * capacity ** 2`` runs, and in practice a few per length.
    """
    open_ranges: list[tuple[int, int, int]] = []
    runs, next_seq_id = [], 0
    for length, total in sorted(histogram.items(), reverse=True):
        remaining = total
        while remaining:
            best_fit_idx = bisect.bisect_left(open_ranges, (length,))
            if best_fit_idx < len(open_ranges):
                free_space, first_seq_id, num_seqs = open_ranges.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq_id = next_seq_id
                num_seqs = -(-remaining // (capacity // length))
                next_seq_id += num_seqs
            # Adding a chunk only reduces free space, so a sequence stays the best fit until no more chunks fit.
            per_seq = min(free_space // length, remaining)
            num_used = min(num_seqs, remaining // per_seq)
            runs.append(
                SlotRun(
                    length,
                    total - remaining,
                    num_used * per_seq,
                    first_seq_id,
                    per_seq,
                    capacity - free_space,
                )
            )
            remaining -= num_used * per_seq
            bisect.insort(
                open_ranges, (free_space - per_seq * length, first_seq_id, num_used)
            )
            if num_used < num_seqs:
                bisect.insort(
                    open_ranges,
                    (free_space, first_seq_id + num_used, num_seqs - num_used),
                )
    return runs
