import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from taplake.llm import queries
from taplake.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
)
from taplake.llm.tokenizing import vocabulary_path
from taplake.sources.tables import read_table
from tests.llm.corpora import (
    SAMPLE_DIR,
    documents,
    pack_token_ids,
    reference_token_ids,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table

PIECES_SCHEMA = "doc_id long, piece int, length long"


def best_fit_decreasing(lengths, capacity):
    """Return the sorted sequence lengths from packing pieces one at a time with best-fit decreasing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


def get_contiguous_loads(slots):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(queries.BYTE_VOCABULARY, text), 2]
        for piece, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, pack_token_ids(
                token_ids[start:end]
            )


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 12)), max_size=20))
def test_plan_slots_matches_best_fit_decreasing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    placements = [
        (run, index)
        for run in plan_slots(Counter(lengths), 40)
        for index in range(run.pieces)
    ]
    slots = [
        (
            run.first_sequence + index // run.per_sequence,
            run.offset + index % run.per_sequence * run.length,
            run.length,
        )
        for run, index in placements
    ]
    assert get_contiguous_loads(slots) == best_fit_decreasing(lengths, 40)
    expected_ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted(
        (run.length, run.first_rank + index) for run, index in placements
    ) == sorted(expected_ranks)


def test_sequences_preserve_all_token_ids_of_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    packed_df = pack_pieces(
        chunk_documents(docs_df, vocabulary_path(queries.BYTE_VOCABULARY), 32, 2), 32
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(make_edge_case_rows(), 32)
    )
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == sorted(len(sequence.ids) // 4 for sequence in sequences.values())
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and row.offset in sequence.offsets
        )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = with_clashing_columns(
        table(
            spark,
            PIECES_SCHEMA,
            [(doc_id, 0, 3 + doc_id % 2) for doc_id in range(9000)],
        )
    )
    rows = pack_pieces(pieces_df, 10).collect()
    assert (
        get_contiguous_loads((row.sequence_id, row.offset, row.length) for row in rows)
        == [8] * 2250 + [9] * 1500
    )
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 10), rows)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(queries.build_training_chunks(documents(spark, [])), 8).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)]
            ),
            8,
        )


def test_query_matches_reference_tokenizer_and_best_fit(spark):
    docs = read_table(spark, SAMPLE_DIR, "documents").select("doc_id", "text").collect()
    rows = queries.best_fit_packing(spark, SAMPLE_DIR).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(docs, 1024)],
    )
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == best_fit_decreasing([row.length for row in rows], 1024)
