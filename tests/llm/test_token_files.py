import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taplake.errors import MissingInputError
from taplake.llm import queries
from taplake.llm.addressable_codes import AddressableCodes, choose_chunk_widths, encode
from taplake.llm.token_files import TokenStream, read_token_files, write_token_files
from taplake.llm.tokenizing import vocabulary_path
from taplake.session import session_settings
from taplake.sources.tables import read_table
from tests.llm.corpora import (
    SAMPLE_DIR,
    documents,
    pack_token_ids,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, list_data_files

EDGE_COUNTS = [0, 1, 63, 64, 512, 513, 3000]


@settings(deadline=None)
@given(
    st.sampled_from(EDGE_COUNTS),
    st.integers(1, 32),
    st.sampled_from([None, (8,) * 4, (1, 5, 26)]),
)
def test_encoding_round_trips_with_random_access(count, bits, widths):
    rng = np.random.default_rng(count + bits)
    values = rng.integers(0, 2**bits, count, np.uint32) >> rng.integers(
        0, bits, count, np.uint32
    )
    codes = AddressableCodes(encode(values, widths))
    indices = rng.permutation(count)
    assert len(codes) == count
    assert np.array_equal(codes.take(indices), values[indices])
    assert np.array_equal(codes.between(count // 3, count), values[count // 3 :])


def test_chosen_chunk_widths_compress_better_than_fixed_widths():
    values = (
        np.random.default_rng(0).zipf(1.3, 100_000).clip(max=50_000).astype(np.uint32)
    )
    assert len(choose_chunk_widths(values)) == 3
    assert len(encode(values)) < min(
        len(encode(values, widths)) for widths in [(16,), (8, 8), (2, 7, 7)]
    )


def test_rejects_overflowing_values_and_out_of_range_indices():
    values = np.array([1, 256], np.uint32)
    with pytest.raises(ValueError):
        encode(values, (4, 4))
    with pytest.raises(IndexError):
        AddressableCodes(encode(values)).take([2])


def test_files_store_all_documents_in_order_and_support_random_access(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (1000 - i, generate_prose(i, 40)) for i in range(200)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    output_dir = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        n_tokens = write_token_files(
            docs,
            output_dir,
            vocabulary_path(queries.WORD_VOCABULARY),
            1,
            file_tokens=500,
        )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = [
        (
            doc_id,
            pack_token_ids([*reference_token_ids(queries.WORD_VOCABULARY, text), 1]),
        )
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [*(row.start for row in actual), n_tokens] == [
        0,
        *itertools.accumulate(len(row.ids) // 4 for row in actual),
    ]
    assert len(list_data_files(output_dir)) > 8

    stream = TokenStream(output_dir)
    ids = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    indices = [0, n_tokens - 1, *random.Random(0).sample(range(n_tokens), 300)]
    assert (
        len(stream) == n_tokens
        and [stream[index] for index in indices] == ids[indices].tolist()
    )
    assert np.array_equal(stream.read(7, n_tokens - 7), ids[7:-7])


def test_empty_input_round_trips_and_incomplete_output_raises(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert (
        write_token_files(
            documents(spark, []),
            output_dir,
            vocabulary_path(queries.WORD_VOCABULARY),
            1,
        )
        == 0
    )
    assert (
        read_token_files(spark, output_dir).collect() == []
        and len(TokenStream(output_dir)) == 0
    )
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))


def test_query_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for row in read_table(spark, SAMPLE_DIR, "documents").orderBy("doc_id").collect():
        ids = [*reference_token_ids(queries.WORD_VOCABULARY, row.text), 1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, SAMPLE_DIR), expected)
