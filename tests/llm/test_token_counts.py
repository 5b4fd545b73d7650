import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taplake.llm import queries
from taplake.llm.segments import SegmentBoundaries, SegmentCache
from taplake.llm.token_counts import count_tokens
from taplake.llm.tokenizing import TextEncoder, vocabulary_path
from taplake.sources.tables import read_table
from tests.llm.corpora import (
    SAMPLE_DIR,
    TRICKY_FRAGMENTS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows

VOCABULARIES = [queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_counts_match_unsegmented_tokenization(spark, vocabulary):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    counts = count_tokens(docs, vocabulary_path(vocabulary), batch_bytes=1000)
    assert counts.columns == docs.columns
    assert_same_rows(
        counts.select("doc_id", "n_bytes", "n_tokens"),
        [
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(vocabulary, text)),
            )
            for doc_id, text in make_edge_case_rows()
        ],
    )


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_segmentation_preserves_token_ids(spark, vocabulary):
    encoder = TextEncoder(spark, vocabulary_path(vocabulary), batch_bytes=40)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TRICKY_FRAGMENTS) | st.text(max_size=2)).map(
                "".join
            ),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.documents(pa.array(texts, pa.string()), 7)
        encoded = [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]
        assert encoded == [
            [*reference_token_ids(vocabulary, text), 7] for text in texts
        ]

    assert_matches_reference()


def test_batch_sizes_are_balanced_with_skewed_text_lengths():
    texts = pa.array(
        [generate_prose(1, 5000), *(generate_prose(seed, 3) for seed in range(900))]
    )
    batches = [
        segments.to_pylist()
        for segments, _ in SegmentBoundaries({" ": str.isalpha}).batches(texts, 2000)
    ]
    assert all(1900 < len(b"".join(batch)) <= 2000 for batch in batches[:-1])
    assert b"".join(map(b"".join, batches)).decode() == "".join(texts.to_pylist())


def test_cache_eviction_does_not_change_results(spark):
    cache = SegmentCache(spark, max_bytes=8)
    cache_misses = []

    def uppercase_segments(segments):
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [segment.upper() for segment in segments.to_pylist()], pa.string()
        )

    for words in ("aa bb aa", "bb cc dd ee", "ee aa"):
        assert (
            cache.look_up(
                pa.array(words.split(), pa.binary()), uppercase_segments
            ).to_pylist()
            == words.upper().split()
        )
    assert cache_misses == "aa bb cc dd ee ee".split()


def test_custom_tokenizer_pipeline_runs_without_segmentation_or_truncation(
    spark, tmp_path
):
    config = json.loads(
        Path(vocabulary_path(queries.BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "Text: "}})
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    tokenizer.enable_truncation(4)
    tokenizer.save(path := str(tmp_path / "other.json"))
    assert_same_rows(
        count_tokens(documents(spark, make_edge_case_rows()), path, 1000).select(
            "doc_id", "n_tokens"
        ),
        expected,
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, cast(X'6120FF2062' AS string) AS text")
    path = vocabulary_path(queries.WORD_VOCABULARY)
    assert count_tokens(docs, path).first().n_tokens == len(
        reference_token_ids(queries.WORD_VOCABULARY, "a \ufffd b")
    )
    assert count_tokens(documents(spark, []), path).collect() == []


def test_query_matches_reference_tokenizer(spark):
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            count := len(reference_token_ids(queries.WORD_VOCABULARY, row.text)),
            count > 2048,
        )
        for row in read_table(spark, SAMPLE_DIR, "documents").collect()
    ]
    assert_same_rows(queries.token_counts(spark, SAMPLE_DIR), expected)
