"""Test that operators neither drop nor duplicate rows when tasks fail midway and are retried."""

import pytest
from pyspark.sql.functions import crc32

from taplake.llm import queries
from taplake.llm.packing import pack_pieces
from taplake.llm.simhash import drop_near_duplicates
from taplake.llm.substring_dedup import remove_repeated_spans
from taplake.llm.token_files import read_token_files, write_token_files
from taplake.llm.tokenizing import vocabulary_path
from taplake.sources.storage import new_scratch_path
from tests.llm.corpora import SAMPLE_DIR
from tests.support import assert_same_rows
from tests.test_retries import fail_first_task_attempt


def without_repeats(docs):
    return remove_repeated_spans(docs, 35, group_leaves=500)


def packed(docs):
    return pack_pieces(queries.build_training_chunks(docs), 1024).drop("ids")


def stored_tokens(docs):
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, vocabulary_path(queries.WORD_VOCABULARY), 1)
    return read_token_files(docs.sparkSession, output_dir).withColumn(
        "ids", crc32("ids")
    )


@pytest.mark.parametrize(
    "job", [without_repeats, drop_near_duplicates, packed, stored_tokens]
)
def test_task_retries_do_not_change_output(spark, job):
    docs = queries.read_documents(spark, SAMPLE_DIR)
    assert_same_rows(job(fail_first_task_attempt(docs)), job(docs))
