"""Tests that jobs neither lose nor duplicate data when tasks fail midway and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from taplake.operators.linking import group_related_listings
from taplake.plans.bronze import ingest_pull
from taplake.plans.silver import SilverTable, validate_and_split_records, store_silver
from taplake.session import session_settings
from taplake.sources.bronze import extract_archived_file_id, read_files, unpack_files
from taplake.sources.pulls import read_pulls
from taplake.sources.silver import read_silver
from taplake.sources.tables import read_table
from tests.support import assert_same_rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, making each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)


def test_unpack_files_tolerates_task_retries(spark, odd_dir, tmp_path):
    archive_df = (
        read_table(spark, odd_dir, "bronze_files")
        .select("file_id", "content")
        .filter("content != ''")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            unpack_files(fail_first_task_attempt(archive_df), str(tmp_path))
            == archive_df.count()
        )

    restored_df = read_files(spark, str(tmp_path))
    assert_same_rows(
        restored_df.select(extract_archived_file_id(col("source_file")), "content"),
        archive_df,
    )


def test_ingest_pull_tolerates_task_retries(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, "api_pages")
    assert ingest_pull(
        fail_first_task_attempt(responses_df), f"{tmp_path}/retried"
    ) == ingest_pull(responses_df, f"{tmp_path}/calm")
    assert_same_rows(
        read_pulls(spark, f"{tmp_path}/retried"), read_pulls(spark, f"{tmp_path}/calm")
    )


def test_silver_write_validation_and_linking_tolerate_task_retries(
    spark, odd_dir, tmp_path
):
    records_df = read_table(spark, odd_dir, "breweries")
    silver = SilverTable(f"{tmp_path}/silver")

    assert (
        store_silver(fail_first_task_attempt(records_df), silver) == records_df.count()
    )
    assert_same_rows(
        read_silver(spark, silver.path).select(records_df.columns),
        silver.clean(records_df),
    )
    report = validate_and_split_records(
        fail_first_task_attempt(records_df),
        f"{tmp_path}/accepted",
        f"{tmp_path}/quarantine",
    )
    assert report.accepted + report.quarantined == records_df.count()
    assert_same_rows(
        group_related_listings(fail_first_task_attempt(records_df)),
        group_related_listings(records_df),
    )
