"""Tests that streaming output matches batch results regardless of micro-batch boundaries or restarts."""

import itertools
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from taplake.catalog import CORRUPT, FINEST_GRAIN, LOCATION, TYPE_AND_LOCATION
from taplake.errors import MissingInputError
from taplake.operators.counts import union_with_label
from taplake.operators.locations import with_place_keys
from taplake.operators.records import RawJson, extract_corrupt_records, parse_records
from taplake.plans.silver import SilverTable
from taplake.queries import streams
from taplake.sources.gold import read_all_gold, read_gold
from taplake.sources.silver import read_silver, read_state
from taplake.sources.tables import read_table, stream_table
from taplake.streaming import current
from taplake.streaming.layers import ingest_silver, maintain_gold
from taplake.streaming.monitors import read_report, monitor_arrivals, monitor_service
from taplake.streaming.runner import await_all
from tests.fake_service import EMPTY_PAGE, SERVER_ERROR, NO_RESPONSE, page
from tests.support import (
    PAGES_SCHEMA,
    PULLS_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    day,
    fetch,
    table,
)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path) -> Callable:
    """Return a helper that feeds an edge-case table to a streaming job in batches, restarting the job for each."""

    def run_in_batches(table_name: str, job: Callable, num_batches: int = 3) -> None:
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        source_dir = tmp_path / "inbox" / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)
        for batch_index in range(num_batches):
            pq.write_table(
                arrow_table.take(
                    list(range(batch_index, len(arrow_table), num_batches))
                ),
                source_dir / f"{batch_index}.parquet",
            )
            await_all(job(stream_table(spark, str(source_dir.parent), table_name)))
            if batch_index == 1:
                delete_last_commits(tmp_path / "checkpoint")

    return run_in_batches


def delete_last_commits(checkpoint_dir) -> None:
    """Delete each stream's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in checkpoint_dir.rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


def test_lines_are_written_to_silver_or_quarantine_exactly_once(
    spark, odd_dir, tmp_path, deliver
):
    silver = SilverTable(f"{tmp_path}/silver")
    quarantine_path = f"{tmp_path}/quarantine"
    checkpoint_dir = f"{tmp_path}/checkpoint"
    deliver(
        "bronze_lines",
        lambda lines_df: ingest_silver(
            RawJson.lines(lines_df), silver, quarantine_path, checkpoint_dir
        ),
    )
    # An orphan file from an uncommitted batch is not listed in the sink's metadata log.
    file = min(list_data_files(f"{silver.path}/country=ur/state=north"))
    file.with_name("part-unfinished.parquet").write_bytes(file.read_bytes())

    silver_df = read_silver(spark, silver.path).select(
        "line_id", "landed_at", "id", "name", *TYPE_AND_LOCATION
    )
    assert_matches_sql(silver_df, streams.STREAM_SILVER_INGEST_SQL, odd_dir)
    state_df = read_state(spark, silver.path, "ur", "north").select(silver_df.columns)
    assert_same_rows(state_df, silver_df.filter("country = 'ur' AND state = 'north'"))
    malformed_df = extract_corrupt_records(
        RawJson.lines(read_table(spark, odd_dir, "bronze_lines"))
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("line_id", "landed_at", CORRUPT),
        malformed_df,
    )


def test_streaming_gold_matches_batch_counts(spark, odd_dir, tmp_path, deliver):
    def job(files_df):
        records_df = with_place_keys(parse_records(RawJson.files(files_df)))
        return maintain_gold(records_df, f"{tmp_path}/gold", f"{tmp_path}/checkpoint")

    deliver("bronze_files", job)
    gold_df = union_with_label(read_all_gold(spark, f"{tmp_path}/gold"), "grain").drop(
        "created_at"
    )
    assert_matches_sql(gold_df, streams.STREAM_GOLD_COUNTS_SQL, odd_dir)


def test_catalog_and_counts_recover_from_crashes_after_writes(
    spark, odd_dir, tmp_path, deliver, monkeypatch
):
    write_counter = itertools.count(1)
    original_replace_table = current.replace_table

    def flaky_replace_table(df, path):
        result = original_replace_table(df, path)
        if next(write_counter) in (3, 9, 12):
            raise OSError("a made-up crash")
        return result

    def run_with_restarts(pulls_df):
        def start_queries():
            paths = (f"{tmp_path}/{name}" for name in ("catalog", "checkpoint", "gold"))
            return current.maintain_catalog(pulls_df, *paths, snapshot_every=2)

        while True:
            try:
                await_all(start_queries())
                return []
            except StreamingQueryException as error:
                assert "a made-up crash" in str(error)

    monkeypatch.setattr(current, "replace_table", flaky_replace_table)
    deliver("brewery_pulls", run_with_restarts, num_batches=6)

    assert next(write_counter) > 12
    catalog_df = current.read_catalog(spark, f"{tmp_path}/catalog")
    columns = [
        "id",
        "fetch_id",
        "fetched_at",
        "first_fetched_at",
        "name",
        *TYPE_AND_LOCATION,
    ]
    assert_matches_sql(
        catalog_df.select(columns), streams.STREAM_CURRENT_CATALOG_SQL, odd_dir
    )
    counts_df = read_gold(spark, f"{tmp_path}/gold", FINEST_GRAIN).drop("created_at")
    assert_matches_sql(counts_df, streams.STREAM_CURRENT_COUNTS_SQL, odd_dir)


def test_catalog_upsert_writes_only_ids_in_batch(spark, tmp_path):
    catalog_path = f"{tmp_path}/catalog"
    source_dir = f"{tmp_path}/pulls.parquet"
    with pytest.raises(MissingInputError):
        current.read_catalog(spark, catalog_path)

    batches = [
        [fetch(i, 1, id=str(i)) for i in range(50)],
        [fetch(50, 2, id="7", city="New")],
        [{}],
    ]
    files_after_batch = []
    for batch in batches:
        table(spark, PULLS_SCHEMA, batch).write.mode("append").parquet(source_dir)
        await_all(
            current.maintain_catalog(
                stream_table(spark, str(tmp_path), "pulls"),
                catalog_path,
                f"{tmp_path}/state",
            )
        )
        files_after_batch.append(list_data_files(catalog_path))

    assert (
        files_after_batch[0] <= files_after_batch[2]
        and sum(
            pq.read_metadata(file).num_rows
            for file in files_after_batch[2] - files_after_batch[0]
        )
        == 1
    )
    catalog_df = current.read_catalog(spark, catalog_path)
    assert catalog_df.count() == 50
    assert_same_rows(
        catalog_df.filter("id = '7'").select("fetch_id", *LOCATION),
        [(50, None, None, "new")],
    )


def test_filter_by_ids_prunes_parquet_pages_for_small_batches(spark, tmp_path):
    ids_df = spark.range(400_000).selectExpr("md5(string(id)) AS id")
    ids_df.orderBy("id").write.parquet(path := f"{tmp_path}/snapshot")
    matched_df = current.filter_by_ids(spark.read.parquet(path), ids_df.limit(1))

    assert len(matched_df.collect()) == 1
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000
    assert (
        current.filter_by_ids(spark.read.parquet(path), ids_df.limit(1_000)).count()
        == 1_000
    )
    assert (
        current.filter_by_ids(spark.read.parquet(path), ids_df.limit(1_001)).count()
        == 1_001
    )


def test_row_is_late_only_when_delay_exceeds_24_hours(spark, tmp_path):
    delay_hours = {1: 0, 2: 24, 3: 24 + 1e-9, 4: 72}
    pulls = [
        fetch(fetch_id, 1, 23.5, brewery_type="a", landed_at=at(1, 23.5 + delay))
        for fetch_id, delay in delay_hours.items()
    ]
    table(spark, PULLS_SCHEMA, [*pulls, pulls[3], fetch(5, 1, 24)]).write.parquet(
        f"{tmp_path}/pulls.parquet"
    )
    paths = [f"{tmp_path}/{name}" for name in ("counts", "late", "checkpoint")]
    await_all(monitor_arrivals(stream_table(spark, str(tmp_path), "pulls"), *paths))

    assert_same_rows(
        read_report(spark, paths[0]), [(day(1), "a", 2, 2), (day(2), None, 1, 0)]
    )
    assert_same_rows(spark.read.parquet(paths[1]).select("fetch_id"), [(3,), (4,)])


def test_service_health_distinguishes_request_errors_from_invalid_bodies(
    spark, tmp_path
):
    responses = [
        page("a", "b"),
        EMPTY_PAGE,
        SERVER_ERROR,
        NO_RESPONSE,
        (404, page("c")[1]),
        (200, "{}"),
        (200, None),
    ]
    log_rows = [
        (1, day(1), 1, page_number, at(1, 0.999), *response)
        for page_number, response in enumerate(responses, 1)
    ]
    table(
        spark,
        PAGES_SCHEMA,
        [*log_rows, log_rows[0], (2, day(1), 1, 1, at(1, 1), *SERVER_ERROR)],
    ).write.parquet(f"{tmp_path}/log.parquet")
    await_all(
        monitor_service(
            stream_table(spark, str(tmp_path), "log"),
            f"{tmp_path}/health",
            f"{tmp_path}/checkpoint",
        )
    )
    assert_same_rows(
        read_report(spark, f"{tmp_path}/health"),
        [(at(1), 7, 3, 2, 2), (at(1, 1), 1, 1, 0, 0)],
    )


def test_arrival_monitor_deduplicates_redeliveries_and_writes_late_rows_once(
    spark, odd_dir, tmp_path, deliver
):
    paths = [f"{tmp_path}/{name}" for name in ("counts", "late", "checkpoint")]
    deliver("brewery_pulls", lambda pulls_df: monitor_arrivals(pulls_df, *paths))

    assert_matches_sql(
        spark.read.parquet(paths[0]), streams.STREAM_DAILY_TYPE_COUNTS_SQL, odd_dir
    )
    late_df = read_table(spark, odd_dir, "brewery_pulls").filter(
        "landed_at > fetched_at + INTERVAL 24 HOURS"
    )
    assert_same_rows(spark.read.parquet(paths[1]), late_df.distinct())


def test_service_health_counts_each_response_once(spark, odd_dir, tmp_path, deliver):
    deliver(
        "api_pages",
        lambda responses_df: monitor_service(
            responses_df, f"{tmp_path}/health", f"{tmp_path}/checkpoint"
        ),
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/health"),
        streams.STREAM_PULL_HEALTH_SQL,
        odd_dir,
    )
