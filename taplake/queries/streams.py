"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from taplake.catalog import FINEST_GRAIN, TYPE_AND_LOCATION, select_record_schema
from taplake.operators.counts import union_with_label
from taplake.operators.locations import with_place_keys
from taplake.operators.records import RawJson, parse_records
from taplake.operators.versions import FETCH_ORDER
from taplake.plans.silver import SilverTable
from taplake.queries.sql_parts import (
    FILE_RECORDS,
    LINE_RECORDS,
    PAGES,
    LOCATION_COLUMNS,
    PULLS,
    counts_by_grain_sql,
    extract_fields_sql,
)
from taplake.sources.gold import read_all_gold, read_gold
from taplake.sources.silver import read_silver
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import stream_table
from taplake.streaming.current import maintain_catalog, read_catalog
from taplake.streaming.layers import ingest_silver, maintain_gold
from taplake.streaming.monitors import read_report, monitor_arrivals, monitor_service
from taplake.streaming.runner import await_all


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed raw lines to silver, quarantine malformed ones, and return the silver table."""
    base_dir = new_scratch_path(spark, "stream")
    lines = RawJson.lines(stream_table(spark, data_dir, "bronze_lines"))
    table = SilverTable(f"{base_dir}/silver")
    await_all(
        ingest_silver(lines, table, f"{base_dir}/quarantine", f"{base_dir}/checkpoint")
    )
    fields = "line_id long, landed_at timestamp, id string, name string, brewery_type string, processed_at timestamp"
    return read_silver(
        spark,
        table.path,
        columns=f"{fields}, country string, state string, city string",
    )


STREAM_SILVER_INGEST_SQL = f"""
SELECT line_id, landed_at, id, name, brewery_type, {LOCATION_COLUMNS} FROM {extract_fields_sql(LINE_RECORDS)} WHERE record IS NOT NULL
"""


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the three gold tables from the stream of raw files, and return their union."""
    base_dir = new_scratch_path(spark, "stream")
    files = RawJson.files(stream_table(spark, data_dir, "bronze_files"))
    records = with_place_keys(
        parse_records(files, select_record_schema(*TYPE_AND_LOCATION))
    )
    await_all(maintain_gold(records, f"{base_dir}/gold", f"{base_dir}/checkpoint"))
    return union_with_label(read_all_gold(spark, f"{base_dir}/gold"), "grain").drop(
        "created_at"
    )


STREAM_GOLD_COUNTS_SQL = counts_by_grain_sql(extract_fields_sql(FILE_RECORDS))


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of pulled records into the catalog, and return the latest record for each brewery."""
    base_dir = new_scratch_path(spark, "stream")
    pulls = stream_table(spark, data_dir, "brewery_pulls")
    await_all(maintain_catalog(pulls, f"{base_dir}/catalog", f"{base_dir}/checkpoint"))
    catalog = read_catalog(spark, f"{base_dir}/catalog")
    return catalog.select(
        "id", "fetch_id", "fetched_at", "first_fetched_at", "name", *TYPE_AND_LOCATION
    )


STREAM_CURRENT_CATALOG_SQL = f"""
SELECT id, fetch_id, fetched_at, min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at, name, brewery_type, {LOCATION_COLUMNS}
FROM {PULLS} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def stream_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distinct brewery counts by type and location from the stream of pulled records."""
    base_dir = new_scratch_path(spark, "stream")
    pulls = stream_table(spark, data_dir, "brewery_pulls").select(
        "id", *FETCH_ORDER, *TYPE_AND_LOCATION
    )
    await_all(
        maintain_catalog(
            pulls,
            f"{base_dir}/catalog",
            f"{base_dir}/checkpoint",
            gold_path=f"{base_dir}/gold",
        )
    )
    return read_gold(spark, f"{base_dir}/gold", FINEST_GRAIN).drop("created_at")


STREAM_CURRENT_COUNTS_SQL = f"""
SELECT brewery_type, {LOCATION_COLUMNS}, count(*) AS brewery_count FROM ({STREAM_CURRENT_CATALOG_SQL}) GROUP BY ALL
"""


def stream_daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream and count on-time and late records by fetch date and brewery type."""
    base_dir = new_scratch_path(spark, "stream")
    pulls = stream_table(spark, data_dir, "brewery_pulls")
    await_all(
        monitor_arrivals(
            pulls, f"{base_dir}/counts", f"{base_dir}/late", f"{base_dir}/checkpoint"
        )
    )
    return read_report(spark, f"{base_dir}/counts")


STREAM_DAILY_TYPE_COUNTS_SQL = """
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, brewery_type,
       count(DISTINCT fetch_id) FILTER (landed_at <= fetched_at + INTERVAL 24 HOURS) AS on_time_count,
       count(DISTINCT fetch_id) FILTER (landed_at > fetched_at + INTERVAL 24 HOURS) AS late_count
FROM brewery_pulls GROUP BY ALL
"""


def stream_pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of responses, errors and invalid bodies from the streamed API response log."""
    base_dir = new_scratch_path(spark, "stream")
    await_all(
        monitor_service(
            stream_table(spark, data_dir, "api_pages"),
            f"{base_dir}/health",
            f"{base_dir}/checkpoint",
        )
    )
    return read_report(spark, f"{base_dir}/health")


STREAM_PULL_HEALTH_SQL = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS response_count,
       count(*) FILTER (status IS DISTINCT FROM 200) AS error_count,
       count(*) FILTER (status = 200 AND records IS NULL) AS bad_body_count,
       coalesce(sum(len(records)) FILTER (status = 200), 0)::BIGINT AS record_count
FROM {PAGES} GROUP BY ALL
"""
