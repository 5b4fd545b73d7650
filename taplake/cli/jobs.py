"""CLI job implementations. Each job's docstring is used as its help text."""

import logging
import uuid
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taplake.catalog import (
    LOCATION,
    RECORD_SCHEMA,
    TYPE_AND_LOCATION,
    select_record_schema,
)
from taplake.errors import LakeError
from taplake.functions.places import PLACE_KEYS
from taplake.functions.times import resolve_run_time
from taplake.models.learned_aliases import EVIDENCE_COLUMNS, learn_aliases
from taplake.operators import quality
from taplake.operators.crosswalk import build_crosswalk
from taplake.operators.raw_schema import infer_record_schema
from taplake.operators.records import OTHER_FIELDS, RawJson, parse_records, salvage
from taplake.plans import maintenance
from taplake.plans.bronze import (
    audit_folder,
    convert_to_json_lines,
    ingest_pull,
    open_bronze,
    request_with_retries,
)
from taplake.plans.gold import backfill_daily_counts, build_gold
from taplake.plans.refresh import Lake, build_daily_steps, run_steps
from taplake.plans.silver import SilverTable, build_silver, build_silver_with_quarantine
from taplake.queries import all_queries
from taplake.sources.bronze import list_skipped_files
from taplake.sources.gold import read_all_gold, read_gold
from taplake.sources.pulls import read_manifest
from taplake.sources.service import ServiceClient
from taplake.sources.silver import read_silver
from taplake.sources.storage import (
    replace_table,
    require_disjoint_paths,
    temporary_folder,
)
from taplake.sources.tables import stream_parquet
from taplake.streaming.current import maintain_catalog
from taplake.streaming.layers import ingest_silver, maintain_gold
from taplake.streaming.monitors import monitor_arrivals, monitor_service
from taplake.streaming.runner import await_all

log = logging.getLogger(__name__)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Refresh the bronze, silver and gold layers in order."""
    lake = replace(
        Lake.under(options.lake),
        silver=_build_silver_table(spark, options),
        schema=_get_declared_schema(options),
        gold_files=options.gold_files,
    )
    steps = build_daily_steps(
        spark,
        lambda: _fetch_responses(spark, options),
        lake,
        options.complete_only,
        options.max_stale_share,
    )
    run_steps(spark, steps, options.run_id, retry_delay_seconds=options.retry_delay)


def pull(spark: SparkSession, options: Namespace) -> None:
    """Ingest data from the catalog service into bronze."""
    bronze_path = Lake.under(options.lake).bronze
    report = ingest_pull(
        _fetch_responses(spark, options),
        bronze_path,
        options.complete_only,
        options.replace_newer,
    )
    report.check(options.max_stale_share)


def silver(spark: SparkSession, options: Namespace) -> None:
    """Overwrite silver with the cleaned bronze records."""
    bronze = _load_bronze(spark, options)
    table = _build_silver_table(spark, options)
    schema = _get_declared_schema(options)
    if options.quarantine:
        build_silver_with_quarantine(
            bronze, table, f"{options.lake}/quarantine", schema or RECORD_SCHEMA
        )
    else:
        build_silver(bronze, table, schema)
    _log_skipped_files(bronze, options)


def gold(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the three gold tables with counts aggregated from silver."""
    lake = Lake.under(options.lake)
    build_gold(spark, lake.silver.path, lake.gold, files=options.gold_files)


def show(spark: SparkSession, options: Namespace) -> None:
    """Print one table's schema and untruncated sample rows, or preview silver and all gold tables."""
    lake = Lake.under(options.lake)
    if options.table is None:
        df = quality.preview(
            read_silver(spark, lake.silver.path), read_all_gold(spark, lake.gold)
        )
    elif options.table == "bronze":
        bronze = _load_bronze(spark, options)
        df = parse_records(
            bronze, _get_declared_schema(options) or infer_record_schema(bronze)
        )
    elif options.table == "pulls":
        df = read_manifest(spark, lake.bronze)
    elif options.table == "silver":
        df = read_silver(spark, lake.silver.path)
    else:
        df = read_gold(spark, lake.gold, options.table)
    _show_rows(df, options.rows)


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Reconcile record counts across bronze, silver and each gold table."""
    lake = Lake.under(options.lake)
    silver_and_gold = read_silver(spark, lake.silver.path), read_all_gold(
        spark, lake.gold
    )
    layer_counts = quality.reconcile(
        _load_bronze(spark, options),
        *silver_and_gold,
        count_malformed=not options.quarantine,
    ).collect()
    for row in layer_counts:
        log.info(
            "%s: %d rows for %d records", row.layer, row.row_count, row.record_total
        )
    if mismatched_layers := [row.layer for row in layer_counts if not row.is_balanced]:
        raise LakeError(
            f"These layers disagree with bronze: {', '.join(mismatched_layers)}"
        )


def convert(spark: SparkSession, options: Namespace) -> None:
    """Copy the bronze JSON files to another lake as splittable JSON Lines."""
    source_path = Lake.under(options.lake).bronze
    target_path = Lake.under(options.target).bronze
    require_disjoint_paths(spark, source_path, target_path)
    bronze = _load_bronze(spark, options)
    convert_to_json_lines(bronze, target_path, f"{options.target}/rejects")
    _log_skipped_files(bronze, options)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Write an audit table that classifies each bronze file as usable, empty, malformed, unreadable or duplicate."""
    audit_df = replace_table(
        audit_folder(spark, Lake.under(options.lake).bronze), f"{options.lake}/audit"
    )
    log.info(
        "Files by verdict: %s", dict(audit_df.groupBy("verdict").count().collect())
    )


def crosswalk(spark: SparkSession, options: Namespace) -> None:
    """Write a crosswalk table that maps each bronze location to its most likely canonical location."""
    records_df = parse_records(
        _load_bronze(spark, options),
        select_record_schema(*EVIDENCE_COLUMNS),
        keep_malformed=False,
    )
    with temporary_folder(spark, "crosswalk") as scratch_dir:
        places_df = replace_table(
            records_df.select(*EVIDENCE_COLUMNS), f"{scratch_dir}/places"
        )
        aliases_df = (
            spark.read.parquet(options.aliases)
            if options.aliases
            else learn_aliases(places_df)
        )
        replace_table(
            build_crosswalk(places_df, aliases_df), f"{options.lake}/crosswalk"
        )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of silver, partitioned by country and state, with a row limit per file."""
    source_path = Lake.under(options.lake).silver.path
    maintenance.compact_silver(
        spark, source_path, options.target, max_file_rows=options.max_file_rows
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert pulled records into a silver table keyed by brewery id."""
    table = _build_silver_table(spark, options)
    if options.start_from:
        maintenance.init_keyed_silver(spark.read.parquet(options.start_from), table)
    maintenance.upsert_silver(spark.read.parquet(options.pulls), table)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill counts by type and location from historical pulls, partitioned by day."""
    backfill_daily_counts(
        spark.read.parquet(options.pulls),
        f"{options.lake}/gold/daily_counts",
        options.day,
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update silver and gold as raw JSON lands in bronze."""
    lake = Lake.under(options.lake)
    checkpoint_dir = f"{options.lake}/checkpoints"
    bronze = _load_bronze(spark, options, as_stream=True)
    table = _build_silver_table(spark, options)
    records_df = table.clean(
        parse_records(
            bronze, select_record_schema(*TYPE_AND_LOCATION), keep_malformed=False
        )
    )
    await_all(
        ingest_silver(
            bronze,
            table,
            f"{options.lake}/quarantine",
            f"{checkpoint_dir}/silver",
            every=options.every,
        )
        + maintain_gold(
            records_df,
            lake.gold,
            f"{checkpoint_dir}/gold",
            options.gold_files,
            options.every,
        )
    )


def follow(spark: SparkSession, options: Namespace) -> None:
    """Stream pulls to maintain the latest record per brewery, counts of those records and a late-arrival report."""
    pulls_df = stream_parquet(spark, options.pulls)
    output_dir = f"{options.lake}/current"
    checkpoint_dir = f"{options.lake}/checkpoints"
    trigger_interval = options.every
    gold_options = {"gold_path": output_dir, "files": options.gold_files}
    await_all(
        maintain_catalog(
            pulls_df,
            f"{output_dir}/catalog",
            f"{checkpoint_dir}/catalog",
            every=trigger_interval,
            **gold_options,
        )
        + monitor_arrivals(
            pulls_df,
            f"{output_dir}/arrivals",
            f"{output_dir}/late",
            f"{checkpoint_dir}/arrivals",
            every=trigger_interval,
        )
    )


def watch(spark: SparkSession, options: Namespace) -> None:
    """Maintain an hourly report of service errors from the responses logged by the lake's pulls."""
    responses_df = stream_parquet(spark, f"{options.lake}/responses/*/attempt-*")
    await_all(
        monitor_service(
            responses_df,
            f"{options.lake}/health",
            f"{options.lake}/checkpoints/health",
            options.every,
        )
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a directory of input tables."""
    result_df = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        replace_table(result_df, options.output)
    else:
        _show_rows(result_df, options.rows)


def _fetch_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.replay:
        return spark.read.parquet(options.replay)
    if options.feeds:
        feeds_df = spark.read.parquet(options.feeds)
    else:
        feeds_df = spark.createDataFrame(
            enumerate(options.url, 1), "feed_id long, url string"
        )
    run_date = resolve_run_time().date()
    log_path = f"{options.lake}/responses/{run_date}-{uuid.uuid4().hex}"
    client = ServiceClient(lanes=options.lanes)
    return request_with_retries(
        client, feeds_df, run_date, log_path, options.complete_only, options.retry_delay
    )


def _load_bronze(
    spark: SparkSession, options: Namespace, as_stream: bool = False
) -> RawJson:
    bronze = open_bronze(
        spark, Lake.under(options.lake).bronze, options.json_lines, as_stream
    )
    return salvage(bronze) if options.salvage else bronze


def _log_skipped_files(bronze: RawJson, options: Namespace) -> None:
    """Warn about skipped bronze files. Only whole-file reads skip files; a corrupt JSON Lines file fails the job."""
    if bronze.allow_array:
        skipped_df = list_skipped_files(
            bronze.rows.sparkSession, Lake.under(options.lake).bronze
        )
        for file in skipped_df.filter("byte_count > 0").toLocalIterator():
            log.warning("Skipped an unreadable bronze file: %s", file.source_file)


def _get_declared_schema(options: Namespace) -> StructType | None:
    if options.other_fields:
        return StructType([*RECORD_SCHEMA, OTHER_FIELDS])
    return RECORD_SCHEMA if options.known_fields else None


def _build_silver_table(spark: SparkSession, options: Namespace) -> SilverTable:
    return SilverTable(
        Lake.under(options.lake).silver.path,
        key=PLACE_KEYS[options.place_keys],
        aliases=spark.read.parquet(options.aliases) if options.aliases else None,
        partition_by=LOCATION[: LOCATION.index(options.folders_by) + 1],
        crosswalk=spark.read.parquet(options.crosswalk) if options.crosswalk else None,
    )


def _show_rows(df: DataFrame, limit: int) -> None:
    df.printSchema()
    df.show(limit, truncate=False)
