"""End-to-end pipeline runs and post-run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from taplake.catalog import GRAINS, TYPE_AND_LOCATION
from taplake.operators.counts import count_raw_by, union_with_label, sum_by
from taplake.operators.locations import with_place_keys
from taplake.operators.quality import preview, reconcile
from taplake.operators.records import RawJson
from taplake.plans.refresh import (
    Lake,
    build_daily_steps,
    run_steps,
    build_silver_and_gold_steps,
)
from taplake.queries.sql_parts import (
    FILE_RECORDS,
    LINE_RECORDS,
    PULLED_RECORDS,
    counts_by_grain_sql,
    extract_fields_sql,
)
from taplake.sources.gold import read_all_gold
from taplake.sources.silver import read_silver
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import read_table


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job from the API response log through bronze and silver, and return the unioned gold tables."""
    lake = Lake.under(new_scratch_path(spark, "lake"))
    run_steps(
        spark,
        build_daily_steps(
            spark, lambda: read_table(spark, data_dir, "api_pages"), lake
        ),
    )
    return union_with_label(read_all_gold(spark, lake.gold), "grain")


DAILY_REFRESH_SQL = counts_by_grain_sql(extract_fields_sql(PULLED_RECORDS))


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after silver and one gold table, resume it, and return the unioned gold tables."""
    lake = Lake.under(new_scratch_path(spark, "lake"))
    steps = build_silver_and_gold_steps(
        spark, lambda: RawJson.lines(read_table(spark, data_dir, "bronze_lines")), lake
    )
    run_steps(spark, steps[:2], run_id="daily")
    run_steps(spark, steps, run_id="daily")
    return union_with_label(read_all_gold(spark, lake.gold), "grain")


REFRESH_RESTART_SQL = counts_by_grain_sql(extract_fields_sql(LINE_RECORDS))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the raw files, and reconcile record counts across the layers."""
    lake = Lake.under(new_scratch_path(spark, "lake"))
    bronze = RawJson.files(read_table(spark, data_dir, "bronze_files"))
    run_steps(spark, build_silver_and_gold_steps(spark, lambda: bronze, lake))
    return reconcile(
        bronze, read_silver(spark, lake.silver.path), read_all_gold(spark, lake.gold)
    )


LAYER_RECONCILIATION_SQL = f"""
WITH bronze AS (SELECT count(*) AS records FROM {FILE_RECORDS})
SELECT unnest(['bronze', 'silver']) AS layer, records AS row_count, records AS record_total, true AS is_balanced
FROM bronze
UNION ALL
SELECT 'gold_' || grain, count(*), sum(brewery_count)::BIGINT, sum(brewery_count) = (SELECT records FROM bronze)
FROM ({counts_by_grain_sql(extract_fields_sql(FILE_RECORDS))}) GROUP BY grain
"""


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five cleaned records and ten rows of each gold table, aggregated over the full catalog."""
    records = read_table(spark, data_dir, "breweries").select(
        "record_id", *TYPE_AND_LOCATION
    )
    finest_counts = count_raw_by(records, TYPE_AND_LOCATION)
    return preview(
        with_place_keys(records),
        {grain: sum_by(finest_counts, keys) for grain, keys in GRAINS.items()},
    )
