"""Jobs that build and update the gold count tables."""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by
from pyspark.sql.types import StructType

from taplake.catalog import (
    COARSER_GRAINS,
    COUNT,
    FINEST_GRAIN,
    GRAINS,
    TYPE_AND_LOCATION,
)
from taplake.functions.times import resolve_run_time
from taplake.operators.counts import sum_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.pull_days import daily_counts
from taplake.plans.guards import require_rows
from taplake.sources.gold import read_gold, write_gold
from taplake.sources.long_names import restore_long_names
from taplake.sources.partitioned import get_partition_columns, write_partitioned
from taplake.sources.silver import (
    is_read_failure,
    find_partially_readable_files,
    scan_silver,
    find_unreadable_files,
)
from taplake.sources.storage import (
    count_input_files,
    empty_table,
    replace_table,
    require_folder,
    temporary_folder,
)

log = logging.getLogger(__name__)

_DAILY_SCHEMA = "brewery_type string, country string, state string, city string, brewery_count long, pull_date date"


@dataclass(frozen=True)
class SilverReport:
    """Summary of the silver input read by a gold build."""

    rows: int
    schema: StructType
    skipped_files: int


def publish_counts(
    counts_df: DataFrame,
    gold_path: str,
    grain: str,
    as_of: datetime | None = None,
    files: int | None = 1,
) -> int:
    """Add ``created_at``, overwrite the gold table for ``grain`` and return the sum of the counts."""
    return write_gold(
        counts_df.withColumn("created_at", lit(resolve_run_time(as_of))),
        gold_path,
        grain,
        files,
    )


def count_silver(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    as_of: datetime | None = None,
    files: int | None = 1,
) -> SilverReport:
    """Build the finest-grain gold table, by type and location. This is the only full silver scan that gold needs.

    The first scan is strict so that Spark retries transient read failures. Only if a file remains
    unreadable is silver checked for corrupt files, which are skipped entirely, counted and logged by name.
    If silver is missing or empty, the job fails before writing anything.
    """

    def aggregate_and_publish(
        scan_df: DataFrame, excluded_files_df: DataFrame
    ) -> SilverReport:
        metadata_cols = {
            "_file": col("_metadata.file_path"),
            "_opens_file": col("_metadata.row_index") == 0,
        }
        valid_df = scan_df.withColumns(metadata_cols).join(
            excluded_files_df.toDF("_file"), "_file", "left_anti"
        )
        silver_df = restore_long_names(
            valid_df, get_partition_columns(spark, silver_path)
        )
        metrics = Observation()
        require_rows(silver_df, "silver")
        counts_df = (
            silver_df.groupBy(*TYPE_AND_LOCATION)
            .agg(count("*").alias(COUNT), count_if("_opens_file").alias("files"))
            .observe(metrics, F.sum("files").alias("files"))
        )
        row_count = publish_counts(
            counts_df.drop("files"), gold_path, FINEST_GRAIN, as_of, files
        )
        skipped_count = 0
        if metrics.get["files"] != count_input_files(scan_df):
            skipped_paths = itertools.chain(
                (path for (path,) in excluded_files_df.toLocalIterator()),
                find_unreadable_files(scan_df),
            )
            for skipped_count, path in enumerate(skipped_paths, 1):
                log.warning(
                    "Skipped unreadable silver file %d: %s", skipped_count, path
                )
        schema = silver_df.drop(*metadata_cols).schema
        log.info(
            "Counted %d silver rows with the schema\n%s", row_count, schema.treeString()
        )
        return SilverReport(row_count, schema, skipped_count)

    try:
        return aggregate_and_publish(
            scan_silver(spark, silver_path),
            empty_table(spark, StructType().add("source_file", "string")),
        )
    except Exception as error:
        if not is_read_failure(error):
            raise
    lenient_df = scan_silver(spark, silver_path, skip_unreadable=True)
    with temporary_folder(spark, "damaged") as temp_dir:
        return aggregate_and_publish(
            lenient_df,
            replace_table(
                find_partially_readable_files(lenient_df, TYPE_AND_LOCATION), temp_dir
            ),
        )


def derive_grain(
    spark: SparkSession,
    gold_path: str,
    grain: str,
    as_of: datetime | None = None,
    files: int | None = 1,
) -> int:
    """Roll up the stored finest-grain gold table to a coarser grain, which keeps the two consistent."""
    finest_grain_df = read_gold(spark, gold_path, FINEST_GRAIN)
    return publish_counts(
        sum_by(finest_grain_df, GRAINS[grain]), gold_path, grain, as_of, files
    )


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    as_of: datetime | None = None,
    files: int | None = 1,
) -> SilverReport:
    """Rebuild the three gold tables from stored silver, all with the same ``created_at``."""
    as_of = resolve_run_time(as_of)
    report = count_silver(spark, silver_path, gold_path, as_of, files)
    for grain in COARSER_GRAINS:
        derive_grain(spark, gold_path, grain, as_of, files)
    return report


def backfill_daily_counts(
    pulls_df: DataFrame, path: str, days: Sequence[date] | None = None
) -> None:
    """Write counts by type and location for every pull, partitioned by ``pull_date``.

    If ``days`` is given, only those pulls are read and only their partitions are overwritten.
    """
    selected_df = (
        pulls_df if days is None else pulls_df.filter(col("pull_date").isin(list(days)))
    )
    write_partitioned(
        daily_counts(selected_df),
        path,
        ["pull_date"],
        keep_other_folders=days is not None,
    )


def read_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`backfill_daily_counts`."""
    require_folder(spark, path, "gold")
    return (
        spark.read.schema(_DAILY_SCHEMA)
        .parquet(path)
        .select("pull_date", *TYPE_AND_LOCATION, COUNT)
    )


def apply_count_changes(
    changes_df: DataFrame,
    gold_path: str,
    as_of: datetime | None = None,
    files: int | None = 1,
) -> int:
    """Apply a change log from ``find_count_changes`` to the stored counts by type and location.

    Each group in the log is set to its latest ``new_count``, or deleted if that is 0. Counts are overwritten
    rather than incremented, so the update is idempotent. Returns the sum of the new counts.
    """
    spark = changes_df.sparkSession
    existing_df = read_gold(spark, gold_path, FINEST_GRAIN).select(
        *TYPE_AND_LOCATION, COUNT
    )
    updates_df = changes_df.groupBy(*TYPE_AND_LOCATION).agg(
        max_by("new_count", "pull_date").alias(COUNT)
    )
    merged_df = null_safe_lookup(
        existing_df, updates_df, TYPE_AND_LOCATION, "left_anti"
    ).unionByName(updates_df.filter(col(COUNT) > 0))
    with temporary_folder(spark, "gold-update") as temp_dir:
        return publish_counts(
            replace_table(merged_df, f"{temp_dir}/updated"),
            gold_path,
            FINEST_GRAIN,
            as_of,
            files,
        )
