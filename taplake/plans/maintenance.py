"""Jobs that maintain an existing silver table without reprocessing bronze."""

import logging
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from taplake.catalog import LOCATION
from taplake.errors import LakeError
from taplake.functions.times import resolve_run_time
from taplake.operators.counts import count_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.versions import FETCH_ORDER, drop_null_ids, get_latest_by_key
from taplake.plans.silver import SilverTable, store_silver
from taplake.session import SMALL_FILE_SETTINGS, session_defaults
from taplake.sources.long_names import truncate_long_names, restore_long_names
from taplake.sources.partitioned import (
    NO_CHECKSUM_OPTIONS,
    PARTITIONED_WRITE_SETTINGS,
    get_partition_columns,
    prune_partitions,
    write_empty_folders,
)
from taplake.sources.silver import scan_silver, write_silver
from taplake.sources.storage import (
    exists,
    replace_table,
    require_disjoint_paths,
    temporary_folder,
)

log = logging.getLogger(__name__)


def refresh_locations(
    pulls: DataFrame, table: SilverTable, as_of: datetime | None = None
) -> int:
    """Apply daily pulls in date order, each overwriting only the partitions it has rows for.

    Only the latest pull per partition is retained, so any number of days needs just one write.
    Returns the number of rows written.
    """
    partition_cols = table.partition_by
    cleaned_df = table.clean(pulls).withColumn(
        "processed_at", lit(resolve_run_time(as_of))
    )
    max_pull_date = F.max("pull_date").alias("pull_date")
    latest_dates_df = (
        table.clean(pulls.groupBy(*LOCATION).agg(max_pull_date))
        .groupBy(*partition_cols)
        .agg(max_pull_date)
    )
    with temporary_folder(pulls.sparkSession, "refresh") as temp_dir:
        latest_df = null_safe_lookup(
            cleaned_df,
            replace_table(latest_dates_df, f"{temp_dir}/last"),
            [*partition_cols, "pull_date"],
            "inner",
        )
        return write_silver(
            latest_df, table.path, partition_cols, keep_other_locations=True
        )


def init_keyed_silver(
    df: DataFrame, table: SilverTable, as_of: datetime | None = None
) -> int:
    """Initialize a target table for :func:`upsert_silver` with the latest record per id."""
    default_cols = {
        "fetch_id": lit(None).cast("long"),
        "fetched_at": lit(None).cast("timestamp"),
        "origin": lit("kept"),
    }
    latest_df = get_latest_by_key(drop_null_ids(df), ["id"], ["record_id"]).drop(
        "record_id"
    )
    return store_silver(latest_df.withColumns(default_cols), table, as_of)


def upsert_silver(
    pulls: DataFrame, table: SilverTable, as_of: datetime | None = None
) -> int:
    """Upsert pulled records by id, creating the table if needed. Returns the number of changed breweries.

    A record replaces the entire existing row only if it was fetched later, so repeated or out-of-order merges
    are safe, and rerunning an interrupted merge completes it. Only partitions that gain or lose rows
    are fully read and rewritten. New columns are added to the table schema.
    """
    spark = pulls.sparkSession
    latest_df = get_latest_by_key(drop_null_ids(pulls), ["id"], FETCH_ORDER)
    if not exists(spark, table.path):
        return store_silver(
            latest_df.withColumn("origin", lit("inserted")), table, as_of
        )

    existing_df = scan_silver(spark, table.path)
    if not {*FETCH_ORDER, "origin"} <= set(existing_df.columns):
        raise LakeError(
            f"{table.path} is not kept by brewery id; start it from the whole catalog first"
        )
    with temporary_folder(spark, "upsert") as temp_dir, session_defaults(
        spark, SMALL_FILE_SETTINGS
    ):
        changes_df = replace_table(
            _filter_newer_records(latest_df, existing_df, table, as_of),
            f"{temp_dir}/changes",
        )
        changed_count = changes_df.count()
        if changed_count:
            _write_changes(changes_df, existing_df, table, temp_dir)
    log.info("Merged %d changed breweries into %s", changed_count, table.path)
    return changed_count


def _write_changes(
    changes_df: DataFrame, existing_df: DataFrame, table: SilverTable, temp_dir: str
) -> None:
    """Rewrite affected partitions. Emptied ones are cleared last, so a retry still supersedes their stale rows."""
    partition_cols = list(table.partition_by)
    upserts_df = changes_df.drop("_left")
    old_partitions_df = changes_df.select(inline("_left"))
    new_partitions_df = truncate_long_names(upserts_df, partition_cols).select(
        partition_cols
    )

    def get_unchanged_rows(partitions_df: DataFrame) -> DataFrame:
        return prune_partitions(existing_df, partitions_df.select(partition_cols)).join(
            changes_df.select("id"), "id", "left_anti"
        )

    delete_only_df = replace_table(
        null_safe_lookup(
            old_partitions_df.distinct(),
            new_partitions_df.distinct(),
            partition_cols,
            "left_anti",
        ),
        f"{temp_dir}/losing",
    )
    empty_partitions_df = null_safe_lookup(
        delete_only_df,
        get_unchanged_rows(delete_only_df).select(partition_cols).distinct(),
        partition_cols,
        "left_anti",
    )
    empty_partitions_df = replace_table(
        empty_partitions_df.select("_path"), f"{temp_dir}/emptied"
    )

    unchanged_df = restore_long_names(
        get_unchanged_rows(
            new_partitions_df.union(delete_only_df.select(partition_cols))
        ),
        partition_cols,
    )
    merged_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
    write_silver(merged_df, table.path, partition_cols, keep_other_locations=True)
    paths = (unquote(path) for (path,) in empty_partitions_df.toLocalIterator())
    write_empty_folders(
        changes_df.sparkSession, paths, existing_df.drop(*partition_cols).schema
    )


def _filter_newer_records(
    latest_df: DataFrame,
    existing_df: DataFrame,
    table: SilverTable,
    as_of: datetime | None,
) -> DataFrame:
    """Return records that have a new id, or are newer than an existing row for their id and older than none.

    ``_left`` lists the partitions that currently contain the id.
    """
    version = struct(*FETCH_ORDER)
    partition_path = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("_path")
    existing_versions_df = (
        existing_df.select(
            "id",
            "origin",
            *FETCH_ORDER,
            struct(*table.partition_by, partition_path).alias("_folder"),
        )
        .groupBy("id")
        .agg(
            F.min(version).alias("_oldest"),
            F.max(version).alias("_latest"),
            bool_or(col("origin") != "inserted").alias("_was_kept"),
            collect_list("_folder").alias("_left"),
        )
    )
    origin = when(col("_was_kept"), "updated").otherwise("inserted")
    return (
        table.clean(latest_df)
        .join(existing_versions_df, "id", "left")
        .filter(
            col("_left").isNull()
            | ((version > col("_oldest")) & (version >= col("_latest")))
        )
        .withColumns({"origin": origin, "processed_at": lit(resolve_run_time(as_of))})
        .drop("_oldest", "_latest", "_was_kept")
    )


def _read_with_file_metadata(
    spark: SparkSession, path: str, name: str, value: Column
) -> DataFrame:
    """Read silver with an extra column derived from the file ``_metadata``."""
    return restore_long_names(
        scan_silver(spark, path).withColumn(name, value),
        get_partition_columns(spark, path),
    )


def compact_silver(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_by: Sequence[str] = ("country", "state"),
    max_file_rows: int = 50_000,
) -> None:
    """Compact silver into coarser partitions with at most ``max_file_rows`` per file. The source stays readable.

    A partition that needs n files is salted into n buckets, which are written in parallel. A bucket that
    exceeds the limit adds a file, so a partition never has more than 2n files. Files are sorted by location,
    so a city filter can still skip most Parquet pages.
    """
    require_disjoint_paths(spark, source_path, target_path)
    # Hashing the file path and row index distinguishes exact duplicates and is deterministic across task retries.
    hashed_df = _read_with_file_metadata(
        spark,
        source_path,
        "_place",
        xxhash64("_metadata.file_path", "_metadata.row_index"),
    )
    large_partitions_df = count_by(hashed_df, partition_by, "_folder_rows").filter(
        col("_folder_rows") > max_file_rows
    )
    num_buckets = coalesce(ceil(col("_folder_rows") / max_file_rows), lit(1))
    with temporary_folder(spark, "compaction") as temp_dir, session_defaults(
        spark, {**SMALL_FILE_SETTINGS, **PARTITIONED_WRITE_SETTINGS}
    ):
        with_sizes_df = null_safe_lookup(
            hashed_df,
            replace_table(large_partitions_df, f"{temp_dir}/sizes"),
            partition_by,
        )
        (
            truncate_long_names(with_sizes_df, partition_by)
            .repartition(*partition_by, pmod("_place", num_buckets))
            .drop("_place", "_folder_rows")
            .sortWithinPartitions(*dict.fromkeys([*partition_by, *LOCATION]))
            .write.mode("overwrite")
            .options(
                maxRecordsPerFile=max_file_rows,
                partitionOverwriteMode="STATIC",
                **NO_CHECKSUM_OPTIONS,
            )
            .parquet(target_path, partitionBy=list(partition_by))
        )


def describe_layout(
    spark: SparkSession, path: str, by: Sequence[str] = ("country", "state")
) -> DataFrame:
    """Return silver's row, city and data file counts and the maximum rows per file, grouped by the ``by`` columns."""
    silver_df = _read_with_file_metadata(
        spark, path, "_file", col("_metadata.file_path")
    )
    counts_df = count_by(
        silver_df, list(dict.fromkeys([*by, "city", "_file"])), "rows"
    ).withColumn("_city", col("city"))
    is_file = col("_file").isNotNull()
    return (
        counts_df.groupingSets([[*by, "_file"], [*by, "_city"]], *by, "_file", "_city")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*by)
        .agg(
            F.sum(when(is_file, col("rows"))).alias("row_count"),
            count("_city").alias("city_count"),
            count("_file").alias("file_count"),
            F.max(when(is_file, col("rows"))).alias("max_file_rows"),
        )
    )
