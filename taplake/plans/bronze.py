"""Jobs that load, read and maintain the bronze layer."""

import logging
import time
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import StringType, StructType

from taplake.errors import LakeError, PullFailedError
from taplake.functions.json_text import parse_json_strict, tag_strings
from taplake.operators import paging
from taplake.operators.quality import audit_files
from taplake.operators.records import (
    RawJson,
    extract_corrupt_records,
    explode_json_records,
)
from taplake.session import SMALL_FILE_SETTINGS, session_defaults
from taplake.sources.bronze import (
    MAX_WHOLE_BYTES,
    read_landed_origin_schema,
    list_skipped_files,
    read_files,
    read_landed,
    read_lines,
    write_landed,
)
from taplake.sources.pulls import has_pulls, read_manifest, read_pulls, write_pulls
from taplake.sources.service import ServiceClient
from taplake.sources.storage import materialize, replace_table, temporary_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PullReport:
    """Counts of feeds requested, feeds with a saved pull, and stale feeds missing their latest day.

    ``truncated`` counts incomplete saved pulls. ``outdated`` counts pulls skipped because bronze has newer data.
    """

    feeds: int
    saved: int
    stale: int
    truncated: int = 0
    outdated: int = 0

    def check(self, max_stale_share: float = 1.0) -> "PullReport":
        """Raise :class:`PullFailedError` if no pull was usable or too many feeds are stale."""
        if self.saved + self.outdated == 0 or self.stale > max_stale_share * self.feeds:
            raise PullFailedError(
                f"The latest pull failed for {self.stale} of {self.feeds} feeds"
            )
        return self


def request_with_retries(
    client: ServiceClient,
    feeds_df: DataFrame,
    pull_date: date,
    log_path: str,
    complete_only: bool = False,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Paginate through live feeds, retrying those with unusable results, for up to three attempts.

    Returns the log of all responses. Each attempt is persisted under ``log_path`` before validation, so
    recomputation never repeats a completed request.
    """
    attempt_dfs = []
    for attempt in range(1, paging.MAX_ATTEMPTS + 1):
        if attempt_dfs:
            time.sleep(retry_delay_seconds)
        metadata_cols = {"pull_date": lit(pull_date), "attempt": lit(attempt)}
        responses_df = replace_table(
            client.request_pages(feeds_df).withColumns(metadata_cols),
            f"{log_path}/attempt-{attempt}",
        )
        attempt_dfs.append(responses_df)
        failed_df = paging.choose_pulls(responses_df, complete_only).filter("is_stale")
        feeds_df = replace_table(
            feeds_df.join(failed_df, "feed_id", "left_semi"),
            f"{log_path}/unusable-{attempt}",
        )
        if feeds_df.isEmpty():
            break
    return reduce(DataFrame.unionByName, attempt_dfs)


def ingest_pull(
    responses_df: DataFrame,
    bronze_path: str,
    complete_only: bool = False,
    replace_newer: bool = False,
) -> PullReport:
    """Overwrite each feed's bronze records with those of its selected pull.

    Feeds without a usable pull are left unchanged; see ``paging.choose_pulls`` for the criteria. Feeds
    that already have a pull from a later date are also skipped, unless ``replace_newer`` is set.
    """
    spark = responses_df.sparkSession
    metrics = Observation()
    manifest_df = read_manifest(spark, bronze_path).select(
        "feed_id", col("pull_date").alias("held_date")
    )
    is_outdated = coalesce(col("pull_date") < col("held_date"), lit(False)) & lit(
        not replace_newer
    )
    is_saved = col("attempt").isNotNull() & ~is_outdated
    candidates_df = (
        paging.choose_pulls(responses_df, complete_only)
        .join(manifest_df, "feed_id", "left")
        .observe(
            metrics,
            count("*").alias("feeds"),
            count_if(is_saved).alias("saved"),
            count_if("is_stale").alias("stale"),
            count_if(is_saved & col("is_truncated")).alias("truncated"),
            count_if(is_outdated).alias("outdated"),
        )
    )
    with temporary_folder(spark, "pull") as temp_dir, session_defaults(
        spark, SMALL_FILE_SETTINGS
    ):
        pulls_df = replace_table(candidates_df, f"{temp_dir}/choices").filter(is_saved)
        report = PullReport(**metrics.get)
        if report.saved or not has_pulls(spark, bronze_path):
            write_pulls(
                pulls_df, paging.get_pulled_pages(responses_df, pulls_df), bronze_path
            )
    log.log(
        logging.WARNING if report.truncated else logging.INFO,
        "Landed in %s: %s",
        bronze_path,
        report,
    )
    return report


def describe_pulls(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return the bronze manifest with each feed's ``record_count`` and ``id_count`` (distinct string ids)."""
    tagged_id = parse_json_strict(
        tag_strings(col("payload")), StructType().add(" id", StringType())
    )[" id"]
    counts_df = (
        read_pulls(spark, bronze_path)
        .groupBy("feed_id", tagged_id.alias("id"))
        .count()
        .groupBy("feed_id")
        .agg(
            F.sum("count").alias("record_count"),
            count_if(col("id").startswith(" ")).alias("id_count"),
        )
    )
    return (
        read_manifest(spark, bronze_path)
        .join(counts_df, "feed_id", "left")
        .fillna(0, ["record_count", "id_count"])
    )


def get_feed_status(
    spark: SparkSession, bronze_path: str, responses_df: DataFrame
) -> DataFrame:
    """Return the stored bronze pull, record count and staleness flag for each feed in the response log."""
    manifest_df = read_manifest(spark, bronze_path).selectExpr(
        "feed_id", "pull_date AS kept_date", "attempt AS kept_attempt"
    )
    counts_df = (
        read_pulls(spark, bronze_path)
        .groupBy("feed_id")
        .agg(count("*").alias("record_count"))
    )
    latest_requests_df = responses_df.groupBy("feed_id").agg(
        F.max("pull_date").alias("latest_date")
    )
    return (
        latest_requests_df.join(manifest_df, "feed_id", "left")
        .join(counts_df, "feed_id", "left")
        .fillna({"record_count": 0})
        .withColumn("is_stale", ~col("kept_date").eqNullSafe(col("latest_date")))
        .drop("latest_date")
    )


def open_bronze(
    spark: SparkSession, path: str, json_lines: bool = False, as_stream: bool = False
) -> RawJson:
    """Read a bronze directory. Pulled and converted layouts are auto-detected; ``json_lines`` applies to the rest."""
    origin_schema = read_landed_origin_schema(spark, path)
    if origin_schema or has_pulls(spark, path):
        if as_stream:
            raise LakeError(
                f"A stream needs files that are only ever added, but each run replaces those of {path}"
            )
        return RawJson.lines(
            read_landed(spark, path, origin_schema)
            if origin_schema
            else read_pulls(spark, path)
        )
    if json_lines:
        return RawJson.lines(read_lines(spark, path, as_stream))
    return RawJson.files(read_files(spark, path, as_stream))


def convert_to_json_lines(files: RawJson, output_path: str, rejects_path: str) -> None:
    """Convert JSON files to bronze JSON Lines, preserving all fields, and quarantine malformed files."""
    write_landed(explode_json_records(files), output_path)
    replace_table(extract_corrupt_records(files), rejects_path)


def audit_folder(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_BYTES
) -> DataFrame:
    """Run ``audit_files`` on every ``source_file`` in a directory. Unreadable files get the verdict 'unreadable'."""
    skipped_df = materialize(
        list_skipped_files(spark, path, max_whole_bytes), "passed-over"
    )
    empty_files_df = skipped_df.filter("byte_count = 0").select(
        "source_file", lit("").alias("content")
    )
    unreadable_df = skipped_df.filter("byte_count > 0").selectExpr(
        "*", "'unreadable' AS verdict", "0 AS record_count"
    )
    files_df = read_files(spark, path, max_whole_bytes=max_whole_bytes).unionByName(
        empty_files_df, allowMissingColumns=True
    )
    return audit_files(files_df, "source_file").unionByName(
        unreadable_df, allowMissingColumns=True
    )
