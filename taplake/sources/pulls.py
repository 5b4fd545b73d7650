"""Bronze storage for API pulls: plain JSON Lines per feed, plus a manifest of the source pulls.

Each line is one raw record, so any JSON reader can load the directory as a table of breweries. A feed has one file
per 1,000 pages, under ``feed_id=<id>/part=<number>``, and a pull never modifies another feed's files. Records are
stored in response order, and a trailing space marks each page's last line, so page and record numbers are recoverable.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lag,
    lit,
    posexplode,
    regexp_extract,
    split,
)
from pyspark.sql.types import StructType

from taplake.functions.json_text import array_elements
from taplake.session import parallel_listing, session_defaults
from taplake.sources.partitioned import NO_CHECKSUM_OPTIONS, PARTITIONED_WRITE_SETTINGS
from taplake.sources.storage import (
    empty_table,
    exists,
    publish_table,
    resolve_published_path,
    require_folder,
    write_marker,
)

PAGES_PER_FILE = 1_000

_MANIFEST_SCHEMA = "feed_id long, pull_date date, attempt int, stop_page int, stop_status int, is_truncated boolean"

# JSON readers ignore names that start with an underscore.
_MARKER, _MANIFEST = "_PULLED", "_manifest/pulls"
_FILE_KEY_COLUMNS = ["feed_id", "part"]


def has_pulls(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_MARKER}")


def write_pulls(pulls: DataFrame, pages: DataFrame, path: str) -> None:
    """Overwrite the feeds in ``pulls`` with their deduplicated ``pages``, and upsert their manifest rows.

    Existing files remain until the new ones are fully written. Stale files past the end of the new pull are blanked.
    """
    spark = pulls.sparkSession
    old_manifest = read_manifest(pulls.sparkSession, path)
    pages = pages.selectExpr(
        "feed_id", f"(page - 1) DIV {PAGES_PER_FILE} AS part", "page", "body"
    )
    if overwrite := has_pulls(spark, path):
        stale_files = (
            _read_nonblank_files(spark, path)
            .join(pulls, "feed_id")
            .filter(f"part * {PAGES_PER_FILE} + 1 >= stop_page")
        )
        pages = pages.unionByName(
            stale_files.select(_FILE_KEY_COLUMNS), allowMissingColumns=True
        )
    else:
        write_marker(spark, f"{path}/{_MARKER}", "")

    is_duplicate = lag("page").over(
        Window.partitionBy(_FILE_KEY_COLUMNS).orderBy("page")
    ) == col("page")
    lines = concat(array_join(array_elements(col("body")), "\n"), lit(" "))
    with session_defaults(spark, PARTITIONED_WRITE_SETTINGS):
        (
            pages.withColumn("is_copy", is_duplicate)
            .filter("is_copy IS NOT TRUE")
            .sortWithinPartitions(*_FILE_KEY_COLUMNS, "page")
            .select(*_FILE_KEY_COLUMNS, coalesce(lines, lit("")))
            .write.mode("overwrite" if overwrite else "append")
            .options(
                partitionOverwriteMode="DYNAMIC",
                maxRecordsPerFile=0,
                **NO_CHECKSUM_OPTIONS,
            )
            .partitionBy(_FILE_KEY_COLUMNS)
            .text(path)
        )
    manifest = old_manifest.join(pulls, "feed_id", "left_anti").unionByName(
        pulls.to(old_manifest.schema)
    )
    publish_table(manifest, f"{path}/{_MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of each feed's stored pull, including its stop page, stop status and truncation flag."""
    manifest_path = resolve_published_path(spark, f"{path}/{_MANIFEST}")
    if exists(spark, f"{manifest_path}/_SUCCESS"):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path)
    return empty_table(spark, StructType.fromDDL(_MANIFEST_SCHEMA))


def read_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Read each record as ``payload``, with its ``feed_id``, ``page`` and 1-based ``record_no`` within the page."""
    require_folder(spark, path, "bronze")
    page = (col("part") * PAGES_PER_FILE + col("index") + 1).cast("int")
    return (
        _read_nonblank_files(spark, path)
        .select(
            *_FILE_KEY_COLUMNS,
            posexplode(split(col("content").cast("string"), " \n")).alias(
                "index", "lines"
            ),
        )
        .filter("lines != ''")
        .select(
            "feed_id",
            page.alias("page"),
            posexplode(split("lines", "\n")).alias("index", "payload"),
        )
        .select("feed_id", "page", (col("index") + 1).alias("record_no"), "payload")
    )


def _read_nonblank_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the non-blank files. Column pruning avoids reading ``content`` unless it is used."""
    with parallel_listing(spark):
        files = spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        ).filter("length > 1")
    path_pattern = r"/feed_id=(-?\d+)/part=(\d+)/[^/]+$"
    keys = [
        regexp_extract("path", path_pattern, group).cast("long").alias(name)
        for group, name in enumerate(_FILE_KEY_COLUMNS, 1)
    ]
    return files.select(*keys, "content")
