"""Read and write the gold tables: small Parquet count tables stored under a common directory."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taplake.catalog import COUNT, GRAINS
from taplake.sources.storage import (
    publish_table,
    resolve_published_path,
    require_folder,
)


def gold_table_path(gold_path: str, grain: str) -> str:
    return f"{gold_path}/breweries_by_{grain}"


def write_gold(
    counts: DataFrame, gold_path: str, grain: str, files: int | None = 1
) -> int:
    """Overwrite a gold table, keeping it available to :func:`read_gold`, and return the sum of its counts.

    A single file suits downstream tools; with ``files=None`` Spark picks the file count by data size. Either
    way the aggregation runs in parallel, and only the final counts are shuffled to the write tasks.
    """
    metrics = Observation()
    publish_table(
        counts.observe(metrics, F.sum(COUNT).alias("total")),
        gold_table_path(gold_path, grain),
        files,
    )
    return metrics.get["total"] or 0


def read_gold(spark: SparkSession, gold_path: str, grain: str) -> DataFrame:
    """Read the gold table for ``grain``: 'location', 'type' or 'type_location'."""
    path = resolve_published_path(spark, gold_table_path(gold_path, grain))
    require_folder(spark, path, "gold")
    key_schema = ", ".join(f"{key} string" for key in GRAINS[grain])
    return spark.read.schema(
        f"{key_schema}, {COUNT} long, created_at timestamp"
    ).parquet(path)


def read_all_gold(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """Read all three gold tables, keyed by grain."""
    return {grain: read_gold(spark, gold_path, grain) for grain in GRAINS}
