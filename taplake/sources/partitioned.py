"""Write tables with Hive-style partitioning."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, xxhash64
from pyspark.sql.types import StructType

from taplake.errors import LakeError
from taplake.session import session_defaults
from taplake.sources.storage import empty_table, list_subfolders

# Partitioned writes have per-directory overhead on top of the data volume, so spread even small datasets
# across all cores instead of coalescing them into one task.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# On local disks Hadoop writes a checksum file for every data file by default, doubling the file count of a table
# that already has too many files. These write options do not affect other file systems.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Above this count, Spark detects skewed partitions only if spark.shuffle.accurateBlockSkewedFactor is set.
_MIN_SHUFFLE_PARTITIONS = 2_000


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Colocate rows by partition key, so that each small table partition is written as one file.

    Unlike ``repartition``, a rebalance lets Spark coalesce small shuffle partitions and split skewed ones. Splitting
    one also splits every table partition in it, so the shuffle partition count is kept high to limit sharing.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "rebalance", max(num_partitions, _MIN_SHUFFLE_PARTITIONS), *partition_cols
    )


def get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer a table's partition columns from the directory names along one partition path."""
    for name in list_subfolders(spark, path):
        if "=" in name:
            return [
                name.partition("=")[0],
                *get_partition_columns(spark, f"{path}/{name}"),
            ]
    return []


def require_partition_layout(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> None:
    if (existing_cols := get_partition_columns(spark, path)) not in (
        [],
        list(partition_cols),
    ):
        raise LakeError(
            f"{path} is split by {', '.join(existing_cols)}, and folders of another depth would ruin it"
        )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    keep_other_folders: bool = False,
    file_format: str = "parquet",
) -> int:
    """Write a table partitioned by ``partition_cols`` and return the number of rows written.

    Overwrites the whole table or, with ``keep_other_folders``, only the partitions in ``df`` (dynamic overwrite).
    """
    if keep_other_folders:
        require_partition_layout(df.sparkSession, path, partition_cols)
    metrics = Observation()
    with session_defaults(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
        (
            rebalance_by_partition(df, partition_cols)
            .observe(metrics, count("*").alias("rows"))
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="DYNAMIC" if keep_other_folders else "STATIC",
                **NO_CHECKSUM_OPTIONS,
            )
            .save(path, format=file_format, partitionBy=list(partition_cols))
        )
    return metrics.get["rows"]


def write_empty_folders(
    spark: SparkSession, partition_paths: Iterable[str], schema: StructType
) -> None:
    """Overwrite each given partition with an empty Parquet file, which a partitioned write cannot do."""
    empty_df = empty_table(spark, schema)

    def write_empty_partition(path: str) -> None:
        empty_df.write.mode("overwrite").options(**NO_CHECKSUM_OPTIONS).parquet(path)

    with ThreadPoolExecutor() as pool:
        list(pool.map(write_empty_partition, partition_paths))


def prune_partitions(table: DataFrame, partitions: DataFrame) -> DataFrame:
    """Restrict a table scan to ``partitions`` using dynamic partition pruning. Hash collisions may include extra ones.

    The broadcast holds one hash per partition, so it is smaller than Spark's own file listing. Dynamic partition
    pruning requires a filter on the other side of the join, hence the ``count > 0`` predicate.
    """
    partition_hash = xxhash64(*partitions.columns)
    target_hashes = (
        partitions.groupBy(partition_hash.alias("_folder_hash"))
        .count()
        .filter("count > 0")
    )
    return table.join(
        broadcast(target_hashes), partition_hash == col("_folder_hash"), "left_semi"
    )
