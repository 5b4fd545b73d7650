"""DataFrame helpers for collision-free temporary column names and skew-resistant row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, struct, xxhash64

_RANK_BUCKETS_PER_TASK = 3


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_rank(
    df: DataFrame, output_col: str, keys: Sequence[str], id_cols: Sequence[Column]
) -> DataFrame:
    """Add a contiguous, zero-based row number per key, ordered deterministically by the hash of ``id_cols``.

    To avoid sending a whole key to one task, its rows are hashed into a few buckets per shuffle partition. Rows are
    numbered within each bucket, then offset by the cumulative count of earlier buckets. ``df`` is scanned twice.
    """
    bucket_col = unique_column_name(df, "bucket")
    offset_col = unique_column_name(df, "before")
    row_hash = xxhash64(*id_cols)
    num_buckets = _RANK_BUCKETS_PER_TASK * get_shuffle_partitions(df)
    bucketed_df = df.withColumn(
        bucket_col, struct(*keys, pmod(row_hash, num_buckets).alias("_number"))
    )
    key_window = Window.partitionBy(*(col(bucket_col)[key] for key in keys)).orderBy(
        col(bucket_col)["_number"]
    )
    offsets_df = (
        bucketed_df.groupBy(bucket_col)
        .count()
        .select(
            bucket_col,
            (F.sum("count").over(key_window) - col("count")).alias(offset_col),
        )
    )
    local_rank = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(row_hash, *id_cols))
        - 1
    )
    return (
        bucketed_df.join(offsets_df, bucket_col)
        .withColumn(output_col, col(offset_col) + local_rank)
        .drop(bucket_col, offset_col)
    )
