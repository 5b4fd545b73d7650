"""Readers for input tables stored at ``<data_dir>/<name>.parquet``, as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder or glob of Parquet files as a stream, including files that are added later."""
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return stream_parquet(spark, table_path(data_dir, "{" + name + "}"))
