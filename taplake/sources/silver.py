"""Read and write the silver table, stored as Parquet partitioned by location."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit
from pyspark.sql.types import NullType, StructType

from taplake.catalog import FULL_LOCATION, LOCATION
from taplake.errors import EmptyInputError, LakeError
from taplake.session import parallel_listing, session_settings
from taplake.sources.long_names import (
    truncate_long_names,
    folder_key,
    restore_long_names,
)
from taplake.sources.partitioned import (
    get_partition_columns,
    require_partition_layout,
    write_partitioned,
)
from taplake.sources.storage import (
    exists,
    list_input_files,
    read_marker,
    require_folder,
    write_marker,
)

# Spark's folder names for a null partition value and for a streaming file sink's commit log.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_STREAM_LOG = "_spark_metadata"

# Stores the merged schema of all files, since a partial overwrite may add columns that older files lack.
_SCHEMA_MARKER = "_SCHEMA"

_STRING_PARTITION_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def write_silver(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = LOCATION,
    keep_other_locations: bool = False,
) -> int:
    """Overwrite the table, or only the partitions present in ``df``, and return the number of rows written.

    With ``keep_other_locations``, new columns are added to the schema and read as null in the other partitions.
    """
    spark = df.sparkSession
    output_df = truncate_long_names(df, partition_by)
    if keep_other_locations:
        require_partition_layout(spark, path, partition_by)
        write_marker(
            spark,
            f"{path}/{_SCHEMA_MARKER}",
            _merge_with_stored_schema(spark, path, output_df.schema).json(),
        )
        return write_partitioned(output_df, path, partition_by, keep_other_folders=True)
    rows_written = write_partitioned(output_df, path, partition_by)
    write_marker(spark, f"{path}/{_SCHEMA_MARKER}", output_df.schema.json())
    return rows_written


def read_silver(
    spark: SparkSession,
    path: str,
    skip_unreadable: bool = False,
    columns: str | None = None,
) -> DataFrame:
    """Read the table. Location columns are read as strings, so '007' keeps its leading zeros.

    With ``skip_unreadable``, the rest of a file is skipped from the point of corruption instead of failing the job; see
    :func:`find_partially_readable_files`. Jobs that rewrite silver leave it off to avoid permanent data loss.
    Passing ``columns``, a DDL schema that includes the location columns, allows reading a table with no files yet.
    """
    return restore_long_names(
        scan_silver(spark, path, skip_unreadable, columns),
        get_partition_columns(spark, path),
    )


def scan_silver(
    spark: SparkSession,
    path: str,
    skip_unreadable: bool = False,
    columns: str | None = None,
) -> DataFrame:
    """Like :func:`read_silver`, but keep the stored partition values and expose the ``_metadata`` column."""
    require_folder(spark, path, "silver")
    reader = _build_reader(spark, path).option("ignoreCorruptFiles", skip_unreadable)
    return _scan(
        spark,
        (
            reader.schema(f"{FULL_LOCATION} array<string>, {columns}")
            if columns
            else reader
        ),
        path,
    )


def find_unreadable_files(scan_df: DataFrame) -> Iterator[str]:
    """Yield the files that a scan with ``skip_unreadable`` cannot open. This reads every file's footer."""
    nonempty_files_df = scan_df.select(
        col("_metadata.file_path").alias("source_file")
    ).distinct()
    for (file_uri,) in (
        list_input_files(scan_df)
        .join(nonempty_files_df, "source_file", "left_anti")
        .toLocalIterator()
    ):
        try:
            scan_df.sparkSession.read.option("ignoreCorruptFiles", False).parquet(
                unquote(file_uri)
            ).first()
        except (PySparkException, Py4JJavaError):
            yield file_uri


def find_partially_readable_files(
    scan_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each ``source_file`` that a ``skip_unreadable`` scan opens but whose ``columns`` it cannot fully read."""
    by_file = scan_df.withColumn("source_file", col("_metadata.file_path")).groupBy(
        "source_file"
    )
    stored_columns = [
        col(name) for name in (*columns, FULL_LOCATION) if name in scan_df.columns
    ]
    rows_read = greatest(
        lit(0),
        *(count(column) + count_if(column.isNull()) for column in stored_columns),
    )
    # A count that references no data column is computed from the Parquet footers.
    expected_counts_df = by_file.count()
    actual_counts_df = by_file.agg(rows_read.alias("count"))
    return expected_counts_df.join(
        actual_counts_df, ["source_file", "count"], "left_anti"
    ).select("source_file")


def is_read_failure(error: Exception) -> bool:
    """Return whether the error was caused by an unreadable file."""
    return isinstance(
        error, PySparkException | Py4JJavaError
    ) and "FAILED_READ_FILE" in str(error)


def read_state(
    spark: SparkSession, path: str, country: str | None, state: str | None
) -> DataFrame:
    """Read the rows for a normalized country and state name, pruning the partitions of other states.

    If the state has a partition folder, only that folder is listed. A table written by a stream is listed from
    the sink's commit log instead, because its folders may contain files from an uncommitted batch.
    """
    require_folder(spark, path, "silver")
    location = {
        "country": lit(country).cast("string"),
        "state": lit(state).cast("string"),
    }
    keys = (
        spark.range(1, numPartitions=1)
        .select(*map(folder_key, location, location.values()))
        .first()
    )
    folder_names = [_NULL_PARTITION_VALUE if key is None else key for key in keys]
    partition_path = "{}/country={}/state={}".format(path, *folder_names)
    has_partition = all(
        re.fullmatch(r"[\w~]+", name) for name in folder_names
    ) and exists(spark, partition_path)
    if has_partition and not exists(spark, f"{path}/{_STREAM_LOG}"):
        df = _scan(
            spark, _build_reader(spark, path).option("basePath", path), partition_path
        )
    else:
        df = scan_silver(spark, path)
    partition_columns = get_partition_columns(spark, path)
    for (field, value), key in zip(location.items(), keys, strict=True):
        df = df.filter(
            col(field).eqNullSafe(key if field in partition_columns else value)
        )
    return restore_long_names(df, partition_columns)


def _read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    with suppress(json.JSONDecodeError):
        return StructType.fromJson(
            json.loads(read_marker(spark, f"{path}/{_SCHEMA_MARKER}") or "")
        )
    return None


def _merge_with_stored_schema(
    spark: SparkSession, path: str, incoming_schema: StructType
) -> StructType:
    if not get_partition_columns(spark, path):
        return incoming_schema
    fields = {
        field.name.lower(): field
        for field in _read_stored_schema(spark, path) or scan_silver(spark, path).schema
    }
    for field in incoming_schema:
        old_type, new_type = (
            f.dataType.simpleString()
            for f in (fields.setdefault(field.name.lower(), field), field)
        )
        if old_type != new_type:
            raise LakeError(
                f"{path} stores {field.name} as {old_type}, so some of its files cannot hold it as {new_type}"
            )
    return StructType(list(fields.values()))


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    schema = (
        None
        if exists(spark, f"{path}/{_STREAM_LOG}")
        else _read_stored_schema(spark, path)
    )
    return spark.read.schema(schema) if schema else spark.read


def _scan(spark: SparkSession, reader: DataFrameReader, folder: str) -> DataFrame:
    # Without a stored schema, infer it from one file's footer. Read all footers only if that file is corrupt.
    for merge_schema in (False, True):
        try:
            with session_settings(spark, _STRING_PARTITION_SETTINGS), parallel_listing(
                spark
            ):
                silver_df = reader.option("mergeSchema", merge_schema).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            null_type_columns = [
                field.name
                for field in silver_df.schema
                if isinstance(field.dataType, NullType)
            ]
            return silver_df.withColumns(
                {name: col(name).cast("string") for name in null_type_columns}
            )
    raise EmptyInputError(f"The silver folder holds no readable file: {folder}")
