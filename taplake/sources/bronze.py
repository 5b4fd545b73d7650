"""File-based bronze sources: whole JSON files, JSON Lines, and files converted to landed lines with origin metadata.

A landed line is the JSON envelope ``{"origin": {...}, "record": {...}}``. Unlike a single large array, this
format is splittable, and record keys cannot collide with origin metadata keys.
"""

import functools
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_extract,
    struct,
    substr,
    substring_index,
    to_json,
)
from pyspark.sql.streaming import DataStreamReader

from taplake.session import parallel_listing
from taplake.sources.large_arrays import RECORD_START, split_arrays
from taplake.sources.storage import (
    list_input_files,
    qualify_path,
    read_marker,
    require_folder,
    write_marker,
)

MAX_WHOLE_BYTES = 32 * 2**20

_ORIGIN_MARKER = "_ORIGIN"
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_ORIGIN_OPENS = '{"origin":'
_RECORD_OPENS = ',"record":'


def read_files(
    spark: SparkSession,
    path: str,
    as_stream: bool = False,
    max_whole_bytes: int = MAX_WHOLE_BYTES,
) -> DataFrame:
    """Read a directory's files as ``source_file`` and ``content``, excluding those in :func:`list_skipped_files`.

    In batch mode, a valid, indented array larger than ``max_whole_bytes`` is read in parallel, as one row
    per record. Splitting does not affect the records, their numbering or the file's audit results.
    """
    if as_stream:
        return _read_whole_text_files(spark, path, as_stream).select(
            _source_file(), "content"
        )

    listing = _list_files(spark, path)
    is_large = _is_large(max_whole_bytes)
    has_compressed, has_large = listing.agg(
        bool_or(_is_compressed()), bool_or(is_large)
    ).first()
    files = _read_whole_text_files(spark, path) if has_compressed else listing
    whole_files = files.filter(~is_large).select(
        _source_file(), col("content").cast("string")
    )
    if not has_large:
        return whole_files
    # Do not ignore read errors here, as that would silently drop part of a file.
    chunks = spark.read.text(
        path, lineSep=RECORD_START, recursiveFileLookup=True
    ).filter(is_large)
    return whole_files.unionByName(split_arrays(chunks), allowMissingColumns=True)


def list_skipped_files(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_BYTES
) -> DataFrame:
    """Return ``source_file`` and ``byte_count`` for files that yield no rows because they are empty or unreadable."""
    listing = _list_files(spark, path)
    is_large = _is_large(max_whole_bytes)
    file_sizes = listing.select(
        _source_file(), col("length").alias("byte_count"), is_large.alias("large")
    )
    readable_files = (
        _read_whole_text_files(spark, path).filter(~is_large).select(_source_file())
    )
    return (
        list_input_files(listing)
        .join(file_sizes, "source_file", "left")
        .filter("large IS NOT TRUE")
        .join(readable_files, "source_file", "left_anti")
        .select("source_file", coalesce("byte_count", lit(0)).alias("byte_count"))
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    # Spark's binary reader takes a quarter of the text reader's time per file, but cannot decompress.
    with parallel_listing(spark):
        return _build_reader(spark, path, skip_unreadable=True).load(
            path, format="binaryFile"
        )


def _read_whole_text_files(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    reader = _build_reader(spark, path, as_stream, skip_unreadable=True)
    return reader.text(path, wholetext=True).withColumnRenamed("value", "content")


def _is_compressed() -> Column:
    return col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)


def _is_large(max_whole_bytes: int) -> Column:
    return (col("_metadata.file_size") > max_whole_bytes) & ~_is_compressed()


def read_lines(spark: SparkSession, path: str, as_stream: bool = False) -> DataFrame:
    """Read a JSON Lines directory as one row per line, with ``source_file`` and ``payload`` columns.

    A corrupt file fails the job with an error naming it, because skipping the remainder would hide a partial read.
    """
    return (
        _build_reader(spark, path, as_stream)
        .text(path)
        .select(_source_file(), col("value").alias("payload"))
    )


def _build_reader(
    spark: SparkSession,
    path: str,
    as_stream: bool = False,
    skip_unreadable: bool = False,
) -> DataFrameReader | DataStreamReader:
    require_folder(spark, path, "bronze")
    reader = spark.readStream if as_stream else spark.read
    ignore_options = dict.fromkeys(
        ("ignoreCorruptFiles", "ignoreMissingFiles"), skip_unreadable
    )
    return reader.options(recursiveFileLookup=True, **ignore_options)


def _source_file() -> Column:
    return col("_metadata.file_path").alias("source_file")


def unpack_files(archive: DataFrame, path: str) -> int:
    """Restore files from an archive table to a directory, byte for byte, as ``<file_id>.json``.

    Executors write to numbered subdirectories to avoid contention on a single directory. Each file is written
    under a temporary name and renamed when complete, so task retries are idempotent. Returns the number of files.
    """
    # Hadoop uses the s3a URI scheme, whereas Arrow expects s3.
    uri = re.sub("^s3a:", "s3:", qualify_path(archive.sparkSession, path))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        ensure_dir = functools.cache(fs.create_dir)
        temp_name = f".{uuid.uuid4().hex}"
        ensure_dir(root)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["content"], strict=True
            ):
                subdir = f"{root}/{file_id // 1_000 % 1_000}"
                ensure_dir(subdir)
                with fs.open_output_stream(f"{subdir}/{temp_name}") as stream:
                    stream.write(content.as_buffer())
                fs.move(f"{subdir}/{temp_name}", f"{subdir}/{file_id}.json")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = archive.select(col("file_id").cast("long"), "content").mapInArrow(
        write_files, "files long"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def extract_archived_file_id(source_file: Column) -> Column:
    """Extract the ``file_id`` from the name of a file written by :func:`unpack_files`."""
    return regexp_extract(source_file, r"/(-?\d+)\.json$", 1).try_cast("long")


def _serialize_landed_line(df: DataFrame) -> Column:
    origin = to_json(struct(*[name for name in df.columns if name != "record"]))
    return concat(
        lit(_ORIGIN_OPENS), origin, lit(_RECORD_OPENS), "record", lit("}")
    ).alias("value")


def _parse_landed_origin(origin_schema: str) -> Column:
    prefix = substring_index("value", _RECORD_OPENS, 1)
    return from_json(substr(prefix, lit(len(_ORIGIN_OPENS) + 1)), origin_schema)


def _extract_landed_record() -> Column:
    """Extract the record by byte offset to avoid counting the characters in every line."""
    offset = octet_length(substring_index("value", _RECORD_OPENS, 1)) + len(
        _RECORD_OPENS
    )
    return substr(
        col("value").cast("binary"), offset + 1, octet_length("value") - offset - 1
    ).cast("string")


def write_landed(records: DataFrame, path: str) -> None:
    """Overwrite ``path`` with landed lines. ``record`` holds single-line JSON; other columns are origin metadata."""
    records.select(_serialize_landed_line(records)).write.mode("overwrite").text(path)
    write_marker(
        records.sparkSession,
        f"{path}/{_ORIGIN_MARKER}",
        records.drop("record").schema.simpleString(),
    )


def read_landed(spark: SparkSession, path: str, origin_schema: str) -> DataFrame:
    """Read landed lines, returning the origin columns and the record as ``payload``."""
    require_folder(spark, path, "bronze")
    lines = spark.read.text(path).withColumn(
        "origin", _parse_landed_origin(origin_schema)
    )
    return lines.select("origin.*", _extract_landed_record().alias("payload"))


def read_landed_origin_schema(spark: SparkSession, path: str) -> str | None:
    """Return the origin schema for a directory of landed lines, or None for any other format."""
    return read_marker(spark, f"{path}/{_ORIGIN_MARKER}")
