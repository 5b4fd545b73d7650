"""Utilities for folders, marker files and shared scratch space on any Hadoop-compatible file system."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import StructType

from taplake.errors import LakeError, MissingInputError
from taplake.session import session_settings

# Session config keys for the innermost scratch scope's folder and the local-mode fallback when no shared folder is set.
_SCOPE_FOLDER = "taplake.scratch.scope"
_LOCAL_FOLDER = "taplake.scratch.local"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of a path's subfolders, or nothing if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.isDirectory():
            yield entry.getPath().getName()


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return a ``source_file`` row for every file Spark lists for a scan, including files that yield no rows."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(file_uris, string_encoder).toDF(), spark
    )
    # Match _metadata.file_path, which uses a single slash for URIs without a host.
    return uris_df.select(
        regexp_replace("value", "^([^/]+):///", "$1:/").alias("source_file")
    )


def count_input_files(scan_df: DataFrame) -> int:
    return len(scan_df._jdf.inputFiles())


def require_folder(spark: SparkSession, path: str, layer: str) -> None:
    """Raise :class:`MissingInputError`, naming the layer, if the path is missing or only partially written."""
    if not exists(spark, path):
        raise MissingInputError(f"The {layer} folder does not exist: {path}")
    if exists(spark, f"{path}/_temporary") and not exists(spark, f"{path}/_SUCCESS"):
        raise MissingInputError(f"The {layer} folder is only partly written: {path}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise :class:`LakeError` if the paths are equal or nested, since writing the target would corrupt the source."""
    source_uri, target_uri = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise LakeError(f"The output {target} overlaps the input {source}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text marker file. Spark's readers skip it if its name starts with an underscore."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written by :func:`write_marker`, or None if the file is missing or was corrupted by a crash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()


def get_or_init_setting(spark: SparkSession, path: str, default: int) -> int:
    """Return an immutable table setting from its marker file, initializing it to ``default`` for a new table."""
    stored_value = read_marker(spark, path)
    if not stored_value:
        write_marker(spark, path, str(default))
    return int(stored_value or default)


def _scratch_root(spark: SparkSession) -> str:
    context, conf = spark.sparkContext, spark.conf
    root = (
        conf.get(_SCOPE_FOLDER, None)
        or conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    )
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise LakeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if not conf.get(_LOCAL_FOLDER, None):
        conf.set(_LOCAL_FOLDER, tempfile.mkdtemp(prefix="taplake-"))
    return conf.get(_LOCAL_FOLDER)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_scratch_root(spark).rstrip('/')}/taplake-{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the block exits successfully.

    The folder is kept on failure, because it may hold the only complete copy of a table being overwritten.
    """
    folder = new_scratch_path(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    except Exception as error:
        error.add_note(f"Intermediate tables were kept in {folder}")
        raise
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables the session creates within a block. Write or collect results before it exits."""
    with temporary_folder(spark, "job") as folder, session_settings(
        spark, {_SCOPE_FOLDER: folder}
    ):
        yield


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back.

    The result has truncated lineage and a known size, so it survives executor loss and Spark broadcasts
    it in a join only if it is small enough.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a new scratch folder and read it back, so it is computed only once."""
    return replace_table(rows, new_scratch_path(rows.sparkSession, label))


def publish_table(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Overwrite a small Parquet table so :func:`resolve_published_path` finds a complete copy even after a crash.

    The new rows are first written to a standby copy, which serves reads while the main table is incomplete. With
    ``files=None``, Spark chooses the number of files based on data size.
    """

    def repartition_for_write(df: DataFrame) -> DataFrame:
        return df.hint("rebalance") if files is None else df.repartition(files)

    if _has_success_marker(rows.sparkSession, path):
        rows = replace_table(repartition_for_write(rows), _standby(path))
    repartition_for_write(rows).write.mode("overwrite").parquet(path)


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the path to read, main or standby, for a table written by :func:`publish_table`."""
    return (
        _standby(path)
        if not _has_success_marker(spark, path)
        and _has_success_marker(spark, _standby(path))
        else path
    )


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def _standby(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_standby", name)
