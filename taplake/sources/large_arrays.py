"""Read a large, indented JSON array in parallel.

JSON strings cannot contain unescaped newlines, so in an array with two-space indentation, a line beginning with
two spaces and a brace marks a record boundary where Spark's text reader can split the file. This is only a
heuristic, so the resulting chunks are checked to confirm that they form a valid array.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from taplake.functions.json_text import parse_json_strict
from taplake.operators.joins import null_safe_lookup
from taplake.sources.storage import materialize

RECORD_START = "\n  {"

# Struct column holding a chunk's position in its file. Null for rows that contain a whole file.
CHUNK_COLUMN = "_piece"

_BROKEN, _OPENING, _INNER_RECORD, _LAST_RECORD = range(4)
_BYTE_ORDER_MARK = "\ufeff"


def split_arrays(text_df: DataFrame) -> DataFrame:
    """Convert a text scan delimited by ``RECORD_START`` to ``source_file``, ``content`` and ``CHUNK_COLUMN``.

    A valid array yields a blank row for its opening bracket, then one row per record. Files that are malformed
    or formatted differently are reassembled into a single row each.
    """
    chunks = _classify_chunks(text_df)
    validation_results = materialize(_validate_array_files(chunks), "large-files")
    unsplittable_files = validation_results.filter("NOT is_one_array")
    if unsplittable_files.isEmpty():
        return chunks.drop("role")

    # The text reader strips any byte order mark and trailing separator, so restore them.
    lost_bytes = col("lost_bytes")
    bom = when(lost_bytes % len(RECORD_START) > 0, _BYTE_ORDER_MARK)
    suffix = when(lost_bytes >= len(RECORD_START), RECORD_START)
    sorted_chunks = sort_array(
        collect_list(struct(*_chunk_fields("block", "place", "text")))
    )
    text = array_join(sorted_chunks["_text"], RECORD_START)
    reassembled_files = (
        chunks.join(unsplittable_files, "source_file")
        .groupBy("source_file", lost_bytes)
        .agg(concat_ws("", bom, text, suffix).alias("content"))
        .drop("lost_bytes")
    )
    valid_chunks = chunks.join(unsplittable_files, "source_file", "left_anti").drop(
        "role"
    )
    return valid_chunks.unionByName(reassembled_files, allowMissingColumns=True)


def add_chunk_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add each chunk's index in its file, which is also its record number. Whole-file rows get null."""
    if CHUNK_COLUMN not in df.columns:
        return df.withColumn(output_col, lit(None).cast("long"))
    chunks = df.select("*", *_chunk_fields("file", "block", "place"))
    preceding_count = F.sum("pieces").over(
        Window.partitionBy("_file").orderBy("_block")
    ) - col("pieces")
    offsets = (
        chunks.filter(col("_file").isNotNull())
        .groupBy("_file", "_block")
        .agg(count("*").alias("pieces"), F.min("_place").alias("first"))
        .select("_file", "_block", (preceding_count - col("first")).alias("_shift"))
    )
    return null_safe_lookup(chunks, offsets, ["_file", "_block"]).select(
        *df.columns, expr("_place + _shift").alias(output_col)
    )


def _chunk_fields(*fields: str) -> list[Column]:
    return [col(CHUNK_COLUMN)[field].alias(f"_{field}") for field in fields]


def _classify_chunks(text_df: DataFrame) -> DataFrame:
    text = btrim("value", lit(" \t\r\n"))
    role = (
        when(text == "[", _OPENING)
        .when(text.endswith(","), _INNER_RECORD)
        .when(text.endswith("]"), _LAST_RECORD)
        .otherwise(_BROKEN)
    )
    content = when(text == "[", "").otherwise(
        concat(lit("{"), left(text, length(text) - 1))
    )
    # Each block is read sequentially by one task, so the generated IDs are consecutive within a block.
    chunk = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )
    source_file = col("_metadata.file_path").alias("source_file")
    return text_df.select(
        source_file,
        content.alias("content"),
        chunk.alias(CHUNK_COLUMN),
        role.alias("role"),
    )


def _validate_array_files(chunks: DataFrame) -> DataFrame:
    """Check whether each file's chunks form exactly one array of objects, and count the bytes missing from them."""
    role = col("role")
    file_keys = ["source_file", "file_bytes"]
    is_valid = (role == _OPENING) | (
        (role != _BROKEN) & parse_json_strict(col("content"), StructType()).isNotNull()
    )
    block_stats = (
        chunks.select(
            "source_file", f"{CHUNK_COLUMN}.*", role, is_valid.alias("is_sound")
        )
        .groupBy(*file_keys, "block")
        .agg(
            bool_and("is_sound").alias("is_sound"),
            min_by(role, "place").alias("first"),
            max_by(role, "place").alias("last"),
            count_if(role != _INNER_RECORD).alias("ends"),
            F.sum(octet_length("text") + len(RECORD_START)).alias("bytes"),
        )
    )
    lost_bytes = col("file_bytes") - F.sum("bytes") + len(RECORD_START)
    is_one_array = (
        bool_and("is_sound")
        & (min_by("first", "block") == _OPENING)
        & (max_by("last", "block") == _LAST_RECORD)
        & (F.sum("ends") == 2)
        & (lost_bytes == 0)
    )
    return block_stats.groupBy(*file_keys).agg(
        is_one_array.alias("is_one_array"), lost_bytes.alias("lost_bytes")
    )
