"""Data quality checks and profiling for catalog records and raw files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    substring,
    trim,
    when,
)

from taplake.catalog import COUNT, LOCATION
from taplake.functions.columns import named
from taplake.functions.geo import is_in_coordinate_range
from taplake.functions.places import is_missing, is_unreadable
from taplake.operators.counts import count_by, union_with_label
from taplake.operators.joins import null_safe_lookup
from taplake.operators.records import RawJson
from taplake.sources.large_arrays import CHUNK_COLUMN, add_chunk_numbers
from taplake.sources.storage import materialize


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add ``problems``, a comma-separated list of failed silver validation checks (empty for valid records)."""
    longitude = col("longitude")
    latitude = col("latitude")
    checks: dict[str, Column] = {
        "missing_id": is_missing(col("id")),
        "missing_type": is_missing(col("brewery_type")),
        "missing_location": greatest(*[is_missing(col(name)) for name in LOCATION]),
        "unreadable_location": greatest(
            *[is_unreadable(col(name)) for name in LOCATION]
        ),
        "bad_coordinates": (longitude.isNotNull() | latitude.isNotNull())
        & ~is_in_coordinate_range(longitude, latitude),
    }
    return records.withColumn(
        "problems",
        concat_ws(",", *[when(failed, code) for code, failed in checks.items()]),
    )


def profile_text_columns(
    records: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and the maximum length per string column in one scan."""
    columns = columns or [
        name for name, data_type in records.dtypes if data_type == "string"
    ]
    unpivoted = records.unpivot(
        [], [named(name) for name in columns], "field_name", "value"
    )
    value, row_count = col("value"), col("rows")
    profiles = (
        count_by(unpivoted, unpivoted.columns, "rows")
        .groupBy("field_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            F.sum(when(trim(value) == "", row_count)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    # Left join from the column names so that every column gets a row even if the table is empty.
    field_names = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("field_name")
    )
    return field_names.join(profiles, "field_name", "left").fillna(
        0, ["row_count", "null_count", "blank_count", "distinct_count"]
    )


def audit_files(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Return each raw file's ``verdict``, record count, byte count and, for duplicates, the first identical file.

    Files are compared by their SHA-256 digest, so their content is never shuffled.
    """
    file_stats = materialize(_compute_file_stats(files, key), "file-audit")
    originals = file_stats.groupBy("digest").agg(F.min(key).alias("original"))
    record_count = col("records")
    return null_safe_lookup(file_stats, originals, ["digest"]).select(
        key,
        when(record_count.isNull(), "malformed")
        .when(record_count == 0, "empty")
        .otherwise("ok")
        .alias("verdict"),
        coalesce(record_count, lit(0)).cast("long").alias("record_count"),
        "byte_count",
        nullif("original", key).alias("copy_of"),
    )


def _compute_file_stats(files: DataFrame, key: str) -> DataFrame:
    """Compute each file's digest, record count and byte count.

    Identical files are either both chunked or both unchunked, so the two cases can use different digest formats.
    """
    raw = RawJson.files(files)
    columns = (key, "digest", "records", "byte_count")
    unchunked_exprs = (
        key,
        sha2(raw.text, 256),
        raw.record_count(),
        octet_length(raw.text).cast("long"),
    )
    if CHUNK_COLUMN not in files.columns:
        return files.select(*unchunked_exprs).toDF(*columns)

    chunk = col(CHUNK_COLUMN)
    digest_parts = [
        conv(substring("digest", start, 15), 16, 10).cast("long")
        for start in range(1, 60, 15)
    ]
    chunked_stats = (
        add_chunk_numbers(files.filter(chunk.isNotNull()), "number")
        .withColumn("digest", sha2(concat_ws(" ", "number", chunk["text"]), 256))
        .groupBy(key)
        .agg(
            concat_ws(" ", *map(bit_xor, digest_parts)),
            F.max("number"),
            F.max(chunk["file_bytes"]),
        )
    )
    return (
        files.filter(chunk.isNull())
        .select(*unchunked_exprs)
        .union(chunked_stats)
        .toDF(*columns)
    )


def _name_gold_layers(gold: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {f"gold_{grain}": table for grain, table in gold.items()}


def reconcile(
    bronze: RawJson,
    silver: DataFrame,
    gold: Mapping[str, DataFrame],
    count_malformed: bool = True,
) -> DataFrame:
    """Return each layer's row count and record total, and whether that total matches bronze.

    A malformed payload counts as one record because it becomes one row in silver. Disable ``count_malformed``
    if malformed payloads were quarantined instead.
    """

    def compute_totals(
        df: DataFrame, row_count: Column, record_total: Column
    ) -> DataFrame:
        return df.agg(
            row_count.alias("row_count"), record_total.alias("record_total")
        ).fillna(0)

    bronze_counts = bronze.rows.select(
        coalesce(bronze.record_count(), lit(int(count_malformed))).alias("records")
    )
    layer_totals = {
        "bronze": compute_totals(bronze_counts, F.sum("records"), F.sum("records")),
        "silver": compute_totals(silver, count("*"), count("*")),
        **{
            layer: compute_totals(table, count("*"), F.sum(COUNT))
            for layer, table in _name_gold_layers(gold).items()
        },
    }
    # There is one row per layer; collecting them into an array avoids rescanning bronze for its total.
    bronze_total = F.max(when(col("layer") == "bronze", col("record_total"))).alias(
        "bronze_total"
    )
    return (
        union_with_label(layer_totals, "layer")
        .agg(collect_list(struct("*")).alias("layers"), bronze_total)
        .select(inline("layers"), "bronze_total")
        .withColumn("is_balanced", col("record_total") == col("bronze_total"))
        .drop("bronze_total")
    )


def preview(
    silver: DataFrame,
    gold: Mapping[str, DataFrame],
    silver_rows: int = 5,
    gold_rows: int = 10,
) -> DataFrame:
    """Return a union of untruncated sample rows from silver and each gold table, labeled by ``layer``."""
    samples = {
        layer: table.limit(gold_rows)
        for layer, table in _name_gold_layers(gold).items()
    }
    return union_with_label({"silver": silver.limit(silver_rows), **samples}, "layer")
