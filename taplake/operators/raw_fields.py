"""Field profiling, type inference and schema drift detection for raw JSON records."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, inline_outer, when
from pyspark.sql.types import MapType, StringType

from taplake.functions.json_text import (
    last_entry_per_key,
    tag_strings,
    tagged_type,
    untag,
)
from taplake.functions.times import utc_date
from taplake.operators.records import RawJson
from taplake.sources.storage import materialize


def count_fields(raw: RawJson, *keys: Column) -> DataFrame:
    """Count records per top-level ``field_name``, ``json_type`` and ``keys``, which may reference the field's ``value``.

    Records with no fields are counted under a null ``field_name``.
    """
    tagged = replace(raw, rows=raw.rows.withColumn(raw.column, tag_strings(raw.text)))
    records = tagged.objects(MapType(StringType(), StringType()))
    return (
        tagged.rows.select(*raw.origin, explode(records).alias("_record"))
        .select(*raw.origin, inline_outer(last_entry_per_key(col("_record"))))
        .groupBy(
            col("key").alias("field_name"),
            tagged_type(col("value")).alias("json_type"),
            *keys
        )
        .agg(count("*").alias("record_count"))
        .withColumn("field_name", untag(col("field_name")))
    )


def infer_field_types(raw: RawJson) -> DataFrame:
    """Infer each top-level field's column type, and count how often the field is present and non-null.

    A mix of integers and other numbers widens to double. Any other mix, or an all-null field, falls back to string.
    """
    value = col("value")
    json_type = col("json_type")
    column_type = col("column_type")
    is_integer = (
        (tagged_type(value) == "number")
        & ~value.contains(".")
        & value.try_cast("bigint").isNotNull()
    )
    counts = count_fields(raw, is_integer.alias("is_integer")).withColumn(
        "column_type",
        when(col("is_integer"), "bigint")
        .when(json_type == "number", "double")
        .when(json_type == "object", "struct")
        .when(json_type != "null", json_type),
    )
    inferred_type = (
        when(F.min(column_type) == F.max(column_type), F.min(column_type))
        .when(bool_and(column_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        counts.filter(col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("record_count").alias("present_count"),
            F.sum(when(column_type.isNull(), 0).otherwise(col("record_count"))).alias(
                "filled_count"
            ),
        )
    )


def detect_schema_drift(raw: RawJson) -> DataFrame:
    """Count records per UTC landing date, field and JSON type, setting ``is_new`` when a field/type pair first appears.

    The earliest date is the baseline and is never flagged. ``raw`` must have a ``landed_at`` column.
    """
    counts = count_fields(raw, utc_date(col("landed_at")).alias("landed_date"))
    # The counts are used twice, so materialize them to avoid reparsing the records.
    daily_counts = materialize(counts, "drift")
    baseline_date = daily_counts.agg(F.min("landed_date")).scalar()
    first_seen_date = F.min("landed_date").over(
        Window.partitionBy("field_name", "json_type")
    )
    is_new = (col("landed_date") == col("first_date")) & (
        col("landed_date") > baseline_date
    )
    return (
        daily_counts.filter(col("field_name").isNotNull())
        .select(
            "landed_date",
            "field_name",
            "json_type",
            "record_count",
            first_seen_date.alias("first_date"),
        )
        .withColumn("is_new", is_new)
    )
