"""Queries that read, convert and validate raw JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, from_json, json_object_keys, size

from taplake.catalog import TYPE_AND_LOCATION, select_record_schema
from taplake.operators.quality import audit_files
from taplake.operators.raw_fields import infer_field_types, detect_schema_drift
from taplake.operators.raw_schema import infer_record_schema
from taplake.operators.records import RawJson, parse_records, salvage
from taplake.plans.bronze import convert_to_json_lines
from taplake.queries.sql_parts import FILE_RECORDS, FILES, LINE_RECORDS
from taplake.sources.bronze import (
    extract_archived_file_id,
    read_files,
    read_landed,
    unpack_files,
)
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import read_table


def _read_archived_files(spark: SparkSession, data_dir: str) -> RawJson:
    return RawJson.files(
        read_table(spark, data_dir, "bronze_files").select("file_id", "content")
    )


def restored_bronze_folder(spark: SparkSession, data_dir: str) -> RawJson:
    """Restore the ``bronze_files`` archive to a directory of JSON files and read them back."""
    bronze_path = new_scratch_path(spark, "bronze")
    unpack_files(read_table(spark, data_dir, "bronze_files"), bronze_path)
    file_id = extract_archived_file_id(col("source_file")).alias("file_id")
    return RawJson.files(read_files(spark, bronze_path).select(file_id, "content"))


def bronze_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw directory into typed rows with source file IDs, keeping malformed files as corrupt records."""
    return parse_records(restored_bronze_folder(spark, data_dir), quoted_numbers=False)


BRONZE_READ_BACK_SQL = f"""
SELECT file_id, record ->> 'id' AS id, record ->> 'name' AS name, record ->> 'brewery_type' AS brewery_type,
       record ->> 'street' AS street, record ->> 'city' AS city, record ->> 'state' AS state,
       record ->> 'postal_code' AS postal_code, record ->> 'country' AS country,
       try_cast((record -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
       try_cast((record -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
       record ->> 'phone' AS phone, record ->> 'website_url' AS website_url, _corrupt_record
FROM {FILE_RECORDS}
"""


def bronze_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files using an inferred schema with a typed column for every JSON key."""
    files = _read_archived_files(spark, data_dir)
    return parse_records(files, infer_record_schema(files))


def bronze_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the raw files, including and flagging those recovered from truncated arrays."""
    files = salvage(_read_archived_files(spark, data_dir))
    return parse_records(
        files,
        select_record_schema("id", "name", *TYPE_AND_LOCATION),
        keep_malformed=False,
    )


def bronze_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw files to JSON Lines and return each written record with its field count."""
    output_dir = new_scratch_path(spark, "json-lines")
    convert_to_json_lines(
        _read_archived_files(spark, data_dir),
        f"{output_dir}/lines",
        f"{output_dir}/rejects",
    )
    return read_landed(
        spark, f"{output_dir}/lines", "file_id long, record_no int"
    ).select(
        "file_id",
        "record_no",
        from_json("payload", "id string")["id"].alias("id"),
        size(array_distinct(json_object_keys("payload"))).alias("field_count"),
        col("payload").alias("record_json"),
    )


BRONZE_TO_JSON_LINES_SQL = f"""
SELECT file_id, record_no::INT AS record_no, record ->> 'id' AS id,
       len(list_distinct(json_keys(record)))::INT AS field_count
FROM {FILE_RECORDS} WHERE record IS NOT NULL
"""


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, occurrence count and non-null count of each field in the raw files."""
    return infer_field_types(_read_archived_files(spark, data_dir))


BRONZE_SCHEMA_INFERENCE_SQL = f"""
WITH fields AS (
    SELECT entry.key AS field_name,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT') AND try_cast(entry.value AS BIGINT) IS NOT NULL THEN 'bigint'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                WHEN entry.type = 'OBJECT' THEN 'struct' WHEN entry.type = 'VARCHAR' THEN 'string'
                ELSE nullif(lower(entry.type), 'null') END AS value_type
    FROM {FILE_RECORDS}, json_each(record) AS entry
)
SELECT field_name,
       CASE WHEN count(DISTINCT value_type) = 1 THEN min(value_type)
            WHEN bool_and(value_type IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(value_type) AS filled_count
FROM fields GROUP BY field_name
"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the raw lines per day, flagging new ones as schema drift."""
    return detect_schema_drift(
        RawJson.lines(read_table(spark, data_dir, "bronze_lines"))
    )


BRONZE_SCHEMA_DRIFT_SQL = f"""
WITH records AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date, record FROM {LINE_RECORDS} WHERE record IS NOT NULL
),
daily AS (
    SELECT landed_date, entry.key AS field_name,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
           count(*) AS record_count
    FROM records, json_each(record) AS entry GROUP BY ALL
)
SELECT *, min(landed_date) OVER (PARTITION BY field_name, json_type) AS first_date,
       landed_date = first_date AND landed_date > (SELECT min(landed_date) FROM records) AS is_new
FROM daily
"""


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw file as valid, empty or malformed, and identify the file it duplicates, if any."""
    return audit_files(read_table(spark, data_dir, "bronze_files"))


BRONZE_FILE_AUDIT_SQL = f"""
SELECT file_id, CASE WHEN records IS NULL THEN 'malformed' WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(len(records), 0) AS record_count, strlen(content) AS byte_count,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM {FILES}
"""
