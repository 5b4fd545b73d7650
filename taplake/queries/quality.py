"""Queries that validate, profile and link catalog records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from taplake.operators.linking import group_related_listings
from taplake.operators.quality import profile_text_columns
from taplake.plans.silver import validate_and_split_records
from taplake.queries.sql_parts import BREWERIES, LOCATION_COLUMNS
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import read_table


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into accepted and quarantine tables, and return each record's validation errors."""
    output_dir = new_scratch_path(spark, "screening")
    validate_and_split_records(
        read_table(spark, data_dir, "breweries"),
        f"{output_dir}/accepted",
        f"{output_dir}/quarantine",
    )
    accepted_df = spark.read.parquet(f"{output_dir}/accepted").select(
        "record_id", lit("").alias("problems")
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "record_id", "problems"
    )
    return accepted_df.unionByName(quarantined_df).withColumn(
        "is_valid", col("problems") == ""
    )


RECORD_VALIDATION_SQL = f"""
SELECT record_id,
       concat_ws(',',
           CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'missing_id' END,
           CASE WHEN coalesce(trim(brewery_type, ' '), '') = '' THEN 'missing_type' END,
           CASE WHEN country IS NULL OR state IS NULL OR city IS NULL THEN 'missing_location' END,
           CASE WHEN '_' IN ({LOCATION_COLUMNS}) THEN 'unreadable_location' END,
           CASE WHEN (longitude IS NULL) <> (latitude IS NULL) OR isnan(longitude) OR isnan(latitude)
                  OR abs(longitude) > 180 OR abs(latitude) > 90 THEN 'bad_coordinates' END) AS problems,
       problems = '' AS is_valid
FROM {BREWERIES}
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum length of each string column."""
    return profile_text_columns(read_table(spark, data_dir, "breweries"))


FIELD_PROFILE_SQL = """
SELECT field_name, count(*) AS row_count, count(*) FILTER (text IS NULL) AS null_count,
       count(*) FILTER (trim(text, ' ') = '') AS blank_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length
FROM breweries UNPIVOT INCLUDE NULLS (
    text FOR field_name IN (id, name, brewery_type, street, city, state, postal_code, country, phone, website_url)
)
GROUP BY field_name
"""


def related_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into connected components, linked by a shared ID, phone number or website."""
    return group_related_listings(read_table(spark, data_dir, "breweries"))


RELATED_LISTING_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT record_id, min(record_id) OVER (PARTITION BY kind, shared) AS first_holder
    FROM (SELECT record_id, unnest(['id', 'phone', 'website']) AS kind,
                 unnest([id, regexp_replace(phone, '[^0-9]', '', 'g'), lower(trim(website_url, ' '))]) AS shared
          FROM breweries)
    WHERE shared <> ''
),
edges AS (SELECT record_id AS near, first_holder AS far FROM links UNION SELECT first_holder, record_id FROM links),
reached AS (
    SELECT record_id, record_id AS source FROM breweries
    UNION SELECT far, source FROM reached JOIN edges ON near = record_id WHERE far > source
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT record_id, min(source) AS group_id FROM reached GROUP BY ALL)
"""
