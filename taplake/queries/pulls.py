"""Queries that ingest from the paginated catalog API, replayed here from the ``api_pages`` log."""

from pyspark.sql import DataFrame, SparkSession

from taplake.catalog import TYPE_AND_LOCATION, select_record_schema
from taplake.operators import paging
from taplake.operators.records import RawJson, parse_records
from taplake.plans.bronze import describe_pulls, get_feed_status, ingest_pull
from taplake.queries.sql_parts import ATTEMPTS, PAGES, PULLED_RECORDS
from taplake.sources.pulls import read_manifest, read_pulls
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import read_table


def bronze_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed's latest non-failed pull into bronze, and return its records with their page and position."""
    bronze_path = new_scratch_path(spark, "bronze")
    ingest_pull(read_table(spark, data_dir, "api_pages"), bronze_path)
    schema = select_record_schema("id", "name", *TYPE_AND_LOCATION)
    records = parse_records(RawJson.lines(read_pulls(spark, bronze_path)), schema)
    records_with_manifest = records.join(read_manifest(spark, bronze_path), "feed_id")
    return records_with_manifest.select(
        "feed_id", "pull_date", "page", "record_no", *schema.names
    )


BRONZE_PULL_SQL = f"""
SELECT feed_id, pull_date, page, record_no, record ->> '$.id' AS id, record ->> '$.name' AS name,
       record ->> '$.brewery_type' AS brewery_type, record ->> '$.country' AS country,
       record ->> '$.state' AS state, record ->> '$.city' AS city
FROM {PULLED_RECORDS}
"""


def bronze_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed's latest non-failed pull, and return the manifest of outcomes with record and ID counts."""
    bronze_path = new_scratch_path(spark, "bronze")
    ingest_pull(read_table(spark, data_dir, "api_pages"), bronze_path)
    return describe_pulls(spark, bronze_path)


BRONZE_PUBLISH_SQL = f"""
WITH counts AS (
    SELECT feed_id, count(*) AS records,
           count(DISTINCT record ->> '$.id') FILTER (json_type(record, '$.id') = 'VARCHAR') AS ids
    FROM {PULLED_RECORDS} GROUP BY feed_id
)
SELECT feed_id, pull_date, attempt, stop_page, stop_status, outcome = 'truncated' AS is_truncated,
       coalesce(records, 0) AS record_count, coalesce(ids, 0) AS id_count
FROM {ATTEMPTS} LEFT JOIN counts USING (feed_id) WHERE outcome <> 'failed' AND attempt BETWEEN 1 AND 4
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY pull_date DESC, attempt) = 1
"""


def bronze_pull_complete_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only complete pulls, and report each feed's current pull in bronze and whether it is stale."""
    responses = read_table(spark, data_dir, "api_pages")
    bronze_path = new_scratch_path(spark, "bronze")
    ingest_pull(responses, bronze_path, complete_only=True)
    return get_feed_status(spark, bronze_path, responses)


BRONZE_PULL_COMPLETE_ONLY_SQL = f"""
WITH kept AS (
    SELECT * FROM {ATTEMPTS} WHERE outcome = 'complete' AND stop_page > 1 AND last_page < stop_page
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY pull_date DESC, attempt) = 1
)
SELECT feed_id, pull_date AS kept_date, attempt AS kept_attempt, coalesce(collected, 0) AS record_count,
       pull_date IS DISTINCT FROM latest_date AS is_stale
FROM (SELECT feed_id, max(pull_date) AS latest_date FROM api_pages GROUP BY ALL) LEFT JOIN kept USING (feed_id)
"""


def bronze_pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily pull's outcome after retries (complete, truncated or failed) and the page it stopped on."""
    return paging.summarize_pulls(read_table(spark, data_dir, "api_pages"))


BRONZE_PULL_OUTCOMES_SQL = f"""
SELECT feed_id, pull_date, attempt, outcome, stop_page, stop_status,
       CASE WHEN outcome = 'failed' THEN 0 ELSE collected END AS record_count
FROM {ATTEMPTS} WHERE attempt BETWEEN 1 AND 4
QUALIFY attempt = coalesce(min(attempt) FILTER (outcome <> 'failed') OVER (PARTITION BY feed_id, pull_date),
                           max(attempt) OVER (PARTITION BY feed_id, pull_date))
"""


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate brewery IDs within a single pull attempt."""
    return paging.find_duplicate_ids(read_table(spark, data_dir, "api_pages"))


PAGE_OVERLAP_AUDIT_SQL = f"""
SELECT feed_id, pull_date, attempt, record ->> '$.id' AS id, count(*) AS times_served,
       min(page) AS first_page, max(page) AS last_page
FROM (SELECT feed_id, pull_date, attempt, page, unnest(records) AS record FROM {PAGES} WHERE status = 200)
WHERE json_type(record, '$.id') = 'VARCHAR'
GROUP BY ALL HAVING count(*) > 1
"""
