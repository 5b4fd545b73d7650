"""Queries that track changes between consecutive daily pulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from taplake.catalog import FINEST_GRAIN
from taplake.operators.pull_days import (
    find_count_changes,
    daily_counts,
    get_latest_pull_date,
    check_volume,
)
from taplake.operators.versions import diff_pulls, history
from taplake.plans.gold import (
    apply_count_changes,
    backfill_daily_counts,
    publish_counts,
    read_daily_counts,
)
from taplake.queries.sql_parts import LOCATION_COLUMNS, PULLS
from taplake.sources.storage import replace_table, new_scratch_path
from taplake.sources.tables import read_table

_PULL_DATES_SQL = """(
    SELECT pull_date, lag(pull_date) OVER (ORDER BY pull_date) AS previous_date
    FROM (SELECT DISTINCT pull_date FROM brewery_pulls)
)"""

_DAILY_RECORDS_SQL = f"""(
    SELECT id, pull_date, name, brewery_type, {LOCATION_COLUMNS} FROM {PULLS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, pull_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""


def _consecutive_pulls_sql(table: str) -> str:
    """Build ``later`` and ``earlier`` CTEs for each pair of consecutive pulls, both keyed by the later pull date."""
    return f"""
    days AS {_PULL_DATES_SQL}, daily AS {table},
    later AS (SELECT daily.* FROM daily JOIN days USING (pull_date) WHERE previous_date IS NOT NULL),
    earlier AS (
        SELECT daily.* REPLACE (days.pull_date AS pull_date) FROM daily JOIN days ON daily.pull_date = previous_date
    )"""


def pull_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breweries added, removed or changed between consecutive pulls."""
    return diff_pulls(read_table(spark, data_dir, "brewery_pulls"))


PULL_DIFF_SQL = f"""
WITH {_consecutive_pulls_sql(_DAILY_RECORDS_SQL)}
SELECT pull_date, id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           CASE WHEN later.name IS DISTINCT FROM earlier.name THEN 'name' END,
           CASE WHEN later.brewery_type IS DISTINCT FROM earlier.brewery_type THEN 'brewery_type' END,
           CASE WHEN later.country IS DISTINCT FROM earlier.country THEN 'country' END,
           CASE WHEN later.state IS DISTINCT FROM earlier.state THEN 'state' END,
           CASE WHEN later.city IS DISTINCT FROM earlier.city THEN 'city' END) END AS changed_fields
FROM later FULL JOIN earlier USING (pull_date, id)
WHERE changed_fields IS DISTINCT FROM ''
"""


def brewery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each brewery's name, type and location, and read the table back."""
    return replace_table(
        history(read_table(spark, data_dir, "brewery_pulls")),
        new_scratch_path(spark, "history"),
    )


BREWERY_HISTORY_SQL = f"""
WITH runs AS (
    SELECT id, name, brewery_type, {LOCATION_COLUMNS}, min(pull_date) AS valid_from, max(pull_date) AS last_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY pull_date)
                    - row_number() OVER (PARTITION BY id, name, brewery_type, {LOCATION_COLUMNS} ORDER BY pull_date) AS run
          FROM {_DAILY_RECORDS_SQL})
    GROUP BY id, name, brewery_type, {LOCATION_COLUMNS}, run
)
SELECT id, (row_number() OVER by_start)::INT AS version_no, name, brewery_type, {LOCATION_COLUMNS}, valid_from,
       lead(valid_from) OVER by_start AS valid_to, last_seen
FROM runs WINDOW by_start AS (PARTITION BY id ORDER BY valid_from)
"""


def pull_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per country and pull, flagging drops of more than 10% from the previous pull."""
    return check_volume(read_table(spark, data_dir, "brewery_pulls"))


PULL_VOLUME_CHECK_SQL = f"""
WITH counts AS (SELECT pull_date, country, count(DISTINCT fetch_id) AS records FROM {PULLS} GROUP BY ALL),
zeros AS (SELECT unnest((SELECT list(DISTINCT pull_date) FROM counts)) AS pull_date, country, 0 FROM counts)
SELECT *, lag(record_count) OVER (PARTITION BY country ORDER BY pull_date) AS previous_count,
       record_count / nullif(previous_count, 0) AS change_ratio,
       coalesce(10 * record_count < 9 * previous_count, false) AS is_short
FROM (SELECT pull_date, country, max(records) AS record_count FROM (FROM counts UNION ALL FROM zeros) GROUP BY ALL)
"""


def gold_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily counts for all pulls, rerun only the latest date, and read the table back."""
    pulls = read_table(spark, data_dir, "brewery_pulls")
    path = new_scratch_path(spark, "daily-counts")
    backfill_daily_counts(pulls, path)
    backfill_daily_counts(pulls, path, days=[get_latest_pull_date(pulls)])
    return read_daily_counts(spark, path)


GOLD_DAILY_BACKFILL_SQL = f"""
SELECT pull_date, brewery_type, {LOCATION_COLUMNS}, count(DISTINCT fetch_id) AS brewery_count FROM {PULLS} GROUP BY ALL
"""


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first pull's counts, apply the deltas from later pulls, and return the change log."""
    output_dir = new_scratch_path(spark, "incremental")
    counts = replace_table(
        daily_counts(read_table(spark, data_dir, "brewery_pulls")),
        f"{output_dir}/daily",
    )
    initial_counts = counts.filter(
        col("pull_date") == counts.agg(F.min("pull_date")).scalar()
    )
    publish_counts(initial_counts.drop("pull_date"), f"{output_dir}/gold", FINEST_GRAIN)
    changes = replace_table(find_count_changes(counts), f"{output_dir}/changes")
    apply_count_changes(changes, f"{output_dir}/gold")
    return changes


GOLD_INCREMENTAL_UPDATE_SQL = f"""
WITH {_consecutive_pulls_sql(f"(SELECT *, struct_pack(brewery_type, {LOCATION_COLUMNS}) AS grouped FROM ({GOLD_DAILY_BACKFILL_SQL}))")}
SELECT pull_date, grouped.*, old_count, new_count, new_count - old_count AS count_change
FROM (SELECT pull_date, grouped, coalesce(earlier.brewery_count, 0) AS old_count,
             coalesce(later.brewery_count, 0) AS new_count
      FROM later FULL JOIN earlier USING (pull_date, grouped))
WHERE old_count <> new_count
"""
