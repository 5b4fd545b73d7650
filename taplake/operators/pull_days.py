"""Record counts per daily pull, and changes between consecutive pulls."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from taplake.catalog import COUNT, TYPE_AND_LOCATION
from taplake.operators.counts import count_raw_by


def get_latest_pull_date(pulls: DataFrame) -> date | None:
    """Return the latest ``pull_date``. Filtering on it as a literal lets a scan prune other days' files."""
    return pulls.agg(F.max("pull_date")).first()[0]


def _pull_dates(pulls: DataFrame) -> DataFrame:
    """Return one row with the sorted ``dates`` array, whose size is bounded by calendar days, not data volume."""
    return (
        pulls.select("pull_date")
        .distinct()
        .agg(sort_array(collect_list("pull_date")).alias("dates"))
    )


def _date_at(offset: int) -> Column:
    return get("dates", col("index") + offset)


def with_adjacent_pull_dates(df: DataFrame, pulls: DataFrame) -> DataFrame:
    """Add the adjacent dates in ``pulls`` as ``previous_date`` and ``next_date``, or null where there is none."""
    # Join on an integer: with a date key, even a few broadcast rows would allocate a full memory page.
    day_number = unix_date("pull_date")
    adjacent_dates = (
        _pull_dates(pulls)
        .select("dates", posexplode("dates").alias("index", "pull_date"))
        .select(
            day_number.alias("_day_number"),
            _date_at(-1).alias("previous_date"),
            _date_at(1).alias("next_date"),
        )
    )
    # Safe to broadcast: at most one row per calendar day, regardless of pull size.
    return df.join(
        broadcast(adjacent_dates), day_number == col("_day_number"), "left"
    ).drop("_day_number")


def daily_counts(
    pulls: DataFrame, keys: Sequence[str] = TYPE_AND_LOCATION, count_column: str = COUNT
) -> DataFrame:
    """Count records per pull date and ``keys``, ignoring duplicate deliveries."""
    deduplicated = pulls.select("fetch_id", "pull_date", *keys).distinct()
    return count_raw_by(deduplicated, ["pull_date", *keys], count_column)


def find_count_changes(counts: DataFrame) -> DataFrame:
    """Return the :func:`daily_counts` groups whose count changed since the previous pull. Missing groups count as 0."""
    new_counts = counts.withColumnRenamed(COUNT, "new_count")
    old_counts = with_adjacent_pull_dates(counts, counts).select(
        col("next_date").alias("pull_date"),
        *TYPE_AND_LOCATION,
        col(COUNT).alias("old_count")
    )
    return (
        new_counts.unionByName(old_counts, allowMissingColumns=True)
        .filter(col("pull_date") > counts.agg(F.min("pull_date")).scalar())
        .groupBy("pull_date", *TYPE_AND_LOCATION)
        .agg(
            *[
                coalesce(F.sum(column), lit(0)).alias(column)
                for column in ("old_count", "new_count")
            ]
        )
        .withColumn("count_change", col("new_count") - col("old_count"))
        .filter(col("count_change") != 0)
    )


def check_volume(pulls: DataFrame, min_percent: int = 90) -> DataFrame:
    """Count records per country and pull, flagging counts below ``min_percent`` of the previous pull.

    A pull that stops early still appears successful, so a sudden drop in volume is the only signal.
    A country missing from a pull gets a row with a count of 0.
    """
    counts = daily_counts(pulls, ["country"], "record_count")
    counts_by_date = map_from_entries(collect_list(struct("pull_date", "record_count")))

    def get_count(pull_date: Column) -> Column:
        return when(
            pull_date.isNotNull(),
            coalesce(try_element_at("by_date", pull_date), lit(0)),
        )

    current = col("record_count")
    previous = col("previous_count")
    return (
        counts.groupBy("country")
        .agg(counts_by_date.alias("by_date"))
        .withColumn("dates", _pull_dates(pulls).scalar())
        .select("*", posexplode("dates").alias("index", "pull_date"))
        .select(
            "pull_date",
            "country",
            get_count(col("pull_date")).alias("record_count"),
            get_count(_date_at(-1)).alias("previous_count"),
        )
        .withColumn("change_ratio", try_divide(current, previous))
        .withColumn(
            "is_short", coalesce(current * 100 < previous * min_percent, lit(False))
        )
    )
