"""Deduplication, change detection and version history for brewery records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    inline,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    row_number,
    session_window,
    split,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from taplake.catalog import LOCATION, TYPE, TYPE_AND_LOCATION
from taplake.functions.columns import named
from taplake.operators.locations import with_place_keys
from taplake.operators.pull_days import with_adjacent_pull_dates

# Recency is determined by fetch order, regardless of ingestion time.
FETCH_ORDER = ("fetched_at", "fetch_id")

# A change in any of these columns creates a new version of a brewery.
TRACKED_COLUMNS = ("name", *TYPE_AND_LOCATION)

# Sentinel epoch day for null dates. It precedes every valid date, matching nulls-first ordering.
_NULL_DATE_SENTINEL = -(2**32)


def get_latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    drop: Sequence[str] = (),
    **aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any aggregates passed by keyword.

    Uses an aggregation instead of a ranking window, so each task reduces a hot key to one row before the shuffle.
    An aggregate replaces the column of the same name. Columns in ``drop`` can be used for ordering but are not returned.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *aggs, *drop)]
    latest_row = max_by(struct(*map(named, value_cols)), struct(*order_by)).alias(
        "_last"
    )
    aggregated_df = df.groupBy(*keys).agg(
        latest_row, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return aggregated_df.select(*keys, "_last.*", *aggs)


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop records with a null id."""
    return df.filter(col("id").isNotNull())


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the row with the highest ``record_id`` per id, with the id's original row count in ``copy_count``.

    Records with a null id cannot be identified as duplicates, so they are all kept.
    """
    keyed_df = df.withColumn(
        "_unidentified", when(col("id").isNull(), col("record_id"))
    )
    deduplicated_df = get_latest_by_key(
        keyed_df, ["id", "_unidentified"], ["record_id"], copy_count=count("*")
    )
    return deduplicated_df.select(*map(named, df.columns), "copy_count")


def _day_window(date: Column) -> Column:
    """Build a time-zone-independent session window for one date. Its start encodes the epoch day as seconds."""
    epoch_day = coalesce(unix_date(date), lit(_NULL_DATE_SENTINEL))
    return session_window(timestamp_seconds(epoch_day), "1 millisecond")


def _window_to_date(day_window: Column) -> Column:
    return date_from_unix_date(
        nullif(unix_seconds(day_window["start"]), lit(_NULL_DATE_SENTINEL)).cast("int")
    )


def get_latest_daily_records(pulls_df: DataFrame) -> DataFrame:
    """Return the tracked columns of the latest record per id and pull date.

    Keeping at most one row per id and day bounds the size of any window over an id. The output is
    partitioned by id and sorted by ``day``, so a matching window needs no additional shuffle or sort.
    """
    # Grouping by id and date would shuffle on both. With the date as a session window, Spark shuffles on
    # id alone and, unlike with repartition("id"), still partially aggregates hot ids before the shuffle.
    day_window = _day_window(col("pull_date"))
    # One string is smaller than three. Place keys are never empty and never contain '/', so this is reversible.
    location = concat_ws("/", *[coalesce(name, lit("")) for name in LOCATION])
    projected_df = with_place_keys(drop_null_ids(pulls_df)).select(
        "id",
        day_window.alias("day"),
        *FETCH_ORDER,
        location.alias("location"),
        TYPE,
        "name",
    )
    location_cols = [
        nullif(split("location", "/")[index], lit("")).alias(name)
        for index, name in enumerate(LOCATION)
    ]
    latest_df = get_latest_by_key(
        projected_df, ["id", "day"], FETCH_ORDER, drop=FETCH_ORDER
    )
    return latest_df.select(
        "id",
        "day",
        _window_to_date(col("day")).alias("pull_date"),
        "name",
        TYPE,
        *location_cols,
    )


def diff_pulls(pulls_df: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed between consecutive pulls, with the names of the changed fields."""
    id_window = Window.partitionBy("id").orderBy("day")
    changed_fields = [
        when(~col(name).eqNullSafe(lag(name).over(id_window)), name)
        for name in TRACKED_COLUMNS
    ]
    comparison_df = with_adjacent_pull_dates(
        get_latest_daily_records(pulls_df), pulls_df
    ).select(
        "id",
        "pull_date",
        "previous_date",
        "next_date",
        lag("pull_date").over(id_window).alias("seen_before"),
        lead("pull_date").over(id_window).alias("seen_after"),
        concat_ws(",", *changed_fields).alias("differing"),
    )

    def build_change_record(
        date_col: str, change_type: str, fields: Column | None = None
    ) -> Column:
        return struct(
            col(date_col).alias("pull_date"),
            col("id"),
            lit(change_type).alias("change_type"),
            lit(fields).cast("string").alias("changed_fields"),
        )

    is_added = ~col("seen_before").eqNullSafe(col("previous_date"))
    is_changed = (col("seen_before") == col("previous_date")) & (col("differing") != "")
    is_removed_next = ~col("seen_after").eqNullSafe(col("next_date"))
    changes = array(
        when(is_added, build_change_record("pull_date", "added")),
        when(is_changed, build_change_record("pull_date", "changed", col("differing"))),
        when(is_removed_next, build_change_record("next_date", "removed")),
    )
    return comparison_df.select(inline(array_compact(changes)))


def history(pulls_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per brewery and run of pulls with identical tracked columns.

    A version is valid from its first pull until the next version begins. A brewery's absence from a pull
    does not close its version, and reverting to earlier values starts a new one.
    """
    id_window = Window.partitionBy("id").orderBy("day")
    tracked_values = struct(*TRACKED_COLUMNS)
    # Keep the last record of each version. Unlike grouping, filtering preserves the post-shuffle sort order.
    versions_df = (
        get_latest_daily_records(pulls_df)
        .withColumns(
            {
                "ends_version": ~tracked_values.eqNullSafe(
                    lead(tracked_values).over(id_window)
                ),
                "first_seen": F.min("pull_date").over(id_window),
                "valid_to": lead("pull_date").over(id_window),
            }
        )
        .filter("ends_version")
    )
    return versions_df.select(
        "id",
        row_number().over(id_window).alias("version_no"),
        *TRACKED_COLUMNS,
        coalesce(lag("valid_to").over(id_window), "first_seen").alias("valid_from"),
        "valid_to",
        col("pull_date").alias("last_seen"),
    )
