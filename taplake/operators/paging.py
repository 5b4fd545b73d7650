"""Determine the result of each catalog service pull from a log of paginated responses.

The log has one row per request: ``feed_id``, ``pull_date``, ``attempt``, ``page``, ``fetched_at``,
``status`` and ``body``. An attempt runs from page 1 to its stop page, the first page that is missing or
has no records. The stop page is found by aggregation, so pages may be fetched and logged in any order,
and a feed of any length is distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from taplake.functions.columns import let
from taplake.functions.json_text import (
    array_elements,
    array_length,
    is_json,
    parse_json_strict,
)
from taplake.functions.times import utc_hour
from taplake.operators.joins import null_safe_lookup
from taplake.operators.versions import get_latest_by_key

FEED_KEYS = ("feed_id",)
PULL_KEYS = (*FEED_KEYS, "pull_date")
ATTEMPT_KEYS = (*PULL_KEYS, "attempt")
PAGE_KEYS = (*ATTEMPT_KEYS, "page")

# The initial attempt plus three retries.
MAX_ATTEMPTS = 4

COMPLETE = "complete"
TRUNCATED = "truncated"
FAILED = "failed"


def is_http_ok(status: Column) -> Column:
    """Return true for HTTP 200, and false for any other status or a null status (lost connection)."""
    return status.eqNullSafe(200)


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return ``status``, ``elements`` and ``outcome`` for each logged page, dropping the body.

    ``outcome`` is null for a page with records. Otherwise it describes how the page would end an attempt:
    complete (an empty array), truncated (any other JSON, such as an error message) or failed (not JSON).
    """
    is_ok = is_http_ok(col("status"))
    element_count = col("elements")
    outcome = (
        when(is_ok & (element_count > 0), None)
        .when(is_ok & (element_count == 0), COMPLETE)
        .when(element_count.isNotNull() | is_json(col("body")), TRUNCATED)
        .otherwise(FAILED)
    )
    with_counts = responses.withColumn("elements", array_length(col("body")))
    return with_counts.select(
        *PAGE_KEYS, "status", element_count, outcome.alias("outcome")
    )


def summarize_attempts(pages: DataFrame) -> DataFrame:
    """Return one row per attempt with ``stop_page``, ``stop_status``, ``outcome`` and ``has_later_records``.

    Page 1 is always expected, as is the page after any page with records. The stop page is the lowest
    expected or logged page without records. A missing stop page counts as the normal end of pagination.
    """
    page = col("page").cast("long")
    has_records = col("outcome").isNull()
    candidate_pages = array_compact(array(lit(1), page, when(has_records, page + 1)))
    is_logged_page = col("position") == page
    positions = (
        pages.withColumn("position", explode(candidate_pages))
        .groupBy(*ATTEMPT_KEYS, "position")
        .agg(
            bool_or(is_logged_page & has_records).alias("has_records"),
            F.max(when(is_logged_page, col("status"))).alias("status"),
            F.max(when(is_logged_page, col("outcome"))).alias("outcome"),
        )
    )
    stop_candidate = when(~col("has_records") & (col("position") >= 1), col("position"))
    last_page_with_records = F.max(
        when(col("has_records"), col("position")).otherwise(0)
    )
    return positions.groupBy(*ATTEMPT_KEYS).agg(
        coalesce(min_by("outcome", stop_candidate), lit(COMPLETE)).alias("outcome"),
        F.min(stop_candidate).cast("int").alias("stop_page"),
        min_by("status", stop_candidate).alias("stop_status"),
        (last_page_with_records > F.min(stop_candidate)).alias("has_later_records"),
    )


def summarize_pulls(responses: DataFrame) -> DataFrame:
    """Summarize each feed's daily pull using its first non-failed attempt, or its last attempt if all failed."""
    pages = summarize_pages(
        responses.filter(col("attempt").between(1, MAX_ATTEMPTS))
    ).distinct()
    attempts = summarize_attempts(pages).drop("has_later_records")
    is_usable = col("outcome") != FAILED
    selected_attempts = get_latest_by_key(
        attempts,
        PULL_KEYS,
        [is_usable, when(is_usable, -col("attempt")).otherwise(col("attempt"))],
    )
    is_usable_page = is_usable & col("page").between(1, col("stop_page") - 1)
    return (
        null_safe_lookup(
            pages.drop("outcome"), selected_attempts, ATTEMPT_KEYS, "inner"
        )
        .groupBy(*selected_attempts.columns)
        .agg(
            F.sum(when(is_usable_page, col("elements")).otherwise(0)).alias(
                "record_count"
            )
        )
    )


def choose_pulls(responses: DataFrame, complete_only: bool = False) -> DataFrame:
    """Select each feed's first usable attempt from the latest day that has one.

    By default, any of a day's first four attempts is usable unless it failed, even if it was truncated.
    With ``complete_only``, an attempt must have records, complete normally and have no records after its stop
    page. Returns one row per feed with ``pull_date``, ``attempt``, ``stop_page``, ``stop_status`` and
    ``is_truncated`` (all null if no attempt is usable), plus ``is_stale``, which is false only if the feed's
    latest day has a usable attempt.
    """
    if complete_only:
        is_usable = (
            (col("outcome") == COMPLETE)
            & (col("stop_page") > 1)
            & ~col("has_later_records")
        )
    else:
        is_usable = (col("outcome") != FAILED) & col("attempt").between(1, MAX_ATTEMPTS)
    priority = when(is_usable, struct("pull_date", -col("attempt").cast("long")))
    is_truncated = (col("outcome") == TRUNCATED).alias("is_truncated")
    pull = struct("pull_date", "attempt", "stop_page", "stop_status", is_truncated)
    return (
        summarize_attempts(summarize_pages(responses))
        .groupBy(*FEED_KEYS)
        .agg(
            max_by(pull, priority).alias("kept"),
            F.max("pull_date").alias("latest_date"),
        )
        .select(
            *FEED_KEYS,
            "kept.*",
            (~col("kept.pull_date").eqNullSafe(col("latest_date"))).alias("is_stale")
        )
    )


def get_pulled_pages(responses: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the responses that contain the records of the selected ``pulls``, without deduplicating them."""
    matched = null_safe_lookup(
        responses.filter(is_http_ok(col("status"))),
        pulls.select(*ATTEMPT_KEYS, "stop_page"),
        ATTEMPT_KEYS,
        "inner",
    )
    return matched.filter(col("page").between(1, col("stop_page") - 1)).drop(
        "stop_page"
    )


def _count_occurrences(ids: Column) -> Column:
    """Return each distinct ``id`` with its occurrence count (``times``). The array must not contain nulls."""

    def build_entry(id_: Column, count: Column) -> Column:
        return struct(id_.alias("id"), count.alias("times"))

    def run_length_encode(sorted_ids: Column) -> Column:
        positions = sequence(lit(0), size(sorted_ids) - 1)
        run_starts = F.filter(
            positions, lambda i: ~sorted_ids[i].eqNullSafe(get(sorted_ids, i - 1))
        )
        run_ends = F.filter(
            positions, lambda i: ~sorted_ids[i].eqNullSafe(get(sorted_ids, i + 1))
        )
        return zip_with(
            run_starts,
            run_ends,
            lambda start, end: build_entry(sorted_ids[start], end - start + 1),
        )

    # Only arrays with duplicates need sorting.
    all_unique = size(array_distinct(ids)) == size(ids)
    unique_entries = transform(ids, lambda id_: build_entry(id_, lit(1)))
    return when(all_unique, unique_entries).otherwise(
        let(sort_array(ids), run_length_encode)
    )


def find_duplicate_ids(responses: DataFrame) -> DataFrame:
    """Return ids served more than once within an attempt, with their occurrence count and page range.

    A listing that shifts during pagination repeats records, which would inflate gold counts. Only ids are
    shuffled, never bodies, and only once. Partitioning by id distributes a large feed across all tasks, and
    hot ids are pre-aggregated to one row per logged page before the shuffle.
    """
    body = col("body")
    id_schema = StructType().add("id", VariantType())
    # Fall back to parsing element by element if the array contains non-object values.
    records = coalesce(
        parse_json_strict(body, ArrayType(id_schema)),
        transform(array_elements(body), lambda element: from_json(element, id_schema)),
    )
    ids = transform(
        records,
        lambda r: when(schema_of_variant(r["id"]) == "STRING", r["id"].cast("string")),
    )
    # The hash distinguishes a duplicate log entry from a different response to the same request.
    response_hash = xxhash64(to_json("ids"))
    id_counts = (
        responses.filter(is_http_ok(col("status")))
        .select(*PAGE_KEYS, ids.alias("ids"))
        .select(
            *PAGE_KEYS, response_hash.alias("answer"), array_compact("ids").alias("ids")
        )
        .select(*PAGE_KEYS, "answer", inline(_count_occurrences(col("ids"))))
    )
    # Ids repeat across a feed's pulls and compress well when colocated. Set the partition count explicitly,
    # or AQE would coalesce partitions by compressed size and leave each task more rows to sort.
    num_partitions = int(
        responses.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The windows share one sort, whereas aggregations would each build a hash table of nearly all rows.
    id_window = Window.partitionBy("id", *ATTEMPT_KEYS)
    ordered_window = id_window.orderBy("page", "answer")
    id_stats = {
        "times_served": F.sum("times").over(id_window),
        "first_page": F.min("page").over(id_window),
        "last_page": F.max("page").over(id_window),
    }
    return (
        id_counts.repartition(num_partitions, *FEED_KEYS, "id")
        .withColumns(
            {
                "row_no": row_number().over(ordered_window),
                "first_copy": rank().over(ordered_window),
            }
        )
        .filter(col("row_no") == col("first_copy"))
        .withColumns(id_stats)
        .filter((col("row_no") == 1) & (col("times_served") > 1))
        .select(*ATTEMPT_KEYS, "id", *id_stats)
    )


def hourly_health(responses: DataFrame) -> DataFrame:
    """Count responses, errors, invalid bodies and records per UTC hour in a batch or streaming log."""
    is_ok = is_http_ok(col("status"))
    element_count = col("elements")
    # The timestamp distinguishes a duplicate log entry from a same-day rerun of the pull.
    dedup_keys = [*PAGE_KEYS, "fetched_at"]
    return (
        responses.select(
            *dedup_keys,
            "status",
            when(is_ok, array_length(col("body"))).alias("elements")
        )
        .dropDuplicates(dedup_keys)
        .groupBy(utc_hour(col("fetched_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("response_count"),
            count_if(~is_ok).alias("error_count"),
            count_if(is_ok & element_count.isNull()).alias("bad_body_count"),
            F.sum(coalesce(element_count, lit(0))).alias("record_count"),
        )
    )
