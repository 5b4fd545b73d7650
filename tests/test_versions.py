"""Tests for tracking changes to brewery records and counts across pulls."""

from datetime import date

import pytest

from taplake.operators.pull_days import find_count_changes, daily_counts, check_volume
from taplake.operators.versions import deduplicate, diff_pulls, history
from taplake.session import session_settings
from tests.support import PULLS_SCHEMA, assert_same_rows, breweries, day, fetch, table


def test_deduplicate_keeps_latest_record_per_id_and_all_null_id_records(spark):
    records = [
        {"id": "a", "name": "Old"},
        {"id": "a"},
        {"id": "A"},
        {"id": ""},
        {"id": ""},
        {},
        {},
    ]
    assert_same_rows(
        deduplicate(breweries(spark, records)).select(
            "record_id", "name", "copy_count"
        ),
        [(2, None, 2), (3, None, 1), (5, None, 2), (6, None, 1), (7, None, 1)],
    )


def test_diff_compares_consecutive_pulls_across_date_gaps(spark):
    pulls = [
        fetch(1, 1, id="respelled", city="St. A"),
        fetch(2, 4, id="respelled", city="st a"),
        fetch(3, 1, id="changed", name="Old", city="a"),
        fetch(5, 4, hours=2, id="changed", city="b"),
        fetch(6, 4, hours=1, id="changed", name="Old", city="a"),
        fetch(7, 1, id="back"),
        fetch(8, 9, id="back", name="Renamed"),
        fetch(9, 6),
    ]
    assert_same_rows(
        diff_pulls(table(spark, PULLS_SCHEMA, pulls)),
        [
            (day(4), "changed", "changed", "name,city"),
            (day(4), "back", "removed", None),
            (day(6), "changed", "removed", None),
            (day(6), "respelled", "removed", None),
            (day(9), "back", "added", None),
        ],
    )


def test_diff_handles_duplicates_ties_and_nulls(spark):
    pulls = [
        fetch(1, 1, id="tied", name="Old"),
        fetch(3, 2, id="tied", name="New"),
        fetch(2, 2, id="tied", name="Old"),
        fetch(4, 2, id="tied", name="Old", fetched_at=None),
        fetch(5, 1, id="", name="", state=" "),
        fetch(6, 2, id="", brewery_type=""),
        fetch(7, 1, id="moved", country="a/b"),
        fetch(8, 2, id="moved", country="a", state="b"),
        fetch(9, 1, id="undated", pull_date=None),
        fetch(10, 2, id="undated"),
        fetch(11, 2, name="No id"),
    ]
    assert_same_rows(
        diff_pulls(table(spark, PULLS_SCHEMA, pulls * 2)),
        [
            (day(2), "tied", "changed", "name"),
            (day(2), "", "changed", "name,brewery_type"),
            (day(2), "moved", "changed", "country,state"),
            (None, "undated", "removed", None),
            (day(2), "undated", "added", None),
        ],
    )
    assert diff_pulls(table(spark, PULLS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_diff_treats_each_date_as_distinct_pull_in_any_time_zone(spark, zone):
    # The Pacific/Apia time zone skipped 30 December 2011.
    dates = [
        date.min,
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(2011, 12, 30),
        date(2011, 12, 31),
        date.max,
    ]
    pulls = [
        fetch(fetch_id, 1, id="a", name=str(fetch_id), pull_date=pull_date)
        for fetch_id, pull_date in enumerate(dates)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_same_rows(
            diff_pulls(table(spark, PULLS_SCHEMA, pulls)),
            [(pull_date, "a", "changed", "name") for pull_date in dates[1:]],
        )


def test_history_version_spans_date_gaps_and_reverted_value_starts_new_version(spark):
    names_by_day = {1: None, 3: None, 4: "New", 6: None, 7: None}
    pulls_df = table(
        spark,
        PULLS_SCHEMA,
        [
            fetch(day_number, day_number, id="a", name=name)
            for day_number, name in names_by_day.items()
        ],
    )
    assert_same_rows(
        history(pulls_df).select(
            "version_no", "name", "valid_from", "valid_to", "last_seen"
        ),
        [
            (1, None, day(1), day(4), day(3)),
            (2, "New", day(4), day(6), day(4)),
            (3, None, day(6), None, day(7)),
        ],
    )


def test_history_handles_duplicates_ties_and_nulls(spark):
    pulls = [
        fetch(1, 1, id="", country="A/B", state=" ", city="東京"),
        fetch(3, 2, id="", country="a b", city="--"),
        fetch(2, 2, id="", name="Superseded"),
        fetch(4, 1, id="undated", pull_date=None),
        fetch(5, 1, id="continued", pull_date=None),
        fetch(6, 2, id="continued"),
        fetch(7, 3, id="continued"),
        fetch(8, 1, id="renamed", pull_date=None),
        fetch(9, 2, id="renamed", name=""),
        fetch(10, 2, name="No id"),
    ]
    assert_same_rows(
        history(table(spark, PULLS_SCHEMA, pulls * 2)),
        [
            ("", 1, None, None, "a_b", None, "_", day(1), None, day(2)),
            ("undated", 1, None, None, None, None, None, None, None, None),
            ("continued", 1, None, None, None, None, None, day(2), None, day(3)),
            ("renamed", 1, None, None, None, None, None, None, day(2), None),
            ("renamed", 2, "", None, None, None, None, day(2), None, day(2)),
        ],
    )
    assert history(table(spark, PULLS_SCHEMA, [])).isEmpty()


def test_volume_check_flags_drops_over_ten_percent(spark):
    row_counts = {(1, "us"): 10, (2, "us"): 9, (5, "us"): 8, (2, None): 1}
    rows = [
        (day_number, country)
        for (day_number, country), count in row_counts.items()
        for _ in range(count)
    ]
    pulls_df = table(
        spark,
        PULLS_SCHEMA,
        [
            fetch(fetch_id, day_number, country=country)
            for fetch_id, (day_number, country) in enumerate(rows)
        ]
        * 2,
    )
    assert_same_rows(
        check_volume(pulls_df),
        [
            (day(1), "us", 10, None, None, False),
            (day(2), "us", 9, 10, 0.9, False),
            (day(5), "us", 8, 9, 8 / 9, True),
            (day(1), None, 0, None, None, False),
            (day(2), None, 1, 0, None, False),
            (day(5), None, 0, 1, 0.0, True),
        ],
    )


def test_single_pull_has_no_changes(spark):
    pulls_df = table(spark, PULLS_SCHEMA, [fetch(1, 1, id="a")])
    assert (
        diff_pulls(pulls_df).isEmpty()
        and find_count_changes(daily_counts(pulls_df)).isEmpty()
    )
