from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from taplake.catalog import COUNT, FINEST_GRAIN, GRAINS, TYPE_AND_LOCATION
from taplake.errors import EmptyInputError, MissingInputError
from taplake.operators.counts import (
    count_raw_by,
    location_rollup,
    union_with_label,
    sum_by_grains,
    top_cities,
    type_mix,
)
from taplake.operators.pull_days import find_count_changes, daily_counts
from taplake.plans.gold import (
    apply_count_changes,
    backfill_daily_counts,
    build_gold,
    publish_counts,
    read_daily_counts,
)
from taplake.plans.silver import SilverTable, store_silver
from taplake.sources.gold import gold_table_path, read_all_gold, read_gold
from taplake.sources.tables import read_table
from tests.support import (
    PULLS_SCHEMA,
    assert_same_rows,
    at,
    breweries,
    list_data_files,
    day,
    fetch,
    place,
    table,
    write_files,
)

RECORDS = [
    place("US", "a", "b", brewery_type="micro", id="same"),
    place(" us", "A", "b", brewery_type="micro", id="same"),
    place("us", "a", "b", brewery_type="Micro"),
    place("us", "", "b", brewery_type=""),
    place(None, None, None),
    place(None, " ", None, brewery_type="micro"),
]

EXPECTED_COUNTS = [
    ("type_location", "micro", "us", "a", "b", 2),
    ("type_location", "Micro", "us", "a", "b", 1),
    ("type_location", "", "us", None, "b", 1),
    ("type_location", None, None, None, None, 1),
    ("type_location", "micro", None, None, None, 1),
    ("location", None, "us", "a", "b", 3),
    ("location", None, "us", None, "b", 1),
    ("location", None, None, None, None, 2),
    ("type", "micro", None, None, None, 3),
    ("type", "Micro", None, None, None, 1),
    ("type", "", None, None, None, 1),
    ("type", None, None, None, None, 1),
]


@pytest.fixture
def gold(tmp_path) -> str:
    return str(tmp_path / "gold")


def create_silver_table(spark, tmp_path, records) -> str:
    silver = SilverTable(str(tmp_path / "silver"))
    store_silver(breweries(spark, records), silver)
    return silver.path


def test_build_gold_counts_rows_including_null_groups(spark, tmp_path, gold):
    build_gold(
        spark,
        create_silver_table(spark, tmp_path, [place("gone", "gone", "gone")]),
        gold,
        at(1),
    )
    report = build_gold(
        spark, create_silver_table(spark, tmp_path, RECORDS), gold, at(2)
    )

    assert report.rows == len(RECORDS) and "processed_at" in report.schema.names
    assert_same_rows(
        union_with_label(read_all_gold(spark, gold), "grain"),
        [(*row, at(2)) for row in EXPECTED_COUNTS],
    )
    for grain, keys in GRAINS.items():
        assert len(list_data_files(f"{gold}/breweries_by_{grain}")) == 1
        assert spark.read.parquet(gold_table_path(gold, grain)).columns == [
            *keys,
            COUNT,
            "created_at",
        ]


def test_skipped_files_are_counted_and_logged(spark, tmp_path, gold, caplog):
    silver = create_silver_table(spark, tmp_path, RECORDS)
    assert build_gold(spark, silver, gold).skipped_files == 0

    file = min(list_data_files(silver))
    pq.write_table(
        pq.ParquetFile(file).read()[:0], file.with_name("part-no-rows.parquet")
    )
    # Simulate a corrupt Parquet file.
    file.with_name("part-damaged.parquet").write_bytes(b"not parquet")
    report = build_gold(spark, silver, gold)
    assert (report.rows, report.skipped_files) == (
        len(RECORDS),
        1,
    ) and "part-damaged.parquet" in caplog.text


@pytest.mark.parametrize("row_group", [0, 1])
def test_partially_corrupt_file_is_skipped_entirely_and_logged(
    spark, tmp_path, gold, caplog, row_group
):
    silver = create_silver_table(spark, tmp_path, RECORDS)
    corrupt_file = min(list_data_files(silver)).with_name("part-torn.parquet")
    pq.write_table(
        pa.table({"brewery_type": ["micro"] * 20}), corrupt_file, row_group_size=10
    )
    # Overwrite one data page with invalid bytes, leaving the footer intact.
    page_offset = (
        pq.read_metadata(corrupt_file).row_group(row_group).column(0).data_page_offset
    )
    with corrupt_file.open("r+b") as file:
        file.seek(page_offset)
        file.write(b"\xff" * 16)

    report = build_gold(spark, silver, gold, at(1))
    assert (report.rows, report.skipped_files) == (
        len(RECORDS),
        1,
    ) and corrupt_file.name in caplog.text
    assert_same_rows(
        union_with_label(read_all_gold(spark, gold), "grain"),
        [(*row, at(1)) for row in EXPECTED_COUNTS],
    )


def test_complete_table_is_readable_after_any_write_failure(spark, gold, monkeypatch):
    original_write = DataFrameWriter.parquet

    def publish_and_read(count: int, failing_dir: str | None = None) -> int:
        def write_with_failure(writer, path):
            original_write(writer, path)
            if Path(path).parent.name == failing_dir:
                for file in Path(path).iterdir():
                    file.unlink()
                raise OSError("a made-up crash, after the old files were removed")

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_failure)
        with suppress(OSError):
            publish_counts(
                table(spark, f"brewery_type string, {COUNT} long", [("micro", count)]),
                gold,
                "type",
            )
        return read_gold(spark, gold, "type").first()[COUNT]

    assert [
        publish_and_read(1),
        publish_and_read(2, "_standby"),
        publish_and_read(3, "gold"),
        publish_and_read(4, "gold"),
        publish_and_read(5),
    ] == [1, 1, 3, 3, 5]


def test_single_pass_aggregation_produces_all_three_grains(spark):
    assert_same_rows(
        sum_by_grains(count_raw_by(breweries(spark, RECORDS), TYPE_AND_LOCATION)),
        EXPECTED_COUNTS,
    )


def test_publish_counts_supports_multiple_output_files(spark, gold):
    counts = count_raw_by(breweries(spark, RECORDS), TYPE_AND_LOCATION)
    assert publish_counts(counts, gold, FINEST_GRAIN, files=3) == len(RECORDS)
    assert len(list_data_files(gold)) == 3
    assert publish_counts(counts, gold, FINEST_GRAIN, files=None) == len(RECORDS)


def test_missing_or_empty_silver_fails_before_writing(spark, tmp_path, gold):
    with pytest.raises(MissingInputError):
        build_gold(spark, str(tmp_path / "nowhere"), gold)
    breweries(spark, []).write.parquet(str(tmp_path / "no-rows"))
    # Simulate a table whose only file is corrupt.
    corrupt_silver = write_files(
        tmp_path / "damaged", {"part-0.parquet": "not parquet"}
    )
    for silver in (
        write_files(tmp_path / "no-files", {}),
        str(tmp_path / "no-rows"),
        corrupt_silver,
    ):
        with pytest.raises(EmptyInputError):
            build_gold(spark, silver, gold)
    assert not Path(gold).exists()


def test_rollup_distinguishes_null_groups_from_subtotals(spark):
    assert_same_rows(
        location_rollup(count_raw_by(breweries(spark, RECORDS), TYPE_AND_LOCATION)),
        [
            ("city", "us", "a", "b", 3, 1.0),
            ("city", "us", None, "b", 1, 1.0),
            ("city", None, None, None, 2, 1.0),
            ("state", "us", "a", None, 3, 3 / 4),
            ("state", "us", None, None, 1, 1 / 4),
            ("state", None, None, None, 2, 1.0),
            ("country", "us", None, None, 4, 4 / 6),
            ("country", None, None, None, 2, 2 / 6),
            ("total", None, None, None, 6, None),
        ],
    )


def test_lift_is_ratio_of_state_share_to_overall_share(spark):
    mix = type_mix(
        count_raw_by(breweries(spark, RECORDS), ["country", "state", "brewery_type"])
    )
    assert_same_rows(
        mix.filter("brewery_type = 'micro'").select("state_share", "lift"),
        [(2 / 3, 4 / 3), (0.5, 1.0)],
    )


def test_tied_cities_are_ranked_by_name_with_nulls_last(spark):
    records = [
        place(None, "a", "a"),
        place("z", "z", "z"),
        place("b", "b", "b"),
        *[place("y", "y", "y")] * 2,
    ]
    counts = count_raw_by(
        breweries(spark, records + [place("a", "a", None)] * 3), TYPE_AND_LOCATION
    )
    assert_same_rows(
        top_cities(counts, per_type=3).select("city_rank", "city"),
        [(1, "y"), (2, "b"), (3, "z")],
    )


def test_backfill_overwrites_only_requested_date_partition(spark, gold):
    backfill_daily_counts(
        table(spark, PULLS_SCHEMA, [fetch(1, 1, city="a"), fetch(2, 2, city="a")]), gold
    )
    first_day_files = list_data_files(f"{gold}/pull_date={day(1)}")
    corrected = [
        fetch(1, 1, city="ignored"),
        fetch(2, 2, city="b"),
        fetch(2, 2, city="b"),
        fetch(3, 2, city="B"),
    ]
    backfill_daily_counts(table(spark, PULLS_SCHEMA, corrected), gold, days=[day(2)])

    counts = read_daily_counts(spark, gold).select("pull_date", "city", COUNT)
    assert_same_rows(counts, [(day(1), "a", 1), (day(2), "b", 2)])
    assert list_data_files(f"{gold}/pull_date={day(1)}") == first_day_files


def test_incremental_update_matches_rebuild_from_latest_pull(spark, odd_dir, gold):
    counts = daily_counts(read_table(spark, odd_dir, "brewery_pulls"))
    initial, latest = (
        counts.filter(counts.pull_date == day(day_no)).drop("pull_date")
        for day_no in (2, 9)
    )
    publish_counts(initial, gold, FINEST_GRAIN)

    for _ in range(2):
        apply_count_changes(find_count_changes(counts), gold)
        assert_same_rows(
            read_gold(spark, gold, FINEST_GRAIN).drop("created_at"), latest
        )
