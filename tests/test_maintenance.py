"""Test silver table maintenance: partition refreshes, upserts and compaction."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from taplake.errors import LakeError
from taplake.plans import maintenance
from taplake.plans.silver import SilverTable, store_silver
from taplake.sources.partitioned import prune_partitions
from taplake.sources.silver import read_silver, scan_silver
from tests.support import (
    PULLS_SCHEMA,
    assert_same_rows,
    breweries,
    list_data_files,
    fetch,
    place,
    table,
)


@pytest.fixture
def silver(tmp_path) -> SilverTable:
    return SilverTable(str(tmp_path / "silver"))


def list_city_files(silver: SilverTable, city: str) -> set:
    return {
        file
        for file in list_data_files(silver.path)
        if file.parent.name == f"city={city}"
    }


def test_refresh_overwrites_only_partitions_present_in_pull(spark, silver):
    initial = [
        fetch(1, 1, city="a"),
        fetch(2, 1, city="b"),
        fetch(3, 1),
        fetch(4, 2, city="B"),
        fetch(5, 1, city="c"),
    ]
    maintenance.refresh_locations(table(spark, PULLS_SCHEMA, initial), silver)
    unchanged_files = list_city_files(silver, "a") | list_city_files(silver, "b")

    latest = table(
        spark,
        PULLS_SCHEMA,
        [fetch(6, 3, city="c"), fetch(6, 3, city="c"), fetch(7, 3, city=" ")],
    )
    for _ in range(2):
        assert maintenance.refresh_locations(latest, silver) == 3
        rows = read_silver(spark, silver.path).select("fetch_id", "city")
        assert_same_rows(rows, [(1, "a"), (4, "b"), (6, "c"), (6, "c"), (7, None)])
    assert len(unchanged_files) == 2 and unchanged_files <= list_data_files(silver.path)


def test_upsert_rewrites_only_affected_partitions(spark, silver):
    initial = [
        {"id": "moves", "city": "a"},
        {"id": "stays", "city": "a"},
        {"id": "apart", "city": "c"},
        {"city": "c"},
    ]
    maintenance.init_keyed_silver(
        breweries(spark, [{"id": "moves", "city": "older"}, *initial]), silver
    )
    unchanged_files = list_city_files(silver, "c")

    pulls = [
        fetch(2, 2, id="moves", city="B"),
        fetch(9, 1, id="moves", city="x"),
        fetch(3, 2, id="new"),
        fetch(4, 2),
    ]
    assert maintenance.upsert_silver(table(spark, PULLS_SCHEMA, pulls), silver) == 2

    assert_same_rows(
        read_silver(spark, silver.path).select("id", "city", "origin"),
        [
            ("moves", "b", "updated"),
            ("stays", "a", "kept"),
            ("apart", "c", "kept"),
            ("new", None, "inserted"),
        ],
    )
    assert list_city_files(silver, "c") == unchanged_files


def test_upsert_creates_table_if_missing(spark, silver):
    for pull_no in (1, 2):
        assert (
            maintenance.upsert_silver(
                table(spark, PULLS_SCHEMA, [fetch(pull_no, pull_no, id="a")]), silver
            )
            == 1
        )
        assert_same_rows(
            read_silver(spark, silver.path).select("fetch_id", "origin"),
            [(pull_no, "inserted")],
        )


def test_upsert_rejects_table_not_keyed_by_id(spark, silver):
    store_silver(breweries(spark, [{"id": "a"}] * 2), silver)
    with pytest.raises(LakeError, match="not kept by brewery id"):
        maintenance.upsert_silver(
            table(spark, PULLS_SCHEMA, [fetch(1, 1, id="a")]), silver
        )


def test_updates_reject_mismatched_partition_columns(spark, silver):
    maintenance.init_keyed_silver(breweries(spark, [{"id": "a"}]), silver)
    files_before = list_data_files(silver.path)
    pulls = table(spark, PULLS_SCHEMA, [fetch(1, 1, id="b")])

    for update in (maintenance.upsert_silver, maintenance.refresh_locations):
        with pytest.raises(LakeError, match="is split by country, state, city"):
            update(pulls, SilverTable(silver.path, partition_by=["country"]))
    assert list_data_files(silver.path) == files_before


def test_pruning_reads_only_requested_partitions(spark, silver):
    store_silver(breweries(spark, [{"city": "a"}, {"city": "b"}, {}]), silver)
    silver_df = scan_silver(spark, silver.path)
    [file] = list_city_files(silver, "b")
    file.write_bytes(b"made-up damage that fails any read")

    partitions = table(
        spark,
        "country string, state string, city string",
        [(None, None, "a"), (None, None, None)],
    )
    assert_same_rows(
        prune_partitions(silver_df, partitions).select("record_id"), [(1,), (3,)]
    )
    assert prune_partitions(silver_df, partitions.limit(0)).isEmpty()


def test_upsert_clears_partition_when_its_last_row_moves(spark, silver):
    maintenance.init_keyed_silver(
        breweries(spark, [{"id": "a", "name": "Old", "city": "x"}, {"id": "b"}]), silver
    )
    unchanged_files = list_data_files(silver.path) - list_city_files(silver, "x")
    maintenance.upsert_silver(
        table(spark, PULLS_SCHEMA, [fetch(1, 1, id="a", city="y")]), silver
    )
    for rows in (read_silver(spark, silver.path), spark.read.parquet(silver.path)):
        assert_same_rows(
            rows.select("id", "name", "city"), [("a", None, "y"), ("b", None, None)]
        )
    assert unchanged_files and unchanged_files <= list_data_files(silver.path)


def test_upsert_retry_recovers_from_failure_before_partition_cleanup(
    spark, silver, monkeypatch
):
    def fail_write(*_):
        raise OSError("a made-up crash")

    maintenance.init_keyed_silver(breweries(spark, [{"id": "a", "city": "x"}]), silver)
    pulls = table(spark, PULLS_SCHEMA, [fetch(1, 1, id="a", city="y")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(maintenance, "write_empty_folders", fail_write)
        maintenance.upsert_silver(pulls, silver)

    assert [maintenance.upsert_silver(pulls, silver) for _ in range(2)] == [1, 0]
    assert_same_rows(
        read_silver(spark, silver.path).select("id", "city", "origin"),
        [("a", "y", "updated")],
    )


@pytest.mark.parametrize(
    "update", [maintenance.upsert_silver, maintenance.refresh_locations]
)
def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, silver, update):
    maintenance.init_keyed_silver(breweries(spark, [{"id": "a", "city": "a"}]), silver)
    update(
        table(spark, PULLS_SCHEMA, [fetch(1, 1, id="b", city="b")]).withColumn(
            "taps", lit(12)
        ),
        silver,
    )
    update(table(spark, PULLS_SCHEMA, [fetch(2, 2, id="c", city="c")]), silver)
    with pytest.raises(LakeError, match="stores taps as int"):
        update(
            table(spark, PULLS_SCHEMA, [fetch(3, 3, id="d", city="d")]).withColumn(
                "taps", lit(0.5)
            ),
            silver,
        )
    assert_same_rows(
        read_silver(spark, silver.path).select("id", "taps"),
        [("a", None), ("b", 12), ("c", None)],
    )


def test_upsert_is_idempotent_and_ignores_stale_records(spark, silver):
    maintenance.init_keyed_silver(breweries(spark, [{"id": "a"}]), silver)
    pulls = table(
        spark, PULLS_SCHEMA, [fetch(5, 2, id="a", name="Newest"), fetch(6, 2, id="b")]
    )
    maintenance.upsert_silver(pulls, silver)
    files_before = list_data_files(silver.path)

    late_pulls = table(
        spark,
        PULLS_SCHEMA,
        [fetch(4, 2, id="a", name="Tied"), fetch(7, 1, id="a", name="Older")],
    )
    assert maintenance.upsert_silver(pulls.union(late_pulls), silver) == 0
    assert list_data_files(silver.path) == files_before

    maintenance.upsert_silver(
        table(spark, PULLS_SCHEMA, [fetch(8, 3, id="b", name="Renamed")]), silver
    )
    rows = read_silver(spark, silver.path).select("id", "name", "origin")
    assert_same_rows(rows, [("a", "Newest", "updated"), ("b", "Renamed", "inserted")])


def test_compaction_limits_file_size_and_count_and_preserves_rows(
    spark, tmp_path, silver
):
    cities = [place("us", "big", "hot")] * 700 + [
        place("us", "big", f"c{index}") for index in range(30)
    ]
    cities += [place("us", None, "x"), place("us", None, None), place(None, None, None)]
    store_silver(breweries(spark, cities).drop("record_id"), silver)
    target = str(tmp_path / "compact")

    maintenance.compact_silver(spark, silver.path, target, max_file_rows=100)

    before = read_silver(spark, silver.path)
    after = read_silver(spark, target)
    assert_same_rows(after.select(before.columns), before)
    layout = maintenance.describe_layout(spark, target).collect()
    assert_same_rows(
        [row[:4] for row in layout],
        [("us", "big", 730, 31), ("us", None, 2, 1), (None, None, 1, 0)],
    )
    assert all(
        row.max_file_rows <= 100
        and row.file_count <= 2 * math.ceil(row.row_count / 100)
        for row in layout
    )
    assert sum(row.file_count for row in layout) == len(list_data_files(target))
    for file in list_data_files(f"{target}/country=us/state=big"):
        cities = pq.ParquetFile(file).read(["city"])["city"].to_pylist()
        assert cities == sorted(cities)


@pytest.mark.parametrize("target", ["silver", "silver/inside", "."])
def test_compaction_rejects_target_overlapping_source(spark, tmp_path, silver, target):
    with pytest.raises(LakeError, match="overlaps"):
        maintenance.compact_silver(spark, silver.path, f"{tmp_path}/{target}")


def test_upsert_and_compaction_preserve_long_partition_values(spark, tmp_path, silver):
    long_name = "n" * 300
    target = str(tmp_path / "compact")
    maintenance.init_keyed_silver(
        breweries(spark, [{"id": "a", "city": "x"}, {"id": "b", "city": "x"}]), silver
    )
    for pull_no, record in enumerate(
        [{"id": "a", "city": long_name}, {"id": "c", "state": long_name}], 1
    ):
        maintenance.upsert_silver(
            table(spark, PULLS_SCHEMA, [fetch(pull_no, pull_no, **record)]), silver
        )
    maintenance.compact_silver(spark, silver.path, target)

    rows = read_silver(spark, target).select("id", "state", "city")
    assert_same_rows(
        rows, [("a", None, long_name), ("b", None, "x"), ("c", long_name, None)]
    )
    layout = maintenance.describe_layout(spark, target)
    assert_same_rows(layout.select("state", "row_count"), [(None, 2), (long_name, 1)])
