"""Tests for building and reading the silver layer. All corrupt files are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from taplake.catalog import CORRUPT, LOCATION
from taplake.errors import EmptyInputError, MissingInputError
from taplake.functions.places import any_script_place_key, folded_place_key
from taplake.operators.records import RawJson
from taplake.plans.bronze import convert_to_json_lines
from taplake.plans.silver import (
    SilverTable,
    SplitReport,
    build_silver,
    build_silver_with_quarantine,
    validate_and_split_records,
    store_silver,
)
from taplake.sources.bronze import read_files, read_landed, read_lines, unpack_files
from taplake.sources.silver import read_silver, read_state
from tests.support import (
    ALIASES_SCHEMA,
    assert_same_rows,
    at,
    breweries,
    list_data_files,
    place,
    table,
    write_files,
)


@pytest.fixture
def silver(tmp_path) -> SilverTable:
    return SilverTable(str(tmp_path / "silver"))


def create_bronze_folder(spark, tmp_path, files: dict[str, str]) -> RawJson:
    return RawJson.files(read_files(spark, write_files(tmp_path / "bronze", files)))


def read_locations(spark, silver: SilverTable):
    return read_silver(spark, silver.path).select(*LOCATION)


def test_silver_preserves_all_records_and_fields_partitioned_by_location(
    spark, tmp_path, silver
):
    records = [
        place("U.S.", " New York", "007", id="a", taps=12),
        place("U.S.", "", None, id="a", postal_code=501),
    ]
    bronze = create_bronze_folder(
        spark,
        tmp_path,
        {"good.json": json.dumps(records, indent=2), "bad.json": "[{", "no.json": ""},
    )

    assert build_silver(bronze, silver, as_of=at(1)) == 3

    silver_df = read_silver(spark, silver.path)
    assert silver_df.columns[-4:] == ["processed_at", *LOCATION]
    assert_same_rows(
        silver_df.select(
            "id", "taps", "postal_code", CORRUPT, "processed_at", *LOCATION
        ),
        [
            ("a", 12, None, None, at(1), "u_s_", "new_york", "007"),
            ("a", None, "501", None, at(1), "u_s_", None, None),
            (None, None, None, "[{", at(1), None, None, None),
        ],
    )
    assert (
        len(list_data_files(f"{silver.path}/country=u_s_/state=new_york/city=007")) == 1
    )


def test_partition_columns_remain_strings_when_all_numeric_or_all_null(spark, silver):
    store_silver(
        breweries(spark, [place("01", None, "007"), place("1", " ", "1e3")]), silver
    )
    assert read_locations(spark, silver).dtypes == [
        (name, "string") for name in LOCATION
    ]
    assert_same_rows(
        read_locations(spark, silver), [("01", None, "007"), ("1", None, "1e3")]
    )


@pytest.mark.parametrize("more_files", [{}, {"damaged.json.gz": "not gzip"}])
def test_skips_unreadable_bronze_files(spark, tmp_path, silver, more_files):
    bronze = create_bronze_folder(
        spark, tmp_path, {"good.json": '{"id": "a"}', "gone.json": "{}", **more_files}
    )
    (tmp_path / "bronze" / "gone.json").unlink()
    assert build_silver(bronze, silver) == 1


def test_reads_compressed_files_and_subdirectories(spark, tmp_path):
    write_files(
        tmp_path / "day=1", {"plain.json": '{"id": "ä"}', "_SUCCESS": "skipped"}
    )
    assert_same_rows(
        read_files(spark, str(tmp_path)).drop("source_file"), [('{"id": "ä"}',)]
    )

    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"[{}]"))
    assert_same_rows(
        read_files(spark, str(tmp_path)).drop("source_file"),
        [('{"id": "ä"}',), ("[{}]",)],
    )


def test_rerun_replaces_entire_table_even_in_dynamic_overwrite_mode(spark, silver):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store_silver(
            breweries(spark, [place("us", "a", "b"), place("br", "c", "d")]), silver
        )
        files_before = list_data_files(silver.path)
        store_silver(breweries(spark, [place("br", "c", "d")]), silver)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

    assert_same_rows(read_locations(spark, silver), [("br", "c", "d")])
    assert not files_before & list_data_files(silver.path)


@pytest.mark.parametrize(
    "files", [{}, {"a.json": "[]"}, {"a.json": '["a"]', "b.json": "<html>"}]
)
def test_bronze_without_valid_records_raises_and_leaves_silver_unchanged(
    spark, tmp_path, silver, files
):
    store_silver(breweries(spark, [place("us", "a", "b")]), silver)
    files_before = list_data_files(silver.path)

    with pytest.raises(EmptyInputError, match="bronze"):
        build_silver(create_bronze_folder(spark, tmp_path, files), silver)
    with pytest.raises(EmptyInputError):
        store_silver(breweries(spark, []), silver)
    assert list_data_files(silver.path) == files_before


def test_partition_values_exceeding_directory_name_limit_round_trip(spark, tmp_path):
    silver = SilverTable(str(tmp_path / "silver"), any_script_place_key)
    locations = [("us", "a", "b" * length) for length in (250, 251, 5_000)] + [
        ("us", "東" * 84, None),
        (None, "a", "b"),
    ]
    store_silver(breweries(spark, [place(*location) for location in locations]), silver)

    assert_same_rows(read_locations(spark, silver), locations)
    assert len({file.parent for file in list_data_files(silver.path)}) == len(locations)
    assert read_silver(spark, silver.path).columns[-4:] == ["processed_at", *LOCATION]
    assert_same_rows(
        read_state(spark, silver.path, "us", "a").select(*LOCATION), locations[:3]
    )
    assert_same_rows(
        read_state(spark, silver.path, "us", "東" * 84).select(*LOCATION),
        locations[3:4],
    )


def test_long_partition_value_does_not_disable_partition_pruning(spark, silver):
    long_name = "n" * 300
    store_silver(
        breweries(
            spark, [place("us", state, "x") for state in ("tx", long_name, "ny")]
        ),
        silver,
    )
    [unrelated_file] = list_data_files(f"{silver.path}/country=us/state=ny")
    unrelated_file.write_bytes(b"made-up damage that fails any read")

    for state in ("tx", long_name):
        assert_same_rows(
            read_locations(spark, silver).filter(col("state") == state),
            [("us", state, "x")],
        )
        state_df = read_state(spark, silver.path, "us", state)
        assert [row.state for row in state_df.collect()] == [state] and len(
            state_df.inputFiles()
        ) == 1


def test_wide_record_preserves_all_fields(spark, tmp_path, silver):
    record = {f"key{i}": i for i in range(5_001)}
    build_silver(
        create_bronze_folder(spark, tmp_path, {"wide.json": json.dumps(record)}), silver
    )
    [file] = list_data_files(silver.path)
    assert pq.ParquetFile(file).read(list(record)).to_pylist() == [record]


def test_truncated_gzip_json_lines_raises_error_with_filename(spark, tmp_path, silver):
    compressed = gzip.compress(
        "".join(f'{{"id": "{i}"}}\n' for i in range(50_000)).encode()
    )
    bronze_dir = write_files(tmp_path / "bronze", {})
    Path(bronze_dir, "half.jsonl.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises((PySparkException, Py4JJavaError), match="half.jsonl.gz"):
        build_silver_with_quarantine(
            RawJson.lines(read_lines(spark, bronze_dir)),
            silver,
            f"{tmp_path}/quarantine",
        )


def test_failure_during_cleaning_leaves_silver_unchanged(spark, silver):
    records_df = breweries(spark, [place("us", "a", "b")])
    store_silver(records_df, silver)
    failing_expr = raise_error("unreadable input").cast("string")
    with pytest.raises((PySparkException, Py4JJavaError), match="unreadable input"):
        store_silver(records_df.repartition(2).withColumn("name", failing_expr), silver)
    assert_same_rows(read_locations(spark, silver), [("us", "a", "b")])


def test_missing_directory_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="bronze folder does not exist: .*nowhere"
    ):
        read_files(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match="silver"):
        read_silver(spark, str(tmp_path / "nowhere"))


def test_read_silver_rejects_partially_written_table(spark, silver):
    store_silver(breweries(spark, [place("us", "a", "b")]), silver)
    # Simulate a writer that crashed while committing its output files.
    Path(silver.path, "_SUCCESS").unlink()
    Path(silver.path, "_temporary").mkdir()

    with pytest.raises(MissingInputError, match="only partly written"):
        read_silver(spark, silver.path, skip_unreadable=True)
    store_silver(breweries(spark, [place("us", "a", "b")]), silver)
    assert read_silver(spark, silver.path).count() == 1


def test_malformed_lines_can_be_quarantined(spark, tmp_path, silver):
    bronze_dir = write_files(
        tmp_path / "bronze", {"a.jsonl": '{"id": "a"}\n\n{"id": \n{}\n[1]\n'}
    )
    quarantine_path = str(tmp_path / "quarantine")

    report = build_silver_with_quarantine(
        RawJson.lines(read_lines(spark, bronze_dir)), silver, quarantine_path
    )

    assert report == SplitReport(accepted=2, quarantined=2)
    assert_same_rows(read_silver(spark, silver.path).select("id"), [("a",), (None,)])
    assert_same_rows(
        spark.read.parquet(quarantine_path).select(CORRUPT), [('{"id": ',), ("[1]",)]
    )


def test_silver_table_supports_accent_folding_aliases_and_custom_partitioning(
    spark, tmp_path
):
    aliases_df = table(spark, ALIASES_SCHEMA, [(1, "state", "S.P.", "São Paulo")])
    silver = SilverTable(
        str(tmp_path / "silver"), folded_place_key, aliases_df, partition_by=["country"]
    )
    store_silver(
        breweries(spark, [place("BR", "s.p.", "Jaú"), place("BR", "Sao Paulo", "JAU")]),
        silver,
    )

    assert_same_rows(read_locations(spark, silver), [("br", "sao_paulo", "jau")] * 2)
    assert_same_rows(
        read_state(spark, silver.path, "br", "sao_paulo").select("record_id"),
        [(1,), (2,)],
    )
    assert {file.parent.name for file in list_data_files(silver.path)} == {"country=br"}


def test_unicode_partition_values_round_trip(spark, tmp_path):
    silver = SilverTable(str(tmp_path / "silver"), any_script_place_key)
    store_silver(
        breweries(
            spark, [place("日本", "東京", "Ōme"), place("日本", "大阪", "Sakai")]
        ),
        silver,
    )
    assert_same_rows(
        read_state(spark, silver.path, "日本", "東京").select(*LOCATION),
        [("日本", "東京", "ōme")],
    )


def test_read_state_scans_only_matching_partitions(spark, silver):
    records = [
        place("01", "a", "x"),
        place("01", "a", None),
        place("01", "ab", "x"),
        place("01", None, "x"),
    ]
    store_silver(breweries(spark, records), silver)

    state_df = read_state(spark, silver.path, "01", "a")
    assert_same_rows(
        state_df.select("record_id", *LOCATION),
        [(1, "01", "a", "x"), (2, "01", "a", None)],
    )
    assert all("/state=a/" in file for file in state_df.inputFiles())
    assert_same_rows(
        read_state(spark, silver.path, "01", None).select("record_id", "state"),
        [(4, None)],
    )
    for state in ("b", "*", "a/city=x", ""):
        assert read_state(spark, silver.path, "01", state).isEmpty()


@pytest.mark.parametrize("name", ["part-0-first.parquet", "part-99999-last.parquet"])
def test_corrupt_files_are_skipped_only_with_skip_unreadable(spark, silver, name):
    store_silver(breweries(spark, [place("us", "a", "b")] * 3), silver)
    [file] = list_data_files(silver.path)
    file.with_name(name).write_bytes(file.read_bytes()[: file.stat().st_size // 2])

    assert_same_rows(
        read_silver(spark, silver.path, skip_unreadable=True).select("record_id"),
        [(1,), (2,), (3,)],
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_silver(spark, silver.path).collect()


def test_invalid_records_are_quarantined_with_failure_reasons(spark, tmp_path):
    valid_record = place("us", "a", "b", id="a", brewery_type="micro")
    overrides = [
        {"longitude": -180.0, "latitude": 90.0},
        {"id": " ", "brewery_type": ""},
        {"state": " ", "city": "東京"},
        {"longitude": 1.0},
        {"longitude": float("nan"), "latitude": 1.0},
    ]
    accepted_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    records_df = breweries(
        spark, [valid_record, *[valid_record | override for override in overrides]]
    )

    assert validate_and_split_records(
        records_df, accepted_path, quarantine_path
    ) == SplitReport(accepted=2, quarantined=4)
    assert_same_rows(
        spark.read.parquet(accepted_path), records_df.filter("record_id <= 2")
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("record_id", "problems"),
        [
            (3, "missing_id,missing_type"),
            (4, "missing_location,unreadable_location"),
            (5, "bad_coordinates"),
            (6, "bad_coordinates"),
        ],
    )


def test_archived_files_are_restored_byte_for_byte(spark, tmp_path):
    contents = {-1: "", 2: '[\r\n{"name": "🍺"}]\n'}
    output_dir = tmp_path / "with space"
    assert (
        unpack_files(
            table(spark, "file_id long, content string", contents.items()),
            str(output_dir),
        )
        == 2
    )
    assert {
        int(file.stem): file.read_bytes().decode()
        for file in output_dir.rglob("*")
        if file.is_file()
    } == contents


def test_json_lines_conversion_overwrites_output_and_quarantines_malformed_files(
    spark, tmp_path
):
    lines_path = str(tmp_path / "lines")
    rejects_path = str(tmp_path / "rejects")
    for contents in (
        ['[{"old": 1}]', "old junk"],
        ['[\n{"a": null},\n{"b": [1]}]', "[{"],
    ):
        files_df = table(spark, "file_id long, content string", enumerate(contents))
        convert_to_json_lines(RawJson.files(files_df), lines_path, rejects_path)

    landed_df = read_landed(spark, lines_path, "file_id long, record_no int")
    assert_same_rows(landed_df, [(0, 1, '{"a":null}'), (0, 2, '{"b":[1]}')])
    assert_same_rows(spark.read.parquet(rejects_path), [(1, "[{")])
    assert (
        sum(
            len(Path(file).read_text().splitlines())
            for file in list_data_files(lines_path)
        )
        == 2
    )
