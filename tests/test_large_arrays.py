"""Test that split and whole-file reads of large JSON arrays return the same records. Corrupt files are synthetic."""

import gzip
import json

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from taplake.operators.records import RawJson, parse_records, explode_json_records
from taplake.plans.bronze import audit_folder
from taplake.session import session_settings
from taplake.sources.bronze import read_files
from tests.support import assert_same_rows, write_files

EDGE_CASE_RECORDS = [
    {},
    {"name": '\n  {"id": "inside"},\n]'},
    {"name": {"tags": [{}, {"a": []}]}},
    {"city": "東京 🍺"},
]
RECORDS = [
    {"id": str(index), **record} if record else {}
    for index, record in enumerate(EDGE_CASE_RECORDS * 5)
]
INDENTED_JSON = json.dumps(RECORDS, indent=2, ensure_ascii=False)

SPLITTABLE = {
    "indented": INDENTED_JSON,
    "windows": " " + INDENTED_JSON.replace("\n", "\r\n") + "\r\n",
    "one": "[\n  {}]",
}
UNSPLITTABLE = {
    "one line": json.dumps(RECORDS),
    "wider": json.dumps(RECORDS, indent=4),
    "narrower": json.dumps({"id": "a", "name": RECORDS}, indent=1),
    "two in a line": "[\n  {}, {},\n  {}]",
    "none": "[]",
    "cut": INDENTED_JSON[:-40],
    "cut after a comma": "[\n  {},",
    "no opening": INDENTED_JSON[1:],
    "twice": INDENTED_JSON + INDENTED_JSON,
    "early end": "[\n  {}]\n  {},",
    "trailing start": "[\n  {}]\n  {",
    "marked": "\ufeff" + INDENTED_JSON,
    "no comma": "[\n  {}\n  {}]",
    "bad record": '[\n  {},\n  {"id": oops},\n  {}]',
}


@pytest.mark.parametrize("task_bytes", [97, 10**6])
def test_split_reads_match_whole_file_reads(spark, tmp_path, task_bytes):
    folder = write_files(tmp_path, {**SPLITTABLE, **UNSPLITTABLE})
    (tmp_path / "packed.gz").write_bytes(gzip.compress(INDENTED_JSON.encode()))
    whole_files = RawJson.files(read_files(spark, folder))
    expected_records = parse_records(whole_files).collect()
    expected_json = explode_json_records(whole_files).collect()

    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(task_bytes)}
    ):
        splits = read_files(spark, folder, max_whole_bytes=1)
        assert_same_rows(parse_records(RawJson.files(splits)), expected_records)
        assert_same_rows(explode_json_records(RawJson.files(splits)), expected_json)
        assert (
            splits.filter("content != ''").count()
            == 2 * len(RECORDS) + 1 + len(UNSPLITTABLE) + 1
        )


@pytest.mark.parametrize("max_whole_bytes", [1, 10**6])
def test_audit_returns_one_row_per_file_regardless_of_size(
    spark, tmp_path, max_whole_bytes
):
    reversed_json = json.dumps(RECORDS[::-1], indent=2, ensure_ascii=False)
    size = len(INDENTED_JSON.encode())
    files = {
        "a": INDENTED_JSON,
        "b": INDENTED_JSON,
        "c": reversed_json,
        "d": "[\n  {},",
        "e": "",
        "f": "",
    }
    folder = write_files(tmp_path / "a b", files)
    (tmp_path / "a b" / "g.gz").write_bytes(gzip.compress(INDENTED_JSON.encode())[:99])

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        report = audit_folder(spark, folder, max_whole_bytes)
    basename_columns = {
        column: substring_index(column, "/", -1)
        for column in ("source_file", "copy_of")
    }
    assert_same_rows(
        report.withColumns(basename_columns),
        [
            ("a", "ok", 20, size, None),
            ("b", "ok", 20, size, "a"),
            ("c", "ok", 20, size, None),
            ("d", "malformed", 0, 7, None),
            ("e", "empty", 0, 0, None),
            ("f", "empty", 0, 0, "e"),
            ("g.gz", "unreadable", 0, 99, None),
        ],
    )


def test_large_file_is_read_in_parallel_regardless_of_split_boundaries(spark, tmp_path):
    records = [{"id": str(index)} for index in range(8)]
    folder = write_files(
        tmp_path,
        {"raw.json": json.dumps(records, indent=2), "small.json": "[\n  {},\n  {}\n]"},
    )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3"}):
        splits = read_files(spark, folder, max_whole_bytes=100).filter("content != ''")
        rows = splits.select("content", spark_partition_id()).collect()
    assert_same_rows(
        [[str(json.loads(text))] for text, _ in rows],
        [[str(value)] for value in [*records, [{}, {}]]],
    )
    assert len({partition_id for _, partition_id in rows}) == len(rows)
