"""Test SQL-expressible queries against reference SQL results on typical and edge-case tables."""

import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from taplake.operators.records import JSON_KEY
from taplake.queries import bronze, gold, pulls, runs
from taplake.queries.sql_parts import BREWERIES, FILE_RECORDS, LOCATION_COLUMNS
from tests.support import assert_same_rows, to_multiset, run_sql

# These columns vary between runs, so the reference SQL omits them.
TIMESTAMP_COLUMNS = ("created_at", "processed_at")
NONDETERMINISTIC_COLUMNS = (
    *TIMESTAMP_COLUMNS,
    "record_json",
    "file_count",
    "max_file_rows",
)


def test_json_lines_match_source_file_values(spark, data_dir):
    lines = bronze.bronze_to_json_lines(spark, data_dir).collect()
    _, records = run_sql(
        f"SELECT file_id, record_no, record FROM {FILE_RECORDS} WHERE record IS NOT NULL",
        data_dir,
    )

    assert not any(
        "\n" in line.record_json or "\r" in line.record_json for line in lines
    )
    actual = {
        (line.file_id, line.record_no): json.loads(line.record_json) for line in lines
    }
    assert actual == {
        (file_id, record_no): json.loads(record)
        for file_id, record_no, record in records
    }


def _expected_stored_value(value, data_type: DataType):
    """Convert a JSON value to its expected representation in a column of the given type."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        fields = {
            field.metadata.get(JSON_KEY, field.name): field for field in data_type
        }
        assert value.keys() <= fields.keys()
        return Row(
            **{
                field.name: _expected_stored_value(value.get(key), field.dataType)
                for key, field in fields.items()
            }
        )
    if isinstance(data_type, ArrayType):
        return [
            _expected_stored_value(element, data_type.elementType) for element in value
        ]
    if isinstance(data_type, StringType) and not isinstance(value, str):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return float(value) if isinstance(data_type, DoubleType) else value


def test_schema_inference_preserves_all_values(spark, data_dir):
    result = bronze.bronze_read_inferred(spark, data_dir)
    record_schema = result.schema[1:-1]
    _, records = run_sql(
        f"SELECT file_id, coalesce(record, '{{}}'), _corrupt_record FROM {FILE_RECORDS}",
        data_dir,
    )

    expected = [
        (
            file_id,
            *_expected_stored_value(json.loads(record), record_schema),
            corrupt_record,
        )
        for file_id, record, corrupt_record in records
    ]
    assert_same_rows(
        [map(repr, row) for row in result.collect()],
        [map(repr, row) for row in expected],
    )


def test_preview_returns_limited_subset_of_each_table(spark, data_dir):
    preview = runs.layer_preview(spark, data_dir)
    _, records = run_sql(
        f"SELECT record_id, brewery_type, {LOCATION_COLUMNS} FROM {BREWERIES}", data_dir
    )
    _, counts = run_sql(gold.GOLD_COUNTS_SQL, data_dir)
    all_rows = [("silver", *record, None) for record in records]
    all_rows += [(f"gold_{grain}", None, *row) for grain, *row in counts]

    assert not to_multiset(preview) - to_multiset(all_rows)
    row_counts = to_multiset((row[0],) for row in all_rows)
    expected = [
        (layer, min(count, 5 if layer == "silver" else 10))
        for (layer,), count in row_counts.items()
    ]
    assert_same_rows(preview.groupBy("layer").agg(F.count("*")), expected)
