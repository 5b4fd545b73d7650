"""Tests for raw JSON parsing and schema inference. All malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from taplake.catalog import CORRUPT, RECORD_SCHEMA, select_record_schema
from taplake.operators.raw_fields import infer_field_types, detect_schema_drift
from taplake.operators.records import (
    OTHER_FIELDS,
    RawJson,
    extract_corrupt_records,
    parse_records,
)
from tests.support import assert_same_rows, at, day, table


def files(spark, *contents: str) -> RawJson:
    return RawJson.files(
        table(spark, "file_id long, content string", enumerate(contents))
    )


def lines(spark, *records) -> RawJson:
    payloads = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return RawJson.lines(
        table(spark, "line_id long, payload string", enumerate(payloads))
    )


def test_malformed_file_yields_one_corrupt_row_and_no_partial_records(spark):
    truncated = '[{"id": "a"}, {"id": "b'
    raw = files(
        spark,
        '[{"id": "a"}, {"id": "a"}]',
        '{"id": "b"}',
        truncated,
        "[]",
        " ",
        '["a"]',
    )

    assert_same_rows(
        parse_records(raw, select_record_schema("id")),
        [
            (0, "a", None),
            (0, "a", None),
            (1, "b", None),
            (2, None, truncated),
            (5, None, '["a"]'),
        ],
    )
    assert_same_rows(
        parse_records(raw, select_record_schema("id"), keep_malformed=False),
        [(0, "a"), (0, "a"), (1, "b")],
    )
    assert_same_rows(extract_corrupt_records(raw), [(2, truncated), (5, '["a"]')])


def test_json_line_with_top_level_array_is_corrupt(spark):
    assert_same_rows(
        parse_records(lines(spark, {}, [{}]), select_record_schema("id")),
        [(0, None, None), (1, None, "[{}]")],
    )


def test_string_columns_store_non_string_values_as_json(spark):
    values = [7, 1.5, True, None, [1, "a"], {"b": {}}, "007"]
    parsed_df = parse_records(
        lines(spark, *[{"id": value} for value in values]), select_record_schema("id")
    )
    assert [row.id for row in sorted(parsed_df.collect())] == [
        "7",
        "1.5",
        "true",
        None,
        '[1,"a"]',
        '{"b":{}}',
        "007",
    ]


@pytest.mark.parametrize("quoted_numbers", [True, False])
def test_string_columns_preserve_digits_and_duplicate_keys_do_not_affect_valid_coordinates(
    spark, quoted_numbers
):
    raw = files(
        spark,
        '[{"id": 12345678.5, "longitude": 1.5}, {"id": [1e400], "longitude": {"k": 1, "k": 2}}]',
    )
    parsed_df = parse_records(
        raw, select_record_schema("id", "longitude"), quoted_numbers
    )
    assert_same_rows(
        parsed_df, [(0, "12345678.5", 1.5, None), (0, "[1e400]", None, None)]
    )


@pytest.mark.parametrize("quoted_numbers", [True, False])
def test_invalid_coordinate_becomes_null_without_marking_record_corrupt(
    spark, quoted_numbers
):
    numbers = [12, -0.5, 1e-7, 10**30]
    quoted = ["12.5", "-1e2"]
    invalid = ["unknown", "NaN", " 1", "1d", "0x1", "", True, [1], {"a": 1}, None]
    raw = lines(
        spark,
        *[{"id": "a", "longitude": value} for value in numbers + quoted + invalid]
    )
    rows = sorted(
        parse_records(
            raw, select_record_schema("id", "longitude"), quoted_numbers
        ).collect()
    )

    expected = [float(value) for value in numbers] + [
        float(value) if quoted_numbers else None for value in quoted
    ]
    assert [row.longitude for row in rows] == expected + [None] * len(invalid)
    assert {(row.id, row[CORRUPT]) for row in rows} == {("a", None)}


def test_duplicate_json_keys_keep_last_value(spark):
    raw = lines(spark, '{"id": 1, "id": "b"}')
    assert parse_records(raw).first().id == "b"
    assert_same_rows(infer_field_types(raw), [("id", "string", 1, 1)])


def test_field_names_preserve_quotes_spaces_and_backslashes(spark):
    names = ["", " ", " a", 'a"', '" "', 'a" b', "\\", '\\"', "\\u0022"]
    raw = lines(spark, dict.fromkeys(names, '"7'), '{"b\\u0022 c": "\\u0022"}')
    assert_same_rows(
        infer_field_types(raw), [(name, "string", 1, 1) for name in [*names, 'b" c']]
    )


def test_infers_common_type_for_each_field(spark):
    columns = {
        "bigint": [1, -(2**63), None],
        "double": [1, 2.0, 3],
        "double_by_size": [1, 2**63, 3],
        "boolean": [True, False, None],
        "array": [[], [1], ["a"]],
        "struct": [{}, {"a": 1}, None],
        "string": ["1", "2", "true"],
        "string_by_mix": [1, True, 2],
        "string_by_nulls": [None, None, None],
    }
    raw = lines(
        spark,
        {},
        "{broken",
        *[dict(zip(columns, values)) for values in zip(*columns.values())]
    )
    expected = [
        (name, name.split("_")[0], 3, 3 - values.count(None))
        for name, values in columns.items()
    ]
    assert_same_rows(infer_field_types(raw), expected)


def test_explicit_schema_supports_additional_typed_fields(spark):
    schema = StructType.fromDDL("taps int, is_open boolean, tags array<string>")
    raw = lines(
        spark,
        {"taps": 4, "is_open": True, "tags": ["a"]},
        {"taps": "many", "is_open": [], "tags": 1},
    )
    assert sorted(parse_records(raw, schema, keep_malformed=False).collect()) == [
        (0, 4, True, ["a"]),
        (1, *[None] * 3),
    ]


def test_dynamic_keys_are_collected_losslessly_into_map_column(spark):
    raw = files(
        spark,
        '[{"id": "a", "n": 1.10, "s": "1", "o": {"k": [2.50]}, "": null, "t": 0, "t": "{}"}, {}]',
        "[{",
    )
    parsed_df = parse_records(raw, StructType([RECORD_SCHEMA["id"], OTHER_FIELDS]))
    other_fields = {
        "n": "1.10",
        "s": '"1"',
        "o": '{"k":[2.50]}',
        "": "null",
        "t": '"{}"',
    }
    assert parsed_df.collect() == [
        (0, "a", other_fields, None),
        (0, None, {}, None),
        (1, None, None, "[{"),
    ]


def test_schema_drift_flags_new_fields_and_types_after_first_day(spark):
    rows = [
        (at(1), "junk"),
        (at(2, 23.9), "{}"),
        (at(3), '{"x": "1"}'),
        (at(4), '{"x": "1"}'),
        (at(4), '{"x": 1}'),
    ]
    assert_same_rows(
        detect_schema_drift(
            RawJson.lines(table(spark, "landed_at timestamp, payload string", rows))
        ),
        [
            (day(3), "x", "string", 1, day(3), True),
            (day(4), "x", "string", 1, day(3), False),
            (day(4), "x", "number", 1, day(4), True),
        ],
    )
