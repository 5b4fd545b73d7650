"""Test that the JSON expressions accept exactly what Python's strict parser accepts.

All malformed and adversarial inputs are synthetic.
"""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col
from pyspark.sql.types import StringType, StructType

from taplake.functions.json_text import (
    array_elements,
    array_length,
    is_json,
    parse_objects,
)
from tests.support import table

INVALID_JSON = object()

EDGE_CASE_TEXTS = [
    *[
        "",
        " \t\r\n",
        "null",
        " null ",
        "true",
        "-0",
        "1e5",
        '"text"',
        '""',
        "{}",
        "[]",
        " [ ] ",
        "[{}]",
        "[null]",
    ],
    *[
        "{} {}",
        "{},{}",
        "[],[]",
        "{},",
        "[{},]",
        '{"a":1,}',
        "{}]",
        "[{}]]",
        "[{}] x",
        "null,null",
        ",",
        "1 2",
    ],
    *[
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":Infinity}',
        '{"a":01}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":1}//',
        "/**/{}",
    ],
    *[
        '{"a":"line\nbreak"}',
        '{"a":"\\x"}',
        '{"a":"\\ud83c\\udf7a"}',
        '{"a":tru}',
        "\ufeff{}",
        "\u00a0{}",
        '{"a"',
    ],
    *[
        '["{\\"a\\":1}"]',
        '["\\u007b}"]',
        '[{"a":"{"}]',
        '[{"a":1},"b"]',
        "[[{}]]",
        '[{"a":1},null]',
        '["[]"]',
    ],
    *[
        '{},null],"end":true}',
        '{}],"items":[{}',
        '{"error":1}',
        '[{"a":1e300}]',
        '[{"a":123456789012345678901234}]',
    ],
    *[
        '[1.50,-0.0,"2.5",1E+2]',
        '{"a":0.12345678901234567890123}',
        "[1.]",
        "[1 2]",
        "[-]",
        "[01]",
        "{1:2}",
        "[1e]",
    ],
    *[
        '[{"a\\\\":1.10,"b":"\\":2.20,"}]',
        f'[{{"a":{"9" * 1200}}}]',
        f'{{"a":0.{"3" * 1200}}}',
    ],
]

values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)
objects = st.dictionaries(st.sampled_from(["id", "a", 'q"']), values, max_size=3)


@st.composite
def texts(draw) -> str:
    """Generate JSON text, optionally deleting or replacing one substring."""
    value = draw(objects | st.lists(objects, max_size=3) | values)
    text = json.dumps(
        value, indent=draw(st.sampled_from([None, 2])), ensure_ascii=draw(st.booleans())
    )
    if draw(st.booleans()):
        return text
    start = draw(st.integers(0, len(text)))
    return (
        text[:start]
        + draw(st.text('{}[]",:1 ', max_size=2))
        + text[start + draw(st.sampled_from([0, 1, 999])) :]
    )


def parse_strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return INVALID_JSON


def expected_objects(text: str, allow_array: bool) -> list | None:
    value = parse_strict_json(text)
    if not text.strip(" \t\r\n"):
        return []
    if isinstance(value, dict):
        return [value]
    if (
        allow_array
        and isinstance(value, list)
        and all(isinstance(item, dict) for item in value)
    ):
        return value
    return None


def check(spark, cases: list[str]) -> None:
    text = col("text")
    parsed = table(spark, "text string", [(case,) for case in cases]).select(
        text,
        is_json(text).alias("is_json"),
        array_length(text).alias("length"),
        array_elements(text).alias("elements"),
        parse_objects(text, StringType(), allow_array=True).alias("in_file"),
        parse_objects(text, StringType(), allow_array=False).alias("in_line"),
        array_size(parse_objects(text, StructType(), allow_array=True)).alias(
            "records"
        ),
    )

    def parse_items(items: list[str] | None) -> list | None:
        return items and [parse_strict_json(item) for item in items]

    for row in parsed.collect():
        value = parse_strict_json(row.text)
        expected_in_file = expected_objects(row.text, allow_array=True)
        assert row.is_json == (value is not INVALID_JSON), row
        assert row.length == (len(value) if isinstance(value, list) else None), row
        assert parse_items(row.elements) == (
            value if isinstance(value, list) else None
        ), row
        assert parse_items(row.in_file) == expected_in_file, row
        assert parse_items(row.in_line) == expected_objects(
            row.text, allow_array=False
        ), row
        assert row.records == (
            None if expected_in_file is None else len(expected_in_file)
        ), row


def test_edge_cases_match_strict_parser(spark):
    check(spark, EDGE_CASE_TEXTS)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(texts(), min_size=40, max_size=60))
def test_generated_inputs_match_strict_parser(spark, cases):
    check(spark, [case for case in cases if "\\ud" not in case])


def test_array_elements_preserves_numeric_literals(spark):
    elements = ['{"a":1.50}', '{"a":[1e400,-0]}', "0.12345678901234567890123"]
    df = table(spark, "text string", [(f"[{', '.join(elements)}]",)])
    assert df.select(array_elements(col("text"))).first()[0] == elements


def test_null_is_neither_json_nor_an_array(spark):
    text = col("text")
    row = (
        table(spark, "text string", [(None,)])
        .select(is_json(text), array_length(text), array_elements(text))
        .first()
    )
    assert tuple(row) == (False, None, None)
