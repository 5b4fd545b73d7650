"""Strict JSON parsing on top of ``from_json``.

Spark's JSON functions stop after the first value and accept some non-standard syntax, so two concatenated
records would parse as one. These expressions require the entire input to be a single JSON value.
"""

import re
import string
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    left,
    length,
    lit,
    ltrim,
    map_entries,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from taplake.functions.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNumLen": str(2**31 - 1),
}

# JSON grammar for numbers and strings.
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Match from the end of the previous match through the next bracket, or numeric value, outside a string literal.
_NEXT_BRACKET_PATTERN = rf'(?s)\G(?:[^"{{}}\[\]]++|{_STRING_PATTERN})*+[{{}}\[\]]'
_NEXT_NUMBER_PATTERN = rf'(?s)\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=[ \t\r\n]*+[,\]}}])'

# Keys of the envelope that wraps the input for parsing. They are random so the input cannot forge the envelope's end.
_ITEMS, _END = (uuid.uuid4().hex[:12] for _ in range(2))

# Prefix for numbers encoded as strings. Also random, to avoid collisions with real string values.
_NUMBER_MARKER = uuid.uuid4().hex[:16]


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse the text as exactly one JSON value of ``data_type``, returning null otherwise.

    The text is wrapped in an envelope before parsing. Trailing content after the first value either
    invalidates the envelope or appears as an extra item.
    """
    envelope_schema = (
        StructType()
        .add(_ITEMS, ArrayType(data_type))
        .add(_END, BooleanType())
        .add("error", StringType())
    )
    envelope = concat(lit(f'{{"{_ITEMS}":['), text, lit(f',null],"{_END}":true}}'))

    def unwrap(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_single_value = (size(items) == 2) & get(items, 1).isNull()
        return when(
            parsed["error"].isNull() & parsed[_END] & is_single_value, get(items, 0)
        )

    return let(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one JSON value of any type; false for null input."""
    is_null_literal = btrim(text, lit(" \t\r\n")).eqNullSafe("null")
    return parse_json_strict(text, StringType()).isNotNull() | is_null_literal


def array_length(text: Column) -> Column:
    """Return the element count if the text is exactly one JSON array, otherwise null."""
    # Objects can be skipped without being decoded. Only arrays with other element types need the second parse.
    return coalesce(
        *[
            array_size(parse_json_strict(text, ArrayType(dtype)))
            for dtype in (StructType(), StringType())
        ]
    )


def is_number(text: Column) -> Column:
    """Return true if the entire text is a JSON number."""
    return text.rlike(rf"\A{_NUMBER_PATTERN}\z")


def mark_numbers(text: Column) -> Column:
    """Encode the numbers in a JSON array or object as marker-prefixed strings, without affecting JSON validity.

    Spark's parser converts fractional numbers to doubles even when reading them as text. Strings keep full precision.
    """
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def may_contain_fraction(text: Column, excluded_keys: Iterable[str]) -> Column:
    """Return false only if all numbers in the text are integers, ignoring the values of ``excluded_keys``."""
    key_pattern = "|".join(map(re.escape, excluded_keys)) or "(?!)"
    return text.rlike(rf'[:,\[](?=[ \t\r\n]*+-?[0-9]++[.eE])(?<!"(?:{key_pattern})":)')


def extract_marked_number(value: Column) -> Column:
    """Extract the numeric literal from a value read as text after :func:`mark_numbers`; null for non-numbers."""
    return when(
        value.startswith(_NUMBER_MARKER), substr(value, lit(len(_NUMBER_MARKER) + 1))
    )


def unmark_numbers(value: Column) -> Column:
    """Restore the original numeric literals in a value read as text after :func:`mark_numbers`."""
    unmarked = regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def tag_strings(text: Column) -> Column:
    """Prefix every string in a JSON text with a space, including keys.

    When read as text, 7 and "7" are indistinguishable. After tagging, the first character identifies the type.
    A space is inserted after every quote; whitespace outside strings is ignored, so JSON validity is unaffected.
    """
    # Unicode-escaped quotes must be tagged too, or untagging would remove a space from the original data.
    normalized = regexp_replace(text, r"(?<!\\)((?:\\\\)*+\\)u0022", '$1"')
    return replace(
        when(text.contains("u0022"), normalized).otherwise(text), lit('"'), lit('" ')
    )


def untag(tagged: Column) -> Column:
    """Restore the original value of a string read after :func:`tag_strings`."""
    return replace(substr(tagged, lit(2)), lit('" '), lit('"'))


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a value read as text after :func:`tag_strings`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def array_elements(text: Column) -> Column:
    """Return each array element as single-line JSON, or null if the text is not exactly one JSON array.

    Numeric literals are preserved verbatim.
    """
    array_type = ArrayType(StringType())

    def restore_quotes(elements: Column) -> Column:
        # The parser unquotes string elements, so identifying them takes a second parse. Skip it in the common
        # case of an array of objects, unless one of its strings could be mistaken for an object.
        has_object_like_string = text.contains('"{') | text.contains('"\\u007')
        all_objects = (
            forall(elements, lambda element: element.startswith("{"))
            & ~has_object_like_string
        )
        restored = zip_with(
            elements, parse_json_strict(tag_strings(text), array_type), _to_json_text
        )
        return transform(
            when(all_objects, elements).otherwise(restored), unmark_numbers
        )

    return let(parse_json_strict(mark_numbers(text), array_type), restore_quotes)


def object_members(text: Column) -> Column:
    """Parse a JSON object into a map of keys to single-line JSON values, preserving numeric literals."""
    members, tagged_members = (
        last_entry_per_key(
            parse_json_strict(encoded_text, MapType(StringType(), StringType()))
        )
        for encoded_text in (mark_numbers(text), tag_strings(text))
    )

    def to_json_entry(member: Column, tagged_member: Column) -> Column:
        return struct(
            member["key"],
            unmark_numbers(_to_json_text(member["value"], tagged_member["value"])),
        )

    return map_from_entries(zip_with(members, tagged_members, to_json_entry))


def last_entry_per_key(members: Column) -> Column:
    """Return the entries of a map parsed from JSON, keeping the last occurrence of each duplicate key."""

    def deduplicate(entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(entries["key"], index + 2, size(entries)), entry["key"]
            )

        has_unique_keys = size(array_distinct(entries["key"])) == size(entries)
        return when(has_unique_keys, entries).otherwise(F.filter(entries, is_last))

    return let(map_entries(members), deduplicate)


def _to_json_text(value: Column, tagged: Column) -> Column:
    quoted = btrim(to_json(array(value)), lit("[]"))
    return when(tagged.startswith(" "), quoted).otherwise(coalesce(value, lit("null")))


def parse_objects(text: Column, object_type: DataType, allow_array: bool) -> Column:
    """Parse the text into an array of objects. Return an empty array for blank text and null for malformed text.

    The text may contain one object or, with ``allow_array``, an array containing only objects. ``object_type``
    is a struct, a map, or a string to return each object as single-line JSON.
    """
    as_text = isinstance(object_type, StringType)
    trimmed = _ltrim_whitespace(text)
    single_object = parse_json_strict(text, object_type)
    if as_text:
        single_object = let(
            parse_json_strict(mark_numbers(text), object_type), unmark_numbers
        )
    parsed = when(trimmed.startswith("{"), array(single_object)).when(
        trimmed == "", array()
    )
    if allow_array:
        elements = (
            array_elements(text)
            if as_text
            else parse_json_strict(text, ArrayType(object_type))
        )
        parsed = parsed.when(trimmed.startswith("["), elements)

    def is_object(item: Column) -> Column:
        return item.startswith("{") if as_text else item.isNotNull()

    return let(parsed, lambda items: when(forall(items, is_object), items))


def repair_truncated_array(text: Column) -> Column:
    """Close a truncated JSON array after its last complete object.

    Return null if the text is not a truncated array or has no complete object. Only bracket depth is
    tracked, so the result still has to be parsed.
    """

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["depth"] + when(
            segment.endswith("{") | segment.endswith("["), 1
        ).otherwise(-1)
        chars_read = state["read"] + length(segment)
        last_object_end = when(
            (depth == 1) & segment.endswith("}"), chars_read
        ).otherwise(state["whole"])
        return struct(
            depth.alias("depth"),
            chars_read.alias("read"),
            last_object_end.alias("whole"),
        )

    def close_array(state: Column) -> Column:
        return when(
            (state["depth"] > 0) & (state["whole"] > 0),
            concat(left(text, state["whole"]), lit("]")),
        )

    initial_state = struct(*[lit(0).alias(name) for name in ("depth", "read", "whole")])
    repaired = aggregate(
        regexp_extract_all(text, lit(_NEXT_BRACKET_PATTERN), 0),
        initial_state,
        update_state,
        close_array,
    )
    return when(_ltrim_whitespace(text).startswith("["), repaired)


def _ltrim_whitespace(text: Column) -> Column:
    return ltrim(text, lit(string.whitespace))
