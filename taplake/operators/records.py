"""Parse raw JSON text into typed records."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    map_filter,
    posexplode,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from taplake.catalog import CORRUPT, RECORD_SCHEMA
from taplake.functions.columns import let, quoted
from taplake.functions.json_text import (
    repair_truncated_array,
    is_number,
    mark_numbers,
    extract_marked_number,
    may_contain_fraction,
    object_members,
    parse_objects,
    unmark_numbers,
)
from taplake.sources.large_arrays import CHUNK_COLUMN, add_chunk_numbers

# Field metadata entry for a column's source JSON key, used when it differs from the column name.
JSON_KEY = "json_key"

# Add this field to an explicit schema to capture all undeclared keys, with their values as JSON text.
OTHER_FIELDS = StructField(
    "other_fields", MapType(StringType(), StringType()), metadata={"other_keys": True}
)


@dataclass(frozen=True)
class RawJson:
    """A batch or streaming bronze DataFrame with one JSON document per row, plus source metadata columns.

    A file contains one object or an array of objects, and a line contains one object. Blank text has no
    records. Any other document is treated as entirely malformed, so a truncated array yields no records.
    """

    rows: DataFrame
    column: str
    allow_array: bool

    @classmethod
    def files(cls, df: DataFrame, column: str = "content") -> "RawJson":
        return cls(df, column, allow_array=True)

    @classmethod
    def lines(cls, df: DataFrame, column: str = "payload") -> "RawJson":
        return cls(df, column, allow_array=False)

    @property
    def text(self) -> Column:
        return col(self.column)

    @property
    def origin(self) -> list[str]:
        return [
            name
            for name in self.rows.columns
            if name not in (self.column, CHUNK_COLUMN)
        ]

    def objects(self, object_type: DataType) -> Column:
        """Parse each row into an array of records, or null if the JSON is malformed."""
        return parse_objects(self.text, object_type, self.allow_array)

    def record_count(self) -> Column:
        """Count each row's records without decoding any fields. The count is null for malformed JSON."""
        return array_size(self.objects(StructType()))


def parse_records(
    raw: RawJson,
    schema: StructType = RECORD_SCHEMA,
    quoted_numbers: bool = True,
    keep_malformed: bool = True,
) -> DataFrame:
    """Parse raw JSON into one row per record, with its source columns and the fields of ``schema``.

    A type mismatch never invalidates a record: string columns get the value's JSON text and other columns
    get null. With ``quoted_numbers``, numeric columns also accept strings such as "12.5". With
    ``keep_malformed``, a malformed document yields one all-null row with its text in ``_corrupt_record``.
    """
    fields_by_key = {
        field.metadata.get(JSON_KEY, field.name): field
        for field in schema
        if field != OTHER_FIELDS
    }
    text = mark_numbers(raw.text)
    if quoted_numbers:
        # Numeric columns need no markers here, and most documents have no other fractions that could lose digits.
        numeric_keys = [
            key
            for key, field in fields_by_key.items()
            if isinstance(field.dataType, FractionalType)
        ]
        text = when(may_contain_fraction(raw.text, numeric_keys), text).otherwise(
            raw.text
        )

    def build_string_schema(names: Iterable[str]) -> StructType:
        return StructType([StructField(name, StringType()) for name in names])

    # Access fields by position because JSON keys are case-sensitive and column names are not.
    positional_schema = build_string_schema(
        f"_{position}" for position in range(len(fields_by_key))
    )
    parsed = parse_objects(
        text, build_string_schema(fields_by_key), raw.allow_array
    ).cast(ArrayType(positional_schema))
    if OTHER_FIELDS in schema:
        parsed = _append_other_fields(parsed, raw, list(fields_by_key))
    if not keep_malformed:
        return _cast_record_fields(
            raw.rows.select(*raw.origin, explode(parsed).alias("_record")),
            schema,
            quoted_numbers,
        )
    # Drop the raw text of valid files before the explode to avoid copying it into every record.
    records = col("_records")
    exploded_df = (
        raw.rows.withColumn("_records", parsed)
        .select(*raw.origin, records, when(records.isNull(), raw.text).alias(CORRUPT))
        .select(
            *raw.origin,
            explode(coalesce(records, array(lit(None)))).alias("_record"),
            CORRUPT,
        )
    )
    return _cast_record_fields(exploded_df, schema, quoted_numbers)


def _cast_record_fields(
    df: DataFrame, schema: StructType, quoted_numbers: bool
) -> DataFrame:
    """Replace ``_record``, a struct of positional string fields, with the typed columns of ``schema``.

    Fields of the same type are cast as one array, which keeps the query plan small even for wide schemas.
    """
    refs_by_type: dict[DataType, list[str]] = {}
    field_exprs = {OTHER_FIELDS.name: f"_record.{OTHER_FIELDS.name}"}
    for position, field in enumerate(
        field for field in schema if field != OTHER_FIELDS
    ):
        field_refs = refs_by_type.setdefault(field.dataType, [])
        field_exprs[field.name] = (
            f"_values{list(refs_by_type).index(field.dataType)}[{len(field_refs)}]"
        )
        field_refs.append(f"_record._{position}")

    def cast_fields(data_type: DataType) -> Column:
        raw_values = expr(f"array({', '.join(refs_by_type[data_type])})")
        return transform(
            raw_values, lambda text: _cast_value(text, data_type, quoted_numbers)
        )

    select_exprs = list(map(quoted, df.columns))
    record_index = df.columns.index("_record")
    select_exprs[record_index : record_index + 1] = [
        f"{field_exprs[name]} AS {quoted(name)}" for name in schema.names
    ]
    arrays = {
        f"_values{index}": cast_fields(data_type)
        for index, data_type in enumerate(refs_by_type)
    }
    typed_df = df.withColumns(arrays).selectExpr(select_exprs)
    metadata = {field.name: field.metadata for field in schema}
    if not any(metadata.values()):
        return typed_df
    return typed_df.to(
        StructType(
            [
                StructField(f.name, f.dataType, metadata=metadata.get(f.name))
                for f in typed_df.schema
            ]
        )
    )


def _append_other_fields(
    records: Column, raw: RawJson, known_keys: list[str]
) -> Column:
    def add_other_fields(record: Column, text: Column) -> Column:
        other_fields = map_filter(
            object_members(text), lambda key, _: ~key.isin(known_keys)
        )
        return record.withField(OTHER_FIELDS.name, other_fields)

    return zip_with(records, raw.objects(StringType()), add_other_fields)


def _cast_value(
    marked_text: Column, data_type: DataType, quoted_numbers: bool
) -> Column:
    if isinstance(data_type, NumericType):
        digits = extract_marked_number(marked_text)
        return (
            when(is_number(marked_text), marked_text).otherwise(digits)
            if quoted_numbers
            else digits
        ).try_cast(data_type)
    if isinstance(data_type, ArrayType | StructType | MapType):
        return from_json(unmark_numbers(marked_text), data_type)
    return unmark_numbers(marked_text).try_cast(data_type)


def extract_corrupt_records(raw: RawJson) -> DataFrame:
    """Return the source columns of each malformed document, with its text in ``_corrupt_record``."""
    return raw.rows.filter(raw.record_count().isNull()).select(
        *raw.origin, raw.text.alias(CORRUPT)
    )


def explode_json_records(raw: RawJson) -> DataFrame:
    """Return one row per record, with its source columns, 1-based position (``record_no``) and single-line JSON."""
    records = posexplode(raw.objects(StringType())).alias("_index", "record")
    record_no = coalesce("_piece_no", col("_index") + 1).cast("int")
    return (
        add_chunk_numbers(raw.rows, "_piece_no")
        .select(*raw.origin, "_piece_no", records)
        .select(*raw.origin, record_no.alias("record_no"), "record")
    )


def salvage(raw: RawJson) -> RawJson:
    """Repair truncated arrays by keeping their complete records, and flag them with ``is_salvaged``.

    This avoids losing every record when a writer crashes near the end of a large file. Valid documents
    and those malformed in any other way are left unchanged.
    """

    def null_if_malformed(text: Column) -> Column:
        return when(
            parse_objects(text, StructType(), raw.allow_array).isNotNull(), text
        )

    repaired_text = when(
        raw.record_count().isNull(),
        let(repair_truncated_array(raw.text), null_if_malformed),
    )
    updated_cols = {
        raw.column: coalesce("_closed", raw.text),
        "is_salvaged": col("_closed").isNotNull(),
    }
    return replace(
        raw,
        rows=raw.rows.withColumn("_closed", repaired_text)
        .withColumns(updated_cols)
        .drop("_closed"),
    )
