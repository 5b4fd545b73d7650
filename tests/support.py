"""Helpers for building small tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taplake.catalog import RECORD_SCHEMA

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])

RECORD_FIELDS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
)
BREWERIES_SCHEMA = f"record_id long, {RECORD_FIELDS_DDL}"
PULLS_SCHEMA = f"fetch_id long, pull_date date, fetched_at timestamp, landed_at timestamp, {RECORD_FIELDS_DDL}"
PAGES_SCHEMA = "feed_id long, pull_date date, attempt int, page int, fetched_at timestamp, status int, body string"
ALIASES_SCHEMA = (
    "alias_id long, location_field string, raw_name string, canonical_name string"
)


def day(day_number: int) -> date:
    return date(2025, 1, day_number)


def at(day_number: int, hours: float = 0) -> datetime:
    return datetime(2025, 1, day_number, tzinfo=UTC) + timedelta(hours=hours)


def table(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def breweries(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create a breweries DataFrame with sequential record IDs starting at 1."""
    return table(
        spark,
        BREWERIES_SCHEMA,
        [{"record_id": i, **record} for i, record in enumerate(records, 1)],
    )


def place(country: str | None, state: str | None, city: str | None, **fields) -> dict:
    return {"country": country, "state": state, "city": city, **fields}


def fetch(fetch_id: int, day_number: int, hours: float = 0, **fields) -> dict:
    """Build a pull record whose ``landed_at`` equals ``fetched_at`` unless overridden in ``fields``."""
    times = {
        "pull_date": day(day_number),
        "fetched_at": at(day_number, hours),
        "landed_at": at(day_number, hours),
    }
    return {"fetch_id": fetch_id, **times, **fields}


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / name).write_text(text, encoding="utf-8")
    return str(output_dir)


def list_data_files(data_dir: str | Path) -> set[Path]:
    return set(Path(data_dir).rglob("part-*"))


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return f"{value:.12g}"
    return value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicate counts."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)
