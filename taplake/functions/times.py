"""Run timestamps and UTC date and hour buckets, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400


def resolve_run_time(as_of: datetime | None = None) -> datetime:
    """Return the run timestamp: ``as_of`` if given, otherwise the current UTC time.

    It is resolved once and used as a literal, since ``current_timestamp()`` would differ between
    tables written in the same run.
    """
    return as_of or datetime.now(UTC)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )
