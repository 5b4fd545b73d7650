"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def named(name: str) -> Column:
    """Reference a column by its literal name. Names derived from JSON keys may contain dots and backticks."""
    return col(quoted(name))


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
