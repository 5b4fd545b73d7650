"""Input validation that runs before a job overwrites any data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from taplake.errors import EmptyInputError


def require_rows(df: DataFrame, layer: str) -> None:
    """Raise :class:`EmptyInputError` if ``df`` is empty. The scan stops at the first row."""
    if df.select(lit(1)).first() is None:
        raise EmptyInputError(f"The {layer} input holds no record")
