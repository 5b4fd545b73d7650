"""Handle location names that exceed the directory name limit, so that a single record cannot fail a run.

The partition value is a prefix of the name plus its hash. The full location is preserved in an extra column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    left,
    lit,
    octet_length,
    sha2,
    when,
)

from taplake.catalog import FULL_LOCATION, LOCATION

# Name length limit on local file systems and HDFS.
_MAX_FOLDER_NAME_BYTES = 255

# Leaves room for the hash even at four bytes per character.
_TRUNCATED_PREFIX_LENGTH = 40
_TRUNCATED_NAME_PATTERN = "~[0-9a-f]{64}$"


def folder_key(field: str, name: Column) -> Column:
    """Return the partition value for a location name, truncated if too long. Used by both writes and lookups."""
    truncated = concat(
        left(name, lit(_TRUNCATED_PREFIX_LENGTH)), lit("~"), sha2(name, 256)
    )
    return when(_exceeds_name_limit(field, name), truncated).otherwise(name)


def truncate_long_names(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Replace the location columns in ``partition_by`` with partition values that fit the length limit."""
    location_cols = [name for name in partition_by if name in LOCATION]
    has_long_name = reduce(
        or_,
        [_exceeds_name_limit(name, col(name)) for name in location_cols],
        lit(False),
    )
    partition_values = {name: folder_key(name, col(name)) for name in location_cols}
    return df.withColumns(
        {FULL_LOCATION: when(has_long_name, array(*LOCATION)), **partition_values}
    )


def restore_long_names(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Reverse :func:`truncate_long_names` on a scan of the stored table.

    Partitions with truncated names (usually none) are scanned separately. All others keep their partition
    columns unchanged, so location filters still benefit from partition pruning.
    """
    if FULL_LOCATION not in df.columns:
        return df
    location_cols = [name for name in partition_by if name in LOCATION]
    is_truncated = reduce(
        or_,
        [
            col(name).rlike(_TRUNCATED_NAME_PATTERN).eqNullSafe(True)
            for name in location_cols
        ],
        lit(False),
    )
    full_names = {
        name: coalesce(col(FULL_LOCATION)[index], name)
        for index, name in enumerate(LOCATION)
    }
    return (
        df.filter(~is_truncated)
        .union(df.filter(is_truncated).withColumns(full_names))
        .drop(FULL_LOCATION)
    )


def _exceeds_name_limit(field: str, name: Column) -> Column:
    return octet_length(name) > _MAX_FOLDER_NAME_BYTES - len(f"{field}=")
