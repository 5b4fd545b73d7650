"""A null-safe lookup join that handles skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

_JOIN_KEY = "_lookup_key"


def null_safe_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, treating null keys as equal.

    ``lookup`` is usually an aggregate of ``df``. Joining directly on the key columns would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting skewed partitions.
    Wrapping the keys in a struct gives each side its own shuffle. Spark then broadcasts the lookup table
    if it is small at runtime, and otherwise splits each hot key across multiple tasks.
    """
    key_struct = struct(*keys)
    keyed_lookup = lookup.withColumn(_JOIN_KEY, key_struct).drop(*keys)
    # Struct comparisons are slow, so lead with a hash for a sort-merge join to sort on first.
    join_condition = (xxhash64(key_struct) == xxhash64(_JOIN_KEY)) & (
        key_struct == col(_JOIN_KEY)
    )
    return df.join(keyed_lookup, join_condition, how).drop(_JOIN_KEY)
