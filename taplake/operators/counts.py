"""Brewery counts at the three gold-layer grains, and the reports derived from them.

Rows are counted once at the finest grain needed, then rolled up to coarser grains. Null keys form their
own group, and rows with duplicate ids are not deduplicated.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from taplake.catalog import COUNT, GRAINS, LOCATION, TYPE, TYPE_AND_LOCATION
from taplake.functions.places import PlaceKey, place_key
from taplake.operators.joins import null_safe_lookup


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = COUNT) -> DataFrame:
    """Count rows grouped by ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def sum_by(counts: DataFrame, keys: Sequence[str], count_col: str = COUNT) -> DataFrame:
    """Roll up counts to the coarser grain defined by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum(count_col).alias(count_col))


def count_raw_by(
    records: DataFrame,
    keys: Sequence[str],
    count_col: str = COUNT,
    key: PlaceKey = place_key,
) -> DataFrame:
    """Count raw records by ``keys``, normalizing any location columns among them.

    Records are pre-aggregated by raw value, so normalization runs once per group rather than once per row.
    """
    normalized = {column: key(col(column)) for column in keys if column in LOCATION}
    return sum_by(
        count_by(records, keys, count_col).withColumns(normalized), keys, count_col
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source in ``label_col``. Missing columns are null."""
    labeled = [
        table.select(lit(name).alias(label_col), "*") for name, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )


def sum_by_grains(
    counts: DataFrame, grains: Mapping[str, Sequence[str]] = GRAINS
) -> DataFrame:
    """Roll up counts to several grains in one aggregation, labeling each row with its ``grain``.

    The grain is derived from the grouping id, because a null key may be a real group or an unused column.
    """
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )

    def grouping_id(grain_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain_keys
        )

    grain = coalesce(
        *[
            when(col("grain") == grouping_id(columns), name)
            for name, columns in grains.items()
        ]
    )
    return (
        counts.groupingSets([list(columns) for columns in grains.values()], *keys)
        .agg(F.grouping_id().alias("grain"), F.sum(COUNT).alias(COUNT))
        .select(grain.alias("grain"), *keys, COUNT)
    )


def location_rollup(counts: DataFrame) -> DataFrame:
    """Return city, state, country and grand totals, each with its share of the parent total."""
    subtotals = sum_by_grains(
        counts, {"city": LOCATION, "state": LOCATION[:2], "country": LOCATION[:1]}
    )
    # Aggregate separately, because a grouping set would produce no grand total row for an empty table.
    grand_total = counts.agg(
        lit("total").alias("grain"), coalesce(F.sum(COUNT), lit(0)).alias(COUNT)
    )
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    grain = col("grain")
    parents = totals.filter(grain != "city").select(
        struct("grain", "country", "state").alias("parent"),
        col(COUNT).alias("parent_count"),
    )
    parent_grain = when(grain == "city", "state").when(grain == "state", "country")
    parent_key = struct(
        parent_grain.when(grain == "country", "total").alias("grain"),
        when(grain.isin("city", "state"), col("country")).alias("country"),
        when(grain == "city", col("state")).alias("state"),
    )
    return null_safe_lookup(
        totals.withColumn("parent", parent_key), parents, ["parent"]
    ).select(
        *totals.columns, (col(COUNT) / col("parent_count")).alias("share_of_parent")
    )


def type_mix(counts: DataFrame) -> DataFrame:
    """Return each type's share within a state and its lift (state share divided by catalog-wide share).

    ``counts`` must have one row per country, state and type.
    """
    state_keys = ("country", "state")
    state_totals = sum_by(counts, state_keys).withColumnRenamed(COUNT, "state_total")
    catalog_total = counts.agg(F.sum(COUNT)).scalar()
    type_shares = sum_by(counts, [TYPE]).select(
        TYPE, (col(COUNT) / catalog_total).alias("catalog_share")
    )
    state_share = col(COUNT) / col("state_total")
    return null_safe_lookup(
        null_safe_lookup(counts, state_totals, state_keys), type_shares, [TYPE]
    ).select(
        *state_keys,
        TYPE,
        COUNT,
        state_share.alias("state_share"),
        (state_share / col("catalog_share")).alias("lift")
    )


def top_cities(counts: DataFrame, per_type: int = 10) -> DataFrame:
    """Return the top ``per_type`` cities by brewery count for each type, given counts by type and location.

    Filtering on the rank lets Spark limit each type to ``per_type`` rows before the shuffle.
    """
    rank_window = Window.partitionBy(TYPE).orderBy(
        desc(COUNT), *[asc_nulls_last(key) for key in LOCATION]
    )
    return (
        counts.filter(col("city").isNotNull())
        .select(
            *TYPE_AND_LOCATION, COUNT, row_number().over(rank_window).alias("city_rank")
        )
        .filter(col("city_rank") <= per_type)
        .select(TYPE, "city_rank", *LOCATION, COUNT)
    )
