"""Approximate aggregations using bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    split,
    when,
    xxhash64,
)

from taplake.catalog import COUNT, LOCATION
from taplake.functions.places import place_key
from taplake.operators.counts import count_raw_by, sum_by_grains

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14


def build_id_sketches(pulls_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of brewery ids per normalized country and pull date."""
    # Hash the id because the sketch ignores empty strings.
    id_hash = when(col("id").isNotNull(), xxhash64("id"))
    return pulls_df.groupBy(
        place_key(col("country")).alias("country"), "pull_date"
    ).agg(hll_sketch_agg(id_hash, _HLL_PRECISION).alias("sketch"))


def estimate_distinct(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct breweries per country and pull date, plus a per-country rollup with a null date."""
    return sketches_df.groupingSets(
        [["country", "pull_date"], ["country"]], "country", "pull_date"
    ).agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimated_breweries"))


def find_hot_locations(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all locations with at least ``min_share`` of the rows, and none with less than half that share.

    Each task emits one frequent-items sketch regardless of location cardinality. The sketch is sized to
    limit the count error to a quarter of ``min_share``, and the threshold is midway between the two bounds.
    """
    max_items_tracked = math.ceil(16 / min_share)
    # Normalized names are never empty and never contain '/', so the concatenation is reversible.
    location = concat_ws(
        "/", *[coalesce(place_key(col(name)), lit("")) for name in LOCATION]
    )
    top_k = call_function(
        "approx_top_k", location, lit(math.ceil(2 / min_share)), lit(max_items_tracked)
    )
    parts = split("item", "/")
    return (
        df.agg(top_k.alias("top"), count("*").alias("total"))
        .select(inline("top"), "total")
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(
            *[
                nullif(parts[index], lit("")).alias(name)
                for index, name in enumerate(LOCATION)
            ],
            col("count").alias("estimated_count"),
        )
    )


def estimate_partition_size_quantiles(df: DataFrame) -> DataFrame:
    """Estimate each country's partition count and row count quantiles for silver partitioned by state or by city."""
    partition_sizes_df = sum_by_grains(
        count_raw_by(df, LOCATION), {"state": LOCATION[:2], "city": LOCATION}
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        COUNT, [percentile / 100 for percentile in percentiles], accuracy=1_000
    )
    return partition_sizes_df.groupBy("country", "grain").agg(
        count("*").alias("folder_count"),
        *[
            quantiles[index].alias(f"p{percentile}_rows")
            for index, percentile in enumerate(percentiles)
        ],
        F.max(COUNT).alias("max_rows"),
    )
