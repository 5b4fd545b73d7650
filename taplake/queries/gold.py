"""Queries for the gold count tables and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession

from taplake.catalog import FINEST_GRAIN, GRAINS, LOCATION, TYPE, TYPE_AND_LOCATION
from taplake.functions.places import ANY_SCRIPT_SEPARATORS, any_script_place_key
from taplake.operators.counts import (
    count_raw_by,
    location_rollup,
    union_with_label,
    sum_by_grains,
    top_cities,
    type_mix,
)
from taplake.plans.gold import build_gold, publish_counts
from taplake.queries.silver import stored_catalog
from taplake.queries.sql_parts import (
    BREWERIES,
    LOCATION_COLUMNS,
    normalized_table_sql,
    normalized,
    counts_by_grain_sql,
)
from taplake.sources.gold import read_all_gold, read_gold
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import read_table


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog to silver, build the three gold tables from it, and return their union."""
    gold_path = new_scratch_path(spark, "gold")
    build_gold(spark, stored_catalog(spark, data_dir).path, gold_path)
    return union_with_label(read_all_gold(spark, gold_path), "grain")


def gold_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts for all three gold tables in one scan of the catalog, without writing them."""
    return sum_by_grains(
        count_raw_by(read_table(spark, data_dir, "breweries"), TYPE_AND_LOCATION)
    )


GOLD_COUNTS_SQL = counts_by_grain_sql(BREWERIES)


def _publish_and_read_gold(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    gold_path = new_scratch_path(spark, "gold")
    publish_counts(
        count_raw_by(read_table(spark, data_dir, "breweries"), GRAINS[grain]),
        gold_path,
        grain,
    )
    return read_gold(spark, gold_path, grain)


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of breweries per country, state and city, and read it back."""
    return _publish_and_read_gold(spark, data_dir, "location")


GOLD_BY_LOCATION_SQL = f"SELECT {LOCATION_COLUMNS}, count(*) AS brewery_count FROM {BREWERIES} GROUP BY ALL"


def gold_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of breweries per type, and read it back."""
    return _publish_and_read_gold(spark, data_dir, "type")


GOLD_BY_TYPE_SQL = (
    "SELECT brewery_type, count(*) AS brewery_count FROM breweries GROUP BY ALL"
)


def gold_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of breweries per type and location, and read it back."""
    return _publish_and_read_gold(spark, data_dir, FINEST_GRAIN)


GOLD_BY_TYPE_LOCATION_SQL = f"SELECT brewery_type, {LOCATION_COLUMNS}, count(*) AS brewery_count FROM {BREWERIES} GROUP BY ALL"


def gold_by_location_any_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per location, using keys that keep non-Latin names distinct."""
    return count_raw_by(
        read_table(spark, data_dir, "breweries"), LOCATION, key=any_script_place_key
    )


GOLD_BY_LOCATION_ANY_SCRIPT_SQL = f"""
SELECT {LOCATION_COLUMNS}, count(*) AS brewery_count
FROM {normalized_table_sql("breweries", lambda name: f"nullif({normalized(name, ANY_SCRIPT_SEPARATORS)}, '')")} GROUP BY ALL
"""


def gold_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored counts by type and location to city, state, country and grand totals."""
    return location_rollup(gold_by_type_location(spark, data_dir))


GOLD_LOCATION_ROLLUP_SQL = f"""
WITH places AS {BREWERIES}
SELECT 'city' AS grain, {LOCATION_COLUMNS}, count(*) AS brewery_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS share_of_parent
FROM places GROUP BY {LOCATION_COLUMNS}
UNION ALL
SELECT 'state', country, state, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY country)
FROM places GROUP BY country, state
UNION ALL SELECT 'country', country, NULL, NULL, count(*), count(*) / sum(count(*)) OVER () FROM places GROUP BY country
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), NULL FROM places
"""


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's distribution of brewery types with the overall distribution."""
    return type_mix(
        count_raw_by(
            read_table(spark, data_dir, "breweries"), ["country", "state", TYPE]
        )
    )


TYPE_MIX_BY_STATE_SQL = f"""
SELECT *, brewery_count / sum(brewery_count) OVER (PARTITION BY country, state) AS state_share,
       state_share / (sum(brewery_count) OVER (PARTITION BY brewery_type) / sum(brewery_count) OVER ()) AS lift
FROM (SELECT country, state, brewery_type, count(*) AS brewery_count FROM {BREWERIES} GROUP BY ALL)
"""


def top_cities_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cities by brewery count for each type."""
    return top_cities(
        count_raw_by(read_table(spark, data_dir, "breweries"), TYPE_AND_LOCATION)
    )


TOP_CITIES_BY_TYPE_SQL = f"""
SELECT brewery_type,
       row_number() OVER (PARTITION BY brewery_type
                          ORDER BY brewery_count DESC, country NULLS LAST, state NULLS LAST, city)::INT AS city_rank,
       {LOCATION_COLUMNS}, brewery_count
FROM ({GOLD_BY_TYPE_LOCATION_SQL}) WHERE city IS NOT NULL QUALIFY city_rank <= 10
"""
