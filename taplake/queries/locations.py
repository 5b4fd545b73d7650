"""Queries that normalize place names, resolve aliases, correct typos and impute missing states."""

from pyspark.sql import DataFrame, SparkSession

from taplake.catalog import FINEST_GRAIN, LOCATION, TYPE_AND_LOCATION
from taplake.functions.places import (
    folded_any_script_place_key,
    folded_place_key,
    normalize_text,
)
from taplake.operators.aliases import (
    apply_aliases,
    audit_aliases,
    resolve_places,
    standardized_counts,
)
from taplake.operators.counts import count_raw_by, sum_by
from taplake.operators.crosswalk import apply_crosswalk, build_crosswalk
from taplake.operators.locations import (
    find_key_collisions,
    fill_states,
    suggest_city_spellings,
    with_place_keys,
)
from taplake.plans.gold import publish_counts
from taplake.queries.sql_parts import (
    BREWERIES,
    LOCATION_COLUMNS,
    normalized_table_sql,
    folded_any_script_key,
    folded_key,
    key,
    normalized,
    one_edit_apart_sql,
)
from taplake.sources.gold import read_gold
from taplake.sources.storage import new_scratch_path
from taplake.sources.tables import read_table


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "breweries").select("record_id", *LOCATION)


def _read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "location_aliases")


def _aliases_sql(place_key=key) -> str:
    return f"""(
    SELECT *, coalesce(location_field IN ('country', 'state', 'city') AND raw || canonical IS NOT NULL, false) AS usable
    FROM (SELECT alias_id, location_field, {place_key("raw_name")} AS raw, {place_key("canonical_name")} AS canonical
          FROM location_aliases)
    )"""


def _active_aliases_sql(place_key=key) -> str:
    return f"""(
    SELECT * FROM {_aliases_sql(place_key)} WHERE usable
    QUALIFY alias_id = max(alias_id) OVER (PARTITION BY location_field, raw)
    )"""


def _expanded_aliases_sql(place_key=key) -> str:
    return f"""(
    WITH active AS {_active_aliases_sql(place_key)}
    SELECT record_id, brewery_type, coalesce(n.canonical, b.country) AS country,
           coalesce(s.canonical, b.state) AS state, coalesce(c.canonical, b.city) AS city,
           (n.raw IS DISTINCT FROM n.canonical)::INT + (s.raw IS DISTINCT FROM s.canonical)::INT
               + (c.raw IS DISTINCT FROM c.canonical)::INT AS changed_count
    FROM {normalized_table_sql("breweries", place_key)} AS b
    LEFT JOIN active AS n ON n.location_field = 'country' AND n.raw = b.country
    LEFT JOIN active AS s ON s.location_field = 'state' AND s.raw = b.state
    LEFT JOIN active AS c ON c.location_field = 'city' AND c.raw = b.city
    )"""


_SPELLINGS_SQL = f"""(
    SELECT location_field, spelling, {key("spelling")} AS place_name, count(*) AS uses
    FROM (UNPIVOT (SELECT {LOCATION_COLUMNS} FROM breweries) ON {LOCATION_COLUMNS} INTO NAME location_field VALUE spelling)
    WHERE place_name IS NOT NULL GROUP BY ALL
)"""

_PLACES_SQL = f"(SELECT location_field, place_name, sum(uses)::BIGINT AS row_count FROM {_SPELLINGS_SQL} GROUP BY ALL)"


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's location. Blank names remain empty strings here because nothing is written."""
    records = read_table(spark, data_dir, "breweries").select(
        "record_id", "id", "name", *TYPE_AND_LOCATION
    )
    return with_place_keys(records, normalize_text)


NORMALIZE_LOCATIONS_SQL = f"SELECT record_id, id, name, brewery_type, {LOCATION_COLUMNS} FROM {normalized_table_sql('breweries', normalized)}"


def normalize_locations_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's location with accent folding, so accented and unaccented spellings match."""
    return with_place_keys(_read_locations(spark, data_dir), folded_place_key)


NORMALIZE_LOCATIONS_FOLDED_SQL = f"SELECT record_id, {LOCATION_COLUMNS} FROM {normalized_table_sql('breweries', folded_key)}"


def expand_location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace abbreviations and former names in each record's location with canonical names from the alias table."""
    return apply_aliases(
        with_place_keys(_read_locations(spark, data_dir)),
        _read_aliases(spark, data_dir),
    )


EXPAND_LOCATION_ALIASES_SQL = f"SELECT record_id, {LOCATION_COLUMNS}, changed_count FROM {_expanded_aliases_sql()}"


def gold_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts by type and location, merging spelling variants of the same place."""
    gold_path = new_scratch_path(spark, "gold")
    counts = standardized_counts(
        read_table(spark, data_dir, "breweries"), _read_aliases(spark, data_dir)
    )
    publish_counts(counts, gold_path, FINEST_GRAIN, files=None)
    return read_gold(spark, gold_path, FINEST_GRAIN).drop("created_at")


GOLD_STANDARDIZED_SQL = f"""
SELECT brewery_type, {LOCATION_COLUMNS}, count(*) AS brewery_count FROM {_expanded_aliases_sql(folded_key)} GROUP BY ALL
"""


def alias_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alias as active, duplicate, conflicting or invalid, and count the records it matches."""
    return audit_aliases(
        _read_aliases(spark, data_dir), _read_locations(spark, data_dir)
    )


ALIAS_TABLE_CHECK_SQL = f"""
SELECT a.alias_id,
       CASE WHEN NOT a.usable THEN 'invalid' WHEN a.alias_id = active.alias_id THEN 'active'
            WHEN a.canonical = active.canonical THEN 'duplicate' ELSE 'conflict' END AS verdict,
       coalesce(p.row_count, 0) AS matched_rows
FROM {_aliases_sql()} AS a
LEFT JOIN {_active_aliases_sql()} AS active USING (location_field, raw)
LEFT JOIN {_PLACES_SQL} AS p ON a.usable AND p.location_field = a.location_field AND p.place_name = a.raw
"""


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place's alias chain to its final name, flagging cycles."""
    return resolve_places(
        _read_locations(spark, data_dir), _read_aliases(spark, data_dir)
    )


ALIAS_CHAIN_RESOLUTION_SQL = f"""
WITH RECURSIVE steps AS (SELECT * FROM {_active_aliases_sql()} WHERE raw <> canonical),
walk AS (
    SELECT *, [place_name] AS path, false AS looped FROM {_PLACES_SQL}
    UNION ALL
    SELECT walk.location_field, place_name, row_count, list_append(path, canonical), list_contains(path, canonical)
    FROM walk JOIN steps ON steps.location_field = walk.location_field AND raw = path[-1] WHERE NOT looped
)
SELECT location_field, place_name, row_count, CASE WHEN NOT looped THEN path[-1] END AS final_name,
       CASE WHEN NOT looped THEN len(path) - 1 END::INT AS hops, looped AS is_circular
FROM walk QUALIFY len(path) = max(len(path)) OVER (PARTITION BY location_field, place_name)
"""


def location_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions, where multiple raw spellings normalize to the same name."""
    return find_key_collisions(_read_locations(spark, data_dir))


LOCATION_COLLISIONS_SQL = f"""
SELECT location_field, place_name AS normalized_name, count(*) AS spelling_count, sum(uses)::BIGINT AS row_count,
       first(spelling ORDER BY uses DESC, spelling) AS top_spelling, place_name = '_' AS is_unreadable
FROM {_SPELLINGS_SQL} GROUP BY location_field, place_name HAVING count(*) > 1
"""


def city_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: city names at edit distance 1 from a more frequent name in the same state."""
    return suggest_city_spellings(_read_locations(spark, data_dir))


CITY_SPELLING_SUGGESTIONS_SQL = f"""
WITH cities AS (SELECT {LOCATION_COLUMNS}, count(*) AS row_count FROM {BREWERIES} GROUP BY ALL)
SELECT rare.*, common.city AS suggested_city, common.row_count AS suggested_count
FROM cities AS rare JOIN cities AS common USING (country, state)
WHERE common.row_count > rare.row_count AND levenshtein(rare.city, common.city) = 1
QUALIFY row_number() OVER (PARTITION BY country, state, rare.city ORDER BY common.row_count DESC, common.city) = 1
"""


def fill_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's location, imputing missing states from other records in the same city."""
    return fill_states(_read_locations(spark, data_dir))


FILL_MISSING_STATES_SQL = f"""
WITH majorities AS (
    SELECT country, city, state AS usual_state FROM {BREWERIES} WHERE state IS NOT NULL
    GROUP BY {LOCATION_COLUMNS} QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY country, city)
)
SELECT record_id, country, coalesce(b.state, usual_state) AS state, city,
       b.state IS NULL AND usual_state IS NOT NULL AS was_filled
FROM {BREWERIES} AS b LEFT JOIN majorities USING (country, city)
"""


def location_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to its canonical form by resolving alias chains, correcting typos and imputing states."""
    return build_crosswalk(
        _read_locations(spark, data_dir), _read_aliases(spark, data_dir)
    )


LOCATION_CROSSWALK_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT * FROM {_aliases_sql(folded_any_script_key)} WHERE usable AND '_' NOT IN (raw, canonical)
    QUALIFY alias_id = max(alias_id) OVER (PARTITION BY location_field, raw) AND raw <> canonical
),
walk AS (
    SELECT location_field, raw, canonical FROM steps
    UNION SELECT walk.location_field, walk.raw, steps.canonical
    FROM walk JOIN steps ON steps.location_field = walk.location_field AND steps.raw = walk.canonical
),
ends AS (FROM walk ANTI JOIN steps ON steps.location_field = walk.location_field AND steps.raw = walk.canonical),
expanded AS (
    SELECT b.*, coalesce(n.canonical, country) AS n, coalesce(s.canonical, state) AS s,
           coalesce(c.canonical, city) AS c, coalesce(n.raw, s.raw, c.raw) IS NOT NULL AS has_alias
    FROM (SELECT {LOCATION_COLUMNS}, count(*) AS row_count FROM {normalized_table_sql("breweries", folded_any_script_key)} GROUP BY ALL) AS b
    LEFT JOIN ends AS n ON n.location_field = 'country' AND n.raw = country
    LEFT JOIN ends AS s ON s.location_field = 'state' AND s.raw = state
    LEFT JOIN ends AS c ON c.location_field = 'city' AND c.raw = city
),
cities AS (SELECT n, s, c, sum(row_count) AS uses FROM expanded GROUP BY ALL),
typos AS (
    SELECT n, s, rare.c, common.c AS meant FROM cities AS rare JOIN cities AS common USING (n, s)
    WHERE common.uses >= 10 * rare.uses AND {one_edit_apart_sql("rare.c", "common.c")}
    QUALIFY row_number() OVER (PARTITION BY n, s, rare.c ORDER BY common.uses DESC, common.c) = 1
        AND length(meant) >= 5 AND regexp_extract_all(rare.c, '[0-9]') = regexp_extract_all(meant, '[0-9]')
),
respelled AS (SELECT * REPLACE (coalesce(meant, c) AS c) FROM (FROM expanded LEFT JOIN typos USING (n, s, c))),
majorities AS (
    SELECT n, c, s AS usual_state FROM respelled WHERE s <> '_' AND c <> '_'
    GROUP BY n, s, c QUALIFY 2 * sum(row_count) > sum(sum(row_count)) OVER (PARTITION BY n, c)
)
SELECT {LOCATION_COLUMNS}, row_count, n AS standard_country, coalesce(s, usual_state) AS standard_state, c AS standard_city,
       concat_ws(',', CASE WHEN has_alias THEN 'alias' END, CASE WHEN meant IS NOT NULL THEN 'typo' END,
                 CASE WHEN s IS NULL AND usual_state IS NOT NULL THEN 'state' END) AS repairs
FROM respelled LEFT JOIN majorities USING (n, c)
"""


def gold_repaired_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish counts by type and location with all crosswalk corrections applied, and read them back."""
    gold_path = new_scratch_path(spark, "gold")
    counts = count_raw_by(
        read_table(spark, data_dir, "breweries"),
        TYPE_AND_LOCATION,
        key=folded_any_script_place_key,
    )
    remapped_counts = apply_crosswalk(counts, location_crosswalk(spark, data_dir))
    publish_counts(
        sum_by(remapped_counts, TYPE_AND_LOCATION), gold_path, FINEST_GRAIN, files=None
    )
    return read_gold(spark, gold_path, FINEST_GRAIN).drop("created_at")


GOLD_REPAIRED_LOCATIONS_SQL = f"""
SELECT brewery_type, standard_country AS country, standard_state AS state, standard_city AS city,
       count(*) AS brewery_count
FROM {normalized_table_sql("breweries", folded_any_script_key)} AS b JOIN ({LOCATION_CROSSWALK_SQL}) AS x
ON (b.country, b.state, b.city) IS NOT DISTINCT FROM (x.country, x.state, x.city)
GROUP BY ALL
"""
