"""Audit, apply and resolve a user-supplied alias table of abbreviations and renames.

The table has ``alias_id``, ``location_field``, ``raw_name`` and ``canonical_name``. It is maintained manually,
so it may contain blanks, conflicts and cycles. The joins use no broadcast hints: Spark broadcasts the table
when its estimated size is small enough and shuffles it otherwise.
"""

import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from taplake.catalog import LOCATION, TYPE_AND_LOCATION
from taplake.functions.places import PlaceKey, folded_place_key, place_key
from taplake.operators.counts import count_raw_by, sum_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.locations import place_counts
from taplake.operators.versions import get_latest_by_key
from taplake.sources.storage import replace_table, new_scratch_path

_NAME_KEYS = ["location_field", "place_name"]


def _normalize_aliases(aliases: DataFrame, key: PlaceKey) -> DataFrame:
    return aliases.select(
        "alias_id",
        "location_field",
        key(col("raw_name")).alias("place_name"),
        key(col("canonical_name")).alias("canonical_name"),
    )


def _is_valid_alias() -> Column:
    is_location_field = coalesce(col("location_field").isin(*LOCATION), lit(False))
    return (
        is_location_field
        & col("place_name").isNotNull()
        & col("canonical_name").isNotNull()
    )


def get_active_aliases(aliases: DataFrame, key: PlaceKey = place_key) -> DataFrame:
    """Return the latest valid alias for each field and normalized ``place_name``."""
    return get_latest_by_key(
        _normalize_aliases(aliases, key).filter(_is_valid_alias()),
        _NAME_KEYS,
        ["alias_id"],
    )


def apply_aliases(
    df: DataFrame, aliases: DataFrame, key: PlaceKey = place_key
) -> DataFrame:
    """Replace aliased location values without following chains, and count the changes in ``changed_count``.

    ``df`` must already be normalized with ``key``.
    """
    active_aliases = get_active_aliases(aliases, key)
    df = df.withColumn("changed_count", lit(0))
    for field in LOCATION:
        field_aliases = active_aliases.filter(col("location_field") == field)
        lookup = field_aliases.select(col("place_name").alias(field), "canonical_name")
        new_value = coalesce("canonical_name", field)
        changed_count = col("changed_count") + (~new_value.eqNullSafe(col(field))).cast(
            "int"
        )
        df = null_safe_lookup(df, lookup, [field])
        df = df.withColumns({field: new_value, "changed_count": changed_count}).drop(
            "canonical_name"
        )
    return df


def standardized_counts(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count by type and location, folding accents and applying aliases after aggregation rather than per record."""
    counts = count_raw_by(records, TYPE_AND_LOCATION, key=folded_place_key)
    return sum_by(apply_aliases(counts, aliases, folded_place_key), TYPE_AND_LOCATION)


def audit_aliases(aliases: DataFrame, records: DataFrame) -> DataFrame:
    """Return each alias's ``verdict`` and the number of records it matches.

    An alias is invalid, active or superseded by a later one. A superseded alias is reported as a duplicate if
    both have the same canonical name, and as a conflict otherwise.
    """
    active = get_active_aliases(aliases).select(
        *_NAME_KEYS, struct("alias_id", "canonical_name").alias("active")
    )
    joined = null_safe_lookup(
        null_safe_lookup(_normalize_aliases(aliases, place_key), active, _NAME_KEYS),
        place_counts(records),
        _NAME_KEYS,
    )
    verdict = (
        when(~_is_valid_alias(), "invalid")
        .when(col("alias_id") == col("active.alias_id"), "active")
        .when(col("canonical_name") == col("active.canonical_name"), "duplicate")
        .otherwise("conflict")
    )
    matched_rows = coalesce(when(_is_valid_alias(), col("row_count")), lit(0))
    return joined.select(
        "alias_id", verdict.alias("verdict"), matched_rows.alias("matched_rows")
    )


def resolve_alias_chains(aliases: DataFrame, key: PlaceKey = place_key) -> DataFrame:
    """Resolve each aliased name transitively, returning its ``final_name`` and the number of ``hops``.

    Both are null if the chain leads to a cycle. Resolution uses pointer jumping: each iteration self-joins to
    replace every target with that target's own target, doubling the distance covered, and writes to scratch
    storage to truncate the lineage. Once an iteration resolves no new chains, all remaining ones are circular.
    """
    scratch_path = new_scratch_path(aliases.sparkSession, "alias-chains")
    chains = (
        get_active_aliases(aliases, key)
        .filter(col("place_name") != col("canonical_name"))
        .select(
            *_NAME_KEYS,
            col("canonical_name").alias("target"),
            lit(1).cast("long").alias("hops"),
        )
        .withColumn("is_finished", lit(False))
    )
    prev_finished_count = 0
    for iteration in itertools.count():
        successors = chains.select(
            "location_field",
            col("place_name").alias("target"),
            struct("target", "hops", "is_finished").alias("onward"),
        )
        extended = null_safe_lookup(
            chains, successors, ["location_field", "target"]
        ).select(
            *_NAME_KEYS,
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.is_finished", lit(True)).alias("is_finished"),
        )
        progress = Observation()
        observed = extended.observe(
            progress,
            count_if("is_finished").alias("finished"),
            count("*").alias("names"),
        )
        chains = replace_table(observed, f"{scratch_path}/pass-{iteration % 2}")
        if progress.get["finished"] in (prev_finished_count, progress.get["names"]):
            break
        prev_finished_count = progress.get["finished"]

    is_finished = col("is_finished")
    return chains.select(
        *_NAME_KEYS,
        when(is_finished, col("target")).alias("final_name"),
        when(is_finished, col("hops")).cast("int").alias("hops"),
        (~is_finished).alias("is_circular"),
    )


def flatten_aliases(aliases: DataFrame, key: PlaceKey = place_key) -> DataFrame:
    """Return an alias table that maps each name directly to its final name, excluding circular chains."""
    return (
        resolve_alias_chains(aliases, key)
        .filter(~col("is_circular"))
        .select(
            xxhash64(*_NAME_KEYS).alias("alias_id"),
            "location_field",
            col("place_name").alias("raw_name"),
            col("final_name").alias("canonical_name"),
        )
    )


def resolve_places(records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each place name in ``records`` with its row count and resolved final name."""
    has_no_alias = col("is_circular").isNull()
    return null_safe_lookup(
        place_counts(records), resolve_alias_chains(aliases), _NAME_KEYS
    ).withColumns(
        {
            "final_name": when(has_no_alias, col("place_name")).otherwise(
                col("final_name")
            ),
            "hops": when(has_no_alias, 0).otherwise(col("hops")),
            "is_circular": coalesce("is_circular", lit(False)),
        }
    )
