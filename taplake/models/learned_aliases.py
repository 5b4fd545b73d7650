"""Infer an alias table from the records, for catalogs that do not provide one.

Names for the same place tend to share postal codes and grid cells, which serve as blocking keys (anchors).
The most frequent name at an anchor is its leader. A name is an alias of another if that other name is the
leader for a majority of its records, both by postal code and by grid cell. Names are compared only with
leaders, which avoids an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    least,
    length,
    levenshtein,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    rlike,
    struct,
    trim,
    when,
    xxhash64,
)

from taplake.catalog import LOCATION
from taplake.functions.geo import grid_cell, has_valid_coordinates
from taplake.functions.places import (
    any_script_place_key,
    fold_accents,
    is_missing,
    is_unreadable,
)
from taplake.operators.counts import count_by, sum_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.versions import get_latest_by_key
from taplake.sources.storage import materialize

# Input columns used to learn aliases.
EVIDENCE_COLUMNS = (*LOCATION, "postal_code", "longitude", "latitude")

ANCHOR_CELL_DEGREES = 0.25

_NAME_KEYS = ["location_field", "name"]
_ANCHOR_KEYS = ["location_field", "anchor_kind", "anchor"]


def learn_aliases(records: DataFrame, min_support: int = 2) -> DataFrame:
    """Return an alias table compatible with ``apply_aliases``, with support and confidence for each entry.

    ``support`` counts the anchors of the raw name's records (at most two per record) where the canonical
    name is the leader. ``confidence`` is that count as a fraction of all those records' anchors.
    ``alias_kind`` is 'spelling', 'abbreviation' or 'other_name'. The more frequent name is always the
    canonical one, so the table has no cycles. Each name uses its most frequent spelling.
    """
    spellings = materialize(_count_spellings_by_anchor(records), "anchors")
    name_profiles = get_latest_by_key(
        sum_by(spellings, [*_NAME_KEYS, "spelling"], "votes"),
        _NAME_KEYS,
        ["votes", "spelling"],
        votes=F.sum("votes"),
    ).select(*_NAME_KEYS, struct("votes", "spelling").alias("profile"))
    anchor_votes = null_safe_lookup(
        sum_by(spellings, [*_ANCHOR_KEYS, "name"], "votes"), name_profiles, _NAME_KEYS
    )
    leaders = anchor_votes.groupBy(*_ANCHOR_KEYS).agg(
        max_by("profile", struct("votes", "profile")).alias("leader")
    )

    def sum_votes(anchor_kind: int) -> Column:
        return F.sum(when(col("anchor_kind") == anchor_kind, col("votes")).otherwise(0))

    candidates = (
        null_safe_lookup(anchor_votes, leaders, _ANCHOR_KEYS)
        .groupBy("location_field", "profile", "leader")
        .agg(sum_votes(0).alias("by_code"), sum_votes(1).alias("by_cell"))
    )
    support = col("by_code") + col("by_cell")
    best_candidates = get_latest_by_key(
        candidates,
        ["location_field", "profile"],
        [support, "leader"],
        codes=F.sum("by_code"),
        cells=F.sum("by_cell"),
    )
    raw = col("profile.spelling")
    canonical = col("leader.spelling")
    return best_candidates.filter(
        _is_majority("by_code", "codes")
        & _is_majority("by_cell", "cells")
        & (support >= min_support)
        & (col("leader.votes") > col("profile.votes"))
        & ~is_unreadable(raw)
    ).select(
        xxhash64("location_field", raw).alias("alias_id"),
        "location_field",
        raw.alias("raw_name"),
        canonical.alias("canonical_name"),
        _classify_alias(raw, canonical).alias("alias_kind"),
        support.alias("support"),
        (support / col("profile.votes")).alias("confidence"),
    )


def _count_spellings_by_anchor(records: DataFrame) -> DataFrame:
    """Count records by field, spelling and anchor. ``anchor_kind`` is 0 for postal codes and 1 for grid cells."""
    longitude = col("longitude")
    latitude = col("latitude")
    cell = concat_ws(",", *grid_cell(longitude, latitude, ANCHOR_CELL_DEGREES))
    anchors = array(
        trim("postal_code"), when(has_valid_coordinates(longitude, latitude), cell)
    )
    occurrences = (
        records.select(*LOCATION, posexplode(anchors).alias("anchor_kind", "anchor"))
        .filter(col("anchor") != "")
        .unpivot(
            ["anchor_kind", "anchor"], list(LOCATION), "location_field", "spelling"
        )
        .filter(~is_missing(col("spelling")))
    )
    return count_by(occurrences, occurrences.columns, "votes").withColumn(
        "name", any_script_place_key(col("spelling"))
    )


def _is_majority(votes_col: str, total_col: str) -> Column:
    """Return true if the votes exceed half of the total, or if the total is zero."""
    return (col(total_col) == 0) | (2 * col(votes_col) > col(total_col))


def _classify_alias(raw: Column, canonical: Column) -> Column:
    raw_key, canonical_key = (
        replace(any_script_place_key(fold_accents(name)), lit("_"))
        for name in (raw, canonical)
    )
    is_similar = 4 * levenshtein(raw_key, canonical_key) <= least(
        length(canonical_key), lit(7)
    )
    subsequence_regex = concat(lit("^"), regexp_replace(raw_key, "(.)", "[^$1]*+$1"))
    return (
        when(is_similar, "spelling")
        .when(rlike(canonical_key, subsequence_regex), "abbreviation")
        .otherwise("other_name")
    )
