"""Build and apply a crosswalk from source locations to their most likely standardized form.

All repairs run on the table of distinct locations, where they are cheap and can be reviewed and corrected
before any record changes. Order matters: typo detection compares cities after state aliases are resolved,
and state imputation uses the corrected city spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from taplake.catalog import LOCATION
from taplake.functions.places import UNREADABLE_KEY, folded_any_script_place_key
from taplake.operators.aliases import apply_aliases, flatten_aliases
from taplake.operators.counts import count_raw_by, sum_by
from taplake.operators.joins import null_safe_lookup
from taplake.operators.locations import suggest_spellings_from_counts, majority_states
from taplake.sources.storage import materialize


def build_crosswalk(
    records: DataFrame,
    aliases: DataFrame,
    min_count_ratio: int = 10,
    min_typo_length: int = 5,
) -> DataFrame:
    """Return ``row_count`` and ``standard_`` names per location, normalized with ``folded_any_script_place_key``.

    ``repairs`` lists the steps applied: 'alias' resolves abbreviations and renames transitively, 'typo' maps a
    city to one at edit distance 1 with at least ``min_count_ratio`` times as many rows, and 'state' imputes a
    missing state. Short names are often one edit apart by chance, so a corrected name must have at least
    ``min_typo_length`` characters. Names with no letters or digits are never the source or target of a repair.
    """
    key_fn = folded_any_script_place_key
    counts = count_raw_by(records, LOCATION, "row_count", key_fn).withColumn(
        "typed", struct(*LOCATION)
    )
    valid_aliases = aliases.filter(
        (key_fn(col("raw_name")) != UNREADABLE_KEY)
        & (key_fn(col("canonical_name")) != UNREADABLE_KEY)
    )
    resolved = materialize(
        apply_aliases(counts, flatten_aliases(valid_aliases, key_fn), key_fn),
        "expanded-places",
    )
    corrected = materialize(
        _fix_typos(resolved, min_count_ratio, min_typo_length), "respelled-places"
    )
    repairs = {
        "alias": col("changed_count") > 0,
        "typo": col("is_respelled"),
        "state": col("is_filled"),
    }
    return _impute_states(corrected).select(
        "typed.*",
        "row_count",
        *[col(name).alias(f"standard_{name}") for name in LOCATION],
        concat_ws(
            ",", *[when(was_applied, name) for name, was_applied in repairs.items()]
        ).alias("repairs"),
    )


def apply_crosswalk(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Standardize locations already normalized as in :func:`build_crosswalk`. Unmatched locations are unchanged."""
    standard = struct(*[col(f"standard_{name}").alias(name) for name in LOCATION])
    mappings = crosswalk.filter(standard != struct(*LOCATION)).select(
        *LOCATION, standard.alias("_standard")
    )
    location = coalesce("_standard", struct(*LOCATION))
    return (
        null_safe_lookup(df, mappings, LOCATION)
        .withColumns({name: location[name] for name in LOCATION})
        .drop("_standard")
    )


def _fix_typos(
    locations: DataFrame, min_count_ratio: int, min_length: int
) -> DataFrame:
    def extract_digits(column: str) -> Column:
        return regexp_replace(column, "[^0-9]+", "")

    # Digits must match: 'sector_12' and 'sector_13' are distinct locations, however rare one of them is.
    typos = suggest_spellings_from_counts(
        sum_by(locations, LOCATION, "row_count")
    ).filter(
        (col("suggested_count") >= min_count_ratio * col("row_count"))
        & (length("suggested_city") >= min_length)
        & ~lit(UNREADABLE_KEY).isin(col("city"), col("suggested_city"))
        & (extract_digits("city") == extract_digits("suggested_city"))
    )
    return null_safe_lookup(
        locations, typos.select(*LOCATION, "suggested_city"), LOCATION
    ).withColumns(
        {
            "city": coalesce("suggested_city", "city"),
            "is_respelled": col("suggested_city").isNotNull(),
        }
    )


def _impute_states(locations: DataFrame) -> DataFrame:
    valid_locations = locations.filter(
        (col("state") != UNREADABLE_KEY) & (col("city") != UNREADABLE_KEY)
    )
    state_lookup = majority_states(
        sum_by(valid_locations, LOCATION, "row_count")
    ).withColumnRenamed("state", "usual_state")
    is_filled = col("state").isNull() & col("usual_state").isNotNull()
    return null_safe_lookup(locations, state_lookup, ["country", "city"]).withColumns(
        {"state": coalesce("state", "usual_state"), "is_filled": is_filled}
    )
