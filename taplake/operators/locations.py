"""Normalize locations, detect key collisions and typos, and impute missing states."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    md5,
    posexplode,
    right,
    split,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from taplake.catalog import LOCATION
from taplake.functions.places import UNREADABLE_KEY, PlaceKey, is_missing, place_key
from taplake.operators.counts import count_by, count_raw_by, sum_by
from taplake.operators.joins import null_safe_lookup


def with_place_keys(
    records: DataFrame, key_fn: PlaceKey = place_key, columns: Sequence[str] = LOCATION
) -> DataFrame:
    """Replace the location columns with their normalized keys, leaving other columns unchanged."""
    return records.withColumns({column: key_fn(col(column)) for column in columns})


def spelling_counts(records: DataFrame) -> DataFrame:
    """Count rows per ``location_field`` and raw ``spelling``, and add the normalized ``place_name``."""
    spellings = records.select(*LOCATION).unpivot(
        [], list(LOCATION), "location_field", "spelling"
    )
    counts = count_by(
        spellings.filter(~is_missing(col("spelling"))), spellings.columns, "row_count"
    )
    return counts.withColumn("place_name", place_key(col("spelling")))


def place_counts(records: DataFrame) -> DataFrame:
    """Count rows per ``location_field`` and normalized ``place_name``."""
    return sum_by(
        spelling_counts(records), ["location_field", "place_name"], "row_count"
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Return normalized names shared by multiple raw spellings, each with its most frequent spelling.

    Most collisions are intended. Those flagged ``is_unreadable`` merge unrelated names with no Latin letters.
    """
    return (
        spelling_counts(records)
        .groupBy("location_field", col("place_name").alias("normalized_name"))
        .agg(
            count("*").alias("spelling_count"),
            F.sum("row_count").alias("row_count"),
            F.min(struct(-col("row_count"), "spelling"))["spelling"].alias(
                "top_spelling"
            ),
        )
        .filter(col("spelling_count") > 1)
        .withColumn("is_unreadable", col("normalized_name") == UNREADABLE_KEY)
    )


def suggest_city_spellings(records: DataFrame) -> DataFrame:
    """For each city, suggest the most frequent city in the same state that has more rows and is at edit distance 1."""
    return suggest_spellings_from_counts(count_raw_by(records, LOCATION, "row_count"))


def suggest_spellings_from_counts(counts: DataFrame) -> DataFrame:
    """Suggest spellings as in :func:`suggest_city_spellings`, given the ``row_count`` of each normalized location.

    Each name is expanded into patterns with a wildcard that replaces one character or is inserted between two.
    Two distinct names share a pattern if and only if their edit distance is 1, and a pattern matches at most one
    name per letter of the alphabet, so no candidate is missed however many cities a state has. Patterns are
    matched by rolling hash and each match is verified once, so the cost per name depends only on its length.
    """
    cities = counts.dropna().withColumn("place", unhex(md5(to_json(struct(*LOCATION)))))
    pattern_window = Window.partitionBy("head", "tail", "pattern")
    matches = (
        _build_wildcard_patterns(cities)
        .withColumn(
            "rivals", collect_list(struct("place", "row_count")).over(pattern_window)
        )
        .withColumn(
            "rival",
            explode(
                F.filter(
                    "rivals",
                    lambda candidate: candidate["row_count"] > col("row_count"),
                )
            ),
        )
        .groupBy("place", col("rival.place").alias("rival_place"))
        .agg(F.min(struct("head", "tail")).alias("kept"))
    )
    candidates = cities.select(
        col("place").alias("rival_place"), struct(*LOCATION, "row_count").alias("rival")
    )

    def build_match_key(location: Column) -> Column:
        affixes = left(location["city"], col("kept.head")), right(
            location["city"], col("kept.tail")
        )
        return array(location["country"], location["state"], *affixes)

    best_match = F.min(
        struct((-col("rival.row_count")).alias("minus_count"), "rival.city")
    )
    return (
        matches.join(candidates, "rival_place")
        .join(cities, "place")
        .filter(build_match_key(struct(*LOCATION)) == build_match_key(col("rival")))
        .groupBy(*LOCATION, "row_count")
        .agg(
            best_match["city"].alias("suggested_city"),
            (-best_match["minus_count"]).alias("suggested_count"),
        )
    )


def _build_wildcard_patterns(cities: DataFrame) -> DataFrame:
    """Return each ``place``'s wildcard patterns as a prefix length, a suffix length and a pattern hash."""
    characters = cities.select(
        "place",
        "row_count",
        xxhash64("country", "state").alias("region"),
        length("city").alias("size"),
        "city",
    ).select(
        "place",
        "row_count",
        "region",
        "size",
        posexplode(array_append(split("city", ""), "")),
    )
    prefix_len = col("pos")
    remaining_len = col("size") - col("pos")
    place_window = Window.partitionBy("place")
    prefix_window = place_window.orderBy(prefix_len).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_hash = xxhash64("col", prefix_len)
    reverse_hash = xxhash64("col", remaining_len)
    prefix_hash = coalesce(bit_xor(forward_hash).over(prefix_window), lit(0))
    remaining_hash = (
        bit_xor(reverse_hash)
        .over(place_window)
        .bitwiseXOR(coalesce(bit_xor(reverse_hash).over(prefix_window), lit(0)))
    )

    def build_pattern(suffix_len: Column, suffix_hash: Column) -> Column:
        digest = xxhash64("region", "head_hash", suffix_hash)
        return struct(
            prefix_len.alias("head"), suffix_len.alias("tail"), digest.alias("pattern")
        )

    patterns = array(
        build_pattern(remaining_len, col("rest_hash")),
        build_pattern(remaining_len - 1, col("rest_hash").bitwiseXOR(reverse_hash)),
    )
    hashed = characters.withColumns(
        {"head_hash": prefix_hash, "rest_hash": remaining_hash}
    )
    return hashed.select("place", "row_count", inline(patterns)).filter("tail >= 0")


def majority_states(counts: DataFrame) -> DataFrame:
    """Return the majority ``state`` per country and city, given the ``row_count`` of each normalized location.

    A state must account for more than half of the city's records with a non-null state. Cities without
    a strict majority are omitted.
    """
    majority = when(
        2 * F.max("row_count") > F.sum("row_count"), max_by("state", "row_count")
    )
    return (
        counts.dropna().groupBy("country", "city").agg(majority.alias("state")).dropna()
    )


def fill_states(records: DataFrame) -> DataFrame:
    """Normalize locations and impute missing states with each city's majority state.

    Only records with a missing state are joined.
    """
    state_lookup = majority_states(count_raw_by(records, LOCATION, "row_count"))
    is_state_missing = is_missing(col("state"))
    with_state = with_place_keys(records.filter(~is_state_missing)).withColumn(
        "was_filled", lit(False)
    )
    imputed = null_safe_lookup(
        with_place_keys(records.filter(is_state_missing)).drop("state"),
        state_lookup,
        ["country", "city"],
    )
    return with_state.unionByName(
        imputed.withColumn("was_filled", col("state").isNotNull())
    )
