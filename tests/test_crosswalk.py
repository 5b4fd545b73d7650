from taplake.catalog import LOCATION
from taplake.operators.crosswalk import apply_crosswalk, build_crosswalk
from tests.support import ALIASES_SCHEMA, assert_same_rows, breweries, place, table

STANDARD_COLUMNS = [f"standard_{name}" for name in LOCATION]


def make_crosswalk(spark, location_counts: dict[tuple, int], *aliases: tuple):
    records = [
        place("ur", state, city)
        for (state, city), count in location_counts.items()
        for _ in range(count)
    ]
    alias_table = table(
        spark,
        ALIASES_SCHEMA,
        [(alias_id, *alias) for alias_id, alias in enumerate(aliases)],
    )
    return build_crosswalk(breweries(spark, records), alias_table)


def test_repairs_are_applied_sequentially(spark):
    # Voldan in North reaches ten rows only after alias resolution, and a majority only after typo correction.
    location_counts = {
        ("North", "Völdan"): 6,
        ("N.", "Oldtown"): 4,
        ("N.", "Voldam"): 1,
        ("South", "Voldan"): 10,
    }
    aliases = [
        ("state", "N.", "North"),
        ("city", "Oldtown", "Midtown"),
        ("city", "Midtown", "Völdan"),
    ]
    crosswalk = make_crosswalk(
        spark, {**location_counts, (" ", "Oldtown"): 1}, *aliases
    )

    assert_same_rows(
        crosswalk.select(
            "state", "city", "row_count", *STANDARD_COLUMNS[1:], "repairs"
        ),
        [
            ("north", "voldan", 6, "north", "voldan", ""),
            ("n_", "oldtown", 4, "north", "voldan", "alias"),
            ("n_", "voldam", 1, "north", "voldan", "alias,typo"),
            ("south", "voldan", 10, "south", "voldan", ""),
            (None, "oldtown", 1, "north", "voldan", "alias,state"),
        ],
    )

    records = breweries(
        spark,
        [
            place("ur", None, "oldtown"),
            place("ur", "south", "voldan"),
            place("new", None, None),
        ],
    )
    standardized = apply_crosswalk(records, crosswalk)
    assert standardized.columns == records.columns
    expected = [
        ("ur", "north", "voldan"),
        ("ur", "south", "voldan"),
        ("new", None, None),
    ]
    assert_same_rows(standardized.select(*LOCATION), expected)


def test_ambiguous_locations_are_unchanged(spark):
    too_short = {("a", "Ulm"): 20, ("a", "Elm"): 1}
    numbered = {("a", "Sector 12"): 20, ("a", "Sector 13"): 1}
    too_common = {("a", "Voldan"): 19, ("a", "Veldan"): 2}
    other_state = {
        ("b", "Voldam"): 1,
        ("b", "Ulm"): 20,
        (None, "Ulm"): 1,
        (None, None): 1,
    }
    cyclic_aliases = [("city", "Ulm", "Elm"), ("city", "Elm", "Ulm")]
    crosswalk = make_crosswalk(
        spark, {**too_short, **numbered, **too_common, **other_state}, *cyclic_aliases
    )

    assert [row.repairs for row in crosswalk.collect()] == [""] * 10
    assert_same_rows(crosswalk.select(STANDARD_COLUMNS), crosswalk.select(*LOCATION))


def test_non_latin_locations_stay_distinct_and_repairs_never_map_to_underscore(spark):
    non_latin = {
        ("KROG", "Лесовка"): 10,
        ("KROG", "Лесовко"): 1,
        ("VIM", "東京"): 2,
        (None, "東京"): 1,
    }
    punctuation_cases = {
        ("--", "Voldan"): 3,
        (None, "Voldan"): 1,
        ("X", "?"): 1,
        (None, "??"): 1,
    }
    aliases = [
        ("state", "KROG", "Крогия"),
        ("state", "VIM", "Вимия"),
        ("state", "X", "?"),
        ("state", "*", "North"),
    ]
    assert_same_rows(
        make_crosswalk(spark, non_latin | punctuation_cases, *aliases).select(
            "row_count", *STANDARD_COLUMNS[1:], "repairs"
        ),
        [
            (10, "крогия", "лесовка", "alias"),
            (1, "крогия", "лесовка", "alias,typo"),
            (2, "вимия", "東京", "alias"),
            (1, "вимия", "東京", "state"),
            (3, "_", "voldan", ""),
            (1, None, "voldan", ""),
            (1, "x", "_", ""),
            (1, None, "_", ""),
        ],
    )
