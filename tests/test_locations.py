import random
from collections import Counter

from taplake.operators.locations import (
    find_key_collisions,
    fill_states,
    suggest_city_spellings,
)
from tests.support import assert_same_rows, breweries, place


def test_key_collisions_report_spelling_variants_and_unreadable_keys(spark):
    cities = [
        "St. A",
        "st a",
        "st a",
        "ST-A",
        "ST-A",
        "東京",
        "大阪",
        "alone",
        "alone",
        "",
        " ",
    ]
    assert_same_rows(
        find_key_collisions(
            breweries(spark, [{"city": city} for city in cities] + [{"state": "ALONE"}])
        ),
        [("city", "st_a", 3, 5, "ST-A", False), ("city", "_", 2, 2, "大阪", True)],
    )


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_spelling_suggestions_match_brute_force_comparison(spark):
    rng = random.Random(2)
    prefixes = ["", "", "x" * 61, "y" * 200]
    names = [
        rng.choice(prefixes) + "".join(rng.choices("ab1", k=rng.randint(1, 4)))
        for _ in range(900)
    ]
    rows = [(rng.choice("pq"), name) for name in names]
    records = [place("c", state, city) for state, city in rows] + [
        place("c", None, "a"),
        place("c", "p", None),
    ]

    counts, expected = Counter(rows), []
    for (state, city), count in counts.items():
        more_frequent = [
            (-n, name)
            for (other_state, name), n in counts.items()
            if other_state == state and n > count
        ]
        candidates = [
            candidate
            for candidate in more_frequent
            if is_one_edit_apart(city, candidate[1])
        ]
        if candidates:
            expected.append(
                ("c", state, city, count, min(candidates)[1], -min(candidates)[0])
            )
    assert_same_rows(suggest_city_spellings(breweries(spark, records)), expected)


def test_spelling_suggestions_handle_very_long_names(spark):
    random_name = "".join(random.Random(0).choices("abc", k=100_000))
    uniform_name = "a" * 100_000
    typos = {
        random_name[:50_000] + "x" + random_name[50_001:]: random_name,
        uniform_name[1:]: uniform_name,
    }
    records = breweries(
        spark,
        [
            place("c", "s", city)
            for city in [*typos, random_name, random_name, uniform_name, uniform_name]
        ],
    )
    assert_same_rows(
        suggest_city_spellings(records).select("city", "suggested_city"), typos.items()
    )


def test_missing_state_is_imputed_only_from_strict_majority_in_city(spark):
    with_state = [place("us", state, "clear") for state in "AAb"] + [
        place("us", state, "split") for state in "ab"
    ]
    with_state += [place(None, "a", "clear"), place("us", "a", None)]
    missing_state = [
        place("US", " ", "Clear"),
        place("us", None, "split"),
        place(None, None, "clear"),
        place("us", "", None),
    ]

    filled = fill_states(breweries(spark, missing_state + with_state))

    assert (
        filled.count() == len(missing_state + with_state)
        and filled.filter("was_filled").count() == 1
    )
    assert_same_rows(
        filled.filter("record_id <= 4").select("record_id", "state", "was_filled"),
        [(1, "a", True), (2, None, False), (3, None, False), (4, None, False)],
    )
