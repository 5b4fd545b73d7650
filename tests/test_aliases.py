import random

from taplake.catalog import LOCATION
from taplake.operators.aliases import (
    apply_aliases,
    audit_aliases,
    resolve_alias_chains,
    standardized_counts,
)
from taplake.operators.locations import with_place_keys
from tests.support import ALIASES_SCHEMA, assert_same_rows, breweries, place, table


def make_alias_table(spark, *entries: tuple):
    return table(
        spark,
        ALIASES_SCHEMA,
        [(alias_id, *entry) for alias_id, entry in enumerate(entries, 1)],
    )


def test_applies_latest_valid_alias_once_to_matching_field(spark):
    aliases = make_alias_table(
        spark,
        ("state", "N.Y.", "Overruled"),
        ("state", "n y ", "Other"),
        ("state", "n.y.", "New York"),
        ("state", "N.Y.", " "),
        ("state", "New York", "Not Followed"),
        ("City", "N.Y.", "Wrong Field"),
        ("country", "US", "us"),
    )
    records = with_place_keys(
        breweries(spark, [place("US", "N.Y.", "N.Y."), place(None, "N.Y. West", None)])
    )
    assert_same_rows(
        apply_aliases(records, aliases).select(*LOCATION, "changed_count"),
        [("us", "new_york", "n_y_", 1), (None, "n_y_west", None, 0)],
    )


def test_standardized_counts_normalizes_records_and_aliases(spark):
    records = breweries(
        spark, [{"city": name} for name in ("Köln", "KOLN", "Cöln", "Coln")]
    )
    counts = standardized_counts(
        records, make_alias_table(spark, ("city", "Cöln", "Köln"))
    )
    assert_same_rows(counts, [(None, None, None, "koln", 4)])


def test_audit_assigns_status_to_each_alias(spark):
    entries = [
        ("city", "A", "x"),
        ("city", "a", "Y"),
        ("city", " a", "y"),
        ("city", "a", None),
        ("town", "a", "y"),
    ]
    audit = audit_aliases(
        make_alias_table(spark, *entries, ("state", "a", "y")),
        breweries(spark, [{"city": "A"}] * 2),
    )
    expected_valid = [
        (1, "conflict", 2),
        (2, "duplicate", 2),
        (3, "active", 2),
        (6, "active", 0),
    ]
    assert_same_rows(audit, [*expected_valid, (4, "invalid", 0), (5, "invalid", 0)])


def test_chain_resolution_matches_sequential_traversal(spark):
    rng = random.Random(1)
    alias_map = {f"long{i}": f"long{i + 1}" for i in range(150)}
    alias_map |= {f"ring{i}": f"ring{(i + 1) % 64}" for i in range(64)}
    alias_map |= {f"n{i}": f"n{rng.randrange(230)}" for i in range(200)}
    alias_map |= {"tail": "ring5", "self": "self", "toself": "self"}
    chains = resolve_alias_chains(
        make_alias_table(
            spark, *[("city", raw, canonical) for raw, canonical in alias_map.items()]
        )
    )

    alias_map = {
        raw: canonical for raw, canonical in alias_map.items() if raw != canonical
    }

    def follow_chain(name: str) -> tuple:
        seen = set()
        while name in alias_map and name not in seen:
            seen.add(name)
            name = alias_map[name]
        return (None, None, True) if name in seen else (name, len(seen), False)

    assert_same_rows(
        chains, [("city", name, *follow_chain(name)) for name in alias_map]
    )


def test_empty_alias_table_leaves_records_unchanged(spark):
    records = with_place_keys(breweries(spark, [place("a", "b", "c")]))
    assert_same_rows(
        apply_aliases(records, make_alias_table(spark)).drop("changed_count"), records
    )
    assert resolve_alias_chains(make_alias_table(spark)).isEmpty()
