import random
import re
from collections import Counter

import pytest

from taplake.llm import queries
from taplake.llm.quality_rules import (
    BASE_POLICY,
    QUALITY_METRICS,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    QualityRule,
    ablate_rules,
    apply_policy,
    build_quality_report,
    filter_by_policy,
)
from tests.llm.corpora import (
    SAMPLE_DIR,
    documents,
    make_edge_case_rows,
    generate_prose,
    get_python_plan_nodes,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_same_rows

TEXTS_BY_KIND = {
    "clean": generate_prose(1, 200),
    "brief": generate_prose(2, 20),
    "tiny": "too few words",
    "looping": generate_prose(3, 30) + " " + generate_prose(3, 30),
    "symbols": generate_prose(4, 100).replace(" ", " | "),
    "spaced": " ".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=100)),
}


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(["a ", "b ", "a\n", "# "], k=n)))
        for n in range(80)
    ]
    rows += [(200, "a a a a a"), (201, "a a a a a a"), (202, "ab c d e f a bc d e f")]
    report = build_quality_report(documents(spark, rows)).select(
        "doc_id", *QUALITY_METRICS
    )
    assert_same_rows(
        report, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    words = [f"w{i}" for i in range(600_000)]
    report = build_quality_report(documents(spark, [(1, " ".join(words + words[:7]))]))
    assert_same_rows(report.select("n_words", "n_repeat_words"), [(600_007, 14)])


def test_all_policy_versions_apply_to_the_same_report(spark):
    report = build_quality_report(documents(spark, enumerate(TEXTS_BY_KIND.values())))
    kinds = list(TEXTS_BY_KIND)

    def get_accepted_kinds(policy):
        return {
            kinds[row.doc_id]
            for row in apply_policy(report, policy).filter("kept").collect()
        }

    assert get_accepted_kinds(BASE_POLICY) == {"clean", "brief", "symbols", "spaced"}
    assert get_accepted_kinds(STANDARD_POLICY) == {"clean", "brief"}
    assert get_accepted_kinds(STRICT_POLICY) == {"clean"}


def test_repetition_and_word_count_thresholds_are_inclusive(spark):
    def make_text(n_unique_words):
        return "aa bb cc dd ee " * 2 + " ".join(f"w{i}" for i in range(n_unique_words))

    rows = [
        (1, make_text(40)),
        (2, make_text(39)),
        (3, "0 1 2 3 4 5 6 7 8 9"),
        (4, "0 1 2 3 4 5 6 7 8"),
    ]
    assert_same_rows(
        filter_by_policy(documents(spark, rows), BASE_POLICY).select("doc_id"),
        [(1,), (3,)],
    )


def test_ablation_matches_toggling_each_rule(spark):
    report = build_quality_report(
        documents(
            spark, make_edge_case_rows() + list(enumerate(TEXTS_BY_KIND.values()))
        )
    )
    rows, expected = report.collect(), []
    for rule in RULES:
        bit, mask = 1 << rule.bit, STANDARD_POLICY.mask
        changed = [
            row
            for row in rows
            if bool(row.failures & mask) != bool(row.failures & (mask ^ bit))
        ]
        n_failed = sum(bool(row.failures & bit) for row in rows)
        expected.append(
            (
                rule.name,
                bool(mask & bit),
                n_failed,
                len(changed),
                sum(row.n_words for row in changed),
            )
        )
    assert_same_rows(ablate_rules(report), expected)
    assert {row.n_failed for row in ablate_rules(report.limit(0)).collect()} == {0}


def test_custom_rules_require_unique_bits(spark):
    docs = documents(spark, [(1, "a"), (2, "a b")])
    rules = [QualityRule(62, "pair", "n_words = 2")]
    assert_same_rows(
        filter_by_policy(docs, Policy(0, 0).extended("pair", rules=rules), rules),
        [(1, "a")],
    )
    with pytest.raises(ValueError, match="bit of its own"):
        build_quality_report(docs, rules * 2)


def test_filter_preserves_rows_and_computes_metrics_once_without_python_udfs(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, TEXTS_BY_KIND["clean"])] * 2 + [(2, None)])
    )
    filtered = filter_by_policy(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, docs.filter("text IS NOT NULL"))
    assert not get_python_plan_nodes(filtered)
    assert (
        filtered._jdf.queryExecution().optimizedPlan().toString().count("array_remove")
        == 1
    )
    assert filter_by_policy(docs.limit(0)).collect() == []


def test_query_matches_reference_sql(spark):
    report = queries.quality_report(spark, SAMPLE_DIR)
    assert_matches_sql(
        report.select(report.columns[:7]), queries.TEXT_MEASUREMENTS_SQL, SAMPLE_DIR
    )
    assert report.filter("base_failed AND kept").isEmpty()
