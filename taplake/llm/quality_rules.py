"""Rule-based quality filtering: text metrics are computed once into a report, and policies are applied as bitmasks.

Each rule is permanently assigned one bit of ``failures``, so a stored report stays valid when policies change.
Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from taplake.functions.columns import let
from taplake.llm.frames import unique_column_name
from taplake.llm.words import WHITESPACE_CHARS, split_words

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 5

# Enough bits to hold any array index.
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRule:
    """A quality check. ``fails`` is a SQL predicate over the text metrics that is true for failing documents."""

    bit: int
    name: str
    fails: str


RULES = (
    QualityRule(0, "few_words", "n_words < 10"),
    QualityRule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "short_words", "word_chars < 2 * n_words"),
    QualityRule(4, "long_words", "word_chars > 12 * n_words"),
    QualityRule(5, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(6, "many_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(7, "short_text", "n_words < 50"),
    QualityRule(8, "long_text", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    mask: int

    def extended(self, *names: str, rules: Sequence[QualityRule] = RULES) -> "Policy":
        """Return the next policy version, which also enforces the named rules."""
        rule_masks = {rule.name: 1 << rule.bit for rule in rules}
        return Policy(
            self.version + 1, self.mask | sum({rule_masks[name] for name in names})
        )

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(0, 0).extended("few_words", "repeated_windows")
STANDARD_POLICY = BASE_POLICY.extended(
    "many_symbols", "short_words", "long_words", "mostly_repeated_lines"
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "many_repeated_lines", "short_text", "long_text"
)


def build_quality_report(
    docs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return one row per document with ``doc_id``, the text metrics and ``failures``, a bitmask of failed rules.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by any five-word window that occurs more than once in the text.

    Metrics cover the full text and take O(n log n) time. Null or empty text gets 0 for every metric, so it fails the
    minimum word count. Rows with null or duplicate ids are processed normally. Empty input produces an empty report.
    """
    result_col = unique_column_name(docs_df, "entry")
    return _with_rule_results(docs_df, result_col, rules).select(
        "doc_id", f"{result_col}.*"
    )


def apply_policy(report_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` used to compute it."""
    return report_df.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs_df: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the original rows that :func:`build_quality_report` and :func:`apply_policy` would keep, without a shuffle."""
    result_col = unique_column_name(docs_df, "entry")
    return (
        _with_rule_results(docs_df, result_col, rules)
        .filter(policy.keeps(col(result_col)["failures"]))
        .drop(result_col)
    )


def ablate_rules(
    report_df: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Summarize the impact of each ``rule`` under a policy, using counts of the report's distinct failure bitmasks.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no other enforced rule,
    and ``words_decided`` is their total word count. These documents would be kept if an ``enforced`` rule were
    disabled, or dropped if an unenforced rule were enabled.
    """
    counts_df = report_df.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def summarize_rule(rule: QualityRule) -> Column:
        rule_mask = 1 << rule.bit

        def sum_matching(count_col: str, mask: int) -> Column:
            return coalesce(
                F.sum(
                    when(col("failures").bitwiseAND(mask) == rule_mask, col(count_col))
                ),
                lit(0),
            )

        return struct(
            lit(rule.name).alias("rule"),
            lit(bool(policy.mask & rule_mask)).alias("enforced"),
            sum_matching("documents", rule_mask).alias("n_failed"),
            sum_matching("documents", policy.mask | rule_mask).alias("n_decided"),
            sum_matching("words", policy.mask | rule_mask).alias("words_decided"),
        )

    return counts_df.agg(array(*map(summarize_rule, rules)).alias("effects")).select(
        inline("effects")
    )


def _with_rule_results(
    docs_df: DataFrame, output_col: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Add a struct of text metrics and the failure bitmask, evaluating rules in isolation from the input columns."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("Every rule needs a bit of its own from 0 to 62")
    failures = lit(0).cast("long")
    for rule in rules:
        failures = failures.bitwiseOR(
            when(expr(rule.fails), 1 << rule.bit).otherwise(0).cast("long")
        )
    # The generator blocks predicate pushdown, so filters do not recompute all metrics for each one they reference.
    metrics_df = docs_df.select(
        struct("*").alias("row"), inline(array(_compute_text_metrics(col("text"))))
    )
    return metrics_df.select(
        "row.*", struct(*QUALITY_METRICS, failures.alias("failures")).alias(output_col)
    )


def _compute_text_metrics(text: Column) -> Column:
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            octet_length(text) - octet_length(regexp_replace(text, "[#*$%&|<>]+", "")),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values, strict=True)
            )
        )

    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Only windows with a duplicate hash are built as strings and compared, to avoid holding five copies of a long text.
    """

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_window_elements(words, start)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = transform(_candidate_repeat_positions(hashes), build_window)
        starts = sort_array(
            _entries_with_duplicate_keys(
                candidates, lambda candidate: candidate["words"]
            )["start"]
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(starts, count_covered_words)
        )

    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(_hash_windows(words), count_from_hashes)
    )


def _window_elements(values: Column, start: Column) -> list[Column]:
    return [
        get(values, start + offset if offset else start)
        for offset in range(REPEAT_WINDOW)
    ]


def _hash_windows(words: Column) -> Column:
    """Hash each sliding window by combining its word hashes, so every word is hashed only once."""

    def combine_hashes(hashes: list[Column]) -> Column:
        return reduce(
            lambda acc, word_hash: shiftleft(acc, 1).bitwiseXOR(word_hash), hashes
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    word_hashes = transform(words, lambda word: xxhash64(word))
    return let(
        word_hashes,
        lambda hashes: transform(
            starts, lambda start: combine_hashes(_window_elements(hashes, start))
        ),
    )


def _candidate_repeat_positions(hashes: Column) -> Column:
    """Return the positions of all duplicate hashes.

    Each hash is truncated and packed with its position into one sort key, so a few false positives are possible.
    """
    entries = transform(
        hashes, lambda value, i: shiftleft(value, _POSITION_BITS).bitwiseOR(i)
    )
    duplicates = _entries_with_duplicate_keys(
        entries, lambda entry: shiftright(entry, _POSITION_BITS)
    )
    return transform(
        duplicates,
        lambda entry: entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int"),
    )


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def equals_neighbour(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, equals_neighbour)

    return let(sort_array(entries), keep_duplicates)
