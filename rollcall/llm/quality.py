"""Document quality rules, with failures stored as a bitmask. Everything here runs in the JVM.

`compute_quality_metrics` scans the corpus once. Policies, ablations and threshold changes then need
only the metrics table, which holds a few numbers per document. Most thresholds follow Rae et al.,
"Scaling Language Models", 2021, appendix A.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rollcall.functions.columns import build_struct, evaluate_once
from rollcall.llm.batches import sanitized_text
from rollcall.llm.words import SPACE, WORD


class Rule(NamedTuple):
    """A SQL predicate on the metrics. Never reuse a bit, as stored failure masks depend on it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule(3, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(4, "few_real_words", "100 * n_letterless_words > 20 * n_words"),
    Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(7, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "too_long", "n_words > 100000"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    bits = {rule.name: rule.bit for rule in rules}
    return sum(1 << bits[name] for name in set(names))


class QualityPolicy(NamedTuple):
    """Accepts a document that fails no `fatal` rule and at most `tolerated` `minor` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=build_rule_mask(["too_short", "repeated_phrases"]))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=BASE_POLICY.fatal
    | build_rule_mask(["symbol_heavy", "shouting", "few_real_words"]),
    minor=build_rule_mask(
        [
            "repeated_lines",
            "odd_word_length",
            "mostly_bullets",
            "trailing_off",
            "too_long",
        ]
    ),
    tolerated=1,
)


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return `doc_id`, the quality metrics and the `failures` bitmask for each row of `docs`.

    Null text is treated as empty, so it fails `too_short`. Null ids and duplicate rows get no
    special handling, and other columns are ignored. A text of n words costs O(n log n).
    """
    return evaluate_rules(_compute_text_metrics(docs), rules)


def evaluate_rules(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute `failures` from the stored metrics. Rerun this after changing a threshold."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    flags = (when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    return metrics_df.withColumn(
        "failures",
        reduce(lambda mask, bit: mask.bitwiseOR(bit), flags, lit(0).cast("bigint")),
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def ablate_rules(
    metrics_df: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count each rule's failures, and the documents and words `policy` would recover without it.

    `always_with` and `ever_with` are bitmasks of the other rules failed by all, and by any, of the
    rule's failing documents. Both are null if no document fails the rule.
    """
    failures = col("failures")

    def build_rule_stats(rule: Rule) -> Column:
        fails_rule = failures.bitwiseAND(1 << rule.bit) != 0
        other_failures = failures.bitwiseAND(~(1 << rule.bit))
        is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)
        return build_struct(
            rule=lit(rule.name),
            failing_docs=_sum_if(fails_rule, "docs"),
            regained_docs=_sum_if(is_regained, "docs"),
            regained_words=_sum_if(is_regained, "words"),
            always_with=bit_and(when(fails_rule, other_failures)),
            ever_with=bit_or(when(fails_rule, other_failures)),
        )

    stats_df = _aggregate_by_failure_mask(metrics_df).agg(
        array(*map(build_rule_stats, rules)).alias("effects")
    )
    return stats_df.select(inline("effects"))


def compare_policies(
    metrics_df: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words by old and new outcome, to show the impact of a policy change."""
    failures = col("failures")
    outcomes = old.keeps(failures).alias("kept_before"), new.keeps(failures).alias(
        "kept_after"
    )
    totals = F.sum("docs").alias("docs"), F.sum("words").alias("words")
    return _aggregate_by_failure_mask(metrics_df).groupBy(*outcomes).agg(*totals)


def _aggregate_by_failure_mask(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return coalesce(F.sum(when(condition, col(col_name))), lit(0))


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed_df = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .withColumn("words", array_remove(split(text, f"[{SPACE}]"), ""))
        .withColumn("lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("keys", _sorted_window_keys(words))
        .withColumn("windows", _find_candidate_windows(words, col("keys")))
    )

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    letterless_word_pattern = rf"(?<![^{SPACE}])[^\p{{L}}{SPACE}]++(?![^{SPACE}])"
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(text, lit(letterless_word_pattern)),
        "n_bullet_lines": count_matching_lines(rf"^[{SPACE}]*+[-*•‣◦][{SPACE}]"),
        "n_ellipsis_lines": count_matching_lines(rf"(?:\.\.\.|…)[{SPACE}]*+$"),
    }
    metrics = build_struct(
        **{name: count.cast("bigint") for name, count in counts.items()}
    )
    return parsed_df.select("doc_id", evaluate_once(metrics).alias("measured")).select(
        "doc_id", "measured.*"
    )


def _sorted_window_keys(words: Column) -> Column:
    """Return sorted word trigram keys: hash in the high 32 bits, start index in the low 32."""

    def build_key(first_word: Column, start: Column) -> Column:
        return (
            shiftleft(xxhash64(first_word, words[start + 1], words[start + 2]), 32)
            + start
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, build_key))


def _find_candidate_windows(words: Column, keys: Column) -> Column:
    """Return the few trigrams that share a hash, sorted by phrase so duplicates are adjacent."""

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            get(keys, index + offset).bitwiseXOR(key) for offset in (-1, 1)
        )
        return (shiftright(prev_xor, 32) == 0) | (shiftright(next_xor, 32) == 0)

    def build_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return build_struct(
            phrase=concat_ws(" ", *(words[start + i] for i in range(3))), start=start
        )

    return sort_array(transform(F.filter(keys, has_duplicate_hash), build_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["phrase"] == previous["phrase"]) | (
            window["phrase"] == following["phrase"]
        )

    starts = F.filter(windows, is_duplicate)["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))
