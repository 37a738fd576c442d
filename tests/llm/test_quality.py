from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from rollcall.llm import quality
from rollcall.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    Rule,
    build_rule_mask,
)
from rollcall.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, medium_data):
    return quality.compute_quality_metrics(
        read_corpus_table(spark, medium_data, "documents")
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a a a a"),
        (21, "a b c\na b c\n \n \na b c\r\n<#>"),
        (22, "a b"),
    ]
    metrics_df = quality.compute_quality_metrics(
        with_clashing_columns(documents(spark, rows))
    )
    assert Counter(
        map(tuple, metrics_df.select("doc_id", *MEASUREMENTS).collect())
    ) == Counter((doc_id, *compute_reference_metrics(text)) for doc_id, text in rows)


def test_each_rule_sets_its_own_bit(spark):
    lines = [random_text(seed, 12) for seed in range(10)]
    samples = {
        "too_short": random_text(1, 49),
        "repeated_phrases": f"{random_text(1, 30)} {random_text(1, 30)}",
        "symbol_heavy": random_text(1, 60).replace(" ", "# "),
        "shouting": random_text(1, 60).upper(),
        "few_real_words": random_text(1, 40)
        + "".join(f" {number}" for number in range(1000, 1020)),
        "repeated_lines": "\n".join([random_text(1, 60), "menu", "menu", "menu"]),
        "odd_word_length": random_text(1, 60).replace(" ", "abcdefgh "),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "\n".join(f"{line}..." for line in lines),
        "too_long": random_text(1, 100_001),
    }
    rows = [(rule.bit, samples[rule.name]) for rule in RULES] + [
        (-1, random_text(1, 50))
    ]
    failed_df = quality.compute_quality_metrics(documents(spark, rows)).filter(
        col("failures") != 0
    )
    assert {row.doc_id: row.failures for row in failed_df.collect()} == {
        rule.bit: 1 << rule.bit for rule in RULES
    }


def test_policy_allows_limited_minor_failures_and_no_fatal_failures(spark):
    policy = QualityPolicy(7, fatal=0b001, minor=0b110, tolerated=1)
    evaluated_df = quality.apply_policy(spark.range(16).toDF("failures"), policy)
    assert [row.failures for row in evaluated_df.filter("kept").collect()] == [
        0,
        2,
        4,
        8,
        10,
        12,
    ]


def test_ablation_matches_reapplying_policy_without_rule(ledger):
    rows = ledger.collect()

    def get_passing_rows(ignored_mask):
        masks = ((row, row.failures & ~ignored_mask) for row in rows)
        return [
            row
            for row, mask in masks
            if not mask & CURRENT_POLICY.fatal
            and (mask & CURRENT_POLICY.minor).bit_count() <= 1
        ]

    ablations = quality.ablate_rules(ledger).collect()
    assert [ablation.rule for ablation in ablations] == [rule.name for rule in RULES]
    for ablation in ablations:
        rule_mask = build_rule_mask([ablation.rule])
        regained = set(get_passing_rows(rule_mask)) - set(get_passing_rows(0))
        assert ablation.failing_docs == sum(
            bool(row.failures & rule_mask) for row in rows
        )
        assert ablation.regained_docs == len(regained)
        assert ablation.regained_words == sum(row.n_words for row in regained)


def test_current_policy_is_stricter_than_base_policy(ledger):
    changes = quality.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).collect()
    transitions = {(row.kept_before, row.kept_after) for row in changes}
    assert transitions == {(True, True), (True, False), (False, False)}


def test_retains_documents_labelled_high_quality(spark, medium_data, ledger):
    high_quality_df = read_corpus_table(spark, medium_data, "labels").filter(
        "quality = 1"
    )
    evaluated_df = quality.apply_policy(
        ledger.filter(BASE_POLICY.keeps(col("failures")))
    )
    assert (
        evaluated_df.join(high_quality_df, "doc_id")
        .agg(avg(col("kept").cast("int")))
        .first()[0]
        > 0.98
    )


def test_quality_filter_plan_has_no_python_udf_or_shuffle(ledger):
    filtered_df = quality.apply_policy(ledger).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    # Predicate pushdown must not duplicate the sort of the hashes or of the n-gram strings.
    assert (plan.count("xxhash64"), plan.count("sort_array")) == (1, 2)


def test_empty_corpus_has_no_metrics_or_rule_failures(spark):
    metrics_df = quality.compute_quality_metrics(documents(spark, []))
    assert metrics_df.count() == 0
    assert {row.failing_docs for row in quality.ablate_rules(metrics_df).collect()} == {
        0
    }


def test_rejects_duplicate_rule_bits(ledger):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(ledger, [*RULES, Rule(0, "other", "n_words = 1")])
