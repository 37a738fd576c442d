"""Data quality reports on delivered events: rule scorecards, failure slices and column profiles."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping,
    inline,
    length,
    lit,
    when,
)

from rollcall.functions.columns import build_struct
from rollcall.functions.text import null_if_empty
from rollcall.functions.times import utc_day, utc_hour
from rollcall.operators.quality import Rule
from rollcall.schemas import TEXT_FIELDS, TIME_FIELDS


def build_rule_scorecard(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count, per arrival day, the rows that fail each rule and the rows that fail only that rule."""
    flags = _failure_flags(rules)
    flagged = events.withColumns(flags)
    has_single_failure = sum(col(flag) for flag in flags) == 1
    rule_stats = [
        build_struct(
            rule_label=lit(rule.label),
            checked=count("*"),
            failed=F.sum(flag),
            failed_alone=count_if((col(flag) == 1) & has_single_failure),
        )
        for rule, flag in zip(rules, flags)
    ]
    return (
        flagged.groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(array(*rule_stats).alias("tallies"))
        .select("arrival_day", inline("tallies"))
        .withColumn("fail_rate", col("failed") / col("checked"))
    )


def find_failure_slices(
    events: DataFrame,
    rules: Sequence[Rule],
    share_denominator: int = 10,
    min_lift: int = 2,
) -> DataFrame:
    """Return the data slices in which a rule has an unusually high failure rate.

    A slice is defined by one or two of country, gender, arrival day and arrival hour. It is
    reported if it contains at least `1 / share_denominator` of the rule's failures and its
    failure rate is at least `min_lift` times the overall rate.
    """
    dimensions = {
        "country": null_if_empty("country"),
        "gender": null_if_empty("gender"),
        "arrival_day": utc_day("arrived_at"),
        "arrival_hour": utc_hour("arrived_at"),
    }
    flags = _failure_flags(rules)
    failure_sums = [F.sum(flag).alias(flag) for flag in flags]
    # Pre-aggregate at the finest grain so the grouping sets expand aggregates, not raw events.
    base_counts = (
        events.withColumns(flags)
        .groupBy(*(value.alias(name) for name, value in dimensions.items()))
        .agg(count("*").alias("checked"), *failure_sums)
    )

    grouping_sets = [
        list(names) for size in (0, 1, 2) for names in combinations(dimensions, size)
    ]
    has_values = reduce(
        and_, ((grouping(dim) == 1) | col(dim).isNotNull() for dim in dimensions)
    )
    rule_stats = [
        build_struct(rule_label=lit(rule.label), failed=flag)
        for rule, flag in zip(rules, flags)
    ]
    slices = (
        base_counts.groupingSets(grouping_sets, *dimensions)
        .agg(
            F.sum("checked").alias("checked"),
            *failure_sums,
            has_values.alias("has_values"),
        )
        .filter("has_values")
        .select(*dimensions, "checked", inline(array(*rule_stats)))
    )

    # The empty grouping set (grand total) is the largest slice, so `max` gives the overall counts.
    rule_window = Window.partitionBy("rule_label")
    slices = slices.withColumns(
        {f"all_{name}": F.max(name).over(rule_window) for name in ("checked", "failed")}
    )
    # Cross-multiply to compare rates exactly. Use decimals because the products can exceed 64 bits.
    scaled_slice_rate = col("failed").cast("decimal(19,0)") * col("all_checked")
    scaled_overall_rate = col("all_failed").cast("decimal(19,0)") * col("checked")
    meets_thresholds = (
        (col("failed") > 0)
        & (col("failed") * share_denominator >= col("all_failed"))
        & (scaled_slice_rate >= scaled_overall_rate * min_lift)
    )
    lift = scaled_slice_rate.cast("double") / scaled_overall_rate.cast("double")
    return slices.filter(meets_thresholds).select(
        "rule_label", *dimensions, "checked", "failed", lift.alias("lift")
    )


def profile_columns(events: DataFrame) -> DataFrame:
    """Profile all 12 fields per arrival day: null, empty and exact distinct counts, and min/max."""
    null_text = lit(None).cast("string")
    null_time = lit(None).cast("timestamp")
    field_structs = [
        build_struct(field_name=lit(name), text=name, time=null_time)
        for name in TEXT_FIELDS
    ]
    field_structs += [
        build_struct(field_name=lit(name), text=null_text, time=name)
        for name in TIME_FIELDS
    ]
    value_counts = (
        events.select(
            utc_day("arrived_at").alias("arrival_day"), inline(array(*field_structs))
        )
        .groupBy("arrival_day", "field_name", "text", "time")
        .count()
    )
    has_value = col("text").isNotNull() | col("time").isNotNull()
    return value_counts.groupBy("arrival_day", "field_name").agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(has_value, 0).otherwise(col("count"))).alias("null_rows"),
        F.sum(when(col("text") == "", col("count")).otherwise(0)).alias("empty_rows"),
        count_if(has_value).alias("distinct_values"),
        F.min(length("text")).alias("min_length"),
        F.max(length("text")).alias("max_length"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def _failure_flags(rules: Sequence[Rule]) -> dict[str, Column]:
    return {
        f"fails_{index}": rule.failed.cast("int") for index, rule in enumerate(rules)
    }
