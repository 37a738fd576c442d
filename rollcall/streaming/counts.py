"""Streaming counts. State holds one row per period and country or rule, not per sign-up."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.columns import build_struct
from rollcall.functions.times import HOUR, shift, time_bucket_start, utc_day
from rollcall.operators.quality import ERRORS, Rule, tag_errors
from rollcall.operators.timelines import with_run_start
from rollcall.session import get_shuffle_partitions
from rollcall.sources.days import SummaryStore
from rollcall.sources.loads import Batch, ChangeTable, SnapshotTable
from rollcall.streaming.runner import STATE_PARTITIONS_SETTING, Progress, for_each_batch

WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, recent_count bigint, newest_created_at timestamp"
WINDOW_KEY = ("window_start",)
INCIDENT_SCHEMA = "rule_label string, started_at timestamp, ended_at timestamp, checked bigint, failed bigint"


def start_daily_counts(
    users: DataFrame, summary: SummaryStore, progress: Progress
) -> StreamingQuery:
    """Maintain the daily summary from a stream of valid sign-ups, overwriting only changed days.

    Changed days are rebuilt from streaming state. The stored summary is never read, so retried
    batches and interrupted writes cannot corrupt it. As a result, a day's count includes only the
    rows this stream has seen, so give the stream a dedicated summary store.
    """
    counts = (
        users.withColumn("batch_started_at", current_timestamp())
        .groupBy(utc_day("created_at").alias("run_date"), "country")
        .agg(
            count("*").cast("int").alias("user_count"),
            F.max("batch_started_at").alias("touched"),
        )
        .withColumn("changed", col("touched") >= current_timestamp())
    )

    def write_changed_days(all_counts: DataFrame, batch: Batch) -> None:
        day_changed = F.max("changed").over(Window.partitionBy("run_date"))
        summary.replace_days(
            all_counts.withColumn("changed", day_changed).filter("changed")
        )

    return for_each_batch(
        counts, write_changed_days, progress, "complete", _small_state_settings(users)
    )


def start_sliding_counts(
    users: DataFrame,
    windows: ChangeTable,
    progress: Progress,
    window_duration: timedelta = HOUR,
    slide_duration: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Count sign-ups in sliding windows over `created_at` and publish the updated windows."""
    window = F.window(
        "created_at",
        *(
            f"{duration.total_seconds()} seconds"
            for duration in (window_duration, slide_duration)
        ),
    )
    counts = (
        users.groupBy(window)
        .agg(
            count("*").alias("recent_count"),
            F.max("created_at").alias("newest_created_at"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return for_each_batch(
        counts, windows.publish, progress, "update", _small_state_settings(users)
    )


def start_rule_alerts(
    events: DataFrame,
    rules: Sequence[Rule],
    incidents: SnapshotTable,
    progress: Progress,
    max_failure_rate: Fraction = Fraction(1, 5),
) -> StreamingQuery:
    """Record one incident per span of consecutive hours in which a rule exceeds `max_failure_rate`.

    Late rows can extend, merge, split or cancel incidents, so every batch rewrites the table.
    """
    rule_counts = [
        build_struct(
            rule_label=lit(rule.label),
            checked=count("*"),
            failed=count_if(array_contains(ERRORS, rule.label)),
        )
        for rule in rules
    ]
    hour = time_bucket_start("arrived_at", HOUR).alias("first_at")
    hourly_counts = (
        tag_errors(events, rules)
        .groupBy(hour)
        .agg(array(*rule_counts).alias("tallies"))
    )

    def publish_incidents(all_counts: DataFrame, batch: Batch) -> None:
        counts_by_rule = all_counts.select("first_at", inline("tallies"))
        incidents.publish(_detect_incidents(counts_by_rule, max_failure_rate), batch)

    return for_each_batch(
        hourly_counts,
        publish_incidents,
        progress,
        "complete",
        _small_state_settings(events),
    )


def _small_state_settings(stream: DataFrame) -> dict[str, str]:
    """Return settings that reduce the number of state partitions.

    Each state partition writes files in every batch, and aggregated counts need far fewer
    partitions than row-level data.
    """
    return {
        STATE_PARTITIONS_SETTING: str(
            max(2, get_shuffle_partitions(stream.sparkSession) // 32)
        )
    }


def _detect_incidents(hourly_counts: DataFrame, threshold: Fraction) -> DataFrame:
    breaches = hourly_counts.filter(
        col("failed") * threshold.denominator > col("checked") * threshold.numerator
    )
    intervals = breaches.withColumn("last_at", shift("first_at", HOUR))
    return (
        with_run_start(intervals, ["rule_label"], gap=timedelta(0))
        .groupBy("rule_label", col("run_start").alias("started_at"))
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("checked").alias("checked"),
            F.sum("failed").alias("failed"),
        )
    )
