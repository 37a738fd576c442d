"""Detect stalled topic partitions, even while other partitions keep receiving messages.

The only state is each partition's activity periods: n + 1 periods for n past stalls.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import HOUR, timestamp_or_now, millis_between, shift, slot
from rollcall.operators.timelines import with_run_start
from rollcall.sources.loads import Batch, SnapshotTable
from rollcall.streaming.runner import Progress, for_each_batch

STALL_SCHEMA = "msg_partition bigint, silent_from timestamp, resumed_at timestamp, silent_ms bigint"
_ACTIVITY_SCHEMA = "msg_partition bigint, first_at timestamp, last_at timestamp"


def start_stall_monitor(
    messages: DataFrame,
    stall_table: SnapshotTable,
    progress: Progress,
    as_of: datetime | None = None,
    max_gap: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain a table of inactivity gaps longer than `max_gap`, up to `as_of` (default: now).

    Any message counts as activity, and an out-of-order message shortens or splits its stall. The
    table is updated only when a batch arrives, so a stall across all partitions must be caught by
    the freshness check.
    """
    activity_table = SnapshotTable(
        messages.sparkSession, f"{progress.location}/activity", _ACTIVITY_SCHEMA
    )
    events = messages.select("msg_partition", "appended_at")
    if as_of is not None:
        events = events.filter(col("appended_at") <= timestamp_or_now(as_of))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        activity_table.publish(
            _merge_activity_periods(
                activity_table.read_before(batch), batch_df, max_gap
            ),
            batch,
        )
        stall_table.publish(
            _detect_stalls(activity_table.read_load(batch.load_id), as_of, max_gap),
            batch,
        )

    return for_each_batch(events, process_batch, progress)


def _merge_activity_periods(
    activity: DataFrame, events: DataFrame, max_gap: timedelta
) -> DataFrame:
    new_periods = events.groupBy("msg_partition", slot("appended_at", max_gap)).agg(
        F.min("appended_at").alias("first_at"), F.max("appended_at").alias("last_at")
    )
    sessionized = with_run_start(
        new_periods.select(*activity.columns).union(activity),
        ["msg_partition"],
        max_gap,
    )
    by_period = sessionized.groupBy("msg_partition", col("run_start").alias("first_at"))
    return by_period.agg(F.max("last_at").alias("last_at"))


def _detect_stalls(
    activity: DataFrame, as_of: datetime | None, max_gap: timedelta
) -> DataFrame:
    resumed_at = lead("first_at").over(
        Window.partitionBy("msg_partition").orderBy("first_at")
    )
    gap_end = coalesce("resumed_at", timestamp_or_now(as_of))
    return (
        activity.withColumns({"silent_from": col("last_at"), "resumed_at": resumed_at})
        .filter(gap_end > shift("silent_from", max_gap))
        .withColumn("silent_ms", millis_between("silent_from", gap_end))
    )
