"""Detect invalid messages that have no matching dead letter within a timeout.

A stream-stream outer join needs watermarks, which would drop matches when one topic lags, and it
joins every resent message to every dead letter with the same id. Instead, both streams feed one
stateful aggregation, keyed by id and by a time bucket as long as the timeout. Each micro-batch
recomputes matches only for the buckets it updated.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.avro import RecordSchema
from rollcall.functions.times import HOUR, MICROSECOND, shift, slot
from rollcall.operators.messages import get_decoded_records
from rollcall.operators.quality import Rule, passes_rules
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.loads import Batch, ChangeTable, SnapshotTable
from rollcall.sources.scratch import materialize
from rollcall.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    Progress,
    with_termination_callback,
    for_each_batch,
)

MATCH_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, id string, letters bigint, "
    "first_letter_at timestamp, lost boolean"
)
MATCH_KEY = POSITION_FIELDS

# Unmatched messages that have not timed out. A null-id row stores the latest dead letter timestamp.
_PENDING_MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, id string, appended_at timestamp"
)


def start_dead_letter_monitor(
    messages: DataFrame,
    dead_letters: DataFrame,
    schema: RecordSchema,
    rules: Sequence[Rule],
    match_table: ChangeTable,
    progress: Progress,
    timeout: timedelta = HOUR,
) -> StreamingQuery:
    """For each invalid message with an id, count dead letters with that key up to `timeout` later.

    An unmatched message stays pending and is not published. It is marked `lost` once the dead
    letter stream passes its deadline, or after `awaitTermination` completes on an `availableNow`
    run. A matching dead letter that is read after that still clears the flag.
    """
    pending_table = SnapshotTable(
        messages.sparkSession, f"{progress.location}/waiting", _PENDING_MESSAGE_SCHEMA
    )

    def process_batch(buckets: DataFrame, batch: Batch) -> None:
        buckets = materialize(buckets, "slots")
        match_counts = materialize(_match_dead_letters(buckets, timeout), "settled")
        previous_state = pending_table.read_before(batch)
        previous_max_time = previous_state.filter("id IS NULL").select("appended_at")
        max_event_time = previous_max_time.union(
            buckets.select(array_max("letters"))
        ).agg(F.max("appended_at").alias("appended_at"))
        (max_event_micros,) = max_event_time.select(unix_micros("appended_at")).first()
        is_expired = (
            unix_micros("appended_at") + timeout // MICROSECOND < max_event_micros
        ).eqNullSafe(True)

        unchanged = previous_state.filter("id IS NOT NULL").join(
            match_counts, list(MATCH_KEY), "left_anti"
        )
        unmatched = unchanged.unionByName(
            match_counts.filter("letters = 0").select(*pending_table.columns)
        )
        matched = match_counts.filter("letters > 0").withColumn("lost", lit(False))
        match_table.publish(
            matched.unionByName(_mark_as_lost(unmatched.filter(is_expired))), batch
        )
        pending_table.publish(
            unmatched.filter(~is_expired).unionByName(max_event_time, True), batch
        )

    def expire_pending_messages() -> None:
        match_table.publish_after_last_batch(
            _mark_as_lost(pending_table.read().filter("id IS NOT NULL"))
        )

    invalid_messages = get_decoded_records(messages, schema).filter(
        ~passes_rules(rules)
    )
    bucketed_stream = _group_by_time_bucket(invalid_messages, dead_letters, timeout)
    query = for_each_batch(
        bucketed_stream, process_batch, progress, "update", ROCKSDB_STATE_SETTINGS
    )
    return (
        query
        if progress.interval
        else with_termination_callback(query, expire_pending_messages)
    )


def _group_by_time_bucket(
    invalid_messages: DataFrame, dead_letters: DataFrame, timeout: timedelta
) -> DataFrame:
    """Collect messages per id and time bucket, with dead letter timestamps from it and the next."""
    bucket = slot("appended_at", timeout)
    bucketed_messages = invalid_messages.select(
        "id",
        bucket.alias("slot"),
        struct(*POSITION_FIELDS, "appended_at").alias("message"),
    )
    bucketed_dead_letters = dead_letters.select(
        col("msg_key").alias("id"),
        explode(array(bucket, bucket - 1)).alias("slot"),
        col("appended_at").alias("letter"),
    )
    return (
        bucketed_messages.unionByName(bucketed_dead_letters, allowMissingColumns=True)
        .filter(col("id") != "")
        .groupBy("id", "slot")
        .agg(
            collect_list("message").alias("messages"),
            collect_list("letter").alias("letters"),
        )
    )


def _match_dead_letters(buckets: DataFrame, timeout: timedelta) -> DataFrame:
    """Return each message with the count and earliest timestamp of its matching dead letters.

    In descending time order, each dead letter contributes +1 at its own timestamp and -1 just over
    `timeout` earlier. A running sum then gives every count without joining the two sides.
    """
    message_buckets = buckets.filter(size("messages") > 0)
    dead_letters = message_buckets.select(
        "id", "slot", explode("letters").alias("letter")
    )
    increments = dead_letters.withColumns(
        {"appended_at": col("letter"), "step": lit(1)}
    )
    cutoff = shift("letter", -timeout - MICROSECOND)
    decrements = dead_letters.withColumns(
        {"appended_at": cutoff, "step": lit(-1)}
    ).drop("letter")
    timeline = message_buckets.select("id", "slot", inline("messages"))
    timeline = timeline.unionByName(increments, True).unionByName(decrements, True)

    descending_window = Window.partitionBy("id", "slot").orderBy(desc("appended_at"))
    match_count = zeroifnull(F.sum("step").over(descending_window))
    first_match_at = when(match_count > 0, F.min("letter").over(descending_window))
    with_counts = timeline.withColumns(
        {"letters": match_count, "first_letter_at": first_match_at}
    )
    return with_counts.filter("step IS NULL").drop("slot", "letter", "step")


def _mark_as_lost(messages: DataFrame) -> DataFrame:
    zero_count = lit(0).cast("bigint")
    null_timestamp = lit(None).cast("timestamp")
    return messages.withColumns(
        {"letters": zero_count, "first_letter_at": null_timestamp, "lost": lit(True)}
    )
