"""Offset gap detection, resume offsets, log compaction and reconciliation for a stored topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lag,
    length,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    when,
)

from rollcall.functions.columns import first_matching_label
from rollcall.operators.periods import created_on, get_creation_days
from rollcall.operators.skew import Lookup
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.scratch import materialize

# Number of consecutive offsets of a partition that are processed by one task.
OFFSETS_PER_BLOCK = 65_536


def require_positions(messages: DataFrame) -> DataFrame:
    """Fail on a null partition or offset, for jobs that identify messages by position."""
    missing_position_error = raise_error("A message has no partition or offset")
    return messages.withColumns(
        {name: coalesce(name, missing_position_error) for name in POSITION_FIELDS}
    )


def find_offset_gaps(
    messages: DataFrame, log: Sequence[str] = ("msg_partition",)
) -> DataFrame:
    """Return the missing offset ranges in each `log`, with the timestamps on either side.

    Offsets are aggregated into blocks to avoid sorting a whole partition. Individual messages are
    shuffled only for blocks that contain gaps.
    """
    block_keys = [*log, "block"]
    offsets = messages.select(
        *log,
        call_function("div", col("msg_offset"), lit(OFFSETS_PER_BLOCK)).alias("block"),
        col("msg_offset").alias("low"),
        col("appended_at").alias("low_at"),
    )
    blocks = offsets.groupBy(*block_keys).agg(
        count("*").alias("present"),
        F.min("low").alias("low"),
        min_by("low_at", "low").alias("low_at"),
        F.max("low").alias("high"),
        max_by("low_at", "low").alias("high_at"),
    )
    blocks_with_gaps = blocks.filter(col("present") <= col("high") - col("low")).select(
        *block_keys
    )
    candidate_offsets = Lookup(blocks_with_gaps, block_keys).join(offsets, "left_semi")
    intra_block_gaps = _find_span_gaps(
        candidate_offsets, block_keys, high="low", high_at="low_at"
    ).drop("block")
    return _find_span_gaps(blocks, log, high="high", high_at="high_at").unionByName(
        intra_block_gaps
    )


def get_resume_offsets(
    messages: DataFrame, records: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the offset after each partition's last landed message, and the lag from that offset.

    `records` are the decoded `messages`. A record has landed if `users` has a row with the same
    `id` and `created_at`. The topic covers far fewer days than the table, so only those are read.
    """
    join_keys = ["id", "created_at"]
    sent = records.groupBy(*join_keys, "msg_partition").agg(
        count("*").alias("copies"), F.max("msg_offset").alias("last_copy")
    )
    sent = materialize(sent, "sent")
    stored_keys = (
        created_on(users, get_creation_days(sent)).select(*join_keys).distinct()
    )
    landed_offsets = (
        sent.join(stored_keys, join_keys, "left_semi")
        .groupBy("msg_partition")
        .agg(
            F.sum("copies").alias("landed"),
            (F.max("last_copy") + 1).alias("next_offset"),
        )
    )
    offsets = messages.select("msg_partition", "msg_offset", "appended_at")
    is_pending = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    return (
        Lookup(landed_offsets, ["msg_partition"])
        .join(offsets)
        .groupBy("msg_partition")
        .agg(
            coalesce(F.max("next_offset"), F.min("msg_offset")).alias("resume_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            coalesce(F.max("landed"), lit(0)).alias("landed_messages"),
            count_if(is_pending).alias("lag_messages"),
            F.min(when(is_pending, col("appended_at"))).alias("oldest_waiting_at"),
        )
    )


def compact_by_key(messages: DataFrame) -> DataFrame:
    """Keep the latest message per key and partition, unless it is a tombstone (null value).

    Messages with a null key supersede nothing, so they are all kept and need no shuffle.
    """
    latest_message = max_by(
        struct("msg_offset", "appended_at", "msg_value"), "msg_offset"
    )
    compacted = (
        require_positions(messages)
        .filter(col("msg_key").isNotNull())
        .groupBy("msg_key", "msg_partition")
        .agg(latest_message.alias("last"))
        .select("msg_partition", "msg_key", "last.*")
        .filter(col("msg_value").isNotNull())
    )
    return messages.filter(col("msg_key").isNull()).unionByName(compacted)


def audit_keys(records: DataFrame) -> DataFrame:
    """Count decoded `records` per partition by how the message key compares to the record id.

    Compaction and ordering are per key, so their guarantees hold only when the key equals the id.
    """
    key = col("msg_key")
    expected_key = col("id").cast("binary")
    key_kind = first_matching_label(
        {
            "no_key": key.isNull(),
            "empty_key": length(key) == 0,
            "own_id": key == expected_key,
        },
        "other_key",
    )
    counts = records.groupBy("msg_partition", key_kind.alias("key_kind")).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    partition_total = F.sum("messages").over(Window.partitionBy("msg_partition"))
    return counts.withColumn("partition_share", col("messages") / partition_total)


def reconcile(records: DataFrame, users: DataFrame, letters: DataFrame) -> DataFrame:
    """Return the sent, landed and dead-letter counts and delivery status per id in `records`.

    The three inputs are unioned and aggregated, which takes one shuffle and avoids skewed joins.
    """
    occurrences = (
        records.select("id", lit("topic").alias("place"))
        .union(users.select("id", lit("table")))
        .union(letters.select("msg_key", lit("dead")))
        .filter(col("id") != "")
    )
    counts = occurrences.groupBy("id").agg(
        count_if(col("place") == "topic").alias("messages"),
        count_if(col("place") == "table").alias("landed_rows"),
        count_if(col("place") == "dead").alias("dead_rows"),
    )
    sent = col("messages")
    landed = col("landed_rows")
    dead_lettered = col("dead_rows")
    status = first_matching_label(
        {
            "both": (landed > 0) & (dead_lettered > 0),
            "landed": landed > 0,
            "dead": dead_lettered > 0,
        },
        "missing",
    )
    return counts.filter(sent > 0).withColumns(
        {"status": status, "over_delivered": landed + dead_lettered > sent}
    )


def _find_span_gaps(
    spans: DataFrame, partition_cols: Sequence[str], high: str, high_at: str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("low")
    previous_high = lag(high).over(window)
    gaps = spans.select(
        *partition_cols,
        (previous_high + 1).alias("first_missing"),
        (col("low") - 1).alias("last_missing"),
        (col("low") - previous_high - 1).alias("missing_count"),
        lag(high_at).over(window).alias("before_at"),
        col("low_at").alias("after_at"),
    )
    return gaps.filter(col("missing_count") > 0)
