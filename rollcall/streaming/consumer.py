"""Consume the user topic: decode messages, write valid sign-ups and dead-letter invalid ones.

Rows are never shuffled or collected to the driver; only one row of counts is collected.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.avro import RecordSchema
from rollcall.functions.times import timestamp_or_now
from rollcall.operators.dead_letters import build_envelopes
from rollcall.operators.messages import outcome_counts, decode_and_validate
from rollcall.operators.offsets import require_positions
from rollcall.operators.quality import ERRORS, signup_rules, split_valid_invalid
from rollcall.operators.skew import Lookup
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.loads import Batch, LoadTable, RowSink
from rollcall.sources.registry import USER_SUBJECT, get_latest_schema
from rollcall.sources.scratch import cached
from rollcall.sources.topics import Topic
from rollcall.streaming.runner import Progress, for_each_batch

log = logging.getLogger(__name__)

BATCH_METRICS_SCHEMA = (
    "batch_id bigint, msg_partition bigint, first_offset bigint, last_offset bigint, "
    "total_rows bigint, undecodable_rows bigint, decoded_rows bigint, valid_rows bigint, "
    "invalid_rows bigint"
)
_BACKLOG_SCHEMA = "msg_partition bigint, backlog_end bigint"


@dataclass
class Consumer:
    """Decode and validate messages, then route them to the user sink or the dead-letter topic.

    `as_of` is the reference time for the data quality rules and defaults to the start of each
    batch. `metrics` receives row counts per batch and partition.
    """

    schema: RecordSchema
    users: RowSink
    dead_letters: Topic
    as_of: datetime | None = None
    metrics: RowSink | None = None

    def start(self, messages: DataFrame, progress: Progress) -> StreamingQuery:
        """Ingest a stream of messages, resuming from the checkpoint if one exists."""
        # Validate in the streaming plan so that each batch has a fixed timestamp, even on retry.
        # Otherwise a row could be valid for one sink and invalid for the other.
        validated = decode_and_validate(messages, self.schema, signup_rules(self.as_of))
        projected = validated.select(
            *POSITION_FIELDS, "decoded", *self.schema.names, ERRORS
        )
        return for_each_batch(projected, self.process, progress)

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Count a batch's outcomes, then write to the user table before the dead-letter topic."""
        with cached(batch_df):
            counts = batch_df.agg(*outcome_counts()).first()
            valid, invalid = split_valid_invalid(batch_df.filter("decoded"))
            self.land(valid, counts.valid_rows, batch)
            self.dead_letter(invalid, counts.invalid_rows, batch)
            if self.metrics and counts.total_rows:
                self.metrics.append(
                    _compute_partition_metrics(batch_df, batch), batch.load_id
                )
        log.log(
            logging.WARNING if counts.undecodable_rows else logging.INFO,
            "Batch %d: %d valid, %d invalid, %d undecodable",
            batch.number,
            counts.valid_rows,
            counts.invalid_rows,
            counts.undecodable_rows,
        )

    def land(self, valid: DataFrame, row_count: int, batch: Batch) -> None:
        if row_count:
            self.users.append(valid, batch.load_id)

    def dead_letter(self, invalid: DataFrame, row_count: int, batch: Batch) -> None:
        if row_count:
            envelopes = build_envelopes(invalid, batch.number, self.schema.names)
            self.dead_letters.publish(envelopes, batch.load_id)


def start_consumer(
    topic: Topic,
    registry: DataFrame,
    users: RowSink,
    dead_letters: Topic,
    progress: Progress,
    *,
    as_of: datetime | None = None,
    subject: str = USER_SUBJECT,
    skip_before: datetime | None = None,
    metrics: RowSink | None = None,
) -> StreamingQuery:
    """Ingest `topic` with the latest schema for `subject`, which must exist and is pinned at start.

    With `skip_before`, the first run skips the topic's backlog as of that time. This is intended
    for file-backed topics with offsets; a Kafka topic skips its backlog by default.
    """
    consumer = Consumer(
        get_latest_schema(registry, subject), users, dead_letters, as_of, metrics
    )
    return consumer.start(read_topic_stream(topic, progress, skip_before), progress)


def read_topic_stream(
    topic: Topic, progress: Progress, skip_before: datetime | None = None
) -> DataFrame:
    """Read `topic` as a stream, optionally skipping the backlog set by `pin_backlog_offsets`."""
    if skip_before is None:
        return topic.read_stream()
    return (
        pin_backlog_offsets(topic, skip_before, progress)
        .join(topic.read_stream())
        .filter(~in_backlog())
    )


def pin_backlog_offsets(
    topic: Topic, started_at: datetime, progress: Progress
) -> Lookup:
    """Return each partition's `backlog_end`, the highest offset appended before `started_at`.

    The first call saves the offsets with the checkpoint. Later calls reuse them, so a restart
    cannot skip messages that arrived while the consumer was down.
    """
    messages = require_positions(topic.read())
    backlog_table = LoadTable(
        messages.sparkSession, f"{progress.location}/backlog", _BACKLOG_SCHEMA
    )
    if not backlog_table.has_load("first-start"):
        backlog = messages.filter(col("appended_at") < timestamp_or_now(started_at))
        end_offsets = backlog.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("backlog_end")
        )
        backlog_table.append(end_offsets, "first-start")
    return Lookup(backlog_table.read(), ["msg_partition"])


def in_backlog() -> Column:
    """Return whether a message is in the backlog. Requires a join to `pin_backlog_offsets`."""
    return coalesce(col("msg_offset") <= col("backlog_end"), lit(False))


def _compute_partition_metrics(batch_df: DataFrame, batch: Batch) -> DataFrame:
    return batch_df.groupBy("msg_partition").agg(
        lit(batch.number).cast("bigint").alias("batch_id"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        *outcome_counts(),
    )
