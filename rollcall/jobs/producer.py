"""Jobs that publish to the user topic."""

import logging
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollcall import schemas
from rollcall.functions.avro import RecordSchema, encode_frame
from rollcall.functions.columns import ColumnOrName
from rollcall.operators import messages as wire
from rollcall.operators.responses import (
    map_responses,
    filter_mapped,
    filter_rejected,
    add_id_and_timestamp,
)
from rollcall.sources.loads import RowSink
from rollcall.sources.registry import USER_SUBJECT
from rollcall.sources.scratch import cached
from rollcall.sources.topics import Topic

log = logging.getLogger(__name__)

REJECTED_RESPONSE_SCHEMA = f"{schemas.RESPONSE_SCHEMA}, reason string"
REJECTED_MESSAGE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, reason string"
MIGRATED_MESSAGE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, from_version int"


class PublishReport(NamedTuple):
    """Counts of published and skipped input rows."""

    sent: int
    skipped: int


def to_messages(
    results: DataFrame, schema: RecordSchema, timestamp_col: ColumnOrName = "fetched_at"
) -> DataFrame:
    """Add an id and timestamp to the successful rows from `map_responses` and encode them."""
    return wire.encode_messages(
        add_id_and_timestamp(filter_mapped(results), timestamp_col), schema
    )


def produce(
    responses: DataFrame,
    topic: Topic,
    schema: RecordSchema,
    timestamp_col: ColumnOrName = "fetched_at",
    rejects: RowSink | None = None,
    load_id: str | None = None,
) -> PublishReport:
    """Publish the first user of each valid response with a new id.

    The creation time comes from `timestamp_col`. Responses that yield no user never fail the job.
    They are counted and, if `rejects` is provided, written to it with their body and reason.
    """
    rejected_body = when(col("reason").isNotNull(), col("body"))
    results = map_responses(responses).withColumn("body", rejected_body)
    observation = Observation()
    with cached(results) if rejects else nullcontext():
        observed = results.observe(observation, F.count("reason").alias("skipped"))
        sent = topic.publish(to_messages(observed, schema, timestamp_col), load_id)
        # Spark may drop the observation when it optimizes away an empty plan.
        skipped = (
            observation.get["skipped"] if sent else filter_rejected(results).count()
        )
        if rejects and skipped:
            rejects.append(filter_rejected(results), load_id)
    return _log_publish_report("responses", PublishReport(sent, skipped))


def quarantine_responses(responses: DataFrame, rejects: RowSink) -> int:
    """Quarantine responses that yield no user, with their body and reason. Return the count."""
    count = rejects.append(filter_rejected(map_responses(responses)))
    log.info("Quarantined %d responses", count)
    return count


def republish(
    users: DataFrame,
    topic: Topic,
    schema: RecordSchema,
    rejects: RowSink,
    load_id: str | None = None,
) -> PublishReport:
    """Rebuild a topic from stored users. Rows with a null field go to `rejects` instead."""
    is_complete = wire.has_all_fields(schema)
    sent = topic.publish(
        wire.encode_messages(users.filter(is_complete), schema), load_id
    )
    skipped = rejects.append(users.filter(~is_complete), load_id)
    return _log_publish_report("landed rows", PublishReport(sent, skipped))


def migrate_messages(
    messages: DataFrame,
    registry: DataFrame,
    target_schema: RecordSchema,
    topic: Topic,
    rejects: RowSink,
    subject: str = USER_SUBJECT,
    load_id: str | None = None,
) -> PublishReport:
    """Re-encode messages from any version of `subject` with `target_schema`, preserving keys.

    Messages that cannot be migrated go to `rejects` with their original bytes and a reason.
    """
    resolved = wire.conform_to_schema(
        wire.decode_with_writer_schema(messages, registry, subject), target_schema
    )
    results = resolved.withColumnsRenamed(
        {"version_no": "from_version", "status": "reason"}
    )
    is_ok = col("reason") == "ok"
    with cached(results):
        migrated = results.filter(is_ok).withColumn(
            "msg_value", encode_frame(target_schema)
        )
        sent = topic.publish(migrated, load_id)
        skipped = rejects.append(results.filter(~is_ok), load_id)
    return _log_publish_report("old messages", PublishReport(sent, skipped))


def _log_publish_report(source: str, report: PublishReport) -> PublishReport:
    log.info(
        "Published %d messages from %s and skipped %d",
        report.sent,
        source,
        report.skipped,
    )
    return report
