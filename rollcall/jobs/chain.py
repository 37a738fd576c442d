"""End-to-end pipeline: publish responses, ingest or dead-letter, summarize and check freshness."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.functions.times import HOUR, as_utc
from rollcall.jobs.producer import produce
from rollcall.operators.daily import summary_rows
from rollcall.operators.freshness import freshness
from rollcall.sources.days import SummaryTable
from rollcall.sources.loads import UserTable
from rollcall.sources.registry import get_latest_schema
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.consumer import Consumer
from rollcall.streaming.runner import Progress

log = logging.getLogger(__name__)


class PipelineOutputs:
    """The pipeline's topics, tables and streaming progress, stored under one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.topic = FolderTopic(spark, f"{base_dir}/users_created")
        self.dead_letters = FolderTopic(
            spark, f"{base_dir}/dead_letters", schemas.DEAD_LETTER_SCHEMA
        )
        self.users = UserTable(spark, f"{base_dir}/created_users")
        self.summary = SummaryTable(spark, f"{base_dir}/daily_country_counts")
        self.progress = Progress.until_caught_up(f"{base_dir}/progress")


class PipelineReport(NamedTuple):
    """The producer's sent and skipped counts, and the freshness check result."""

    sent: int
    skipped: int
    recent_count: int
    healthy: bool


class _SummarizingUserSink(NamedTuple):
    """Sink that appends a batch and recomputes its daily summaries. Retries run both steps."""

    users: UserTable
    summary: SummaryTable

    def append(self, df: DataFrame, load_id: str) -> int:
        count = self.users.append(df, load_id)
        self.summary.replace_days(
            summary_rows(self.users.read_days(self.users.days_of(load_id)))
        )
        return count


def run_pipeline(
    responses: DataFrame,
    registry: DataFrame,
    outputs: PipelineOutputs,
    as_of: datetime | None = None,
) -> PipelineReport:
    """Publish `responses`, ingest the topic, update affected daily summaries and check freshness.

    A stale table is reported without raising, since all other steps have completed by then.
    """
    schema = get_latest_schema(registry)
    publish_report = produce(responses, outputs.topic, schema)

    user_sink = _SummarizingUserSink(outputs.users, outputs.summary)
    consumer = Consumer(schema, user_sink, outputs.dead_letters, as_of)
    consumer.start(outputs.topic.read_stream(), outputs.progress).awaitTermination()

    check_time = as_utc(as_of or datetime.now(UTC))
    result = freshness(
        outputs.users.read_since((check_time - HOUR).date()), [check_time]
    ).first()
    level = logging.INFO if result.healthy else logging.WARNING
    log.log(level, "The user table holds %d recent sign-ups", result.recent_count)
    return PipelineReport(*publish_report, result.recent_count, result.healthy)
