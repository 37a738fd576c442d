"""Streaming producer job with running totals of published messages."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.avro import RecordSchema
from rollcall.functions.columns import ColumnOrName
from rollcall.functions.times import HOUR, time_bucket_start
from rollcall.jobs.producer import to_messages
from rollcall.operators.responses import map_responses
from rollcall.sources.loads import Batch, RowSink
from rollcall.sources.scratch import cached
from rollcall.sources.topics import Topic
from rollcall.streaming.runner import Progress, for_each_batch

log = logging.getLogger(__name__)

PRODUCER_METRICS_SCHEMA = "hour_start timestamp, fetched bigint, sent bigint"


def start_producer(
    responses: DataFrame,
    topic: Topic,
    schema: RecordSchema,
    metrics_sink: RowSink,
    progress: Progress,
    timestamp_col: ColumnOrName = "fetched_at",
) -> StreamingQuery:
    """Publish incoming responses and append each batch's counts by fetch hour to `metrics_sink`."""

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        by_hour = batch_df.groupBy(
            time_bucket_start("fetched_at", HOUR).alias("hour_start")
        )
        count_exprs = count("*").alias("fetched"), count_if(
            col("reason").isNull()
        ).alias("sent")
        with cached(batch_df):
            sent_count = topic.publish(
                to_messages(batch_df, schema, timestamp_col), batch.load_id
            )
            metrics_sink.append(by_hour.agg(*count_exprs), batch.load_id)
        log.info("Batch %d: published %d messages", batch.number, sent_count)

    return for_each_batch(
        map_responses(responses).drop("body"), publish_batch, progress
    )


def compute_running_totals(metrics: DataFrame) -> DataFrame:
    """Return hourly counts of fetched, sent and skipped responses, with a cumulative sent count."""
    hourly_counts = metrics.groupBy("hour_start").agg(
        F.sum("fetched").alias("fetched"), F.sum("sent").alias("sent")
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    cumulative_sent = F.sum("sent").over(Window.orderBy("hour_start"))
    return hourly_counts.withColumns(
        {"skipped": col("fetched") - col("sent"), "sent_so_far": cumulative_sent}
    )
