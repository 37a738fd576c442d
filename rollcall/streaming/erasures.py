"""Enforce erasure requests on the user table, even when retries redeliver erased sign-ups."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.erasure import (
    latest_requests,
    find_matching_requests,
    with_erasure_flag,
)
from rollcall.schemas import USER_FIELDS
from rollcall.sources.loads import Batch, LoadTable, RowSink, UserTable
from rollcall.sources.rewrites import remove_rows
from rollcall.sources.scratch import cached
from rollcall.streaming.runner import Progress, for_each_batch

log = logging.getLogger(__name__)

ERASURE_REPORT_SCHEMA = "batch_no bigint, rows_kept_out bigint, rows_removed bigint"
_REQUEST_SCHEMA = "email string, requested_at timestamp"


def start_ingestion_with_erasures(
    events: DataFrame,
    requests: DataFrame,
    users: UserTable,
    reports: RowSink,
    progress: Progress,
) -> StreamingQuery:
    """Ingest `events` that match no erasure request, and delete stored rows that match new ones.

    Requests never expire and are stored with the checkpoint. Each batch scans them all, but
    aggregates only those for its own users. The user table is read only when a batch contains
    requests; that scan reads two columns, and only parts with a matching row are rewritten.
    """
    request_history = LoadTable(
        events.sparkSession, f"{progress.location}/requests", _REQUEST_SCHEMA
    )

    def apply_requests(new_requests: DataFrame, batch: Batch) -> int:
        if new_requests.isEmpty():
            return 0
        request_history.append(new_requests, batch.load_id)
        latest = latest_requests(new_requests)
        return remove_rows(
            users,
            lambda df: with_erasure_flag(df, latest).withColumnRenamed(
                "covered", "doomed"
            ),
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            removed_count = apply_requests(batch_df.filter("is_request"), batch)
            signups = batch_df.filter("NOT is_request").select(*USER_FIELDS)
            matching_requests = latest_requests(
                find_matching_requests(signups, request_history.read())
            )
            flagged = with_erasure_flag(signups, matching_requests)
            users.append(flagged.filter("NOT covered"), batch.load_id)
            counts = flagged.agg(
                count_if("covered").alias("rows_kept_out"),
                lit(removed_count).cast("bigint").alias("rows_removed"),
            )
            reports.append(batch.label(counts), batch.load_id)
        log.info("Batch %d: removed %d landed rows", batch.number, removed_count)

    events_and_requests = events.select(
        *USER_FIELDS, lit(False).alias("is_request")
    ).unionByName(
        requests.select("email", "requested_at", lit(True).alias("is_request")),
        allowMissingColumns=True,
    )
    return for_each_batch(events_and_requests, process_batch, progress)
