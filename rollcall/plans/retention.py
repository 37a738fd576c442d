"""Data retention: archiving expired rows and applying user erasure requests."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall import schemas
from rollcall.jobs import retention
from rollcall.operators.daily import count_by_day_and_country
from rollcall.operators.quality import signup_rules, valid_rows
from rollcall.plans.common import CLOCK, EVENTS, FIELDS, SPACES, USERS
from rollcall.plans.letters import RESTORED_DEAD_LETTERS
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.dataset import read_table, stream_table
from rollcall.sources.days import SummaryTable
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.erasures import (
    ERASURE_REPORT_SCHEMA,
    start_ingestion_with_erasures,
)
from rollcall.streaming.runner import Progress

RETENTION_START_DATE = date(2024, 1, 17)

# SQL predicate: true if an erasure request matches the row aliased as `record`.
_MATCHES_ERASURE_REQUEST = f"""EXISTS (
    FROM erasure_requests request
    WHERE nullif(lower(trim(request.email, {SPACES})), '') = lower(trim(record.email, {SPACES}))
        AND (record.created_at IS NULL OR record.created_at <= timezone('UTC', requested_at))
)"""


def archive_expired_users(
    spark: SparkSession, data_dir: str, retention_start: date = RETENTION_START_DATE
) -> DataFrame:
    """Archive expired days from a copy of the user table; return summary, archive and live counts.

    The archive job runs twice to exercise idempotency.
    """
    scratch_dir = new_scratch_path(spark, "retention")
    users = UserTable(spark, f"{scratch_dir}/users")
    archive = UserTable(spark, f"{scratch_dir}/archive")
    summary = SummaryTable(spark, f"{scratch_dir}/summary")
    users.append(read_table(spark, data_dir, "created_users"))
    summary.replace_days(read_table(spark, data_dir, "stored_country_counts"))
    for _ in range(2):
        retention.archive_expired(users, summary, archive, retention_start)

    report = summary.read()
    for count_col, table in {"archived_rows": archive, "live_rows": users}.items():
        counts = count_by_day_and_country(table.read()).withColumnRenamed(
            "user_count", count_col
        )
        report = report.join(counts, ["run_date", "country"], "full")
    return report.fillna(0, ["archived_rows", "live_rows"])


ARCHIVE_EXPIRED_USERS_SQL = f"""
WITH {USERS}, counts AS (
    SELECT created_at::DATE AS run_date, country,
        count(*) FILTER (created_at < '{RETENTION_START_DATE}') AS archived_rows,
        count(*) - archived_rows AS live_rows
    FROM users GROUP BY 1, 2
), settled AS (
    SELECT run_date, country, archived_rows::INT AS user_count FROM counts WHERE archived_rows > 0
), summary AS (
    FROM settled UNION ALL FROM stored_country_counts ANTI JOIN settled USING (run_date)
)
SELECT run_date, country, user_count,
    coalesce(archived_rows, 0) AS archived_rows, coalesce(live_rows, 0) AS live_rows
FROM summary FULL JOIN counts USING (run_date, country)
"""


def apply_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to copies of both sinks; return the remaining rows and tombstones."""
    scratch_dir = new_scratch_path(spark, "erasure")
    users = UserTable(spark, f"{scratch_dir}/users")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    dead_letters = LoadTable(
        spark, f"{scratch_dir}/dead_letters", schemas.DEAD_LETTER_SCHEMA
    )
    users.append(read_table(spark, data_dir, "created_users"))
    dead_letters.append(read_table(spark, data_dir, "dead_letters"))
    retention.erase_user_data(
        read_table(spark, data_dir, "erasure_requests"), users, dead_letters, topic
    )

    def tag_with_store(
        store: str, df: DataFrame, key_col: str, *extra_cols: str
    ) -> DataFrame:
        record_key = col(key_col).cast("string").alias("record_key")
        return df.select(lit(store).alias("store"), record_key, *extra_cols)

    return (
        tag_with_store("table", users.read(), "id", "email", "created_at")
        .unionByName(
            tag_with_store(
                "dead_letter", dead_letters.read(), "msg_key", *POSITION_FIELDS
            ),
            True,
        )
        .unionByName(tag_with_store("tombstone", topic.read(), "msg_key"), True)
    )


APPLY_ERASURE_REQUESTS_SQL = f"""
WITH {USERS}, {RESTORED_DEAD_LETTERS}, judged_users AS (
    SELECT *, {_MATCHES_ERASURE_REQUEST} AS covered FROM users record
), judged_letters AS (
    SELECT *, {_MATCHES_ERASURE_REQUEST} AS covered FROM restored record
), forgotten AS (
    SELECT id FROM (
        SELECT id FROM judged_users WHERE covered UNION SELECT id FROM judged_letters WHERE covered
    )
    WHERE trim(id, {SPACES}) <> '' AND id <> 'None'
)
SELECT 'table' AS store, id AS record_key, email, created_at
FROM judged_users ANTI JOIN forgotten USING (id) WHERE NOT covered
UNION ALL BY NAME
SELECT 'dead_letter' AS store, msg_key AS record_key, msg_partition, msg_offset
FROM letters JOIN judged_letters USING (msg_partition, msg_offset)
ANTI JOIN forgotten ON msg_key = forgotten.id WHERE NOT covered
UNION ALL BY NAME
SELECT 'tombstone' AS store, id AS record_key FROM forgotten
"""


def stream_enforce_erasures(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Ingest valid events while applying streamed erasure requests, and return the user table."""
    scratch_dir = new_scratch_path(spark, "enforcement")
    users = UserTable(spark, f"{scratch_dir}/users")
    start_ingestion_with_erasures(
        valid_rows(stream_table(spark, data_dir, "user_events"), signup_rules(as_of)),
        stream_table(spark, data_dir, "erasure_requests"),
        users,
        LoadTable(spark, f"{scratch_dir}/reports", ERASURE_REPORT_SCHEMA),
        Progress.until_caught_up(f"{scratch_dir}/progress"),
    ).awaitTermination()
    return users.read()


STREAM_ENFORCE_ERASURES_SQL = f"""
WITH {EVENTS} SELECT {FIELDS} FROM events record WHERE errors = [] AND NOT {_MATCHES_ERASURE_REQUEST}
"""
