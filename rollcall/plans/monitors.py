"""Streaming plans over user events and topics. Each runs until its available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.functions.avro import get_user_schema
from rollcall.jobs.validation import REJECTED_EVENT_SCHEMA
from rollcall.operators.quality import signup_rules, valid_rows
from rollcall.plans.common import (
    CLOCK,
    EVENTS,
    FIELDS,
    DEAD_LETTERS,
    MESSAGES,
    NOW,
    RULES,
    VALIDATED_MESSAGES,
    USERS,
)
from rollcall.sources.dataset import read_table, stream_table, table_path
from rollcall.sources.files import BYTES_PER_TASK, size_in_bytes
from rollcall.sources.loads import ChangeTable, LoadTable, SnapshotTable, UserTable
from rollcall.sources.scratch import new_scratch_path
from rollcall.streaming import bursts, counts, landing, lost_letters, stalls
from rollcall.streaming.runner import Progress


def _create_checkpoint(spark: SparkSession) -> Progress:
    return Progress.until_caught_up(new_scratch_path(spark, "progress"))


def _stream_valid_events(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return valid_rows(stream_table(spark, data_dir, "user_events"), signup_rules(as_of))


def stream_sliding_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Count valid sign-ups in one-hour windows that slide every five minutes."""
    output_path = new_scratch_path(spark, "windows")
    window_table = ChangeTable(
        spark, output_path, counts.WINDOW_COUNT_SCHEMA, counts.WINDOW_KEY
    )
    events_df = _stream_valid_events(spark, data_dir, as_of)
    counts.start_sliding_counts(
        events_df, window_table, _create_checkpoint(spark)
    ).awaitTermination()
    return window_table.read()


STREAM_SLIDING_FRESHNESS_SQL = f"""
WITH {EVENTS}
SELECT time_bucket(INTERVAL 5 MINUTE, created_at) - step * INTERVAL 5 MINUTE AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS recent_count, max(created_at) AS newest_created_at
FROM (SELECT *, unnest(range(12)) AS step FROM events WHERE errors = [] AND created_at IS NOT NULL)
GROUP BY 1
"""


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Deduplicate valid events, write them to the user table, and return its rows."""
    user_table = UserTable(spark, new_scratch_path(spark, "users"))
    events_df = _stream_valid_events(spark, data_dir, as_of)
    # The input is bounded, so the number of state partitions can be derived from its size.
    input_bytes = size_in_bytes(spark, table_path(data_dir, "user_events"))
    num_partitions = max(
        input_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    landing.start_deduplication(
        events_df, user_table, _create_checkpoint(spark), num_partitions
    ).awaitTermination()
    return user_table.read()


STREAM_DEDUPE_EVENTS_SQL = (
    f"WITH {EVENTS} SELECT DISTINCT {FIELDS} FROM events WHERE errors = []"
)


def stream_route_late_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Route rows arriving after their daily rollup to a side table and report days to reprocess."""
    work_dir = new_scratch_path(spark, "lateness")
    user_table = UserTable(spark, f"{work_dir}/users")
    late_table = UserTable(spark, f"{work_dir}/late", schemas.EVENT_SCHEMA)
    landing.start_late_routing(
        stream_table(spark, data_dir, "user_events"),
        signup_rules(as_of),
        user_table,
        late_table,
        LoadTable(spark, f"{work_dir}/rejects", REJECTED_EVENT_SCHEMA),
        _create_checkpoint(spark),
    ).awaitTermination()
    return landing.find_days_to_reprocess(user_table.read(), late_table.read())


STREAM_ROUTE_LATE_ROWS_SQL = f"""
WITH {EVENTS}
SELECT created_at::DATE AS run_date, count(*) FILTER (days_late <= 0) AS on_time_rows,
    count(*) FILTER (days_late > 0) AS late_rows, greatest(max(days_late), 0)::INT AS max_days_late,
    late_rows > 0 AS needs_rerun
FROM (SELECT *, arrived_at::DATE - created_at::DATE AS days_late FROM events)
WHERE errors = [] AND created_at IS NOT NULL GROUP BY 1
"""


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return one incident per run of consecutive hours where a rule's failure rate exceeds 20%."""
    incident_table = SnapshotTable(
        spark, new_scratch_path(spark, "incidents"), counts.INCIDENT_SCHEMA
    )
    events_df = stream_table(spark, data_dir, "user_events")
    rules = signup_rules(as_of)
    counts.start_rule_alerts(
        events_df, rules, incident_table, _create_checkpoint(spark)
    ).awaitTermination()
    return incident_table.read()


STREAM_RULE_ALERTS_SQL = f"""
WITH {EVENTS}, {RULES}, bad_hours AS (
    SELECT rule_label, date_trunc('hour', arrived_at) AS hour_start, count(*) AS checked,
        count(*) FILTER (rule_label IN errors) AS failed
    FROM events, rules GROUP BY 1, 2 HAVING failed * 5 > checked
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rule_label ORDER BY hour_start) AS place
    FROM bad_hours
)
SELECT rule_label, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    sum(checked)::BIGINT AS checked, sum(failed)::BIGINT AS failed
FROM numbered GROUP BY rule_label, hour_start - place * INTERVAL 1 HOUR
"""


def stream_signup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more sign-ups per email address with a ten-minute session gap."""
    burst_table = ChangeTable(
        spark, new_scratch_path(spark, "bursts"), bursts.BURST_SCHEMA, bursts.BURST_KEY
    )
    events_df = stream_table(spark, data_dir, "user_events")
    bursts.start_burst_monitor(
        events_df, burst_table, _create_checkpoint(spark)
    ).awaitTermination()
    return burst_table.read()


STREAM_SIGNUP_BURSTS_SQL = f"""
WITH {EVENTS}, marked AS (
    SELECT lower(email) AS address, id, created_at,
        created_at > lag(created_at) OVER (PARTITION BY lower(email) ORDER BY created_at)
            + INTERVAL 10 MINUTE AS after_pause
    FROM events WHERE id <> '' AND email <> '' AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY address ORDER BY created_at) AS burst
    FROM marked
)
SELECT address, min(created_at) AS first_at, max(created_at) AS last_at,
    count(DISTINCT id) AS signups, count(*) AS row_count
FROM numbered GROUP BY address, burst HAVING signups >= 3
"""


def stream_match_dead_letters(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Match each invalid message to any dead letters published for it within the next hour."""
    output_path = new_scratch_path(spark, "matches")
    match_table = ChangeTable(
        spark, output_path, lost_letters.MATCH_SCHEMA, lost_letters.MATCH_KEY
    )
    lost_letters.start_dead_letter_monitor(
        stream_table(spark, data_dir, "user_messages"),
        stream_table(spark, data_dir, "dead_letters"),
        get_user_schema(),
        signup_rules(as_of),
        match_table,
        _create_checkpoint(spark),
    ).awaitTermination()
    return match_table.read()


STREAM_MATCH_DEAD_LETTERS_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}, {DEAD_LETTERS}
SELECT sent.msg_partition, sent.msg_offset, id, count(letter.appended_at) AS letters,
    min(letter.appended_at) AS first_letter_at, count(letter.appended_at) = 0 AS lost
FROM screened sent LEFT JOIN letters letter ON letter.msg_key = id
    AND letter.appended_at BETWEEN sent.appended_at AND sent.appended_at + INTERVAL 1 HOUR
WHERE errors <> [] AND id <> '' GROUP BY ALL
"""


def stream_flag_known_people(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Classify each valid event as a redelivery, a returning user or a new user."""
    classified_table = LoadTable(
        spark, new_scratch_path(spark, "marked"), landing.CLASSIFIED_EVENT_SCHEMA
    )
    events_df = _stream_valid_events(spark, data_dir, as_of)
    users_df = read_table(spark, data_dir, "created_users")
    landing.start_event_classification(
        events_df, users_df, classified_table, _create_checkpoint(spark)
    ).awaitTermination()
    return classified_table.read()


STREAM_FLAG_KNOWN_PEOPLE_SQL = f"""
WITH {EVENTS}, {USERS}, people AS (
    SELECT lower(email) AS known_address, count(DISTINCT id) AS signups,
        min(created_at) AS first_seen_at
    FROM users GROUP BY 1
)
SELECT id, arrived_at, lower(email) AS address, coalesce(signups, 0) AS known_signups,
    first_seen_at,
    CASE WHEN id IN (SELECT id FROM users) THEN 'redelivered'
        WHEN signups > 0 THEN 'returning' ELSE 'new' END AS kind
FROM events LEFT JOIN people ON known_address = lower(email) WHERE errors = []
"""


def stream_partition_stalls(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Detect periods when a user topic partition received no messages for more than an hour."""
    stall_table = SnapshotTable(
        spark, new_scratch_path(spark, "stalls"), stalls.STALL_SCHEMA
    )
    messages_df = stream_table(spark, data_dir, "user_messages")
    stalls.start_stall_monitor(
        messages_df, stall_table, _create_checkpoint(spark), as_of
    ).awaitTermination()
    return stall_table.read()


STREAM_PARTITION_STALLS_SQL = f"""
WITH {MESSAGES}, silences AS (
    SELECT msg_partition, appended_at AS silent_from,
        lead(appended_at) OVER (PARTITION BY msg_partition ORDER BY appended_at) AS resumed_at
    FROM messages WHERE appended_at <= {NOW}
)
SELECT *, (epoch_us(coalesce(resumed_at, {NOW})) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM silences WHERE coalesce(resumed_at, {NOW}) > silent_from + INTERVAL 1 HOUR
"""
