"""Reading, copying, compacting and reconciling the stored topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.functions.avro import get_user_schema
from rollcall.operators import offsets
from rollcall.operators.messages import (
    get_decoded_records,
    encode_messages,
    has_all_fields,
)
from rollcall.plans.common import (
    EVENTS,
    FIELDS,
    DEAD_LETTERS,
    MESSAGES,
    SCHEMA_ID,
    VALIDATED_MESSAGES,
    USERS,
)
from rollcall.plans.wire import hex_key_value_columns
from rollcall.schemas import POSITION_FIELDS, USER_FIELDS
from rollcall.sources.dataset import read_table, stream_table
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.runner import Progress, for_each_batch

_HEX_MESSAGE_COLUMNS = """msg_partition, msg_offset, appended_at,
    hex(msg_key) AS key_hex, hex(msg_value) AS value_hex"""


def scan_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user topic into an archive and return the archived messages."""
    scratch_dir = new_scratch_path(spark, "archive")
    archive = FolderTopic(spark, f"{scratch_dir}/topic")
    for_each_batch(
        stream_table(spark, data_dir, "user_messages"),
        lambda messages, batch: archive.publish(messages, batch.load_id),
        Progress.until_caught_up(f"{scratch_dir}/progress"),
    ).awaitTermination()
    return archive.read().select(
        *POSITION_FIELDS, "appended_at", *hex_key_value_columns()
    )


SCAN_TOPIC_SQL = f"WITH {MESSAGES} SELECT {_HEX_MESSAGE_COLUMNS} FROM messages"


def publish_topic(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Publish events with no null user fields and return the topic's decoded records."""
    schema = get_user_schema(schema_id)
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    complete_events = read_table(spark, data_dir, "user_events").filter(
        has_all_fields(schema)
    )
    topic.publish(encode_messages(complete_events, schema))
    return get_decoded_records(topic.read(), schema).select(
        col("msg_key").cast("string"), *USER_FIELDS
    )


PUBLISH_TOPIC_SQL = f"""
WITH {EVENTS}
SELECT id AS msg_key, * REPLACE (
    date_trunc('millisecond', registered_date) AS registered_date,
    date_trunc('millisecond', created_at) AS created_at
)
FROM (SELECT {FIELDS} FROM events) WHERE COLUMNS(*) IS NOT NULL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the user and dead-letter topics, which consumers silently skip."""
    messages, dead_letters = (
        read_table(spark, data_dir, name).select(
            lit(name).alias("topic"), *POSITION_FIELDS, "appended_at"
        )
        for name in ("user_messages", "dead_letters")
    )
    return offsets.find_offset_gaps(
        messages.union(dead_letters), log=["topic", "msg_partition"]
    )


TOPIC_OFFSET_GAPS_SQL = f"""
WITH {MESSAGES}, {DEAD_LETTERS}, entries AS (
    SELECT 'user_messages' AS topic, msg_partition, msg_offset, appended_at FROM messages
    UNION ALL SELECT 'dead_letters', msg_partition, msg_offset, appended_at FROM letters
)
SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - lag(msg_offset) OVER log - 1 AS missing_count,
    lag(appended_at) OVER log AS before_at, appended_at AS after_at
FROM entries WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""


def recover_consumer_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's resume offset and consumer lag after checkpoint loss."""
    messages = read_table(spark, data_dir, "user_messages")
    users = read_table(spark, data_dir, "created_users")
    records = get_decoded_records(messages, get_user_schema(), ["id", "created_at"])
    return offsets.get_resume_offsets(messages, records, users)


RECOVER_CONSUMER_POSITION_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}, {USERS}, marked AS (
    SELECT *, EXISTS (
        FROM users WHERE users.id = screened.id AND users.created_at = screened.created_at
    ) AS landed
    FROM screened
), placed AS (
    SELECT *, coalesce(max(if(landed, msg_offset, NULL)) OVER log + 1, min(msg_offset) OVER log)
        AS resume_offset
    FROM marked WINDOW log AS (PARTITION BY msg_partition)
)
SELECT msg_partition, resume_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (landed) AS landed_messages,
    count(*) FILTER (msg_offset >= resume_offset) AS lag_messages,
    min(appended_at) FILTER (msg_offset >= resume_offset) AS oldest_waiting_at
FROM placed GROUP BY msg_partition, resume_offset
"""


def compact_topic_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user topic compacted to the latest message per key, without tombstoned keys."""
    compacted_topic = FolderTopic(spark, new_scratch_path(spark, "compacted-topic"))
    compacted_topic.publish(
        offsets.compact_by_key(read_table(spark, data_dir, "user_messages"))
    )
    return compacted_topic.read().select(
        *POSITION_FIELDS, "appended_at", *hex_key_value_columns()
    )


COMPACT_TOPIC_BY_KEY_SQL = f"""
WITH {MESSAGES}
SELECT {_HEX_MESSAGE_COLUMNS} FROM messages
QUALIFY msg_key IS NULL OR (
    msg_offset = max(msg_offset) OVER (PARTITION BY msg_partition, msg_key)
    AND msg_value IS NOT NULL
)
"""


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per partition by whether the key matches the id. Run before compacting."""
    messages = read_table(spark, data_dir, "user_messages")
    return offsets.audit_keys(get_decoded_records(messages, get_user_schema(), ["id"]))


MESSAGE_KEY_AUDIT_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}
SELECT msg_partition,
    CASE WHEN msg_key IS NULL THEN 'no_key' WHEN msg_key = '' THEN 'empty_key'
        WHEN msg_key = encode(id) THEN 'own_id' ELSE 'other_key' END AS key_kind,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) / sum(count(*)) OVER (PARTITION BY msg_partition) AS partition_share
FROM screened WHERE decoded GROUP BY 1, 2
"""


def reconcile_topic_with_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each topic id was ingested, dead-lettered, both or neither, with counts."""
    return offsets.reconcile(
        get_decoded_records(
            read_table(spark, data_dir, "user_messages"), get_user_schema(), ["id"]
        ),
        read_table(spark, data_dir, "created_users"),
        read_table(spark, data_dir, "dead_letters"),
    )


RECONCILE_TOPIC_WITH_SINKS_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}, counts AS (
    SELECT id, count(*) AS messages,
        (SELECT count(*) FROM created_users WHERE created_users.id = screened.id) AS landed_rows,
        (SELECT count(*) FROM dead_letters WHERE dead_letters.msg_key = screened.id) AS dead_rows
    FROM screened WHERE id <> '' GROUP BY id
)
SELECT *,
    if(landed_rows = 0, if(dead_rows = 0, 'missing', 'dead'), if(dead_rows = 0, 'landed', 'both'))
        AS status,
    landed_rows + dead_rows > messages AS over_delivered
FROM counts
"""
