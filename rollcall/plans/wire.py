"""Encoding, decoding and migrating user topic messages."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rollcall import schemas
from rollcall.functions.avro import (
    extract_frame_body,
    extract_schema_id,
    get_user_schema,
)
from rollcall.jobs import producer
from rollcall.operators import messages as wire
from rollcall.plans.common import (
    FIELDS,
    MESSAGES,
    DECODED_BODIES,
    SCHEMA_ID,
    VALIDATED_MESSAGES,
    USERS,
    plain_time_sql,
)
from rollcall.schemas import POSITION_FIELDS, TEXT_FIELDS, TIME_FIELDS, USER_FIELDS
from rollcall.sources.dataset import read_table
from rollcall.sources.loads import LoadTable
from rollcall.sources.registry import USER_SUBJECT, get_latest_schema
from rollcall.sources.scratch import materialize, new_scratch_path
from rollcall.sources.topics import FolderTopic

log = logging.getLogger(__name__)


def _varint_sql(expr: str) -> str:
    zigzag = f"if({expr} >= 0, 2 * {expr}, -2 * {expr} - 1)"
    return f"""array_to_string([
        printf('%02X', rest % 128 + if(rest > 127, 128, 0))
        FOR rest IN [{zigzag} >> bit FOR bit IN range(0, 63, 7) IF bit = 0 OR {zigzag} >> bit > 0]
    ], '')"""


_FRAME_HEX = " || ".join(
    [f"'00{SCHEMA_ID:08X}'"]
    + [f"{_varint_sql(f'strlen({name})')} || hex({name})" for name in TEXT_FIELDS]
    + [
        _varint_sql(f"epoch_ms(date_trunc('millisecond', {name}))")
        for name in TIME_FIELDS
    ]
)

_HEADERS = """headers AS (
    SELECT msg_partition, msg_offset,
        CASE WHEN octet_length(msg_value) >= 5 THEN ('0x' || hex(msg_value)[1:2])::INT END AS magic,
        CASE WHEN octet_length(msg_value) >= 5
            THEN ('0x' || hex(msg_value)[3:10])::BIGINT END AS schema_id
    FROM messages
), claims AS (
    SELECT headers.*, subject, version_no, schema_text
    FROM headers
    LEFT JOIN schema_versions known ON magic = 0 AND headers.schema_id = known.schema_id
)"""

_WRITER_SCHEMA_CTES = f"""{MESSAGES}, {_HEADERS}, bodies AS (
    SELECT msg_partition, msg_offset, schema_text ->> '$.fields[*].name' AS names,
        [kind = 'string' FOR kind IN (schema_text ->> '$.fields[*].type')] AS is_text,
        substr(hex(msg_value), 11) AS rest
    FROM messages JOIN claims USING (msg_partition, msg_offset) WHERE subject = '{USER_SUBJECT}'
), {DECODED_BODIES}, by_writer AS (
    SELECT * FROM messages JOIN claims USING (msg_partition, msg_offset)
    LEFT JOIN records USING (msg_partition, msg_offset)
)"""


def hex_key_value_columns() -> list[Column]:
    return [F.hex("msg_key").alias("key_hex"), F.hex("msg_value").alias("value_hex")]


def _read_decoded_messages(
    spark: SparkSession, data_dir: str, fields: Sequence[str] | None = None
) -> DataFrame:
    schema = get_latest_schema(read_table(spark, data_dir, "schema_versions"))
    return wire.decode_messages(
        read_table(spark, data_dir, "user_messages"), schema, fields
    )


def encode_users(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Return the key and framed Avro value, as hex, of each ingested user with no null fields."""
    schema = get_user_schema(schema_id)
    complete_users = read_table(spark, data_dir, "created_users").filter(
        wire.has_all_fields(schema)
    )
    return wire.encode_messages(complete_users, schema).select(*hex_key_value_columns())


ENCODE_USERS_SQL = f"""
WITH {USERS}
SELECT hex(id) AS key_hex, {_FRAME_HEX} AS value_hex FROM users WHERE COLUMNS(*) IS NOT NULL
"""


def encode_user_messages(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Rebuild a topic from the user table, quarantining incomplete rows; return its messages."""
    scratch_dir = new_scratch_path(spark, "republish")
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    producer.republish(
        read_table(spark, data_dir, "created_users"),
        topic,
        get_user_schema(schema_id),
        rejects=LoadTable(spark, f"{scratch_dir}/incomplete", schemas.USER_SCHEMA),
    )
    return topic.read().select(*hex_key_value_columns())


ENCODE_USER_MESSAGES_SQL = ENCODE_USERS_SQL


def strip_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's Avro body and the schema id from its header."""
    return read_table(spark, data_dir, "user_messages").select(
        *POSITION_FIELDS,
        extract_schema_id("msg_value").alias("schema_id"),
        F.hex(extract_frame_body("msg_value")).alias("body_hex"),
    )


STRIP_FRAME_SQL = f"""
WITH {MESSAGES}, {_HEADERS}
SELECT msg_partition, msg_offset, schema_id, substr(hex(msg_value), 11) AS body_hex
FROM messages JOIN headers USING (msg_partition, msg_offset)
"""


def decode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages with the latest schema, flagging failures instead of dropping them."""
    return _read_decoded_messages(spark, data_dir).select(
        *POSITION_FIELDS, "decoded", *USER_FIELDS
    )


DECODE_USERS_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES} SELECT msg_partition, msg_offset, decoded, {FIELDS} FROM screened
"""


def decode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the topic as typed rows, log the decode failure count, and return the rows."""
    observation = Observation()
    failure_count = count_if(~col("decoded")).alias("undecodable")
    records = materialize(
        decode_users(spark, data_dir).observe(observation, failure_count), "decoded"
    )
    log.info("%d messages did not decode", observation.get["undecodable"])
    return records


DECODE_USER_MESSAGES_SQL = DECODE_USERS_SQL


def flatten_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user fields of successfully decoded messages, without partition or offset."""
    return (
        _read_decoded_messages(spark, data_dir).filter("decoded").select(*USER_FIELDS)
    )


FLATTEN_DECODED_SQL = (
    f"WITH RECURSIVE {VALIDATED_MESSAGES} SELECT {FIELDS} FROM screened WHERE decoded"
)


def decode_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's total and undecodable messages."""
    return _read_decoded_messages(spark, data_dir, fields=()).agg(
        count("*").alias("total_rows"),
        count_if(~col("decoded")).alias("undecodable_rows"),
    )


DECODE_FAILURE_COUNT_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}
SELECT count(*) AS total_rows, count(*) FILTER (NOT decoded) AS undecodable_rows FROM screened
"""


def frame_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by header schema id, showing how many are lost or misread if it is ignored."""
    registry = read_table(spark, data_dir, "schema_versions")
    return wire.audit_headers(read_table(spark, data_dir, "user_messages"), registry)


FRAME_HEADER_AUDIT_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}, {_HEADERS}
SELECT magic, schema_id, subject, version_no,
    coalesce(subject = '{USER_SUBJECT}' AND version_no = (
        SELECT max(version_no) FROM schema_versions WHERE subject = '{USER_SUBJECT}'
    ), false) AS is_current,
    count(*) AS messages, count(*) FILTER (decoded) AS decoded_messages,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM screened JOIN claims USING (msg_partition, msg_offset)
GROUP BY magic, schema_id, subject, version_no
"""


def decode_by_writer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message with its header's writer schema; report failure reasons in `status`."""
    registry = read_table(spark, data_dir, "schema_versions")
    records = wire.decode_with_writer_schema(
        read_table(spark, data_dir, "user_messages"), registry
    )
    return records.select(*POSITION_FIELDS, "status", "version_no", *USER_FIELDS)


DECODE_BY_WRITER_SCHEMA_SQL = f"""
WITH RECURSIVE {_WRITER_SCHEMA_CTES}
SELECT msg_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value'
        WHEN magic IS DISTINCT FROM 0 THEN 'bad_frame'
        WHEN subject IS NULL THEN 'unknown_schema'
        WHEN subject <> '{USER_SUBJECT}' THEN 'other_subject'
        WHEN was_read THEN 'ok' ELSE 'bad_body' END AS status,
    if(subject = '{USER_SUBJECT}', version_no, NULL) AS version_no, {FIELDS}
FROM by_writer
"""


def misread_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values the consumer misreads by decoding older messages with the latest schema."""
    registry = read_table(spark, data_dir, "schema_versions")
    return wire.find_decoding_mismatches(
        read_table(spark, data_dir, "user_messages"), registry
    )


def _fields_as_text_sql(table: str) -> str:
    time_exprs = (plain_time_sql(f"{table}.{name}") for name in TIME_FIELDS)
    return ", ".join([*(f"{table}.{name}" for name in TEXT_FIELDS), *time_exprs])


MISREAD_MESSAGE_FIELDS_SQL = f"""
SELECT * FROM (
    SELECT msg_partition, msg_offset, version_no, meant.id,
        unnest({list(USER_FIELDS)}) AS field_name,
        unnest([{_fields_as_text_sql("seen")}]) AS read_as, unnest([{_fields_as_text_sql("meant")}]) AS written_as
    FROM ({DECODE_USERS_SQL}) seen
    JOIN ({DECODE_BY_WRITER_SCHEMA_SQL}) meant USING (msg_partition, msg_offset)
    WHERE decoded AND status = 'ok'
)
WHERE read_as IS DISTINCT FROM written_as
"""


def migrate_topic_schema(
    spark: SparkSession, data_dir: str, schema_id: int = SCHEMA_ID
) -> DataFrame:
    """Migrate the topic to the current schema, quarantining failures; return migrated messages."""
    scratch_dir = new_scratch_path(spark, "migration")
    topic = FolderTopic(spark, f"{scratch_dir}/topic", producer.MIGRATED_MESSAGE_SCHEMA)
    producer.migrate_messages(
        read_table(spark, data_dir, "user_messages"),
        read_table(spark, data_dir, "schema_versions"),
        get_user_schema(schema_id),
        topic,
        rejects=LoadTable(
            spark, f"{scratch_dir}/quarantine", producer.REJECTED_MESSAGE_SCHEMA
        ),
    )
    return topic.read().select(
        *POSITION_FIELDS, "from_version", *hex_key_value_columns()
    )


MIGRATE_TOPIC_SCHEMA_SQL = f"""
WITH RECURSIVE {_WRITER_SCHEMA_CTES}, filled AS (
    SELECT * REPLACE ({", ".join(f"coalesce({name}, '') AS {name}" for name in TEXT_FIELDS)})
    FROM by_writer WHERE registered_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT msg_partition, msg_offset, version_no AS from_version, hex(msg_key) AS key_hex,
    {_FRAME_HEX} AS value_hex
FROM filled
"""
