"""Plans for publishing, parsing, replaying and repairing dead-letter queue (DLQ) records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from rollcall import schemas
from rollcall.jobs import recovery
from rollcall.jobs.validation import dead_letter_events
from rollcall.operators import dead_letters
from rollcall.operators.quality import (
    ERRORS,
    invalid_rows,
    concat_error_labels,
    signup_rules,
)
from rollcall.plans.common import (
    CLOCK,
    EVENTS,
    FAILED_RULES,
    FIELDS,
    ROW_ORDER_DESC,
    LABELS,
    DEAD_LETTERS,
    SPACES,
    USERS,
    plain_time_sql,
)
from rollcall.schemas import POSITION_FIELDS, TEXT_FIELDS, TIME_FIELDS, USER_FIELDS
from rollcall.sources.dataset import read_table, table_path
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.topics import FolderTopic

_AS_TEXT = ", ".join(
    [f"coalesce({name}, 'None') AS {name}" for name in TEXT_FIELDS]
    + [f"coalesce({plain_time_sql(name)}, 'None') AS {name}" for name in TIME_FIELDS]
)
_ENVELOPES = f"""{EVENTS}, texts AS (
    SELECT {_AS_TEXT}, errors, batch_id FROM events WHERE errors <> []
), envelopes AS (
    SELECT *, id AS msg_key, to_json({{
        original_record: struct_pack({FIELDS}), validation_errors: errors, batch_id: batch_id
    }})::VARCHAR AS msg_value
    FROM texts
)"""

_STORED_TEXTS = ", ".join(
    f"if(json_type(record, '$.{name}') = 'VARCHAR', nullif(record ->> '{name}', 'None'), NULL)"
    f" AS {name}"
    for name in USER_FIELDS
)
_STORED_TIMES = ", ".join(rf"""CASE
        WHEN regexp_full_match({name}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{6}})?')
        THEN try_cast({name} AS TIMESTAMP) END AS {name}""" for name in TIME_FIELDS)
RESTORED_DEAD_LETTERS = f"""{DEAD_LETTERS}, opened AS (
    SELECT *, if(json_valid(msg_value), msg_value, NULL) AS envelope,
        envelope -> 'original_record' AS record,
        coalesce(json_type(record) = 'OBJECT', false) AS readable,
        json_extract(envelope, '$.validation_errors[*]') AS labels
    FROM letters
), restored AS (
    SELECT * REPLACE ({_STORED_TIMES}) FROM (
        SELECT msg_partition, msg_offset, appended_at, readable, {_STORED_TEXTS},
            CASE WHEN readable THEN if(
                list_bool_and([json_type(label) = 'VARCHAR' FOR label IN labels]),
                array_to_string([label ->> '$' FOR label IN labels], ','), ''
            ) END AS {ERRORS},
            CASE WHEN readable AND json_type(envelope, '$.batch_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(envelope ->> 'batch_id' AS BIGINT) END AS batch_id
        FROM opened
    )
)"""


def _publish_and_read_dlq(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    dlq_topic = FolderTopic(
        spark, new_scratch_path(spark, "dead-letters"), schemas.DEAD_LETTER_SCHEMA
    )
    dead_letter_events(
        read_table(spark, data_dir, "user_events"), signup_rules(as_of), dlq_topic
    )
    return dlq_topic.read().select("msg_key", "msg_value")


def dlq_envelope(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return the message key and JSON envelope for each invalid event."""
    invalid_df = invalid_rows(
        read_table(spark, data_dir, "user_events"), signup_rules(as_of)
    )
    return dead_letters.build_envelopes(invalid_df, col("batch_id"))


DLQ_ENVELOPE_SQL = f"WITH {_ENVELOPES} SELECT msg_key, msg_value FROM envelopes"


def publish_dlq(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Publish invalid events to the DLQ and return the stored keys and values."""
    return _publish_and_read_dlq(spark, data_dir, as_of)


PUBLISH_DLQ_SQL = DLQ_ENVELOPE_SQL


def publish_dead_letters(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Publish invalid events to the DLQ and return each message with its parsed envelope."""
    parsed_df = concat_error_labels(
        dead_letters.parse_envelopes(_publish_and_read_dlq(spark, data_dir, as_of))
    )
    return parsed_df.select("msg_key", "msg_value", "batch_id", ERRORS, *USER_FIELDS)


PUBLISH_DEAD_LETTERS_SQL = f"""
WITH {_ENVELOPES}
SELECT msg_key, msg_value, batch_id, {LABELS} AS {ERRORS}, {FIELDS} FROM envelopes
"""


def parse_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the DLQ into a typed table, quarantine malformed messages, and return both sets."""
    work_dir = new_scratch_path(spark, "unpacking")
    parsed_table = LoadTable(
        spark, f"{work_dir}/letters", recovery.RESTORED_DEAD_LETTER_SCHEMA
    )
    quarantine_table = LoadTable(
        spark, f"{work_dir}/quarantine", schemas.DEAD_LETTER_SCHEMA
    )
    recovery.unpack_dead_letters(
        read_table(spark, data_dir, "dead_letters"), parsed_table, quarantine_table
    )

    parsed_df = concat_error_labels(parsed_table.read()).withColumn(
        "readable", lit(True)
    )
    malformed_df = quarantine_table.read().select(
        *POSITION_FIELDS, lit(False).alias("readable")
    )
    combined_df = parsed_df.unionByName(malformed_df, allowMissingColumns=True)
    return combined_df.select(
        *POSITION_FIELDS, "readable", *USER_FIELDS, ERRORS, "batch_id"
    )


PARSE_DEAD_LETTERS_SQL = (
    f"WITH {RESTORED_DEAD_LETTERS} SELECT * EXCLUDE (appended_at) FROM restored"
)


def replay_dead_letters(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Replay now-valid DLQ records into a copy of the user table and return the added rows."""
    work_dir = new_scratch_path(spark, "replay")
    user_table = UserTable(
        spark, f"{work_dir}/users", history=table_path(data_dir, "created_users")
    )
    recovery.replay_letters(
        read_table(spark, data_dir, "dead_letters"),
        signup_rules(as_of),
        user_table,
        leftovers=LoadTable(spark, f"{work_dir}/leftovers", schemas.DEAD_LETTER_SCHEMA),
        load_id="replay",
    )
    return user_table.read_load("replay")


REPLAY_DEAD_LETTERS_SQL = f"""
WITH {RESTORED_DEAD_LETTERS}
SELECT {FIELDS} FROM restored
WHERE {FAILED_RULES} = [] AND created_at IS NOT NULL AND id NOT IN (SELECT id FROM created_users)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY appended_at DESC, msg_partition DESC, msg_offset DESC
) = 1
"""


def repair_dead_letters(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Propose repairs: trim the email, fill missing username and country from the prior sign-up."""
    repaired_df = dead_letters.propose_repairs(
        read_table(spark, data_dir, "dead_letters"),
        read_table(spark, data_dir, "created_users"),
        signup_rules(as_of),
    )
    remaining_errors = array_join("remaining_errors", ",").alias("remaining_errors")
    return repaired_df.select(
        *POSITION_FIELDS, "id", "email", "username", "country", remaining_errors
    )


REPAIR_DEAD_LETTERS_SQL = f"""
WITH {RESTORED_DEAD_LETTERS}, {USERS}, donors AS (
    SELECT lower(email) AS address, created_at AS donated_at,
        username AS donor_username, country AS donor_country
    FROM users
    QUALIFY row_number() OVER (PARTITION BY address, created_at ORDER BY {ROW_ORDER_DESC}) = 1
), repaired AS (
    SELECT * REPLACE (
        coalesce(nullif(username, ''), donor_username, username) AS username,
        coalesce(nullif(country, ''), donor_country, country) AS country
    )
    FROM (SELECT * REPLACE (trim(email, {SPACES}) AS email) FROM restored WHERE readable)
    LEFT JOIN donors ON address = lower(email) AND donated_at <= created_at
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY donated_at DESC) = 1
)
SELECT msg_partition, msg_offset, id, email, username, country, {LABELS} AS remaining_errors
FROM (SELECT *, {FAILED_RULES} AS errors FROM repaired)
"""


def dead_letter_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unresolved DLQ records by day and error combination to help prioritize fixes."""
    dlq_df = read_table(spark, data_dir, "dead_letters")
    return dead_letters.backlog(dlq_df, read_table(spark, data_dir, "created_users"))


DEAD_LETTER_BACKLOG_SQL = f"""
WITH {RESTORED_DEAD_LETTERS}, marked AS (
    SELECT *, coalesce(id, '') = '' OR id NOT IN (SELECT id FROM created_users) AS is_open
    FROM restored
)
SELECT appended_at::DATE AS letter_day, if(readable, {ERRORS}, 'unreadable') AS reasons,
    count(*) AS letters, count(*) FILTER (is_open) AS open_letters,
    count(DISTINCT nullif(id, '')) FILTER (is_open) AS open_ids,
    min(appended_at) FILTER (is_open) AS oldest_open_at
FROM marked GROUP BY 1, 2
"""
