"""The default reporting period and SQL fragments shared by the plans' reference queries."""

from datetime import UTC, date, datetime

from rollcall.schemas import TEXT_FIELDS, TIME_FIELDS, USER_FIELDS

CLOCK = datetime(2024, 1, 31, tzinfo=UTC)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 1, 30)
RUN_DATE = date(2024, 1, 15)

# Schema registry id of the current sign-up schema.
SCHEMA_ID = 3

NOW = f"TIMESTAMP '{CLOCK:%Y-%m-%d %H:%M:%S}'"
IN_PERIOD = f"BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}'"
FIELDS = ", ".join(USER_FIELDS)
ROW_ORDER_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in USER_FIELDS)
SPACES = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

FAILED_RULES = rf"""list_filter([
    if(coalesce(id, '') = '', 'missing_id', NULL),
    if(regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+\r?\n?'), NULL, 'invalid_email'),
    if(coalesce(username, '') = '', 'missing_username', NULL),
    if(coalesce(country, '') = '', 'missing_country', NULL),
    if(registered_date > {NOW}, 'registered_date_in_future', NULL)
], lambda label: label IS NOT NULL)"""
LABELS = "coalesce(array_to_string(errors, ','), '')"
RULES = """rules AS (SELECT unnest([
    'missing_id', 'invalid_email', 'missing_username', 'missing_country',
    'registered_date_in_future'
]) AS rule_label)"""


def plain_time_sql(timestamp_expr: str) -> str:
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def _in_utc(table: str, *columns: str) -> str:
    utc_cols = ", ".join(f"timezone('UTC', {name}) AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({utc_cols}) FROM {table})"


USERS = f"users AS {_in_utc('created_users', *TIME_FIELDS)}"
RESPONSES = f"responses AS {_in_utc('api_responses', 'fetched_at')}"
MESSAGES = f"messages AS {_in_utc('user_messages', 'appended_at')}"
DEAD_LETTERS = f"letters AS {_in_utc('dead_letters', 'appended_at')}"
EVENTS = f"""events AS (
    SELECT *, {FAILED_RULES} AS errors FROM {_in_utc("user_events", *TIME_FIELDS, "arrived_at")}
)"""

# Decodes `bodies (msg_partition, msg_offset, names, is_text, rest)` one field per recursive step.
# `rest` is the remaining hex-encoded payload, and becomes null at the first decoding error.
_DECODED_FIELDS = ", ".join(
    [f"found[list_position(names, '{name}')] AS {name}" for name in TEXT_FIELDS]
    + [
        f"epoch_ms(found[list_position(names, '{name}')]::BIGINT) AS {name}"
        for name in TIME_FIELDS
    ]
)
DECODED_BODIES = f"""steps AS (
    SELECT msg_partition, msg_offset, names, is_text, rest, []::VARCHAR[] AS found FROM bodies
    UNION ALL
    SELECT msg_partition, msg_offset, names, is_text,
        substr(rest, len(varint) + 1 + if(is_text[len(found) + 1], 2 * size, 0)),
        list_append(found, item)
    FROM (
        SELECT *, CASE
            WHEN is_text[len(found) + 1] THEN CASE WHEN len(varint) + 2 * size <= len(rest)
                THEN try(decode(unhex(substr(rest, len(varint) + 1, 2 * size)))) END
            WHEN number BETWEEN -62135596800000 AND 253402300799999 THEN number::VARCHAR
        END AS item
        FROM (
            SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
                if(number BETWEEN 0 AND len(rest), number, NULL)::BIGINT AS size
            FROM (
                SELECT *, list_sum([
                    (('0x' || substr(varint, 2 * i + 1, 2))::INT % 128)::HUGEINT << (7 * i)
                    FOR i IN range(len(varint) // 2)
                ]) AS zigzag
                FROM (
                    SELECT *, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS varint
                    FROM steps WHERE len(found) < len(names)
                )
            )
        )
    )
    WHERE item IS NOT NULL
), records AS (
    SELECT msg_partition, msg_offset, true AS was_read, {_DECODED_FIELDS}
    FROM steps WHERE len(found) = len(names)
)"""

# Requires `WITH RECURSIVE`. Defines the `screened` CTE: each message with its decoding status,
# decoded fields and validation errors.
VALIDATED_MESSAGES = f"""{MESSAGES}, bodies AS (
    SELECT msg_partition, msg_offset, {list(USER_FIELDS)} AS names,
        {[name in TEXT_FIELDS for name in USER_FIELDS]} AS is_text,
        substr(hex(msg_value), 11) AS rest
    FROM messages
), {DECODED_BODIES}, screened AS (
    SELECT * EXCLUDE (was_read), was_read IS NOT NULL AS decoded,
        if(was_read, {FAILED_RULES}, NULL) AS errors
    FROM messages LEFT JOIN records USING (msg_partition, msg_offset)
)"""
