"""Schemas for each pipeline stage, from the user source to the daily summary."""

# Sign-up fields, in the order used by the wire format and the user table.
TEXT_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "email",
    "username",
    "country",
    "post_code",
    "phone",
    "picture_url",
)
TIME_FIELDS = ("registered_date", "created_at")
USER_FIELDS = TEXT_FIELDS + TIME_FIELDS

# An ingested sign-up. `registered_date` is when the account was opened at the source and
# `created_at` is the timestamp set by the producer.
USER_SCHEMA = ", ".join(
    f"{name} {'timestamp' if name in TIME_FIELDS else 'string'}" for name in USER_FIELDS
)

# Partition column for stored user tables: the UTC date of `created_at`.
CREATED_DAY = "created_day"

# A decoded sign-up event, before validation.
EVENT_SCHEMA = f"{USER_SCHEMA}, arrived_at timestamp, batch_id bigint"

# An HTTP response from the user source.
RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp, http_status int, body string"
)

# The partition and offset that identify a message within its topic.
POSITION_FIELDS = ("msg_partition", "msg_offset")
_LOG_ENTRY_SCHEMA = "msg_partition bigint, msg_offset bigint, appended_at timestamp"

# Message schemas for the user topic (framed Avro) and the dead-letter topic (JSON).
MESSAGE_SCHEMA = f"{_LOG_ENTRY_SCHEMA}, msg_key binary, msg_value binary"
DEAD_LETTER_SCHEMA = f"{_LOG_ENTRY_SCHEMA}, msg_key string, msg_value string"

REGISTRY_SCHEMA = "schema_id bigint, subject string, version_no int, schema_text string"

DAILY_COUNT_SCHEMA = "run_date date, country string, user_count int"

# A user's data erasure request. The email is stored as entered, without normalization.
ERASURE_REQUEST_SCHEMA = "request_id bigint, email string, requested_at timestamp"
