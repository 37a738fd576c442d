"""Convert between sign-ups and the keyed, framed Avro messages of the user topic."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    when,
)

from rollcall.functions import avro
from rollcall.functions.avro import RecordSchema
from rollcall.functions.columns import first_matching_label, build_struct, evaluate_once
from rollcall.functions.times import format_plain_timestamp
from rollcall.operators.quality import ERRORS, Rule, failed_labels
from rollcall.schemas import POSITION_FIELDS
from rollcall.sources.registry import (
    USER_SUBJECT,
    get_latest_schema,
    get_subject_versions,
)


def has_all_fields(schema: RecordSchema) -> Column:
    """Return whether every field required by `schema` is non-null."""
    return reduce(and_, (col(name).isNotNull() for name in schema.required), lit(True))


def encode_messages(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Encode each record as a message keyed by its id. A null required field raises an error."""
    null_field_error = raise_error("A record with a null field cannot be encoded")
    return records.select(
        col("id").cast("binary").alias("msg_key"),
        coalesce(avro.encode_frame(schema), null_field_error).alias("msg_value"),
    )


def decode_messages(
    messages: DataFrame, schema: RecordSchema, fields: Collection[str] | None = None
) -> DataFrame:
    """Add a `decoded` flag and `fields` (all by default). The fields are null if decoding fails.

    The header is ignored, so a body written with another schema may be decoded incorrectly.
    """
    body = avro.extract_frame_body("msg_value")
    if fields is not None and not fields:
        return messages.withColumn(
            "decoded", evaluate_once(avro.is_decodable(body, schema))
        )
    return _flatten_record(messages, avro.decode_body(body, schema, fields))


def get_decoded_records(
    messages: DataFrame, schema: RecordSchema, fields: Collection[str] | None = None
) -> DataFrame:
    """Return the successfully decoded messages with their fields."""
    return decode_messages(messages, schema, fields).filter("decoded").drop("decoded")


def decode_and_validate(
    messages: DataFrame,
    schema: RecordSchema,
    rules: Sequence[Rule],
    fields: Collection[str] | None = None,
) -> DataFrame:
    """Decode and validate messages. `validation_errors` is null if decoding fails."""
    labels = when(col("decoded"), failed_labels(rules))
    return decode_messages(messages, schema, fields).withColumn(ERRORS, labels)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count messages by decoding and validation outcome."""
    decoded = col("decoded")
    error_count = array_size(ERRORS)
    return [
        count("*").alias("total_rows"),
        count_if(~decoded).alias("undecodable_rows"),
        count_if(decoded).alias("decoded_rows"),
        count_if(error_count == 0).alias("valid_rows"),
        count_if(error_count > 0).alias("invalid_rows"),
    ]


def decode_with_writer_schema(
    messages: DataFrame, registry: DataFrame, subject: str = USER_SUBJECT
) -> DataFrame:
    """Decode each message with its header's writer schema and resolve it to the latest schema.

    Adds `status`, which is `ok` or the first failed check, and the writer schema's `version_no`.
    """
    versions = get_subject_versions(registry, subject)
    with_schema = _with_writer_schema(_with_header(messages), registry)
    matches_subject = col("subject") == subject
    record = avro.resolve_body(
        avro.extract_frame_body("msg_value"),
        when(matches_subject, col("schema_id")),
        versions,
        versions[-1],
    )
    status = first_matching_label(
        {
            "no_value": col("msg_value").isNull(),
            "bad_frame": ~col("magic").eqNullSafe(avro.MAGIC_BYTE),
            "unknown_schema": col("subject").isNull(),
            "other_subject": ~matches_subject,
            "bad_body": ~col("decoded"),
        },
        otherwise="ok",
    )
    return _flatten_record(with_schema, record).select(
        *messages.columns,
        status.alias("status"),
        when(matches_subject, col("version_no")).alias("version_no"),
        *versions[-1].names,
    )


def conform_to_schema(records: DataFrame, target_schema: RecordSchema) -> DataFrame:
    """Prepare the output of `decode_with_writer_schema` for encoding with `target_schema`.

    Missing required strings are filled with an empty string. Timestamps have no default, so a
    message missing a required one gets the status `missing_time`.
    """
    text_fields = [
        name for name in target_schema.required if name not in target_schema.times
    ]
    is_incomplete = (col("status") == "ok") & ~has_all_fields(target_schema)
    status = when(is_incomplete, "missing_time").otherwise(col("status"))
    return records.fillna("", text_fields).withColumn("status", status)


def audit_headers(
    messages: DataFrame, registry: DataFrame, subject: str = USER_SUBJECT
) -> DataFrame:
    """Count the messages per header and how many of them decode with the latest schema.

    Messages that decode despite a non-current header may contain incorrect values.
    """
    latest_schema = get_latest_schema(registry, subject)
    header_stats = (
        decode_messages(_with_header(messages), latest_schema, fields=())
        .groupBy("magic", "schema_id")
        .agg(
            count("*").alias("messages"),
            count_if("decoded").alias("decoded_messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    is_current = col("subject").eqNullSafe(subject) & (
        col("version_no") == latest_schema.version_no
    )
    return _with_writer_schema(header_stats, registry).select(
        "magic",
        "schema_id",
        "subject",
        "version_no",
        is_current.alias("is_current"),
        "messages",
        "decoded_messages",
        "first_seen",
        "last_seen",
    )


def find_decoding_mismatches(
    messages: DataFrame, registry: DataFrame, subject: str = USER_SUBJECT
) -> DataFrame:
    """Return one row per field that the latest schema silently decodes to the wrong value."""
    latest_schema = get_latest_schema(registry, subject)
    non_current = messages.filter(
        avro.extract_schema_id("msg_value") != latest_schema.schema_id
    )
    decoded_with_latest = non_current.withColumn(
        "as_read",
        evaluate_once(
            avro.decode_body(avro.extract_frame_body("msg_value"), latest_schema)
        ),
    )
    decoded_with_both = decode_with_writer_schema(
        decoded_with_latest.dropna(subset="as_read"), registry, subject
    )

    def format_value(value: Column, name: str) -> Column:
        return (
            format_plain_timestamp(value)
            if name in latest_schema.times
            else value.cast("string")
        )

    fields = [
        build_struct(
            field_name=lit(name),
            read_as=format_value(col("as_read")[name], name),
            written_as=format_value(col(name), name),
        )
        for name in latest_schema.names
    ]
    return (
        decoded_with_both.filter(col("status") == "ok")
        .select(*POSITION_FIELDS, "version_no", "id", inline(array(*fields)))
        .filter(~col("read_as").eqNullSafe(col("written_as")))
    )


def _flatten_record(messages: DataFrame, record: Column) -> DataFrame:
    decoded = col("record").isNotNull().alias("decoded")
    with_record = messages.withColumn("record", evaluate_once(record))
    return with_record.select(*messages.columns, decoded, "record.*")


def _with_header(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {
            "magic": avro.extract_magic_byte("msg_value"),
            "schema_id": avro.extract_schema_id("msg_value"),
        }
    )


def _with_writer_schema(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the writer schema's `subject` and `version_no` to rows with a valid header.

    The registry is broadcast because it has one small row per schema regardless of message volume.
    """
    schema_lookup = registry.select(
        lit(avro.MAGIC_BYTE).alias("magic"), "schema_id", "subject", "version_no"
    )
    return df.join(broadcast(schema_lookup), ["magic", "schema_id"], "left")
