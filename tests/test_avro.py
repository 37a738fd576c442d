"""Tests for encoding and decoding framed Avro messages. The malformed messages are synthetic."""

import json
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings

from rollcall import schemas
from rollcall.functions.avro import Field, RecordSchema, get_user_schema
from rollcall.operators.messages import decode_messages, encode_messages
from rollcall.schemas import USER_FIELDS
from rollcall.sources.registry import get_latest_schema
from tests.builders import (
    EPOCH,
    at,
    make_df,
    framed,
    make_log_entries,
    registry,
    schema_text,
    user,
    encode_varint,
)
from tests.results import records, values

FIRST_MILLI = -62_135_596_800_000
LAST_MILLI = 253_402_300_799_999
DETERMINISTIC_SETTINGS = settings(
    max_examples=300,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)


def reference_decode_pair(body: bytes | None):
    byte_iter = iter(body or b"")

    def read_long() -> int:
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = next(byte_iter)
            zigzag += (byte % 128) << shift
            if byte < 128 and zigzag < 2**64:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise OverflowError

    try:
        size = read_long()
        text = bytes([next(byte_iter) for _ in range(size)]).decode()
        timestamp = EPOCH + timedelta(milliseconds=read_long())
        return {"text": text, "time": timestamp} if size >= 0 else None
    except (StopIteration, UnicodeDecodeError, OverflowError):
        return None


def test_encoding_matches_java_avro_library(spark):
    record = user(
        last_name="",
        picture_url="é" * 5000,
        registered_date=at("1967-07-16 02:50:28.461"),
    )
    avro = spark._jvm.org.apache.avro
    java = spark._jvm.java
    schema = avro.Schema.Parser().parse(schema_text(USER_FIELDS))
    datum = avro.generic.GenericData.Record(schema)
    output = java.io.ByteArrayOutputStream()
    for name, value in record.items():
        datum.put(
            name,
            (
                value
                if isinstance(value, str)
                else (value - EPOCH) // timedelta(milliseconds=1)
            ),
        )
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
    avro.generic.GenericDatumWriter(schema).write(datum, encoder)

    (message,) = records(
        encode_messages(
            make_df(spark, schemas.USER_SCHEMA, [record]), get_user_schema(258)
        )
    )
    assert message["msg_value"] == b"\0\0\0\1\2" + bytes(output.toByteArray())
    assert message["msg_key"] == record["id"].encode()


def test_nullable_and_integer_fields_match_java_avro_library(spark):
    fields = Field("id", "string", 0), Field("size", "bigint", 1), Field("hour", "int")
    schema = RecordSchema(fields, schema_id=1)
    assert RecordSchema.parse(schema.to_json("Sample"), 1) == schema
    rows = [
        {"id": None, "size": -(2**63), "hour": 2**31 - 1},
        {"id": "", "size": None, "hour": -1},
    ]

    avro = spark._jvm.org.apache.avro
    java = spark._jvm.java
    expected = []
    java_schema = avro.Schema.Parser().parse(schema.to_json("Sample"))
    for row in rows:
        datum = avro.generic.GenericData.Record(java_schema)
        output = java.io.ByteArrayOutputStream()
        for name, value in row.items():
            datum.put(name, value)
        encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output, None)
        avro.generic.GenericDatumWriter(java_schema).write(datum, encoder)
        expected.append(schema.header + bytes(output.toByteArray()))
    encoded_df = encode_messages(
        make_df(spark, "id string, size bigint, hour int", rows), schema
    )
    assert [message["msg_value"] for message in records(encoded_df)] == expected

    malformed = [
        schema.header + body for body in (b"\4\2\0", b"\0\2" + encode_varint(2**31))
    ]
    messages_df = make_df(
        spark, schemas.MESSAGE_SCHEMA, make_log_entries(expected + malformed)
    )
    assert (
        records(
            decode_messages(messages_df, schema).filter("decoded").select(*schema.names)
        )
        == rows
    )


@pytest.mark.parametrize("fields", [[], ["id"]])
def test_unselected_fields_are_validated_but_not_returned(spark, fields):
    messages_df = make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        make_log_entries([framed(user()), framed(user())[:-1]]),
    )
    decoded_df = decode_messages(messages_df, get_user_schema(), fields)
    assert decoded_df.columns == [*messages_df.columns, "decoded", *fields]
    assert values(decoded_df, "decoded", "msg_offset") == [True, False]


def test_decoding_ignores_header_content_and_trailing_bytes(spark):
    body = framed(user())[5:]
    messages = make_log_entries(
        [b"\0\0\0\0\3" + body, b"junk!" + body + b"junk", body[:4], None]
    )
    decoded_df = decode_messages(
        make_df(spark, schemas.MESSAGE_SCHEMA, messages), get_user_schema()
    )
    assert values(decoded_df, "decoded", "msg_offset") == [True, True, False, False]
    assert records(decoded_df.filter("decoded").select(*USER_FIELDS)) == [
        user(),
        user(),
    ]
    assert (
        records(decoded_df.filter("NOT decoded").select(*USER_FIELDS))
        == [dict.fromkeys(user())] * 2
    )


@pytest.mark.parametrize("field", ["phone", "created_at"])
def test_encoding_rejects_null_in_required_field(spark, field):
    invalid_df = make_df(spark, schemas.USER_SCHEMA, [user(**{field: None})])
    with pytest.raises(Exception, match="null field cannot be encoded"):
        encode_messages(invalid_df, get_user_schema(3)).collect()


@pytest.mark.parametrize(
    "avro_type",
    [
        "double",
        ["int", "string"],
        ["null", "string", "long"],
        {"type": "array", "items": "int"},
        {"type": "long", "logicalType": "timestamp-micros"},
    ],
)
def test_rejects_unsupported_field_types(avro_type):
    schema_json = json.dumps(
        {"type": "record", "fields": [{"name": "age", "type": avro_type}]}
    )
    with pytest.raises(ValueError, match="'age'"):
        RecordSchema.parse(schema_json)


def test_latest_schema_is_highest_version_for_subject(spark):
    oldest, *others = registry()
    registry_df = make_df(
        spark, schemas.REGISTRY_SCHEMA, [oldest | {"schema_text": '"bytes"'}, *others]
    )
    assert get_latest_schema(registry_df).schema_id == 3
    with pytest.raises(LookupError, match="orders-value"):
        get_latest_schema(registry_df, "orders-value")
