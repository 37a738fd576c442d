"""Builders for test input rows. All names, addresses and numbers are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollcall.schemas import TIME_FIELDS, USER_FIELDS
from rollcall.sources.dataset import TABLES
from rollcall.sources.registry import USER_SUBJECT

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Field names in the test schema registry, keyed by schema id. Id 3 is the current schema.
FIELDS_BY_VERSION = {
    1: [name for name in USER_FIELDS if name not in ("phone", "picture_url")],
    2: ["id", "last_name", "first_name", *USER_FIELDS[3:], "referrer"],
    3: list(USER_FIELDS),
    4_000_000_000: ["created_at", "id", "email"],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def user(**overrides) -> dict:
    return {
        "id": "3f2b8c1e-7a4d-4e59-9c60-0d1e2f3a4b5c",
        "first_name": "Zoë",
        "last_name": "Li",
        "gender": "female",
        "email": "zoe@post.example",
        "username": "zoeli",
        "country": "Norvale",
        "post_code": "0150",
        "phone": "555-0101",
        "picture_url": "https://pics.example/1.jpg",
        "registered_date": at("2007-07-09 05:51:59.390"),
        "created_at": at("2024-01-15 12:00"),
    } | overrides


def event(**overrides) -> dict:
    return user(arrived_at=at("2024-01-15 12:00:01"), batch_id=0) | overrides


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    octets = []
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        octets.append(low_bits + 128)
    return bytes([*octets, zigzag])


def framed(record: dict, schema_id: int = 3) -> bytes:
    """Encode a record as Confluent-framed Avro in pure Python. Bytes values are written as is."""
    parts = [b"\x00", schema_id.to_bytes(4, "big")]
    for name in FIELDS_BY_VERSION.get(schema_id, USER_FIELDS):
        value = record.get(name, "")
        if isinstance(value, datetime):
            value = encode_varint((value - EPOCH) // timedelta(milliseconds=1))
        elif isinstance(value, str):
            value = encode_varint(len(value.encode())) + value.encode()
        parts.append(value)
    return b"".join(parts)


def make_log_entries(values) -> list[dict]:
    """Build topic rows with consecutive offsets."""
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "appended_at": at("2024-01-15 12:00") + timedelta(seconds=offset),
            "msg_key": None,
            "msg_value": value,
        }
        for offset, value in enumerate(values)
    ]


def make_api_result(**overrides) -> dict:
    record = user(registered_date="2007-07-09T05:51:59.390Z") | overrides
    return {
        "gender": record["gender"],
        "name": {
            "title": "Dr",
            "first": record["first_name"],
            "last": record["last_name"],
        },
        "location": {"country": record["country"], "postcode": record["post_code"]},
        "email": record["email"],
        "login": {"username": record["username"]},
        "registered": {"date": record["registered_date"]},
        "phone": record["phone"],
        "picture": {"medium": record["picture_url"]},
    }


def body(*results, **dump_options) -> str:
    return json.dumps({"results": results, "info": {"page": 1}}, **dump_options)


def responses(bodies) -> list[dict]:
    defaults = {"fetched_at": at("2024-01-15 12:00:00.123999"), "http_status": 200}
    return [
        defaults | {"response_id": response_id, "body": text}
        for response_id, text in enumerate(bodies)
    ]


def make_dead_letter_envelope(
    record: dict, errors=("missing_country",), batch_id=7
) -> str:
    string_fields = {
        name: str(value).removesuffix("+00:00") for name, value in record.items()
    }
    return json.dumps(
        {
            "original_record": string_fields,
            "validation_errors": errors,
            "batch_id": batch_id,
        }
    )


def schema_text(field_names) -> str:
    timestamp_type = {"type": "long", "logicalType": "timestamp-millis"}
    fields = [
        {"name": name, "type": timestamp_type if name in TIME_FIELDS else "string"}
        for name in field_names
    ]
    return json.dumps({"type": "record", "name": "SignUp", "fields": fields})


def registry() -> list[dict]:
    versions = [(4_000_000_000, 1), (1, 2), (3, 10), (2, 9)]
    rows = [
        (schema_id, USER_SUBJECT, version, FIELDS_BY_VERSION[schema_id])
        for schema_id, version in versions
    ]
    rows.append((257, "visits-value", 10, ["id", "created_at"]))
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "version_no": version,
            "schema_text": schema_text(field_names),
        }
        for schema_id, subject, version, field_names in rows
    ]


def make_arrow_table(schema: str, rows) -> pa.Table:
    fields = (field_ddl.split() for field_ddl in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    )


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def deliver(source_dir: Path, schema: str, rows) -> None:
    """Write `rows` as a new Parquet file in a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def write_dataset(data_dir: Path, **tables) -> str:
    """Write each table as three Parquet files. Omitted tables, except the registry, are empty."""
    tables.setdefault("schema_versions", registry())
    for name, schema in TABLES.items():
        for file_index in range(3):
            deliver(
                data_dir / f"{name}.parquet",
                schema,
                tables.get(name, [])[file_index::3],
            )
    return str(data_dir)
