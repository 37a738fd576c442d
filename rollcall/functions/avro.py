"""Column functions for framed Avro: magic byte 0, a 4-byte big-endian schema id, then the record.

Spark's built-in Avro functions need a jar that PySpark does not ship, and they accept invalid
UTF-8. These functions work on any session and support flat records of strings, integers and
millisecond timestamps, each of which may be nullable.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    conv,
    lit,
    substr,
    substring,
    unix_millis,
    when,
)

from rollcall.functions.avro_batches import (
    NULL_BRANCH,
    TIME,
    read_records,
    write_records,
)
from rollcall.functions.columns import ColumnOrName
from rollcall.schemas import TIME_FIELDS, USER_FIELDS

MAGIC_BYTE = 0
HEADER_BYTES = 5

# Maps each supported Spark type to its Avro and Arrow types.
_TYPES = {
    "string": ("string", pa.string()),
    "timestamp": ({"type": "long", "logicalType": "timestamp-millis"}, TIME),
    "bigint": ("long", pa.int64()),
    "int": ("int", pa.int32()),
}


class Field(NamedTuple):
    """An Avro field and its Spark type. A nullable field is a union with null as branch 0 or 1."""

    name: str
    kind: str
    null_branch: int | None = None

    @classmethod
    def parse(cls, declaration: dict) -> "Field":
        avro_type, null_branch = declaration["type"], None
        if isinstance(avro_type, list) and len(avro_type) == 2 and "null" in avro_type:
            null_branch = avro_type.index("null")
            avro_type = avro_type[1 - null_branch]
        for spark_type, (supported_type, _) in _TYPES.items():
            if _normalize_avro_type(avro_type) == _normalize_avro_type(supported_type):
                return cls(declaration["name"], spark_type, null_branch)
        raise ValueError(
            f"Field {declaration['name']!r} has the Avro type {declaration['type']!r}; only strings, "
            "integers, millisecond timestamps and their unions with null are supported"
        )

    def declaration(self) -> dict:
        branches = [_TYPES[self.kind][0]]
        if self.null_branch is None:
            return {"name": self.name, "type": branches[0]}
        branches.insert(self.null_branch, "null")
        return {"name": self.name, "type": branches}

    def arrow_field(self) -> pa.Field:
        union_metadata = (
            None if self.null_branch is None else {NULL_BRANCH: str(self.null_branch)}
        )
        return pa.field(self.name, _TYPES[self.kind][1], metadata=union_metadata)


@dataclass(frozen=True)
class RecordSchema:
    """The fields of an Avro record in wire order, with an optional registry id and version."""

    fields: tuple[Field, ...]
    schema_id: int | None = None
    version_no: int | None = None

    @classmethod
    def parse(
        cls,
        schema_json: str,
        schema_id: int | None = None,
        version_no: int | None = None,
    ) -> "RecordSchema":
        """Parse Avro schema JSON, rejecting unsupported field types."""
        record = json.loads(schema_json)
        if not isinstance(record, dict) or record.get("type") != "record":
            raise ValueError("The Avro schema does not describe a record")
        return cls(tuple(map(Field.parse, record["fields"])), schema_id, version_no)

    def to_json(self, record_name: str) -> str:
        fields = [field.declaration() for field in self.fields]
        return json.dumps({"type": "record", "name": record_name, "fields": fields})

    def only(self, names: Collection[str]) -> "RecordSchema":
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields if field.null_branch is None)

    @property
    def times(self) -> frozenset[str]:
        return frozenset(
            field.name for field in self.fields if field.kind == "timestamp"
        )

    @property
    def header(self) -> bytes:
        if self.schema_id is None:
            raise ValueError("Messages cannot be framed with a schema that has no id")
        return bytes([MAGIC_BYTE]) + self.schema_id.to_bytes(4, "big")

    @property
    def spark_type(self) -> str:
        return ", ".join(f"`{field.name}` {field.kind}" for field in self.fields)

    @property
    def arrow_type(self) -> pa.StructType:
        return pa.struct(field.arrow_field() for field in self.fields)


def get_user_schema(schema_id: int | None = None) -> RecordSchema:
    """Return the current sign-up schema, for jobs that run without a registry."""
    fields = (
        Field(name, "timestamp" if name in TIME_FIELDS else "string")
        for name in USER_FIELDS
    )
    return RecordSchema(tuple(fields), schema_id)


def extract_magic_byte(value: ColumnOrName) -> Column:
    """Return the first byte, or null if the value is shorter than a header."""
    return _read_header_int(value, 1, 1).cast("int")


def extract_schema_id(value: ColumnOrName) -> Column:
    """Return the unsigned schema id, or null if the value is shorter than a header."""
    return _read_header_int(value, 2, 4).cast("bigint")


def extract_frame_body(value: ColumnOrName) -> Column:
    """Return the bytes after the header, without validating the header."""
    return substr(value, lit(HEADER_BYTES + 1))


def encode_frame(schema: RecordSchema) -> Column:
    """Encode the `schema` columns as a framed message, or null if a required column is null."""
    header = schema.header
    null_branches = [field.null_branch for field in schema.fields]

    def encode(*columns: pa.Array) -> pa.Array:
        return write_records(header, columns, null_branches)

    columns = [
        unix_millis(name) if name in schema.times else name for name in schema.names
    ]
    return arrow_udf(encode, "binary")(*columns)


def decode_body(
    body: ColumnOrName, schema: RecordSchema, fields: Collection[str] | None = None
) -> Column:
    """Decode a body into a record, or null if it does not contain every field of `schema`.

    All fields are validated, but the Python UDF returns only the requested `fields`.
    """
    projected_schema = schema if fields is None else schema.only(fields)
    writer_type = schema.arrow_type
    reader_type = projected_schema.arrow_type

    def decode(bodies: pa.Array) -> pa.Array:
        return read_records(bodies, writer_type, reader_type)

    return arrow_udf(decode, projected_schema.spark_type)(body)


def is_decodable(body: ColumnOrName, schema: RecordSchema) -> Column:
    arrow_type = schema.arrow_type

    def check(bodies: pa.Array) -> pa.Array:
        return read_records(bodies, arrow_type, arrow_type).is_valid()

    return arrow_udf(check, "boolean")(body)


def resolve_body(
    body: ColumnOrName,
    writer_id: ColumnOrName,
    writer_schemas: Sequence[RecordSchema],
    reader_schema: RecordSchema,
) -> Column:
    """Like `decode_body`, but decode each body with the writer schema matching its `writer_id`.

    Fields are matched to `reader_schema` by name. Fields missing from the writer schema are null.
    """
    writer_types = {schema.schema_id: schema.arrow_type for schema in writer_schemas}
    reader_type = reader_schema.arrow_type

    def resolve(bodies: pa.Array, writer_ids: pa.Array) -> pa.Array:
        ids = writer_ids.fill_null(-1).to_numpy()
        # Index 0 holds a null record, the default for rows with no matching writer schema.
        records = [pa.nulls(1, reader_type)]
        record_indices = np.zeros(len(ids), np.int64)
        for schema_id in np.intersect1d(ids, list(writer_types)):
            row_indices = np.flatnonzero(ids == schema_id)
            record_indices[row_indices] = sum(map(len, records)) + np.arange(
                len(row_indices)
            )
            records.append(
                read_records(
                    bodies.take(row_indices), writer_types[schema_id], reader_type
                )
            )
        return pa.concat_arrays(records).take(record_indices)

    return arrow_udf(resolve, reader_schema.spark_type)(body, writer_id)


def _read_header_int(value: ColumnOrName, start: int, length: int) -> Column:
    number = conv(F.hex(substring(value, start, length)), 16, 10)
    return when(F.length(value) >= HEADER_BYTES, number)


def _normalize_avro_type(avro_type: object) -> tuple:
    """Return the base and logical types, ignoring the logical type for strings."""
    declaration = avro_type if isinstance(avro_type, dict) else {"type": avro_type}
    return declaration["type"], declaration["type"] != "string" and declaration.get(
        "logicalType"
    )
