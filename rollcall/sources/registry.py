"""A schema registry backed by a table with one row per subject version."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollcall.functions.avro import Field, RecordSchema
from rollcall.sources.loads import LoadTable

# By convention, a topic's value schemas are registered under the subject `<topic>-value`.
USER_SUBJECT = "users_created-value"


def get_subject_versions(
    registry_df: DataFrame, subject: str = USER_SUBJECT
) -> list[RecordSchema]:
    """Return all schema versions of a subject, oldest first."""
    return list(map(_parse_schema_row, _collect_subject_rows(registry_df, subject)))


def get_latest_schema(
    registry_df: DataFrame, subject: str = USER_SUBJECT
) -> RecordSchema:
    """Return a subject's latest schema without parsing older versions. Raise if it has none."""
    return _parse_schema_row(_collect_subject_rows(registry_df, subject)[-1])


def register_version(
    registry: LoadTable, fields: Sequence[Field], subject: str = USER_SUBJECT
) -> RecordSchema:
    """Register `fields` as a subject's next version with a new id, unless they match the latest."""
    latest = _collect_subject_rows(registry.read(), subject)[-1]
    schema_text = RecordSchema(tuple(fields)).to_json(
        json.loads(latest.schema_text)["name"]
    )
    if schema_text != latest.schema_text:
        new_version_df = registry.read().agg(
            (F.max("schema_id") + 1).alias("schema_id"),
            lit(subject).alias("subject"),
            lit(latest.version_no + 1).alias("version_no"),
            lit(schema_text).alias("schema_text"),
        )
        registry.append(new_version_df)
    return get_latest_schema(registry.read(), subject)


def _collect_subject_rows(registry_df: DataFrame, subject: str) -> list[Row]:
    """Collect a subject's rows in version order. This metadata does not grow with traffic."""
    rows = registry_df.filter(col("subject") == subject).collect()
    if not rows:
        raise LookupError(f"The registry has no schema for the subject {subject!r}")
    return sorted(rows, key=lambda row: (row.version_no, row.schema_id))


def _parse_schema_row(row: Row) -> RecordSchema:
    return RecordSchema.parse(row.schema_text, row.schema_id, row.version_no)
