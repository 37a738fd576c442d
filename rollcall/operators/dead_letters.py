"""Dead letters: serialize invalid sign-ups, parse them, and select records to replay or repair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    struct,
    to_json,
    when,
)

from rollcall.functions.columns import build_struct, evaluate_once
from rollcall.functions.documents import parse_json
from rollcall.functions.text import (
    address,
    is_null_or_empty,
    trim_whitespace,
    null_if_empty,
)
from rollcall.functions.times import (
    format_plain_timestamp,
    parse_plain_timestamp,
    utc_day,
)
from rollcall.operators.quality import ERRORS, Rule, failed_labels
from rollcall.operators.skew import Lookup
from rollcall.operators.timelines import as_of_join
from rollcall.schemas import POSITION_FIELDS, TIME_FIELDS, USER_FIELDS
from rollcall.sources.scratch import materialize

# The serialized form of null in an envelope, and the message key for a record with no id field.
NULL_TEXT = "None"
UNKNOWN_KEY = "unknown"

_BACKFILL_FIELDS = ("username", "country")


def build_envelopes(
    invalid_records: DataFrame,
    batch_id: Column | int,
    fields: Sequence[str] = USER_FIELDS,
) -> DataFrame:
    """Build a keyed JSON message per row with its `fields` as text, error labels and batch id."""
    dtypes = dict(invalid_records.dtypes)
    string_cols = {
        name: coalesce(
            (
                format_plain_timestamp(name)
                if dtypes[name] == "timestamp"
                else col(name).cast("string")
            ),
            lit(NULL_TEXT),
        )
        for name in fields
    }
    envelope = build_struct(
        original_record=build_struct(**string_cols),
        validation_errors=ERRORS,
        batch_id=lit(batch_id),
    )
    return invalid_records.select(
        string_cols.get("id", lit(UNKNOWN_KEY)).alias("msg_key"),
        to_json(envelope).alias("msg_value"),
    )


def parse_envelopes(
    dead_letters: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Add `readable`, the record's `fields` as stored text, its error labels and the batch id.

    A message is readable if it is a single JSON object whose `original_record` is an object.
    Values of the wrong JSON type are null, as are all values parsed from an unreadable message.
    """
    parsed, envelope = parse_json(dead_letters, col("msg_value"))
    record = envelope.member("original_record")
    string_cols = {name: record.member(name).text() for name in fields}
    is_readable = col("record.readable")
    error_labels = coalesce(envelope.member(ERRORS).texts(), array())
    return parsed.withColumn(
        "record",
        evaluate_once(build_struct(readable=record.is_object(), **string_cols)),
    ).select(
        *dead_letters.columns,
        "record.*",
        when(is_readable, error_labels).alias(ERRORS),
        when(is_readable, envelope.member("batch_id").integer()).alias("batch_id"),
    )


def restore_dead_letters(
    dead_letters: DataFrame, fields: Sequence[str] = USER_FIELDS, nullable: bool = True
) -> DataFrame:
    """Apply `parse_envelopes`, then restore the original record's timestamps and nulls.

    Pass `nullable=False` for records that could not hold a null, such as decoded messages, in
    which `None` can only have been a literal string.
    """

    def restore_field(name: str) -> Column:
        if name in TIME_FIELDS:
            return parse_plain_timestamp(name)
        return nullif(name, lit(NULL_TEXT)) if nullable else col(name)

    return parse_envelopes(dead_letters, fields).withColumns(
        {name: restore_field(name) for name in fields}
    )


def get_replayable_records(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Return the latest restored dead-letter record for each id that is not in `users`."""
    latest_record = max_by(
        struct(*USER_FIELDS), struct("appended_at", *POSITION_FIELDS)
    )
    records = candidates.groupBy("id").agg(latest_record.alias("record"))
    candidate_ids = Lookup(candidates.select("id").distinct(), ["id"])
    landed_ids = candidate_ids.join(users.select("id"), "left_semi").distinct()
    return records.join(landed_ids, "id", "left_anti").select("record.*")


def propose_repairs(
    dead_letters: DataFrame, users: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the repaired record of each readable dead letter, with its `remaining_errors`.

    The email is trimmed. A missing username or country is backfilled from the same person's latest
    landed sign-up that is not newer than the record.
    """
    readable = (
        restore_dead_letters(dead_letters)
        .filter("readable")
        .select(*POSITION_FIELDS, *USER_FIELDS)
    )
    records = materialize(
        readable.withColumn("email", trim_whitespace("email")), "letters"
    )
    needs_backfill = is_null_or_empty("username") | is_null_or_empty("country")

    # Ties resolve to the greatest row. Fields after `country` cannot affect the backfilled values.
    tiebreak_fields = USER_FIELDS[: USER_FIELDS.index("country") + 1]
    backfill_source = users.select(
        address().alias("address"),
        "created_at",
        struct(*tiebreak_fields).alias("donor"),
    )
    incomplete = records.filter(needs_backfill).withColumn("address", address())
    backfilled = as_of_join(
        incomplete, backfill_source, "address", "created_at", "donor"
    ).withColumns(
        {
            name: coalesce(null_if_empty(name), f"donor.{name}", name)
            for name in _BACKFILL_FIELDS
        }
    )
    repaired = records.filter(~needs_backfill).unionByName(
        backfilled.select(*records.columns)
    )
    return repaired.withColumn("remaining_errors", failed_labels(rules))


def backlog(dead_letters: DataFrame, users: DataFrame) -> DataFrame:
    """Count total and open (id not yet landed) dead letters per day and combination of reasons."""
    reasons = when(col("readable"), array_join(ERRORS, ",")).otherwise("unreadable")
    # Pre-aggregate by id so that even a hot key contributes only a few rows to the join.
    counts_by_id = (
        restore_dead_letters(dead_letters, ["id"])
        .groupBy(
            utc_day("appended_at").alias("letter_day"),
            reasons.alias("reasons"),
            null_if_empty("id").alias("id"),
        )
        .agg(count("*").alias("letters"), F.min("appended_at").alias("oldest_at"))
    )
    landed_ids = users.select("id").distinct().withColumn("landed", lit(True))
    is_open = col("landed").isNull()
    return (
        counts_by_id.join(landed_ids, "id", "left")
        .groupBy("letter_day", "reasons")
        .agg(
            F.sum("letters").alias("letters"),
            F.sum(when(is_open, col("letters")).otherwise(0)).alias("open_letters"),
            count(when(is_open, col("id"))).alias("open_ids"),
            F.min(when(is_open, col("oldest_at"))).alias("oldest_open_at"),
        )
    )
