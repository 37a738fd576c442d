"""Deduplicate replayed and corrected records to one row per id.

The row with the latest `created_at` is kept, and ties resolve to the greatest row in field order.
This is a plain max, so it is idempotent and supports partial aggregation before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from rollcall.functions.columns import build_struct
from rollcall.functions.times import utc_day
from rollcall.operators.skew import split_skewed_rows
from rollcall.schemas import TEXT_FIELDS, TIME_FIELDS, USER_FIELDS

_TIEBREAK_FIELDS = [name for name in USER_FIELDS if name not in ("id", "created_at")]


def get_latest_versions(users_df: DataFrame) -> DataFrame:
    """Return the latest record for each id."""
    latest_df = users_df.groupBy("id").agg(F.max(_version_sort_key()).alias("winner"))
    return latest_df.select(*_unpack_version("winner"))


def deduplicate(users_df: DataFrame) -> DataFrame:
    """Return the latest record per id, with counts of its rows (`copies`) and distinct `versions`.

    Non-skewed ids are shuffled and sorted once, which makes duplicates adjacent. Skewed ids use a
    two-stage aggregation, with partial aggregation reducing the rows before each shuffle.
    """
    non_skewed_df, skewed_df = split_skewed_rows(
        users_df.select("id", _version_sort_key().alias("version")), ["id"]
    )
    previous_version = lag("version").over(Window.partitionBy("id").orderBy("version"))
    marked_df = non_skewed_df.withColumn(
        "is_new", ~col("version").eqNullSafe(previous_version)
    )
    latest_df = marked_df.groupBy("id").agg(
        F.max("version").alias("winner"),
        count("*").alias("copies"),
        count_if("is_new").alias("versions"),
    )
    if skewed_df is not None:
        versions_by_id = skewed_df.groupBy("id", "version").count().groupBy("id")
        latest_df = latest_df.union(
            versions_by_id.agg(F.max("version"), F.sum("count"), count("*"))
        )
    return latest_df.select(*_unpack_version("winner"), "copies", "versions")


def record_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the record's 12 fields."""
    # JSON preserves nulls and field boundaries. Timestamps are numeric to preserve microseconds.
    timestamp_cols = (unix_micros(name).alias(name) for name in TIME_FIELDS)
    return unhex(sha2(to_json(struct(*TEXT_FIELDS, *timestamp_cols)), 256))


def count_redeliveries(events_df: DataFrame) -> DataFrame:
    """Count new ids, corrections and duplicates per arrival day, ignoring events without an id.

    Only the first-seen day of each id and version is needed. That is a min, so it is partially
    aggregated before the shuffle.
    """
    kind = col("kind")
    dedup_keys = array(
        build_struct(kind=lit("id"), key=col("id").cast("binary")),
        build_struct(kind=lit("version"), key=record_digest()),
    )
    arrivals_df = events_df.filter(col("id") != "").withColumn(
        "arrival_day", utc_day("arrived_at")
    )
    first_seen_df = (
        arrivals_df.select("arrival_day", inline(dedup_keys))
        .groupBy("kind", "key")
        .agg(F.min("arrival_day").alias("arrival_day"))
    )
    row_count, version_count, id_count = (
        count_if(kind == name) for name in ("row", "version", "id")
    )
    return (
        first_seen_df.select("arrival_day", kind)
        .union(arrivals_df.select("arrival_day", lit("row")))
        .groupBy("arrival_day")
        .agg(
            row_count.alias("deliveries"),
            id_count.alias("new_ids"),
            (version_count - id_count).alias("corrections"),
            (row_count - version_count).alias("repeats"),
        )
    )


def merge_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert `incoming_df` into `existing_df`, keeping the latest record for each id.

    `existing_df` must have an `outcome` column: `unchanged`, `updated` or `inserted`. The outcome
    is relative to the initial load, so it does not depend on how the incoming rows were batched.
    """
    # An incoming row has a null outcome, so an identical existing row takes precedence.
    latest_version = F.max(_version_sort_key("outcome")).alias("winner")
    in_initial_load = bool_or(col("outcome") != "inserted").alias("was_loaded")
    change_type = when(col("was_loaded"), "updated").otherwise("inserted")
    return (
        existing_df.select(*USER_FIELDS, "outcome")
        .unionByName(incoming_df.select(*USER_FIELDS), allowMissingColumns=True)
        .groupBy("id")
        .agg(latest_version, in_initial_load)
        .select(
            *_unpack_version("winner"),
            coalesce("winner.outcome", change_type).alias("outcome")
        )
    )


def get_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or supersede an existing row.

    The superseded version, if any, is added as `replaced`. Both inputs must have one row per id.
    """
    existing_versions_df = existing_df.select(
        "id", _version_sort_key().alias("replaced")
    )
    should_upsert = col("replaced").isNull() | (_version_sort_key() > col("replaced"))
    return incoming_df.join(existing_versions_df, "id", "left").filter(should_upsert)


def _version_sort_key(*extra_tiebreakers: str) -> Column:
    return struct("created_at", *_TIEBREAK_FIELDS, *extra_tiebreakers)


def _unpack_version(version_col: str) -> list[Column]:
    return [
        col("id"),
        *(col(version_col)[name].alias(name) for name in USER_FIELDS[1:]),
    ]
