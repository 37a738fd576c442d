"""Time filters for sign-ups, and calendars that preserve empty periods in reports.

The filters compare `created_at` with literals, so they can be pushed down to Parquet and
databases. Tables with a `created_day` column also benefit from partition pruning.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, timestamp_seconds, unix_seconds

from rollcall.functions.times import (
    HOUR,
    as_utc,
    end_of_day,
    timestamp_or_now,
    start_of_day,
    is_in_days,
    utc_day,
)
from rollcall.schemas import CREATED_DAY


def created_between(users: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Return the rows created between `first` and `last`, inclusive."""
    bounds = timestamp_or_now(first), timestamp_or_now(last)
    if CREATED_DAY in users.columns:
        users = users.filter(col(CREATED_DAY).between(*map(utc_day, bounds)))
    return users.filter(col("created_at").between(*bounds))


def created_after(users: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows created strictly after `cutoff`, with no upper bound."""
    if CREATED_DAY in users.columns:
        users = users.filter(col(CREATED_DAY) >= utc_day(timestamp_or_now(cutoff)))
    return users.filter(col("created_at") > timestamp_or_now(cutoff))


def created_during(users: DataFrame, first: date, last: date) -> DataFrame:
    """Return the rows created within an inclusive range of UTC days."""
    return created_between(users, start_of_day(first), end_of_day(last))


def created_on(users: DataFrame, days: Collection[date]) -> DataFrame:
    """Return the rows created on any of the given UTC days, which need not be consecutive."""
    if not days:
        return users.filter(lit(False))
    day = col(CREATED_DAY) if CREATED_DAY in users.columns else utc_day("created_at")
    return created_during(users, min(days), max(days)).filter(is_in_days(day, days))


def get_creation_days(users: DataFrame) -> list[date]:
    """Collect the sorted, distinct UTC creation days. The list is small regardless of row count."""
    days = users.select(utc_day("created_at")).dropna().distinct()
    return sorted(day for (day,) in days.collect())


def day_calendar(
    spark: SparkSession, first: date, last: date, column_name: str
) -> DataFrame:
    """Return one row per day from `first` to `last`, inclusive."""
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(first), col("id").cast("int")).alias(column_name)
    )


def hour_calendar(
    spark: SparkSession, first: datetime, last: datetime, column_name: str
) -> DataFrame:
    """Return timestamps at one-hour intervals from `first` up to `last`, inclusive."""
    offsets = spark.range(
        0, (as_utc(last) - as_utc(first)) // HOUR + 1, numPartitions=1
    )
    epoch_seconds = unix_seconds(timestamp_or_now(first)) + col("id") * HOUR.seconds
    return offsets.select(timestamp_seconds(epoch_seconds).alias(column_name))
