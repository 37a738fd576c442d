"""Sessionization and as-of joins that avoid sorting all of a key's rows in one partition."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, struct, when

from rollcall.functions.times import HOUR, shift, slot
from rollcall.operators.skew import Lookup, salted_join


def with_run_start(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionize intervals (`first_at`, `last_at`), adding the session start as `run_start`.

    Inactivity longer than `gap` ends a session. Intervals may overlap. Pre-aggregate events to one
    interval per key and time bucket of width `gap`: a session cannot break inside such a bucket,
    and this bounds the window partition size for a skewed key.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = col("first_at") <= shift(max_previous_end, gap)
    marked_df = intervals_df.withColumn(
        "run_start", when(within_gap, None).otherwise(col("first_at"))
    )
    return marked_df.withColumn("run_start", F.max("run_start").over(key_window))


def as_of_join(
    df: DataFrame, history_df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest `history_df` record at or before each row's timestamp.

    Timestamp ties resolve to the greatest value, and unmatched rows get null. To avoid joining
    each row to its full history, both sides are unioned into one timeline per key, partitioned by
    hour and forward-filled. Each hour is seeded with the last value from earlier hours.
    """
    query_times_df = df.select(key, time_col).dropna()
    matched_history_df = Lookup(query_times_df.select(key).distinct(), [key]).join(
        history_df, "left_semi"
    )
    values_df = matched_history_df.dropna(subset=time_col).select(
        key, time_col, struct(time_col, value_col).alias("found")
    )
    timeline_df = (
        values_df.unionByName(
            query_times_df.withColumn("asked", lit(True)), allowMissingColumns=True
        )
        .groupBy(key, time_col)
        .agg(F.max("found").alias("found"), F.max("asked").alias("asked"))
        .withColumn("hour", slot(time_col, HOUR))
    )

    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        timeline_df.groupBy(key, "hour")
        .agg(F.max("found").alias("found"), F.max("asked").alias("asked"))
        .withColumn("found", F.max("found").over(prior_hours_window))
        .filter("asked")
        .drop("asked")
    )

    fill_window = Window.partitionBy(key, "hour").orderBy(asc_nulls_first(time_col))
    as_of_df = (
        timeline_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(value_col, F.max("found").over(fill_window)[value_col])
        .filter("asked")
        .select(key, time_col, value_col)
    )
    return salted_join(df, as_of_df, [key, time_col])
