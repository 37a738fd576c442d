"""Point-in-time freshness checks, and detection of outages and volume anomalies over a period.

Freshness is measured on `created_at`, the producer's event time. A consumer that is processing
an old backlog therefore looks stale, and a row dated in the future counts as fresh.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    median,
    when,
)

from rollcall.functions.columns import first_matching_label, build_struct
from rollcall.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    as_utc,
    end_of_day,
    timestamp_or_now,
    start_of_day,
    millis_between,
    shift,
    slot,
    time_bucket_start,
    utc_hour,
)
from rollcall.operators.periods import (
    created_after,
    created_between,
    created_during,
    hour_calendar,
)


def freshness(
    users: DataFrame, check_times: Sequence[datetime], look_back: timedelta = HOUR
) -> DataFrame:
    """Evaluate all `check_times` in one scan: healthy if any row is newer than `look_back`."""
    check_times = [as_utc(check_time) for check_time in check_times]
    counts = [
        build_struct(
            as_of=timestamp_or_now(check_time),
            recent_count=count_if(
                col("created_at") > timestamp_or_now(check_time - look_back)
            ),
        )
        for check_time in check_times
    ]
    checks = created_after(users, min(check_times) - look_back).agg(
        array(*counts).alias("counts")
    )
    return checks.select(inline("counts")).withColumn(
        "healthy", col("recent_count") > 0
    )


def freshness_per_country(
    users: DataFrame, as_of: datetime, look_back: timedelta = HOUR
) -> DataFrame:
    """Check freshness and count future-dated rows for every country in `users`."""
    created_at = col("created_at")
    check_time = timestamp_or_now(as_of)
    recent_count = count_if(created_at > shift(check_time, -look_back))
    return users.groupBy("country").agg(
        recent_count.alias("recent_count"),
        count_if(created_at > check_time).alias("future_count"),
        (recent_count > 0).alias("healthy"),
        F.max(when(created_at <= check_time, created_at)).alias("last_created_at"),
    )


def backtest_freshness_checks(users: DataFrame, first: date, last: date) -> DataFrame:
    """Evaluate the freshness check as of the end of each hour, using only rows created by then."""
    start = start_of_day(first)
    end = start_of_day(last + DAY)
    hour_end = shift(
        time_bucket_start(shift("created_at", -MICROSECOND), HOUR), HOUR
    ).alias("as_of")
    counts = created_between(users, start + MICROSECOND, end).groupBy(hour_end).count()
    checks = (
        hour_calendar(users.sparkSession, start + HOUR, end, "as_of")
        .join(counts, "as_of", "left")
        .select("as_of", coalesce("count", lit(0)).alias("recent_count"))
        .withColumn("healthy", col("recent_count") > 0)
    )
    # The unpartitioned window has only one row per hour, regardless of the number of sign-ups.
    last_healthy = F.max(when(col("healthy"), col("as_of"))).over(
        Window.orderBy("as_of")
    )
    consecutive_failures = slot("as_of", HOUR) - slot(
        coalesce(last_healthy, timestamp_or_now(start)), HOUR
    )
    return checks.withColumn("failures_in_a_row", consecutive_failures.cast("int"))


def detect_outages(
    users: DataFrame, start: datetime, end: datetime, max_gap: timedelta = HOUR
) -> DataFrame:
    """Return the exact bounds of every gap longer than `max_gap` between `start` and `end`.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and
    last sign-up need to be sorted.
    """
    bounds = users.sparkSession.range(1).select(
        explode(array(timestamp_or_now(start), timestamp_or_now(end)))
    )
    buckets = (
        created_between(users, start, end)
        .select("created_at")
        .union(bounds)
        .groupBy(slot("created_at", max_gap))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("silent_from"),
        )
    )
    gap_end = lead("first_at").over(Window.orderBy("first_at"))
    return (
        buckets.select("silent_from", gap_end.alias("silent_until"))
        .filter(col("silent_until") > shift("silent_from", max_gap))
        .withColumn("silent_ms", millis_between("silent_from", "silent_until"))
    )


def detect_volume_anomalies(
    users: DataFrame, first: date, last: date, tolerance: float = 4
) -> DataFrame:
    """Compare each hour's row count with the median for that hour of the day.

    The threshold is `tolerance` times the median absolute deviation (floored at 1), so that the
    outliers being detected do not inflate it.
    """
    hour_start = time_bucket_start("created_at", HOUR).alias("hour_start")
    counts = created_during(users, first, last).groupBy(hour_start).count()
    hour_window = Window.partitionBy("hour")
    deviation = col("row_count") - col("usual_count")
    threshold = tolerance * greatest("spread", lit(1.0))
    status = first_matching_label(
        {"spike": deviation > threshold, "drop": -deviation > threshold}, "normal"
    )
    return (
        hour_calendar(
            users.sparkSession, start_of_day(first), end_of_day(last), "hour_start"
        )
        .join(counts, "hour_start", "left")
        .withColumns(
            {"row_count": coalesce("count", lit(0)), "hour": utc_hour("hour_start")}
        )
        .withColumn("usual_count", median("row_count").over(hour_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_window))
        .select(
            "hour_start", "row_count", "usual_count", "spread", status.alias("verdict")
        )
    )
