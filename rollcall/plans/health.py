"""Freshness and volume checks for sign-up ingestion."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.times import DAY, HOUR, start_of_day
from rollcall.operators import freshness
from rollcall.operators.periods import created_after
from rollcall.plans.common import CLOCK, FIRST_DAY, LAST_DAY, NOW, USERS
from rollcall.sources.dataset import read_table

_START = f"TIMESTAMP '{FIRST_DAY}'"
_END = f"TIMESTAMP '{LAST_DAY + DAY}'"
_HOURS = (
    f"hours AS (SELECT unnest(range({_START}, {_END}, INTERVAL 1 HOUR)) AS hour_start)"
)
_FRESHNESS_SELECT = """
SELECT as_of,
    (SELECT count(*) FROM users WHERE created_at > as_of - INTERVAL 1 HOUR) AS recent_count,
    EXISTS (FROM users WHERE created_at > as_of - INTERVAL 1 HOUR) AS healthy
"""


def filter_recent(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return ingested rows less than an hour old at `as_of`, including future-dated rows."""
    return created_after(read_table(spark, data_dir, "created_users"), as_of - HOUR)


FILTER_RECENT_SQL = (
    f"WITH {USERS} SELECT * FROM users WHERE created_at > {NOW} - INTERVAL 1 HOUR"
)


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Count the recent rows at `as_of`, and report healthy if there are any."""
    return freshness.freshness(read_table(spark, data_dir, "created_users"), [as_of])


FRESHNESS_CHECK_SQL = f"WITH {USERS} {_FRESHNESS_SELECT} FROM (SELECT {NOW} AS as_of)"


def hourly_freshness_check(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = (CLOCK, CLOCK + DAY),
) -> DataFrame:
    """Run the hourly freshness check at each given time. Use `jobs.health` to fail when stale."""
    return freshness.freshness(
        read_table(spark, data_dir, "created_users"), check_times
    )


HOURLY_FRESHNESS_CHECK_SQL = f"""
WITH {USERS} {_FRESHNESS_SELECT} FROM (SELECT unnest([{NOW}, {NOW} + INTERVAL 1 DAY]) AS as_of)
"""


def freshness_by_country(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Check freshness per country to detect regional outages that the overall check misses."""
    return freshness.freshness_per_country(
        read_table(spark, data_dir, "created_users"), as_of
    )


FRESHNESS_BY_COUNTRY_SQL = f"""
WITH {USERS}
SELECT country, count(*) FILTER (created_at > {NOW} - INTERVAL 1 HOUR) AS recent_count,
    count(*) FILTER (created_at > {NOW}) AS future_count, recent_count > 0 AS healthy,
    max(created_at) FILTER (created_at <= {NOW}) AS last_created_at
FROM users GROUP BY country
"""


def freshness_history(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Backtest the hourly freshness check to show when and for how long it would have failed."""
    return freshness.backtest_freshness_checks(
        read_table(spark, data_dir, "created_users"), first, last
    )


FRESHNESS_HISTORY_SQL = f"""
WITH {USERS}, {_HOURS}, checks AS (
    SELECT hour_start + INTERVAL 1 HOUR AS as_of, count(created_at) AS recent_count,
        recent_count > 0 AS healthy
    FROM hours
    LEFT JOIN users ON created_at > hour_start AND created_at <= hour_start + INTERVAL 1 HOUR
    GROUP BY hour_start
)
SELECT as_of, recent_count, healthy,
    (count(*) FILTER (NOT healthy) OVER (PARTITION BY spell ORDER BY as_of))::INT
        AS failures_in_a_row
FROM (SELECT *, count(*) FILTER (healthy) OVER (ORDER BY as_of) AS spell FROM checks)
"""


def ingest_outages(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the exact start and end of every gap longer than an hour in the ingested data."""
    users_df = read_table(spark, data_dir, "created_users")
    return freshness.detect_outages(
        users_df, start_of_day(first), start_of_day(last + DAY)
    )


INGEST_OUTAGES_SQL = f"""
WITH {USERS}, moments AS (
    SELECT created_at AS silent_from FROM users WHERE created_at BETWEEN {_START} AND {_END}
    UNION SELECT {_START} UNION SELECT {_END}
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM (SELECT *, lead(silent_from) OVER (ORDER BY silent_from) AS silent_until FROM moments)
WHERE silent_until > silent_from + INTERVAL 1 HOUR
"""


def hourly_volume_anomalies(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return hourly row counts, flagging spikes and drops from the median for that hour of day."""
    return freshness.detect_volume_anomalies(
        read_table(spark, data_dir, "created_users"), first, last
    )


HOURLY_VOLUME_ANOMALIES_SQL = f"""
WITH {USERS}, {_HOURS}, counts AS (
    SELECT hour_start, count(created_at) AS row_count,
        median(count(created_at)) OVER (PARTITION BY hour(hour_start)) AS usual_count
    FROM hours LEFT JOIN users ON date_trunc('hour', created_at) = hour_start GROUP BY hour_start
), spreads AS (
    SELECT *, median(abs(row_count - usual_count)) OVER (PARTITION BY hour(hour_start)) AS spread
    FROM counts
)
SELECT *, CASE WHEN row_count - usual_count > 4 * greatest(spread, 1) THEN 'spike'
    WHEN usual_count - row_count > 4 * greatest(spread, 1) THEN 'drop' ELSE 'normal' END AS verdict
FROM spreads
"""
