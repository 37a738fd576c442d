"""Reports on ingested sign-ups by day, week, country and cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.times import DAY
from rollcall.operators import breakdowns, daily
from rollcall.plans.common import FIRST_DAY, IN_PERIOD, LAST_DAY, USERS
from rollcall.sources.dataset import read_table

SECOND_WEEK = FIRST_DAY + 7 * DAY

_COUNTS = f"""{USERS}, counts AS (
    SELECT created_at::DATE AS run_date, country, count(*) AS user_count FROM users GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
        AS run_date
)"""


def country_daily_trends(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return daily sign-ups per country with daily change, 7-day average and running total."""
    return daily.country_trends(
        read_table(spark, data_dir, "created_users"), first, last
    )


COUNTRY_DAILY_TRENDS_SQL = f"""
WITH {_COUNTS}, grid AS (
    SELECT country, run_date, coalesce(user_count, 0) AS user_count
    FROM (SELECT DISTINCT country FROM counts WHERE run_date {IN_PERIOD}) CROSS JOIN days
    LEFT JOIN counts USING (country, run_date)
)
SELECT *, user_count - lag(user_count) OVER by_day AS day_change,
    avg(user_count) OVER (by_day ROWS 6 PRECEDING) AS avg_7d,
    (sum(user_count) OVER by_day)::BIGINT AS running_total
FROM grid WINDOW by_day AS (PARTITION BY country ORDER BY run_date)
"""


def top_countries_per_day(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each day's `top_n` countries by sign-ups, with their share of the daily total."""
    return daily.top_countries(read_table(spark, data_dir, "created_users"), top_n)


TOP_COUNTRIES_PER_DAY_SQL = f"""
WITH {_COUNTS}
SELECT run_date,
    (row_number() OVER (PARTITION BY run_date ORDER BY user_count DESC, country))::INT AS place,
    country, user_count, user_count / sum(user_count) OVER (PARTITION BY run_date) AS day_share
FROM counts QUALIFY place <= 5
"""


def country_mix_drift(
    spark: SparkSession, data_dir: str, first: date = SECOND_WEEK, last: date = LAST_DAY
) -> DataFrame:
    """Measure drift in each day's country distribution against the previous seven days.

    Drift is the Jensen-Shannon divergence, ranging from 0 to 1.
    """
    return daily.mix_drift(read_table(spark, data_dir, "created_users"), first, last)


COUNTRY_MIX_DRIFT_SQL = f"""
WITH {_COUNTS}, mixes AS (
    SELECT days.run_date, country,
        sum(if(counts.run_date = days.run_date, user_count, 0)) AS own,
        sum(if(counts.run_date < days.run_date, user_count, 0)) AS earlier
    FROM days LEFT JOIN counts ON counts.run_date BETWEEN days.run_date - 7 AND days.run_date
    WHERE days.run_date >= '{SECOND_WEEK}' GROUP BY ALL
), shares AS (
    SELECT *, own / nullif(sum(own) OVER day, 0) AS p,
        earlier / nullif(sum(earlier) OVER day, 0) AS q
    FROM mixes WINDOW day AS (PARTITION BY run_date)
)
SELECT run_date, sum(own)::BIGINT AS day_rows, sum(earlier)::BIGINT AS baseline_rows,
    sum(if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2
        AS divergence
FROM shares GROUP BY run_date
"""


def weekly_signup_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct sign-ups and distinct emails over a cube of week, country and gender."""
    return breakdowns.weekly_subtotals(read_table(spark, data_dir, "created_users"))


WEEKLY_SIGNUP_SUBTOTALS_SQL = f"""
WITH {USERS}
SELECT concat_ws(',', if(grouping(week_start) = 0, 'week_start', NULL),
        if(grouping(country) = 0, 'country', NULL), if(grouping(gender) = 0, 'gender', NULL)
    ) AS grouped_by,
    week_start, country, gender, count(*) AS row_count, count(DISTINCT id) AS signups,
    count(DISTINCT lower(email)) AS people
FROM (SELECT *, date_trunc('week', created_at)::DATE AS week_start FROM users)
GROUP BY CUBE (week_start, country, gender) HAVING row_count > 0
"""


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and account age at `created_at` by country and registration year."""
    return breakdowns.summarize_cohorts(read_table(spark, data_dir, "created_users"))


REGISTRATION_COHORTS_SQL = f"""
WITH {USERS}
SELECT country, year(registered_date)::INT AS registered_year, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share,
    median(age) AS median_age_days, max(age)::INT AS max_age_days
FROM (SELECT *, created_at::DATE - registered_date::DATE AS age FROM users) GROUP BY 1, 2
"""
