"""Plans for user analytics and identity resolution over ingested sign-ups."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import people
from rollcall.plans.common import ROW_ORDER_DESC, USERS
from rollcall.sources.dataset import read_table
from rollcall.sources.loads import LoadTable
from rollcall.sources.scratch import new_scratch_path, short_lived_scratch


def username_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames shared by multiple email addresses. No rule or key enforces uniqueness."""
    return people.find_username_conflicts(read_table(spark, data_dir, "created_users"))


USERNAME_CONFLICTS_SQL = f"""
WITH {USERS}
SELECT lower(username) AS username_key, count(DISTINCT lower(email)) AS addresses,
    count(DISTINCT id) AS signups, min(created_at) AS first_claimed_at,
    first(lower(email) ORDER BY created_at, lower(email)) AS first_address
FROM users GROUP BY 1 HAVING addresses > 1
"""


def new_and_returning_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning users per day, identified by email address."""
    return people.count_new_and_returning(read_table(spark, data_dir, "created_users"))


NEW_AND_RETURNING_PEOPLE_SQL = f"""
WITH {USERS}, visits AS (
    SELECT id, lower(email) AS address, created_at::DATE AS run_date,
        min(created_at::DATE) OVER (PARTITION BY lower(email)) AS first_day
    FROM users
), days AS (
    SELECT run_date, count(DISTINCT id) AS signups, count(DISTINCT address) AS people,
        count(DISTINCT address) FILTER (first_day = run_date) AS new_people,
        people - new_people AS returning_people
    FROM visits GROUP BY run_date
)
SELECT *, (sum(new_people) OVER (ORDER BY run_date))::BIGINT AS people_so_far FROM days
"""


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's country, postcode and phone."""
    history_table = LoadTable(
        spark, new_scratch_path(spark, "profile-history"), people.PROFILE_VERSION_SCHEMA
    )
    with short_lived_scratch(spark):
        history_table.append(
            people.profile_history(read_table(spark, data_dir, "created_users"))
        )
    return history_table.read()


USER_PROFILE_HISTORY_SQL = f"""
WITH {USERS}, moments AS (
    SELECT lower(email) AS address, country, post_code, phone, created_at FROM users
    QUALIFY row_number() OVER (PARTITION BY address, created_at ORDER BY {ROW_ORDER_DESC}) = 1
), changes AS (
    SELECT * FROM moments
    QUALIFY [country, post_code, phone] IS DISTINCT FROM
        lag([country, post_code, phone]) OVER (PARTITION BY address ORDER BY created_at)
)
SELECT address, row_number() OVER person AS version_no, country, post_code, phone,
    created_at AS valid_from, lead(created_at) OVER person AS valid_to
FROM changes WINDOW person AS (PARTITION BY address ORDER BY created_at)
"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids by shared emails and phone numbers to identify a person or account ring."""
    return people.cluster_identities(read_table(spark, data_dir, "created_users"))
