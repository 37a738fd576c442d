"""Data quality checks and failure reports for incoming events and ingested users."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from rollcall import schemas
from rollcall.jobs import validation
from rollcall.operators import quality, quality_reports
from rollcall.operators.dead_letters import parse_envelopes, restore_dead_letters
from rollcall.operators.quality import ERRORS, Rule, concat_error_labels, signup_rules
from rollcall.plans.common import (
    CLOCK,
    EVENTS,
    FAILED_RULES,
    FIELDS,
    LABELS,
    RULES,
    SPACES,
    USERS,
)
from rollcall.schemas import TEXT_FIELDS, TIME_FIELDS, USER_FIELDS
from rollcall.sources.dataset import read_table
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.topics import FolderTopic


def _get_failing_events(
    spark: SparkSession, data_dir: str, label: str, as_of: datetime = CLOCK
) -> DataFrame:
    return read_table(spark, data_dir, "user_events").filter(
        dict(signup_rules(as_of))[label]
    )


_FAILING_EVENTS_SELECT = f"WITH {EVENTS} SELECT * EXCLUDE (errors) FROM events WHERE"


def rule_missing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null or empty id."""
    return _get_failing_events(spark, data_dir, "missing_id")


RULE_MISSING_ID_SQL = f"{_FAILING_EVENTS_SELECT} 'missing_id' IN errors"


def rule_invalid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null or malformed email."""
    return _get_failing_events(spark, data_dir, "invalid_email")


RULE_INVALID_EMAIL_SQL = f"{_FAILING_EVENTS_SELECT} 'invalid_email' IN errors"


def rule_missing_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null or empty username."""
    return _get_failing_events(spark, data_dir, "missing_username")


RULE_MISSING_USERNAME_SQL = f"{_FAILING_EVENTS_SELECT} 'missing_username' IN errors"


def rule_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null or empty country."""
    return _get_failing_events(spark, data_dir, "missing_country")


RULE_MISSING_COUNTRY_SQL = f"{_FAILING_EVENTS_SELECT} 'missing_country' IN errors"


def rule_future_registration(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return events with a registration date strictly after `as_of`."""
    return _get_failing_events(spark, data_dir, "registered_date_in_future", as_of)


RULE_FUTURE_REGISTRATION_SQL = (
    f"{_FAILING_EVENTS_SELECT} 'registered_date_in_future' IN errors"
)


def tag_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Tag each raw event with the labels of the rules it fails."""
    events = read_table(spark, data_dir, "user_events")
    return concat_error_labels(quality.tag_errors(events, signup_rules(as_of)))


TAG_ERRORS_SQL = (
    f"WITH {EVENTS} SELECT * EXCLUDE (errors), {LABELS} AS {ERRORS} FROM events"
)


def tag_validation_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return each event's user fields with its error labels and an `is_valid` flag."""
    records = read_table(spark, data_dir, "user_events").select(*USER_FIELDS)
    tagged_records = quality.tag_errors(records, signup_rules(as_of))
    return concat_error_labels(tagged_records.withColumn("is_valid", size(ERRORS) == 0))


TAG_VALIDATION_ERRORS_SQL = f"""
WITH {EVENTS} SELECT {FIELDS}, {LABELS} AS {ERRORS}, errors = [] AS is_valid FROM events
"""


def valid_users(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return the user fields of events that pass every rule."""
    records = read_table(spark, data_dir, "user_events").select(*USER_FIELDS)
    return quality.valid_rows(records, signup_rules(as_of))


VALID_USERS_SQL = f"WITH {EVENTS} SELECT {FIELDS} FROM events WHERE errors = []"


def invalid_users(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return the user fields and error labels of events that fail any rule."""
    records = read_table(spark, data_dir, "user_events").select(*USER_FIELDS)
    return concat_error_labels(quality.invalid_rows(records, signup_rules(as_of)))


INVALID_USERS_SQL = f"""
WITH {EVENTS} SELECT {FIELDS}, {LABELS} AS {ERRORS} FROM events WHERE errors <> []
"""


def daily_rule_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Report each rule's daily failure rate and the number of rows that fail only that rule."""
    events = read_table(spark, data_dir, "user_events")
    return quality_reports.build_rule_scorecard(events, signup_rules(as_of))


DAILY_RULE_SCORECARD_SQL = f"""
WITH {EVENTS}, {RULES}
SELECT arrived_at::DATE AS arrival_day, rule_label, count(*) AS checked,
    count(*) FILTER (rule_label IN errors) AS failed,
    count(*) FILTER (errors = [rule_label]) AS failed_alone, failed / checked AS fail_rate
FROM events, rules GROUP BY 1, 2
"""


def explain_rule_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Find data slices with unusually high rule failure rates, for root cause analysis."""
    events = read_table(spark, data_dir, "user_events")
    return quality_reports.find_failure_slices(events, signup_rules(as_of))


EXPLAIN_RULE_FAILURES_SQL = f"""
WITH {EVENTS}, {RULES}, checks AS (
    SELECT rule_label, nullif(country, '') AS country, nullif(gender, '') AS gender,
        arrived_at::DATE AS arrival_day, hour(arrived_at)::INT AS arrival_hour,
        rule_label IN errors AS fails
    FROM events, rules
), overall AS (
    SELECT rule_label, count(*) AS all_checked, count(*) FILTER (fails) AS all_failed
    FROM checks GROUP BY 1
), slices AS (
    SELECT rule_label, country, gender, arrival_day, arrival_hour,
        count(*) AS checked, count(*) FILTER (fails) AS failed,
        4 - bit_count(grouping(country, gender, arrival_day, arrival_hour)) AS fixed
    FROM checks GROUP BY rule_label, CUBE (country, gender, arrival_day, arrival_hour)
)
SELECT slices.* EXCLUDE (fixed), (failed / checked) / (all_failed / all_checked) AS lift
FROM slices JOIN overall USING (rule_label)
WHERE fixed IN (1, 2)
    AND fixed = list_count([country, gender, arrival_day::VARCHAR, arrival_hour::VARCHAR])
    AND failed > 0 AND failed * 10 >= all_failed
    AND failed * all_checked >= 2 * all_failed * checked
"""


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 12 user fields by day, including the seven with no validation rule."""
    return quality_reports.profile_columns(read_table(spark, data_dir, "user_events"))


EVENT_COLUMN_PROFILE_SQL = f"WITH {EVENTS}" + " UNION ALL ".join(
    f"""
    SELECT arrived_at::DATE AS arrival_day, '{name}' AS field_name, count(*) AS total_rows,
        count(*) - count({name}) AS null_rows, count(*) FILTER ({text_expr} = '') AS empty_rows,
        count(DISTINCT {name}) AS distinct_values,
        min(length({text_expr}))::INT AS min_length, max(length({text_expr}))::INT AS max_length,
        min({time_expr}) AS min_time, max({time_expr}) AS max_time
    FROM events GROUP BY 1
    """
    for name, text_expr, time_expr in (
        [(name, name, "NULL::TIMESTAMP") for name in TEXT_FIELDS]
        + [(name, "NULL::VARCHAR", name) for name in TIME_FIELDS]
    )
)


def revalidate_landed_users(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Revalidate ingested users against `rules` (strict by default); return quarantined rows."""
    scratch_dir = new_scratch_path(spark, "revalidation")
    quarantine = LoadTable(
        spark, f"{scratch_dir}/quarantine", validation.REJECTED_USER_SCHEMA
    )
    validation.revalidate(
        read_table(spark, data_dir, "created_users"),
        quality.strict_rules() if rules is None else rules,
        UserTable(spark, f"{scratch_dir}/cleaned"),
        quarantine,
    )
    return concat_error_labels(quarantine.read())


REVALIDATE_LANDED_USERS_SQL = f"""
WITH {USERS}
SELECT *, concat_ws(',',
    if(regexp_full_match(id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}'),
        NULL, 'id_not_uuid'),
    if(trim(username, {SPACES}) = '', 'blank_username', NULL),
    if(trim(country, {SPACES}) = '', 'blank_country', NULL),
    if(regexp_matches(phone, '[0-9]'), NULL, 'missing_phone'),
    if(registered_date > created_at, 'registered_after_created', NULL)
) AS {ERRORS}
FROM users WHERE {ERRORS} <> ''
"""


def _run_quality_gate(
    events: DataFrame, rules: Sequence[Rule]
) -> tuple[UserTable, FolderTopic, LoadTable]:
    """Run the quality gate with load id `gate`; return the user, dead-letter and holding sinks."""
    spark = events.sparkSession
    scratch_dir = new_scratch_path(spark, "gate")
    users = UserTable(spark, f"{scratch_dir}/users", schemas.EVENT_SCHEMA)
    dead_letters = FolderTopic(
        spark, f"{scratch_dir}/dead_letters", schemas.DEAD_LETTER_SCHEMA
    )
    holding_table = LoadTable(spark, f"{scratch_dir}/holding", schemas.EVENT_SCHEMA)
    validation.apply_quality_gate(
        events, rules, users, dead_letters, holding_table, load_id="gate"
    )
    return users, dead_letters, holding_table


def batch_quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Route events, holding batches that are over 25% invalid; count rows per batch and sink."""
    events = read_table(spark, data_dir, "user_events")
    rules = signup_rules(as_of)
    users, dead_letters, holding_table = _run_quality_gate(events, rules)
    outputs = {
        "landed_rows": users.read(),
        "dead_rows": parse_envelopes(dead_letters.read(), fields=()),
        "held_rows": holding_table.read(),
    }
    report = validation.evaluate_batch_quality(events, rules)
    for count_col, df in outputs.items():
        counts = df.groupBy("batch_id").agg(count("*").alias(count_col))
        report = report.join(counts, "batch_id", "left")
    return report.fillna(0, list(outputs))


BATCH_QUALITY_GATE_SQL = f"""
WITH {EVENTS}
SELECT batch_id, count(*) AS total_rows, count(*) FILTER (errors <> []) AS invalid_rows,
    invalid_rows * 4 > total_rows AS held, if(held, 0, total_rows - invalid_rows) AS landed_rows,
    if(held, 0, invalid_rows) AS dead_rows, if(held, total_rows, 0) AS held_rows
FROM events GROUP BY batch_id
"""


def release_held_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Run the quality gate, release held batches that pass after email repair, and union all sinks.

    The release runs twice to exercise idempotency.
    """
    rules = signup_rules(as_of)
    users, dead_letters, holding_table = _run_quality_gate(
        read_table(spark, data_dir, "user_events"), rules
    )
    for _ in range(2):
        validation.release_batches(
            holding_table, validation.mend_emails, rules, users, dead_letters
        )

    def tag_with_sink(sink: str, df: DataFrame) -> DataFrame:
        is_released = lit(sink != "held") & ~col("part").startswith("load_id=gate")
        metadata_cols = (
            lit(sink).alias("sink"),
            "batch_id",
            is_released.alias("released"),
        )
        return df.select(*metadata_cols, *USER_FIELDS)

    return (
        tag_with_sink("table", users.read_with_part())
        .union(
            tag_with_sink(
                "dead_letter", restore_dead_letters(dead_letters.table.read_with_part())
            )
        )
        .union(tag_with_sink("held", holding_table.read_with_part()))
    )


RELEASE_HELD_BATCHES_SQL = f"""
WITH {EVENTS}, mended AS (
    SELECT * REPLACE ({FAILED_RULES} AS errors) FROM (
        SELECT * REPLACE (
            if('invalid_email' IN errors, trim(replace(email, '%40', '@'), {SPACES}), email)
            AS email
        )
        FROM events
    )
), held AS (
    SELECT batch_id FROM events GROUP BY 1 HAVING count(*) FILTER (errors <> []) * 4 > count(*)
), let_through AS (
    SELECT batch_id FROM mended SEMI JOIN held USING (batch_id)
    GROUP BY 1 HAVING count(*) FILTER (errors <> []) * 4 <= count(*)
), routed AS (
    SELECT *, CASE WHEN NOT released AND batch_id IN (FROM held) THEN 'held'
        WHEN errors = [] THEN 'table' ELSE 'dead_letter' END AS sink
    FROM (
        SELECT *, false AS released FROM events ANTI JOIN let_through USING (batch_id)
        UNION ALL SELECT *, true FROM mended SEMI JOIN let_through USING (batch_id)
    )
)
SELECT sink, batch_id, released,
    {", ".join(f"if(sink = 'dead_letter', nullif({n}, 'None'), {n}) AS {n}" for n in TEXT_FIELDS)},
    registered_date, created_at
FROM routed
"""
