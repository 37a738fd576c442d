"""Row-level data quality rules, and helpers that use them to tag and split rows.

Rules are plain column expressions, so they use code generation in both batch and streaming jobs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    size,
    when,
)

from rollcall.functions.text import is_null_or_empty, trim_whitespace
from rollcall.functions.times import timestamp_or_now

ERRORS = "validation_errors"

# A valid email has one @, no whitespace, and a dot inside the domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# The fields checked by `signup_rules`.
VALIDATED_FIELDS = ("id", "email", "username", "country", "registered_date")

UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


class Rule(NamedTuple):
    """An error label and its failure condition. A row passes if the condition is null."""

    label: str
    condition: Column

    @property
    def failed(self) -> Column:
        return coalesce(self.condition, lit(False))


def signup_rules(as_of: datetime | None = None) -> list[Rule]:
    """Return the five rules that a sign-up must pass before it is loaded.

    `as_of` defaults to Spark's current timestamp, which suits streaming because it is fixed per
    micro-batch. In a batch job it changes between writes, so pass `as_of` for multiple outputs.
    """
    return [
        Rule("missing_id", is_null_or_empty("id")),
        Rule("invalid_email", ~coalesce("email", lit("")).rlike(EMAIL_PATTERN)),
        Rule("missing_username", is_null_or_empty("username")),
        Rule("missing_country", is_null_or_empty("country")),
        Rule(
            "registered_date_in_future",
            col("registered_date") > timestamp_or_now(as_of),
        ),
    ]


def strict_rules() -> list[Rule]:
    """Return rules that check landed rows for issues the sign-up rules do not catch."""
    return [
        Rule("id_not_uuid", ~col("id").rlike(UUID_PATTERN)),
        Rule("blank_username", trim_whitespace("username") == ""),
        Rule("blank_country", trim_whitespace("country") == ""),
        Rule("missing_phone", ~coalesce("phone", lit("")).rlike("[0-9]")),
        Rule("registered_after_created", col("registered_date") > col("created_at")),
    ]


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule. The result is never null."""
    return reduce(and_, (~rule.failed for rule in rules), lit(True))


def failed_labels(rules: Sequence[Rule]) -> Column:
    """Return the labels of the rules that a row fails, in rule order."""
    labels = [rule.label for rule in rules]
    if not all(labels) or len(set(labels)) < len(labels):
        raise ValueError(
            f"Rule labels must be distinct and not empty, but are {labels}"
        )
    # `array_compact` would be more readable, but it disables whole-stage code generation.
    labels_or_empty = array(
        *(when(rule.condition, rule.label).otherwise("") for rule in rules)
    )
    return array_remove(labels_or_empty.cast("array<string>"), "")


def tag_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `validation_errors`, which is empty for valid rows. No rows are dropped."""
    return df.withColumn(ERRORS, failed_labels(rules))


def split_valid_invalid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Only the invalid rows keep `validation_errors`."""
    is_valid = size(ERRORS) == 0
    return tagged.filter(is_valid).drop(ERRORS), tagged.filter(~is_valid)


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_rules(rules))


def invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with their `validation_errors`."""
    return tag_errors(df.filter(~passes_rules(rules)), rules)


def with_created_at_rule(rules: Sequence[Rule]) -> list[Rule]:
    """Extend `rules` with a `created_at` null check, for jobs that partition by creation day."""
    return [*rules, Rule("missing_created_at", col("created_at").isNull())]


def concat_error_labels(df: DataFrame) -> DataFrame:
    """Convert `validation_errors` to a comma-separated string for flat reports."""
    return df.withColumn(ERRORS, array_join(ERRORS, ","))
