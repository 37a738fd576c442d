"""Jobs that validate stored rows against data quality rules and route them by the result."""

import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, replace, when

from rollcall import schemas
from rollcall.functions.text import trim_whitespace
from rollcall.operators.dead_letters import build_envelopes
from rollcall.operators.quality import (
    EMAIL_PATTERN,
    ERRORS,
    Rule,
    invalid_rows,
    passes_rules,
    valid_rows,
)
from rollcall.operators.skew import Lookup
from rollcall.sources.loads import LoadTable, RowSink
from rollcall.sources.rewrites import Rewrite, count_rows_by_part
from rollcall.sources.scratch import short_lived_scratch
from rollcall.sources.topics import Topic

log = logging.getLogger(__name__)

REJECTED_USER_SCHEMA = f"{schemas.USER_SCHEMA}, {ERRORS} array<string>"
REJECTED_EVENT_SCHEMA = f"{schemas.EVENT_SCHEMA}, {ERRORS} array<string>"

# A higher ratio of invalid rows in a batch suggests a broken producer.
MAX_INVALID_RATIO = Fraction(1, 4)

_RELEASE_OPERATION = "release"


class RevalidationReport(NamedTuple):
    """Counts of rows written to each table."""

    kept: int
    quarantined: int


class QualityGateReport(NamedTuple):
    """Counts of rows written to each of the three outputs."""

    landed: int
    dead_lettered: int
    held: int


class ReleaseReport(NamedTuple):
    """Counts of batches released by a run and batches still held."""

    released: int
    still_held: int


def dead_letter_events(
    events: DataFrame,
    rules: Sequence[Rule],
    dead_letters: Topic,
    load_id: str | None = None,
) -> int:
    """Publish each invalid event as a dead letter with its original batch id. Return the count."""
    invalid = invalid_rows(events, rules)
    envelopes = build_envelopes(invalid, col("batch_id"))
    sent = 0 if invalid.isEmpty() else dead_letters.publish(envelopes, load_id)
    log.info("Published %d dead letters", sent)
    return sent


def revalidate(
    users: DataFrame,
    rules: Sequence[Rule],
    valid_sink: RowSink,
    quarantine: RowSink,
    load_id: str | None = None,
) -> RevalidationReport:
    """Write rows that pass `rules` to `valid_sink` and quarantine the rest with error labels."""
    report = RevalidationReport(
        kept=valid_sink.append(valid_rows(users, rules), load_id),
        quarantined=quarantine.append(invalid_rows(users, rules), load_id),
    )
    log.info("Kept %d rows and quarantined %d", *report)
    return report


def apply_quality_gate(
    events: DataFrame,
    rules: Sequence[Rule],
    users: RowSink,
    dead_letters: Topic,
    quarantine: RowSink,
    max_invalid_ratio: Fraction = MAX_INVALID_RATIO,
    load_id: str | None = None,
) -> QualityGateReport:
    """Route events to `users` or `dead_letters`, holding batches above `max_invalid_ratio`.

    Held batches are written unchanged to `quarantine` until `release_batches` releases them.
    """
    batch_quality = evaluate_batch_quality(events, rules, max_invalid_ratio)
    with short_lived_scratch(events.sparkSession):
        held_batches = Lookup(
            batch_quality.filter("held").select("batch_id"), ["batch_id"]
        )
        accepted = held_batches.join(events, "left_anti")
        report = QualityGateReport(
            landed=users.append(valid_rows(accepted, rules), load_id),
            dead_lettered=dead_letter_events(accepted, rules, dead_letters, load_id),
            held=quarantine.append(held_batches.join(events, "left_semi"), load_id),
        )
    log.info("Landed %d rows, dead-lettered %d and held back %d", *report)
    return report


def mend_emails(events: DataFrame) -> DataFrame:
    """Decode `%40` and trim whitespace in invalid emails. Valid emails are left unchanged."""
    email = col("email")
    cleaned = trim_whitespace(replace(email, lit("%40"), lit("@")))
    return events.withColumn(
        "email", when(email.rlike(EMAIL_PATTERN), email).otherwise(cleaned)
    )


def release_batches(
    quarantine: LoadTable,
    fix: Callable[[DataFrame], DataFrame],
    rules: Sequence[Rule],
    users: RowSink,
    dead_letters: Topic,
    max_invalid_ratio: Fraction = MAX_INVALID_RATIO,
) -> ReleaseReport:
    """Release held batches that pass the quality gate after `fix`. Leave the rest unchanged.

    After a failure, rerun with the same fix and rules so that no rows are lost or duplicated.
    """

    def get_passing_batches(events: DataFrame) -> Lookup:
        batch_quality = evaluate_batch_quality(fix(events), rules, max_invalid_ratio)
        return Lookup(batch_quality.filter("NOT held").select("batch_id"), ["batch_id"])

    def begin_release_rewrite() -> Rewrite | None:
        parts = count_rows_by_part(
            get_passing_batches(quarantine.read()).join(
                quarantine.read_with_part(), "left_semi"
            )
        )
        return (
            Rewrite.begin(quarantine, list(parts), _RELEASE_OPERATION)
            if parts
            else None
        )

    released_count = 0
    with short_lived_scratch(quarantine.spark):
        while (
            rewrite := Rewrite.resume(quarantine, _RELEASE_OPERATION)
            or begin_release_rewrite()
        ):
            passing_batches = get_passing_batches(quarantine.read())
            accepted = fix(passing_batches.join(rewrite.rows(), "left_semi"))
            released_count += accepted.select("batch_id").distinct().count()
            users.append(valid_rows(accepted, rules), rewrite.load_id)
            dead_letter_events(accepted, rules, dead_letters, rewrite.load_id)
            rewrite.commit(staying=passing_batches.join(rewrite.rows(), "left_anti"))
    report = ReleaseReport(
        released_count, quarantine.read().select("batch_id").distinct().count()
    )
    log.info("Released %d batches; %d are still held", *report)
    return report


def evaluate_batch_quality(
    events: DataFrame,
    rules: Sequence[Rule],
    max_invalid_ratio: Fraction = MAX_INVALID_RATIO,
) -> DataFrame:
    """Count total and invalid rows per batch. Flag batches above `max_invalid_ratio` as `held`."""
    total = count("*")
    invalid = count_if(~passes_rules(rules))
    exceeds_limit = (
        invalid * max_invalid_ratio.denominator > total * max_invalid_ratio.numerator
    )
    return events.groupBy("batch_id").agg(
        total.alias("total_rows"),
        invalid.alias("invalid_rows"),
        exceeds_limit.alias("held"),
    )
