"""Streaming commands that monitor the user topic, each maintaining one output table."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.cli.options import (
    AS_OF_OPTIONS,
    SCHEMA_OPTIONS,
    STREAM_OPTIONS,
    command,
    build_location_options,
    build_checkpoint_config,
    resolve_schema,
)
from rollcall.operators.messages import get_decoded_records
from rollcall.operators.quality import signup_rules, valid_rows
from rollcall.sources.loads import ChangeTable, SnapshotTable
from rollcall.sources.locations import open_summary, open_topic
from rollcall.streaming import bursts, counts, frequent, lost_letters, stalls

_TOPIC_OPTIONS = build_location_options("topic", "output") | STREAM_OPTIONS


@command(_TOPIC_OPTIONS | SCHEMA_OPTIONS | AS_OF_OPTIONS)
def watch_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a summary of sign-ups per day and country."""
    users = valid_rows(_read_signup_stream(spark, args), signup_rules(args.as_of))
    summary = open_summary(spark, args.output)
    counts.start_daily_counts(
        users, summary, build_checkpoint_config(args)
    ).awaitTermination()


@command(_TOPIC_OPTIONS | SCHEMA_OPTIONS | AS_OF_OPTIONS)
def watch_freshness(spark: SparkSession, args: Namespace) -> None:
    """Count valid sign-ups in a one-hour window that slides every five minutes."""
    users = valid_rows(_read_signup_stream(spark, args), signup_rules(args.as_of))
    windows = ChangeTable(
        spark, args.output, counts.WINDOW_COUNT_SCHEMA, counts.WINDOW_KEY
    )
    counts.start_sliding_counts(
        users, windows, build_checkpoint_config(args)
    ).awaitTermination()


@command(_TOPIC_OPTIONS | SCHEMA_OPTIONS | AS_OF_OPTIONS)
def watch_rules(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the periods in which a quality rule fails too often."""
    events = _read_signup_stream(spark, args)
    rules = signup_rules(args.as_of)
    incidents = SnapshotTable(spark, args.output, counts.INCIDENT_SCHEMA)
    counts.start_rule_alerts(
        events, rules, incidents, build_checkpoint_config(args)
    ).awaitTermination()


@command(_TOPIC_OPTIONS | SCHEMA_OPTIONS)
def watch_bursts(spark: SparkSession, args: Namespace) -> None:
    """Report bursts of sign-ups with the same email address."""
    table = ChangeTable(spark, args.output, bursts.BURST_SCHEMA, bursts.BURST_KEY)
    bursts.start_burst_monitor(
        _read_signup_stream(spark, args), table, build_checkpoint_config(args)
    ).awaitTermination()


@command(_TOPIC_OPTIONS | SCHEMA_OPTIONS)
def watch_values(spark: SparkSession, args: Namespace) -> None:
    """Track the most frequent emails, domains and usernames in the topic."""
    events = _read_signup_stream(spark, args)
    summary = SnapshotTable(spark, args.output, frequent.COUNTER_SCHEMA)
    frequent.start_frequent_values(
        events, summary, build_checkpoint_config(args)
    ).awaitTermination()


@command(_TOPIC_OPTIONS | AS_OF_OPTIONS)
def watch_stalls(spark: SparkSession, args: Namespace) -> None:
    """Report partitions that receive no messages for more than an hour."""
    messages = open_topic(spark, args.topic).read_stream()
    table = SnapshotTable(spark, args.output, stalls.STALL_SCHEMA)
    stalls.start_stall_monitor(
        messages, table, build_checkpoint_config(args), args.as_of
    ).awaitTermination()


@command(
    _TOPIC_OPTIONS
    | build_location_options("dead-letters")
    | SCHEMA_OPTIONS
    | AS_OF_OPTIONS
)
def watch_letters(spark: SparkSession, args: Namespace) -> None:
    """Report invalid messages that do not reach the dead-letter queue within an hour."""
    lost_letters.start_dead_letter_monitor(
        open_topic(spark, args.topic).read_stream(),
        open_topic(spark, args.dead_letters, schemas.DEAD_LETTER_SCHEMA).read_stream(),
        resolve_schema(spark, args),
        signup_rules(args.as_of),
        ChangeTable(
            spark, args.output, lost_letters.MATCH_SCHEMA, lost_letters.MATCH_KEY
        ),
        build_checkpoint_config(args),
    ).awaitTermination()


def _read_signup_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream the topic's decoded records, using the append time as the arrival time."""
    records = get_decoded_records(
        open_topic(spark, args.topic).read_stream(), resolve_schema(spark, args)
    )
    return records.withColumnRenamed("appended_at", "arrived_at")


COMMANDS = (
    watch_counts,
    watch_freshness,
    watch_rules,
    watch_bursts,
    watch_values,
    watch_stalls,
    watch_letters,
)
