"""Commands that repair and maintain topics and tables."""

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.cli.options import (
    AS_OF_OPTIONS,
    LOAD_ID_OPTIONS,
    SCHEMA_OPTIONS,
    STREAM_OPTIONS,
    SUBJECT_OPTIONS,
    command,
    build_location_options,
    build_checkpoint_config,
    read_registry,
    resolve_schema,
)
from rollcall.jobs import producer, recovery, retention, rollup, upkeep, validation
from rollcall.operators.quality import (
    Rule,
    invalid_rows,
    signup_rules,
    strict_rules,
    valid_rows,
)
from rollcall.sources.days import KeyedUserTable
from rollcall.sources.files import exists, stream_folder
from rollcall.sources.loads import LoadTable, UserTable, new_load_id
from rollcall.sources.locations import open_summary, open_topic, open_users, read_users
from rollcall.streaming.erasures import (
    ERASURE_REPORT_SCHEMA,
    start_ingestion_with_erasures,
)

_CUTOFF_OPTIONS = {
    "--before": {"type": date.fromisoformat, "required": True, "help": "a UTC day"}
}


@command(build_location_options("dead-letters", "users", "leftovers") | AS_OF_OPTIONS)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Load the dead-letter records that now pass validation."""
    recovery.replay_letters(
        open_topic(spark, args.dead_letters, schemas.DEAD_LETTER_SCHEMA).read(),
        _build_rules(args),
        open_users(spark, args.users),
        LoadTable(spark, args.leftovers, schemas.DEAD_LETTER_SCHEMA),
    )


@command(
    build_location_options("events", "users", "dead-letters", "holding")
    | LOAD_ID_OPTIONS
    | AS_OF_OPTIONS
)
def gate(spark: SparkSession, args: Namespace) -> None:
    """Route stored events, quarantining batches in which over a quarter of rows are invalid."""
    validation.apply_quality_gate(
        _read_events(spark, args),
        _build_rules(args),
        open_users(spark, args.users),
        open_topic(spark, args.dead_letters, schemas.DEAD_LETTER_SCHEMA),
        LoadTable(spark, args.holding, schemas.EVENT_SCHEMA),
        load_id=args.load_id,
    )


@command(
    build_location_options("events", "users", "summary", "rejects")
    | LOAD_ID_OPTIONS
    | AS_OF_OPTIONS
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load stored events into a Parquet user table and recompute the affected daily counts."""
    rollup.land_and_refresh(
        _read_events(spark, args),
        args.load_id or new_load_id(),
        _build_rules(args),
        UserTable(spark, args.users),
        open_summary(spark, args.summary),
        LoadTable(spark, args.rejects, validation.REJECTED_EVENT_SCHEMA),
    )


@command(build_location_options("events", "keyed-users", "rejects") | AS_OF_OPTIONS)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert stored events into a table keyed by id."""
    events = _read_events(spark, args)
    rules = _build_rules(args)
    LoadTable(spark, args.rejects, validation.REJECTED_EVENT_SCHEMA).append(
        invalid_rows(events, rules)
    )
    upkeep.upsert_users(
        valid_rows(events, rules), KeyedUserTable(spark, args.keyed_users)
    )


@command(build_location_options("users", "output", "quarantine") | LOAD_ID_OPTIONS)
def revalidate(spark: SparkSession, args: Namespace) -> None:
    """Split a user table into clean and quarantine tables using the strict rules."""
    validation.revalidate(
        read_users(spark, args.users),
        strict_rules(),
        open_users(spark, args.output),
        LoadTable(spark, args.quarantine, validation.REJECTED_USER_SCHEMA),
        args.load_id,
    )


@command(
    build_location_options("users", "output")
    | {"--file-megabytes": {"type": int, "default": 256}}
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a user table's small files into a new table partitioned by day."""
    users = upkeep.read_with_file_metadata(spark, args.users)
    upkeep.compact_table(
        users, UserTable(spark, args.output), args.file_megabytes * 1024 * 1024
    )


@command(
    build_location_options("users", "topic", "rejects")
    | LOAD_ID_OPTIONS
    | SCHEMA_OPTIONS
)
def republish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a topic from a user table."""
    producer.republish(
        read_users(spark, args.users),
        open_topic(spark, args.topic),
        resolve_schema(spark, args),
        LoadTable(spark, args.rejects, schemas.USER_SCHEMA),
        args.load_id,
    )


@command(
    build_location_options("topic", "registry", "output", "rejects")
    | LOAD_ID_OPTIONS
    | SUBJECT_OPTIONS
)
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a topic with mixed schema versions to a new topic using the latest version."""
    producer.migrate_messages(
        open_topic(spark, args.topic).read(),
        read_registry(spark, args),
        resolve_schema(spark, args),
        open_topic(spark, args.output),
        LoadTable(spark, args.rejects, producer.REJECTED_MESSAGE_SCHEMA),
        args.subject,
        args.load_id,
    )


@command(build_location_options("holding", "users", "dead-letters") | AS_OF_OPTIONS)
def release(spark: SparkSession, args: Namespace) -> None:
    """Repair emails in quarantined batches and route the batches that now pass the quality gate."""
    validation.release_batches(
        LoadTable(spark, args.holding, schemas.EVENT_SCHEMA),
        validation.mend_emails,
        _build_rules(args),
        open_users(spark, args.users),
        open_topic(spark, args.dead_letters, schemas.DEAD_LETTER_SCHEMA),
    )


@command(
    build_location_options("topic", "users", "dead-letters", "journal")
    | SCHEMA_OPTIONS
    | AS_OF_OPTIONS
)
def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover topic records that are missing from both sinks."""
    recovery.recover_missing_records(
        open_topic(spark, args.topic).read(),
        resolve_schema(spark, args),
        _build_rules(args),
        open_users(spark, args.users),
        open_topic(spark, args.dead_letters, schemas.DEAD_LETTER_SCHEMA),
        LoadTable(spark, args.journal, validation.REJECTED_USER_SCHEMA),
    )


@command(build_location_options("users") | _CUTOFF_OPTIONS)
def compact_days(spark: SparkSession, args: Namespace) -> None:
    """Compact closed daily partitions in place without stopping ingestion."""
    upkeep.compact_closed_partitions(
        UserTable(spark, _require_existing_path(spark, args.users)), args.before
    )


@command(build_location_options("users", "summary", "archive") | _CUTOFF_OPTIONS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Finalize the counts for expired days and move their rows to an archive."""
    users = UserTable(spark, _require_existing_path(spark, args.users))
    summary = open_summary(spark, args.summary)
    retention.archive_expired(
        users, summary, UserTable(spark, args.archive), args.before
    )


@command(build_location_options("requests", "users", "dead-letters", "topic"))
def forget(spark: SparkSession, args: Namespace) -> None:
    """Erase user data from both Parquet sinks and print the superseded directories to delete."""
    report = retention.erase_user_data(
        spark.read.schema(schemas.ERASURE_REQUEST_SCHEMA).parquet(args.requests),
        UserTable(spark, _require_existing_path(spark, args.users)),
        LoadTable(
            spark,
            _require_existing_path(spark, args.dead_letters),
            schemas.DEAD_LETTER_SCHEMA,
        ),
        open_topic(spark, args.topic),
    )
    for directory in report.left_to_delete:
        print(directory)


@command(
    build_location_options("events", "requests", "users", "reports")
    | STREAM_OPTIONS
    | AS_OF_OPTIONS
)
def enforce(spark: SparkSession, args: Namespace) -> None:
    """Ingest events continuously, excluding users who requested erasure."""
    start_ingestion_with_erasures(
        valid_rows(
            stream_folder(spark, args.events, schemas.EVENT_SCHEMA),
            signup_rules(args.as_of),
        ),
        stream_folder(spark, args.requests, schemas.ERASURE_REQUEST_SCHEMA),
        UserTable(spark, args.users),
        LoadTable(spark, args.reports, ERASURE_REPORT_SCHEMA),
        build_checkpoint_config(args),
    ).awaitTermination()


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return `path`, raising if it is missing so that a typo does not become a silent no-op."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    return path


def _build_rules(args: Namespace) -> list[Rule]:
    """Build rules with a fixed as-of time so all outputs of a run agree on which rows are valid."""
    return signup_rules(args.as_of or datetime.now(UTC))


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.EVENT_SCHEMA).parquet(args.events)


COMMANDS = (
    replay,
    recover,
    gate,
    release,
    refresh,
    merge,
    revalidate,
    compact,
    compact_days,
    archive,
    forget,
    enforce,
    republish,
    migrate,
)
