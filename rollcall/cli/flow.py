"""Core pipeline commands: produce, ingest, roll up and check freshness."""

from argparse import Namespace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, current_timestamp

from rollcall import schemas
from rollcall.cli.options import (
    AS_OF_OPTIONS,
    LOAD_ID_OPTIONS,
    SCHEMA_OPTIONS,
    STREAM_OPTIONS,
    command,
    build_location_options,
    build_checkpoint_config,
    read_registry,
    resolve_schema,
)
from rollcall.functions.times import DAY, as_utc
from rollcall.jobs import producer
from rollcall.jobs.chain import PipelineOutputs, run_pipeline
from rollcall.jobs.health import check_freshness
from rollcall.jobs.rollup import backfill
from rollcall.sources.loads import LoadTable
from rollcall.sources.locations import open_summary, open_topic, open_users, read_users
from rollcall.sources.responses import read_responses, stream_responses
from rollcall.streaming.consumer import (
    BATCH_METRICS_SCHEMA,
    Consumer,
    read_topic_stream,
)
from rollcall.streaming.producer import PRODUCER_METRICS_SCHEMA, start_producer

_RESPONSE_OPTIONS = build_location_options("responses") | {
    "--json-lines": {
        "action": "store_true",
        "help": "responses are text files of bodies",
    }
}
_TIMESTAMP_OPTIONS = {
    "--clock": {"choices": ["fetched_at", "now"], "default": "fetched_at"}
}
_REJECT_OPTIONS = {"--rejects": {"help": "a table for the responses that are skipped"}}
_BATCH_OPTIONS = {
    "--metrics": {"help": "a table for the counts of each batch"},
    "--batch-size": {
        "type": int,
        "help": "the most messages (Kafka) or files in a batch",
    },
    "--from-latest": {
        "action": "store_true",
        "help": "a first start skips a folder's backlog",
    },
}
_DATE_RANGE_OPTIONS = {
    "--date": {"type": date.fromisoformat, "help": "default: yesterday, in UTC"},
    "--through": {"type": date.fromisoformat, "help": "the last day of a backfill"},
}


@command(
    _RESPONSE_OPTIONS
    | build_location_options("topic")
    | SCHEMA_OPTIONS
    | _TIMESTAMP_OPTIONS
    | _REJECT_OPTIONS
    | LOAD_ID_OPTIONS
)
def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish stored responses to the user topic."""
    producer.produce(
        read_responses(spark, args.responses, args.json_lines),
        open_topic(spark, args.topic),
        resolve_schema(spark, args),
        _get_creation_timestamp(args),
        rejects=args.rejects
        and LoadTable(spark, args.rejects, producer.REJECTED_RESPONSE_SCHEMA),
        load_id=args.load_id,
    )


@command(
    _RESPONSE_OPTIONS
    | build_location_options("topic", "tallies")
    | STREAM_OPTIONS
    | SCHEMA_OPTIONS
    | _TIMESTAMP_OPTIONS
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Publish responses continuously as their files arrive."""
    start_producer(
        stream_responses(spark, args.responses, args.json_lines),
        open_topic(spark, args.topic),
        resolve_schema(spark, args),
        LoadTable(spark, args.tallies, PRODUCER_METRICS_SCHEMA),
        build_checkpoint_config(args),
        _get_creation_timestamp(args),
    ).awaitTermination()


@command(
    build_location_options("topic", "users", "dead-letters")
    | STREAM_OPTIONS
    | SCHEMA_OPTIONS
    | AS_OF_OPTIONS
    | _BATCH_OPTIONS
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid sign-ups from the topic and send the rest to the dead-letter queue."""
    schema = resolve_schema(spark, args)
    checkpoint_config = build_checkpoint_config(args)
    consumer = Consumer(
        schema,
        open_users(spark, args.users, schema.spark_type),
        open_topic(spark, args.dead_letters, schemas.DEAD_LETTER_SCHEMA),
        args.as_of,
        metrics=args.metrics and LoadTable(spark, args.metrics, BATCH_METRICS_SCHEMA),
    )
    topic = open_topic(spark, args.topic, batch_size=args.batch_size)
    messages = read_topic_stream(
        topic, checkpoint_config, datetime.now(UTC) if args.from_latest else None
    )
    consumer.start(messages, checkpoint_config).awaitTermination()


@command(build_location_options("users", "summary") | _DATE_RANGE_OPTIONS)
def rollup(spark: SparkSession, args: Namespace) -> None:
    """Recompute the summary for one day or a date range."""
    start_date = args.date or datetime.now(UTC).date() - DAY
    end_date = args.through or start_date
    users = read_users(spark, args.users, start_date, end_date)
    summary = open_summary(spark, args.summary)
    backfill(start_date, end_date, users, summary)


@command(
    build_location_options("users")
    | AS_OF_OPTIONS
    | {"--minutes": {"type": int, "default": 60}}
)
def freshness(spark: SparkSession, args: Namespace) -> None:
    """Exit with status 1 unless a sign-up was created recently."""
    as_of = as_utc(args.as_of or datetime.now(UTC))
    lookback = timedelta(minutes=args.minutes)
    check_freshness(
        read_users(spark, args.users, (as_of - lookback).date()), as_of, lookback
    )


@command(
    _RESPONSE_OPTIONS | build_location_options("registry", "output") | AS_OF_OPTIONS
)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: produce, ingest, roll up and check freshness."""
    responses = read_responses(spark, args.responses, args.json_lines)
    run_pipeline(
        responses,
        read_registry(spark, args),
        PipelineOutputs(spark, args.output),
        args.as_of,
    )


def _get_creation_timestamp(args: Namespace) -> Column:
    return current_timestamp() if args.clock == "now" else col(args.clock)


COMMANDS = (produce, follow, ingest, rollup, freshness, chain)
