"""Ingestion plans from the user topic to the user table and the dead-letter queue (DLQ)."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from rollcall import schemas
from rollcall.functions.avro import Field, get_user_schema
from rollcall.functions.times import time_bucket_start, utc_hour
from rollcall.jobs.chain import PipelineOutputs, run_pipeline
from rollcall.jobs.recovery import recover_missing_records
from rollcall.jobs.validation import REJECTED_USER_SCHEMA
from rollcall.operators.dead_letters import restore_dead_letters
from rollcall.operators.messages import (
    encode_messages,
    outcome_counts,
    decode_and_validate,
)
from rollcall.operators.quality import (
    ERRORS,
    VALIDATED_FIELDS,
    concat_error_labels,
    signup_rules,
)
from rollcall.plans.common import (
    CLOCK,
    EVENTS,
    FAILED_RULES,
    FIELDS,
    LABELS,
    VALIDATED_MESSAGES,
    USERS,
)
from rollcall.plans.letters import RESTORED_DEAD_LETTERS
from rollcall.plans.producing import OUTCOMES
from rollcall.schemas import TEXT_FIELDS
from rollcall.sources.dataset import read_table, stream_table, table_path, user_topic
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.registry import get_latest_schema, register_version
from rollcall.sources.scratch import new_scratch_path
from rollcall.streaming import drill
from rollcall.streaming.consumer import (
    BATCH_METRICS_SCHEMA,
    Consumer,
    pin_backlog_offsets,
    in_backlog,
    start_consumer,
)
from rollcall.streaming.runner import DEFAULT_INTERVAL

FIRST_START = datetime(2024, 1, 28, tzinfo=UTC)

# The next sign-up schema version: all fields are nullable, with two added for delivery metadata.
NEXT_SCHEMA_FIELDS = (
    *(field._replace(null_branch=0) for field in get_user_schema().fields),
    Field("source_batch", "bigint"),
    Field("arrival_hour", "int"),
)


def _create_consumer(
    spark: SparkSession, data_dir: str, outputs: PipelineOutputs, as_of: datetime
) -> Consumer:
    schema = get_latest_schema(read_table(spark, data_dir, "schema_versions"))
    return Consumer(schema, outputs.users, outputs.dead_letters, as_of)


def _count_sink_rows(outputs: PipelineOutputs, *group_cols: str) -> DataFrame:
    df = outputs.users.read().select("id", lit(True).alias("landed"))
    df = df.union(outputs.dead_letters.read().select("msg_key", lit(False)))
    return df.groupBy(*group_cols).agg(
        count_if("landed").alias("landed_rows"),
        count_if(~col("landed")).alias("dead_rows"),
    )


def _union_sinks(
    users_df: DataFrame, dlq_df: DataFrame, nullable: bool = False
) -> DataFrame:
    """Union both sinks using the user table's types, adding `sink` and error label columns."""
    valid_df = users_df.select(lit("table").alias("sink"), "*", lit("").alias(ERRORS))
    restored_df = concat_error_labels(
        restore_dead_letters(dlq_df, users_df.columns, nullable)
    )
    typed_cols = (col(name).cast(dtype) for name, dtype in users_df.dtypes)
    return valid_df.union(restored_df.select(lit("dead_letter"), *typed_cols, ERRORS))


def ingest_user_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Consume the entire user topic and return the rows from both sinks."""
    outputs = PipelineOutputs(spark, new_scratch_path(spark, "ingest"))
    start_consumer(
        user_topic(spark, data_dir),
        read_table(spark, data_dir, "schema_versions"),
        outputs.users,
        outputs.dead_letters,
        outputs.progress,
        as_of=as_of,
    ).awaitTermination()
    return _union_sinks(outputs.users.read(), outputs.dead_letters.read())


INGEST_USER_STREAM_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}
SELECT if(errors = [], 'table', 'dead_letter') AS sink, {FIELDS}, {LABELS} AS validation_errors
FROM screened WHERE decoded
"""


def stream_route(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Route messages to the user table or the DLQ and return the row count of each sink."""
    outputs = PipelineOutputs(spark, new_scratch_path(spark, "route"))
    messages_df = stream_table(spark, data_dir, "user_messages")
    _create_consumer(spark, data_dir, outputs, as_of).start(
        messages_df, outputs.progress
    ).awaitTermination()
    return _count_sink_rows(outputs)


STREAM_ROUTE_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}
SELECT count(*) FILTER (errors = []) AS landed_rows, count(*) FILTER (errors <> []) AS dead_rows
FROM screened
"""


def stream_resume(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Count sink rows after a run and a restart from its checkpoint, which should add no rows."""
    outputs = PipelineOutputs(spark, new_scratch_path(spark, "resume"))
    consumer = _create_consumer(spark, data_dir, outputs, as_of)
    for _ in range(2):
        messages_df = stream_table(spark, data_dir, "user_messages")
        consumer.start(messages_df, outputs.progress).awaitTermination()
    return _count_sink_rows(outputs)


STREAM_RESUME_SQL = STREAM_ROUTE_SQL


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Stop the consumer between a batch's two sink writes, resume it, and count rows per id."""
    work_dir = new_scratch_path(spark, "drill")
    outputs = PipelineOutputs(spark, work_dir)
    source_df = read_table(spark, data_dir, "user_messages")
    messages_df = drill.stream_in_batches(source_df, f"{work_dir}/input")
    consumer = _create_consumer(spark, data_dir, outputs, as_of)
    was_stopped = drill.stop_and_resume(
        consumer, messages_df, outputs.progress.location
    )
    if not was_stopped and source_df.count() > 1:
        raise RuntimeError("The drill never reached its stop, so it has shown nothing")
    return _count_sink_rows(outputs, "id")


INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}
SELECT id, count(*) FILTER (errors = []) AS landed_rows, count(*) FILTER (errors <> []) AS dead_rows
FROM screened WHERE decoded GROUP BY id
"""


def ingest_from_latest_offsets(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = FIRST_START,
    as_of: datetime = CLOCK,
) -> DataFrame:
    """Consume from the latest offsets as of `started_at` and return per-partition metrics."""
    work_dir = new_scratch_path(spark, "first-start")
    topic = user_topic(spark, data_dir)
    outputs = PipelineOutputs(spark, work_dir)
    metrics_table = LoadTable(spark, f"{work_dir}/metrics", BATCH_METRICS_SCHEMA)
    start_consumer(
        topic,
        read_table(spark, data_dir, "schema_versions"),
        outputs.users,
        outputs.dead_letters,
        outputs.progress,
        as_of=as_of,
        skip_before=started_at,
        metrics=metrics_table,
    ).awaitTermination()

    backlog_offsets_df = pin_backlog_offsets(topic, started_at, outputs.progress)
    by_partition = backlog_offsets_df.join(topic.read()).groupBy("msg_partition")
    skipped_df = by_partition.agg(count_if(in_backlog()).alias("skipped"))
    return (
        skipped_df.unionByName(metrics_table.read(), allowMissingColumns=True)
        .groupBy("msg_partition")
        .agg(
            F.sum("skipped").alias("skipped"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            zeroifnull(F.sum("undecodable_rows")).alias("undecodable"),
            zeroifnull(F.sum("valid_rows")).alias("landed"),
            zeroifnull(F.sum("invalid_rows")).alias("dead_lettered"),
        )
    )


INGEST_FROM_LATEST_OFFSETS_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}, marked AS (
    SELECT *, coalesce(msg_offset > max(
        if(appended_at < TIMESTAMP '{FIRST_START:%Y-%m-%d %H:%M:%S}', msg_offset, NULL)
    ) OVER (PARTITION BY msg_partition), true) AS ingested
    FROM screened
)
SELECT msg_partition, count(*) FILTER (NOT ingested) AS skipped,
    min(msg_offset) FILTER (ingested) AS first_offset,
    max(msg_offset) FILTER (ingested) AS last_offset,
    count(*) FILTER (ingested AND NOT decoded) AS undecodable,
    count(*) FILTER (ingested AND errors = []) AS landed,
    count(*) FILTER (ingested AND errors <> []) AS dead_lettered
FROM marked GROUP BY msg_partition
"""


def batch_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CLOCK,
    interval: timedelta = DEFAULT_INTERVAL,
) -> DataFrame:
    """Count total, undecodable, valid and invalid messages per `interval` of append time."""
    messages_df = read_table(spark, data_dir, "user_messages")
    validated_df = decode_and_validate(
        messages_df, get_user_schema(), signup_rules(as_of), VALIDATED_FIELDS
    )
    by_batch = validated_df.groupBy(
        time_bucket_start("appended_at", interval).alias("batch_start")
    )
    return by_batch.agg(*outcome_counts())


BATCH_METRICS_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}
SELECT time_bucket(INTERVAL 5 SECOND, appended_at) AS batch_start, count(*) AS total_rows,
    count(*) FILTER (NOT decoded) AS undecodable_rows, count(*) FILTER (decoded) AS decoded_rows,
    count(*) FILTER (errors = []) AS valid_rows, count(*) FILTER (errors <> []) AS invalid_rows
FROM screened GROUP BY 1
"""


def responses_to_daily_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Run the producer, consumer, rollup and freshness check, and return the daily summary."""
    outputs = PipelineOutputs(spark, new_scratch_path(spark, "chain"))
    registry_df = read_table(spark, data_dir, "schema_versions")
    run_pipeline(
        read_table(spark, data_dir, "api_responses"), registry_df, outputs, as_of
    )
    return outputs.summary.read()


RESPONSES_TO_DAILY_COUNTS_SQL = f"""
WITH {OUTCOMES}
SELECT fetched_at::DATE AS run_date, country, count(*)::INT AS user_count
FROM (SELECT *, 'new' AS id FROM outcomes WHERE reason IS NULL AND result_no = 0)
WHERE {FAILED_RULES} = [] GROUP BY ALL
"""


def recover_missed_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Backfill records missing from both sinks into copies of them and return the added rows."""
    work_dir = new_scratch_path(spark, "recovery")
    user_table = UserTable(
        spark, f"{work_dir}/users", history=table_path(data_dir, "created_users")
    )
    dlq_topic = PipelineOutputs(spark, work_dir).dead_letters
    dlq_topic.publish(read_table(spark, data_dir, "dead_letters"), "earlier")
    recover_missing_records(
        read_table(spark, data_dir, "user_messages"),
        get_latest_schema(read_table(spark, data_dir, "schema_versions")),
        signup_rules(as_of),
        user_table,
        dlq_topic,
        journal=LoadTable(spark, f"{work_dir}/journal", REJECTED_USER_SCHEMA),
    )
    new_dlq_df = dlq_topic.table.read_with_part().filter("part != 'load_id=earlier'")
    return _union_sinks(UserTable(spark, user_table.path).read(), new_dlq_df)


RECOVER_MISSED_MESSAGES_SQL = f"""
WITH RECURSIVE {VALIDATED_MESSAGES}, {USERS}, {RESTORED_DEAD_LETTERS}, delivered AS (
    SELECT id, created_at FROM users UNION
    SELECT msg_key, created_at FROM letters JOIN restored USING (msg_partition, msg_offset)
)
SELECT DISTINCT if(errors = [], 'table', 'dead_letter') AS sink, {FIELDS},
    {LABELS} AS validation_errors
FROM screened ANTI JOIN delivered USING (id, created_at) WHERE decoded
"""


def roll_out_new_schema(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Register the next schema, publish and ingest events with it, and return both sinks' rows."""
    work_dir = new_scratch_path(spark, "rollout")
    outputs = PipelineOutputs(spark, work_dir)
    registry_table = LoadTable(spark, f"{work_dir}/registry", schemas.REGISTRY_SCHEMA)
    registry_table.append(read_table(spark, data_dir, "schema_versions"))
    schema = register_version(registry_table, NEXT_SCHEMA_FIELDS)

    delivery_cols = {
        "source_batch": col("batch_id"),
        "arrival_hour": utc_hour("arrived_at"),
    }
    events_df = read_table(spark, data_dir, "user_events").withColumns(delivery_cols)
    outputs.topic.publish(encode_messages(events_df, schema))

    user_table = UserTable(
        spark, outputs.users.path, get_latest_schema(registry_table.read()).spark_type
    )
    start_consumer(
        outputs.topic,
        registry_table.read(),
        user_table,
        outputs.dead_letters,
        outputs.progress,
        as_of=as_of,
    ).awaitTermination()
    return _union_sinks(user_table.read(), outputs.dead_letters.read(), nullable=True)


ROLL_OUT_NEW_SCHEMA_SQL = f"""
WITH {EVENTS}, published AS (
    SELECT * EXCLUDE (errors) REPLACE (
        date_trunc('millisecond', registered_date) AS registered_date,
        date_trunc('millisecond', created_at) AS created_at
    )
    FROM events
)
SELECT if(errors = [], 'table', 'dead_letter') AS sink,
    {", ".join(f"if(errors = [], {n}, nullif({n}, 'None')) AS {n}" for n in TEXT_FIELDS)},
    registered_date, created_at, batch_id AS source_batch, hour(arrived_at)::INT AS arrival_hour,
    {LABELS} AS validation_errors
FROM (SELECT *, {FAILED_RULES} AS errors FROM published)
"""
