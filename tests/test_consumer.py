"""Tests for the consumer across micro-batches and restarts. Malformed messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from time import sleep

import pytest
from pyspark.errors import StreamingQueryException

from rollcall import schemas
from rollcall.jobs.chain import PipelineOutputs, run_pipeline
from rollcall.jobs.recovery import replay_letters
from rollcall.operators.offsets import compact_by_key
from rollcall.operators.quality import signup_rules
from rollcall.sources.database import Database, DatabaseUserTable
from rollcall.sources.dataset import read_table
from rollcall.sources.loads import LoadTable
from rollcall.streaming.consumer import BATCH_METRICS_SCHEMA, start_consumer
from rollcall.streaming.runner import Progress
from tests.builders import (
    at,
    deliver,
    make_df,
    framed,
    make_log_entries,
    registry,
    user,
)
from tests.results import records, values

AS_OF = at("2024-01-31")
VALID = framed(user())
INVALID = framed(user(country=""))


class ConsumerHarness:
    """Test harness with an input topic and a restartable consumer."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.outputs = PipelineOutputs(spark, str(folder))

    def deliver(self, rows):
        deliver(self.folder / "users_created", schemas.MESSAGE_SCHEMA, rows)

    def start(self, progress=None, users=None, **options):
        outputs = self.outputs
        registry_df = make_df(self.spark, schemas.REGISTRY_SCHEMA, registry())
        sinks = users or outputs.users, outputs.dead_letters
        return start_consumer(
            outputs.topic, registry_df, *sinks, progress or outputs.progress, **options
        )

    def run(self, **options):
        self.start(**options).awaitTermination()
        return (
            self.outputs.users.read().count(),
            self.outputs.dead_letters.read().count(),
        )

    def letter_batches(self):
        envelopes = values(self.outputs.dead_letters.read(), "msg_value")
        return sorted(json.loads(envelope)["batch_id"] for envelope in envelopes)


@pytest.fixture
def flow(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def test_restart_resumes_offsets_and_batch_ids(spark, flow):
    metrics = LoadTable(spark, str(flow.folder / "metrics"), BATCH_METRICS_SCHEMA)
    flow.deliver(make_log_entries([VALID, VALID, INVALID, b"junk"]))
    assert flow.run(metrics=metrics) == (2, 1)
    assert flow.run(metrics=metrics) == (2, 1)
    flow.deliver(make_log_entries([INVALID]))
    assert flow.run(metrics=metrics) == (2, 2)

    assert flow.letter_batches() == [0, 1]
    counts_df = metrics.read().select(
        "batch_id", "valid_rows", "invalid_rows", "undecodable_rows"
    )
    assert sorted(counts_df.collect()) == [(0, 2, 1, 1), (1, 0, 1, 0)]


def test_empty_and_undecodable_batches_write_nothing(flow):
    for batch in ([], [None, b"junk", VALID[:-1]]):
        flow.deliver(make_log_entries(batch))
        flow.run()
    assert {path.name for path in flow.folder.iterdir()} == {
        "users_created",
        "progress",
    }


def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(flow):
    flow.deliver(make_log_entries([VALID]))
    flow.run()
    assert flow.run(progress=Progress.until_caught_up(str(flow.folder / "other"))) == (
        2,
        0,
    )


def test_backlog_is_skipped_only_on_first_start(flow):
    rows = make_log_entries([framed(user(id=str(i))) for i in range(5)])
    rows[0]["appended_at"] = at("2024-01-20")
    flow.deliver(rows[:3])
    flow.run(skip_before=rows[2]["appended_at"])
    flow.deliver(rows[3:])
    flow.run(skip_before=AS_OF)
    assert values(flow.outputs.users.read(), "id") == ["2", "3", "4"]


def test_start_fails_when_subject_has_no_schema(flow):
    with pytest.raises(LookupError):
        flow.start(subject="orders-value")


def test_running_consumer_writes_to_database(spark, flow):
    users = DatabaseUserTable(Database.embedded(spark))
    query = flow.start(
        Progress(str(flow.folder / "live"), timedelta(milliseconds=100)), users
    )
    try:
        for _ in range(2):
            flow.outputs.topic.publish(
                make_df(
                    spark, schemas.MESSAGE_SCHEMA, make_log_entries([VALID, INVALID])
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert records(users.read()) == [user(), user()]
    assert Progress("anywhere").trigger == {"processingTime": "5000 milliseconds"}


def test_retried_batch_reuses_validation_timestamp(flow):
    class FailAfterWriteTable:
        def append(self, rows, load_id):
            flow.outputs.users.append(rows, load_id)
            raise OSError("lost the connection")

    flow.deliver(make_log_entries([VALID]))
    flow.run()
    future_time = datetime.now(UTC) + timedelta(seconds=8)
    flow.deliver(make_log_entries([VALID, framed(user(registered_date=future_time))]))
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        flow.run(users=FailAfterWriteTable())
    sleep(max(0, (future_time - datetime.now(UTC)).total_seconds()))

    # With a new timestamp the row would pass validation and be lost, because the batch's
    # user table write has already been committed.
    assert sum(flow.run()) == 3


def test_pipeline_accounts_for_every_response(spark, small_data, tmp_path):
    outputs = PipelineOutputs(spark, str(tmp_path))
    responses_df = read_table(spark, small_data, "api_responses")
    report = run_pipeline(
        responses_df,
        read_table(spark, small_data, "schema_versions"),
        outputs,
        at("2024-03-01"),
    )
    total_users = sum(values(outputs.summary.read(), "user_count"))
    assert (
        total_users + outputs.dead_letters.read().count() + report.skipped
        == responses_df.count()
    )
    assert (report.recent_count, report.healthy) == (0, False)


def test_pipeline_topics_support_replay_compaction_and_backlog_skipping(
    spark, small_data, flow
):
    outputs = flow.outputs
    inputs = [
        read_table(spark, small_data, name)
        for name in ("api_responses", "schema_versions")
    ]
    sent_count = sum(run_pipeline(*inputs, outputs, AS_OF).sent for _ in range(2))
    assert values(outputs.topic.read(), "msg_offset") == list(range(sent_count))
    assert compact_by_key(outputs.topic.read()).count() == sent_count
    assert (
        sum(values(outputs.summary.read(), "user_count"))
        == outputs.users.read().count()
    )

    retry_table = LoadTable(
        spark, str(flow.folder / "leftovers"), schemas.DEAD_LETTER_SCHEMA
    )
    first_replay, second_replay = (
        replay_letters(
            outputs.dead_letters.read(), signup_rules(AS_OF), outputs.users, retry_table
        )
        for _ in range(2)
    )
    assert first_replay.kept_for_later > 0 and second_replay == (0, 0)

    new_checkpoint = Progress.until_caught_up(str(flow.folder / "afresh"))
    assert (
        sum(flow.run(progress=new_checkpoint, skip_before=datetime.now(UTC)))
        == sent_count
    )


def test_assigned_offsets_continue_after_explicit_offsets(spark, flow):
    topic = flow.outputs.topic
    with_offsets_df = make_df(
        spark, schemas.MESSAGE_SCHEMA, make_log_entries([VALID] * 3)
    )
    key_value_df = with_offsets_df.select("msg_key", "msg_value").repartition(5)
    for df in (
        with_offsets_df,
        key_value_df,
        with_offsets_df.withColumn("msg_offset", with_offsets_df.msg_offset + 10),
        key_value_df,
    ):
        topic.publish(df)
    assert values(topic.read(), "msg_offset") == [*range(6), *range(10, 16)]


def test_compaction_rejects_message_without_partition_or_offset(spark):
    no_offset_df = make_df(
        spark, schemas.MESSAGE_SCHEMA, [{"msg_key": b"a", "msg_value": VALID}]
    )
    with pytest.raises(Exception, match="no partition or offset"):
        compact_by_key(no_offset_df).collect()
