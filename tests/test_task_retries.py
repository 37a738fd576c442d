"""Test that jobs produce complete results and accurate counts when every task fails once."""

import pytest
from pyspark import TaskContext

from rollcall import schemas
from rollcall.functions.avro import get_user_schema
from rollcall.jobs import producer
from rollcall.jobs.chain import PipelineOutputs
from rollcall.operators.people import profile_history
from rollcall.plans import ingesting, people, producing
from rollcall.plans.common import CLOCK
from rollcall.sources.database import Database, DatabaseUserTable
from rollcall.sources.dataset import read_table, stream_table
from rollcall.streaming.consumer import Consumer
from tests.builders import make_df, user
from tests.results import assert_same_rows, records, run_reference_sql


def fail_first_task_attempts(df):
    """Return the same rows, failing each task's first attempt after it emits all its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(fail_once, df.schema)


@pytest.fixture
def outputs(spark, tmp_path):
    return PipelineOutputs(spark, str(tmp_path))


def test_producer(spark, awkward_data, outputs):
    responses = fail_first_task_attempts(
        read_table(spark, awkward_data, "api_responses")
    )
    delivery = producer.produce(responses, outputs.topic, get_user_schema(3))
    assert [delivery._asdict()] == run_reference_sql(
        producing.PUBLISH_COUNT_SQL, awkward_data
    )
    keys = outputs.topic.read().select("msg_key")
    assert keys.count() == keys.distinct().count() == delivery.sent


def test_consumer(spark, awkward_data, outputs):
    messages = fail_first_task_attempts(
        stream_table(spark, awkward_data, "user_messages")
    )
    consumer = Consumer(get_user_schema(), outputs.users, outputs.dead_letters, CLOCK)
    consumer.start(messages, outputs.progress).awaitTermination()
    (expected,) = run_reference_sql(ingesting.STREAM_ROUTE_SQL, awkward_data)
    assert outputs.users.read().count() == expected["landed_rows"]
    assert outputs.dead_letters.read().count() == expected["dead_rows"]


def test_database(spark):
    table = DatabaseUserTable(Database.embedded(spark))
    assert (
        table.append(
            fail_first_task_attempts(make_df(spark, schemas.USER_SCHEMA, [user()] * 3))
        )
        == 3
    )
    assert records(table.read()) == [user()] * 3


def test_profile_history_with_split_groups(spark, awkward_data, cramped):
    history = profile_history(
        fail_first_task_attempts(read_table(spark, awkward_data, "created_users"))
    )
    assert_same_rows(
        records(history),
        run_reference_sql(people.USER_PROFILE_HISTORY_SQL, awkward_data),
    )
