"""Tests for calls to Spark's Kafka connector, which is replaced by a recording stub."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from rollcall import schemas
from rollcall.sources.locations import open_topic
from tests.builders import at, make_df, make_log_entries
from tests.results import records

LOCATION = "kafka://one.example:9092,two.example:9092/users_created.dlq"
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
SERVERS = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}


class RecordingReader:
    def __init__(self, result):
        self.result, self.settings = result, {}

    def format(self, name):
        return self.options(format=name)

    def options(self, **options):
        self.settings |= options
        return self

    def load(self):
        return self.result


def test_stream_starts_at_latest_offsets_and_tolerates_data_loss(spark):
    record = {
        "value": "é".encode(),
        "partition": 0,
        "offset": 0,
        "timestamp": at("2024-01-15 12:00"),
    }
    reader = RecordingReader(make_df(spark, KAFKA_RECORD_SCHEMA, [record]))

    topic = open_topic(
        SimpleNamespace(readStream=reader), LOCATION, schemas.DEAD_LETTER_SCHEMA, 500
    )

    assert records(topic.read_stream()) == make_log_entries(["é"])
    assert reader.settings == SERVERS | {
        "format": "kafka",
        "subscribe": "users_created.dlq",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": 500,
    }


def test_batch_read_covers_entire_topic(spark):
    reader = RecordingReader(make_df(spark, KAFKA_RECORD_SCHEMA, []))
    assert open_topic(SimpleNamespace(read=reader), LOCATION).read().isEmpty()
    assert reader.settings == SERVERS | {
        "format": "kafka",
        "subscribe": "users_created.dlq",
    }


def test_publish_sends_only_key_and_value(spark, monkeypatch):
    captured = {}
    original_format = DataFrameWriter.format

    def spy_format(writer, name):
        captured.update(format=name, columns=writer._df.columns)
        return original_format(writer, "noop")

    monkeypatch.setattr(DataFrameWriter, "format", spy_format)
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    dead_letters_df = make_df(
        spark, schemas.DEAD_LETTER_SCHEMA, make_log_entries(["a", "b"])
    )

    assert open_topic(spark, LOCATION).publish(dead_letters_df) == 2
    assert captured == SERVERS | {
        "format": "kafka",
        "columns": ["key", "value"],
        "topic": "users_created.dlq",
    }


def test_kafka_url_requires_topic_name(spark):
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://one.example:9092")
