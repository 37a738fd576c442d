"""Topics of keyed messages, backed by Kafka or by a folder of Parquet files.

Both backends expose the columns of `schemas.MESSAGE_SCHEMA` or `schemas.DEAD_LETTER_SCHEMA`, so
every job can run on either.
"""

from collections.abc import Mapping
from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.sources import files
from rollcall.sources.loads import LoadTable
from rollcall.sources.scratch import cached

_NEXT_OFFSET_PREFIX = "_next-offset-"


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> int:
        """Append `msg_key` and `msg_value` from the executors and return the number sent."""

    def read(self) -> DataFrame:
        """Return all retained messages as a batch DataFrame."""

    def read_stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


class FolderTopic:
    """A file-backed topic, such as an archive of a Kafka topic or a substitute for one.

    Publishing is idempotent per load id. Streams read the folder from the beginning, and
    `read_options` such as `maxFilesPerTrigger` control the batch size.

    Messages that already have offsets keep them. Others get consecutive offsets in partition 0,
    above all existing ones. The next offset is stored in the name of an empty marker file, which a
    writer renames before writing, so a failed write leaves a gap but never causes offset reuse.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = schemas.MESSAGE_SCHEMA,
        read_options: Mapping[str, object] | None = None,
    ):
        self.table = LoadTable(spark, path, schema)
        self._read_options = read_options

    def publish(self, messages: DataFrame, load_id: str | None = None) -> int:
        if "appended_at" not in messages.columns:
            messages = messages.withColumn("appended_at", current_timestamp())
        if load_id and self.table.has_load(load_id):
            return self.table.append(messages, load_id)
        if "msg_offset" in messages.columns:
            if (next_offset := self._saved_next_offset()) is not None:
                self._reserve(_get_end_offset(messages) - next_offset)
            return self.table.append(messages, load_id)
        with cached(
            messages.withColumn("msg_offset", monotonically_increasing_id())
        ) as cached_messages:
            return self.table.append(self._positioned(cached_messages), load_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_stream(self) -> DataFrame:
        return self.table.read_stream(self._read_options)

    def _positioned(self, messages: DataFrame) -> DataFrame:
        """Convert monotonically increasing ids to consecutive offsets.

        The ids of each Spark partition start at a multiple of 2**33, which leaves gaps.
        """
        partition_id = shiftright("msg_offset", 33).cast("int")
        partition_sizes = dict(messages.groupBy(partition_id).count().collect())
        ordered_sizes = [
            partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
        ]
        base_offsets = accumulate(
            ordered_sizes, initial=self._reserve(sum(partition_sizes.values()))
        )
        base_offset = split(lit(",".join(map(str, base_offsets))), ",").cast(
            "array<bigint>"
        )[partition_id]
        offset = base_offset + col("msg_offset").bitwiseAND(2**33 - 1)
        return messages.withColumns(
            {"msg_partition": lit(0).cast("long"), "msg_offset": offset}
        )

    def _saved_next_offset(self) -> int | None:
        names = files.list_matching_paths(
            self.table.spark, self.table.path, f"{_NEXT_OFFSET_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_NEXT_OFFSET_PREFIX)) for name in names),
            default=None,
        )

    def _reserve(self, count: int) -> int:
        """Reserve `count` offsets and return the first one."""
        spark = self.table.spark
        marker_prefix = f"{self.table.path}/{_NEXT_OFFSET_PREFIX}"
        if (first_offset := self._saved_next_offset()) is None:
            first_offset = (
                _get_end_offset(self.read())
                if files.exists(spark, self.table.path)
                else 0
            )
            files.write_text(spark, f"{marker_prefix}{first_offset}", "")
        if count > 0:
            files.move(
                spark,
                f"{marker_prefix}{first_offset}",
                f"{marker_prefix}{first_offset + count}",
            )
        return first_offset


def _get_end_offset(messages: DataFrame) -> int:
    return messages.agg(F.max("msg_offset") + 1).first()[0] or 0


class KafkaTopic:
    """A Kafka topic. The Spark session needs the `spark-sql-kafka-0-10` package.

    By default, a stream without a checkpoint starts from the latest offsets, and data loss on the
    broker does not fail the query; `options` can override both. Delivery is at-least-once: a batch
    retried after a failure is sent again.
    """

    _STREAM_DEFAULTS = {"startingOffsets": "latest", "failOnDataLoss": "false"}
    _KAFKA_COLUMNS = {
        "msg_partition": "partition",
        "msg_offset": "offset",
        "appended_at": "timestamp",
        "msg_key": "key",
        "msg_value": "value",
    }

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        schema: str = schemas.MESSAGE_SCHEMA,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages: DataFrame, load_id: str | None = None) -> int:
        observation = Observation()
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        writer = records.observe(
            observation, F.count("*").alias("messages")
        ).write.format("kafka")
        writer.options(**self._options, topic=self.name).mode("append").save()
        return observation.get["messages"]

    def read(self) -> DataFrame:
        return self._load(self.spark.read, self._options)

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream, self._STREAM_DEFAULTS | self._options)

    def _load(self, reader, options: Mapping[str, str]) -> DataFrame:
        records = reader.format("kafka").options(**options, subscribe=self.name).load()
        return records.select(
            [
                col(self._KAFKA_COLUMNS[field.name])
                .cast(field.dataType)
                .alias(field.name)
                for field in StructType.fromDDL(self.schema)
            ]
        )
