"""Helpers for running checkpointed `foreachBatch` streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.session import temporary_settings
from rollcall.sources.loads import Batch
from rollcall.sources.scratch import short_lived_scratch

DEFAULT_INTERVAL = timedelta(seconds=5)

# Sets the number of state store partitions, which cannot change after a query first starts.
STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Use RocksDB to keep per-event state on executor disks rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    `location` must be on durable storage that outlives the application. If `interval` is None, the
    query processes all available input and then stops.
    """

    location: str
    interval: timedelta | None = DEFAULT_INTERVAL

    @classmethod
    def until_caught_up(cls, location: str) -> "Progress":
        return cls(location, interval=None)

    @property
    def trigger(self) -> dict[str, object]:
        if self.interval is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.interval // timedelta(milliseconds=1)} milliseconds"
        }


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], object],
    progress: Progress,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` on each micro-batch.

    After a failure, the handler is called again with the same rows and batch. `settings` are Spark
    SQL settings that apply only to this query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query id is stored in the checkpoint. A new checkpoint restarts batch ids at 0 under
        # a new query id, so its batches are not mistaken for ones already written.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "The stream's id is not visible; leave PYSPARK_PIN_THREAD on"
            )
        with short_lived_scratch(spark):
            batch_handler(batch_df, Batch(query_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with temporary_settings(stream.sparkSession, settings or {}):
        return writer.trigger(**progress.trigger).start(
            checkpointLocation=progress.location
        )


def with_termination_callback(
    query: StreamingQuery, callback: Callable[[], object]
) -> StreamingQuery:
    """Wrap `query` so that `awaitTermination` calls `callback` if the query has stopped."""

    class QueryWithCallback(StreamingQuery):
        def awaitTermination(self, timeout: int | None = None) -> bool | None:
            terminated = super().awaitTermination(timeout)
            if not self.isActive:
                callback()
            return terminated

    return QueryWithCallback(query._jsq)
