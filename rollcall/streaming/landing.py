"""Streaming ingestion jobs for deduplication, late-event routing and event classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.columns import first_matching_label
from rollcall.functions.text import address
from rollcall.functions.times import utc_day
from rollcall.operators.quality import (
    Rule,
    with_created_at_rule,
    split_valid_invalid,
    tag_errors,
)
from rollcall.operators.skew import BucketedLookup
from rollcall.operators.versions import record_digest
from rollcall.schemas import USER_FIELDS
from rollcall.sources.loads import Batch, RowSink
from rollcall.sources.scratch import cached
from rollcall.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    STATE_PARTITIONS_SETTING,
    Progress,
    for_each_batch,
)

CLASSIFIED_EVENT_SCHEMA = (
    "id string, arrived_at timestamp, address string, known_signups bigint, "
    "first_seen_at timestamp, kind string"
)


def start_deduplication(
    events: DataFrame,
    users: RowSink,
    progress: Progress,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write each event once, deduplicating on all 12 fields with no time limit.

    The state is a 32-byte digest and a count per event. An event is new if all its occurrences are
    in the current batch. Duplicates are pre-aggregated before each shuffle, so a retry storm of one
    event does not skew the partition that holds its digest.
    """
    hashed = events.select(
        record_digest().alias("digest"), struct(*USER_FIELDS).alias("event")
    )
    running_counts = hashed.groupBy("digest").count()
    partition_settings = (
        {STATE_PARTITIONS_SETTING: str(state_partitions)} if state_partitions else {}
    )

    def write_new_events(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated = batch_df.groupBy("digest").agg(
            first("event", ignorenulls=True).alias("event"),
            (count("event") == F.max("count")).alias("is_new"),
        )
        users.append(deduplicated.filter("is_new").select("event.*"), batch.load_id)

    events_and_counts = hashed.unionByName(running_counts, allowMissingColumns=True)
    return for_each_batch(
        events_and_counts,
        write_new_events,
        progress,
        "update",
        ROCKSDB_STATE_SETTINGS | partition_settings,
    )


def days_late() -> Column:
    """Return the number of UTC calendar days between creation and arrival.

    A positive value means the event arrived after the rollup for its creation date ran.
    """
    return datediff(utc_day("arrived_at"), utc_day("created_at"))


def start_late_routing(
    events: DataFrame,
    rules: Sequence[Rule],
    users: RowSink,
    late_events: RowSink,
    rejects: RowSink,
    progress: Progress,
) -> StreamingQuery:
    """Route on-time events to `users`, late ones to `late_events` and invalid ones to `rejects`.

    An event is late if it arrives after the UTC day on which it was created.
    """

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            valid, invalid = split_valid_invalid(batch_df)
            users.append(valid.filter(days_late() <= 0), batch.load_id)
            late_events.append(valid.filter(days_late() > 0), batch.load_id)
            rejects.append(invalid, batch.load_id)

    return for_each_batch(
        tag_errors(events, with_created_at_rule(rules)), route_batch, progress
    )


def find_days_to_reprocess(
    on_time_events: DataFrame, late_events: DataFrame
) -> DataFrame:
    """Count on-time and late rows per creation date, and flag dates whose rollup needs a rerun."""
    delay = col("days_late")
    events = on_time_events.select("created_at", lit(0).alias("days_late")).union(
        late_events.select("created_at", days_late())
    )
    return events.groupBy(utc_day("created_at").alias("run_date")).agg(
        count_if(delay == 0).alias("on_time_rows"),
        count_if(delay > 0).alias("late_rows"),
        F.max(delay).alias("max_days_late"),
        (F.max(delay) > 0).alias("needs_rerun"),
    )


def start_event_classification(
    events: DataFrame, existing_users: DataFrame, sink: RowSink, progress: Progress
) -> StreamingQuery:
    """Classify each event as `redelivered`, `returning` or `new` against `existing_users`.

    That table is aggregated once at startup into two lookups, keyed by id and by address.
    """
    id_lookup = BucketedLookup(
        existing_users.select("id").distinct().withColumn("id_landed", lit(True)), "id"
    )
    history = existing_users.groupBy(address().alias("address")).agg(
        count_distinct("id").alias("known_signups"),
        F.min("created_at").alias("first_seen_at"),
    )
    address_lookup = BucketedLookup(history, "address")

    def classify_batch(batch_df: DataFrame, batch: Batch) -> None:
        conditions = {
            "redelivered": col("id_landed"),
            "returning": col("known_signups") > 0,
        }
        with cached(batch_df):
            joined = batch_df
            for lookup in (id_lookup, address_lookup):
                joined = lookup.narrowed_to(batch_df).join(joined, count_in=batch_df)
            joined = joined.fillna(0, "known_signups")
            sink.append(
                joined.withColumn("kind", first_matching_label(conditions, "new")),
                batch.load_id,
            )

    projected = events.select("id", "arrived_at", address().alias("address"))
    return for_each_batch(projected, classify_batch, progress)
