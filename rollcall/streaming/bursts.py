"""Detect bursts of sign-ups from one email address, a sign of bots or retry loops.

A native session window would keep all of a burst's ids in one state row, which a bot could grow
without bound. Instead, Spark's state is keyed by address and id, and holds the time buckets
(`cell`) in which that id was seen. Each session is stored as one row of counts, to which a batch
adds only the ids that are new to the session. A batch therefore looks up only its own ids and the
sessions in its date range, regardless of the size of the history.
"""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    size,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.text import address
from rollcall.functions.times import DAY, shift, slot, utc_day
from rollcall.operators.skew import Lookup
from rollcall.operators.timelines import with_run_start
from rollcall.sources.loads import (
    Batch,
    ChangeTable,
    DayPartitionedLoadTable,
    SnapshotTable,
)
from rollcall.sources.scratch import materialize
from rollcall.streaming.runner import ROCKSDB_STATE_SETTINGS, Progress, for_each_batch

BURST_SCHEMA = "address string, first_at timestamp, last_at timestamp, signups bigint, row_count bigint"
BURST_KEY = ("address", "first_at")
_BURST_VERSION_SCHEMA = f"{BURST_SCHEMA}, batch_no bigint"
_REPEAT_SIGNUP_SCHEMA = "address string, id string, seen_at timestamp, batch_no bigint"
_SESSION_KEY = ("address", "run_start")

# If a batch has at most this many addresses, push them down as a filter to prune the scan.
_MAX_FILTER_ADDRESSES = 100


def start_burst_monitor(
    events: DataFrame,
    bursts: ChangeTable,
    progress: Progress,
    gap: timedelta = timedelta(minutes=10),
    min_signups: int = 3,
) -> StreamingQuery:
    """Sessionize sign-ups by address and publish sessions with at least `min_signups` distinct ids.

    A session ends after more than `gap` of inactivity. A burst is republished whenever it grows.
    If a late row merges it into an earlier burst or moves its start, the old row is retracted.
    """
    if gap > DAY:
        raise ValueError("The longest pause within a burst can be a day at most")
    summaries = _SessionSummaries(events.sparkSession, progress.location, gap)

    def update_bursts(batch_df: DataFrame, batch: Batch) -> None:
        updated, replaced = summaries.add(materialize(batch_df, "sightings"), batch)
        is_burst = col("signups") >= min_signups
        retracted = replaced.filter(is_burst & (col("first_at") != col("run_start")))
        bursts.publish(updated.filter(is_burst), batch, withdrawn=retracted)

    is_valid = (col("id") != "") & (col("email") != "") & col("created_at").isNotNull()
    signups = events.filter(is_valid).select(
        address().alias("address"),
        "id",
        "created_at",
        slot("created_at", gap).alias("cell"),
    )
    # The state holds each id's row count per bucket, plus a null-bucket row with all its buckets.
    state = (
        signups.withColumn("key", explode(array("cell", lit(None))))
        .groupBy("address", "id", "key")
        .agg(count("*").alias("rows_ever"), collect_set("cell").alias("cells_ever"))
        .withColumnRenamed("key", "cell")
    )
    signups_and_state = signups.unionByName(state, allowMissingColumns=True)
    return for_each_batch(
        signups_and_state, update_bursts, progress, "update", ROCKSDB_STATE_SETTINGS
    )


class _SessionSummaries:
    """Persisted counts for all sessions, including those below the burst threshold.

    Sessions of up to a day are partitioned by start date, with a new version appended on each
    update. The few longer ones are rewritten as a snapshot after each batch. `returns` holds the
    time buckets of ids seen in more than one bucket. It is read only when a late row merges two
    sessions, which may have ids in common.
    """

    def __init__(self, spark: SparkSession, base_dir: str, gap: timedelta):
        self.gap = gap
        self.short = DayPartitionedLoadTable(
            spark, f"{base_dir}/short-runs", _BURST_VERSION_SCHEMA, "first_at", "day"
        )
        self.long = SnapshotTable(spark, f"{base_dir}/long-runs", BURST_SCHEMA)
        self.returns = DayPartitionedLoadTable(
            spark, f"{base_dir}/returns", _REPEAT_SIGNUP_SCHEMA, "seen_at", "day"
        )

    def add(self, batch_df: DataFrame, batch: Batch) -> tuple[DataFrame, DataFrame]:
        """Merge a batch's sign-up and state rows, and return the updated and replaced sessions."""
        buckets = (
            batch_df.dropna(subset="created_at")
            .groupBy("address", "cell")
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("row_count"),
            )
        )
        intervals = self._runs_near(buckets, batch).unionByName(
            buckets, allowMissingColumns=True
        )
        has_new_rows = count("cell").over(Window.partitionBy(*_SESSION_KEY)) > 0
        intervals = with_run_start(intervals, ["address"], self.gap).withColumn(
            "grows", has_new_rows
        )
        intervals = materialize(intervals.filter("grows"), "spans")
        replaced = intervals.dropna(subset="signups")

        buckets_by_id = materialize(_group_cells_by_id(batch_df), "ids")
        signup_deltas = self._signup_changes(intervals, buckets_by_id, batch)
        by_session = intervals.unionByName(
            signup_deltas, allowMissingColumns=True
        ).groupBy(*_SESSION_KEY)
        updated = by_session.agg(F.max("last_at"), F.sum("signups"), F.sum("row_count"))
        updated = materialize(updated.toDF(*self.long.columns), "runs")
        self._save(updated, replaced, buckets_by_id, batch)
        return updated, replaced

    def _runs_near(self, buckets: DataFrame, batch: Batch) -> DataFrame:
        """Return the sessions that `buckets` may extend, as they were before `batch`."""
        days = _collect_day_strings(
            buckets, shift("first_at", -DAY - self.gap), shift("last_at", self.gap)
        )
        short_sessions = _read_prior_batches(self.short, days, batch).select(
            *self.long.columns
        )
        versions = short_sessions.union(self.long.read_before(batch))
        addresses = buckets.select("address").distinct()
        if (
            len(address_rows := addresses.take(_MAX_FILTER_ADDRESSES + 1))
            <= _MAX_FILTER_ADDRESSES
        ):
            versions = versions.filter(
                col("address").isin([row.address for row in address_rows])
            )

        # Sessions only grow, so the latest version spans all older ones and sorts before them.
        window = Window.partitionBy("address").orderBy("first_at", desc("row_count"))
        max_prior_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        candidates = versions.join(addresses, "address", "left_semi").withColumn(
            "reached", max_prior_end
        )
        return candidates.filter("reached IS NULL OR reached < first_at").drop(
            "reached"
        )

    def _signup_changes(
        self, intervals: DataFrame, buckets_by_id: DataFrame, batch: Batch
    ) -> DataFrame:
        """Return a sign-up count delta for each session and id.

        Adding the deltas to the sum of the replaced sessions counts each id exactly once.
        """
        bucket = explode(
            sequence(slot("first_at", self.gap), slot("last_at", self.gap))
        )
        prior_session_start = when(col("signups").isNotNull(), col("first_at"))
        sessions_by_bucket = (
            intervals.withColumn("cell", bucket)
            .groupBy("address", "cell", "run_start")
            .agg(F.max(prior_session_start).alias("old_run"))
        )

        merged = intervals.dropna(subset="signups").groupBy(*_SESSION_KEY)
        merged = merged.agg(
            F.max("last_at").alias("last_at"), count("*").alias("parts")
        )
        days = _collect_day_strings(
            merged.filter("parts > 1"), col("run_start"), col("last_at")
        )
        repeats = _read_prior_batches(self.returns, days, batch)
        occurrences = (
            buckets_by_id.withColumn("cell", explode(concat("earlier", "fresh")))
            .withColumn("fresh", array_contains("fresh", col("cell")))
            .select("address", "id", "cell", "fresh")
            .union(
                repeats.select("address", "id", slot("seen_at", self.gap), lit(False))
            )
        )
        prior_count = count_distinct(when(~col("fresh"), col("old_run")))
        matched = Lookup(sessions_by_bucket, ["address", "cell"]).join(
            occurrences, "inner"
        )
        return matched.groupBy(*_SESSION_KEY, "id").agg(
            (1 - prior_count).alias("signups")
        )

    def _save(
        self,
        updated: DataFrame,
        replaced: DataFrame,
        buckets_by_id: DataFrame,
        batch: Batch,
    ) -> None:
        is_long = col("last_at") > shift("first_at", DAY)
        short_sessions = updated.filter(~is_long).sortWithinPartitions("address")
        self.short.append(batch.label(short_sessions), batch.load_id)
        unchanged = self.long.read_before(batch).join(
            replaced, list(BURST_KEY), "left_anti"
        )
        self.long.publish(unchanged.unionByName(updated.filter(is_long)), batch)

        # An id's first bucket is recorded only once the id appears in a second bucket.
        first_bucket = when(size("earlier") == 1, col("earlier")).otherwise(array())
        repeated_ids = buckets_by_id.filter(size("earlier") + size("fresh") > 1)
        repeats = repeated_ids.withColumn(
            "cell", explode(concat(first_bucket, "fresh"))
        )
        seen_at = timestamp_seconds(col("cell") * int(self.gap.total_seconds()))
        self.returns.append(
            batch.label(repeats.withColumn("seen_at", seen_at)), batch.load_id
        )


def _group_cells_by_id(batch_df: DataFrame) -> DataFrame:
    """Return the previously seen (`earlier`) and new (`fresh`) buckets for each id in a batch."""
    buckets = batch_df.groupBy("address", "id", "cell").agg(
        (count("created_at") == F.max("rows_ever")).alias("is_fresh")
    )
    by_id = buckets.filter("is_fresh").groupBy("address", "id")
    new_buckets = by_id.agg(collect_list("cell").alias("fresh"))
    buckets_by_id = batch_df.filter("cell IS NULL").join(
        new_buckets, ["address", "id"], "left"
    )
    return buckets_by_id.withColumn("fresh", coalesce("fresh", array())).select(
        "address", "id", "fresh", array_except("cells_ever", "fresh").alias("earlier")
    )


def _collect_day_strings(df: DataFrame, start: Column, end: Column) -> list[str]:
    """Collect the distinct UTC dates from `start` to `end` across all rows.

    Dates are returned as strings because the day before a placeholder such as 0001-01-01 is out of
    range for a Python date.
    """
    days = sequence(utc_day(start), utc_day(end)).cast("array<string>")
    return [day for (day,) in df.select(explode(days)).distinct().collect()]


def _read_prior_batches(
    table: DayPartitionedLoadTable, days: Collection[str], batch: Batch
) -> DataFrame:
    return table.read_days(days).filter(col("batch_no") < batch.number)
