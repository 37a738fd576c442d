"""Test that streaming jobs match batch results regardless of order, batching and restarts."""

from collections import Counter
from datetime import timedelta
from random import Random
from uuid import uuid4

import pytest

from rollcall import schemas
from rollcall.functions.avro import get_user_schema
from rollcall.jobs.validation import REJECTED_EVENT_SCHEMA
from rollcall.operators.quality import signup_rules, valid_rows
from rollcall.plans import monitors, producing, retention
from rollcall.plans.common import CLOCK
from rollcall.sources.dataset import TABLES, read_table
from rollcall.sources.files import stream_folder
from rollcall.sources.loads import ChangeTable, LoadTable, SnapshotTable, UserTable
from rollcall.sources.topics import FolderTopic
from rollcall.streaming import (
    bursts,
    counts,
    frequent,
    landing,
    lost_letters,
    producer,
    stalls,
)
from rollcall.streaming.erasures import (
    ERASURE_REPORT_SCHEMA,
    start_ingestion_with_erasures,
)
from rollcall.streaming.runner import Progress
from tests.awkward import awkward_tables
from tests.builders import at, deliver, event, framed, make_log_entries, user
from tests.results import assert_same_rows, records, run_reference_sql, values


class StreamHarness:
    """Writes batches to input directories and restarts the streaming job after each batch."""

    def __init__(self, spark, base_dir, data_dir):
        self.spark = spark
        self.folder = base_dir
        self.data_dir = data_dir
        self.progress = Progress.until_caught_up(self.path("progress"))
        self.tables = []

    def path(self, name):
        return str(self.folder / name)

    def stream(self, table):
        self.tables.append(table)
        return stream_folder(self.spark, self.path(table), TABLES[table])

    def valid_events(self):
        return valid_rows(self.stream("user_events"), signup_rules(CLOCK))

    def send(self, start, **rows_by_table):
        for table, rows in rows_by_table.items():
            deliver(self.folder / table, TABLES[table], rows)
        start().awaitTermination()

    def send_awkward_rows(self, start):
        """Send the edge-case rows in three shuffled batches.

        The second batch is replayed to simulate a crash before its commit.
        """
        tables = {name: awkward_tables()[name] for name in self.tables}
        shuffled = {
            name: Random(1).sample(rows, len(rows)) for name, rows in tables.items()
        }
        for batch_id in range(3):
            self.send(
                start, **{name: rows[batch_id::3] for name, rows in shuffled.items()}
            )
            if batch_id == 1:
                for name in ("1", ".1.crc"):
                    (self.folder / "progress" / "commits" / name).unlink()
                self.send(start)

    def check(self, actual_df, sql):
        assert_same_rows(records(actual_df), run_reference_sql(sql, self.data_dir))


@pytest.fixture
def feed(spark, tmp_path, awkward_data):
    return StreamHarness(spark, tmp_path, awkward_data)


def test_producer(spark, feed):
    responses = feed.stream("api_responses")
    topic = FolderTopic(spark, feed.path("topic"))
    metrics = LoadTable(spark, feed.path("tallies"), producer.PRODUCER_METRICS_SCHEMA)
    feed.send_awkward_rows(
        lambda: producer.start_producer(
            responses, topic, get_user_schema(3), metrics, feed.progress
        )
    )
    totals = producer.compute_running_totals(metrics.read())
    feed.check(totals, producing.PUBLISH_PROGRESS_SQL)
    keys = values(topic.read(), "msg_key")
    assert max(values(totals, "sent_so_far")) == len(keys) == len(set(keys))


def test_sliding_counts(spark, feed):
    events = feed.valid_events()
    windows = ChangeTable(
        spark, feed.path("windows"), counts.WINDOW_COUNT_SCHEMA, ["window_start"]
    )

    def start():
        return counts.start_sliding_counts(events, windows, feed.progress)

    feed.send_awkward_rows(start)
    feed.check(windows.read(), monitors.STREAM_SLIDING_FRESHNESS_SQL)
    feed.send(start, user_events=[event()])
    assert windows.read_changes().filter("batch_no = 3").count() == 12


def test_rule_alerts(spark, feed):
    events = feed.stream("user_events")
    rules = signup_rules(CLOCK)
    incidents = SnapshotTable(spark, feed.path("incidents"), counts.INCIDENT_SCHEMA)
    feed.send_awkward_rows(
        lambda: counts.start_rule_alerts(events, rules, incidents, feed.progress)
    )
    feed.check(incidents.read(), monitors.STREAM_RULE_ALERTS_SQL)


def test_deduplication(spark, feed):
    events = feed.valid_events()
    users = UserTable(spark, feed.path("users"))
    feed.send_awkward_rows(
        lambda: landing.start_deduplication(events, users, feed.progress)
    )
    feed.check(users.read(), monitors.STREAM_DEDUPE_EVENTS_SQL)


def test_deduplication_uses_no_python_udfs(spark, feed):
    events = feed.valid_events()
    users = UserTable(spark, feed.path("users"))
    deliver(feed.folder / "user_events", schemas.EVENT_SCHEMA, [event()] * 3)
    query = landing.start_deduplication(events, users, feed.progress)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "partial_count" in plan and "Arrow" not in plan and "Python" not in plan
    assert records(users.read()) == [user()]


def test_erasures(spark, feed):
    streams = feed.valid_events(), feed.stream("erasure_requests")
    users = UserTable(spark, feed.path("users"))
    reports = LoadTable(spark, feed.path("reports"), ERASURE_REPORT_SCHEMA)
    feed.send_awkward_rows(
        lambda: start_ingestion_with_erasures(*streams, users, reports, feed.progress)
    )
    feed.check(users.read(), retention.STREAM_ENFORCE_ERASURES_SQL)

    suppressed, deleted = (
        sum(values(reports.read(), name)) for name in reports.columns[1:]
    )
    valid_df = valid_rows(
        read_table(spark, feed.data_dir, "user_events"), signup_rules(CLOCK)
    )
    assert (
        suppressed
        and deleted
        and suppressed + deleted + users.read().count() == valid_df.count()
    )


def test_late_routing(spark, feed):
    events = feed.stream("user_events")
    rules = signup_rules(CLOCK)
    tables = (
        UserTable(spark, feed.path("users")),
        UserTable(spark, feed.path("late"), schemas.EVENT_SCHEMA),
        LoadTable(spark, feed.path("rejects"), REJECTED_EVENT_SCHEMA),
    )
    feed.send_awkward_rows(
        lambda: landing.start_late_routing(events, rules, *tables, feed.progress)
    )
    on_time, late, rejects = (table.read() for table in tables)
    feed.check(
        landing.find_days_to_reprocess(on_time, late),
        monitors.STREAM_ROUTE_LATE_ROWS_SQL,
    )
    assert on_time.count() + late.count() + rejects.count() == len(
        awkward_tables()["user_events"]
    )


def test_event_classification(spark, feed):
    events = feed.valid_events()
    existing_users = read_table(spark, feed.data_dir, "created_users")
    classified = LoadTable(spark, feed.path("marked"), landing.CLASSIFIED_EVENT_SCHEMA)
    feed.send_awkward_rows(
        lambda: landing.start_event_classification(
            events, existing_users, classified, feed.progress
        )
    )
    feed.check(classified.read(), monitors.STREAM_FLAG_KNOWN_PEOPLE_SQL)


def test_stall_monitor(spark, feed):
    messages = feed.stream("user_messages")
    table = SnapshotTable(spark, feed.path("stalls"), stalls.STALL_SCHEMA)
    feed.send_awkward_rows(
        lambda: stalls.start_stall_monitor(messages, table, feed.progress, CLOCK)
    )
    feed.check(table.read(), monitors.STREAM_PARTITION_STALLS_SQL)


@pytest.fixture
def burst_watch(spark, feed):
    events = feed.stream("user_events")
    table = ChangeTable(
        spark, feed.path("bursts"), bursts.BURST_SCHEMA, bursts.BURST_KEY
    )
    return table, lambda: bursts.start_burst_monitor(events, table, feed.progress)


def test_burst_monitor(feed, burst_watch):
    table, start = burst_watch
    feed.send_awkward_rows(start)
    feed.check(table.read(), monitors.STREAM_SIGNUP_BURSTS_SQL)


def test_late_event_merges_two_bursts_across_midnight(feed, burst_watch):
    table, start = burst_watch
    before_midnight = [
        event(id=user_id, created_at=at("2024-01-15 23:50")) for user_id in "abc"
    ]
    after_midnight = [
        event(id=user_id, created_at=at("2024-01-16 00:10")) for user_id in "cde"
    ]
    feed.send(start, user_events=before_midnight + after_midnight)
    assert values(table.read(), "signups") == [3, 3]
    feed.send(start, user_events=[event(id="a", created_at=at("2024-01-16 00:00"))])
    assert table.read().select("signups", "row_count").collect() == [(5, 7)]


def test_burst_counts_include_days_outside_current_batch(feed, burst_watch):
    table, start = burst_watch
    first_at = at("2024-01-10 23:00")
    step = timedelta(minutes=10)
    retries = [event(id="a", created_at=first_at + step * n) for n in range(600)]
    feed.send(start, user_events=[event(id="b", created_at=first_at), *retries])
    assert table.read().isEmpty()
    feed.send(start, user_events=[event(id="c", created_at=at("2024-01-12 12:00"))])
    (burst,) = records(table.read().drop("address"))
    assert list(burst.values()) == [first_at, first_at + step * 599, 3, 602]


def test_small_batch_does_not_rescan_history_of_long_running_burst(feed, burst_watch):
    table, start = burst_watch
    times = [at("2024-01-01") + timedelta(minutes=10) * n for n in range(1440)]
    others = [
        event(email=f"{n}@post.example", created_at=time)
        for n, time in enumerate(times)
    ]
    feed.send(
        start, user_events=[*others, *(event(id=str(t), created_at=t) for t in times)]
    )

    # Corrupt the first five daily partitions so that any further read of them fails.
    old_files = list(feed.folder.glob("progress/*/*/day=2024-01-0[1-5]/*.parquet"))
    assert old_files
    for path in old_files:
        path.write_bytes(b"made unreadable for the test")
    late = event(id="late", created_at=at("2024-01-08 12:00"))
    duplicate = late | {"id": str(times[0])}
    feed.send(
        start,
        user_events=[late, duplicate, event(id="new", created_at=at("2024-01-11"))],
    )
    assert table.read().select("signups", "row_count").collect() == [(1442, 1443)]


def test_burst_monitor_handles_sentinel_timestamps(feed, burst_watch):
    table, start = burst_watch
    times = [at("0001-01-01"), at("9999-12-31 23:59:59")]
    feed.send(
        start,
        user_events=[
            event(id=user_id, created_at=t) for user_id in "abc" for t in times
        ],
    )
    assert values(table.read(), "first_at") == times


@pytest.mark.parametrize("ahead", [None, "user_messages", "dead_letters"])
def test_dead_letter_matching_is_independent_of_arrival_order(spark, feed, ahead):
    streams = feed.stream("user_messages"), feed.stream("dead_letters")
    matches = ChangeTable(
        spark, feed.path("matches"), lost_letters.MATCH_SCHEMA, schemas.POSITION_FIELDS
    )

    def start():
        rules = signup_rules(CLOCK)
        return lost_letters.start_dead_letter_monitor(
            *streams, get_user_schema(), rules, matches, feed.progress
        )

    if ahead is None:
        feed.send_awkward_rows(start)
    else:
        for table in sorted(feed.tables, key=lambda name: name != ahead):
            feed.send(start, **{table: awkward_tables()[table]})
    feed.check(matches.read(), monitors.STREAM_MATCH_DEAD_LETTERS_SQL)


def test_running_dead_letter_monitor_does_not_alert_before_deadline(spark, feed):
    streams = feed.stream("user_messages"), feed.stream("dead_letters")
    matches = ChangeTable(
        spark, feed.path("matches"), lost_letters.MATCH_SCHEMA, lost_letters.MATCH_KEY
    )
    progress = Progress(feed.path("progress"), timedelta(milliseconds=100))
    rules = signup_rules(CLOCK)
    query = lost_letters.start_dead_letter_monitor(
        *streams, get_user_schema(), rules, matches, progress
    )

    def send_and_read_changes(table, rows):
        deliver(feed.folder / "arriving", TABLES[table], rows)
        (file,) = (feed.folder / "arriving").iterdir()
        file.rename(feed.folder / table / f"{uuid4().hex}.parquet")
        for _ in range(2):
            query.processAllAvailable()
        return sorted(matches.read_changes().select("id", "lost").collect())

    def make_dead_letters(key, time):
        return [
            make_log_entries([""])[0]
            | {"msg_key": key, "appended_at": at(f"2024-01-15 {time}")}
        ]

    try:
        invalid_messages = make_log_entries(
            [framed(user(id=user_id, country="")) for user_id in "ab"]
        )
        assert send_and_read_changes("user_messages", invalid_messages) == []
        assert send_and_read_changes(
            "dead_letters", make_dead_letters("a", "13:00")
        ) == [("a", False)]
        assert send_and_read_changes(
            "dead_letters", make_dead_letters("c", "13:01")
        ) == [("a", False), ("b", True)]
    finally:
        query.stop()


def test_frequent_values_meet_error_bound_with_bounded_state(spark, feed):
    num_counters, rng = 20, Random(5)
    events = feed.stream("user_events")
    summary = SnapshotTable(spark, feed.path("summary"), frequent.COUNTER_SCHEMA)
    # "slow" is never the most frequent value in a batch. "early" appears only in the first
    # batch and "late" only in the last.
    batches = [
        [f"name{rng.randrange(150)}" for _ in range(200)]
        + ["slow"] * 20
        + [hot_value] * 80
        for hot_value in ("early", "", "late")
    ]
    for names in batches:
        feed.send(
            lambda: frequent.start_frequent_values(
                events, summary, feed.progress, num_counters
            ),
            user_events=[event(username=name.upper(), email=None) for name in names],
        )
        assert summary.read().count() <= num_counters + 1

    exact_counts = Counter(name for names in batches for name in names if name)
    frequent_rows = records(frequent.get_frequent_values(summary.read(), min_share=0))
    estimates = {row["field_value"]: row["estimated_rows"] for row in frequent_rows}
    assert {row["total_rows"] for row in frequent_rows} == {exact_counts.total()}
    for name, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(name, 0)
            <= exact_counts.total() / (num_counters + 1)
        )
