"""Tests for jobs that remove rows, with a failure injected at each step. All users are synthetic."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from rollcall import schemas
from rollcall.functions.avro import get_user_schema
from rollcall.jobs import recovery, retention, validation
from rollcall.operators.quality import signup_rules
from rollcall.sources import files
from rollcall.sources.days import SummaryTable
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.rewrites import Rewrite, remove_rows, list_replaced_folders
from rollcall.sources.topics import FolderTopic
from tests.builders import (
    at,
    make_dead_letter_envelope,
    event,
    make_df,
    framed,
    make_log_entries,
    user,
)
from tests.results import assert_same_rows, records, values


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def despite_stops(monkeypatch):
    """Retry a job until it succeeds, injecting a failure after each completed write or swap."""

    def run_with_failures(job):
        def fail_after(step):
            def wrapper(*args):
                step(*args)
                raise SimulatedFailure

            return wrapper

        with monkeypatch.context() as patch:
            patch.setattr(LoadTable, "write_load", fail_after(LoadTable.write_load))
            patch.setattr(Rewrite, "_swap", fail_after(Rewrite._swap))
            for failure_count in count():
                try:
                    job()
                except SimulatedFailure:
                    assert failure_count < 20
                else:
                    return failure_count

    return run_with_failures


@pytest.fixture
def rules(spark):
    return signup_rules(at("2024-01-31"))


@pytest.fixture
def users(spark, tmp_path):
    return UserTable(spark, str(tmp_path / "users"))


@pytest.fixture
def dead_letters(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "letters"), schemas.DEAD_LETTER_SCHEMA)


@pytest.mark.parametrize("moves_before_the_stop", range(5))
def test_interrupted_swap_resumes_and_retains_files_from_earlier_runs(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    def open_table():
        return LoadTable(spark, str(tmp_path / "a table"), "id bigint")

    def flag_odd_ids(df):
        return df.withColumn("doomed", df.id % 2 == 1)

    for load_id in ("a b", "c%"):
        open_table().append(spark.range(0, 4, numPartitions=1), load_id)
    original_files = {path.name for path in tmp_path.rglob("*.parquet")}

    allowed_moves = iter([files.move] * moves_before_the_stop)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *args: next(allowed_moves)(*args))
        remove_rows(open_table(), flag_odd_ids)
    remove_rows(open_table(), flag_odd_ids)

    assert values(open_table().read(), "id") == [0, 0, 2, 2]
    assert (
        open_table().has_load("a b") and len(list_replaced_folders(open_table())) == 1
    )
    assert original_files < {path.name for path in tmp_path.rglob("*.parquet")}


def test_pending_rewrite_blocks_other_jobs(spark, users):
    users.append(make_df(spark, schemas.USER_SCHEMA, [user()]))
    Rewrite.begin(users, users.parts_by_day()["2024-01-15"], "archive")
    with pytest.raises(RuntimeError, match="rerun it first"):
        remove_rows(users, lambda df: df)


def test_archiving_recovers_from_failures_and_counts_late_arriving_rows(
    spark, tmp_path, users, despite_stops
):
    archive = UserTable(spark, f"{tmp_path}/old")
    summary = SummaryTable(spark, f"{tmp_path}/sums")
    expired = user(created_at=at("2024-01-16 23:59:59.999999"))
    retained = user(created_at=at("2024-01-17"))

    def run_job():
        return retention.archive_expired(users, summary, archive, date(2024, 1, 17))

    users.append(make_df(spark, schemas.USER_SCHEMA, [expired, expired, retained]))
    assert despite_stops(run_job) == 3
    users.append(make_df(spark, schemas.USER_SCHEMA, [expired]))
    assert [run_job(), run_job()] == [1, 0]

    assert (records(users.read()), records(archive.read())) == (
        [retained],
        [expired] * 3,
    )
    assert values(summary.read(), "user_count") == [3]
    assert len(list(tmp_path.glob("users/**/*.parquet"))) == 1


@pytest.mark.parametrize("stopped", [False, True])
def test_erasure_cascades_by_id_to_both_sinks(
    spark, tmp_path, users, despite_stops, stopped
):
    other_email = "other@post.example"
    after_request = at("2024-01-20 00:00:00.000001")
    retained = [
        user(id="later", created_at=after_request),
        user(id=" ", email=other_email),
    ]
    erased = [
        user(id="a"),
        user(id="a", email=other_email),
        user(id="b", email=other_email),
        user(id=" "),
    ]
    users.append(make_df(spark, schemas.USER_SCHEMA, retained + erased))
    entries = make_log_entries(
        [
            make_dead_letter_envelope(user(id="b", created_at=None)),
            "unreadable",
            "unreadable",
        ]
    )
    dlq = LoadTable(spark, f"{tmp_path}/letters", schemas.DEAD_LETTER_SCHEMA)
    keyed_entries = [
        entry | {"msg_key": key} for entry, key in zip(entries, ["b", "a", "c"])
    ]
    dlq.append(make_df(spark, schemas.DEAD_LETTER_SCHEMA, keyed_entries))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    requests = [
        {
            "request_id": 1,
            "email": " ZOE@post.example\n",
            "requested_at": at("2024-01-20"),
        }
    ]

    def run_job():
        requests_df = make_df(spark, schemas.ERASURE_REQUEST_SCHEMA, requests)
        return retention.erase_user_data(requests_df, users, dlq, topic)

    if stopped:
        assert despite_stops(run_job) == 7
    else:
        assert [run_job(), run_job()] == [(4, 2, 2, []), (0, 0, 0, [])]
        file_row_counts = (
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )
        assert sum(file_row_counts) == len(retained) + 1 + 2

    assert_same_rows(records(users.read()), retained)
    assert records(dlq.read()) == keyed_entries[2:]
    assert values(topic.read().filter("msg_value IS NULL"), "msg_key") == [b"a", b"b"]


def test_release_batches_is_idempotent(
    spark, tmp_path, rules, users, dead_letters, despite_stops
):
    holding = LoadTable(spark, f"{tmp_path}/holding", schemas.EVENT_SCHEMA)
    fixable = event(email=" zoe%40post.example")
    unfixable = event(batch_id=1, email=" nobody")
    holding.append(make_df(spark, schemas.EVENT_SCHEMA, [fixable, fixable, unfixable]))
    holding.append(make_df(spark, schemas.EVENT_SCHEMA, [fixable, event(country="")]))

    def run_job():
        fix = validation.mend_emails
        return validation.release_batches(holding, fix, rules, users, dead_letters)

    assert despite_stops(run_job) == 4
    assert run_job() == (0, 1)
    assert (records(users.read()), records(holding.read())) == (
        [user()] * 3,
        [unfixable],
    )
    assert dead_letters.read().count() == 1


def test_recovery_writes_valid_and_invalid_versions_of_an_id_despite_failures(
    spark, tmp_path, rules, users, dead_letters, despite_stops
):
    users.append(make_df(spark, schemas.USER_SCHEMA, [user(id="landed")]))
    published = [user(id="landed"), user(), user(), user(country="")]
    messages_df = make_df(
        spark, schemas.MESSAGE_SCHEMA, make_log_entries([*map(framed, published), None])
    )
    journal = LoadTable(spark, f"{tmp_path}/journal", validation.REJECTED_USER_SCHEMA)

    def run_job():
        return recovery.recover_missing_records(
            messages_df, get_user_schema(), rules, users, dead_letters, journal
        )

    assert despite_stops(run_job) == 4
    assert run_job() == (1, 3, 0)
    assert_same_rows(records(users.read()), published[:2])
    assert values(dead_letters.read(), "msg_key") == [user()["id"]]
