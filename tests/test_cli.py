from datetime import UTC, datetime

import pytest

from rollcall import cli, schemas
from rollcall.functions.avro import get_user_schema
from rollcall.operators.messages import get_decoded_records
from rollcall.plans.ingesting import RESPONSES_TO_DAILY_COUNTS_SQL
from rollcall.schemas import USER_FIELDS
from rollcall.session import temporary_settings
from rollcall.sources.database import JDBC_DRIVER_SETTING, Database
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.locations import open_summary, open_topic, read_users
from tests.builders import (
    at,
    body,
    deliver,
    event,
    make_df,
    framed,
    make_log_entries,
    schema_text,
    make_api_result,
    user,
)
from tests.results import assert_same_rows, records, run_reference_sql, values

MONITOR_ARGS = "--topic {data}/user_messages.parquet --output {out}/result --progress {out}/p --catch-up"


@pytest.fixture
def run(spark, small_data, tmp_path, monkeypatch):
    """Run a CLI command on the test session, expanding the `{data}` and `{out}` placeholders."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(
        [arg.format(data=small_data, out=tmp_path) for arg in command.split()]
    )


@pytest.mark.parametrize("storage", ["parquet", "database"])
def test_pipeline_commands_end_to_end(spark, run, small_data, tmp_path, storage):
    users = f"{tmp_path}/users"
    summary = f"{tmp_path}/summary"
    if storage == "database":
        users = Database.embedded(spark).url
        summary = f"{users}#counts"
    (tmp_path / "user.avsc").write_text(schema_text(USER_FIELDS))

    run(
        "produce --responses {data}/api_responses.parquet --topic {out}/topic "
        "--schema-file {out}/user.avsc --schema-id 3"
    )
    run(
        "ingest --topic {out}/topic --registry {data}/schema_versions.parquet --catch-up "
        "--dead-letters {out}/letters --progress {out}/progress --as-of 2024-01-31 --users "
        + users
    )
    run(
        f"rollup --users {users} --summary {summary} --date 2024-01-01 --through 2024-01-30"
    )

    expected = run_reference_sql(RESPONSES_TO_DAILY_COUNTS_SQL, small_data)
    assert_same_rows(records(open_summary(spark, summary).read()), expected)
    assert run(f"freshness --users {users} --as-of 2024-01-30T00:00") == 0
    assert run(f"freshness --users {users}") == 1
    assert (
        run(
            "replay --dead-letters {out}/letters --leftovers {out}/left --users "
            + users
        )
        == 0
    )


def test_streaming_producer_publishes_to_topic(spark, run, tmp_path):
    run(
        "follow --responses {data}/api_responses.parquet --topic {out}/topic "
        "--registry {data}/schema_versions.parquet --tallies {out}/tallies "
        "--progress {out}/progress --catch-up"
    )
    assert (
        not open_topic(spark, f"{tmp_path}/topic", schemas.MESSAGE_SCHEMA)
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "command",
    ["produce", "follow --tallies {out}/tallies --progress {out}/progress --catch-up"],
)
def test_producers_read_json_lines_and_use_current_timestamp(
    spark, run, tmp_path, command
):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "calls.jsonl").write_text(
        f"{body(make_api_result())}\n<html>\n"
    )
    start_time = datetime.now(UTC).replace(microsecond=0)
    run(
        command
        + " --responses {out}/lines --json-lines --clock now --topic {out}/topic "
        "--registry {data}/schema_versions.parquet"
    )
    (record,) = records(
        get_decoded_records(
            open_topic(spark, f"{tmp_path}/topic").read(), get_user_schema()
        )
    )
    assert record["first_name"] == "Zoë"
    assert start_time <= record["created_at"] <= datetime.now(UTC)


def test_compaction_preserves_rows(spark, run, tmp_path):
    run(
        "chain --responses {data}/api_responses.parquet --registry {data}/schema_versions.parquet "
        "--output {out}"
    )
    run("compact --users {out}/created_users --output {out}/compact")
    before, after = (
        records(read_users(spark, f"{tmp_path}/{name}"))
        for name in ("created_users", "compact")
    )
    assert before
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("counts", 1),
        ("freshness", 12),
        ("rules", 1),
        ("bursts", 1),
        ("values", 6),
        ("stalls", 1),
        ("letters --dead-letters {out}/letters", 1),
    ],
)
def test_monitors_run_on_wall_clock_time(spark, run, tmp_path, name, rows):
    signups = [user(id="a"), user(id="b"), user(id="c", country="")]
    deliver(
        tmp_path / "user_messages.parquet",
        schemas.MESSAGE_SCHEMA,
        make_log_entries(map(framed, signups)),
    )
    run(f"watch-{name} {MONITOR_ARGS.replace('{data}', '{out}')}")
    assert spark.read.parquet(f"{tmp_path}/result").count() == rows


def test_from_latest_skips_folder_topic_backlog_on_first_start(spark, run, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/topic")
    for user_id in ("backlog", "later"):
        message = {"msg_key": user_id.encode(), "msg_value": framed(user(id=user_id))}
        topic.publish(make_df(spark, "msg_key binary, msg_value binary", [message]))
        run(
            "ingest --topic {out}/topic --users {out}/users --dead-letters {out}/letters "
            "--progress {out}/progress --catch-up --from-latest"
        )
    assert values(read_users(spark, f"{tmp_path}/users"), "id") == ["later"]


def test_jdbc_driver_option_loads_driver_class(spark, run):
    with temporary_settings(spark, {JDBC_DRIVER_SETTING: ""}):
        with pytest.raises(Exception, match="no.such.Driver"):
            run("--jdbc-driver no.such.Driver freshness --users jdbc:any:place")


def test_maintenance_commands_end_to_end(spark, run, tmp_path, capsys):
    held_df = make_df(
        spark, schemas.EVENT_SCHEMA, [event(id="held", email="a%40post.example")]
    )
    LoadTable(spark, f"{tmp_path}/held", schemas.EVENT_SCHEMA).append(held_df)
    missed_users = [user(id="missed"), user(id="invalid", country="")]
    deliver(
        tmp_path / "topic",
        schemas.MESSAGE_SCHEMA,
        make_log_entries(map(framed, missed_users)),
    )
    erasure_request = {
        "request_id": 1,
        "email": user()["email"],
        "requested_at": at("2024-01-20"),
    }
    deliver(tmp_path / "requests", schemas.ERASURE_REQUEST_SCHEMA, [erasure_request])
    retried_event = event(id="missed")
    new_event = event(id="anew", created_at=at("2024-01-21"))
    deliver(tmp_path / "events", schemas.EVENT_SCHEMA, [retried_event, new_event])

    sink_args = "--users {out}/users --dead-letters {out}/letters"
    run("release --holding {out}/held " + sink_args)
    run("recover --topic {out}/topic --journal {out}/journal " + sink_args)
    run("compact-days --users {out}/users --before 2024-01-16")
    run("forget --requests {out}/requests --topic {out}/tombstones " + sink_args)
    assert len(capsys.readouterr().out.split()) == 3
    run(
        "enforce --events {out}/events --requests {out}/requests --users {out}/users "
        "--reports {out}/reports --progress {out}/progress --catch-up"
    )
    run(
        "archive --users {out}/users --summary {out}/sums --archive {out}/old --before 2024-01-16"
    )

    live_df, archived_df = (
        UserTable(spark, f"{tmp_path}/{name}").read() for name in ("users", "old")
    )
    assert (values(live_df, "id"), values(archived_df, "id")) == (["anew"], ["held"])


def test_missing_user_table_raises(run):
    with pytest.raises(FileNotFoundError):
        run("rollup --users {out}/usres --summary {out}/summary")


def test_plans_are_listed_and_run(spark, run, tmp_path, capsys):
    run("plans")
    assert "top_countries_per_day" in capsys.readouterr().out
    run(
        "plan freshness_history --data {data} --output {out}/history --set first=2024-01-29"
    )
    assert spark.read.parquet(f"{tmp_path}/history").count() == 48
    with pytest.raises(ValueError, match="no setting 'frist'"):
        run("plan freshness_history --data {data} --set frist=2024-01-29")
