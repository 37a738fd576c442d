"""Tests for the JDBC tables, using a database embedded in the test JVM."""

from datetime import date
from types import SimpleNamespace

import pytest

from rollcall import schemas
from rollcall.session import temporary_settings
from rollcall.sources.database import (
    JDBC_DRIVER_SETTING,
    Database,
    DatabaseSummaryTable,
    DatabaseUserTable,
)
from tests.builders import at, make_df, user
from tests.results import assert_same_rows, records


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_append_preserves_all_rows_and_values(spark, database):
    first_batch = [
        user(),
        user(),
        user(phone=None, gender="", country="Ébre  ", picture_url="😀" * 40_000),
    ]
    second_batch = [
        user(created_at=None),
        user(created_at=at("1967-01-01 00:00:00.000001")),
        user(),
    ]
    table = DatabaseUserTable(database, "appended")
    assert [
        table.append(make_df(spark, schemas.USER_SCHEMA, rows))
        for rows in (first_batch, second_batch)
    ] == [3, 3]
    assert_same_rows(records(table.read()), first_batch + second_batch)
    assert table.read().rdd.getNumPartitions() == database.max_connections


def test_append_is_idempotent_across_load_and_task_retries(
    spark, database, monkeypatch
):
    original_insert = Database.insert

    def duplicate_first_insert(self, rows, table):
        monkeypatch.setattr(Database, "insert", original_insert)
        original_insert(self, rows.union(rows), table)

    monkeypatch.setattr(Database, "insert", duplicate_first_insert)
    table = DatabaseUserTable(database, "loaded")
    users_df = make_df(spark, schemas.USER_SCHEMA, [user()] * 2)
    assert [
        table.append(users_df, load_id) for load_id in ("it's", "it's", "other")
    ] == [2, 0, 2]
    assert table.read().count() == 4


def test_large_load_commits_in_chunks_and_retry_inserts_only_missing_chunks(
    spark, database, monkeypatch
):
    monkeypatch.setattr("rollcall.sources.database.ROWS_PER_TRANSACTION", 10)
    table = DatabaseUserTable(database, "pieces")
    rows = [user(id=str(n // 2)) for n in range(30)]
    allowed_calls = iter([DatabaseUserTable._move_in])
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            DatabaseUserTable, "_move_in", lambda *args: next(allowed_calls)(*args)
        )
        table.append(make_df(spark, schemas.USER_SCHEMA, rows), "big")
    assert (
        0
        < table.append(make_df(spark, schemas.USER_SCHEMA, rows[::-1]), "big")
        < len(rows)
    )
    assert_same_rows(records(table.read()), rows)


def test_append_rejects_dates_in_gregorian_cutover_gap(spark, database):
    users_df = make_df(
        spark, schemas.USER_SCHEMA, [user(registered_date=at("1582-10-10"))]
    )
    with pytest.raises(ValueError, match="1582"):
        DatabaseUserTable(database, "reformed").append(users_df)


def test_configured_driver_is_loaded_before_first_connection(spark, database):
    with temporary_settings(
        spark, {JDBC_DRIVER_SETTING: "org.apache.derby.jdbc.EmbeddedDriver"}
    ):
        assert not Database.at(spark, database.url).has_table("absent")
    with temporary_settings(spark, {JDBC_DRIVER_SETTING: "no.such.Driver"}):
        misconfigured_db = Database.at(spark, database.url)
    with pytest.raises(Exception, match="no.such.Driver"):
        misconfigured_db.has_table("absent")


def test_countries_differing_by_trailing_spaces_are_distinct_keys(spark, database):
    row = {"run_date": date(2024, 1, 15), "country": "Norvale", "user_count": 1}
    rows = [row, row | {"country": "Norvale "}]
    summary = DatabaseSummaryTable(database, "padded")
    summary.replace_days(make_df(spark, schemas.DAILY_COUNT_SCHEMA, rows))
    assert_same_rows(records(summary.read()), rows)


def test_empty_append_does_not_create_table(spark, database):
    table = DatabaseUserTable(database, "untouched")
    assert table.append(make_df(spark, schemas.USER_SCHEMA, [])) == 0
    assert not database.has_table("untouched")
    assert table.read().isEmpty()


@pytest.mark.parametrize("second_row", [{"user_count": 2}, {"country": None}])
def test_replace_days_rolls_back_on_key_violation(spark, database, second_row):
    row = {"run_date": date(2024, 1, 15), "country": "Norvale", "user_count": 1}
    summary = DatabaseSummaryTable(database)
    summary.replace_days(make_df(spark, schemas.DAILY_COUNT_SCHEMA, [row]))
    with pytest.raises(Exception, match="duplicate key|NULL"):
        summary.replace_days(
            make_df(spark, schemas.DAILY_COUNT_SCHEMA, [row, row | second_row])
        )
    assert records(summary.read()) == [row]


def test_read_handles_null_timestamps_and_missing_table(spark, database):
    table = DatabaseUserTable(database, "undated")
    table.append(make_df(spark, schemas.USER_SCHEMA, [user(created_at=None)]))
    assert records(table.read()) == [user(created_at=None)]
    assert DatabaseSummaryTable(database, "absent").read().isEmpty()


def test_embedded_database_is_rejected_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local-cluster[2,1,1024]")
    )
    with pytest.raises(RuntimeError, match="JDBC URL"):
        Database.embedded(cluster_session)


def test_repr_hides_credentials(spark):
    # Dummy password used only in this test.
    database = Database(
        spark, "jdbc:any://host/db?password=hunter2", {"password": "hunter2"}
    )
    assert "hunter2" not in repr(database)
