from datetime import date

import pytest

from rollcall import schemas
from rollcall.jobs import upkeep
from rollcall.schemas import CREATED_DAY, USER_FIELDS
from rollcall.sources import files
from rollcall.sources.dataset import read_table
from rollcall.sources.days import KeyedUserTable
from rollcall.sources.loads import UserTable
from tests.builders import at, deliver, make_df, user
from tests.results import assert_same_rows, records, values


def test_upsert_moves_updated_row_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    table = KeyedUserTable(spark, str(tmp_path / "users"))
    unaffected_user = user(id="b", created_at=at("2024-01-01"))
    upkeep.initialize_keyed_table(
        make_df(spark, schemas.USER_SCHEMA, [user(created_at=None), unaffected_user]),
        table,
    )

    rewritten_days = upkeep.upsert_users(
        make_df(spark, schemas.USER_SCHEMA, [user(phone=None)]), table
    )

    assert set(rewritten_days) == {None, date(2024, 1, 15)}
    expected = [
        user(phone=None, outcome="updated"),
        unaffected_user | {"outcome": "unchanged"},
    ]
    assert_same_rows(records(table.read().drop(CREATED_DAY)), expected)
    with pytest.raises(FileExistsError):
        upkeep.initialize_keyed_table(make_df(spark, schemas.USER_SCHEMA, []), table)


def test_upsert_interrupted_during_partition_swap_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    table = KeyedUserTable(spark, str(tmp_path / "users"))
    upkeep.initialize_keyed_table(
        make_df(spark, schemas.USER_SCHEMA, [user(id="stored")]), table
    )
    incoming_df = make_df(spark, schemas.USER_SCHEMA, [user(id="new")])
    original_move = files.move_entries

    def fail_on_move_into_table(session, names, source, target):
        if target == table.path:
            raise OSError("cut off")
        original_move(session, names, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(files, "move_entries", fail_on_move_into_table)
        upkeep.upsert_users(incoming_df, table)
    upkeep.upsert_users(incoming_df, table)

    assert values(table.read(), "outcome", "id") == ["inserted", "unchanged"]


@pytest.mark.parametrize("moves_before_the_stop", [0, 1])
def test_next_upsert_recovers_interrupted_cross_partition_update_without_duplicates(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    table = KeyedUserTable(spark, str(tmp_path / "users"))
    upkeep.initialize_keyed_table(
        make_df(spark, schemas.USER_SCHEMA, [user(id="a")]), table
    )
    allowed_moves = iter([files.move_entries] * moves_before_the_stop)
    moved_user, new_user = (
        user(id=user_id, created_at=at("2024-01-20")) for user_id in "ab"
    )

    def fail_after_allowed_moves(session, names, source, target):
        if names:
            next(allowed_moves)(session, names, source, target)

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move_entries", fail_after_allowed_moves)
        upkeep.upsert_users(make_df(spark, schemas.USER_SCHEMA, [moved_user]), table)
    upkeep.upsert_users(make_df(spark, schemas.USER_SCHEMA, [new_user]), table)

    assert_same_rows(records(table.read().select(*USER_FIELDS)), [moved_user, new_user])


def test_noop_upsert_rewrites_no_files(spark, tmp_path):
    table = KeyedUserTable(spark, str(tmp_path / "users"))
    users_df = make_df(
        spark,
        schemas.USER_SCHEMA,
        [user(), user(created_at=at("2024-01-01")), user(id="b")],
    )
    upkeep.upsert_users(users_df, table)
    original_paths = set(tmp_path.rglob("*"))
    assert upkeep.upsert_users(users_df, table) == []
    assert set(tmp_path.rglob("*")) == original_paths


def test_compacts_closed_partitions_in_place_and_preserves_load_ids(spark, tmp_path):
    users = UserTable(spark, str(tmp_path / "users"))
    rows = [user(), user(created_at=at("2024-01-16"))]
    for load_id in ("first", "second load"):
        users.append(make_df(spark, schemas.USER_SCHEMA, rows), load_id)

    assert upkeep.compact_closed_partitions(users, date(2024, 1, 16)) == ["2024-01-15"]

    assert [len(parts) for _, parts in sorted(users.parts_by_day().items())] == [1, 2]
    assert users.append(make_df(spark, schemas.USER_SCHEMA, rows), "first") == 0
    assert_same_rows(records(users.read()), rows * 2)


@pytest.mark.parametrize(
    ("files_worth", "expected_files"), [(100, 1), (2.5, 3), (0.01, 6)]
)
def test_compaction_preserves_rows_and_uses_target_file_size(
    spark, tmp_path, files_worth, expected_files
):
    rows = [user()] * 50 + [user(created_at=None)]
    for _ in range(6):
        deliver(tmp_path / "landed", schemas.USER_SCHEMA, rows)
    target_file_bytes = int(
        files_worth * (tmp_path / "landed" / "0.parquet").stat().st_size
    )

    source_df = upkeep.read_with_file_metadata(spark, str(tmp_path / "landed"))
    target_table = UserTable(spark, str(tmp_path / "compact"))
    assert upkeep.compact_table(source_df, target_table, target_file_bytes) == 6 * len(
        rows
    )
    with pytest.raises(FileExistsError):
        upkeep.compact_table(source_df, target_table, target_file_bytes)

    assert (
        len(list(tmp_path.glob("compact/*/created_day=2024-01-15/*.parquet")))
        == expected_files
    )
    compacted_df = spark.read.parquet(str(tmp_path / "compact")).select(*USER_FIELDS)
    assert_same_rows(records(compacted_df), rows * 6)
    assert source_df.count() == 6 * len(rows)
