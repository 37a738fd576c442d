import os
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from rollcall import schemas
from rollcall.sources import files, loads, scratch
from rollcall.sources.dataset import stream_table
from rollcall.sources.days import DayPartitionedTable
from rollcall.sources.loads import (
    Batch,
    ChangeTable,
    LoadTable,
    SnapshotTable,
    UserTable,
)
from rollcall.sources.scratch import materialize, new_scratch_path, short_lived_scratch
from tests.builders import at, deliver, make_df, user
from tests.results import records, values


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails when evaluated."""
    return spark.range(0, 4, numPartitions=4).filter(
        assert_true(col("id") < 3, "boom").isNull()
    )


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    assert [
        table.append(spark.range(2), load_id) for load_id in ("a", "a", "../b:", None)
    ] == [2, 0, 2, 2]
    assert table.read().count() == spark.read.parquet(table.path).count() == 6


def test_failed_load_leaves_no_rows_and_can_be_retried(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path / "table"), "id bigint")
    with pytest.raises(Exception, match="boom"):
        table.append(make_failing_df(spark), "a")
    assert not list((tmp_path / "table").glob("load_id=*"))
    assert table.read().isEmpty()
    assert table.append(spark.range(4), "a") == table.read().count() == 4


def test_write_new_folder_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("mine")
    with pytest.raises(FileExistsError):
        files.write_new_folder(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "mine"


def test_append_rejects_table_not_partitioned_by_load_id(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path / "plain"), "id bigint")
    spark.range(3).write.parquet(table.path)
    with pytest.raises(ValueError, match="not made of loads"):
        table.append(spark.range(1))
    assert table.read().count() == 3


def test_stream_splits_backlog_into_micro_batches_and_skips_uncommitted_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "BYTES_PER_TASK", 1)
    table = LoadTable(spark, str(tmp_path / "table"), "id bigint")
    table.append(spark.range(0, 6, numPartitions=3))
    spark.range(1).write.parquet(f"{table.path}/_unfinished-load")
    query = (
        table.read_stream()
        .writeStream.format("noop")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2, 2]


def test_restarted_stream_reads_new_files_regardless_of_age(spark, tmp_path):
    def process_available_files():
        stream = files.stream_folder(spark, str(tmp_path / "in"), "id bigint")
        writer = stream.writeStream.trigger(availableNow=True)
        writer.start(
            f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/p"
        ).awaitTermination()

    for index, days_old in enumerate([0, 30]):
        deliver(tmp_path / "in", "id bigint", [{"id": index}])
        os.utime(
            tmp_path / "in" / f"{index}.parquet", (time.time() - days_old * 86_400,) * 2
        )
        process_available_files()
    assert values(spark.read.parquet(f"{tmp_path}/out"), "id") == [0, 1]


def test_bulk_load_writes_one_file_per_day_and_reads_prune_partitions(spark, tmp_path):
    table = UserTable(spark, str(tmp_path / "users"))
    rows = [user(id=str(n), created_at=at(f"2024-01-0{n % 5 + 1}")) for n in range(200)]
    table.append(make_df(spark, schemas.USER_SCHEMA, rows).repartition(8))
    assert len(table.read().inputFiles()) == 5
    day_df = table.read_days([date(2024, 1, 2)])
    recent_df = table.read_since(date(2024, 1, 4))
    assert (len(day_df.inputFiles()), day_df.count()) == (1, 40)
    assert (len(recent_df.inputFiles()), recent_df.count()) == (2, 80)


def test_snapshot_retention_applies_only_to_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "KEPT_SNAPSHOTS", 2)
    previous, current = (
        SnapshotTable(spark, str(tmp_path / "table"), "id bigint") for _ in range(2)
    )
    for batch_id in range(5):
        (current if batch_id else previous).publish(
            spark.range(batch_id, batch_id + 1), Batch("s", batch_id)
        )
    assert values(spark.read.parquet(current.path), "id") == [0, 3, 4]


def test_user_table_is_readable_when_all_timestamps_are_null(spark, tmp_path):
    table = UserTable(spark, str(tmp_path / "users"))
    table.append(make_df(spark, schemas.USER_SCHEMA, [user(created_at=None)]))
    assert records(table.read_with_day()) == [user(created_at=None, created_day=None)]


def test_snapshot_table_orders_by_batch_and_rejects_other_streams(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    for batch_id in (9, 10):
        table.publish(spark.range(batch_id, batch_id + 1), Batch("first", batch_id))
    assert values(table.read(), "id") == [10]
    assert values(table.read_before(Batch("first", 10)), "id") == [9]
    with pytest.raises(ValueError, match="another stream"):
        table.publish(spark.range(1), Batch("second", 0))


def test_change_table_applies_upserts_and_deletes(spark, tmp_path):
    table = ChangeTable(
        spark, str(tmp_path / "table"), "id bigint, note string", ["id"]
    )
    table.publish(spark.range(3).withColumn("note", lit("old")), Batch("s", 0))
    table.publish(
        spark.range(1).withColumn("note", lit("new")), Batch("s", 1), spark.range(1, 2)
    )
    assert dict(table.read().collect()) == {0: "new", 2: "old"}


def test_replace_days_overwrites_and_clears_partitions_but_retains_old_files(
    spark, tmp_path
):
    schema = "id bigint, day date"
    days = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), None]
    table = DayPartitionedTable(spark, str(tmp_path / "table"), schema, "day")
    table.replace_days(make_df(spark, schema, [{"id": 0, "day": day} for day in days]))
    original_files = {path.parts[-2:] for path in tmp_path.rglob("*.parquet")}

    table.replace_days(make_df(spark, schema, [{"id": 1, "day": days[1]}]), days[1:])

    assert sorted(table.read().collect()) == [(0, days[0]), (1, days[1])]
    assert spark.read.parquet(table.path).count() == 2
    assert original_files < {path.parts[-2:] for path in tmp_path.rglob("*.parquet")}


def test_failed_overwrite_preserves_existing_partition(spark, tmp_path):
    day = date(2024, 1, 1)
    table = DayPartitionedTable(
        spark, str(tmp_path / "table"), "id bigint, day date", "day"
    )
    table.replace_days(spark.range(7, 8).withColumn("day", lit(day)))
    with pytest.raises(Exception, match="boom"):
        table.replace_days(make_failing_df(spark).withColumn("day", lit(day)), [day])
    assert values(table.read(), "id") == [7]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    long_lived_df = materialize(spark.range(2), "lasting")
    with short_lived_scratch(spark):
        materialize(spark.range(2), "passing")
        assert len(list(checkpoint_dir.glob("passing-*"))) == 1
    assert not list(checkpoint_dir.glob("passing-*"))
    assert long_lived_df.count() == 2


def test_local_mode_does_not_require_checkpoint_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.rollcall.never.set")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(new_scratch_path(session, "work")).parent.name.startswith("rollcall-")
    assert materialize(session.range(2), "work").count() == 2


def test_streaming_missing_table_raises_without_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "user_events")
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("master", ["yarn", "spark://master.example:7077"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
