"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import runs_on_one_machine, temporary_settings
from rollcall.sources.files import resolve_hadoop_path, write_new_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COMPRESS_CACHE = "spark.sql.inMemoryColumnarStorage.compressed"

_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the cluster's checkpoint directory."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = _get_process_folder()
    return f"{base_dir.rstrip('/')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating their lineage."""
    return materialize_counted(rows, label)[0]


def materialize_counted(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    row_count = write_new_folder(rows, path)
    if (temp_paths := _temporary_folders.get()) is not None:
        temp_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path), row_count


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialize` wrote within this context."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within this context. Lost partitions are recomputed from their lineage."""
    # Compressing high-cardinality text for two or three reads costs more than it saves.
    with temporary_settings(rows.sparkSession, {_COMPRESS_CACHE: "false"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_process_folder() -> str:
    folder = tempfile.mkdtemp(prefix="rollcall-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
