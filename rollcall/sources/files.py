"""File and Parquet I/O helpers for any file system in the session's Hadoop configuration."""

import posixpath
import re
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from rollcall.session import configure, get_shuffle_partitions

# Target Parquet input size per task.
BYTES_PER_TASK = 128 * 1024 * 1024

# By default, a file stream ignores files more than a week older than the latest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. `target` must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(
            f"Could not move {source} to {target}; is another job writing there?"
        )


def move_entries(
    spark: SparkSession, names: Collection[str], source: str, target: str
) -> None:
    """Move the named entries from directory `source` to `target`, failing if one exists there."""
    if not names:
        return
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    fs, target_dir = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_dir)
    for name in sorted(names):
        source_path = path_class(f"{source}/{name}")
        target_path = path_class(f"{target}/{name}")
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(
                f"Could not move {name} to {target}; is another job writing there?"
            )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).filter(lit(False))


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Return an empty DataFrame if `path` is missing."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Stream the Parquet files at or below `path`, oldest first.

    Unless `options` sets a batch size, a backlog is split into batches the cluster can cache.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    elif fs.getFileStatus(hadoop_path).isFile():
        # The file source accepts a directory or a glob, but not a plain path to a single file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**with_batch_limits(spark, options)).parquet(path)


def with_batch_limits(
    spark: SparkSession, options: Mapping[str, object] | None = None
) -> dict[str, object]:
    """Add file stream defaults to `options`: a byte limit per batch and no file age limit."""
    options = {"maxFileAge": _UNLIMITED_FILE_AGE, **(options or {})}
    if "maxFilesPerTrigger" not in options:
        num_tasks = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        options.setdefault("maxBytesPerTrigger", num_tasks * BYTES_PER_TASK)
    return options


def write_new_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
) -> int:
    """Atomically write `rows` to a new directory and return the row count.

    Files are staged in a sibling directory that readers ignore, then published with a single
    rename. Like streaming checkpoints, this requires a file system with atomic renames.
    """
    spark = rows.sparkSession
    configure(spark)
    path = path.rstrip("/")
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")

    staging_dir = posixpath.join(posixpath.dirname(path), f"_unfinished-{uuid4().hex}")
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"))
    try:
        observed_df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            staging_dir
        )
        if exists(spark, path) or not fs.rename(
            staging_path, resolve_hadoop_path(spark, path)[1]
        ):
            raise OSError(f"Could not publish {path}; is another job writing it?")
    except Exception:
        fs.delete(staging_path, True)
        raise
    return observation.get["rows"]
