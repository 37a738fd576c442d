"""Maintenance jobs for the user table: initialization, upserts and compaction."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    least,
    lit,
    pmod,
    xxhash64,
)

from rollcall import schemas
from rollcall.functions.times import utc_day
from rollcall.operators.skew import Lookup
from rollcall.operators.versions import get_latest_versions, merge_versions, get_upserts
from rollcall.schemas import CREATED_DAY, USER_FIELDS
from rollcall.sources.days import KeyedUserTable
from rollcall.sources.files import exists
from rollcall.sources.loads import UserTable
from rollcall.sources.rewrites import Rewrite
from rollcall.sources.scratch import materialize, short_lived_scratch

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


def initialize_keyed_table(users: DataFrame, table: KeyedUserTable) -> None:
    """Create a keyed table with the latest version of each id."""
    if exists(table.spark, table.path):
        raise FileExistsError(f"{table.path} exists already; merge into it instead")
    table.replace_days(
        _with_created_day(get_latest_versions(users)).withColumn(
            "outcome", lit("unchanged")
        )
    )


def upsert_users(incoming: DataFrame, table: KeyedUserTable) -> list[date | None]:
    """Insert new ids, update superseded rows and return the days that were rewritten.

    Only partitions with changed rows are rewritten. For partitions with no incoming id, only the
    id column is read. The upsert is idempotent and independent of input order and batching.
    """
    table.finish_interrupted_change()
    with short_lived_scratch(table.spark):
        latest_versions = materialize(get_latest_versions(incoming), "incoming")
        matched_days = (
            table.read().join(latest_versions, "id", "left_semi").select(CREATED_DAY)
        )
        existing = table.read_days(
            [day for (day,) in matched_days.distinct().collect()]
        )
        changes = materialize(get_upserts(existing, latest_versions), "changes")

        superseded = changes.filter("replaced IS NOT NULL").select(
            "replaced.created_at"
        )
        affected_days = superseded.union(changes.select("created_at")).select(
            utc_day("created_at")
        )
        days = [day for (day,) in affected_days.distinct().collect()]
        if days:
            table.replace_days(
                _with_created_day(merge_versions(table.read_days(days), changes)), days
            )
    log.info("The merge rewrote %d days", len(days))
    return days


def read_with_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read a user table of any layout, adding creation day, file path, file size and row index."""
    df = (
        spark.read.schema(schemas.USER_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    return df.select(
        *USER_FIELDS,
        utc_day("created_at").alias(CREATED_DAY),
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.row_index",
    )


def compact_table(
    df: DataFrame, target: UserTable, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Write rows from `read_with_file_metadata` as a new table's first load and return the count.

    Each day is written as files of about `file_bytes`, without increasing its file count. The
    source is not modified and the load is committed atomically, so a failure loses no data.
    """
    if exists(target.spark, target.path) and not target.read().isEmpty():
        raise FileExistsError(
            f"{target.path} holds rows already; compact into a new table"
        )
    # Rows with a null day need a non-null join key.
    df = df.withColumn("day_key", concat_ws("", col(CREATED_DAY).cast("string")))
    with short_lived_scratch(df.sparkSession):
        file_plan = Lookup(_plan_output_files(df, file_bytes), ["day_key"])
        file_count = file_plan.table.agg(F.sum("files")).first()[0] or 1
        # Hashing the source position distributes even duplicate rows and is stable across retries.
        bucket = pmod(xxhash64("file_path", "row_index"), col("files"))
        file_no = (col("first_file") + bucket).cast("int").alias("file_no")
        assigned = file_plan.join(df).select(*USER_FIELDS, file_no)
        repartitioned = assigned.repartitionById(file_count, "file_no")
        row_count = target.append(repartitioned, "compacted", arranged=True)
    log.info("Compacted %d rows into at most %d files", row_count, file_count)
    return row_count


def compact_closed_partitions(users: UserTable, first_open_day: date) -> list[str]:
    """Compact multi-load partitions before `first_open_day` in place and return their days.

    Safe to run concurrently with ingestion.
    """
    Rewrite.resume(users)
    parts_by_day = users.parts_before(first_open_day)
    days = sorted(day for day in parts_by_day if len(parts_by_day[day]) > 1)
    if days:
        rewrite = Rewrite.begin(
            users, [part for day in days for part in parts_by_day[day]]
        )
        rewrite.commit(rewrite.rows())
    log.info("Compacted %d days", len(days))
    return days


def _with_created_day(users: DataFrame) -> DataFrame:
    return users.withColumn(CREATED_DAY, utc_day("created_at"))


def _plan_output_files(df: DataFrame, file_bytes: int) -> DataFrame:
    """Compute each day's output file count (`files`) and starting file index (`first_file`)."""
    row_counts = df.groupBy("file_path", "file_size", "day_key").count()
    file_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    files_needed = ceil(F.sum("bytes") / file_bytes)
    files_per_day = (
        row_counts.withColumn("bytes", col("file_size") * file_fraction)
        .groupBy("day_key")
        .agg(least(files_needed, count("*")).alias("files"))
    )
    cumulative_files = F.sum("files").over(Window.orderBy("day_key"))
    return files_per_day.withColumn("first_file", cumulative_files - col("files"))
