"""Day-partitioned Parquet tables that are updated by overwriting whole partitions.

Nothing is deleted. Replaced partitions are archived under `_changes/<time>/old`, which table
readers ignore, so an accidental rerun can be rolled back.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.sources import files

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SummaryStore(Protocol):
    """Storage interface for daily counts, used by the rollup jobs."""

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the stored rows for the given days."""

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the days present in `df`, and clear any others listed in `days`."""


class DayPartitionedTable:
    """A table with one partition per day. It is created by its first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.day_column = day_column
        self.columns = StructType.fromDDL(schema).names

    def read(self) -> DataFrame:
        return files.read_folder(self.spark, self.path, self.schema).select(
            *self.columns
        )

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the given days without listing files in other partitions."""
        candidate_paths = (f"{self.path}/{self._folder_name(day)}" for day in days)
        existing_paths = [
            path for path in candidate_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return files.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.columns)

    def replace_days(self, df: DataFrame, days: Collection[date | None] = ()) -> None:
        """Overwrite the days present in `df`, and clear any others listed in `days`.

        Partitions are swapped only after `df` is fully written, so `df` may be derived from
        this table. The operation is idempotent.
        """
        change_dir = f"{self.path}/_changes/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        repartitioned_df = self._arrange(df.select(*self.columns))
        files.write_new_folder(
            repartitioned_df, f"{change_dir}/staged", [self.day_column]
        )
        # Once `new` exists, the change directory has everything needed to resume the swap.
        for name in set(map(self._folder_name, days)) - self._folder_names(
            f"{change_dir}/staged"
        ):
            files.make_folder(self.spark, f"{change_dir}/emptied/{name}")
        files.move(self.spark, f"{change_dir}/staged", f"{change_dir}/new")
        self._swap_in(change_dir)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        return df.hint("rebalance", self.day_column)

    def _swap_in(self, change_dir: str) -> None:
        incoming, emptied = (
            self._folder_names(f"{change_dir}/{name}") for name in ("new", "emptied")
        )
        to_archive = self._folder_names(self.path) & (incoming | emptied)
        files.move_entries(self.spark, to_archive, self.path, f"{change_dir}/old")
        files.move_entries(self.spark, incoming, f"{change_dir}/new", self.path)

    def _folder_names(self, parent_dir: str) -> set[str]:
        return set(
            files.list_matching_paths(self.spark, parent_dir, f"{self.day_column}=*")
        )

    def _folder_name(self, day: date | None) -> str:
        return f"{self.day_column}={day or _NULL_PARTITION}"


class SummaryTable(DayPartitionedTable):
    """Sign-up counts per day and country."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.DAILY_COUNT_SCHEMA, "run_date")

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition across all cores, since file count rather than size dominates write cost."""
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, self.day_column
        )


class KeyedUserTable(DayPartitionedTable):
    """One sign-up per id, partitioned by the creation day of its current version."""

    def __init__(self, spark: SparkSession, path: str):
        day_column = schemas.CREATED_DAY
        super().__init__(
            spark,
            path,
            f"{schemas.USER_SCHEMA}, outcome string, {day_column} date",
            day_column,
        )

    def finish_interrupted_change(self) -> None:
        """Complete the last partition swap if it was interrupted.

        Unlike counts, these rows cannot be recomputed. Only the table's sole writer may call this.
        """
        change_ids = files.list_matching_paths(self.spark, f"{self.path}/_changes", "*")
        if change_ids:
            self._swap_in(f"{self.path}/_changes/{change_ids[-1]}")
