"""Tables with idempotent, load-based appends, so a retried write cannot duplicate rows.

Each load is an atomically published directory, `load_id=<name>`. Only `rewrites` modifies it later.
Other readers can treat these as ordinary partitioned Parquet tables.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.functions.times import day_literal, is_in_days, utc_day
from rollcall.sources import files

# Number of its own snapshots a stream retains, so that in-progress reads can finish.
KEPT_SNAPSHOTS = 20

_BATCH_PREFIX = "batch-"


def new_load_id() -> str:
    return f"load-{uuid4().hex}"


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier. Both fields are stable when a restart replays the batch."""

    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        return f"{_BATCH_PREFIX}{self.number:010d}-{self.stream_id}"

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the `batch_no` column."""
        return rows.withColumn("batch_no", lit(self.number).cast("bigint"))


class RowSink(Protocol):
    """A table that supports appends."""

    def append(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Append `rows`, creating the table if needed, and return the number written."""


class RowStore(RowSink, Protocol):
    """A table that supports appends and reads."""

    def read(self) -> DataFrame:
        """Read all rows appended so far."""


class LoadTable:
    """A table partitioned by load. It reads as empty until the first load creates it.

    A *part* is a leaf partition directory, relative to the table root. Here each load is one part.
    """

    _PART_PATTERN = "load_id=[^/]+"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._own_loads: set[str] = set()

    def append(
        self, rows: DataFrame, load_id: str | None = None, arranged: bool = False
    ) -> int:
        """Append `rows` and return the number written. An existing `load_id` writes nothing.

        Set `arranged` to keep the current partitioning and skip the shuffle. Streaming batches
        always skip it, since each of their tasks covers a narrow time range.
        """
        if load_id and self.has_load(load_id):
            # A stateful stream only commits its state if the batch is evaluated.
            rows.write.format("noop").mode("append").save()
            return 0
        self._require_loads()
        load_id = load_id or new_load_id()
        arranged = arranged or load_id.startswith(_BATCH_PREFIX)
        return self.write_load(rows, load_id, self.folder_of(load_id), arranged)

    def has_load(self, load_id: str) -> bool:
        return files.exists(self.spark, self.folder_of(load_id))

    def load_ids(self) -> list[str]:
        dir_names = files.list_matching_paths(self.spark, self.path, "load_id=*")
        return [unquote(name.removeprefix("load_id=")) for name in dir_names]

    def read(self) -> DataFrame:
        return files.read_folder(self.spark, self.path, self.schema).select(
            *self.columns
        )

    def read_load(self, load_id: str) -> DataFrame:
        df = files.read_folder(self.spark, self.folder_of(load_id), self.schema)
        return df.select(*self.columns)

    def read_stream(self, options: Mapping[str, object] | None = None) -> DataFrame:
        return files.stream_folder(self.spark, self.path, self.schema, options)

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        if not parts:
            return files.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def read_with_part(self) -> DataFrame:
        """Read the table with a `part` column holding the percent-encoded partition path."""
        self._require_loads()
        df = files.read_folder(self.spark, self.path, self.schema)
        file_path = (
            col("_metadata.file_path")
            if files.exists(self.spark, self.path)
            else lit("")
        )
        part = regexp_extract(file_path, f"({self._PART_PATTERN})/[^/]+$", 1)
        return df.select(*self.columns, part.alias("part"))

    def folder_of(self, load_id: str) -> str:
        return f"{self.path}/load_id={quote(load_id, safe='')}"

    def write_load(
        self, rows: DataFrame, load_id: str, output_dir: str, arranged: bool = False
    ) -> int:
        """Write a load in this table's layout to `output_dir`, its final or staging directory."""
        row_count = self._write(rows.select(*self.columns), output_dir, arranged)
        self._own_loads.add(self.folder_of(load_id))
        return row_count

    def discard_if_own(self, part: str) -> bool:
        """Delete a partition only if this instance wrote it. Return whether it was deleted."""
        if f"{self.path}/{part.partition('/')[0]}" not in self._own_loads:
            return False
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, f"{self.path}/{part}")
        fs.delete(hadoop_path, True)
        self._own_loads.discard(f"{self.path}/{part}")
        return True

    def _require_loads(self) -> None:
        if self._foreign_entries:
            # Spark would silently ignore these entries alongside partition directories.
            raise ValueError(
                f"{self.path} is not made of loads: it has {self._foreign_entries[0]}"
            )

    @cached_property
    def _foreign_entries(self) -> list[str]:
        visible_entries = files.list_matching_paths(self.spark, self.path, "[!_.]*")
        return [name for name in visible_entries if not name.startswith("load_id=")]

    def _write(self, rows: DataFrame, output_dir: str, arranged: bool) -> int:
        return files.write_new_folder(rows, output_dir)


class DayPartitionedLoadTable(LoadTable):
    """A table whose loads are subpartitioned by `day_column`, the UTC date of `time_column`."""

    _PART_PATTERN = "load_id=[^/]+/[^/]+"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        day_column: str,
    ):
        super().__init__(spark, path, schema)
        self.time_column = time_column
        self.day_column = day_column

    def read(self) -> DataFrame:
        return self.read_with_day().select(*self.columns)

    def read_with_day(self) -> DataFrame:
        """Read the table with its day column. Filtering on that column prunes partitions."""
        return self._with_day(files.read_folder(self.spark, self.path, self.schema))

    def read_days(self, days: Collection[date | str]) -> DataFrame:
        """Read the given days, including the day column, without listing other days' files."""
        if not days:
            return self._with_day(self.read_parts([]))
        df = self._read_listed(f"{{{','.join(map(str, days))}}}")
        return df.filter(is_in_days(self.day_column, days))

    def read_since(self, first: date) -> DataFrame:
        """Like `read_days`, for all days on or after `first`."""
        df = self._read_listed(
            "*", lambda day: day >= str(first) or day.startswith("+")
        )
        return df.filter(col(self.day_column) >= day_literal(first))

    def days_of(self, load_id: str) -> list[str]:
        """List the days in a load from its partition names, without reading any data."""
        dir_names = files.list_matching_paths(
            self.spark, self.folder_of(load_id), "*=[!_]*"
        )
        return [name.partition("=")[2] for name in dir_names]

    def parts_by_day(self, days: str = "*") -> dict[str, list[str]]:
        """Return partitions matching the `days` glob, grouped by the day string in their path."""
        self._require_loads()
        parts = defaultdict(list)
        pattern = f"load_id=*/{self.day_column}={days}"
        for part in files.list_matching_paths(self.spark, self.path, pattern):
            parts[part.rpartition("=")[2]].append(part)
        return dict(parts)

    def parts_before(self, day: date) -> dict[str, list[str]]:
        """Like `parts_by_day`, for days before `day`. Years above 9999 have a `+` prefix."""
        day_parts = self.parts_by_day().items()
        return {
            name: parts
            for name, parts in day_parts
            if name < str(day) and name[0] != "+"
        }

    def _read_listed(
        self, days: str, day_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        if not self._is_filed_by_day():
            return self.read_with_day()
        parts = self.parts_by_day(days)
        selected_parts = [
            part for day in filter(day_filter, parts) for part in parts[day]
        ]
        return self._with_day(self.read_parts(selected_parts))

    def _is_filed_by_day(self) -> bool:
        """Check for the load/day partition layout. Other layouts require a full scan."""
        if self._foreign_entries:
            return False
        fs, undated_glob = files.resolve_hadoop_path(
            self.spark, f"{self.path}/load_id=*/*.parquet"
        )
        return not fs.globStatus(undated_glob)

    def _with_day(self, rows: DataFrame) -> DataFrame:
        has_day_column = self.day_column in rows.columns
        day = (
            col(self.day_column).cast("date")
            if has_day_column
            else utc_day(self.time_column)
        )
        return rows.select(*self.columns, day.alias(self.day_column))

    def _write(self, rows: DataFrame, output_dir: str, arranged: bool) -> int:
        """Write day partitions, rebalancing unless `arranged` to avoid a file per task per day."""
        dated_df = self._with_day(rows)
        output_df = (
            dated_df if arranged else dated_df.hint("rebalance", self.day_column)
        )
        return files.write_new_folder(output_df, output_dir, [self.day_column])


class UserTable(DayPartitionedLoadTable):
    """Ingested sign-ups.

    `history` is the path of an existing table, in any layout, whose rows are included in reads.
    It is never modified, so this table acts as a cheap working copy of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = schemas.USER_SCHEMA,
        history: str | None = None,
    ):
        super().__init__(spark, path, schema, "created_at", schemas.CREATED_DAY)
        self.history = history

    def read_with_day(self) -> DataFrame:
        df = super().read_with_day()
        if self.history is None:
            return df
        history_df = self.spark.read.schema(self.schema).parquet(self.history)
        return self._with_day(history_df).unionByName(df)

    def read_with_part(self) -> DataFrame:
        self._require_no_history()
        return super().read_with_part()

    def parts_by_day(self, days: str = "*") -> dict[str, list[str]]:
        self._require_no_history()
        return super().parts_by_day(days)

    def _require_no_history(self) -> None:
        if self.history is not None:
            raise ValueError(
                f"The rows in {self.history} are only read, and cannot be rewritten"
            )

    def _is_filed_by_day(self) -> bool:
        return self.history is None and super()._is_filed_by_day()


class _StreamOutput(LoadTable):
    """The output table of a single stream, in which later batches supersede earlier ones."""

    def publish(self, rows: DataFrame, batch: Batch) -> None:
        """Write the output of `batch`. Replaying a batch leaves the table unchanged."""
        if batch.number == 0 and set(self.load_ids()) - {batch.load_id}:
            raise ValueError(
                f"{self.path} holds the output of another stream. "
                "Resume from that stream's saved progress, or choose a new table."
            )
        self.append(rows, batch.load_id)


class SnapshotTable(_StreamOutput):
    """A small table to which a stream writes a full snapshot after every batch."""

    def publish(self, rows: DataFrame, batch: Batch) -> None:
        super().publish(rows, batch)
        for expired_dir in sorted(self._own_loads)[:-KEPT_SNAPSHOTS]:
            self.discard_if_own(expired_dir.rpartition("/")[2])

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        if load_ids := self.load_ids():
            return self.read_load(load_ids[-1])
        return files.create_empty_df(self.spark, self.schema)

    def read_before(self, batch: Batch) -> DataFrame:
        """Read the snapshot preceding `batch`, even when the batch is being replayed."""
        if batch.number == 0:
            return files.create_empty_df(self.spark, self.schema)
        previous_batch = Batch(batch.stream_id, batch.number - 1)
        return self.spark.read.schema(self.schema).parquet(
            self.folder_of(previous_batch.load_id)
        )


class ChangeTable(_StreamOutput):
    """A keyed changelog table that stores only the rows changed by each streaming batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, withdrawn boolean, batch_no bigint")
        self.keys = list(keys)

    def publish(
        self, rows: DataFrame, batch: Batch, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert `rows` and write tombstones for the keys in `withdrawn`."""
        changes_df = rows.withColumn("withdrawn", lit(False))
        if withdrawn is not None:
            tombstones_df = withdrawn.select(*self.keys, lit(True).alias("withdrawn"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        super().publish(batch.label(changes_df), batch)

    def publish_after_last_batch(self, rows: DataFrame) -> None:
        """Extend the latest batch, at most once, with rows for keys it did not publish."""
        if load_ids := self.load_ids():
            last_load_id = load_ids[-1].removesuffix("-end")
            batch_no = lit(int(last_load_id.split("-")[1])).cast("bigint")
            changes_df = rows.withColumns(
                {"withdrawn": lit(False), "batch_no": batch_no}
            )
            self.append(changes_df, f"{last_load_id}-end")

    def read_changes(self) -> DataFrame:
        """Read the full changelog, including the `withdrawn` and `batch_no` columns."""
        return super().read()

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        value_cols = [name for name in self.columns if name not in self.keys]
        latest = max_by(struct(*value_cols), "batch_no").alias("newest")
        df = (
            self.read_changes()
            .groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "newest.*")
        )
        return (
            df.filter(~col("withdrawn"))
            .select(*self.columns)
            .drop("withdrawn", "batch_no")
        )
