"""JDBC-backed user and daily summary tables."""

import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from itertools import accumulate
from math import ceil
from urllib.parse import quote, urlparse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    exists,
    from_utc_timestamp,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.functions.times import (
    as_utc,
    end_of_day,
    day_literal,
    start_of_day,
    is_in_days,
    utc_day,
)
from rollcall.session import runs_in_one_process
from rollcall.sources.files import create_empty_df
from rollcall.sources.scratch import cached, new_scratch_path

log = logging.getLogger(__name__)

# Spark config keys for the JDBC URL used by the plans and for the optional JDBC driver class.
JDBC_URL_SETTING = "spark.rollcall.jdbc.url"
JDBC_DRIVER_SETTING = "spark.rollcall.jdbc.driver"

# Loads are staged and inserted in chunks of about this many rows, one transaction per chunk.
ROWS_PER_TRANSACTION = 1_000_000

_COUNTRY_TYPE = "VARCHAR(32000)"
_SUMMARY_COLUMNS = ("run_date", "country", "user_count")
_LOADS_TABLE = "rollcall_loads"
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `options` are Spark JDBC options, such as `user` and `driver`."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def at(cls, spark: SparkSession, url: str, **login: str) -> "Database":
        """Return a client for `url`, using the session's configured driver class, if any."""
        driver = spark.conf.get(JDBC_DRIVER_SETTING, None)
        return cls(spark, url, login | {"driver": driver} if driver else login)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the session, falling back to an embedded one."""
        if url := spark.conf.get(JDBC_URL_SETTING, None):
            return cls.at(spark, url)
        log.warning(
            "%s is not set; using a database private to this process", JDBC_URL_SETTING
        )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database for running the jobs without a server.

        Raises `RuntimeError` on a cluster, because the database is only visible to this JVM.
        """
        if not runs_in_one_process(spark):
            raise RuntimeError(
                "Executors cannot share an embedded database; pass a JDBC URL"
            )
        db_dir = urlparse(new_scratch_path(spark, "database")).path
        spark._jvm.java.io.File(db_dir).mkdirs()
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/log"
        )
        return cls(spark, f"jdbc:derby:{db_dir}/data;create=true")

    def reader(self) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def insert(self, df: DataFrame, table: str) -> None:
        """Append `df` to `table` from the executors, creating the table if needed."""
        options = {
            "batchsize": "10000",
            "numPartitions": self.max_connections,
            **self.options,
        }
        writer = df.write.format("jdbc").options(url=self.url, dbtable=table, **options)
        writer.mode("append").save()

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table, yield its name, and drop it on exit.

        Tasks commit independently, so a task retried after its commit stages duplicate rows.
        """
        staging_table = f"staged_{uuid4().hex}"
        try:
            self.insert(df, staging_table)
            yield staging_table
        finally:
            if self.has_table(staging_table):
                with self.transaction() as statement:
                    statement.execute(f"DROP TABLE {staging_table}")

    def count(self, from_clause: str) -> int:
        """Return the result of `SELECT COUNT(*) FROM <from_clause>`."""
        with self.transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {from_clause}")
            result.next()
            return result.getLong(1)

    def has_table(self, table: str) -> bool:
        with self.transaction() as statement:
            metadata = statement.getConnection().getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            *schema, name = (
                part.strip('"') if part.startswith('"') else fold_case(part)
                for part in table.split(".")
            )
            tables = metadata.getTables(
                None, schema[-1] if schema else None, name, None
            )
            return any(
                tables.getString("TABLE_NAME") == name for _ in iter(tables.next, False)
            )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC `Statement`, committing on success and rolling back on error."""
        if driver := self.options.get("driver"):
            # `DriverManager` cannot find a driver from `--packages` until Spark has registered it.
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(driver)
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class DatabaseUserTable:
    """Ingested sign-ups in a table with no primary key.

    The executors write each chunk of a load to a staging table. A single transaction then inserts
    its rows and records the chunk in `rollcall_loads`. Rows are assigned to chunks by content hash,
    so retrying an interrupted load inserts only the missing chunks.
    """

    def __init__(
        self,
        database: Database,
        name: str = "created_users",
        schema: str = schemas.USER_SCHEMA,
    ):
        self.database = database
        self.name = name
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def append(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Insert `rows` and return the number inserted. Empty input opens no connection."""
        with cached(rows.select(*self.columns)) as rows:
            row_count, invalid_count = rows.agg(
                F.count("*"), count_if(_in_calendar_gap(rows))
            ).first()
            if invalid_count:
                raise ValueError(
                    "JDBC cannot carry times from 1582-10-05 to 1582-10-14"
                )
            num_chunks = ceil(row_count / ROWS_PER_TRANSACTION)
            if num_chunks == 1:
                return self._append_piece(rows, row_count, load_id)
            inserted = 0
            for i in range(num_chunks):
                chunk = rows.filter(pmod(xxhash64(*self.columns), lit(num_chunks)) == i)
                inserted += self._append_piece(
                    chunk, chunk.count(), load_id and f"{load_id}#{i}"
                )
            return inserted

    def has_load(self, load_id: str) -> bool:
        from_clause = f'{_LOADS_TABLE} WHERE "load" = {self._load_key(load_id)}'
        return (
            self.database.has_table(_LOADS_TABLE)
            and self.database.count(from_clause) > 0
        )

    def read(self, period: tuple[datetime, datetime] | None = None) -> DataFrame:
        """Read the whole table over parallel connections, with predicate pushdown.

        `period` sets the `created_at` bounds, which are split evenly into partitions. Rows outside
        the bounds go to the first or last partition. Defaults to the date range with most rows.
        """
        if not self.database.has_table(self.name):
            return create_empty_df(self.database.spark, self.schema)
        start, end = period or self._busy_period()
        reader = self.database.reader().options(
            dbtable=self.name,
            partitionColumn="created_at",
            lowerBound=as_utc(start).isoformat(),
            upperBound=as_utc(end).isoformat(),
            numPartitions=self.database.max_connections,
        )
        return reader.load().select(*self.columns)

    def _append_piece(self, df: DataFrame, row_count: int, load_id: str | None) -> int:
        if load_id and self.has_load(load_id):
            return 0
        for _ in range(_STAGING_ATTEMPTS):
            with self.database.staged(df) as staging_table:
                if self.database.count(staging_table) == row_count:
                    self._move_in(staging_table, load_id)
                    return row_count
        raise RuntimeError(
            f"Could not stage exactly {row_count} rows; are tasks being run twice?"
        )

    def _move_in(self, staging_table: str, load_id: str | None) -> None:
        self.database.insert(
            create_empty_df(self.database.spark, self.schema), self.name
        )
        needs_loads_table = load_id and not self.database.has_table(_LOADS_TABLE)
        columns = ", ".join(f'"{name}"' for name in self.columns)
        with self.database.transaction() as statement:
            if needs_loads_table:
                statement.execute(
                    f'CREATE TABLE {_LOADS_TABLE} ("load" VARCHAR(500) PRIMARY KEY)'
                )
            if load_id:
                statement.execute(
                    f"INSERT INTO {_LOADS_TABLE} VALUES ({self._load_key(load_id)})"
                )
            statement.execute(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            )

    def _load_key(self, load_id: str) -> str:
        """Return the load's key as a SQL literal, percent-encoded so it needs no escaping."""
        return f"'{quote(self.name)}/{quote(load_id)}'"

    def _busy_period(self) -> tuple[datetime, datetime]:
        """Return the 1st to 99th percentile date range, since outliers can be decades off."""
        day_expr = 'CAST("created_at" AS DATE)'
        query = f'SELECT {day_expr} AS "day", COUNT(*) AS "size" FROM {self.name} GROUP BY {day_expr}'
        counts = sorted(
            self.database.reader().option("query", query).load().dropna().collect()
        )
        if not counts:
            return (datetime.now(UTC),) * 2
        cumulative = list(accumulate(count for _, count in counts))
        first_day, last_day = (
            next(
                row.day
                for row, n in zip(counts, cumulative)
                if n >= quantile * cumulative[-1]
            )
            for quantile in (0.01, 0.99)
        )
        return start_of_day(first_day), end_of_day(last_day)


class DatabaseSummaryTable:
    """Sign-up counts keyed by day and country. Days are replaced atomically."""

    def __init__(self, database: Database, name: str = "daily_country_counts"):
        self.database = database
        self.name = name

    def read(self) -> DataFrame:
        if not self.database.has_table(self.name):
            return create_empty_df(self.database.spark, schemas.DAILY_COUNT_SCHEMA)
        return (
            self.database.reader()
            .option("dbtable", self.name)
            .load()
            .select(*_SUMMARY_COLUMNS)
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self.read().filter(is_in_days("run_date", days))

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the days present in `df`, and clear any others listed in `days`.

        The executors write to a staging table, and a single transaction then replaces the rows.
        """
        with self.database.staged(df.select(*_SUMMARY_COLUMNS)) as staging_table:
            self._swap_in(staging_table, days)

    def _swap_in(self, staging_table: str, days: Collection[date]) -> None:
        table_missing = not self.database.has_table(self.name)
        with self.database.transaction() as statement:
            if table_missing:
                statement.execute(self._definition())
            delete_prefix = f'DELETE FROM {self.name} WHERE "run_date"'
            statement.execute(
                f'{delete_prefix} IN (SELECT "run_date" FROM {staging_table})'
            )
            for day in days:
                statement.execute(
                    f"{delete_prefix} = CAST('{day.isoformat()}' AS DATE)"
                )
            self.write_rows(statement, staging_table)

    def write_rows(self, statement, staging_table: str) -> None:
        """Insert staged rows in the open transaction, dropping duplicates from task retries."""
        country = f'CAST("country" AS {_COUNTRY_TYPE})'
        statement.execute(
            f'INSERT INTO {self.name} ("run_date", "country", "user_count") '
            f'SELECT "run_date", "name", "user_count" FROM (SELECT DISTINCT "run_date", '
            f'{country} AS "name", LENGTH({country}) AS "size", "user_count" FROM {staging_table}) staged'
        )

    def _definition(self) -> str:
        key_ddl = 'PRIMARY KEY ("run_date", "country")'
        if self.database.url.startswith("jdbc:derby:"):
            # Derby ignores trailing spaces in comparisons, so add the length to the primary key.
            key_ddl = (
                '"size" INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("country")), '
                'PRIMARY KEY ("run_date", "country", "size")'
            )
        return (
            f'CREATE TABLE {self.name} ("run_date" DATE NOT NULL, '
            f'"country" {_COUNTRY_TYPE} NOT NULL, "user_count" INTEGER NOT NULL, {key_ddl})'
        )


def _in_calendar_gap(df: DataFrame) -> Column:
    """Flag rows with a timestamp in the ten-day Julian-Gregorian gap of `java.sql.Timestamp`."""
    jvm_timezone = df.sparkSession._jvm.java.util.TimeZone.getDefault().getID()
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    days = array(
        *(utc_day(from_utc_timestamp(name, jvm_timezone)) for name in timestamp_cols)
    )
    return exists(
        days, lambda day: day.between(*map(day_literal, ["1582-10-05", "1582-10-14"]))
    )
