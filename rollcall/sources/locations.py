"""Open topics and tables from command-line location strings.

- `kafka://host:port[,host:port]/name` is a Kafka topic.
- `jdbc:...[#table]` is a database table. Credentials are read from the environment variables
  `ROLLCALL_DB_USER` and `ROLLCALL_DB_PASSWORD` to keep them out of process listings. The driver
  class can be set with the Spark config key `spark.rollcall.jdbc.driver`.
- Anything else is a directory of Parquet files.
"""

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.functions.times import date_range
from rollcall.sources.database import Database, DatabaseSummaryTable, DatabaseUserTable
from rollcall.sources.days import SummaryTable
from rollcall.sources.files import exists
from rollcall.sources.loads import UserTable
from rollcall.sources.topics import FolderTopic, KafkaTopic, Topic

_KAFKA_PREFIX = "kafka://"
_JDBC_PREFIX = "jdbc:"
_CREDENTIAL_ENV_VARS = {"user": "ROLLCALL_DB_USER", "password": "ROLLCALL_DB_PASSWORD"}


def open_topic(
    spark: SparkSession,
    location: str,
    schema: str = schemas.MESSAGE_SCHEMA,
    batch_size: int | None = None,
) -> Topic:
    """Open a topic. `batch_size` limits each micro-batch: messages for Kafka, otherwise files."""
    if not location.startswith(_KAFKA_PREFIX):
        options = {"maxFilesPerTrigger": batch_size} if batch_size else {}
        return FolderTopic(spark, location, schema, options)
    bootstrap_servers, _, topic_name = location.removeprefix(_KAFKA_PREFIX).partition(
        "/"
    )
    if not bootstrap_servers or not topic_name:
        raise ValueError(
            f"A Kafka topic is written {_KAFKA_PREFIX}host:port/name, not {location}"
        )
    options = {"maxOffsetsPerTrigger": batch_size} if batch_size else {}
    return KafkaTopic(spark, bootstrap_servers, topic_name, schema, options)


def open_users(
    spark: SparkSession, location: str, schema: str = schemas.USER_SCHEMA
) -> UserTable | DatabaseUserTable:
    if location.startswith(_JDBC_PREFIX):
        return DatabaseUserTable(*_parse_jdbc_location(spark, location), schema=schema)
    return UserTable(spark, location, schema)


def read_users(
    spark: SparkSession,
    location: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read a user table, raising if it is missing so a mistyped location cannot clear counts.

    For Parquet tables, pass `first` and optionally `last` to avoid listing files for other days.
    """
    table = open_users(spark, location)
    if isinstance(table, DatabaseUserTable):
        if not table.database.has_table(table.name):
            raise LookupError(f"The database has no table {table.name}")
        return table.read()
    if not exists(spark, location):
        raise FileNotFoundError(f"There is no user table at {location}")
    if first and last:
        return table.read_days(date_range(first, last))
    return table.read_since(first) if first else table.read_with_day()


def open_summary(
    spark: SparkSession, location: str
) -> SummaryTable | DatabaseSummaryTable:
    if location.startswith(_JDBC_PREFIX):
        return DatabaseSummaryTable(*_parse_jdbc_location(spark, location))
    return SummaryTable(spark, location)


def _parse_jdbc_location(spark: SparkSession, location: str) -> tuple:
    """Return `(database, table_name)`, or `(database,)` if the location has no table name."""
    url, *table_name = location.rsplit("#", 1)
    credentials = {
        key: os.environ[var]
        for key, var in _CREDENTIAL_ENV_VARS.items()
        if var in os.environ
    }
    return Database.at(spark, url, **credentials), *table_name
