"""Readers for a dataset directory with one `NAME.parquet` extract per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.sources import files
from rollcall.sources.topics import FolderTopic

TABLES = {
    "api_responses": schemas.RESPONSE_SCHEMA,
    "user_messages": schemas.MESSAGE_SCHEMA,
    "schema_versions": schemas.REGISTRY_SCHEMA,
    "user_events": schemas.EVENT_SCHEMA,
    "created_users": schemas.USER_SCHEMA,
    "dead_letters": schemas.DEAD_LETTER_SCHEMA,
    "stored_country_counts": schemas.DAILY_COUNT_SCHEMA,
    "erasure_requests": schemas.ERASURE_REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.stream_folder(
        spark, _existing_path(spark, data_dir, name), TABLES[name]
    )


def user_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, _existing_path(spark, data_dir, "user_messages"))


def _existing_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path, raising if it is missing so a stream does not wait forever."""
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}")
    return path
