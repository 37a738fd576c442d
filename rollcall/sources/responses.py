"""Readers for user API responses stored as Parquet, or as text files with one body per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall import schemas
from rollcall.sources.files import with_batch_limits, stream_folder

_HTTP_OK = 200


def read_responses(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    if json_lines:
        return _lines_to_responses(spark.read.text(path))
    return spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(path)


def stream_responses(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    if json_lines:
        return _lines_to_responses(
            spark.readStream.options(**with_batch_limits(spark)).text(path)
        )
    return stream_folder(spark, path, schemas.RESPONSE_SCHEMA)


def _lines_to_responses(lines_df: DataFrame) -> DataFrame:
    """Convert lines to responses with a null id, HTTP 200 and the file's mtime as `fetched_at`."""
    return lines_df.select(
        lit(None).cast("bigint").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(_HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )
