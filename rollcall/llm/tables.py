"""Readers for a corpus directory, which holds one `NAME.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.dataset import table_path
from rollcall.sources.files import BYTES_PER_TASK, resolve_hadoop_path

_MIN_BYTES_PER_TASK = 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, ...), `labels` (doc_id, toxic, ...) or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning a single file across cores if it is too small to split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    file_system, path = resolve_hadoop_path(spark, table_path(data_dir, "documents"))
    status = file_system.getFileStatus(path)
    if not status.isFile() or status.getLen() > BYTES_PER_TASK:
        return docs
    num_partitions = min(
        spark.sparkContext.defaultParallelism, status.getLen() // _MIN_BYTES_PER_TASK
    )
    return docs.repartition(num_partitions) if num_partitions > 1 else docs
