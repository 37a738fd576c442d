"""Materialize the result of a multi-step job and clean up its intermediate data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import temporary_settings
from rollcall.sources.files import write_new_folder
from rollcall.sources.scratch import new_scratch_path, short_lived_scratch

# By default, unused shuffle files stay on disk until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def staged(
    spark: SparkSession, label: str, job_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run `job_fn` and write its result to the shared scratch directory.

    Each step's shuffle files are released once its table is written, and the intermediate tables
    are deleted at the end. Losing an executor recomputes at most the current step.
    """
    path = new_scratch_path(spark, label)
    with short_lived_scratch(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = job_fn()
        write_new_folder(result_df, path)
    return spark.read.schema(result_df.schema).parquet(path)
