"""Spark session settings that the jobs depend on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_REQUIRED_SETTINGS = {
    # Parquet has no usable statistics for the legacy INT96 type, which would prevent timestamp
    # filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Objects with duplicate keys are still valid JSON; keep the last value for each key.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Prevents concurrent threads from restoring each other's temporary settings.
_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "rollcall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. The master and resources come from `spark-submit`."""
    merged_settings = {**_DEFAULT_SETTINGS, **_REQUIRED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def configure(spark: SparkSession) -> None:
    """Apply the required settings to an existing session."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for a short block, restoring the previous values on exit.

    Streams and caches retain the settings they were created with.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
