"""Sketch-based approximations and machine learning predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.times import DAY
from rollcall.models.country import (
    CONTACT_FIELDS,
    train_country_model,
    predict_countries,
)
from rollcall.models.forecast import WEEK, forecast_signups
from rollcall.models.linkage import link_people
from rollcall.models.oddness import train_anomaly_model, score_anomalies
from rollcall.operators import sketches
from rollcall.operators.quality import signup_rules, valid_rows
from rollcall.operators.skew import Lookup
from rollcall.plans.common import CLOCK, FIRST_DAY, LAST_DAY
from rollcall.sources.dataset import read_table, stream_table
from rollcall.sources.days import DayPartitionedTable
from rollcall.sources.files import read_folder, write_new_folder
from rollcall.sources.loads import SnapshotTable
from rollcall.sources.scratch import new_scratch_path
from rollcall.streaming import frequent
from rollcall.streaming.runner import Progress

LAST_TRAINING_DAY = LAST_DAY - WEEK * DAY


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches by day and country, and estimate distinct people at every grain from them."""
    sketch_table = DayPartitionedTable(
        spark, new_scratch_path(spark, "sketches"), sketches.PEOPLE_SKETCH_SCHEMA, "day"
    )
    sketch_table.replace_days(
        sketches.build_people_sketches(read_table(spark, data_dir, "created_users"))
    )
    return sketches.estimate_people(sketch_table.read())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of producer-to-consumer latency, which freshness checks miss."""
    return sketches.estimate_arrival_delays(read_table(spark, data_dir, "user_events"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails, domains and usernames that occur in about 1% or more of streamed events."""
    work_dir = new_scratch_path(spark, "frequent")
    counter_table = SnapshotTable(
        spark, f"{work_dir}/counters", frequent.COUNTER_SCHEMA
    )
    events_df = stream_table(spark, data_dir, "user_events")
    progress = Progress.until_caught_up(f"{work_dir}/progress")
    frequent.start_frequent_values(
        events_df, counter_table, progress
    ).awaitTermination()
    return frequent.get_frequent_values(counter_table.read())


def approx_landed_id_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of ingested ids, and flag the incoming ids that it may contain."""
    path = new_scratch_path(spark, "id-filter")
    write_new_folder(
        sketches.id_filter(read_table(spark, data_dir, "created_users")), path
    )
    bloom_filter_df = read_folder(spark, path, sketches.BLOOM_FILTER_SCHEMA)
    return sketches.probe_bloom_filter(
        read_table(spark, data_dir, "user_events"), bloom_filter_df
    )


def learn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's country, training on ingested users whose ids are not in the events."""
    events_df = read_table(spark, data_dir, "user_events")
    event_id_lookup = Lookup(events_df.select("id").distinct(), ["id"])
    users_df = read_table(spark, data_dir, "created_users").select(
        "id", "country", *CONTACT_FIELDS
    )
    training_df = event_id_lookup.join(users_df, "left_anti")
    predictions_df = predict_countries(events_df, train_country_model(training_df))
    return predictions_df.select(
        "id", "arrived_at", "country", "predicted_country", "confidence"
    )


def forecast_country_signups(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_TRAINING_DAY,
) -> DataFrame:
    """Forecast sign-ups per country for the week after `last`, alongside the actual counts."""
    return forecast_signups(read_table(spark, data_dir, "created_users"), first, last)


def link_people_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ingested id to a person by record linkage, with its best match score."""
    return link_people(read_table(spark, data_dir, "created_users"))


def score_odd_records(
    spark: SparkSession, data_dir: str, as_of: datetime = CLOCK
) -> DataFrame:
    """Return each valid event's anomaly score and anomalous fields, relative to ingested users."""
    anomaly_model = train_anomaly_model(read_table(spark, data_dir, "created_users"))
    valid_df = valid_rows(
        read_table(spark, data_dir, "user_events"), signup_rules(as_of)
    )
    return score_anomalies(valid_df, anomaly_model)
