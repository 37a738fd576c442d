"""Flatten the user source's nested JSON responses into sign-ups with an id and a timestamp.

The mapping is a projection, so it works in both batch and streaming jobs. This module also
reports on source failures.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    uuid,
    when,
)

from rollcall.functions.columns import (
    ColumnOrName,
    to_column,
    first_matching_label,
    build_struct,
    evaluate_once,
)
from rollcall.functions.documents import Json, parse_json
from rollcall.functions.times import truncate_to_millis, parse_iso_timestamp, slot
from rollcall.operators.timelines import with_run_start

# JSON path of each field within a single result of a response.
SOURCE_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "email": "email",
    "username": "login.username",
    "country": "location.country",
    "post_code": "location.postcode",
    "phone": "phone",
    "picture_url": "picture.medium",
    "registered_date": "registered.date",
}

# Placeholder for a postcode that the source sent as JSON null.
NULL_POSTCODE = "None"


def fetch_failed() -> Column:
    """Return whether the request got no response or an HTTP error status."""
    return col("http_status").isNull() | col("http_status").between(400, 599)


def extract_first_results(responses: DataFrame) -> DataFrame:
    """Add each response's first `result`, or the `reason` it has none. No rows are dropped."""
    parsed, body = _parse_bodies(responses)
    first_result = body.member("results").element(0)
    reason = first_matching_label(
        {
            "fetch_failed": fetch_failed(),
            "bad_json": col("document").isNull(),
            "no_result": col("result").isNull(),
        }
    )
    with_result = parsed.withColumn("result", evaluate_once(first_result.value()))
    return with_result.withColumn("reason", reason).drop("document")


def explode_results(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one row per `result`, with a zero-based `result_no`."""
    parsed, body = _parse_bodies(responses)
    results = posexplode(body.member("results").elements()).alias("result_no", "result")
    return parsed.select(
        *responses.columns, results, lit(None).cast("string").alias("reason")
    )


def map_results(results: DataFrame) -> DataFrame:
    """Flatten `result` into its ten fields, and set a rejection `reason` where mapping fails."""
    json_nodes = {
        name: Json(col("result")).member(path) for name, path in SOURCE_PATHS.items()
    }
    text_values = {name: node.text() for name, node in json_nodes.items()}
    postcode = json_nodes["post_code"]
    text_values["post_code"] = coalesce(
        postcode.text(), postcode.digits(), when(postcode.is_null(), NULL_POSTCODE)
    )

    extracted = {name: col("found")[name] for name in SOURCE_PATHS}
    mapping_error = first_matching_label(
        {
            "bad_field": reduce(or_, (value.isNull() for value in extracted.values())),
            "bad_date": col("registered_date").isNull(),
        }
    )
    return (
        results.withColumn("found", evaluate_once(build_struct(**text_values)))
        .withColumns(
            extracted
            | {
                "registered_date": evaluate_once(
                    parse_iso_timestamp(extracted["registered_date"])
                )
            }
        )
        .withColumn("reason", coalesce("reason", mapping_error))
        .drop("result", "found")
    )


def map_responses(responses: DataFrame) -> DataFrame:
    """Flatten the first result of every response. `reason` is null if mapping succeeds."""
    return map_results(extract_first_results(responses))


def filter_mapped(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`."""
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection `reason`, dropping any partially mapped fields."""
    return df.filter(col("reason").isNotNull()).drop(*SOURCE_PATHS)


def add_id_and_timestamp(
    records: DataFrame,
    timestamp_col: ColumnOrName = "fetched_at",
    new_id: Column | None = None,
) -> DataFrame:
    """Add an `id` (a random UUID by default) and a `created_at` to each record.

    The wire format has millisecond precision, so the timestamp is truncated here to keep the
    record identical for producers and consumers.
    """
    record_id = uuid() if new_id is None else new_id
    return records.withColumns(
        {"id": record_id, "created_at": truncate_to_millis(to_column(timestamp_col))}
    )


def find_failure_periods(
    responses: DataFrame,
    max_gap: timedelta = timedelta(minutes=30),
    min_failures: int = 2,
) -> DataFrame:
    """Group failed requests at most `max_gap` apart into periods, with counts by failure type."""
    status = col("http_status")
    failure_types = {
        "unanswered": status.isNull(),
        "throttled": status == 429,
        "server_errors": status >= 500,
    }
    buckets = (
        responses.filter(fetch_failed())
        .groupBy(slot("fetched_at", max_gap))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("failures"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_types.items()
            ),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("failures", *failure_types))
    return (
        with_run_start(buckets, [], max_gap)
        .groupBy(col("run_start").alias("first_at"))
        .agg(F.max("last_at").alias("last_at"), *totals)
        .filter(col("failures") >= min_failures)
    )


def _parse_bodies(responses: DataFrame) -> tuple[DataFrame, Json]:
    return parse_json(responses, when(~fetch_failed(), col("body")))
