"""Match erasure (right to be forgotten) requests to the records they apply to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower

from rollcall.functions.text import trim_whitespace, null_if_empty
from rollcall.operators.dead_letters import NULL_TEXT
from rollcall.operators.skew import Lookup


def requester() -> Column:
    """Return the email as a join key, lowercased and trimmed because it is entered by hand."""
    return null_if_empty(lower(trim_whitespace("email")))


def latest_requests(requests: DataFrame) -> Lookup:
    """Return the latest `requested_at` per `requester`, which supersedes earlier requests."""
    latest = requests.groupBy(requester().alias("requester")).agg(
        F.max("requested_at").alias("requested_at")
    )
    return Lookup(latest.dropna(), ["requester"])


def find_matching_requests(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests whose email occurs in `records`. A small set of emails is broadcast."""
    record_emails = Lookup(
        records.select(requester().alias("requester")).distinct(), ["requester"]
    )
    return record_emails.join(
        requests.withColumn("requester", requester()), "left_semi"
    ).drop("requester")


def with_erasure_flag(records: DataFrame, requests: Lookup) -> DataFrame:
    """Add `covered`: the record matches an erasure request, and is undated or not newer than it."""
    joined = requests.join(records.withColumn("requester", requester()))
    is_covered = coalesce("created_at", "requested_at") <= col("requested_at")
    return joined.select(*records.columns, is_covered.eqNullSafe(True).alias("covered"))


def has_non_placeholder_id() -> Column:
    """Check that `id` is not blank or the null placeholder, which unrelated users can share."""
    return (trim_whitespace("id") != "") & (col("id") != NULL_TEXT)
