"""Person-level analytics. Every sign-up has a new id, so people are identified by email address.

A single automated address can account for a large share of the table. To handle this skew, these
operators avoid sorting or collecting all the rows of such an address in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    lower,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from rollcall.functions.columns import evaluate_once
from rollcall.functions.text import address, normalize_phone_number
from rollcall.functions.times import HOUR, slot, utc_day
from rollcall.operators.components import connected_components
from rollcall.operators.skew import Lookup, split_skewed_rows, with_group_aggregates
from rollcall.schemas import USER_FIELDS
from rollcall.sources.scratch import materialize

PROFILE_FIELDS = ("country", "post_code", "phone")
PROFILE_VERSION_SCHEMA = (
    "address string, version_no bigint, country string, post_code string, phone string, "
    "valid_from timestamp, valid_to timestamp"
)


def find_username_conflicts(users: DataFrame) -> DataFrame:
    """Return usernames (case-insensitive) claimed by multiple people, with the first claimant."""
    claims = users.select(
        lower("username").alias("username_key"),
        address().alias("address"),
        "id",
        "created_at",
    )
    conflicts = (
        claims.groupBy("username_key", "address")
        .agg(F.min("created_at").alias("claimed_at"))
        .groupBy("username_key")
        .agg(
            count("*").alias("addresses"),
            F.min(struct("claimed_at", "address")).alias("first"),
        )
        .filter(col("addresses") > 1)
    )
    signups = claims.groupBy("username_key").agg(count_distinct("id").alias("signups"))
    return conflicts.join(signups, "username_key").select(
        "username_key",
        "addresses",
        "signups",
        col("first.claimed_at").alias("first_claimed_at"),
        col("first.address").alias("first_address"),
    )


def count_new_and_returning(users: DataFrame) -> DataFrame:
    """Count distinct sign-ups and people per day, splitting people into new and returning."""
    with_date = users.withColumn("run_date", utc_day("created_at"))
    signups = with_date.groupBy("run_date").agg(count_distinct("id").alias("signups"))
    # After `distinct`, a person has at most one row for each day.
    first_day = F.min("run_date").over(Window.partitionBy("address"))
    people = (
        with_date.select(address().alias("address"), "run_date")
        .distinct()
        .withColumn("is_new", col("run_date") == first_day)
        .groupBy("run_date")
        .agg(
            count("*").alias("people"),
            count_if("is_new").alias("new_people"),
            count_if(~col("is_new")).alias("returning_people"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_people = F.sum("new_people").over(Window.orderBy("run_date"))
    return signups.join(people, "run_date").withColumn(
        "people_so_far", cumulative_people
    )


def profile_history(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's country, postcode and phone.

    A non-skewed address is sorted in a single window partition after one shuffle. A skewed
    address is partitioned by hour, and a summary with one row per hour gives each partition the
    state it needs from earlier and later hours.
    """
    non_skewed, skewed = split_skewed_rows(
        users.withColumn("address", address()), ["address"]
    )
    boundary_defaults = {
        "opens_with_change": lit(True),
        "earlier_versions": lit(0).cast("bigint"),
        "next_change_at": lit(None).cast("timestamp"),
    }
    snapshots = _flag_changes(
        _get_profile_snapshots(non_skewed.repartition("address")), ["address"]
    )
    history = _build_profile_versions(
        snapshots.withColumns(boundary_defaults), ["address"]
    )
    if skewed is None:
        return history

    bucket_keys = ["address", "hour"]
    bucketed = _flag_changes(
        _get_profile_snapshots(skewed).withColumn("hour", slot("valid_from", HOUR)),
        bucket_keys,
    )
    bucketed = materialize(bucketed, "moments")
    return history.union(
        _build_profile_versions(
            bucketed.join(_summarize_hourly_changes(bucketed), bucket_keys), bucket_keys
        )
    )


def cluster_identities(users: DataFrame) -> DataFrame:
    """Cluster ids that are transitively linked by a shared address or phone number.

    Graph nodes are addresses, so ids with the same address need no edges. Two addresses are linked
    only if they share a phone number or an id, which keeps most of the table out of the graph.
    """
    by_id = users.select(col("id").alias("tie"), address().alias("a"))
    by_phone = users.select(
        evaluate_once(normalize_phone_number()).alias("tie"), address().alias("a")
    ).dropna()
    hub_aggs = F.min("a").alias("b"), (F.min("a") != F.max("a")).alias("shared")
    id_hubs = materialize(by_id.groupBy("tie").agg(*hub_aggs), "ids")
    edges = _build_star_edges(by_id, id_hubs).union(
        _build_star_edges(by_phone, by_phone.groupBy("tie").agg(*hub_aggs))
    )

    components = Lookup(connected_components(edges), ["node"])
    members = components.join(
        id_hubs.select(col("tie").alias("id"), col("b").alias("node"))
    )
    return assign_cluster_ids(
        members.select("id", coalesce("component", "node").alias("group"))
    )


def assign_cluster_ids(members: DataFrame) -> DataFrame:
    """Replace `group` with `cluster_id` (the group's smallest `id`) and `cluster_size`."""
    aggregates = {"cluster_id": F.min("id"), "cluster_size": count("*")}
    return with_group_aggregates(members, ["group"], **aggregates).drop("group")


def _build_star_edges(identifiers: DataFrame, hubs: DataFrame) -> DataFrame:
    """Link each address with a shared identifier to the smallest address with that identifier."""
    shared_hubs = Lookup(hubs.filter("shared").select("tie", "b"), ["tie"])
    return shared_hubs.join(identifiers, "inner").select("a", "b")


def _get_profile_snapshots(users: DataFrame) -> DataFrame:
    """Return one profile per address and timestamp, breaking ties by taking the greatest row."""
    # Fields after `phone` would only break ties between rows with the same profile.
    max_row = F.max(struct(*USER_FIELDS[: USER_FIELDS.index("phone") + 1]))
    profile = struct(*(max_row[name].alias(name) for name in PROFILE_FIELDS))
    grouped = users.groupBy("address", col("created_at").alias("valid_from"))
    return grouped.agg(profile.alias("profile"))


def _flag_changes(snapshots: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add `changed`. It is null on a partition's first row, which depends on the prior partition."""
    previous_profile = lag("profile").over(
        Window.partitionBy(*partition_cols).orderBy("valid_from")
    )
    return snapshots.withColumn("changed", col("profile") != previous_profile)


def _build_profile_versions(
    snapshots: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    return snapshots.filter(coalesce("changed", "opens_with_change")).select(
        "address",
        (col("earlier_versions") + row_number().over(window)).alias("version_no"),
        "profile.*",
        "valid_from",
        coalesce(lead("valid_from").over(window), "next_change_at").alias("valid_to"),
    )


def _summarize_hourly_changes(snapshots: DataFrame) -> DataFrame:
    """Summarize profile changes per address and hour.

    Returns whether the hour starts with a change, the number of earlier versions and the time of
    the first change in a later hour.
    """
    hourly_stats = snapshots.groupBy("address", "hour").agg(
        F.min(struct("valid_from", "profile")).alias("first"),
        max_by("profile", "valid_from").alias("last_profile"),
        count_if("changed").alias("later_changes"),
        F.min(when(col("changed"), col("valid_from"))).alias("later_change_at"),
    )
    asc_window = Window.partitionBy("address").orderBy("hour")
    # Sort descending: an unbounded preceding frame is linear, but unbounded following is quadratic.
    desc_window = Window.partitionBy("address").orderBy(desc("hour"))
    preceding_rows = (Window.unboundedPreceding, -1)

    opens_with_change = col("opens_with_change")
    version_count = col("later_changes") + opens_with_change.cast("int")
    first_change_at = when(opens_with_change, col("first.valid_from")).otherwise(
        col("later_change_at")
    )
    profile_changed = ~col("first.profile").eqNullSafe(
        lag("last_profile").over(asc_window)
    )
    return hourly_stats.withColumn("opens_with_change", profile_changed).select(
        "address",
        "hour",
        opens_with_change,
        zeroifnull(
            F.sum(version_count).over(asc_window.rowsBetween(*preceding_rows))
        ).alias("earlier_versions"),
        F.min(first_change_at)
        .over(desc_window.rowsBetween(*preceding_rows))
        .alias("next_change_at"),
    )
