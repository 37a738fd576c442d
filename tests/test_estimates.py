"""Check that approximate results match exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor

import pytest
from pyspark.sql.functions import col

from rollcall.operators import sketches
from rollcall.plans import estimates
from rollcall.sources.files import write_new_folder
from tests.results import records, stored


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_people_within_error_bounds(spark, data_dir):
    emails_by_group = defaultdict(list)
    for row in stored(data_dir, "created_users"):
        day = row["created_at"].date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ):
            for country in (row["country"], None):
                emails_by_group[*period, country].append(row["email"].lower())

    result = estimates.approx_distinct_people(spark, data_dir).collect()

    assert Counter(row[:4] for row in result) == Counter(
        (*key, len(emails)) for key, emails in emails_by_group.items()
    )
    for row in result:
        assert row.people == pytest.approx(len(set(emails_by_group[row[:3]])), rel=0.05)


def test_arrival_delay_percentiles_within_error_bounds(spark, data_dir):
    delays_by_day = defaultdict(list)
    for row in stored(data_dir, "user_events"):
        if row["created_at"]:
            delay_ms = (row["arrived_at"] - row["created_at"]) // timedelta(
                milliseconds=1
            )
            delays_by_day[row["arrived_at"].date()].append(delay_ms)

    result = records(estimates.approx_arrival_delay(spark, data_dir))

    assert sorted(row["arrival_day"] for row in result) == sorted(delays_by_day)
    for row in result:
        delays = sorted(delays_by_day[row["arrival_day"]])
        assert (row["row_count"], row["min_ms"], row["max_ms"]) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for percentile in (50, 95, 99):
            min_rank, max_rank = (
                (percentile / 100 + error) * len(delays) for error in (-0.001, 0.001)
            )
            assert (
                row[f"p{percentile}_ms"]
                in delays[max(floor(min_rank) - 1, 0) : ceil(max_rank)]
            )


def test_approx_frequent_values_within_error_bounds(spark, data_dir):
    counts = defaultdict(Counter)
    for row in stored(data_dir, "user_events"):
        _, at_sign, domain = (row["email"] or "").rpartition("@")
        tracked = {
            "email": row["email"],
            "domain": at_sign and domain,
            "username": row["username"],
        }
        for field, value in tracked.items():
            if value:
                counts[field][value.lower()] += 1

    result = estimates.approx_frequent_values(spark, data_dir).collect()

    for field, value, estimate, total in result:
        assert total == counts[field].total()
        assert counts[field][value] >= 0.005 * total
        assert estimate == pytest.approx(counts[field][value], abs=0.005 * total)
    heavy_hitters = {
        (f, v)
        for f, counter in counts.items()
        for v, n in counter.items()
        if n >= 0.01 * counter.total()
    }
    assert heavy_hitters <= {row[:2] for row in result}


def test_id_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    existing_ids = {row["id"] for row in stored(data_dir, "created_users")}
    incoming_ids = {row["id"] for row in stored(data_dir, "user_events") if row["id"]}

    result = estimates.approx_landed_id_screen(spark, data_dir).collect()

    assert sorted(row.id for row in result) == sorted(incoming_ids)
    flagged_ids = {row.id for row in result if row.maybe_landed is not False}
    assert incoming_ids & existing_ids <= flagged_ids
    assert len(flagged_ids - existing_ids) <= max(
        10, 0.02 * len(incoming_ids - existing_ids)
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_ids_df(start, end):
        return spark.range(start, end).select(col("id").cast("string"))

    write_new_folder(
        sketches.id_filter(make_ids_df(0, 300_000)), str(tmp_path / "filter")
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("filter/*.parquet"))
        < 4 * 300_000
    )

    probed_df = sketches.probe_bloom_filter(
        make_ids_df(200_000, 400_000), spark.read.parquet(str(tmp_path / "filter"))
    )
    positive_counts_df = (
        probed_df.filter("maybe_landed")
        .groupBy(col("id").cast("int") < 300_000)
        .count()
    )
    positives_by_membership = dict(positive_counts_df.collect())
    assert positives_by_membership[True] == 100_000
    assert positives_by_membership[False] < 1_200
