"""Evaluate the models on held-out rows and on synthetic data with known ground truth."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import combinations
from math import dist, isfinite
from os.path import commonprefix
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import array_repeat, crc32, explode, lit

from rollcall import schemas
from rollcall.models.country import train_country_model, predict_countries
from rollcall.models.forecast import forecast_signups
from rollcall.models.linkage import (
    FIELDS,
    normalize_identities,
    train_link_model,
    link_people,
)
from rollcall.models.oddness import train_anomaly_model, score_anomalies
from rollcall.plans import estimates
from rollcall.sources.dataset import read_table
from tests.builders import at, make_df, user
from tests.results import (
    assert_same_rows,
    brute_force_components,
    records,
    stored,
    values,
)

FIRST, LAST = date(2024, 1, 1), date(2024, 1, 23)


@pytest.fixture(params=["small_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "plan",
    [
        estimates.learn_missing_country,
        estimates.forecast_country_signups,
        estimates.link_people_by_similarity,
        estimates.score_odd_records,
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, plan, awkward_data, empty_data
):
    rows = records(plan(spark, awkward_data))
    assert rows
    assert all(
        isfinite(value)
        for row in rows
        for value in row.values()
        if type(value) is float
    )
    assert plan(spark, empty_data).isEmpty()


def test_country_model_matches_or_beats_format_baseline(spark, data_dir):
    def get_formats(row):
        return tuple(
            re.sub("[A-Za-z]", "A", re.sub("[0-9]", "9", row[column] or ""))
            for column in ("post_code", "phone")
        )

    events = stored(data_dir, "user_events")
    holdout_ids = {row["id"] for row in events}
    votes = defaultdict(Counter)
    for row in stored(data_dir, "created_users"):
        if row["id"] not in holdout_ids:
            votes[get_formats(row)][row["country"]] += 1
            votes[None][row["country"]] += 1
    modes = {key: max(sorted(counts), key=counts.get) for key, counts in votes.items()}
    baseline = sum(
        modes.get(get_formats(row), modes[None]) == row["country"] for row in events
    )

    result = records(estimates.learn_missing_country(spark, data_dir))

    assert len(result) == len(events)
    assert all(
        row["predicted_country"] in votes[None] and 0 < row["confidence"] < 1
        for row in result
    )
    assert sum(row["predicted_country"] == row["country"] for row in result) >= baseline


@pytest.mark.parametrize(
    "plan",
    [
        estimates.learn_missing_country,
        estimates.score_odd_records,
        estimates.link_people_by_similarity,
    ],
)
def test_large_data_code_paths_return_same_results(spark, request, small_data, plan):
    expected = records(plan(spark, small_data))
    request.getfixturevalue("cramped")
    assert_same_rows(records(plan(spark, small_data)), expected)


def test_full_feature_set_beats_format_features_on_holdout(
    spark, medium_data, monkeypatch
):
    users_df = read_table(spark, medium_data, "created_users")
    is_holdout = crc32("id") % 5 == 0

    def count_correct_predictions():
        model = train_country_model(users_df.filter(~is_holdout))
        predictions_df = predict_countries(users_df.filter(is_holdout), model)
        return predictions_df.filter("predicted_country = country").count()

    correct_with_all_features = count_correct_predictions()
    monkeypatch.setattr(
        "rollcall.models.country._CUES", (("post_shape", "phone_shape"), ())
    )
    assert correct_with_all_features > count_correct_predictions()


def test_country_label_does_not_leak_into_prediction(spark):
    train_rows = [user()] * 3 + [
        user(country="Ébre", post_code="A1", phone="+9 99")
    ] * 2
    test_rows = [
        user(id="1", post_code="B7", phone=None),
        dict.fromkeys(user()) | {"id": "2", "country": "Ébre"},
    ]
    predictions_df = predict_countries(
        make_df(spark, schemas.USER_SCHEMA, test_rows),
        train_country_model(make_df(spark, schemas.USER_SCHEMA, train_rows)),
    )
    assert values(predictions_df, "predicted_country", "id") == ["Ébre", "Norvale"]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    _, _, forecast, actual, last_week = zip(
        *estimates.forecast_country_signups(spark, data_dir).collect()
    )
    assert min(forecast) >= 0
    assert dist(forecast, actual) < 0.85 * dist(last_week, actual)


def test_forecast_is_robust_to_outages_and_spikes_without_lookahead(spark):
    def volume(country, day):
        base = {
            "Rising": 2000 * 1.02**day * (0.6 if day % 7 >= 5 else 1),
            "Flat": 3000,
        }[country]
        outlier_factors = {("Rising", 8): 0, ("Flat", 8): 0, ("Flat", 18): 3}
        return int(base) * outlier_factors.get((country, day), 1)

    def run_forecast(num_days):
        counts = [
            {
                "country": name,
                "created_at": at(f"2024-01-{n + 1:02}"),
                "size": volume(name, n),
            }
            for name in ("Rising", "Flat")
            for n in range(num_days)
        ]
        counts_df = make_df(
            spark, "country string, created_at timestamp, size int", counts
        )
        signups_df = counts_df.withColumn("copy", explode(array_repeat(lit(0), "size")))
        return sorted(forecast_signups(signups_df, FIRST, LAST).collect())

    result = run_forecast(30)

    assert len(result) == 14
    for country, day, forecast, actual, last_week in result:
        assert (actual, last_week) == (
            volume(country, day.day - 1),
            volume(country, day.day - 8),
        )
        assert forecast == pytest.approx(actual, rel=0.08)
    assert [row[:3] for row in run_forecast(23)] == [row[:3] for row in result]


def test_forecast_damps_exponential_launch_growth(spark):
    days = [
        at(f"2024-01-{day}")
        for day in range(10, 24)
        for _ in range(int(1.7 ** (day - 10)))
    ]
    launch_df = make_df(
        spark, schemas.USER_SCHEMA, [user(created_at=day) for day in days]
    )
    forecasts = values(forecast_signups(launch_df, FIRST, LAST), "forecast_count")
    assert 0 < max(forecasts) <= 3 * days.count(days[-1])
    assert len(set(forecasts)) == len(forecasts)


def test_corrupted_records_are_flagged_as_anomalies(spark, medium_data):
    users_df = read_table(spark, medium_data, "created_users")
    model = train_anomaly_model(users_df)
    normal_row = min(
        records(score_anomalies(users_df, model)),
        key=lambda row: (row["odd_score"], row["id"]),
    )
    corruptions = {
        "post_code,phone": {
            "post_code": normal_row["phone"],
            "phone": normal_row["post_code"],
        },
        "first_name": {"first_name": "Zoë".encode().decode("latin-1")},
        "last_name": {"last_name": "NULL"},
        "gender": {"gender": normal_row["email"]},
        "picture_url": {"picture_url": "<html>"},
        "registered_date": {"registered_date": at("1900-01-01")},
        "registered_date,created_at": {"created_at": None},
    }
    rows = [normal_row | overrides for overrides in corruptions.values()]

    scored = records(score_anomalies(make_df(spark, schemas.USER_SCHEMA, rows), model))

    assert [(row["odd_fields"], row["is_odd"]) for row in scored] == [
        (fields, True) for fields in corruptions
    ]
    flags = values(estimates.score_odd_records(spark, medium_data), "is_odd")
    assert 0 < sum(flags) < 0.1 * len(flags)


def make_labeled_signups() -> list[dict]:
    """Generate sign-ups whose IDs are prefixed with the ground-truth person ID.

    Different people can share names, emails and phone numbers.
    """
    rng = Random(9)

    def make_word():
        return "".join(rng.choices(ascii_lowercase, k=8))

    first_names = [make_word() for _ in range(15)]
    last_names = [make_word() for _ in range(60)]
    rows = []
    for person_id in range(500):
        original = user(
            first_name=rng.choice(first_names),
            last_name=rng.choice(last_names),
            email=rng.choice(
                [
                    "bot@kiosk.example",
                    f"{make_word()}@post.example",
                    f"{make_word()}@post.example",
                ]
            ),
            username=rng.choice(["guest"] + [make_word()] * 9),
            phone=rng.choice([None, "555-0000"] + [str(rng.randrange(10**9))] * 18),
            registered_date=at("2020-01-01") + timedelta(seconds=rng.randrange(10**8)),
        )
        for signup_idx in range(rng.choice([1, 1, 2, 4])):
            variants = {
                "first_name": original["first_name"][1:],
                "last_name": original["last_name"] + "x",
                "email": f"{make_word()}@post.example",
                "phone": str(rng.randrange(10**9)),
                "country": "Ébre",
            }
            overrides = {
                name: value
                for name, value in variants.items()
                if signup_idx and rng.random() < 0.2
            }
            rows.append(original | overrides | {"id": f"{person_id}-{signup_idx}"})
    return rows


def test_linkage_has_high_precision_and_recall_and_matches_brute_force(spark):
    users_df = make_df(spark, schemas.USER_SCHEMA, make_labeled_signups())
    result = records(link_people(users_df))

    person_ids = {row["id"]: row["person_id"] for row in result}
    linked_pairs = {
        pair
        for pair in combinations(sorted(person_ids), 2)
        if person_ids[pair[0]] == person_ids[pair[1]]
    }
    true_pairs = {
        (a, b)
        for a, b in combinations(sorted(person_ids), 2)
        if a.split("-")[0] == b.split("-")[0]
    }
    assert len(linked_pairs & true_pairs) >= 0.97 * len(true_pairs)
    assert len(linked_pairs & true_pairs) >= 0.98 * len(linked_pairs)
    for row in result:
        assert (row["matched_id"] is None) == (row["person_size"] == 1)
        assert row["matched_id"] is None or 0.5 <= row["match_probability"] <= 1
    assert any(0.8 < (row["name_similarity"] or 0) < 1 for row in result)

    assert linked_pairs == brute_force_matches(users_df)


@cache
def edit_distance(a: str, b: str) -> int:
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_matches(users_df) -> set[tuple[str, str]]:
    """Score all record pairs without blocking and return the transitively linked ID pairs."""
    model = train_link_model(normalize_identities(users_df))

    def score_field(name, a, b):
        similarity = float(a is not None and a == b)
        if a and b and a != b and name not in ("phone", "registered_date"):
            suffix_len = len(commonprefix([a[::-1], b[::-1]]))
            distance = edit_distance(a[: len(a) - suffix_len], b[: len(b) - suffix_len])
            similarity = max(0, 1 - 2 * distance / max(len(a), len(b)))
        return model.differs[name] + similarity * (
            model.agrees[name] - model.differs[name]
        )

    components = brute_force_components(
        (a["id"], b["id"])
        for a, b in combinations(records(normalize_identities(users_df)), 2)
        if model.prior + sum(score_field(name, a[name], b[name]) for name in FIELDS)
        >= 0
    )
    return {
        pair for component in components for pair in combinations(sorted(component), 2)
    }


def test_linkage_tolerates_typos_and_matches_on_older_record_versions(spark):
    rng = Random(4)
    rows = make_labeled_signups()[:400]

    def add_typo(text):
        pos = rng.randrange(len(text))
        return text[:pos] + rng.choice(["", "7", "7" + text[pos]]) + text[pos + 1 :]

    identifiable_rows = [
        row
        for row in rows
        if len(row["phone"] or "") > 8 and row["username"] != "guest"
    ]
    typo_rows = [
        row
        | {
            name: add_typo(row[name])
            for name in ("first_name", "last_name", "username", "email")
        }
        | {
            "id": f"{row['id']}-sloppy",
            "registered_date": at("2019-01-01") + timedelta(i),
        }
        for i, row in enumerate(identifiable_rows[:120:2])
    ]
    versioned_rows = [
        identifiable_rows[-1] | {"id": "moved"},
        user(id="moved", created_at=at("2024-01-20")),
    ]
    users_df = make_df(spark, schemas.USER_SCHEMA, rows + typo_rows + versioned_rows)

    person_ids = {row["id"]: row["person_id"] for row in records(link_people(users_df))}

    assert all(
        person_ids[row["id"]] == person_ids[row["id"].removesuffix("-sloppy")]
        for row in typo_rows
    )
    assert person_ids["moved"] == person_ids[identifiable_rows[-1]["id"]]
    linked_pairs = {
        pair
        for pair in combinations(sorted(person_ids), 2)
        if person_ids[pair[0]] == person_ids[pair[1]]
    }
    assert linked_pairs == brute_force_matches(users_df)
