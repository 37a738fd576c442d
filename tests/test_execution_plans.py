"""Tests for physical plan properties that affect performance at scale."""

import re
import time
from datetime import date

import pytest

from rollcall import schemas
from rollcall.operators.periods import created_after, created_during
from rollcall.operators.spellings import find_domain_typos
from rollcall.plans.catalog import all_plans
from rollcall.sources.loads import UserTable
from tests.builders import at, make_df, user


@pytest.fixture
def explain(spark, small_data, capsys):
    def get_formatted_plan(name_or_df) -> str:
        df = (
            all_plans()[name_or_df].run(spark, small_data)
            if isinstance(name_or_df, str)
            else name_or_df
        )
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hourly_freshness_check", "created_at:timestamp"),
        ("ingest_outages", "created_at:timestamp"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(explain, name, columns):
    plan = explain(name)
    assert re.search(r"PushedFilters: .*GreaterThan(OrEqual)?\(created_at", plan)
    assert f"ReadSchema: struct<{columns}>" in plan
    assert steps(plan, "Scan parquet") == 1


def test_user_table_scan_prunes_day_partitions(spark, explain, tmp_path):
    table = UserTable(spark, str(tmp_path / "users"))
    table.append(make_df(spark, schemas.USER_SCHEMA, [user()]))
    users_df = table.read_with_day()
    day = date(2024, 1, 15)
    for df in (
        created_during(users_df, day, day),
        created_after(users_df, at("2024-01-15 11:00")),
    ):
        assert re.search(
            r"PartitionFilters: .*created_day#\d+ >= 2024-01-15", explain(df)
        )


@pytest.mark.parametrize(
    "name", ["stamp_users", "normalize_all_results", "reject_unmappable"]
)
def test_json_is_parsed_once_in_jvm_without_shuffle(explain, name):
    plan = explain(name)
    assert plan.count("parseJson") == 1
    assert steps(plan, "Exchange") == steps(plan, r"\w+Python") == 0


@pytest.mark.parametrize(
    "name", ["encode_users", "flatten_decoded", "decode_by_writer_schema"]
)
def test_avro_uses_single_arrow_pass_without_shuffle(explain, name):
    plan = explain(name)
    assert steps(plan, r"\w+Python") == steps(plan, "ArrowEvalPython") == 1
    assert steps(plan, "Exchange") == 0


def test_validation_rules_use_whole_stage_codegen(explain):
    assert re.search(r"^\* Project", explain("tag_validation_errors"), re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["batch_metrics", "daily_rule_scorecard", "reconcile_topic_with_sinks"]
)
def test_counts_use_partial_aggregation_and_single_shuffle(explain, name):
    plan = explain(name)
    assert steps(plan, "Exchange") == 1
    assert "partial_count" in plan


def test_schema_drift_avoids_python_udfs_for_typical_responses(explain):
    assert steps(explain("response_schema_drift"), r"(\w+Python|MapInArrow)") == 0


def test_country_imputation_uses_single_join(explain):
    assert steps(explain("learn_missing_country"), r"\w+Join") == 1


def test_typo_detection_handles_long_domain_within_time_limit(spark):
    domain = "".join(f"é{number}" for number in range(7000))[:32_000]
    typo = domain[:20_000] + domain[20_001:]
    rows = [user(email=f"a@{domain}")] * 20 + [user(email=f"a@{typo}")]
    start_time = time.monotonic()
    assert find_domain_typos(make_df(spark, schemas.USER_SCHEMA, rows)).collect() == [
        (typo, 1, domain, 20)
    ]
    assert time.monotonic() - start_time < 20
