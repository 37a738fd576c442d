"""Check that every plan with reference SQL returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from rollcall.plans.catalog import all_plans
from tests.results import assert_same_rows, records, run_reference_sql

PLANS = {name: plan for name, plan in all_plans().items() if plan.sql}


def compare(spark, name: str, data_dir: str) -> int:
    expected = run_reference_sql(PLANS[name].sql, data_dir)
    assert_same_rows(records(PLANS[name].run(spark, data_dir)), expected, data_dir)
    return len(expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(spark, name, small_data, awkward_data, empty_data):
    with ThreadPoolExecutor() as pool:
        row_counts = pool.map(
            partial(compare, spark, name), [small_data, awkward_data, empty_data]
        )
    _, edge_case_count, _ = row_counts
    assert edge_case_count > 0
