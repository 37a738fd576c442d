from datetime import date, timedelta

import pytest

from rollcall import schemas
from rollcall.jobs.health import StaleTableError, check_freshness
from rollcall.jobs.validation import REJECTED_EVENT_SCHEMA
from rollcall.sources.database import Database, DatabaseSummaryTable
from rollcall.sources.days import SummaryTable
from tests.builders import at, make_df, user
from tests.results import values

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (15, 16, 17))
AS_OF = at("2024-01-31")


@pytest.fixture(params=["parquet", "database"])
def summary(request, spark, tmp_path):
    if request.param == "parquet":
        return SummaryTable(spark, str(tmp_path / "summary"))
    return DatabaseSummaryTable(Database.embedded(spark))


def make_users_created_at(spark, *timestamps):
    return make_df(
        spark, schemas.USER_SCHEMA, [user(created_at=ts) for ts in timestamps]
    )


def test_recent_and_future_rows_are_fresh(spark):
    after_cutoff = AS_OF - timedelta(hours=1, microseconds=-1)
    assert (
        check_freshness(
            make_users_created_at(spark, after_cutoff, after_cutoff, at("2999-01-01")),
            AS_OF,
        )
        == 3
    )


@pytest.mark.parametrize("times", [[], [AS_OF - timedelta(hours=1), None]])
def test_freshness_check_fails_without_recent_rows(spark, times):
    with pytest.raises(StaleTableError, match="2024-01-30 23:00:00"):
        check_freshness(make_users_created_at(spark, *times), AS_OF)
