from datetime import timedelta

import pytest
from pyspark.sql.functions import length

from rollcall import schemas
from rollcall.jobs import validation
from rollcall.operators.quality import (
    ERRORS,
    Rule,
    signup_rules,
    split_valid_invalid,
    tag_errors,
)
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.topics import FolderTopic
from tests.builders import at, event, make_df, user
from tests.results import records, values

AS_OF = at("2024-01-31")

CASES = [
    ({}, []),
    ({"id": " ", "username": " ", "country": " ", "phone": None}, []),
    *(
        ({"email": email}, [])
        for email in ("a@b.c", "a@b..c", "é@b.c", "a@b.c\n", "a\xa0@b.c")
    ),
    *(
        ({"email": email}, ["invalid_email"])
        for email in (
            None,
            "",
            "a@b",
            "a@b.",
            "@b.c",
            "a@@b.c",
            "a b@c.d",
            "a\v@b.c",
            "a@b.c\n\n",
        )
    ),
    ({"registered_date": AS_OF, "created_at": at("2999-01-01")}, []),
    (
        {"registered_date": AS_OF + timedelta(microseconds=1)},
        ["registered_date_in_future"],
    ),
    ({"country": "", "id": ""}, ["missing_id", "missing_country"]),
    (
        dict.fromkeys(user()),
        ["missing_id", "invalid_email", "missing_username", "missing_country"],
    ),
]


def test_rows_are_tagged_with_all_errors_in_rule_order(spark):
    rows = [event(**overrides, batch_id=i) for i, (overrides, _) in enumerate(CASES)]
    tagged_df = tag_errors(
        make_df(spark, schemas.EVENT_SCHEMA, rows), signup_rules(AS_OF)
    )
    assert values(tagged_df, ERRORS, "batch_id") == [labels for _, labels in CASES]

    valid_df, invalid_df = split_valid_invalid(tagged_df)
    assert records(valid_df) == [
        row for row, (_, labels) in zip(rows, CASES) if not labels
    ]
    assert values(invalid_df, ERRORS, "batch_id") == [
        labels for _, labels in CASES if labels
    ]


def test_signup_rules_default_to_current_time(spark):
    rows = [
        event(registered_date=at(day), batch_id=i)
        for i, day in enumerate(["2024-06-01", "2999-01-01"])
    ]
    tagged_df = tag_errors(make_df(spark, schemas.EVENT_SCHEMA, rows), signup_rules())
    assert values(tagged_df, ERRORS, "batch_id") == [[], ["registered_date_in_future"]]


def test_rule_labels_must_be_distinct(spark):
    with pytest.raises(ValueError, match="distinct"):
        tag_errors(make_df(spark, schemas.USER_SCHEMA, []), signup_rules(AS_OF) * 2)


@pytest.mark.parametrize(("limit", "expected"), [(3, (2, 1)), (None, (3, 0))])
def test_revalidate_applies_custom_rules_without_losing_rows(
    spark, tmp_path, limit, expected
):
    rules = [Rule("long_phone", length("phone") > limit)] if limit else []
    users_df = make_df(
        spark,
        schemas.USER_SCHEMA,
        [user(phone="1"), user(phone=None), user(phone="12345")],
    )
    cleaned = UserTable(spark, str(tmp_path / "cleaned"))
    quarantine = LoadTable(
        spark, str(tmp_path / "quarantine"), validation.REJECTED_USER_SCHEMA
    )
    assert validation.revalidate(users_df, rules, cleaned, quarantine) == expected
    assert (cleaned.read().count(), quarantine.read().count()) == expected


def test_retry_with_same_load_id_writes_only_missing_outputs(spark, tmp_path):
    events_df = make_df(
        spark,
        schemas.EVENT_SCHEMA,
        [event()] * 3 + [event(id=""), event(batch_id=2, id="")],
    )
    users = UserTable(spark, str(tmp_path / "users"))
    dlq = FolderTopic(spark, str(tmp_path / "letters"), schemas.DEAD_LETTER_SCHEMA)
    (tmp_path / "a file").touch()

    def run_quality_gate(holding_path):
        holding = LoadTable(spark, str(tmp_path / holding_path), schemas.EVENT_SCHEMA)
        rules = signup_rules(AS_OF)
        return validation.apply_quality_gate(
            events_df, rules, users, dlq, holding, load_id="monday"
        )

    with pytest.raises(Exception, match="a file"):
        run_quality_gate("a file/holding")
    assert run_quality_gate("holding") == (0, 0, 1)
    assert (users.read().count(), dlq.read().count()) == (3, 1)


def test_quality_gate_holds_batches_unchanged_only_above_25_percent_invalid(
    spark, tmp_path
):
    at_threshold = [event(batch_id=1)] * 3 + [event(batch_id=1, id="")]
    above_threshold = [event(batch_id=2)] * 2 + [event(batch_id=2, id=None)]
    holding = LoadTable(spark, str(tmp_path / "holding"), schemas.EVENT_SCHEMA)
    report = validation.apply_quality_gate(
        make_df(spark, schemas.EVENT_SCHEMA, at_threshold + above_threshold),
        signup_rules(AS_OF),
        UserTable(spark, str(tmp_path / "users")),
        FolderTopic(spark, str(tmp_path / "letters"), schemas.DEAD_LETTER_SCHEMA),
        holding,
    )
    assert report == (3, 1, 3)
    assert (
        sorted(records(holding.read()), key=lambda row: row["id"] is None)
        == above_threshold
    )
