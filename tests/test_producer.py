"""Tests for mapping and publishing API responses. The malformed bodies are synthetic."""

import json
import re
from datetime import datetime
from functools import reduce
from operator import getitem
from random import Random
from uuid import UUID

import pytest

from rollcall import schemas
from rollcall.functions import oversized
from rollcall.functions.avro import get_user_schema
from rollcall.jobs import producer
from rollcall.operators.json_paths import profile_json_paths
from rollcall.operators.messages import get_decoded_records
from rollcall.operators.responses import SOURCE_PATHS, map_responses
from rollcall.plans import producing
from rollcall.sources.dataset import read_table
from rollcall.sources.loads import LoadTable
from rollcall.sources.topics import FolderTopic
from tests.builders import at, body, make_df, responses, make_api_result, user
from tests.results import assert_same_rows, records, run_reference_sql, stored, values

VALID_BODY = body(make_api_result())


def collect_outcomes(spark, bodies, column: str) -> dict:
    mapped_df = map_responses(
        make_df(spark, schemas.RESPONSE_SCHEMA, responses(bodies))
    )
    return dict(zip(bodies, values(mapped_df, column, "response_id")))


def test_skip_reason_is_first_failed_check(spark):
    expected = {
        f" \n{VALID_BODY}\t": None,
        VALID_BODY.replace('"email"', '"email": 5, "email"'): None,
        VALID_BODY.replace('"email"', '"\\u0065mail"'): None,
        body(make_api_result(email=""), None): None,
        VALID_BODY + VALID_BODY: "bad_json",
        VALID_BODY + ",1]": "bad_json",
        VALID_BODY.replace('"', "'"): "bad_json",
        VALID_BODY.replace('"page": 1', '"page": NaN'): "bad_json",
        VALID_BODY.replace('"page": 1', '"page": 1,'): "bad_json",
        "1,2": "bad_json",
        "null": "no_result",
        f"[{VALID_BODY}]": "no_result",
        json.dumps(VALID_BODY): "no_result",
        VALID_BODY.replace("results", "Results"): "no_result",
        VALID_BODY.replace('"info"', '"results"'): "no_result",
        body(None): "bad_field",
        VALID_BODY.replace('"postcode"', '"zip"'): "bad_field",
        body(make_api_result(post_code=150.0)): "bad_field",
        body(make_api_result(phone=5550101)): "bad_field",
        body(make_api_result(gender=True, registered_date="never")): "bad_field",
        body(make_api_result() | {"name": "Zoë Li"}): "bad_field",
        body(make_api_result(registered_date="never")): "bad_date",
    }
    assert collect_outcomes(spark, list(expected), "reason") == expected


def reference_skip_reason(text: str) -> str | None:
    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return "bad_json"
    results = document.get("results") if isinstance(document, dict) else None
    if not isinstance(results, list) or not results:
        return "no_result"
    for name, path in SOURCE_PATHS.items():
        try:
            value = reduce(getitem, path.split("."), results[0])
        except (KeyError, TypeError):
            return "bad_field"
        if type(value) not in (
            (str, int, type(None)) if name == "post_code" else (str,)
        ):
            return "bad_field"
    try:
        datetime.fromisoformat(value)
    except ValueError:
        return "bad_date"
    iso_pattern = r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    return None if re.fullmatch(iso_pattern, value, re.ASCII) else "bad_date"


@pytest.mark.parametrize("rewritten", [False, True])
def test_skip_reasons_for_fuzzed_bodies_match_python_reference(
    spark, monkeypatch, rewritten
):
    rng = Random(2)
    seed_body = body(
        make_api_result(post_code=150, registered_date="2007-07-19T05:51:59.39+01:30")
    )
    if rewritten:
        monkeypatch.setattr(oversized, "READABLE_DEPTH", 5)
        nested = '[1,{"]":' * 8 + '"[\\""' + "},[]]" * 8
        seed_body = seed_body.replace("150", "15" * 10).replace(
            '"page": 1', f'"page": {nested}'
        )
    tokens = [
        *'{}[]",:\\ \n\0-+.019eEé/*',
        "",
        "",
        "null",
        "1e999",
        '"a":',
        '"name":{},',
        "\\u00",
    ]
    bodies = set()
    for _ in range(20_000):
        text = seed_body
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(tokens)
                + text[start + rng.choice([0, 1, 9]) :]
            )
        bodies.add(text)

    actual = collect_outcomes(spark, list(bodies), "reason")

    assert len(set(actual.values())) == 5
    assert {
        text: reason
        for text, reason in actual.items()
        if reason != reference_skip_reason(text)
    } == {}


def test_postcodes_are_cast_to_string(spark):
    expected = {
        "0150": "0150",
        150: "150",
        -1: "-1",
        10**30: str(10**30),
        None: "None",
        "": "",
    }
    bodies = [body(make_api_result(post_code=code)) for code in expected]
    assert list(collect_outcomes(spark, bodies, "post_code").values()) == list(
        expected.values()
    )


def test_parser_limits_do_not_reject_valid_json(spark):
    oversized_values = ["[" * 30_000 + "]" * 30_000, "7" * 1100, f"0.{'7' * 1100}"]
    oversized_values += [json.dumps({"k" * 60_000: 1})]
    expected = {VALID_BODY.replace('"Dr"', value): None for value in oversized_values}
    malformed_values = [
        "[" * 1100 + "1 2" + "]" * 1100,
        "[" * 1100 + "]" * 1099,
        "0" + "7" * 1100,
    ]
    expected |= {
        VALID_BODY.replace('"Dr"', value): "bad_json" for value in malformed_values
    }
    expected[VALID_BODY.replace('"0150"', "10000000000000000000.0")] = "bad_field"
    expected[body(make_api_result(phone=10**60))] = "bad_field"
    assert list(collect_outcomes(spark, list(expected), "reason").values()) == list(
        expected.values()
    )


def test_integer_postcodes_of_any_length_are_preserved(spark):
    codes = [str(2**63), "-" + "12" * 30, "9" * 5000]
    bodies = [VALID_BODY.replace('"0150"', code) for code in codes]
    assert list(collect_outcomes(spark, bodies, "post_code").values()) == codes


def test_dates_require_strict_iso_and_are_truncated_to_milliseconds(spark):
    expected = {
        "2024-02-29": at("2024-02-29"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
        "2007-07-09T05:51:59.3Z": at("2007-07-09 05:51:59.300"),
        "2007-07-09T05:51:59.9999999999Z": at("2007-07-09 05:51:59.999"),
        "1969-12-31T23:59:59.9996": at("1969-12-31 23:59:59.999"),
        "2007-07-09T05:51:59-00:30": at("2007-07-09 06:21:59"),
        "2007-07-09T23:59:00.5+23:59": at("2007-07-09 00:00:00.500"),
        "1582-10-10": at("1582-10-10"),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2007",
        "2007-7-9",
        " 2007-07-09",
        "2007-07-09\n",
    ]
    invalid += [
        f"2007-07-09{suffix}"
        for suffix in (" 05:51:59", "T05:51", "T24:00:00", "T05:51:60")
    ]
    invalid += [
        f"2007-07-09T05:51:59{suffix}"
        for suffix in (".", "z", "+24:00", "+0100", " UTC")
    ]
    expected |= dict.fromkeys(invalid)
    bodies = [body(make_api_result(registered_date=text)) for text in expected]
    assert (
        dict(zip(expected, collect_outcomes(spark, bodies, "registered_date").values()))
        == expected
    )


@pytest.mark.parametrize("keep_rejects", [False, True])
def test_every_response_is_sent_or_skipped(spark, tmp_path, keep_rejects):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    rejects = LoadTable(
        spark, str(tmp_path / "rejects"), producer.REJECTED_RESPONSE_SCHEMA
    )
    responses_df = make_df(
        spark, schemas.RESPONSE_SCHEMA, responses([VALID_BODY, "<html>", VALID_BODY])
    )

    counts = producer.produce(
        responses_df, topic, get_user_schema(3), rejects=keep_rejects and rejects
    )

    assert counts == (2, 1)
    sent_df = get_decoded_records(topic.read(), get_user_schema())
    assert values(sent_df, "created_at") == [at("2024-01-15 12:00:00.123")] * 2
    assert [(r["body"], r["reason"]) for r in records(rejects.read())] == [
        ("<html>", "bad_json")
    ] * keep_rejects


def test_produce_is_idempotent_for_same_load_id(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    responses_df = make_df(
        spark, schemas.RESPONSE_SCHEMA, responses([VALID_BODY, "<html>"])
    )
    runs = [
        producer.produce(responses_df, topic, get_user_schema(3), load_id="noon")
        for _ in range(2)
    ]
    assert runs == [(1, 1), (0, 1)]
    assert topic.read().count() == 1


def test_each_mapped_user_is_published_with_new_uuid(spark, awkward_data):
    messages = records(producing.produce_user_topic(spark, awkward_data))

    assert len({message["id"] for message in messages}) == len(messages)
    for message in messages:
        assert (
            message["msg_key"] == message["id"] == str(UUID(message["id"], version=4))
        )
        assert message["schema_id"] == 3
    fetched_at = {
        row["response_id"]: row["fetched_at"]
        for row in stored(awkward_data, "api_responses")
    }
    expected = run_reference_sql(producing.NORMALIZE_USERS_SQL, awkward_data)
    for row in expected:
        timestamp = fetched_at[row.pop("response_id")]
        row["created_at"] = timestamp.replace(
            microsecond=timestamp.microsecond // 1000 * 1000
        )
    columns = [*SOURCE_PATHS, "created_at"]
    assert_same_rows(
        ({name: row[name] for name in columns} for row in messages), expected
    )
    assert_same_rows(
        records(producing.stamp_users(spark, awkward_data).select(columns)), expected
    )


def test_scan_raw_users_returns_first_result_per_response(spark, small_data):
    expected = {}
    for row in stored(small_data, "api_responses"):
        if row["http_status"] is not None and row["http_status"] < 400:
            try:
                expected[row["response_id"]] = json.loads(row["body"])["results"][0]
            except (ValueError, TypeError, LookupError):
                continue
    actual = records(producing.scan_raw_users(spark, small_data))
    assert {
        row["response_id"]: json.loads(row["raw_user"]) for row in actual
    } == expected


def test_republish_quarantines_incomplete_rows(spark, tmp_path):
    rejects = LoadTable(spark, str(tmp_path / "rejects"), schemas.USER_SCHEMA)
    users_df = make_df(
        spark, schemas.USER_SCHEMA, [user(), user(phone=""), user(phone=None)]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    assert producer.republish(users_df, topic, get_user_schema(3), rejects) == (2, 1)
    assert records(rejects.read()) == [user(phone=None)]


def test_migration_quarantines_rejected_messages_with_raw_bytes(
    spark, awkward_data, tmp_path
):
    rejects = LoadTable(
        spark, str(tmp_path / "rejects"), producer.REJECTED_MESSAGE_SCHEMA
    )
    counts = producer.migrate_messages(
        read_table(spark, awkward_data, "user_messages"),
        read_table(spark, awkward_data, "schema_versions"),
        get_user_schema(3),
        FolderTopic(spark, str(tmp_path / "topic")),
        rejects,
    )
    originals = stored(awkward_data, "user_messages")
    quarantined = records(rejects.read())
    assert sum(counts) == len(originals)
    reasons = {row.pop("reason") for row in quarantined}
    assert reasons == {
        "no_value",
        "bad_frame",
        "unknown_schema",
        "other_subject",
        "bad_body",
        "missing_time",
    }
    assert all(row in originals for row in quarantined)


def test_profile_json_paths_uses_strict_parsing(spark):
    bodies = [
        '{"a": 1, "a": [[], [true, false]], "\\u00e9.": {"": null}}',
        '{"b": NaN}',
        '{"b": 1,}',
    ]
    paths_df = profile_json_paths(
        make_df(spark, schemas.RESPONSE_SCHEMA, responses(bodies * 2))
    )
    assert {tuple(row)[:4] for row in paths_df.collect()} == {
        ("a", "array", 2, 2),
        ("a[]", "array", 2, 4),
        ("a[][]", "boolean", 2, 4),
        ("é.", "object", 2, 2),
        ("é..", "null", 2, 2),
    }


def test_profile_json_paths_handles_deep_nesting_and_long_tokens(spark):
    key = "k" * 60_000
    bodies = [
        '{"a":' * 1500 + '[true], "b": 1, "b": ""' + "}" * 1500,
        json.dumps({key: 10**50}),
    ]
    paths_df = profile_json_paths(
        make_df(
            spark, schemas.RESPONSE_SCHEMA, responses([*bodies, f'{{"n": {10**50}}}'])
        )
    )
    prefix = "a." * 1499
    assert {tuple(row)[:2] for row in paths_df.collect()} == {
        *((prefix[: 2 * depth + 1], "object") for depth in range(1499)),
        (f"{prefix}a", "array"),
        (f"{prefix}a[]", "boolean"),
        (f"{prefix}b", "string"),
        (key, "number"),
        ("n", "number"),
    }
