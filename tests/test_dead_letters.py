"""Tests for dead-letter handling. The malformed envelopes are synthetic."""

import json

from rollcall import schemas
from rollcall.jobs import recovery
from rollcall.jobs.validation import dead_letter_events
from rollcall.operators.dead_letters import build_envelopes, restore_dead_letters
from rollcall.operators.quality import invalid_rows, signup_rules
from rollcall.schemas import USER_FIELDS
from rollcall.sources.loads import LoadTable, UserTable
from rollcall.sources.topics import FolderTopic
from tests.builders import (
    at,
    make_dead_letter_envelope,
    event,
    make_df,
    make_log_entries,
    user,
)
from tests.results import records, values

AS_OF = at("2024-01-31")


def invalid(spark, *rows):
    return invalid_rows(make_df(spark, schemas.USER_SCHEMA, rows), signup_rules(AS_OF))


def test_envelope_serializes_fields_as_strings(spark):
    record = user(id=None, country="")
    (dead_letter,) = records(build_envelopes(invalid(spark, record), 2**40))
    assert dead_letter["msg_key"] == "None"
    envelope = json.loads(dead_letter["msg_value"])
    assert envelope == json.loads(
        make_dead_letter_envelope(record, ["missing_id", "missing_country"], 2**40)
    )
    assert envelope["original_record"]["created_at"] == "2024-01-15 12:00:00"
    assert (
        envelope["original_record"]["registered_date"] == "2007-07-09 05:51:59.390000"
    )


def test_message_key_for_empty_id_and_missing_id_field(spark):
    invalid_df = invalid(spark, user(id=""))
    assert values(build_envelopes(invalid_df, 0), "msg_key") == [""]
    assert values(build_envelopes(invalid_df, 0, fields=["email"]), "msg_key") == [
        "unknown"
    ]


def test_envelope_round_trip_preserves_records(spark):
    timestamps = [
        "0001-01-01",
        "1582-10-10 01:02:03.000004",
        "2024-03-10 02:30",
        "9999-12-31 23:59:59.999",
    ]
    rows = [
        user(id="", first_name='\0"\\\n😀', phone=None, created_at=at(ts))
        for ts in timestamps
    ]
    restored_df = restore_dead_letters(build_envelopes(invalid(spark, *rows), 1))
    assert records(restored_df.select(*USER_FIELDS)) == rows


def test_restore_uses_last_value_of_duplicate_json_key(spark):
    payload = (
        '{"original_record": 1, "original_record": {"id": "a", "ID": "c", "id": "b"}}'
    )
    assert values(
        restore_dead_letters(
            make_df(spark, schemas.DEAD_LETTER_SCHEMA, make_log_entries([payload]))
        ),
        "id",
    ) == ["b"]


def test_nothing_is_written_when_all_events_are_valid(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "letters"), schemas.DEAD_LETTER_SCHEMA)
    assert (
        dead_letter_events(
            make_df(spark, schemas.EVENT_SCHEMA, [event()]), signup_rules(AS_OF), topic
        )
        == 0
    )
    assert not (tmp_path / "letters").exists()


def test_malformed_dead_letters_are_quarantined_with_raw_value(spark, tmp_path):
    dead_letters = make_log_entries([make_dead_letter_envelope(user()), "{cut"])
    restored_table = LoadTable(
        spark, str(tmp_path / "typed"), recovery.RESTORED_DEAD_LETTER_SCHEMA
    )
    quarantine_table = LoadTable(
        spark, str(tmp_path / "quarantine"), schemas.DEAD_LETTER_SCHEMA
    )
    assert recovery.unpack_dead_letters(
        make_df(spark, schemas.DEAD_LETTER_SCHEMA, dead_letters),
        restored_table,
        quarantine_table,
    ) == (1, 1)
    assert records(quarantine_table.read()) == dead_letters[1:]


def test_replay_inserts_each_id_once_as_records_become_valid(spark, tmp_path):
    payloads = [
        make_dead_letter_envelope(user(id="due", phone="old")),
        make_dead_letter_envelope(user(id="due", phone="new")),
        make_dead_letter_envelope(user(id="early", registered_date=at("2024-06-01"))),
        make_dead_letter_envelope(user(id="landed")),
        "{cut",
    ]
    dead_letters_df = make_df(
        spark, schemas.DEAD_LETTER_SCHEMA, make_log_entries(payloads)
    )
    users = UserTable(spark, str(tmp_path / "users"))
    users.append(make_df(spark, schemas.USER_SCHEMA, [user(id="landed", phone="kept")]))
    retry_table = LoadTable(
        spark, str(tmp_path / "leftovers"), schemas.DEAD_LETTER_SCHEMA
    )

    assert recovery.replay_letters(
        dead_letters_df, signup_rules(AS_OF), users, retry_table
    ) == (1, 2)
    assert recovery.replay_letters(
        dead_letters_df, signup_rules(AS_OF), users, retry_table
    ) == (0, 0)
    assert values(retry_table.read(), "msg_value", "msg_offset") == [
        payloads[2],
        payloads[4],
    ]

    later_rules = signup_rules(at("2024-07-01"))
    assert recovery.replay_letters(
        retry_table.read(), later_rules, users, retry_table
    ) == (1, 0)
    assert values(users.read(), "phone", "id") == ["new", "555-0101", "kept"]
