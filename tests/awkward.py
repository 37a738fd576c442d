"""A small edge-case dataset with many ties, nulls, duplicates and boundary timestamps.

All data, including the corrupted messages and JSON, is synthetic.
"""

import json
from datetime import date, timedelta
from functools import cache
from random import Random

from tests.builders import (
    at,
    body,
    make_dead_letter_envelope,
    framed,
    make_api_result,
    user,
    encode_varint,
)

_BASE_TIMESTAMPS = [
    "2024-01-01",
    "2024-01-08",
    "2024-01-15",
    "2024-01-15 12:00",
    "2024-01-16",
    "2024-01-21",
    "2024-01-28",
    "2024-01-30 23:00",
    "2024-01-31",
    "2024-01-31 23:00",
]
_OUTLIER_TIMESTAMPS = [
    "1969-12-31 23:59:59.9995",
    "1970-01-20",
    "2024-03-10 02:30",
    "2099-11-01 01:30",
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(milliseconds=1),
    timedelta(milliseconds=-120),
    timedelta(seconds=5),
    timedelta(minutes=10),
    timedelta(minutes=20, milliseconds=1),
    timedelta(minutes=-35),
    timedelta(hours=1),
    timedelta(hours=2, milliseconds=1),
]

_IDS = [f"0000{n:04x}-aaaa-4bbb-8CCC-000000000000" for n in range(60)]
_IDS += [" ", "None", "A", "a", "😀"]
_EMAILS = (
    ["bot@kiosk.example"] * 14
    + [f"p{n}@post.example" for n in range(24)]
    + ["P1@Post.Example", "ÉVA@post.example", "éva@post.example", "p2@post.example\n"]
)
_ERASURE_EMAILS = [
    None,
    "",
    " ",
    " P1@post.example\t",
    "p2@post.example",
    "éva@post.example",
    "a@b",
]
_DOMAIN_TYPOS = [
    "pos.example",
    "posts.example",
    "pøst.example",
    "psot.example",
    "ost.example",
    "",
]
_COUNTRIES = ["Norvale"] * 4
_COUNTRIES += [
    "norvale",
    " Norvale\t",
    "Ébre",
    "E\u0301bre",
    "Ebre",
    " ",
    "\x0b",
    "a/b=c",
]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = Random(20240131)
    users = [_random_signup(rng) for _ in range(300)]
    users += [
        user(id=f"typo{n}", email=f"a@b@{domain}")
        for n, domain in enumerate(_DOMAIN_TYPOS)
    ]
    users += [user(id="plain", email="no at sign"), *rng.sample(users, 30)]
    users = [row for row in users if row["id"] not in _IDS[:15]]

    events = [
        _inject_invalid_values(rng, _random_signup(rng)) for _ in range(350)
    ] + rng.sample(users, 30)
    events += [dict.fromkeys(user()), *rng.sample(events, 40)]
    events = [
        row | {"arrived_at": _random_timestamp(rng), "batch_id": rng.randrange(40)}
        for row in events
    ]

    return {
        "created_users": users,
        "user_events": events + events[:10],
        "user_messages": _random_log_entries(
            rng, [_random_message(rng, users) for _ in range(350)]
        ),
        "dead_letters": _random_log_entries(
            rng, [_random_dead_letter(rng) for _ in range(250)]
        ),
        "api_responses": [
            _random_response(rng, response_id) for response_id in range(150)
        ],
        "stored_country_counts": [
            {"run_date": day, "country": country, "user_count": rng.randrange(1, 4)}
            for day in [
                date(2023, 12, 31),
                *(date(2024, 1, n) for n in (1, 9, 15, 20, 21)),
            ]
            for country in ("Norvale", "Ébre", "Gone")
        ],
        "erasure_requests": [
            {
                "request_id": request_id,
                "email": email,
                "requested_at": _random_timestamp(rng),
            }
            for request_id, email in enumerate(_ERASURE_EMAILS * 2)
        ],
    }


def _random_timestamp(rng: Random):
    return at(rng.choice(_BASE_TIMESTAMPS)) + rng.choice(_TIME_OFFSETS)


def _random_signup(rng: Random) -> dict:
    choice = rng.choice
    return user(
        id=choice(_IDS + _IDS[-1:] * 20),
        first_name=choice(["Zoë", "Zoë", "", None, 'O"Neil\\\n', "ミセ", "￮", "😀"]),
        gender=choice(["female", "male", "", None]) if rng.random() < 0.5 else "male",
        email=choice(_EMAILS),
        username=choice(["guest", "Guest", " ", "None", *(f"u{n}" for n in range(40))]),
        country=choice(_COUNTRIES),
        post_code=choice(["0150", "0150", "0150", "AB1 2é", "", None, "None"]),
        phone=choice(
            ["555-0101", "555-0101", "(555) 0101", "05550101 ", "n/a", "٣٤", "", None]
        ),
        picture_url="p" * choice([1, 1, 1, 63, 64, 65] * 12 + [8191, 8192, 33_000]),
        registered_date=choice(
            [
                None,
                _random_timestamp(rng),
                at("1967-07-16 02:50:28.461"),
                at("2020-02-29"),
            ]
        ),
        created_at=(
            at(choice(_OUTLIER_TIMESTAMPS))
            if rng.random() < 0.04
            else _random_timestamp(rng)
        ),
    )


def _inject_invalid_values(rng: Random, record: dict) -> dict:
    invalid_values = {
        "id": ["", None],
        "email": ["", None, "a@b", " p1@post.example\t", "a\x0bb@post.example"],
        "username": ["", None],
        "country": ["", None],
        "created_at": [None],
    }
    return record | {
        field: rng.choice(values)
        for field, values in invalid_values.items()
        if rng.random() < 0.1
    }


def _random_log_entries(rng: Random, key_value_pairs) -> list[dict]:
    last_offsets = {0: -1, 1: 2**32 - 20, 2: 100, 3: 7}
    rows = []
    for key, value in key_value_pairs:
        partition = rng.choice([0] * 30 + [1] * 12 + [2] * 7 + [3])
        last_offsets[partition] += rng.choice([1] * 12 + [2, 9, 100_000])
        position = {"msg_partition": partition, "msg_offset": last_offsets[partition]}
        # Timestamps are monotonic in partitions 2 and 3 (which starts late) and random elsewhere.
        monotonic_time = at("2024-01-27") + timedelta(minutes=10) * len(rows)
        appended_at = {2: monotonic_time, 3: monotonic_time + timedelta(days=1)}.get(
            partition
        ) or _random_timestamp(rng)
        rows.append(
            position | {"appended_at": appended_at, "msg_key": key, "msg_value": value}
        )
    return rows


def _random_message(rng: Random, created_users: list[dict]):
    record = (
        rng.choice(created_users)
        if rng.random() < 0.1
        else _inject_invalid_values(rng, _random_signup(rng))
    )
    record = user() | {
        name: value for name, value in record.items() if value is not None
    }
    encoded = framed(record)
    value = rng.choice(
        [encoded] * 30
        + [framed(record, schema_id) for schema_id in (1, 2, 257, 999, 4_000_000_000)]
        + [
            None,
            None,
            b"",
            encoded[:3],
            encoded[:5],
            encoded[:-1],
            encoded + b"more",
            b"\xff" + encoded[1:],
        ]
        + [
            framed(record | {"phone": malformed})
            for malformed in (encode_varint(-1), b"\x04\xc3\x28", b"\xff" * 11)
        ]
        + [
            framed(record | {"created_at": encode_varint(2**60)}),
            framed(record, 2)[:-1],
        ]
    )
    return rng.choice([record["id"].encode()] * 8 + [None, b"", b"\xff"]), value


def _random_dead_letter(rng: Random):
    record = _inject_invalid_values(
        rng, _inject_invalid_values(rng, _random_signup(rng))
    )
    envelope = make_dead_letter_envelope(
        record, rng.choice([["missing_id"], ["b", "a"]])
    )
    value = rng.choice(
        [envelope] * 20
        + [
            None,
            "",
            envelope[:-1],
            envelope + "x",
            "[]",
            '{"original_record": [], "batch_id": 1}',
        ]
        + [
            '{"original_record": {}}',
            '{"original_record": {"id": 5, "email": {"a": "b"}}}',
        ]
        + [
            make_dead_letter_envelope(record, errors)
            for errors in ([], "a", ["a", 1], ["a", None])
        ]
        + [
            make_dead_letter_envelope(record, batch_id=batch_id)
            for batch_id in ("7", 7.0, 2**63, -(2**63))
        ]
        + [
            make_dead_letter_envelope(record | {"created_at": timestamp})
            for timestamp in ("2024-02-30 00:00:00", "2024-01-15")
        ]
    )
    return rng.choice([str(record["id"])] * 9 + [None]), value


def _random_response(rng: Random, response_id: int) -> dict:
    def random_result():
        fields = _random_signup(rng) | {
            "first_name": rng.choice(["Zoë", "", "😀\n"]),
            "phone": "1",
        }
        fields["post_code"] = rng.choice(
            ["0150", 150, -3, None, "", "x"] * 3 + [1.5, True, []]
        )
        fields["registered_date"] = rng.choice(
            ["2007-07-09T05:51:59.390Z", "2007-07-09", "1969-12-31T23:59:59.9999+05:30"]
            * 4
            + ["2031-01-01T00:00:00", "2007-02-30", "09/07/2007", "", 1183960319390]
        )
        return make_api_result(**fields)

    response_body = rng.choice(
        [body(random_result())] * 16
        + [
            body(random_result(), indent=2),
            body(random_result(), None, 5, random_result(), [random_result()]),
            body(None, random_result()),
        ]
        + [
            None,
            "",
            "<html>",
            "[]",
            "null",
            body(),
            body(random_result())[:-1],
            body(random_result()) + "]",
        ]
        + [
            json.dumps({"results": random_result()}),
            json.dumps({"Results": [[[1.5, {"a": None}]]]}),
        ]
    )
    status = rng.choice([200] * 16 + [None, 399, 400, 599, 600])
    return {
        "response_id": response_id,
        "fetched_at": _random_timestamp(rng),
        "http_status": status,
        "body": response_body,
    }
