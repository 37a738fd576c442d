"""Tests for record linkage candidate pairs and intermediate writes. All user data is synthetic."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from rollcall import schemas
from rollcall.models import blocking
from rollcall.models.blocking import (
    MAX_SMALL_BLOCK_SIZE,
    generate_candidate_pairs,
    edit_distance_blocking_keys,
    whole,
)
from rollcall.models.linkage import (
    FIELDS,
    LinkModel,
    normalize_identities,
    link_people,
    score_links,
)
from rollcall.sources import scratch
from tests.builders import at, make_df, user
from tests.results import records, values


def word(rng: Random, syllables: int) -> str:
    return "".join(rng.choices(["ba", "de", "fi", "go", "ku"], k=syllables))


def reference_blocking_keys(text: str | None) -> set[tuple[str, str]]:
    sizes = [(len(text) - deletions) // 2 for deletions in (0, 1)] if text else []
    return {
        key
        for n in sizes
        for key in [("start", text[:n]), ("end", text[len(text) - n :])]
    }


def brute_force_candidate_pairs(
    keys: list[list[set]], nodes, fields
) -> set[tuple[int, int]]:
    blocks = defaultdict(list)
    pairs = set()
    field_count = len(keys[0])
    for node in sorted(nodes, reverse=True):
        for field in fields:
            for key in keys[node][field]:
                blocks[field, key].append(node)
    for (field, _), members in blocks.items():
        if len(members) <= MAX_SMALL_BLOCK_SIZE:
            pairs.update(combinations(members, 2))
        elif field == field_count - 1:
            pairs.update((node, members[-1]) for node in members[:-1])
        else:
            pairs |= brute_force_candidate_pairs(
                keys, members, range(field + 1, field_count)
            )
    return pairs


@pytest.mark.parametrize("small_tasks", [False, True])
def test_candidate_pairs_match_brute_force_regardless_of_task_size(
    spark, request, monkeypatch, small_tasks
):
    if small_tasks:
        request.getfixturevalue("cramped")
        monkeypatch.setattr("rollcall.operators.skew.ROWS_PER_TASK", 20)
        monkeypatch.setattr(blocking, "SEATS_PER_TASK", 300)
    rng = Random(2)
    rows = [
        {
            "node": node,
            "phone": rng.choice([None, "0", "0", str(rng.randrange(40))]),
            "login": rng.choice([None, "guest", "guest", word(rng, rng.randint(1, 4))]),
            "name": rng.choice([None, "smith", word(rng, 3)]),
        }
        for node in range(400)
    ]
    keys = [
        [
            {row["phone"]} - {None},
            reference_blocking_keys(row["login"]),
            reference_blocking_keys(row["name"]),
        ]
        for row in rows
    ]
    nodes_df = make_df(
        spark, "node bigint, phone string, login string, name string", rows
    )
    fields = [
        whole(col("phone")),
        edit_distance_blocking_keys(col("login")),
        edit_distance_blocking_keys(col("name")),
    ]

    actual = records(generate_candidate_pairs(nodes_df, fields, seeds=2))

    expected = brute_force_candidate_pairs(keys, range(len(rows)), range(2))
    assert {(pair["a"], pair["b"]) for pair in actual} == expected
    for pair in actual:
        assert (pair["left"], pair["right"]) == (rows[pair["a"]], rows[pair["b"]])


def test_linkage_does_not_materialize_blocks_or_non_matching_pairs(spark, monkeypatch):
    rng = Random(3)
    distinct_users = [
        user(
            id=str(i),
            first_name=word(rng, 2),
            last_name=word(rng, 3),
            username=word(rng, 5),
            email=f"{word(rng, 5)}@post.example",
            phone=str(i),
            registered_date=at("2020-01-01") + timedelta(minutes=i),
        )
        for i in range(2000)
    ]
    original_write = scratch.write_new_folder
    row_counts = []

    def spy_write(df, path):
        row_counts.append(original_write(df, path))
        return row_counts[-1]

    monkeypatch.setattr(scratch, "write_new_folder", spy_write)
    duplicate_user = distinct_users[7] | {"id": "again", "phone": None}

    linked_df = link_people(
        make_df(spark, schemas.USER_SCHEMA, [*distinct_users, duplicate_user])
    )

    assert values(linked_df.filter("id = 'again'"), "matched_id") == ["7"]
    assert sum(row_counts) < 4 * len(distinct_users)


def test_long_strings_are_scored_by_exact_similarity(spark):
    logins = {"1": "a" * 300, "2": "a" * 299 + "b", "3": "a" * 150 + "c" * 150}
    users_df = make_df(
        spark,
        schemas.USER_SCHEMA,
        [user(id=n, username=text) for n, text in logins.items()],
    )
    identities_df = normalize_identities(users_df).withColumn(
        "node", col("id").cast("bigint")
    )
    zero_weights = dict.fromkeys(FIELDS, 0.0)

    links_df = score_links(
        identities_df,
        LinkModel(-9.0, zero_weights | {"username": 10.0}, zero_weights),
        0.5,
    )

    assert [
        (link["a"], link["b"], link["match_bits"]) for link in records(links_df)
    ] == [("2", "1", pytest.approx(-9 + 10 * (1 - 2 / 300)))]
