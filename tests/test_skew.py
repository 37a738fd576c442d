from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from rollcall import schemas
from rollcall.operators import skew
from rollcall.operators.components import connected_components
from rollcall.operators.people import cluster_identities
from rollcall.plans.people import identity_clusters
from rollcall.session import temporary_settings
from tests.builders import make_df, user
from tests.results import assert_same_rows, brute_force_components, records, stored

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 5 != 0, col("id"))
    return spark.range(0, 1600, numPartitions=16).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(0, 1600, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


def brute_force_clusters(users) -> list[dict]:
    edges = [(row["id"], ("address", row["email"].lower())) for row in users]
    for row in users:
        if phone_digits := "".join(c for c in row["phone"] or "" if c in "0123456789"):
            edges.append((row["id"], ("phone", phone_digits)))
    clusters = (
        [node for node in nodes if isinstance(node, str)]
        for nodes in brute_force_components(edges)
    )
    return [
        {"id": i, "cluster_id": min(ids), "cluster_size": len(ids)}
        for ids in clusters
        for i in ids
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, how, cramped):
    salted_df = skew.salted_join(skewed, table, ["key"], how)
    assert_same_rows(records(salted_df), records(skewed.join(table, "key", how)))


@pytest.mark.parametrize("crowd", ["identical rows", "one partition"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, table, cramped, crowd
):
    df = skewed.drop("id") if crowd == "identical rows" else skewed.coalesce(1)
    with temporary_settings(spark, SHUFFLE_JOIN_SETTINGS):
        sizes_df = (
            skew.salted_join(df, table, ["key"]).groupBy(spark_partition_id()).count()
        )
        assert max(size for _, size in sizes_df.collect()) < 400


def test_salted_join_handles_mixed_int_and_bigint_keys(skewed, table, cramped):
    int_key_df = table.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        records(skew.salted_join(skewed, int_key_df, ["key"])),
        records(skewed.join(table, "key", "left")),
    )


def test_salted_join_handles_map_columns_and_special_column_names(
    skewed, table, cramped
):
    df = skewed.withColumns({"a.b": lit(1), "_salt": create_map("id", "id")})
    joined_df = skew.salted_join(df, table, ["key"])
    assert (
        set(joined_df.columns) == {*df.columns, "value"}
        and joined_df.count() == df.count()
    )


def test_group_aggregates_match_plain_join(skewed, cramped):
    df = skewed.dropna()
    expected_df = df.join(df.groupBy("key").agg(F.sum("id").alias("total")), "key")
    assert_same_rows(
        records(skew.with_group_aggregates(df, ["key"], total=F.sum("id"))),
        records(expected_df),
    )


@pytest.mark.parametrize("named_keys", [3, 1000])
def test_lookup_broadcasts_by_byte_size_and_can_be_pruned_to_batch_keys(
    spark, table, monkeypatch, named_keys
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 50_000)
    monkeypatch.setattr(skew, "NAMED_KEYS", named_keys)
    assert skew.Lookup(table, ["key"]).fits
    large_lookup = skew.BucketedLookup(
        table.withColumn("value", repeat(lit("x"), 1000)), "key"
    )
    assert not large_lookup.whole.fits

    batch_df = spark.range(7).toDF("key")
    pruned_lookup = large_lookup.narrowed_to(batch_df)
    assert pruned_lookup.fits
    assert_same_rows(
        records(pruned_lookup.join(batch_df)),
        records(large_lookup.whole.join(batch_df)),
    )

    joined_df = large_lookup.buckets.join(batch_df.hint("merge"), "key", "left_semi")
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert not spark.catalog.listTables()


def test_connected_components_converges_on_chain_star_and_random_graphs(spark, cramped):
    rng = Random(3)
    chain = rng.sample(range(200), 200)
    edges = list(zip(chain, chain[1:])) + [(300, leaf) for leaf in range(301, 380)]
    edges += [(rng.randrange(400, 520), rng.randrange(400, 520)) for _ in range(70)]

    labels_df = connected_components(
        make_df(spark, "a bigint, b bigint", [dict(zip("ab", edge)) for edge in edges])
    )

    actual = {
        frozenset(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }
    assert actual == brute_force_components((a, b) for a, b in edges if a != b)


def test_clusters_link_records_by_email_phone_and_id(spark, cramped):
    rng = Random(4)
    users = []
    for _ in range(200):
        person_id = rng.choice([0, *rng.sample(range(300), 2)])
        number = rng.randrange(60)
        email = f"{rng.choice('pP')}{person_id}@post.example"
        phone = rng.choice(
            [None, "n/a", "٣", f"({number})", f"{number} ", f"0{number}"]
        )
        users.append(user(id=f"id{rng.randrange(400)}", email=email, phone=phone))
    assert_same_rows(
        records(cluster_identities(make_df(spark, schemas.USER_SCHEMA, users))),
        brute_force_clusters(users),
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_identity_clusters_match_brute_force_on_created_users(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = brute_force_clusters(stored(data_dir, "created_users"))
    assert_same_rows(records(identity_clusters(spark, data_dir)), expected)
