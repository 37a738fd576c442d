import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollcall.llm import vector_search
from rollcall.llm.vector_search import MAX_SCORE, PivotIndex, quantise


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(
        2
    )


def as_queries(vectors):
    return vectors.withColumnRenamed("vec_id", "query_id")


def brute_force_top_k(queries, rows, k):
    found = []
    for query_id, query in queries:
        scored = [
            (
                -max(
                    -MAX_SCORE,
                    min(sum(a * b for a, b in zip(query, vector)), MAX_SCORE),
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        best = enumerate(sorted(scored)[:k], 1)
        found += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in best]
    return sorted(found)


@pytest.fixture
def small_blocks(monkeypatch):
    limits = dict(
        SAMPLE_VECTORS=300, SHARD_NUMBERS=800, BLOCK_NUMBERS=200, ANNULUS_VECTORS=7
    )
    for name, value in limits.items():
        monkeypatch.setattr(vector_search, name, value)


def test_ties_copies_and_unequal_lengths_match_brute_force(spark, small_blocks):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (1000, 6)) * draw.integers(0, 4, (1000, 1))
    vectors[::3] = [9, 9, 0, 0, 0, 9]
    rows = list(zip(draw.permutation(1000).tolist(), vectors.tolist()))
    found = PivotIndex(table(spark, rows)).search(as_queries(table(spark, rows[:60])))
    assert sorted(map(tuple, found.collect())) == brute_force_top_k(rows[:60], rows, 10)


def test_clusters_let_queries_skip_most_shards(spark, small_blocks):
    draw = np.random.default_rng(2)
    vectors = 1000 * np.eye(8, dtype=int)[np.arange(1600) % 8] + draw.integers(
        -20, 21, (1600, 8)
    )
    rows = list(enumerate(vectors.tolist()))
    index = PivotIndex(table(spark, rows))
    queries = as_queries(table(spark, rows[:20]))
    assert sorted(map(tuple, index.search(queries, 5).collect())) == brute_force_top_k(
        rows[:20], rows, 5
    )
    shards = index.entries.select("shard").distinct().count()
    assert index.route(queries, 5).count() < 20 * shards / 3

    # Shards without visitors stay where they are, and the others are not copied for every block.
    assert (
        index.deal_blocks(index.route(queries.limit(1), 5))[1].count() < len(rows) / 3
    )
    _, copies = index.deal_blocks(index.route(as_queries(table(spark, rows)), 5))
    all_blocks = vectors.size / vector_search.BLOCK_NUMBERS
    assert copies.count() < all_blocks * len(rows) / 3


def test_odd_rows_have_their_defined_results(spark):
    usable = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 3]),
        (3, []),
        (4, [1, 2, 3]),
        (5, [0, 0]),
    ]
    usable += [
        (8, [2**31]),
        (9, [2**62, 1 - 2**62]),
        (10, [2**40, 2**40]),
        (11, [-(2**63)]),
    ]
    unusable = [(None, [1]), (6, None), (7, [1, None]), (4, [1, 2, 3]), (4, [0, 9])]
    clashing = {"score": lit("x"), "shard": lit("x")}
    vectors = table(spark, usable + unusable).withColumns(clashing)
    found = PivotIndex(vectors).search(as_queries(vectors))
    assert sorted(map(tuple, found.collect())) == brute_force_top_k(usable, usable, 10)


def test_an_empty_index_finds_nothing(spark):
    assert (
        PivotIndex(table(spark, []))
        .search(as_queries(table(spark, [(1, [1])])))
        .collect()
        == []
    )


def test_quantising_rounds_down_and_refuses_what_is_not_finite(spark):
    rows = [[0.5, -0.0001], [math.nan], [1.0, math.inf], [None, 1.0], None, []]
    vectors = spark.createDataFrame([(row,) for row in rows], "vector array<float>")
    quantised = [
        vector for (vector,) in vectors.select(quantise(col("vector"))).collect()
    ]
    assert quantised == [[512, -1], None, None, None, None, []]
