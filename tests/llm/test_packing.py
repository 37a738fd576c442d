import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollcall.llm.chunks import TOKEN_ID_DTYPE
from rollcall.llm.packing import (
    BatchLimits,
    find_optimal_boundaries,
    build_batches,
    plan_batches,
)

SHAPE = BatchLimits(max_length=64, buckets=4, token_budget=256)
TOKEN_COUNT_SCHEMA = "doc_id bigint, n_tokens bigint"


def padded_size(histogram, boundaries):
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1),
    st.integers(1, 4),
)
def test_bucket_boundaries_minimise_padding(histogram, num_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T
    boundaries = find_optimal_boundaries(lengths, counts, num_buckets)
    candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, lengths[-1]]) for candidate in candidates
    )


def test_plan_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.choice([17, rng.randint(1, 200)])) for doc_id in range(600)]
    rows += [
        (None, 5),
        (None, 5),
        (700, 64),
        (700, 64),
        (701, None),
        (702, 0),
        (703, 100_000),
    ]
    clashing_columns = {"bucket": lit("x"), "piece": lit(1)}
    docs = spark.createDataFrame(rows, TOKEN_COUNT_SCHEMA).withColumns(clashing_columns)
    plan = plan_batches(docs, SHAPE).collect()

    assert Counter(row[:4] for row in plan) == Counter(
        (doc_id, start // 64, start, min(64, count - start))
        for doc_id, count in rows
        for start in range(0, count or 0, 64)
    )
    histogram = Counter(row.n_tokens for row in plan)
    boundaries = find_optimal_boundaries(
        *np.array(sorted(histogram.items())).T, SHAPE.buckets
    )
    assert sum(row.padded_length for row in plan) == padded_size(histogram, boundaries)

    slots_by_batch = defaultdict(list)
    for row in plan:
        assert row.n_tokens <= row.padded_length == boundaries[row.bucket]
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    partial_batch_counts = Counter()
    for (_, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 256
        partial_batch_counts[length] += (len(slots) + 1) * length <= 256
    assert max(partial_batch_counts.values()) <= 1

    assert Counter(plan_batches(docs.repartition(3), SHAPE).collect()) == Counter(plan)


def test_token_ids_round_trip_through_padded_batches(spark):
    ids_by_doc = {doc_id: list(range(doc_id, 8 * doc_id)) for doc_id in range(1, 30)}
    rows = [
        (doc_id, np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for doc_id, ids in ids_by_doc.items()
    ]
    docs = spark.createDataFrame([*rows, (40, None)], "doc_id bigint, token_ids binary")

    pieces = []
    for batch in build_batches(docs, pad_id=70_000, shape=SHAPE).collect():
        matrix = np.frombuffer(batch.token_ids, TOKEN_ID_DTYPE).reshape(
            -1, batch.padded_length
        )
        for (doc_id, piece, length), row in zip(
            batch.sequences, matrix.tolist(), strict=True
        ):
            assert set(row[length:]) <= {70_000}
            pieces.append((doc_id, piece, row[:length]))
    restored = defaultdict(list)
    for doc_id, _, ids in sorted(pieces):
        restored[doc_id] += ids
    assert restored == ids_by_doc


def test_empty_input_produces_no_batches(spark):
    assert plan_batches(spark.createDataFrame([], TOKEN_COUNT_SCHEMA)).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError):
        plan_batches(
            spark.createDataFrame([], TOKEN_COUNT_SCHEMA), BatchLimits(100, 4, 99)
        )
