import logging
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import near_duplicates
from rollcall.llm.minhash import shingle_sets, signatures
from rollcall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from rollcall.operators import skew
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.results import brute_force_components


def shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(rows, shingle_size=5):
    doc_shingles = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if doc_shingles[a]
        and 100 * len(doc_shingles[a] & doc_shingles[b])
        >= 80 * len(doc_shingles[a] | doc_shingles[b])
    ]
    clusters = brute_force_components([*edges, *zip(doc_shingles, doc_shingles)])
    return {
        (doc_id, len(doc_shingles[doc_id]), min(ids), doc_id == min(ids))
        for ids in clusters
        for doc_id in ids
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"new{rng.random()}"
        ] * rng.randrange(2)
    return " ".join(words)


def count_confirmed_edges(caplog):
    return sum(
        record.args[0]
        for record in caplog.records
        if record.name == near_duplicates.log.name
    )


def test_shingle_set_sizes_match_brute_force():
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        "A b C d E a B c D e",
        "É é É é É é é",
    ]
    sizes = list(map(len, shingle_sets(pa.array(texts), 5)))
    assert sizes == [len(shingles(text, 5)) for text in texts]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**64 - 1, size=(100, size), dtype=np.uint64
    )
    full_signatures = signatures(list(hashes), 240)
    subset_signatures = signatures(list(hashes[:, size // 5 :]), 240)
    assert all(
        np.isin(signature, members).all()
        for signature, members in zip(full_signatures, hashes)
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.8, abs=0.015
    )


def test_clusters_match_brute_force_for_borderline_and_transitive_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rng = random.Random(3)
    texts = [
        apply_random_edits(random_text(1, 150), rng.randint(2, 9), rng)
        for _ in range(120)
    ]
    texts += [random_text(2, 60)] * 100 + [random_text(3, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
    texts += [
        random_text(4, 104),
        random_text(4, 84),
        random_text(5, 104),
        random_text(5, 83),
        "A  b",
        "a B",
        "",
        "",
        None,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    result = find_near_duplicates(documents(spark, rows)).collect()
    assert len(result) == len(rows) and set(map(tuple, result)) == brute_force_clusters(
        rows
    )


def test_edge_count_stays_linear_for_large_clusters(spark, caplog):
    rng = random.Random(4)
    duplicates = [
        random_text(1, 300),
        *(apply_random_edits(random_text(1, 300), 3, rng) for _ in range(400)),
    ]
    boilerplate = [
        f"{random_text(2, 100)} {random_text(seed, 16)}" for seed in range(10, 410)
    ]
    rows = list(enumerate(duplicates + boilerplate))
    with caplog.at_level(logging.INFO, near_duplicates.log.name):
        result = find_near_duplicates(
            documents(spark, rows), SimilarityConfig(shingle_words=4)
        )
    assert result.filter("kept").count() == 1 + len(boilerplate)
    assert 0 < count_confirmed_edges(caplog) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    duplicates = [(9, random_text(9, 39_000)), (10, "ONE")]
    docs = with_clashing_columns(documents(spark, make_edge_case_rows() + duplicates))
    deduplicated = drop_near_duplicates(docs.select(*reversed(docs.columns)))
    assert deduplicated.columns == docs.columns[::-1]
    rows = deduplicated.collect()
    assert sorted(row.doc_id or 0 for row in rows) == [-7, 0, 0, 1, 2, 3, 4, 5, 6, 8, 9]
    assert [row.text for row in rows if row.doc_id == 6] == [
        max(random_text(6, 70), random_text(66, 70))
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
