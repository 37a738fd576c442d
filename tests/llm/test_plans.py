"""Validate each plan on a full corpus against reference SQL, tokenizer libraries or held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import bpe, plans
from rollcall.llm.chunks import TOKEN_ID_DTYPE, resolve_tokenizer_path
from rollcall.llm.stages import TOKENIZER_FILE
from rollcall.sources.dataset import table_path
from tests.llm import (
    test_bpe,
    test_credentials,
    test_personal_data,
    test_quality,
    test_token_store,
)
from tests.results import assert_same_rows, records, stored


@pytest.fixture(scope="module")
def texts(small_data):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in stored(small_data, "documents"))
    )


def collect_by_id(df, *columns):
    return {
        doc_id: tuple(values)
        for doc_id, *values in df.select("doc_id", *columns).collect()
    }


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.nearest_vectors, plans.NEAREST_VECTORS_SQL),
        (plans.near_duplicate_groups, plans.NEAR_DUPLICATE_GROUPS_SQL),
        (plans.repeated_passages, plans.REPEATED_PASSAGES_SQL),
    ],
    ids=["vectors", "near-duplicates", "passages"],
)
def test_plans_match_reference_sql(spark, small_data, plan, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(small_data, name)}'"
            )
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(records(plan(spark, small_data)), expected)


def test_quality_verdicts(spark, small_data, texts):
    verdicts_df = plans.quality_verdicts(spark, small_data)
    actual = collect_by_id(verdicts_df, *test_quality.MEASUREMENTS, "base_failed")
    expected_metrics = {
        doc_id: test_quality.compute_reference_metrics(text)
        for doc_id, text in texts.items()
    }
    assert actual == {
        doc_id: (*counts, counts[0] < 50 or 2 * counts[-1] > counts[0])
        for doc_id, counts in expected_metrics.items()
    }


@pytest.mark.parametrize(
    "plan, search, kinds",
    [
        (plans.secret_findings, test_credentials.base_spans, "assign access hex"),
        (
            plans.personal_data_findings,
            test_personal_data.plain_spans,
            "email ip card phone",
        ),
    ],
)
def test_findings_match_reference_detectors(
    spark, small_data, texts, plan, search, kinds
):
    def summarise_spans(spans):
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds.split()]
        return (*counts, sha256(serialised.encode()).hexdigest())

    actual = collect_by_id(
        plan(spark, small_data), *(f"n_{kind}" for kind in kinds.split()), "base_sha256"
    )
    assert actual == {
        doc_id: summarise_spans(search(text)) for doc_id, text in texts.items()
    }


def test_bpe_round_trip(spark, small_data, texts):
    encode = test_bpe.make_reference_encoding(
        bpe.read_ranks(resolve_tokenizer_path(plans.RANKS_FILE))
    ).encode_ordinary
    report_df = plans.bpe_round_trip(spark, small_data)
    actual = collect_by_id(report_df, "n_tokens", "ids_sha256", "decoded_sha256")
    assert actual == {
        doc_id: (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), map(encode, texts.values()))
    }


def test_stored_and_packed_tokens(spark, small_data, texts):
    ids_by_doc = dict(
        zip(
            texts,
            map(
                test_token_store.load_reference_encoder(TOKENIZER_FILE), texts.values()
            ),
        )
    )
    offsets = np.cumsum([0, *map(len, ids_by_doc.values())])
    assert collect_by_id(
        plans.stored_token_ids(spark, small_data), "start", "n_tokens", "ids_crc32"
    ) == {
        doc_id: (start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), start in zip(ids_by_doc.items(), offsets)
    }
    token_counts_df = (
        plans.packed_sequences(spark, small_data)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }


def test_toxicity_f1_meets_threshold_on_held_out_documents(spark, medium_data):
    labels = {row["doc_id"]: row["toxic"] for row in stored(medium_data, "labels")}
    rows = plans.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    y_pred, y_true = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    ).T
    assert 2 * (y_pred @ y_true) / (y_pred.sum() + y_true.sum()) >= 0.85
