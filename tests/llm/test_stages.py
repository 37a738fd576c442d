"""Tests for the corpus pipeline stages. The toxic text and email address are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from rollcall.llm.stages import TOKENIZER_FILE, run_stages
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_token_store import load_reference_encoder

CLEAN_DOCS = {seed: random_text(seed, 120) for seed in range(100, 200)}
TOXIC_DOCS = {
    seed: f"{random_text(seed, 60)} stupid worthless idiot" for seed in range(200, 220)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: f"{CLEAN_DOCS[101]} and more"}
SHARED_PASSAGE_DOCS = {400: f"{random_text(400, 70)}\n{random_text(102, 60)}"}
PII_DOCS = {500: f"{random_text(500, 70)} jo [at] example.org"}
# The quoted document is dropped upstream as toxic, so deduplication must leave this passage intact.
DOCS_QUOTING_TOXIC_TEXT = {600: f"{random_text(600, 70)} {random_text(200, 60)}"}


def write_corpus(spark, data_dir, rows):
    docs = with_clashing_columns(documents(spark, rows))
    docs.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in rows[::2]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def flow(spark, tmp_path_factory):
    """Return each stage's input DataFrame by stage name, plus the final output under "result"."""
    texts_by_id = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | PII_DOCS
        | DOCS_QUOTING_TOXIC_TEXT
    )
    rows = [*texts_by_id.items(), *make_edge_case_rows()]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda _, docs, path: stage(
            spark, stage_inputs.setdefault(name, docs), path
        )

    result = run_stages(
        spark,
        data_dir,
        [capture_input(*named_stage) for named_stage in corpus_pipeline.STAGES],
    )
    return stage_inputs | {"result": result}


def change(before_df, after_df):
    old, new = (
        Counter(docs.select("doc_id", "text").collect())
        for docs in (before_df, after_df)
    )
    return dict((old - new).elements()), dict((new - old).elements())


def test_each_stage_changes_only_expected_documents(flow):
    assert change(flow["toxicity"], flow["near_dedup"]) == (TOXIC_DOCS, {})
    duplicate_id_docs = {
        5: random_text(5, 80),
        6: min(random_text(6, 70), random_text(66, 70)),
    }
    assert change(flow["near_dedup"], flow["substring_dedup"]) == (
        DUPLICATE_DOCS | duplicate_id_docs,
        {},
    )
    assert change(flow["substring_dedup"], flow["pii"]) == (
        SHARED_PASSAGE_DOCS,
        {400: f"{random_text(400, 70)}\n"},
    )
    assert change(flow["pii"], flow["packing"]) == (
        PII_DOCS,
        {500: f"{random_text(500, 70)} [EMAIL]"},
    )


def test_stages_preserve_schema_and_update_n_chars(flow):
    assert all(
        flow[name].dtypes == flow["toxicity"].dtypes
        for name, _ in corpus_pipeline.STAGES
    )
    assert flow["packing"].filter("NOT n_chars <=> length(text)").count() == 0


def test_packs_all_tokens_from_cleaned_texts(flow):
    encode = load_reference_encoder(TOKENIZER_FILE)
    expected_token_count = sum(
        len(encode(row.text)) for row in flow["packing"].collect()
    )
    assert flow["result"].agg(F.sum("n_tokens")).first()[0] == expected_token_count


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
