"""Predefined jobs that run each operator on a corpus directory.

Each returns a compact report, with digests in place of texts and token ids, so that two runs or two
versions of a corpus can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from rollcall.llm import bpe, credentials, personal_data, quality, toxicity
from rollcall.llm.chunks import TOKEN_ID_DTYPE, resolve_tokenizer_path
from rollcall.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from rollcall.llm.packing import plan_batches
from rollcall.llm.passages import find_repeated_passages
from rollcall.llm.stages import is_held_out, load_training_encoder, read_training_labels
from rollcall.llm.tables import read_corpus_table, read_documents
from rollcall.llm.token_store import TokenStore
from rollcall.llm.tokenizing import with_token_counts
from rollcall.llm.vector_search import PivotIndex, quantise
from rollcall.llm.words import SPACE
from rollcall.sources.scratch import materialize, new_scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics and evaluate each document against the base and current policies."""
    metrics = materialize(
        quality.compute_quality_metrics(_read_document_texts(spark, data_dir)),
        "quality-ledger",
    )
    return quality.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the base rules, plus all spans."""
    kinds = [rule.kind for rule in credentials.BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    findings = credentials.find_secrets(_read_document_texts(spark, data_dir))
    return _build_span_report(findings, kinds, base_spans, col("secrets"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.round_trip_documents(
        _read_document_texts(spark, data_dir), ranks
    ).select(
        "doc_id",
        _count_token_ids("round_trip.token_ids").alias("n_tokens"),
        sha2("round_trip.token_ids", 256).alias("ids_sha256"),
        sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 quantised embeddings by inner product for each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    queries = vectors.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return PivotIndex(vectors).search(queries, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 10
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, at 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicates(
        _read_document_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^{SPACE}]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM lowered WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the rest."""
    whitespace_pattern = rf"[{SPACE}]{{2,}}|[\x09-\x0D]"
    normalised_text = trim(regexp_replace("cleaned.text", whitespace_pattern, " "))
    return find_repeated_passages(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "cleaned.n_words",
        "cleaned.n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^{SPACE}]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, unnest([
        array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)
    ]) AS run
    FROM split
), judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM placed
), covered AS (
    SELECT doc_id, word, place,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model without the held-out labels, and score every document."""
    docs = _read_document_texts(spark, data_dir)
    model = toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store, then report their offsets, lengths and checksums."""
    store = TokenStore(spark, new_scratch_path(spark, "token-store"))
    store.write(
        _read_document_texts(spark, data_dir),
        load_training_encoder(spark, tokenizer_dir),
    )
    return store.read().select(
        "doc_id",
        "start",
        _count_token_ids("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and assign each sequence a bucket, a batch and a slot."""
    encoder = load_training_encoder(spark, tokenizer_dir)
    return plan_batches(
        with_token_counts(_read_document_texts(spark, data_dir), encoder)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the plain spans, plus all spans."""
    plain_spans = F.filter("personal_data", lambda span: span["plain"])
    findings = personal_data.find_personal_data(_read_document_texts(spark, data_dir))
    return _build_span_report(
        findings, list(personal_data.KINDS), plain_spans, col("personal_data")
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _count_token_ids(column_name: str) -> Column:
    return (octet_length(column_name) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def _build_span_report(
    found: DataFrame, kinds: list[str], base_spans: Column, all_spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return found.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )
