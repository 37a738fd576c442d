"""Pipeline stages that turn raw documents into training batches.

Each stage takes the session, the previous stage's output and the corpus directory. All but the
last preserve their input columns, regardless of name. Texts are never truncated, and empty input
produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from rollcall.llm import near_duplicates, packing, passages, personal_data, toxicity
from rollcall.llm.chunks import resolve_tokenizer_path
from rollcall.llm.tables import read_corpus_table, read_documents
from rollcall.llm.tokenizing import Encoder, load_encoder, with_token_counts
from rollcall.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the corpus in order, materializing each result as Parquet."""
    docs = read_documents(spark, data_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on `docs` and drop the documents it flags as toxic.

    Scores depend only on the text, so null ids and duplicate rows get no special handling. Null
    text is treated as empty.
    """
    model = toxicity.train_toxicity(docs, read_training_labels(spark, data_dir))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates.

    Rows with no words or a null id are always kept. Among rows with the same id, only the one with
    the lexicographically greatest text is kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove each long passage from all but the first document containing it; update `n_chars`.

    Documents that lose all their words are dropped. Rows with null or empty text or a null id are
    unchanged. Rows with the same id are not deduplicated against each other.
    """
    return _update_char_counts(passages.remove_repeated_passages(docs))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace addresses and numbers, even if obfuscated, with their PII type; update `n_chars`.

    All rows are kept, including duplicates and rows with a null id. Null text stays null.
    """
    return _update_char_counts(personal_data.redact_personal_data(docs))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each resulting sequence to a batch.

    All rows are packed, including duplicates and rows with a null id. Null or empty text becomes a
    single EOS token, and long text is split into multiple sequences.
    """
    return packing.plan_batches(with_token_counts(docs, load_training_encoder(spark)))


def is_held_out() -> Column:
    """Flag a fixed 20% holdout of ids, whose labels are used for evaluation and never training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def load_training_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    return load_encoder(
        spark, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
