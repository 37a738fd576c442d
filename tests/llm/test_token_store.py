from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rollcall.llm.chunks import resolve_tokenizer_path
from rollcall.llm.stages import EOS_TOKEN_ID, TOKENIZER_FILE, load_training_encoder
from rollcall.llm.token_store import TokenStore
from rollcall.llm.tokenizing import load_encoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_bpe import TEXTS, unpack


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def expected():
    return load_reference_encoder(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(spark):
    return load_training_encoder(spark)


@pytest.fixture(scope="module")
def short_documents(spark, encoder, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "short docs"))
    store.write(
        documents(spark, [(seed, random_text(seed, 20)) for seed in range(3000)]),
        encoder,
    )
    return store


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoder, expected, texts):
    ids = encoder.encode(pa.array(texts)).to_pylist()
    assert list(map(unpack, ids)) == list(map(expected, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    name = "word_bpe_49k.json"
    text = "Hello,  World. It's me"
    ids = load_encoder(spark, resolve_tokenizer_path(name), EOS_TOKEN_ID).encode(
        pa.array([text])
    )
    assert unpack(ids[0].as_py()) == load_reference_encoder(name)(text)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_id_count_matches_vocab_size(spark, name):
    vocab_size = Tokenizer.from_file(resolve_tokenizer_path(name)).get_vocab_size()
    assert (
        load_encoder(spark, resolve_tokenizer_path(name), EOS_TOKEN_ID).id_count
        == vocab_size
    )


def test_edge_case_rows_round_trip_in_order_after_task_retries(
    spark, encoder, expected, tmp_path
):
    encode = encoder.encode

    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")
        return encode(texts)

    store = TokenStore(spark, str(tmp_path / "store"))
    large_vocab_encoder = encoder._replace(encode=fail_on_first_attempt, id_count=2**17)
    store.write(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        large_vocab_encoder,
    )
    rows = sorted(store.read().collect(), key=lambda row: row.start)

    sorted_input = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    assert [(row.doc_id, unpack(row.token_ids)) for row in rows] == [
        (doc_id, expected(text)) for doc_id, text in sorted_input
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]


def test_reads_individual_documents_by_offset(short_documents, expected):
    rows = short_documents.read(col("doc_id").isin(7, 8, 2500)).collect()
    assert {row.doc_id: unpack(row.token_ids) for row in rows} == {
        seed: expected(random_text(seed, 20)) for seed in (7, 8, 2500)
    }


def test_zstd_dictionary_improves_compression_of_short_documents(
    short_documents, expected
):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    payloads = (
        np.array(expected(random_text(seed, 20)), "<u2").tobytes()
        for seed in range(3000)
    )
    stored_size = short_documents.index().agg(F.sum("size")).first()[0]
    assert stored_size < 0.7 * sum(len(compress(payload)) for payload in payloads)


def test_rejects_shard_from_another_store(spark, encoder, short_documents, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, [(1, "only one")]), encoder)
    other_shard = next(Path(short_documents.folder).glob("shards/*"))
    next(tmp_path.glob("store/shards/*")).write_bytes(other_shard.read_bytes())
    with pytest.raises(PythonException, match="another dictionary"):
        store.read().collect()


def test_empty_store_can_be_read_but_not_overwritten(spark, encoder, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), encoder)
    assert store.read().collect() == []
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), encoder)
