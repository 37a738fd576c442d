"""Wrap a Hugging Face `tokenizers` tokenizer as an Arrow kernel for use in Spark tasks."""

import hashlib
import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rollcall.llm.batches import byte_lengths, broadcast_factory, with_arrow_column
from rollcall.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder, find_safe_splits, pack_ids

# The library returns a large object per input, so encode in batches to limit memory use.
_ENCODE_BATCH_SIZE = 2048


class Encoder(NamedTuple):
    """A tokenizer whose `encode` maps an Arrow array of texts to EOS-terminated token ids."""

    encode: Callable[[pa.Array], pa.Array]
    id_count: int
    sha256: str


def load_encoder(spark: SparkSession, path: str, eos_token_id: int) -> Encoder:
    """Load and broadcast a tokenizer file, so executors do not need a local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    vocab_size = 1 + max(
        eos_token_id, *Tokenizer.from_str(definition).get_vocab().values()
    )
    get_encode_fn = broadcast_factory(spark, _build_encode_fn, definition)
    eos_bytes = np.array([eos_token_id], TOKEN_ID_DTYPE).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(get_encode_fn()(texts), eos_bytes, b"")

    return Encoder(encode, vocab_size, hashlib.sha256(definition.encode()).hexdigest())


def with_token_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add or replace `token_ids`. Null text is encoded as just the EOS token."""
    return with_arrow_column(docs, "token_ids", encoder.encode, "binary")


def with_token_counts(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add or replace `n_tokens`, which includes the EOS token."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            byte_lengths(encoder.encode(texts)) // TOKEN_ID_DTYPE.itemsize, pa.int64()
        )

    return with_arrow_column(docs, "n_tokens", count_tokens, "bigint")


def _build_encode_fn(definition: str) -> Callable[[pa.Array], pa.Array]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        ids = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            ids += [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return ids

    if _supports_chunked_encoding(json.loads(definition)):
        return ChunkEncoder(encode)
    return lambda texts: pack_ids(encode(texts.to_pylist()))


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether text can be encoded in independent chunks at byte-level BPE split points."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or len(find_safe_splits(np.frombuffer(token["content"].encode(), np.uint8)))
            for token in config["added_tokens"]
        )
    )
