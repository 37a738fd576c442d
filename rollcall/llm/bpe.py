"""Byte-level BPE encoding and decoding of documents, without a shuffle.

The vocabulary is a file of base64 tokens and their ranks. There are no special tokens. Token ids
are stored as one binary value per document (see `chunks.TOKEN_ID_DTYPE`). Letter and digit classes
follow Unicode 16.0, as in tiktoken, so that both produce the same ids for any text.

Each row is processed in full and independently, regardless of its id. Null texts and null token ids
are treated as empty. Output columns overwrite columns of the same name; all others are preserved.
"""

import base64
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from rollcall.llm.automata import END_SYMBOL
from rollcall.llm.batches import (
    to_binary_array,
    broadcast_factory,
    get_bytes_and_offsets,
    with_arrow_column,
)
from rollcall.llm.chunks import SPLIT_PATTERN, TOKEN_ID_DTYPE, ChunkEncoder
from rollcall.llm.transducer import MergeTransducer
from rollcall.llm.utf8 import Utf8Stream

# Number of ids decoded per step. A step may end in the middle of a character or document.
IDS_PER_STEP = 200_000

# Code points assigned after Unicode 16.0: letters first, then digits.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
    """
_POST_UNICODE_16_RANGES = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_CODE_POINTS
)
_POST_UNICODE_16_CHARACTER = regex.compile(f"[{_POST_UNICODE_16_RANGES}]")
_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as vocab_file:
        entries = (line.split() for line in vocab_file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


def pretokenize(text: str) -> list[str]:
    """Split `text` into BPE pre-tokens, treating characters newer than Unicode 16.0 as symbols."""
    if text.isascii():
        return _PRETOKEN_PATTERN.findall(text)
    matches = _PRETOKEN_PATTERN.finditer(_POST_UNICODE_16_CHARACTER.sub("#", text))
    return [text[match.start() : match.end()] for match in matches]


def encode_documents(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode `text` into a `token_ids` column."""
    get_codec = _broadcast_codec(df, ranks)
    return with_arrow_column(
        df, "token_ids", lambda texts: get_codec().encode(texts), "binary"
    )


def decode_documents(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a `text` column. Unknown ids and invalid UTF-8 become U+FFFD."""
    get_codec = _broadcast_codec(df, ranks)
    ids = coalesce("token_ids", lit(b""))
    return with_arrow_column(
        df, "text", lambda values: get_codec().decode(values), "string", ids
    )


def round_trip_documents(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a `round_trip` struct with each text's `token_ids` and the text `decoded` from them."""
    get_codec = _broadcast_codec(df, ranks)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["token_ids", "decoded"]
        )

    return with_arrow_column(
        df, "round_trip", round_trip, "token_ids binary, decoded string"
    )


class BpeCodec:
    """Encodes Arrow string arrays to packed token ids and decodes them back."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._transducer = MergeTransducer(ranks)
        self.encode = ChunkEncoder(lambda chunks: list(map(self._encode_chunk, chunks)))

        self._unknown_id = max(ranks.values()) + 1
        self._end_id = self._unknown_id + 1
        symbols = [list("\N{REPLACEMENT CHARACTER}".encode())] * self._end_id + [
            [END_SYMBOL]
        ]
        for token, rank in ranks.items():
            symbols[rank] = list(token)
        self._symbols = pa.array(symbols, pa.list_(pa.uint16()))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(f"Token ids take {TOKEN_ID_DTYPE.itemsize} bytes each")
        clipped_ids = np.minimum(data.view(TOKEN_ID_DTYPE), self._unknown_id)
        ids = np.insert(
            clipped_ids, offsets[1:] // TOKEN_ID_DTYPE.itemsize, self._end_id
        )

        stream = Utf8Stream()
        id_batches = np.split(ids, range(IDS_PER_STEP, len(ids), IDS_PER_STEP))
        symbols = np.concatenate(
            [
                stream.feed(self._symbols.take(batch).flatten().to_numpy())
                for batch in id_batches
            ]
        )
        ends = np.flatnonzero(symbols == END_SYMBOL) - np.arange(len(packed_ids))
        texts = to_binary_array(
            symbols[symbols != END_SYMBOL].astype(np.uint8), np.append(0, ends)
        )
        return texts.view(pa.string())

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for pretoken in pretokenize(chunk):
            ids += self._transducer.encode(pretoken.encode())
        return ids


def _broadcast_codec(
    rows: DataFrame, ranks: Mapping[bytes, int]
) -> Callable[[], BpeCodec]:
    return broadcast_factory(rows.sparkSession, BpeCodec, dict(ranks))
