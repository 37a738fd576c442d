import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import bpe, chunks, transducer
from rollcall.llm.automata import END_SYMBOL
from rollcall.llm.chunks import (
    SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    pack_ids,
    resolve_tokenizer_path,
)
from rollcall.llm.plans import RANKS_FILE
from rollcall.llm.utf8 import Utf8Stream
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = st.one_of(
    st.sampled_from(
        [*"the ing a aa 's 'll ' . ,! 12 é 東京 😀 <|endoftext|>".split(), " ", "  "]
    ),
    st.sampled_from("\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2029\u3000"),
    st.characters(exclude_categories=["Cs", "Cn"]),
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5)


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack(value):
    return np.frombuffer(value, TOKEN_ID_DTYPE).tolist()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BpeCodec(ranks)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_reference_encoding(ranks)


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected, texts):
    token_ids = codec.encode(pa.array(texts))
    assert list(map(unpack, token_ids.to_pylist())) == list(
        map(expected.encode_ordinary, texts)
    )
    assert codec.decode(token_ids).to_pylist() == texts


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", min_size=1),
)
def test_transducer_matches_tiktoken_for_any_merge_order(merged_tokens, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    token_ids = transducer.MergeTransducer(ranks).encode(text.encode())
    assert token_ids == make_reference_encoding(ranks).encode_ordinary(text)


def test_pretokenize_matches_tiktoken_across_code_points():
    # With these merges, the token ids show whether a character joins the preceding pre-token.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = byte_tokens + [
        prefix + byte_token for prefix in (b"a", b"1") for byte_token in byte_tokens
    ]
    encode = make_reference_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    ).encode_ordinary
    characters = [
        chr(code) for code in range(0x80, 0x40000) if not 0xD800 <= code < 0xE000
    ]
    for prefix in "a1":
        text = "\n".join(prefix + character for character in characters)
        is_merged = [
            token > 255 for token in encode(text) if token > 255 or token == ord(prefix)
        ]
        assert [
            piece != prefix for piece in bpe.pretokenize(text) if piece[0] == prefix
        ] == is_merged


def test_recently_assigned_unicode_letters_are_treated_as_symbols(codec, expected):
    text = "it\u088f's \U000323b0'll 4\U00011de0's"
    assert unpack(
        codec.encode(pa.array([text]))[0].as_py()
    ) == expected.encode_ordinary(text)


def test_lookahead_is_bounded_for_long_pretokens(ranks):
    encoder = transducer.MergeTransducer(ranks)
    for piece in [
        "a" * 50_000,
        "ha" * 25_000,
        "." * 50_000,
        random_text(1, 9000).replace(" ", ""),
    ]:
        encoder.encode(piece.encode())
    assert encoder.longest_lookahead() <= 2 * max(map(len, ranks))


def test_cache_eviction_does_not_change_token_ids(monkeypatch, ranks, expected):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 7)
    monkeypatch.setattr(chunks, "CACHE_BYTES", 100)
    small_cache_codec = bpe.BpeCodec(ranks)
    for text in [
        random_text(1, 200),
        random_text(2, 200).replace(" ", ""),
        random_text(1, 300),
    ]:
        assert unpack(
            small_cache_codec.encode(pa.array([text]))[0].as_py()
        ) == expected.encode_ordinary(text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_utf8_stream_matches_python_decoder_for_any_chunking(byte_chunks):
    stream = Utf8Stream()
    outputs = [
        stream.feed(np.array(chunk, np.uint16)).tolist()
        for chunk in [*byte_chunks, [END_SYMBOL]]
    ]
    assert outputs[-1].pop() == END_SYMBOL
    expected_text = b"".join(map(bytes, byte_chunks)).decode(errors="replace")
    assert "".join(bytes(chunk).decode() for chunk in outputs) == expected_text


def test_decoding_arbitrary_token_ids_matches_tiktoken(monkeypatch, codec, expected):
    monkeypatch.setattr(bpe, "IDS_PER_STEP", 7)
    rng = random.Random(1)
    sequences = [rng.choices(range(400), k=rng.randrange(12)) for _ in range(100)]
    assert codec.decode(pack_ids(sequences)).to_pylist() == list(
        map(expected.decode, sequences)
    )
    assert codec.decode(pack_ids([[4_000_000_000]])).to_pylist() == ["�"]


def test_edge_case_documents_round_trip(spark, ranks, expected):
    encoded = bpe.encode_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows())), ranks
    )
    decoded = bpe.decode_documents(encoded.drop("text"), ranks).collect()
    assert [(row.doc_id, row.text, unpack(row.token_ids)) for row in decoded] == [
        (doc_id, text or "", expected.encode_ordinary(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]


def test_handles_empty_input_and_null_token_ids(spark, ranks):
    assert bpe.round_trip_documents(documents(spark, []), ranks).collect() == []
    null_ids_df = spark.createDataFrame([(None,)], "token_ids binary")
    assert bpe.decode_documents(null_ids_df, ranks).first().text == ""
