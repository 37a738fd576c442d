"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import credentials
from rollcall.llm.automata import compile_patterns, trace_states
from rollcall.llm.credentials import BASE_RULES, RULES, compile_rules
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token Secret PASSWD api_key apikey AKIA ABCDEFGH1234 0123456789ab abc é 😀 ſecret".split(),
    *[
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        ".",
        "@",
        "://",
        "ghp_",
        "eyJa",
        "Bearer ",
        "xoxb-",
        "AIza",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
)


def base_spans(text):
    matches = [
        ("assign", match)
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in [
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ]:
        matches += [
            (kind, match)
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_base_rules_match_regex_reference(texts):
    assert compile_rules(BASE_RULES).scan(pa.array(texts)) == list(
        map(base_spans, texts)
    )


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_combined_scan_matches_individual_rules(texts):
    for text, spans in zip(texts, compile_rules(RULES).scan(pa.array(texts))):
        assert set(spans) == {
            (rule.kind, *match.span())
            for rule in RULES
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if re.fullmatch(rule.confirm or rule.pattern, match[0], re.ASCII)
        }


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("private_key", "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\nTUFERQ=="),
        ("url_password", "://admin:madeup@"),
        ("web_token", "eyJx.eyJy." + "Z" * 16),
        ("bearer", "Bearer " + "Z" * 32),
        ("github", "ghp_" + "Z" * 36),
        ("slack", "xoxb-" + "Z" * 20),
        ("stripe", "sk_live_" + "Z" * 24),
        ("google", "AIza" + "Z" * 35),
    ],
)
def test_detects_known_secret_formats(kind, secret):
    assert compile_rules(RULES).scan(pa.array([f"é {secret} x"])) == [
        [(kind, 2, 2 + len(secret))]
    ]


def test_short_values_are_not_rescanned_and_matches_do_not_span_documents():
    texts = ["secret=token: abcdefgh", "a" * 12, "a" * 12, "token", "=abcdefgh"]
    assert compile_rules(RULES).scan(pa.array(texts)) == [[]] * 5


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    simple_dfa, verbose_dfa = (
        compile_patterns([pattern], anchored=True)
        for pattern in ["[ab]*abb", "(a*|b+)*a(b{2}|bb)"]
    )
    assert len(simple_dfa.transitions) == 5
    assert np.array_equal(simple_dfa.transitions, verbose_dfa.transitions)


def test_trace_states_corrects_lanes_that_never_converge():
    transitions, accepts = compile_patterns(["(aaa)+"], anchored=True)
    states = trace_states(transitions, np.full(5000, ord("a"), np.uint16))
    assert np.array_equal(np.flatnonzero(accepts[states, 0]), np.arange(2, 5000, 3))


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anchored=True)


def test_scans_edge_case_documents_without_truncation(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "é" * 3_000_000 + " token" + " " * 2000 + "= " + "f" * 50_000),
    ]
    result = credentials.find_secrets(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert [
        (row.doc_id, list(map(tuple, row.secrets)), row.kept) for row in result
    ] == [(doc_id, base_spans(text or ""), "extra") for doc_id, text in rows]
    assert credentials.find_secrets(documents(spark, [])).collect() == []


def test_redaction_replaces_overlapping_secrets_once(spark):
    docs = documents(
        spark, [(1, f"é token = {'ab' * 20} end"), (2, None), (3, "clean")]
    )
    texts = [row.text for row in credentials.redact_secrets(docs).collect()]
    assert texts == ["é [ASSIGN] end", None, "clean"]
