"""Tests for PII detection and redaction. All addresses and numbers, plain or obfuscated, are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import personal_data
from rollcall.llm.disguises import NormalisedText
from rollcall.llm.personal_data import detect_spans
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns

FRAGMENTS = [
    *"jo a.b _ @ . - + ( ) 0 1 25 256 4111 1111 4111111111111111 example.org 10.0.0.1".split(),
    *[
        " ",
        " at ",
        " dot ",
        "[at]",
        " (dot) ",
        "one",
        "two ",
        "plus ",
        "\u200b",
        "ﬁ",
        "７",
        "İ",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def passes_luhn(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def plain_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            "[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span(), True)
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(TEXTS)
def test_plain_spans_match_reference_regexes(text):
    spans = detect_spans(text)
    assert [span for span in spans if span.plain] == plain_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_normalised_offsets_map_to_source_in_order(text):
    normalised = NormalisedText(text)
    source_spans = [
        normalised.source_span(i, i + 1) for i in range(len(normalised.text))
    ]
    assert source_spans == sorted(source_spans)
    for character, (start, end) in zip(normalised.text, source_spans):
        assert text[start:end] == character or character in "@.+127fi"


@pytest.mark.parametrize(
    "kind, disguised",
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)mail.example(dot)org"),
        ("email", "jo at example dot com"),
        ("email", "jo.81 at mail.example.org"),
        ("email", "jo @ example.org"),
        ("email", "jo dot m dot li at example dot com"),
        ("email", "jo DOT li [at] example.org"),
        ("email", "jo point li arobase exemple point fr"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "jо@exаmple.\u200borg"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four one one one 1111 1111 １１１１"),
        ("card", "vier eins eins eins-1111-1111-1111"),
        ("phone", "plus one, two zero two, five five five, zero one four three"),
        ("phone", "two oh two, five five five, oh one four three"),
        ("phone", "null drei null zwei drei eins zwei fünf 000"),
        ("phone", "+١ ٢٠٢ ٥٥٥ ٠١٤٣"),
    ],
)
def test_detects_exact_span_of_obfuscated_pii(kind, disguised):
    prefix = "İﬁ\u200b 😀 seven: "
    spans = detect_spans(f"{prefix}{disguised}; thanks")
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), False)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org for more",
        "it is over. at example.org there is more",
        "we met at some point later, at one or two",
        "version 1.2.3 of 300.1.1.1 costs 1234 5678 9012 3456",
        "count with me: one two three four five six seven eight nine",
        "dos dos dos dos dos dos dos dos dos dos",
        "oh, order 2025550143 took two days",
        "Привет, это обычный текст.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert detect_spans(text) == []


def test_article_is_parsed_as_digit_only_among_spelled_out_digits():
    assert detect_spans("+33 1 99 00 12 34 un soir") == [("phone", 0, 17, True)]
    assert detect_spans("+33 un neuf neuf 00 12 34") == [("phone", 0, 25, False)]


def test_email_local_part_excludes_preceding_common_word():
    assert detect_spans("at some point jo at example dot com") == [
        ("email", 14, 35, False)
    ]


def test_detects_adjacent_identifiers():
    text = "+1 (202) 555-0143 4111111111111111 192.0.2.1"
    assert [span.kind for span in detect_spans(text)] == ["ip", "card", "phone"]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "0.", "+1(", "a@", "a.", " at a dot", "a dot a@a.", "one ", "７"],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    detect_spans(unit * 100_000 + " @ 1")
    assert time.process_time() - start_time < 10


def test_detection_and_redaction_handle_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "é " * 100_000 + "jo [at] example.org or 192.0.2.1"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    findings = personal_data.find_personal_data(docs).collect()
    assert [len(row.personal_data) for row in findings] == [0] * len(
        make_edge_case_rows()
    ) + [2]

    redacted_df = personal_data.redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in redacted_df.collect()] == [
        *make_edge_case_rows(),
        (30, "é " * 100_000 + "[EMAIL] or [IP]"),
    ]
    assert personal_data.find_personal_data(documents(spark, [])).collect() == []
