"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after `disguises` has normalised it. Spans found in the
normalised text are mapped back, so all offsets refer to the original text and redaction removes the
entire obfuscated value. No shuffle is needed, and runtime is linear in the text length.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rollcall.llm.batches import rewrite_texts, with_arrow_column
from rollcall.llm.disguises import NormalisedText
from rollcall.llm.spans import redact

KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "plain": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A detected PII span. `plain` is true if a base pattern matched it in the raw text."""

    kind: str
    start: int
    end: int
    plain: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `personal_data`, an array of spans (kind, start, end, plain) sorted by kind, then start.

    Offsets are in code points. Each row is scanned in full and independently, regardless of its id.
    Null or empty text has no spans. An existing `personal_data` column is replaced, and all other
    columns are preserved.
    """
    return with_arrow_column(
        docs,
        "personal_data",
        lambda texts: pa.array(
            [detect_spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        ),
        "array<struct<kind: string, start: bigint, end: bigint, plain: boolean>>",
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`. Null text stays null."""
    return rewrite_texts(
        docs,
        lambda texts: (redact(text, detect_spans(text)) for text in texts.to_pylist()),
    )


def detect_spans(text: str) -> list[Span]:
    """Return the plain spans in a text, plus any other spans that add coverage for their kind."""
    spans = [Span(*match, plain=True) for match in _matches(text, _BASE_DETECTORS)]
    normalised = NormalisedText(text)
    detectors = (
        _SHAPE_DETECTORS
        if normalised.text is text
        else _BASE_DETECTORS + _SHAPE_DETECTORS
    )
    spans += [
        Span(kind, *normalised.source_span(start, end), plain=False)
        for kind, start, end in _matches(normalised.text, detectors)
    ]
    if normalised.text is not text:
        spans += _find_spelled_phones(normalised)

    coverage = {kind: bytearray(len(text)) for kind in {span.kind for span in spans}}
    deduplicated = []
    for span in spans:
        if coverage[span.kind].find(0, span.start, span.end) >= 0:
            coverage[span.kind][span.start : span.end] = b"\1" * (span.end - span.start)
            deduplicated.append(span)
    return sorted(
        deduplicated, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


class _Detector(NamedTuple):
    kind: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool] = bool


def _matches(
    text: str, detectors: Sequence[_Detector]
) -> Iterator[tuple[str, int, int]]:
    if not _DIGIT_OR_AT.search(text):
        return
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spelled_phones(normalised: NormalisedText) -> Iterator[Span]:
    """Yield local phone numbers that were mostly spelled out in the original text.

    Other digit sequences without a country code are skipped, as they could be any number.
    """
    for kind, start, end in _matches(normalised.text, [_LOCAL_PHONE]):
        source_start, source_end = normalised.source_span(start, end)
        if source_end - source_start >= 2 * (end - start):
            yield Span(kind, source_start, source_end, plain=False)


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(luhn_doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _is_local_phone(found: str) -> bool:
    """Validate a local phone number, rejecting sequential or repetitive digits and card numbers."""
    digits = "".join(filter(str.isdigit, found))
    is_trivial_sequence = digits in "01234567890 09876543210" or len(set(digits)) < 3
    return _is_phone(digits) and not is_trivial_sequence and not _is_card(digits)


_DIGIT_OR_AT = re.compile("[0-9@]")
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_FOUR_DIGITS = "[0-9]{4}"
_GROUPED_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent backtracking
# and rescanning from every position in a long run of letters or digits.
_BASE_DETECTORS = (
    _Detector(
        "email",
        regex.compile(
            rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++"
        ),
    ),
    _Detector("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    _Detector("card", _GROUPED_DIGITS, _is_card),
    _Detector("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
)

# A greedy base pattern can consume a following number and then fail validation. These patterns
# match the common digit groupings, so they stop at the right boundary.
_SHAPE_DETECTORS = (
    _Detector(
        "card",
        re.compile(
            rf"\b{_FOUR_DIGITS}([\x20-]?){_FOUR_DIGITS}\1{_FOUR_DIGITS}\1{_FOUR_DIGITS}\b"
        ),
        _is_card,
    ),
    _Detector(
        "phone",
        re.compile(r"(?:\+[0-9]{1,3}\x20?)?\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}\b"),
    ),
)

_LOCAL_PHONE = _Detector("phone", _GROUPED_DIGITS, _is_local_phone)
