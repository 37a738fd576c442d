"""Text matches represented as spans of code point offsets, with an exclusive end."""

from collections.abc import Iterable, Sequence


def redact(text: str, spans: Iterable[Sequence]) -> str:
    """Replace each (kind, start, end) span with `[KIND]`, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
