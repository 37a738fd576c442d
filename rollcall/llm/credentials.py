"""Secret detection using a single DFA compiled from all rules.

The combined DFA scans each byte once, from right to left, so its state identifies the rules with a
match starting at that byte. Only those rare positions are rescanned forwards to find the end of the
longest match. No shuffle is required.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.automata import END_SYMBOL, compile_patterns, trace_states
from rollcall.llm.batches import get_bytes_and_offsets, rewrite_texts, with_arrow_column
from rollcall.llm.spans import redact


class Rule(NamedTuple):
    """A detection rule that reports non-overlapping, leftmost-longest matches of `pattern`.

    If `confirm` is set, a match that does not also fully match it is consumed but not reported.
    """

    kind: str
    pattern: str
    confirm: str | None = None


def build_token_rule(kind: str, prefix: str, charset: str, min_length: int) -> Rule:
    """Build a rule matching `prefix` followed by at least `min_length` characters from `charset`.

    Length is checked only in `confirm`, because counted repetition multiplies the scan's states.
    """
    return Rule(kind, f"{prefix}[{charset}]+", f"{prefix}[{charset}]{{{min_length},}}")


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

BASE_RULES = (
    build_token_rule("assign", _ASSIGNMENT, "A-Za-z0-9+/_.=-", 6),
    build_token_rule("access", "AKIA", "A-Z0-9", 16),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the documented formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(\r?\n[A-Za-z0-9+/=]+)*"),
    Rule("url_password", r"://[A-Za-z0-9._~%-]+:[A-Za-z0-9._~%!$&*+=-]+@"),
    build_token_rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.", r"\w-", 16),
    build_token_rule("bearer", r"Bearer\x20", "A-Za-z0-9+/_.=-", 32),
    build_token_rule("github", "gh[oprsu]_", "A-Za-z0-9", 36),
    build_token_rule("slack", "xox[abprs]-", "A-Za-z0-9-", 20),
    build_token_rule("stripe", "[rs]k_live_", "A-Za-z0-9", 24),
    build_token_rule("google", "AIza", r"\w-", 35),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `secrets` column of (kind, start, end) spans, sorted by start and then rule order.

    Offsets are in code points. Each row is scanned in full and independently, regardless of its id.
    Null or empty text yields no spans. An existing `secrets` column is overwritten; all other
    columns are preserved.
    """
    scanner = compile_rules(tuple(rules))
    return with_arrow_column(
        df,
        "secrets",
        lambda texts: pa.array(scanner.scan(texts), _SPANS_TYPE),
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact_secrets(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret in `text` with its kind in brackets, preserving nulls."""
    scanner = compile_rules(tuple(rules))
    return rewrite_texts(
        df, lambda texts: map(redact, texts.to_pylist(), scanner.scan(texts))
    )


class SecretScanner:
    """Scans text for secrets using DFA transition tables compiled from a set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [rule.pattern for rule in rules]
        confirm_patterns = [rule.confirm or rule.pattern for rule in rules]
        self.kinds = [rule.kind for rule in rules]
        self.starts = compile_patterns(patterns, anchored=False, backwards=True)
        self.ends = compile_patterns(patterns + confirm_patterns, anchored=True)

        # Live states: whether each state of `ends` can reach an accepting state for each rule.
        self.hopeful = self.ends.accepts[:, : len(rules)].copy()
        while (
            newly_live := self.hopeful[self.ends.transitions].any(axis=1)
            & ~self.hopeful
        ).any():
            self.hopeful |= newly_live

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans found in each text, with offsets in code points."""
        data, offsets = get_bytes_and_offsets(texts)
        symbols = np.insert(data.astype(np.uint16), offsets[1:], END_SYMBOL)
        rule_ids, starts, ends = self._matches(symbols).T

        text_starts = offsets[:-1] + np.arange(len(texts))
        rows = np.searchsorted(text_starts, starts, "right") - 1
        continuations = np.flatnonzero((symbols & 0xC0) == 0x80)
        byte_offsets = np.array([text_starts[rows], starts, ends])
        row_starts, starts, ends = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )

        spans = [[] for _ in range(len(texts))]
        for row, rule_id, start, end in zip(
            rows, rule_ids, starts - row_starts, ends - row_starts
        ):
            spans[row].append((self.kinds[rule_id], int(start), int(end)))
        return spans

    def _matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return one (rule index, start, end) row per confirmed match, with offsets in bytes."""
        states = trace_states(self.starts.transitions, symbols[::-1])[::-1]
        hits = np.flatnonzero(self.starts.accepts.any(axis=1)[states])
        hit_indices, rule_ids = np.nonzero(self.starts.accepts[states[hits]])

        matches, last_end = [], [0] * len(self.kinds)
        for start, rule_id in zip(hits[hit_indices].tolist(), rule_ids.tolist()):
            if start >= last_end[rule_id]:
                last_end[rule_id], confirmed = self._longest_match(
                    symbols, start, rule_id
                )
                if confirmed:
                    matches.append((rule_id, start, last_end[rule_id]))
        return np.array(matches, np.int64).reshape(-1, 3)

    def _longest_match(
        self, symbols: np.ndarray, position: int, rule_id: int
    ) -> tuple[int, bool]:
        transitions, accepts = self.ends
        state, longest = 0, (position, False)
        while self.hopeful[state, rule_id]:
            if accepts[state, rule_id]:
                longest = position, accepts[state, len(self.kinds) + rule_id]
            state = transitions[state, symbols[position]]
            position += 1
        return longest


@cache
def compile_rules(rules: tuple[Rule, ...]) -> SecretScanner:
    return SecretScanner(rules)
