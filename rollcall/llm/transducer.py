"""Byte-pair encoding as a lazily determinized finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for each adjacent
pair of tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
A nondeterministic transducer can therefore hypothesize where each token ends and check it against
only the previous token. A deterministic state is the set of active hypotheses. Tokens are emitted
as soon as all hypotheses agree on them, after a lookahead that depends only on the vocabulary.
"""

from collections.abc import Mapping
from math import inf
from os.path import commonprefix

# Once this many transitions are cached, all states are evicted and rebuilt on demand.
MAX_TRANSITIONS = 250_000

Tokens = tuple[int, ...]
# The pending (not yet emitted) tokens, and the bytes of the partial token being read.
Hypothesis = tuple[Tokens, bytes]

_INITIAL_HYPOTHESES: tuple[Hypothesis, ...] = (((), b""),)


class MergeTransducer:
    """Encodes bytes from left to right, with one transition per byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._guesses: list[tuple[Hypothesis, ...]] = []
        self._numbers: dict[bytes, int] = {}
        self._transitions: dict[int, tuple[int, Tokens]] = {}
        self._neighbours: dict[Tokens, bool] = {}
        self._state_of(_INITIAL_HYPOTHESES)

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one piece of pre-tokenized text."""
        if (token_id := self._ranks.get(piece)) is not None:
            return [token_id]
        get_transition = self._transitions.get
        state = 0
        tokens = []
        for byte in piece:
            state, emitted = get_transition(state << 8 | byte) or self._add_transition(
                state, byte
            )
            tokens += emitted
        tokens += self._guesses[state][-1][0]
        return tokens

    def longest_lookahead(self) -> int:
        """Return the maximum number of bytes read but not yet emitted in any cached state."""
        return max(map(len, self._numbers))

    def _add_transition(self, state: int, byte: int) -> tuple[int, Tokens]:
        if len(self._transitions) >= MAX_TRANSITIONS:
            state = self._forget_all_but(state)
        hypotheses, completed, symbol = [], None, bytes([byte])
        for pending, partial in self._guesses[state]:
            partial += symbol
            if partial in self._beginnings:
                hypotheses.append((pending, partial))
            token = None if completed else self._ranks.get(partial)
            if token is not None and self._survives_merging((*pending[-1:], token)):
                completed = (*pending, token)
        # Exactly one hypothesis ends a token here. It goes last and is used if the piece ends.
        hypotheses.append((completed, b""))

        if emitted := commonprefix([pending for pending, _ in hypotheses]):
            hypotheses = [
                (pending[len(emitted) :], partial) for pending, partial in hypotheses
            ]
        transition = self._transitions[state << 8 | byte] = (
            self._state_of(tuple(hypotheses)),
            emitted,
        )
        return transition

    def _state_of(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or create a state id, keyed by the pending bytes, which determine the hypotheses."""
        pending_bytes = b"".join(
            [self._spellings[token] for token in hypotheses[-1][0]]
        )
        state = self._numbers.setdefault(pending_bytes, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(hypotheses)
        return state

    def _forget_all_but(self, state: int) -> int:
        hypotheses = self._guesses[state]
        for cache in (
            self._guesses,
            self._numbers,
            self._transitions,
            self._neighbours,
        ):
            cache.clear()
        self._state_of(_INITIAL_HYPOTHESES)
        return self._state_of(hypotheses)

    def _survives_merging(self, tokens: Tokens) -> bool:
        """Return whether BPE encodes the bytes of a token or token pair as those same tokens."""
        if (is_valid := self._neighbours.get(tokens)) is None:
            token_bytes = [self._spellings[token] for token in tokens]
            is_valid = self._neighbours[tokens] = (
                self._merged(b"".join(token_bytes)) == token_bytes
            )
        return is_valid

    def _merged(self, data: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        parts = [data[index : index + 1] for index in range(len(data))]
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, inf) for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
        return parts
