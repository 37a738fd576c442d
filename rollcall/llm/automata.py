"""Byte-level deterministic finite automata (DFAs), compiled from regexes and run with NumPy."""

import re
from collections.abc import Iterable, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# The alphabet is the 256 byte values plus an end-of-text sentinel that no pattern matches.
END_SYMBOL = 256
ALPHABET_SIZE = 257

_LANE_LENGTH = 512


class Automaton(NamedTuple):
    """A DFA with `transitions[state, symbol]`, `accepts[state, pattern]` and start state 0."""

    transitions: np.ndarray
    accepts: np.ndarray


def compile_patterns(
    patterns: Sequence[str], *, anchored: bool, backwards: bool = False
) -> Automaton:
    """Compile `patterns` into a single minimal DFA.

    Patterns match UTF-8 bytes. They may use literals, character classes, groups, `(?i:...)`,
    alternation and greedy quantifiers; anything else raises ValueError. Unless `anchored`, a match
    may begin anywhere. With `backwards`, the DFA expects the input bytes in reverse order.
    """
    nfa = _Nfa(backwards)
    start = nfa.add_state()
    final_states = []
    for pattern in patterns:
        parsed = syntax.parse(pattern.encode())
        if parsed.getwidth()[0] == 0:
            raise ValueError(f"{pattern!r} matches the empty text")
        final_states.append(nfa.add_sequence(parsed, start, parsed.state.flags))
    if not anchored:
        nfa.steps[start].append((frozenset(range(ALPHABET_SIZE)), start))
    return _determinise(nfa, start, final_states)


def trace_states(transitions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the DFA state after each symbol.

    The input is split into vectorized lanes, each run speculatively from the start state. A lane
    whose actual initial state differs is then recomputed until both runs converge. This typically
    takes a few symbols, and one extra pass in the worst case.
    """
    count = len(symbols)
    columns = (
        np.pad(symbols, (0, -count % _LANE_LENGTH)).reshape(-1, _LANE_LENGTH).T.copy()
    )
    lane_states = np.empty(columns.shape, np.int32)
    current = np.zeros(columns.shape[1], np.int32)
    for step, column in enumerate(columns):
        current = lane_states[step] = transitions.take(current * ALPHABET_SIZE + column)

    states = lane_states.T.ravel()[:count]
    for lane_start in range(_LANE_LENGTH, count, _LANE_LENGTH):
        for position in range(lane_start, count):
            state = transitions[states[position - 1], symbols[position]]
            if state == states[position]:
                break
            states[position] = state
    return states


class _Nfa:
    """An NFA with transitions on symbol sets (`steps`) and epsilon transitions (`skips`)."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def add_state(self, *epsilon_sources: int) -> int:
        state = len(self.steps)
        self.steps.append([])
        self.skips.append([])
        for source in epsilon_sources:
            self.skips[source].append(state)
        return state

    def add_sequence(self, items: Sequence, state: int, flags: int) -> int:
        """Add parsed regex items starting at `state` and return the end state."""
        for opcode, value in reversed(items) if self.backwards else items:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                state = self.add_sequence(
                    subpattern, state, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.BRANCH:
                state = self.add_state(
                    *(self.add_sequence(branch, state, flags) for branch in value[1])
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._add_repeat(*value, state, flags)
            else:
                source, state = state, self.add_state()
                self.steps[source].append(
                    (_get_matching_bytes(opcode, value, flags), state)
                )
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def _add_repeat(
        self, min_count: int, max_count: int, items: Sequence, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self.add_sequence(items, state, flags)
        if max_count == syntax.MAXREPEAT:
            loop_state = self.add_state(state)
            self.skips[self.add_sequence(items, loop_state, flags)].append(loop_state)
            return self.add_state(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add_sequence(items, exit_states[-1], flags))
        return self.add_state(*exit_states)


def _get_matching_bytes(opcode: object, value: object, flags: int) -> frozenset[int]:
    if opcode not in (syntax.LITERAL, syntax.NOT_LITERAL, syntax.IN, syntax.ANY):
        raise ValueError(f"A finite automaton cannot express {opcode}")
    regex = re._compiler.compile(
        syntax.SubPattern(syntax.State(), [(opcode, value)]), flags
    )
    return frozenset(b"".join(regex.findall(bytes(range(256)))))


def _determinise(nfa: _Nfa, start: int, final_states: Sequence[int]) -> Automaton:
    """Build a DFA by subset construction, using one symbol per equivalence class."""
    labels = list({label for edges in nfa.steps for label, _ in edges})
    membership = [
        [symbol in label for label in labels] for symbol in range(ALPHABET_SIZE)
    ]
    _, representatives, class_ids = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    subsets = [nfa.closure([start])]
    state_ids = {subsets[0]: 0}
    rows = []
    for subset in subsets:
        edges = [edge for state in subset for edge in nfa.steps[state]]
        rows.append([])
        for symbol in representatives.tolist():
            next_subset = nfa.closure(
                target for label, target in edges if symbol in label
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            rows[-1].append(state_ids[next_subset])

    accepts = np.array(
        [[final in subset for final in final_states] for subset in subsets]
    )
    class_transitions, accepts = _minimise(np.array(rows), accepts)
    return Automaton(
        np.ascontiguousarray(class_transitions[:, class_ids.ravel()], np.int32), accepts
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    signatures, block_count = accepts, 0
    while True:
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        block_ids = block_ids.ravel()
        if len(representatives) == block_count:
            break
        signatures = np.column_stack([block_ids, block_ids[transitions]])
        block_count = len(representatives)
    retained_states = np.sort(representatives)
    new_state_ids = np.searchsorted(retained_states, representatives[block_ids])
    return new_state_ids[transitions[retained_states]], accepts[retained_states]
