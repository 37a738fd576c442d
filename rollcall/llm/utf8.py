"""An incremental UTF-8 state machine for byte streams split at arbitrary boundaries."""

import numpy as np

from rollcall.llm.automata import END_SYMBOL, ALPHABET_SIZE, trace_states

(
    _READY,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# A state is one of the values above, plus error flags for the symbol just read.
_STATE_MASK = 7
_INTERRUPTED_FLAG = 8
_INVALID_BYTE_FLAG = 16

# The well-formed byte sequences of the Unicode Standard, table 3-7, as (state, first, last, next).
_VALID_TRANSITIONS = (
    (_READY, 0x00, 0x7F, _READY),
    (_READY, 0xC2, 0xDF, _ONE_MORE),
    (_READY, 0xE0, 0xE0, _AFTER_E0),
    (_READY, 0xE1, 0xEC, _TWO_MORE),
    (_READY, 0xED, 0xED, _AFTER_ED),
    (_READY, 0xEE, 0xEF, _TWO_MORE),
    (_READY, 0xF0, 0xF0, _AFTER_F0),
    (_READY, 0xF1, 0xF3, _THREE_MORE),
    (_READY, 0xF4, 0xF4, _AFTER_F4),
    (_READY, END_SYMBOL, END_SYMBOL, _READY),
    (_ONE_MORE, 0x80, 0xBF, _READY),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
)
_REPLACEMENT_BYTES = list("\N{REPLACEMENT CHARACTER}".encode())


def _build_transition_table() -> np.ndarray:
    table = np.full((_STATE_MASK + 1, ALPHABET_SIZE), _INVALID_BYTE_FLAG, np.int32)
    for state, first, last, next_state in _VALID_TRANSITIONS:
        table[state, first : last + 1] = next_state
    # A symbol that is not a valid continuation byte is treated as the start of the next character.
    table[1:] = np.where(
        table[1:] == _INVALID_BYTE_FLAG, table[_READY] | _INTERRUPTED_FLAG, table[1:]
    )
    return np.tile(table, (4, 1))


_TRANSITIONS = _build_transition_table()


class Utf8Stream:
    """Emits complete characters and buffers up to three bytes of an incomplete one.

    Each maximal ill-formed subpart becomes U+FFFD. `END_SYMBOL` ends a text and is passed through.
    """

    def __init__(self):
        self._held = np.empty(0, np.uint16)

    def feed(self, symbols: np.ndarray) -> np.ndarray:
        symbols = np.append(self._held, symbols)
        if not len(symbols):
            return symbols
        states = trace_states(_TRANSITIONS, symbols)
        is_incomplete = (states & _STATE_MASK) != _READY
        is_start = np.append(True, ~is_incomplete[:-1]) | (
            (states & _INTERRUPTED_FLAG) != 0
        )
        consumed = np.flatnonzero(is_start)[-1] if is_incomplete[-1] else len(symbols)
        symbols, self._held = symbols[:consumed], symbols[consumed:]
        if states.max() <= _STATE_MASK:
            return symbols

        starts = np.flatnonzero(is_start[:consumed])
        sizes = np.diff(starts, append=consumed)
        is_invalid = np.repeat(
            (states[starts + sizes - 1] & ~_INTERRUPTED_FLAG) != _READY, sizes
        )
        repeats = np.where(is_invalid, len(_REPLACEMENT_BYTES) * is_start[:consumed], 1)
        output = np.repeat(symbols, repeats)
        is_replacement = np.repeat(is_invalid, repeats)
        output[is_replacement] = np.resize(_REPLACEMENT_BYTES, is_replacement.sum())
        return output
