r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

implemented here as a deterministic finite-state transducer over character classes. Each character
defines a map from states to states. These maps compose associatively, so a prefix scan computes the
state at every character of a window in a few vectorized operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow.compute as pc

from martkit.llm.buffers import WINDOW_BYTES, Texts, all_unicode_characters, prefix_scan

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Letters used in contractions have their own classes. BLANK is whitespace other than U+0020.
CharClass = IntEnum(
    "Char", "SYMBOL APOSTROPHE NUMBER LETTER S_T_M_D R_V E L SPACE BLANK", start=0
)

# The state describes the current piece. RUN states represent two or more whitespace characters and
# are named after the last one; QUOTE states represent contraction prefixes.
State = IntEnum(
    "State",
    "CLOSED WORD NUMBER SYMBOLS SPACE BLANK RUN_SPACE RUN_BLANK QUOTE QUOTE_R_V QUOTE_L",
    start=0,
)

# Boundary flags: a transition can start a piece at the current character, the previous one, or both.
_HERE, _ONE_BACK = 1, 2

_RUN_STATES = {
    CharClass.SYMBOL: State.SYMBOLS,
    CharClass.APOSTROPHE: State.SYMBOLS,
    CharClass.NUMBER: State.NUMBER,
}
_RUN_STATES |= dict.fromkeys(
    (CharClass.LETTER, CharClass.S_T_M_D, CharClass.R_V, CharClass.E, CharClass.L),
    State.WORD,
)
_START_STATES = _RUN_STATES | {
    CharClass.APOSTROPHE: State.QUOTE,
    CharClass.SPACE: State.SPACE,
    CharClass.BLANK: State.BLANK,
}
_CONTRACTIONS = {
    (State.QUOTE, CharClass.S_T_M_D): State.CLOSED,
    (State.QUOTE, CharClass.R_V): State.QUOTE_R_V,
    (State.QUOTE, CharClass.L): State.QUOTE_L,
    (State.QUOTE_R_V, CharClass.E): State.CLOSED,
    (State.QUOTE_L, CharClass.L): State.CLOSED,
}
_UNFINISHED = (State.QUOTE_R_V, State.QUOTE_L)


def piece_bounds(
    texts: Texts, window_bytes: int = WINDOW_BYTES
) -> Iterator[np.ndarray]:
    """Yield the byte offsets of piece boundaries, one array per window.

    Each array starts with the last offset of the previous one. Pieces never span multiple texts.
    """
    splitter = _compile()
    state = State.CLOSED
    last_position = 0
    last_bound = 0
    for window in texts.windows(window_bytes):
        symbols = splitter.classes[window.code_points]
        symbols[window.text_starts] += len(CharClass)
        flags, state = splitter.run(symbols, state)
        is_start = np.append(
            flags & _ONE_BACK > 0, window.is_last and state in _UNFINISHED
        )
        is_start[1:] |= flags & _HERE > 0
        starts = np.append(last_position, window.positions)[is_start]
        bounds = np.append(last_bound, starts[starts > last_bound])
        yield np.append(bounds, len(texts.data)) if window.is_last else bounds
        last_position = window.positions[-1]
        last_bound = bounds[-1]


def _step(state: State, char: CharClass) -> tuple[State, int]:
    """Return the next state and the boundary flags for one transition."""
    if (state, char) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char], 0
    if state in _UNFINISHED:
        next_state, flags = _step(State.WORD, char)
        return next_state, flags | _ONE_BACK
    if state in (State.SPACE, State.BLANK, State.RUN_SPACE, State.RUN_BLANK):
        if char not in _RUN_STATES:
            return State.RUN_SPACE if char is CharClass.SPACE else State.RUN_BLANK, 0
        flags = _ONE_BACK if state in (State.RUN_SPACE, State.RUN_BLANK) else 0
        if state in (State.SPACE, State.RUN_SPACE):
            return _RUN_STATES[char], flags
        return _START_STATES[char], flags | _HERE
    run_state = State.SYMBOLS if state is State.QUOTE else state
    return (
        (run_state, 0)
        if _RUN_STATES.get(char) is run_state
        else (_START_STATES[char], _HERE)
    )


def _first_step(state: State, char: CharClass) -> tuple[State, int]:
    """Return the transition for a text's first character, given the previous text's final `state`."""
    return _START_STATES[char], _HERE | (_ONE_BACK if state in _UNFINISHED else 0)


@dataclass(frozen=True)
class _Splitter:
    """Table-driven transducer. State maps have integer ids, so composing two takes one lookup."""

    classes: np.ndarray
    cuts: np.ndarray
    map_of_symbol: np.ndarray
    maps: np.ndarray
    composed: np.ndarray

    def run(self, symbols: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Run from `state` and return the boundary flags for each symbol and the final state."""
        prefixes = prefix_scan(
            self.map_of_symbol.take(symbols),
            lambda first, second: _lookup_cells(self.composed, first, second),
        )
        states = np.append(np.uint8(state), self.maps[:, state].take(prefixes))
        return _lookup_cells(self.cuts, symbols, states[:-1]), states[-1]


def _lookup_cells(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)


@cache
def _compile() -> _Splitter:
    transitions = [
        [f(state, char) for state in State]
        for f in (_step, _first_step)
        for char in CharClass
    ]
    generators = [tuple(target for target, _ in row) for row in transitions]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    maps = list(dict.fromkeys(generators))
    for known_map in maps:
        maps.extend(
            {compose(known_map, generator) for generator in generators}.difference(maps)
        )
    map_ids = {state_map: n for n, state_map in enumerate(maps)}
    tables = (
        [[flags for _, flags in row] for row in transitions],
        [map_ids[generator] for generator in generators],
        maps,
        [[map_ids[compose(first, second)] for second in maps] for first in maps],
    )
    return _Splitter(
        _character_classes(), *[np.array(table, np.uint8) for table in tables]
    )


def _character_classes() -> np.ndarray:
    alphabet = all_unicode_characters()
    classes = np.full(len(alphabet), CharClass.SYMBOL, np.uint8)
    for char_class, predicate in (
        (CharClass.NUMBER, pc.utf8_is_numeric),
        (CharClass.LETTER, pc.utf8_is_alpha),
    ):
        classes[predicate(alphabet).to_numpy(zero_copy_only=False)] = char_class
    classes[_WHITE_SPACE] = CharClass.BLANK
    characters_by_class = {
        CharClass.SPACE: " ",
        CharClass.APOSTROPHE: "'",
        CharClass.S_T_M_D: "stmd",
        CharClass.R_V: "rv",
        CharClass.E: "e",
        CharClass.L: "l",
    }
    for char_class, characters in characters_by_class.items():
        classes[[*map(ord, characters)]] = char_class
    return classes
