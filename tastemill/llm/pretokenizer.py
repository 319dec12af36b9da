r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which encodes the limited lookahead the pattern
needs. Each class defines a state transition function. Function composition is associative, so a
parallel prefix scan (Hillis and Steele, 1986) computes all states in a few array passes.
"""

from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm import texts

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    """Character classes. Each doubles as the state of a pre-token that starts with that class."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LEADING_SPACE = 4  # a space followed by non-whitespace, which it attaches to
    CLOSED = 5  # other whitespace followed by non-whitespace; as a state, a complete pre-token
    ONE_LETTER_DUE = 6  # the apostrophe of 's, 't, 'm or 'd
    TWO_LETTERS_DUE = 7  # the apostrophe of 're, 've or 'll


def _next_state(state: _CharClass, char_class: _CharClass) -> _CharClass | None:
    """Return the state after a code point, or None if the code point starts a new pre-token."""
    base_class = (
        _CharClass.OTHER if char_class >= _CharClass.ONE_LETTER_DUE else char_class
    )
    if state >= _CharClass.ONE_LETTER_DUE:
        return _CharClass(state - 1) if char_class == _CharClass.LETTER else None
    if state == _CharClass.LEADING_SPACE:
        return base_class if base_class <= _CharClass.OTHER else None
    return state if state == base_class != _CharClass.CLOSED else None


class Pretokenizer:
    """Splits texts using a precomputed composition table of all reachable transition functions."""

    def __init__(self) -> None:
        next_states = [
            [_next_state(state, char_class) for state in _CharClass]
            for char_class in _CharClass
        ]
        self._opens = np.array(
            [[state is None for state in row] for row in next_states]
        )
        steps = [
            tuple(c if s is None else s for s in next_states[c]) for c in _CharClass
        ]
        # A text's first code point resets the state. These constant functions get the lowest ids.
        functions = [(start_state,) * len(_CharClass) for start_state in _CharClass]
        functions += [step for step in steps if step not in functions]
        for function in functions:
            functions += sorted(
                {tuple(step[s] for s in function) for step in steps} - {*functions}
            )
        composed = [
            tuple(second[s] for s in first)
            for first, second in product(functions, repeat=2)
        ]
        self._composed = np.array([functions.index(f) for f in composed], np.uint16)
        self._steps = np.array([functions.index(step) for step in steps], np.uint16)
        self._n_functions = len(functions)

    def split(self, batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as UTF-8 slices, and their per-text offsets."""
        code_points, offsets = texts.code_points(batch)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        classes = _classify_code_points(code_points, text_starts)
        function_ids = self._steps[classes]
        function_ids[text_starts] = classes[text_starts]
        stride = 1
        while function_ids.max(initial=0) >= len(_CharClass):
            pair_indices = (
                function_ids[:-stride] * self._n_functions + function_ids[stride:]
            )
            function_ids[stride:] = self._composed.take(pair_indices)
            stride *= 2

        is_token_start = self._opens.take(
            classes * len(_CharClass) + np.roll(function_ids, 1)
        )
        is_token_start[text_starts] = True
        token_starts = np.flatnonzero(is_token_start)
        utf8_bytes, _ = texts.unpack(batch)
        byte_starts = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[token_starts]
        pretokens = texts.pack(utf8_bytes, np.append(byte_starts, len(utf8_bytes)))
        return pretokens, np.searchsorted(token_starts, offsets)


def _classify_code_points(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    distinct_points, characters = texts.distinct_code_points(code_points)
    masks = [pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters)]
    masks = [
        *(np.asarray(mask, bool) for mask in masks),
        np.isin(distinct_points, _WHITE_SPACE),
    ]
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_points] = np.select(
        masks,
        [_CharClass.LETTER, _CharClass.NUMBER, _CharClass.BLANK],
        _CharClass.OTHER,
    )
    classes = class_lookup.take(code_points)

    # Mask the first code point of each text so that lookahead never crosses a text boundary.
    is_blank = classes == _CharClass.BLANK.value
    is_non_blank = np.append(~is_blank, False)
    is_non_blank[text_starts] = False
    precedes_non_blank = is_blank & is_non_blank[1:]
    classes += precedes_non_blank
    classes += precedes_non_blank & (code_points != ord(" "))

    lookahead = np.pad(code_points, (0, 2))
    lookahead[text_starts] = 0
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = [
            lookahead[apostrophes + 1 + i] == ord(letter)
            for i, letter in enumerate(suffix)
        ]
        classes[apostrophes[np.all(matches, axis=0)]] = _CharClass.CLOSED + len(suffix)
    return classes
