"""A bidirectional FM-index over text segments encoded as word ids (Lam et al., 2009).

The occurrences of a phrase form one interval of the sorted suffixes and an interval of equal length
in the sorted reversed prefixes. Extending the phrase on either side updates both intervals from the
Burrows-Wheeler transform alone, so phrases are enumerated and counted without reading the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastemill.llm.suffix_array import build_suffix_array
from tastemill.llm.texts import offsets_from_sizes, row_indices, run_offsets

LEFT, RIGHT = 0, 1

_SEGMENT_END = -1
_ROW_BITS = 32


@dataclass(frozen=True)
class PhraseIntervals:
    """Index intervals for distinct phrases of equal length, one phrase per column.

    `words` has a row per word position. `starts` has a row per side, holding the start of the
    interval used to extend the phrase in that direction.
    """

    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class BidirectionalIndex:
    """An index of the segments `words[offsets[i]:offsets[i + 1]]`. Phrases never span segments."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        self._n_rows = len(words) + len(offsets) - 1
        reversed_input = words[::-1], len(words) - offsets[::-1]
        self._sides = _burrows_wheeler_transform(
            words, offsets
        ), _burrows_wheeler_transform(*reversed_input)

    def root(self) -> PhraseIntervals:
        """Return the empty phrase, whose intervals cover the whole index."""
        words = np.empty((0, 1), np.int32)
        starts = np.zeros((2, 1), np.int64)
        return PhraseIntervals(words, starts, np.array([self._n_rows]))

    def extend(self, phrases: PhraseIntervals, side: int) -> PhraseIntervals:
        """Return every indexed phrase that extends one of `phrases` by one word on `side`."""
        first_column, last_to_first = self._sides[side]
        offsets = offsets_from_sizes(phrases.counts)
        phrase_idx = row_indices(offsets)
        rows = (
            np.arange(len(phrase_idx))
            + (phrases.starts[side] - offsets[:-1])[phrase_idx]
        )
        key_prefix = phrase_idx << _ROW_BITS
        lf_rows = np.sort(key_prefix + last_to_first[rows]) - key_prefix
        word_ids = first_column[lf_rows]

        runs = run_offsets(key_prefix + word_ids)
        is_word = word_ids[runs[:-1]] != _SEGMENT_END
        run_starts = runs[:-1][is_word]
        counts = np.diff(runs)[is_word]
        parent_idx = phrase_idx[run_starts]
        starts = np.empty((2, len(run_starts)), np.int64)
        starts[side] = lf_rows[run_starts]
        # On the opposite side, the extensions partition their parent's interval by added word.
        starts[1 - side] = (phrases.starts[1 - side] - offsets[:-1])[
            parent_idx
        ] + run_starts
        parts = [word_ids[None, run_starts], phrases.words[:, parent_idx]]
        return PhraseIntervals(
            np.concatenate(parts if side == LEFT else parts[::-1]), starts, counts
        )

    def phrases(self, max_words: int) -> Iterator[PhraseIntervals]:
        """Yield all phrases of each length up to `max_words`, extending left and right alternately."""
        phrases = self.root()
        for length in range(max_words):
            phrases = self.extend(phrases, RIGHT if length % 2 else LEFT)
            yield phrases


def _burrows_wheeler_transform(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word of each sorted suffix and the last-to-first (LF) mapping.

    The mapping gives the row of the suffix that is one word longer, so the transform is
    `first_column[last_to_first]`. It is a fully materialized rank table: the number of smaller
    words plus the number of equal words in earlier rows.
    """
    n_segments = len(offsets) - 1
    symbols = np.insert(words.astype(np.int32), offsets[1:], np.arange(-n_segments, 0))
    suffix_array = build_suffix_array(symbols)
    ranks = np.empty(len(suffix_array), np.int32)
    ranks[suffix_array] = np.arange(len(suffix_array))
    return np.maximum(symbols[suffix_array], _SEGMENT_END), ranks[suffix_array - 1]
