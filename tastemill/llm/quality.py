"""Quality filters for repetition within a document, measured with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import apply_text_udf, with_struct_fields
from tastemill.llm.suffix_array import find_maximal_repeats

# Characters that are typical of markup and spam.
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_fraction double, longest_repeat bigint,
    repeat_spans array<struct<start: bigint, end: bigint>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A repeat is a sequence of at least `min_repeat_words` words that occurs twice in one text.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent of
    them in repeats. In addition, repeats may cover at most `max_covered_fraction` of the word
    characters, and no repeat may exceed `max_repeat_words`. The last limit catches long repeats
    that the ratios would miss in a long text.
    """

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeat_percent: int = 20
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 200


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and the flags `base_failed` (fails a base rule) and `kept` to `docs`.

    The metrics cover the full text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line), `n_repeat_words` and `covered_fraction` (both including
    first occurrences), `longest_repeat` in words, and the merged `repeat_spans` in code points.

    Occurrences may overlap. Thresholds are inclusive. A null or blank text has all-zero metrics and
    fails the minimum word count. Each input row yields one output row, and existing columns with
    the same names are overwritten. Empty input yields empty output. A task needs up to 100 times a
    text's size in memory.
    """
    metrics_fn = partial(_compute_metrics, min_repeat=rules.min_repeat_words)
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    passes_all_rules = (
        ~base_failed
        & (F.col("covered_fraction") <= rules.max_covered_fraction)
        & (F.col("longest_repeat") <= rules.max_repeat_words)
    )
    metrics_df = with_struct_fields(
        docs, apply_text_udf(metrics_fn, _METRICS_SCHEMA, "text")
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    )


def _compute_metrics(batch: pa.Array, min_repeat: int) -> pa.Array:
    words, offsets = texts.split_words(batch)
    word_lengths = np.asarray(pc.utf8_length(words), np.int64)
    in_repeat, longest_repeat = _find_repeats(words, offsets, min_repeat)
    total_chars = texts.row_sums(word_lengths, offsets)
    utf8_bytes, byte_offsets = texts.unpack(batch)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([utf8_bytes == symbol for symbol in _SYMBOLS])
    )
    return texts.to_struct_array(
        n_words=np.diff(offsets),
        word_chars=total_chars,
        n_symbols=np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        n_dup_lines=_count_repeated_lines(batch),
        n_repeat_words=texts.row_sums(in_repeat, offsets),
        covered_fraction=texts.row_sums(word_lengths * in_repeat, offsets)
        / np.maximum(total_chars, 1),
        longest_repeat=longest_repeat,
        repeat_spans=_repeat_spans(batch, in_repeat, word_lengths, offsets),
    )


def _find_repeats(
    words: pa.Array, offsets: np.ndarray, min_repeat: int
) -> tuple[np.ndarray, ...]:
    """Return a mask of the words inside repeats, and the length of each text's longest repeat.

    All texts share one suffix array. Each text gets a disjoint alphabet and its own sentinel, so
    repeats never cross text boundaries.
    """
    codes, vocabulary = texts.number(words)
    terminated_codes = np.insert(codes + 1, offsets[1:], 0)
    row_ids = texts.row_indices(offsets + np.arange(len(offsets)))
    repeats = find_maximal_repeats(row_ids * (len(vocabulary) + 1) + terminated_codes)
    first_starts, second_starts, lengths = (
        column[repeats[-1] >= min_repeat] for column in repeats
    )
    longest_repeat = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(longest_repeat, row_ids[first_starts], lengths)
    repeat_ends = np.zeros(len(terminated_codes), np.int64)
    for starts in (first_starts, second_starts):
        np.maximum.at(repeat_ends, starts, starts + lengths)
    in_repeat = np.maximum.accumulate(repeat_ends) > np.arange(len(terminated_codes))
    return in_repeat[terminated_codes > 0], longest_repeat


def _repeat_spans(
    batch: pa.Array,
    in_repeat: np.ndarray,
    word_lengths: np.ndarray,
    offsets: np.ndarray,
) -> pa.Array:
    """Return each text's runs of words inside repeats, as code point spans."""
    row_ids = texts.row_indices(offsets)
    runs = texts.run_offsets(np.where(in_repeat, row_ids, -1))
    run_starts, run_ends = (
        bounds[in_repeat[runs[:-1]]] for bounds in (runs[:-1], runs[1:])
    )
    code_points, point_offsets = texts.code_points(batch)
    word_char_positions = np.flatnonzero(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )
    word_offsets = texts.offsets_from_sizes(word_lengths)
    text_starts = point_offsets[row_ids[run_starts]]
    spans = texts.to_struct_array(
        start=word_char_positions[word_offsets[run_starts]] - text_starts,
        end=word_char_positions[word_offsets[run_ends] - 1] + 1 - text_starts,
    )
    return texts.to_list_array(spans, np.searchsorted(run_starts, offsets))


def _count_repeated_lines(batch: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(batch, "\n")
    codes, distinct_lines = texts.number(line_lists.flatten())
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(distinct_lines), ""))[
        codes
    ]
    keys = np.sort(
        (
            texts.row_indices(np.asarray(line_lists.offsets)) * len(distinct_lines)
            + codes
        )[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(distinct_lines), minlength=len(batch)
    )
