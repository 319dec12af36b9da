"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantized down to a level on a logarithmic scale, and its key is inserted once for
every level up to that one. A lookup probes successive levels until one is absent, so a count is
never underestimated by more than the quantization error, and each level of overestimation takes
another false positive. The filter is blocked: a probe tests two bit patterns in one cache line of
eight 64-bit blocks, so it costs one memory access regardless of the filter size (Putze, Sanders
and Singler, 2007).
"""

import math

import numpy as np

from tastemill.llm.texts import splitmix64

# Gives a false positive rate of about 0.3% per probe.
BITS_PER_ENTRY = 14

_BLOCKS_PER_CACHE_LINE = 8
# 4096 precomputed patterns, each with five distinct bits selected by hash.
_PATTERN_BIT_POSITIONS = (
    splitmix64(np.arange(4096 * 64, dtype=np.uint64)).reshape(-1, 64).argsort()[:, :5]
)
_BIT_PATTERNS = (1 << _PATTERN_BIT_POSITIONS.astype(np.uint64)).sum(axis=1)


class LogFrequencyBloomCodec:
    """Builds and queries filters whose level thresholds start at 1 and grow by a factor of `base`."""

    def __init__(self, base: float, bits_per_entry: int = BITS_PER_ENTRY) -> None:
        if base < 1.2:
            raise ValueError(
                "base must be at least 1.2, so that a level fits into a byte"
            )
        thresholds = [0, 1]
        while thresholds[-1] < 2**60:
            thresholds.append(math.ceil(thresholds[-1] * base))
        self._floors = np.array(thresholds, float)
        self._bits_per_entry = bits_per_entry

    def count_at(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return ((self._floors[:-1] + self._floors[1:] - 1) / 2)[levels]

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given keys and counts, and return its blocks."""
        levels = np.searchsorted(self._floors, counts, side="right") - 1
        n_lines = (
            levels.sum() * self._bits_per_entry // (64 * _BLOCKS_PER_CACHE_LINE) + 1
        )
        blocks = np.zeros(n_lines * _BLOCKS_PER_CACHE_LINE, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for indices, patterns in _compute_probes(keys, level, 0, len(blocks)):
                np.bitwise_or.at(blocks, indices, patterns)
        return blocks

    def read(
        self,
        keys: np.ndarray,
        blocks: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return each key's level in its filter, `blocks[start : start + size]`, or 0 if absent."""
        levels = np.zeros(len(keys), np.uint8)
        present = np.flatnonzero(sizes)
        for level in range(1, len(self._floors) - 1):
            probes = _compute_probes(
                keys[present], level, starts[present], sizes[present]
            )
            first_missing, second_missing = (
                patterns & ~blocks.take(indices) for indices, patterns in probes
            )
            present = present[np.flatnonzero(first_missing | second_missing == 0)]
            if not len(present):
                break
            levels[present] = level
        return levels


def _compute_probes(
    keys: np.ndarray, level: int, starts: int | np.ndarray, sizes: int | np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a block index and a bit pattern for each half of every key's cache line."""
    hashes = splitmix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    line_starts = starts + (
        (hashes >> 33).view(np.int64) * sizes >> 31 & -_BLOCKS_PER_CACHE_LINE
    )
    hash_bits = hashes.view(np.int64)
    return [
        (line_starts + (hash_bits & 3), _BIT_PATTERNS.take(hash_bits >> 4 & 4095)),
        (
            line_starts + (hash_bits >> 2 & 3 | 4),
            _BIT_PATTERNS.take(hash_bits >> 16 & 4095),
        ),
    ]
