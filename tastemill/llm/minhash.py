"""MinHash LSH banding and exact Jaccard similarity over the character shingles of lines."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm import texts

# Each permutation makes one pass over a slice's shingles, so a slice must fit in the CPU cache.
_SIGNATURE_BYTES = 1 << 16
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is `shingle_chars` characters long, and a shorter line is a single shingle. Two lines
    are a candidate pair if they agree on any of `bands` bands of `band_rows` MinHash values each.
    With the defaults, recall for pairs at the threshold is 99.96%.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 20
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and all sizes at least 1"
            )

    @property
    def recall(self) -> float:
        """The probability that two lines exactly at the threshold become a candidate pair."""
        return 1 - (1 - self.threshold**self.band_rows) ** self.bands

    def buckets(self, lines: pa.Array) -> np.ndarray:
        """Return a 64-bit hash of each band of each line's MinHash signature."""
        shape = (self.band_rows, self.bands)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            | 1
        )
        slices = texts.text_slices(lines, _SIGNATURE_BYTES)
        signatures = np.hstack(
            [self._signatures(lines[rows], multipliers.ravel()) for rows in slices]
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for values in signatures.reshape(*shape, -1):
            keys = texts.splitmix64(keys + values)
        return keys.T

    def shingles(self, lines: pa.Array) -> pa.Array:
        """Return a 64-bit hash of each shingle of each line, including duplicates."""
        code_points, is_shingle_start, offsets = self._characters(lines)
        hashes = np.zeros(len(is_shingle_start), np.uint64)
        for shift in range(self.shingle_chars):
            hashes = texts.splitmix64(hashes + code_points[shift : shift + len(hashes)])
        return texts.to_list_array(hashes[is_shingle_start].view(np.int64), offsets)

    def are_alike(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each line of `left` matches the line of `right` at the same index."""
        n_pairs = len(left)
        interleaved = np.arange(2 * n_pairs).reshape(2, -1).T.ravel()
        shingle_ids, line_ids = self._incidences(
            pa.concat_arrays([left, right]).take(interleaved)
        )
        pair_ids = line_ids >> 1
        in_both = (shingle_ids[1:] == shingle_ids[:-1]) & (
            pair_ids[1:] == pair_ids[:-1]
        )
        overlap = np.bincount(pair_ids[1:][in_both], minlength=n_pairs)
        return overlap / (np.bincount(pair_ids) - overlap) >= self.threshold

    def alike_pairs(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return matching index pairs in a tile of a few hundred lines, using a matrix product."""
        shingle_ids, line_ids = self._incidences(lines)
        sizes = np.bincount(line_ids)
        frequencies = np.diff(texts.run_offsets(shingle_ids))
        line_ids = line_ids[np.repeat(frequencies > 1, frequencies)]
        offsets = texts.offsets_from_sizes(frequencies[frequencies > 1])
        overlap = np.zeros((len(lines), len(lines)))
        for start in range(0, len(offsets) - 1, _MATRIX_COLUMNS):
            chunk = offsets[start : start + _MATRIX_COLUMNS + 1]
            incidence = np.zeros((len(chunk) - 1, len(lines)), np.float32)
            incidence[texts.row_indices(chunk), line_ids[chunk[0] : chunk[-1]]] = 1
            overlap += incidence.T @ incidence
        return np.nonzero(
            np.triu(overlap / (sizes + sizes[:, None] - overlap) >= self.threshold, 1)
        )

    def _characters(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the code points, a mask of shingle starts, and each line's shingle offset."""
        lookahead = self.shingle_chars - 1
        code_points, offsets = texts.code_points(
            pc.utf8_rpad(lines, self.shingle_chars, "\n")
        )
        is_shingle_start = np.ones(len(code_points) - lookahead, bool)
        is_shingle_start[offsets[1:-1, None] - np.arange(1, lookahead + 1)] = False
        return (
            code_points,
            is_shingle_start,
            offsets - lookahead * np.arange(len(offsets)),
        )

    def _signatures(self, lines: pa.Array, multipliers: np.ndarray) -> np.ndarray:
        code_points, is_shingle_start, offsets = self._characters(lines)
        hashes = np.zeros(len(is_shingle_start), np.uint32)
        for shift in range(self.shingle_chars):
            hashes += code_points[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA6B)
        hashes = (hashes ^ (hashes >> 13))[is_shingle_start]
        permuted = np.empty_like(hashes)
        signatures = np.empty((len(multipliers), len(lines)), np.uint32)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                offsets[:-1],
                out=min_hashes,
            )
        return signatures

    def _incidences(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle, line) pairs. Shingle IDs are exact, not hashes."""
        code_points, is_shingle_start, offsets = self._characters(lines)
        char_to_digit = np.cumsum(np.bincount(code_points) > 0) - 1
        digits = char_to_digit[code_points]
        base = int(char_to_digit[-1]) + 1
        codes = np.zeros(len(is_shingle_start), np.int64)
        for shift in range(self.shingle_chars):
            codes = _shift_codes(codes, base)
            codes += digits[shift : shift + len(codes)]
        line_bits = (len(lines) - 1).bit_length()
        entries = _shift_codes(
            codes[is_shingle_start], 1 << line_bits
        ) + texts.row_indices(offsets)
        entries = texts.distinct(entries)
        return entries >> line_bits, entries & ((1 << line_bits) - 1)


def _shift_codes(codes: np.ndarray, base: int) -> np.ndarray:
    """Shift the codes left by one digit, first renumbering them densely if they would overflow."""
    if (int(codes.max()) + 1) * base >= 2**63:
        codes = np.unique(codes, return_inverse=True)[1]
    return np.multiply(codes, base, out=codes)
