"""Vectorized NumPy views of Arrow strings as bytes, code points and words.

Ragged arrays are stored as one flat array plus `offsets`: row i is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this size to bound a worker's temporary arrays.
SLICE_BYTES = 1 << 19


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row's items, or zero for an empty row."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty_rows])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty_rows] = non_empty_sums
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than NumPy's hash-based `unique`."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes, excluding the last, sum to under `limit`."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(offsets_from_sizes(sizes)[:-1] // limit))
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `limit` bytes each, without splitting a text."""
    return slice_by_size(np.asarray(pc.binary_length(texts)), limit)


def rebatch_texts(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Array]:
    """Rebatch a task's `text` column into arrays of about `target_bytes` for pre-aggregation.

    Workers are reused across tasks, so unused memory is released at the end.
    """
    chunks = []
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            chunks.append(batch["text"][row_slice])
            if sum(chunk.nbytes for chunk in chunks) >= target_bytes:
                yield pa.concat_arrays(chunks)
                chunks = []
    if chunks:
        yield pa.concat_arrays(chunks)
    pa.default_memory_pool().release_unused()


def unpack(
    blobs: pa.Array, dtype: type | np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat items and row offsets of a string or binary column."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, blobs.offset * 8)
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def pack(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each row's items."""
    buffers = [offsets.astype(np.int64) * items.itemsize, items.view(np.uint8)]
    arrow_buffers = [None, *map(pa.py_buffer, buffers)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, arrow_buffers
    ).cast(pa.binary())


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat items and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct column from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and row offsets of a string column."""
    points = np.frombuffer(
        str(unpack(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, offsets_from_sizes(np.asarray(pc.utf8_length(texts)))


def distinct_code_points(points: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct code points, as integers and as single-character strings."""
    distinct_points = np.flatnonzero(np.bincount(points))
    return distinct_points, pa.array(map(chr, distinct_points), pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a string column on ASCII whitespace, returning the words and row offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), np.asarray(words.offsets, np.int64)


def number(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the indices and the dictionary."""
    encoded = values.dictionary_encode()
    return np.asarray(encoded.indices), encoded.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    codes, vocabulary = number(words)
    return vocabulary_hashes(vocabulary)[codes]


def vocabulary_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return the same hashes as `word_hashes`, for words that are already distinct."""
    word_bytes = np.asarray(vocabulary.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def spark_xxhash64(values: Iterable[bytes]) -> np.ndarray:
    """Hash each value like Spark's `xxhash64`: XXH64 with seed 42, as a signed integer."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(42)), "<u8").view(
        "<i8"
    )


def sliding_windows(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-row offsets of all windows of `width` consecutive items.

    A row with fewer items yields a single window, and an empty row yields none.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    window_offsets = offsets_from_sizes(counts)
    starts = np.arange(window_offsets[-1]) + np.repeat(
        (offsets - window_offsets)[:-1], counts
    )
    return starts, starts + np.repeat(np.minimum(sizes, width), counts), window_offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele et al., 2014), a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
