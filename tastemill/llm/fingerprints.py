"""Bottom-k sketches of a text's word shingles (Broder, 1997; Beyer et al., 2007).

A sketch is the sorted array of the k smallest distinct shingle hashes, each from 0 to 2^63.
Merging sketches gives the sketch of the union of their sets. A sketch is exact for a text with
fewer than k distinct shingles; otherwise the estimation error is about 1 / sqrt(k).
All functions must be given the same `k`. A null sketch gives a null estimate.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import apply_text_udf, unused_column_name
from tastemill.plans.ordering import top_n_per_group

DEFAULT_SKETCH_SIZE = 128

_SHINGLES_PER_CHUNK = 4096
_MERGE_SALTS = 1024


def sketch(
    text: Column | str = "text", k: int = DEFAULT_SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the bottom-k sketch of a full text.

    Words are not normalized, and equal texts have equal sketches. A text with fewer than
    `shingle_words` words forms a single shingle; a null or blank text has an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError("k must be at least 2, and shingle_words at least 1")
    return apply_text_udf(
        partial(_compute_sketches, k=k, width=shingle_words), "array<bigint>", text
    )


def fingerprint_documents(
    docs: DataFrame, k: int = DEFAULT_SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add or replace the `sketch` and estimated `n_shingles` columns for every row of `docs`."""
    sketched = docs.withColumn("sketch", sketch("text", k, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge(first: Column, second: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging chunks of a text that overlap by `shingle_words - 1` words gives the full text's sketch.
    """
    return F.slice(F.sort_array(F.array_union(first, second)), 1, k)


def merge_sketches(
    df: DataFrame, by: Sequence[str], k: int = DEFAULT_SKETCH_SIZE
) -> DataFrame:
    """Return one merged `sketch` per group, such as the chapters of a book or pages of a source.

    Each group is first reduced to k hashes per salt, so heavily skewed groups are safe.
    """
    hashes = df.select(
        F.struct(*by).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    hashes = hashes.distinct().withColumn("salt", F.col("hash") % _MERGE_SALTS)
    for keys in (["group", "salt"], ["group"]):
        hashes = top_n_per_group(hashes, keys, [F.asc_nulls_last("hash")], k)
    temp_col = unused_column_name(df)
    merged = hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias(temp_col)
    )
    return merged.select("group.*", F.col(temp_col).alias("sketch"))


def estimate_jaccard(
    first: Column, second: Column, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; 1 if both are empty."""
    union_sketch = merge(first, second, k)
    return _size_ratio(
        F.array_intersect(F.array_intersect(first, second), union_sketch), union_sketch
    )


def estimate_containment(
    part: Column, whole: Column, k: int = DEFAULT_SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in `part` that are also in `whole`; 1 if `part` is empty.

    Only hashes within the range covered by the sketch of `whole` can be compared. If `whole` is so
    much larger that none are in range, the result is null.
    """
    comparable = F.filter(
        part, lambda h: (F.size(whole) < k) | (h <= F.get(whole, k - 1))
    )
    can_estimate = (F.size(comparable) > 0) | (F.size(part) == 0)
    return F.when(
        can_estimate, _size_ratio(F.array_intersect(comparable, whole), comparable)
    )


def estimate_distinct_count(hashes: Column, k: int = DEFAULT_SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash."""
    estimate = (k - 1) * 2.0**63 / (F.get(hashes, k - 1) + 1.0)
    return F.coalesce(estimate, F.array_size(hashes))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def _size_ratio(subset: Column, superset: Column) -> Column:
    n_subset = F.array_size(subset)
    n_superset = F.array_size(superset)
    return F.when(
        subset.isNotNull(), F.coalesce(F.try_divide(n_subset, n_superset), F.lit(1.0))
    )


def _compute_sketches(batch: pa.Array, k: int, width: int) -> pa.Array:
    words, offsets = texts.split_words(batch)
    word_hashes = texts.word_hashes(words)
    starts, ends, offsets = texts.sliding_windows(offsets, width)
    hashes = (ends - starts).astype(np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[np.minimum(starts + shift, ends - 1)]
    hashes = (texts.splitmix64(hashes) >> 1).view(np.int64)

    def merge_chunk(acc: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        return texts.distinct(np.concatenate([acc, chunk]))[:k]

    sketches = []
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        chunks = (
            doc_hashes[i : i + _SHINGLES_PER_CHUNK]
            for i in range(0, len(doc_hashes), _SHINGLES_PER_CHUNK)
        )
        sketches.append(reduce(merge_chunk, chunks, doc_hashes[:0]))
    return texts.to_list_array(
        np.concatenate(sketches), texts.offsets_from_sizes([len(s) for s in sketches])
    )
