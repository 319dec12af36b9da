"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to 64 reference fingerprints, the pivots.
By the triangle inequality, the largest difference between two rows is a lower bound on the distance
between their fingerprints. Candidate pairs are pruned on that bound and then verified exactly.

The table also provides blocking keys. Half of the pivots each differ from the first pivot in a
disjoint pair of bits. Relative to the first coordinate, flipping one bit of a fingerprint changes
exactly one of their coordinates. Rows within d bits therefore agree in all but d groups of these
coordinates, so candidates are found by an equi-join on a hash of the matching groups, called a
cell. Rows in oversized cells are reassigned using finer groups. No step introduces false negatives.
"""

import math
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import (
    document_key,
    apply_text_udf,
    checkpoint_stage,
    resample_rows,
)
from tastemill.llm.union_find import components
from tastemill.plans.skew import salted_join, suffix_columns, aggregate_for_join

# Cells with more fingerprints than this are subdivided.
CELL_ROWS = 128

_N_PIVOTS, _N_CELL_PIVOTS = 64, 32
_MAX_CELLS_PER_ROW = 128
_PIVOT_SEED = 42


def compute_simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    ASCII letters are lowercased. Each shingle of `shingle_words` space-joined words is hashed with
    XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. A text with
    fewer words forms a single shingle. A null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_text_udf(
        partial(_compute_fingerprints, width=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` for each row of `docs`, ignoring other columns.

    Documents are linked if their fingerprints differ in at most `max_bits` bits, and `component_id`
    is the smallest id in the connected component. Blank texts are linked like any others. Duplicate
    rows are preserved. `component_id` is null only if every id in the component is null. Empty
    input yields empty output. A task needs up to 100 times a text's size in memory.
    """
    members = _assign_components(docs, shingle_words, max_bits)
    component_ids = aggregate_for_join(
        members, ["root"], component_id=F.min("document.doc_id")
    )
    return members.join(component_ids, "root").select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_groups`."""
    members = _assign_components(docs, shingle_words, max_bits).withColumnRenamed(
        "document", "key"
    )
    members = checkpoint_stage(
        members.groupBy("root", "key").agg(F.count("*").alias("n_rows"))
    )
    first_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).key
    counts = members.join(
        aggregate_for_join(members, ["root"], first=first_key), "root"
    )
    copies = (F.col("key") == F.col("first")).cast("bigint")
    return resample_rows(docs, document_key(), counts.withColumn("copies", copies))


def find_close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return all pairs `src < dst` of `fingerprint` values at Hamming distance 1 to `max_bits`."""
    if not 0 <= max_bits <= _N_CELL_PIVOTS - 2:
        raise ValueError(f"max_bits must be from 0 to {_N_CELL_PIVOTS - 2}")
    distances_sql = ", ".join(
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in _generate_pivots()
    )
    distance_table = fingerprints.select("fingerprint").distinct()
    distance_table = distance_table.withColumn(
        "distances", F.expr(f"array({distances_sql})").cast("array<tinyint>")
    )
    candidate_dfs = []
    n_groups = max_bits + 2
    while not (distance_table := checkpoint_stage(distance_table)).isEmpty():
        cells = _explode_to_cells(distance_table, n_groups, max_bits)
        cell_sizes = aggregate_for_join(cells, ["cell"], n_rows=F.count("*")).filter(
            "n_rows > 1"
        )
        cells = checkpoint_stage(cells.join(cell_sizes, "cell"))
        n_groups *= 2
        if (
            n_groups > _N_CELL_PIVOTS
            or math.comb(n_groups, max_bits) > _MAX_CELLS_PER_ROW
        ):
            candidate_dfs.append(salted_join(*_sides(cells), ["cell"]))
            break
        is_oversized = F.col("n_rows") > CELL_ROWS
        left, right = _sides(cells.filter(~is_oversized))
        candidate_dfs.append(left.join(right, "cell"))
        distance_table = (
            cells.filter(is_oversized).select("fingerprint", "distances").distinct()
        )
    if not candidate_dfs:
        return distance_table.select(
            *(F.col("fingerprint").alias(endpoint) for endpoint in ("src", "dst"))
        )

    diffs_sql = ", ".join(
        f"abs(distances_a[{i}] - distances_b[{i}])" for i in range(_N_PIVOTS)
    )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .filter("fingerprint_a < fingerprint_b")
        .filter(F.expr(f"greatest({diffs_sql})") <= max_bits)
        .filter(F.expr("bit_count(fingerprint_a ^ fingerprint_b)") <= max_bits)
        .selectExpr("fingerprint_a AS src", "fingerprint_b AS dst")
        .distinct()
    )


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return `document, fingerprint, root` for each row. Equal fingerprints share a graph node."""
    fingerprint = compute_simhash("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint_stage(
        docs.select(document_key().alias("document"), fingerprint)
    )
    roots = components(checkpoint_stage(find_close_pairs(fingerprints, max_bits))).toDF(
        "fingerprint", "root"
    )
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _generate_pivots() -> list[int]:
    """Return the first pivot, the cell pivots derived from it, then independent random pivots."""
    pivots = np.random.default_rng(_PIVOT_SEED).integers(
        2**64, size=_N_PIVOTS, dtype=np.uint64
    )
    bit_masks = np.uint64(3) << 2 * np.arange(_N_CELL_PIVOTS, dtype=np.uint64)
    pivots[1 : _N_CELL_PIVOTS + 1] = pivots[0] ^ bit_masks
    return pivots.view(np.int64).tolist()


def _explode_to_cells(
    distance_table: DataFrame, n_groups: int, max_bits: int
) -> DataFrame:
    """Emit each row once per choice of `max_bits` groups to omit, keyed by a hash of the rest."""
    relative_distances = [
        f"distances[{i + 1}] - distances[0]" for i in range(_N_CELL_PIVOTS)
    ]
    group_hashes = [
        f"xxhash64({g}, {', '.join(relative_distances[g::n_groups])})"
        for g in range(n_groups)
    ]
    group_subsets = combinations(
        [f"groups[{g}]" for g in range(n_groups)], n_groups - max_bits
    )
    cells_sql = ", ".join(" ^ ".join(subset) for subset in group_subsets)
    hashed = distance_table.withColumn(
        "groups", F.expr(f"array({', '.join(group_hashes)})")
    )
    return hashed.withColumn("cell", F.explode(F.expr(f"array({cells_sql})"))).drop(
        "groups"
    )


def _sides(cells: DataFrame) -> list[DataFrame]:
    return [suffix_columns(cells.drop("n_rows"), side, keep=["cell"]) for side in "ab"]


def _compute_fingerprints(batch: pa.Array, width: int) -> pa.Array:
    words, offsets = texts.split_words(pc.ascii_lower(batch))
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    joined_bytes, word_starts = texts.unpack(
        pc.binary_join_element_wise(words, empty, space)
    )
    shingle_starts, shingle_ends, offsets = texts.sliding_windows(offsets, width)
    spans = map(
        slice,
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_ends] - 1).tolist(),
    )
    hashes = texts.spark_xxhash64(map(joined_bytes.tobytes().__getitem__, spans))

    # Count set bits one byte at a time: multiply the histogram of byte values by each value's bits.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int64
    )
    bin_offsets = texts.row_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(batch)).reshape(
            -1, 256
        )
        @ byte_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return pa.array(np.packbits(majority_bits).view("<i8"))
