"""Link near-duplicate lines within each LSH bucket without generating all candidate pairs.

1. Compare every member with the bucket's most central member, its leader. This resolves a cluster
   of near duplicates in linear time. Buckets with the same leader overlap and are merged.
2. Compare the members that are still outside the bucket's largest component with all other members,
   in tiles of bounded size.
3. If there are too many such members, as with lines generated from one template, first split the
   bucket by prefix filtering: two similar lines must share one of their rarest shingles.

None of these steps misses a link that an all-pairs comparison of the bucket would find.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import draw, apply_text_udf, checkpoint_stage, sanitize_text
from tastemill.llm.minhash import LineSimilarity
from tastemill.llm.union_find import components, union_pairs
from tastemill.plans.skew import repartition_by_keys, aggregate_for_join

# Target size of a block (half a tile), in lines, or in bytes if the lines are long.
BLOCK_LINES, BLOCK_BYTES = 256, 1 << 18
# A bucket with more lines than this outside its largest component is split by prefix filtering.
CROWDED_LINES = 1024

# Bytes verified per slice, and the minimum size a line counts as in a matrix multiplication.
_SLICE_BYTES, _LEAST_LINE_BYTES = 1 << 16, 1 << 10


def line_components(
    members: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return `id, root` for linked lines, given materialized `bucket, id` and `id, line` rows."""
    leader_pairs = checkpoint_stage(_assign_bucket_leaders(members))
    links = checkpoint_stage(_verify_leader_links(leader_pairs, lines, similarity))
    sizes = lines.select("id", F.octet_length("line").alias("n_bytes"))
    line_roots = sizes.join(components(links), "id", "left")
    line_roots = line_roots.withColumns(
        dict.fromkeys(["root", "side"], F.coalesce("root", "id"))
    )
    candidates = checkpoint_stage(
        leader_pairs.toDF("bucket", "id").join(line_roots, "id")
    )

    unresolved = checkpoint_stage(_find_multi_component_buckets(candidates))
    is_oversized = F.col("whole.n_lines") - F.col("largest.n_lines") > CROWDED_LINES
    tiled = _assign_tiles(candidates, unresolved.filter(~is_oversized))
    if not unresolved.filter(is_oversized).isEmpty():
        oversized = candidates.join(
            unresolved.filter(is_oversized), "bucket", "left_semi"
        ).drop("bucket")
        rebucketed = checkpoint_stage(
            _rebucket_by_prefix_filter(
                oversized.distinct().join(lines, "id"), similarity
            )
        )
        tiled = tiled.union(
            _assign_tiles(
                rebucketed, checkpoint_stage(_find_multi_component_buckets(rebucketed))
            )
        )
    return components(
        links.union(checkpoint_stage(_links_in_tiles(tiled, lines, similarity)))
    )


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return `leader, id` rows. A cluster's most central line is in all of its large buckets."""
    with_sizes = members.join(
        aggregate_for_join(members, ["bucket"], n_members=F.count("*")), "bucket"
    )
    with_centrality = with_sizes.join(
        aggregate_for_join(with_sizes, ["id"], centrality=F.sum("n_members")), "id"
    )
    leader = F.max_by("id", F.col("centrality") + draw(0, "id"))
    with_leaders = members.join(
        aggregate_for_join(with_centrality, ["bucket"], leader=leader), "bucket"
    )
    return with_leaders.filter("id != leader").select("leader", "id").distinct()


def _verify_leader_links(
    leader_pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = np.add(pc.binary_length(left), pc.binary_length(right))
        slices = texts.slice_by_size(sizes, _SLICE_BYTES)
        return pa.array(
            np.concatenate([similarity.are_alike(left[s], right[s]) for s in slices])
        )

    pairs = leader_pairs.toDF("src", "dst")
    for endpoint in ("src", "dst"):
        pairs = pairs.join(lines.toDF(endpoint, f"{endpoint}_line"), endpoint)
    return pairs.filter(
        is_similar(sanitize_text("src_line"), sanitize_text("dst_line"))
    ).select("src", "dst")


def _rebucket_by_prefix_filter(
    members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Assign new buckets using prefix and positional filtering (Xiao et al., 2008).

    Two lines can only overlap in their rarest shared shingle and the more frequent ones after it.
    This gives an upper bound, `reach`, on the size of a matching line. The shorter line of a pair
    must have a `reach` of at least its own size, so lines that fail this check share one `side` and
    need not be compared with each other.
    """
    shingles = F.array_distinct(
        apply_text_udf(similarity.shingles, "array<bigint>", "line")
    )
    members = checkpoint_stage(members.withColumn("shingles", shingles).drop("line"))
    postings = members.selectExpr(
        "id", "size(shingles) AS size", "explode(shingles) AS bucket"
    )
    with_counts = postings.join(
        aggregate_for_join(postings, ["bucket"], n_holders=F.count("*")), "bucket"
    )
    by_frequency_desc = Window.partitionBy("id").orderBy(F.desc("n_holders"), "bucket")
    n_remaining = F.col("n_left")
    size = F.col("size")
    epsilon = 1e-6
    prefixes = checkpoint_stage(
        with_counts.withColumn("n_left", F.row_number().over(by_frequency_desc))
        .filter(
            (F.col("n_holders") > 1)
            & (n_remaining + epsilon >= similarity.threshold * size)
        )
        .withColumn(
            "reach", n_remaining * (1 + 1 / similarity.threshold) - size + epsilon
        )
    )
    may_be_shorter = F.col("reach") >= size
    bounds = {"shortest": F.min("size"), "farthest": F.max("reach")}
    return (
        prefixes.join(
            aggregate_for_join(prefixes.filter(may_be_shorter), ["bucket"], **bounds),
            "bucket",
        )
        .filter("reach >= shortest AND size <= farthest")
        .join(members, "id")
        .select(
            "bucket",
            "id",
            "n_bytes",
            "root",
            F.when(may_be_shorter, members.root).alias("side"),
        )
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple `side` values, with their `whole` and `largest` side sizes."""
    side_stats = members.groupBy("bucket", "side").agg(
        F.count("*").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.bit_xor(F.xxhash64("id", "side")).alias("content"),
    )
    buckets = side_stats.groupBy("bucket").agg(
        F.struct(*(F.sum(name).alias(name) for name in ("n_lines", "n_bytes"))).alias(
            "whole"
        ),
        F.max(F.struct("n_lines", "n_bytes", "side")).alias("largest"),
        F.bit_xor("content").alias("content"),
    )
    # Near duplicates collide in many buckets, so deduplicate the buckets by content hash.
    unresolved = buckets.filter("largest.n_lines < whole.n_lines")
    return unresolved.groupBy("content", "whole", "largest").agg(
        F.min("bucket").alias("bucket")
    )


def _assign_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return `tile, id, root` rows. Blocks of the largest side pair only with blocks outside it."""

    def count_blocks(n_lines: Column, n_bytes: Column) -> Column:
        n_required = F.ceil(F.greatest(n_lines / BLOCK_LINES, n_bytes / BLOCK_BYTES))
        return F.least(n_required, n_lines)

    whole, largest = F.col("whole"), F.col("largest")
    n_inside = count_blocks(largest.n_lines, largest.n_bytes)
    n_outside = count_blocks(
        whole.n_lines - largest.n_lines, whole.n_bytes - largest.n_bytes
    )
    is_outside = ~largest.side.eqNullSafe(F.col("side"))
    block = F.when(is_outside, F.pmod("id", n_outside)).otherwise(
        n_outside + F.pmod("id", n_inside)
    )
    n_paired_blocks = F.when(is_outside, n_outside + n_inside).otherwise(n_outside)
    tile = F.struct("bucket", F.least("block", "facing"), F.greatest("block", "facing"))
    return (
        members.join(buckets, "bucket")
        .withColumn("block", block)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .filter("block != facing")
        .select(tile.alias("tile"), "id", "root")
    )


def _links_in_tiles(
    tiled: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    member = F.struct("root", sanitize_text("line").alias("line"))
    tiles = (
        repartition_by_keys(tiled.join(lines, "id"), ["tile"])
        .groupBy("tile")
        .agg(F.collect_list(member))
    )
    verify = partial(_verify_tiles, similarity=similarity)
    return tiles.drop("tile").mapInArrow(verify, "src bigint, dst bigint").distinct()


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: LineSimilarity
) -> Iterator[pa.RecordBatch]:
    """Reduce the tiles' verified pairs to a spanning forest. Small tiles share a matrix product."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[0].values.field("line")), _LEAST_LINE_BYTES
        )
        for rows in texts.slice_by_size(
            np.diff(texts.offsets_from_sizes(sizes)[batch[0].offsets]), _SLICE_BYTES
        ):
            tiles = batch[0][rows]
            roots, lines = tiles.flatten().flatten()
            roots, nodes = np.unique(roots, return_inverse=True)
            tile_ids = texts.row_indices(np.asarray(tiles.offsets))
            left, right = similarity.alike_pairs(lines)
            same_tile = tile_ids[left] == tile_ids[right]
            parents = roots[
                union_pairs(nodes[left[same_tile]], nodes[right[same_tile]], len(roots))
            ]
            yield pa.record_batch({"src": parents, "dst": roots}).filter(
                parents != roots
            )
