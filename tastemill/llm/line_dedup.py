"""Corpus-wide deduplication of exact and near-duplicate lines.

Identical lines are first collapsed into one node. MinHash LSH assigns the nodes to buckets, exact
Jaccard similarity decides which pairs in a bucket become edges, and union-find computes the
connected components.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import (
    document_key,
    checkpoint_stage,
    unused_column_name,
    sanitize_text,
)
from tastemill.llm.line_links import line_components
from tastemill.llm.minhash import LineSimilarity
from tastemill.llm.post import ShuffleRouter
from tastemill.plans.skew import aggregate_for_join, get_task_count

# Broadcast join threshold, in line entries of under 64 bytes each. Larger inputs are shuffled.
BROADCAST_LINES = 1_000_000

_BATCH_BYTES, _SHARD_TEXT_BYTES = 2 << 20, 4 << 20


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep one line per connected component of duplicates in `text`, and add `n_removed_lines`.

    Text is split on line feeds. The first occurrence is kept, ordered by `doc_id` (nulls first) and
    then by position. Blank lines are always kept, null text stays null, and a text with all lines
    removed becomes empty. Rows with the same id and text are treated as one document and get the
    same result. Other columns pass through, but an existing `n_removed_lines` is overwritten. Empty
    input yields empty output. A task needs up to 100 times a text's size in memory.
    """
    key_col = unused_column_name(docs)
    line_nos_col = f"{key_col}numbers"
    duplicates = find_duplicate_lines(docs, similarity)
    by_document = (
        duplicates.groupBy("document")
        .agg(F.collect_list("line_no"))
        .toDF(key_col, line_nos_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        _broadcast_if_small(by_document, duplicates.count()), key_col, "left"
    )

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos_col
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = F.transform(F.array(F.split("text", "\n")), drop_duplicate_lines)[0]
    output_cols = {
        "text": F.when(F.isnull(line_nos_col), F.col("text")).otherwise(deduped_text),
        "n_removed_lines": F.coalesce(F.array_size(line_nos_col), F.lit(0)).cast(
            "bigint"
        ),
    }
    return joined.withColumns(output_cols).drop(key_col, line_nos_col)


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return `document, line_no` for each line to remove, and the retained line's location as `kept`."""
    bucket_members = checkpoint_stage(_find_candidate_buckets(docs, similarity))
    has_collision = F.bool_or(F.col("bucket") != F.col("id")).alias("has_rival")
    candidate_ids = checkpoint_stage(bucket_members.groupBy("id").agg(has_collision))
    location = F.struct("document", "line_no").alias("place")
    occurrences = checkpoint_stage(
        docs.select(
            document_key().alias("document"), F.split("text", "\n").alias("lines")
        )
        .select("document", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("id", F.xxhash64("line"))
        .join(_broadcast_if_small(candidate_ids, candidate_ids.count()), "id")
        .select(
            "id",
            _line_checksum(),
            location,
            F.when(F.col("has_rival"), F.col("line")).alias("line"),
        )
    )
    candidates = checkpoint_stage(occurrences.select("id", "line").dropna().distinct())
    roots = line_components(
        bucket_members.filter("bucket != id"), candidates, similarity
    )

    # 64-bit ids can collide across billions of lines, so the checksum is part of the join key.
    line_roots = candidates.select("id", _line_checksum()).join(roots, "id")
    component = F.when(F.isnull("root"), F.array("id", "checksum")).otherwise(
        F.array("root")
    )
    clustered = occurrences.join(line_roots, ["id", "checksum"], "left")
    clustered = clustered.select(component.alias("component"), "place")
    canonical = aggregate_for_join(
        clustered, ["component"], kept=F.min("place"), n_lines=F.count("*")
    )
    duplicates = clustered.join(canonical.filter("n_lines > 1"), "component").filter(
        "place != kept"
    )
    return checkpoint_stage(duplicates.select("place.*", "kept"))


def _line_checksum() -> Column:
    return F.crc32(F.col("line").cast("binary")).alias("checksum")


def _broadcast_if_small(df: DataFrame, n_lines: int) -> DataFrame:
    return F.broadcast(df) if n_lines <= BROADCAST_LINES else df


def _find_candidate_buckets(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return `bucket, id` for buckets with several distinct lines, and `id, id` for exact duplicates.

    Nearly all buckets hold a single line, so entries are shuffled in packed form instead of as rows.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        4 * get_task_count(docs.sparkSession), math.ceil(n_bytes / _SHARD_TEXT_BYTES)
    )
    router = ShuffleRouter.to(2 * n_shards, buckets=np.int64, ids=np.int64)
    route_entries = partial(
        _route_bucket_entries, similarity=similarity, post=router, n_shards=n_shards
    )
    entries = docs.select(sanitize_text().alias("text")).mapInArrow(
        route_entries, router.parcel
    )

    def filter_collisions(packed: pa.Table) -> pa.Table:
        buckets, ids = router.open(packed)
        selected = (
            _find_colliding_entries(buckets, ids)
            if packed["route"][0].as_py() < n_shards
            else slice(None)
        )
        return pa.table({"bucket": buckets[selected], "id": ids[selected]})

    return (
        router.deliver(entries)
        .applyInArrow(filter_collisions, "bucket bigint, id bigint")
        .distinct()
    )


def _route_bucket_entries(
    batches: Iterator[pa.RecordBatch],
    similarity: LineSimilarity,
    post: ShuffleRouter,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Route one entry per bucket from each batch to that bucket's shard, which avoids skew.

    Entries that already collide within a batch need no further check. They are routed to a second
    set of `n_shards` shards, salted by line id.
    """
    for batch in texts.rebatch_texts(batches, _BATCH_BYTES):
        lines = pc.split_pattern(batch, "\n").flatten()
        non_blank = np.flatnonzero(
            pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
        )
        if not len(non_blank):
            continue
        hashes = texts.spark_xxhash64(
            np.asarray(lines.cast(pa.large_binary()))[non_blank]
        )
        ids, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        bands = similarity.buckets(lines.take(non_blank[first_indices])).view(np.int64)
        buckets = np.column_stack([ids, bands]).ravel()
        order = np.argsort(buckets)
        entries = np.column_stack(
            [buckets[order], ids[order // (1 + similarity.bands)]]
        )

        runs = texts.run_offsets(entries[:, 0])
        first_entries = entries[runs[:-1]]
        collisions = entries[np.repeat(np.diff(runs) > 1, np.diff(runs))]
        collisions = np.concatenate(
            [collisions, np.column_stack([ids, ids])[counts > 1]]
        )
        shards = np.concatenate(
            [first_entries[:, 0] % n_shards, n_shards + collisions[:, 1] % n_shards]
        )
        yield post.send(shards, *np.concatenate([first_entries, collisions]).T)


def _find_colliding_entries(buckets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the indices of entries whose bucket holds distinct lines or marks an exact duplicate."""
    order = np.argsort(buckets)
    sizes = np.diff(texts.run_offsets(buckets[order]))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    starts = texts.offsets_from_sizes(sizes)[:-1]
    min_ids, max_ids = (
        ufunc.reduceat(ids[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return order[np.repeat(min_ids != max_ids, sizes) | (buckets[order] == ids[order])]
