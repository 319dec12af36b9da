"""Distributed union-find over an edge table that need not fit on a single machine."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import checkpoint_stage
from tastemill.llm.texts import splitmix64
from tastemill.plans.skew import aggregate_for_join

# Target number of edges per union-find task.
TASK_LINKS = 250_000


def components(links: DataFrame) -> DataFrame:
    """Return each node `id` with its `root`, the smallest id in its connected component.

    `links` is a materialized table of `src, dst` edges. In each pass, every task runs union-find on
    a bounded range of edges, so high-degree nodes are split across tasks. Each node takes the root
    with the lowest random priority among those the tasks found for it. The edges are then
    contracted to those roots, which shrinks any graph by a constant factor.
    """
    forests = []
    while (n_tasks := math.ceil(links.count() / TASK_LINKS)) > 1:
        local_roots = _build_spanning_forest(
            links.repartitionByRange(n_tasks, "src", "dst"), seed=len(forests)
        )
        forests.append(
            checkpoint_stage(
                local_roots.groupBy("id").agg(
                    F.min_by("root", "priority").alias("root")
                )
            )
        )
        links = checkpoint_stage(_contract_links(links, forests[-1]))

    roots = _build_spanning_forest(links.coalesce(1), seed=None).drop("priority")
    for forest in reversed(forests):
        parent_roots = forest.toDF("id", "parent").join(
            roots.toDF("parent", "root"), "parent", "left"
        )
        roots = parent_roots.select("id", F.coalesce("root", "parent").alias("root"))
    roots = checkpoint_stage(roots)
    if not forests:
        return roots
    with_min_id = roots.join(
        aggregate_for_join(roots, ["root"], smallest=F.min("id")), "root"
    )
    return checkpoint_stage(with_min_id.select("id", F.col("smallest").alias("root")))


def union_pairs(first: np.ndarray, second: np.ndarray, n_nodes: int) -> np.ndarray:
    """Union the pairs and return, for each node in `range(n_nodes)`, its set's smallest node."""
    parent = np.arange(n_nodes)
    while len(first):
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        first, second = parent[first], parent[second]
        is_unmerged = first != second
        first = first[is_unmerged]
        second = second[is_unmerged]
    return parent


def _build_spanning_forest(links: DataFrame, seed: int | None) -> DataFrame:
    schema = "id bigint, root bigint, priority bigint"
    return links.select("src", "dst").mapInArrow(
        partial(_union_partition, seed=seed), schema
    )


def _union_partition(
    batches: Iterator[pa.RecordBatch], seed: int | None
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition.

    Each set's root is the node with the lowest seeded priority, or the lowest id if `seed` is None.
    """
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        endpoints = np.concatenate([links["src"], links["dst"]])
        endpoint_priorities = (
            endpoints
            if seed is None
            else splitmix64(endpoints.view(np.uint64) + seed).view(np.int64)
        )
        priorities, first_indices, nodes = np.unique(
            endpoint_priorities, return_index=True, return_inverse=True
        )
        ids = endpoints[first_indices]
        roots = union_pairs(*nodes.reshape(2, -1), len(priorities))
        yield pa.record_batch(
            {"id": ids, "root": ids[roots], "priority": priorities[roots]}
        )


def _contract_links(links: DataFrame, forest: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        links = links.join(forest.toDF(endpoint, f"{endpoint}_root"), endpoint)
    root_cols = ["src_root", "dst_root"]
    contracted = links.select(
        F.least(*root_cols).alias("src"), F.greatest(*root_cols).alias("dst")
    )
    return contracted.filter("src != dst").distinct()
