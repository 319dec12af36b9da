"""Shortest paths and edge betweenness over the output of `components.with_component_stats`.

The graph is processed as independent subgraphs (the `piece` column), one per connected component.
For betweenness, an expensive component is first split into biconnected blocks. A shortest path
crosses a block between two of its vertices, so each block can be searched independently, with each
vertex weighted by the number of vertices attached to the block through it.

A subgraph whose edges fit in one task is replicated to one task per shard of its source vertices.
Larger subgraphs use a join-based breadth-first search (BFS), in which each row holds the state for
a bundle of sources. Both strategies are exact.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import graphs as kernel
from tastemill.operators.blocks import BlockDecomposition
from tastemill.operators.components import to_directed_edges
from tastemill.plans.ordering import with_row_numbers
from tastemill.plans.skew import aggregate_for_join, get_task_count
from tastemill.plans.stages import (
    materialize,
    new_stage_path,
    temporary_stages,
    union_all,
)
from tastemill.plans.tasks import apply_per_group

COMPONENT_COLUMNS = ["component", "n_vertices", "n_edges"]
TASK_EDGES = 2_000_000

# By Hoeffding's bound, with this many sources the probability that an edge's betweenness is off by
# 10% of its component's pair count is below 1e-8. The standard error is below 1.6% of that count.
MAX_SAMPLED_SOURCES = 1000

SOURCES_PER_TASK = 512
# Approximate number of (source, edge) pairs visited per task in one batch of the join-based BFS.
VISITS_PER_TASK = 20_000_000

# Block decomposition is worthwhile once searching a whole component would visit this many pairs.
SPLIT_VISITS = 2_000_000_000

# Endpoint weights: the number of vertices that each end of an edge represents.
_LOAD_COLUMNS = ["src_load", "dst_load"]
# In the join-based BFS, each source in a bundle gets its own column, called a lane.
_LANE_COLUMNS = [f"lane_{lane}" for lane in range(32)]
_BUNDLE_KEYS = ["piece", "bundle"]
# Adding this to a lane's sum masks the vertex for that source.
_VISITED_SENTINEL = "double('-inf')"


def count_shortest_paths(graph: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return shortest path length `hops` and count `n_paths` for each connected `src < dst`."""
    subgraphs = _components_as_subgraphs(graph).withColumn(
        "n_sources", F.col("piece_size")
    )
    fits_in_task = F.col("piece_edges") <= task_edges
    results = [
        apply_per_group(
            _replicate_edges(subgraphs.filter(fits_in_task)),
            ["piece", "share", "n_shares"],
            kernel.path_counts,
            ["share", "n_shares", "src", "dst"],
            "src bigint, dst bigint, hops int, n_paths double",
            _shard_index(),
        ).select("src", "dst", "hops", "n_paths")
    ]
    large_subgraphs = subgraphs.filter(~fits_in_task)
    for sources in _iter_source_batches(large_subgraphs):
        levels = enumerate(_compute_bfs_levels(large_subgraphs, sources))
        reached = union_all(
            level.withColumn("hops", F.lit(hops)) for hops, level in levels
        )
        results.append(
            reached.join(_collect_by_lane(sources, "id"), _BUNDLE_KEYS)
            .select("*", F.posexplode(F.array(*_LANE_COLUMNS)).alias("lane", "n_paths"))
            .selectExpr("by_lane[lane] AS src", "id AS dst", "hops", "n_paths")
            .filter("n_paths > 0 AND src < dst")
        )
    return union_all(results)


def compute_closeness(graph: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """Return `n_reached`, `mean_hops`, `max_hops` and harmonic `closeness` for each vertex `id`.

    Harmonic closeness is the sum of reciprocal distances to all reachable vertices. Distances are
    aggregated during the search, so unlike `count_shortest_paths` this produces no row per pair.
    """
    subgraphs = _components_as_subgraphs(graph).withColumn(
        "n_sources", F.col("piece_size")
    )
    fits_in_task = F.col("piece_edges") <= task_edges
    columns = ["id", "hops", "n"]
    in_task_counts = [
        apply_per_group(
            _replicate_edges(subgraphs.filter(fits_in_task)),
            ["piece", "share", "n_shares"],
            kernel.hop_counts,
            ["share", "n_shares", "src", "dst"],
            "id bigint, hops int, n bigint",
            _shard_index(),
        ).select(*columns)
    ]
    large_subgraphs = subgraphs.filter(~fits_in_task)
    running_totals = []
    n_active_lanes = F.expr(" + ".join(f"int({lane} > 0)" for lane in _LANE_COLUMNS))
    for sources in _iter_source_batches(large_subgraphs):
        totals_path = new_stage_path(graph.sparkSession)
        with temporary_stages(graph.sparkSession):
            levels = enumerate(
                _compute_bfs_levels(large_subgraphs, sources)[1:], start=1
            )
            counts = (
                level.select("id", F.lit(hops), n_active_lanes).toDF(*columns)
                for hops, level in levels
            )
            counts = (
                union_all([*counts, *running_totals])
                .groupBy("id", "hops")
                .agg(F.sum("n").alias("n"))
            )
            running_totals = [materialize(counts, totals_path)]
    return aggregate_for_join(
        union_all([*in_task_counts, *running_totals]),
        ["id"],
        n_reached=F.sum("n"),
        mean_hops=F.expr("sum(n * hops) / sum(n)"),
        max_hops=F.max("hops"),
        closeness=F.expr("sum(n / hops)"),
    )


def compute_edge_betweenness(
    graph: DataFrame, max_sources: int | None = None, task_edges: int = TASK_EDGES
) -> DataFrame:
    """Add each edge's `betweenness`: the fraction of shortest paths using it, summed over pairs.

    If `max_sources` is set, components with more vertices are estimated from that many randomly
    sampled sources, which makes the cost linear in the number of edges.
    """
    subgraphs = _components_as_subgraphs(graph)
    credits = []
    n_visits = F.col("n_vertices").cast("double") * F.col("n_edges")
    is_expensive = (F.col("n_edges") > task_edges) | (n_visits > SPLIT_VISITS)
    has_expensive = not graph.filter(is_expensive).isEmpty()
    if has_expensive and max_sources is None:
        renames = {
            "block": "piece",
            "block_size": "piece_size",
            "block_edges": "piece_edges",
        }
        blocks = BlockDecomposition.of(
            graph.filter(is_expensive), task_edges
        ).loaded_edges()
        blocks = materialize(
            blocks.withColumnsRenamed(renames).select(*subgraphs.columns)
        )
        bridge_credit = (F.col("src_load").cast("double") * F.col("dst_load")).alias(
            "credit"
        )
        credits.append(
            blocks.filter("piece_edges = 1").select(
                *COMPONENT_COLUMNS, "src", "dst", bridge_credit
            )
        )
        subgraphs = subgraphs.filter(~is_expensive).unionByName(
            blocks.filter("piece_edges > 1")
        )

    n_sources = F.least("piece_size", F.lit(max_sources))
    subgraphs = subgraphs.withColumn("n_sources", n_sources)
    fits_in_task = F.col("piece_edges") <= task_edges
    if has_expensive:
        large_subgraphs = subgraphs.filter(~fits_in_task)
        running_totals = []
        for sources in _iter_source_batches(large_subgraphs):
            totals_path = new_stage_path(graph.sparkSession)
            with temporary_stages(graph.sparkSession):
                running_totals = [
                    materialize(
                        _accumulate_edge_credits(
                            large_subgraphs, sources, running_totals
                        ),
                        totals_path,
                    )
                ]
        credits += running_totals

    in_task_credits = apply_per_group(
        _replicate_edges(subgraphs.filter(fits_in_task)),
        [*COMPONENT_COLUMNS, "piece", "share", "n_shares", "n_sources"],
        kernel.betweenness,
        ["share", "n_shares", "n_sources", "src", "dst", *_LOAD_COLUMNS],
        "src bigint, dst bigint, credit double",
        _shard_index(),
    ).select(*COMPONENT_COLUMNS, "src", "dst", "credit")
    scale = F.col("n_vertices") / F.least("n_vertices", F.lit(max_sources))
    estimate = (F.sum("credit") * scale).alias("betweenness")
    return (
        union_all([in_task_credits, *credits])
        .groupBy(*COMPONENT_COLUMNS, "src", "dst")
        .agg(estimate)
    )


def compute_vertex_betweenness(scored_edges: DataFrame) -> DataFrame:
    """Return each vertex's component, `degree` and `betweenness`, derived from edge betweenness.

    A path through a vertex uses two of its edges, while a path that ends there uses one.
    """
    betweenness = (F.sum("betweenness") - (F.col("n_vertices") - 1)) / 2
    return (
        to_directed_edges(scored_edges, ["component", "n_vertices", "betweenness"])
        .groupBy("id", "component", "n_vertices")
        .agg(
            F.count("*").alias("degree"),
            F.greatest(betweenness, F.lit(0.0)).alias("betweenness"),
        )
        .drop("n_vertices")
    )


def _components_as_subgraphs(graph: DataFrame) -> DataFrame:
    subgraph_exprs = (
        "component AS piece",
        "n_vertices AS piece_size",
        "n_edges AS piece_edges",
    )
    return graph.selectExpr(
        *COMPONENT_COLUMNS,
        "src",
        "dst",
        *subgraph_exprs,
        *(f"1D AS {x}" for x in _LOAD_COLUMNS),
    )


def _replicate_edges(subgraphs: DataFrame) -> DataFrame:
    """Replicate each subgraph's edges once per shard of its sources, capped at the task count."""
    n_tasks = F.lit(get_task_count(subgraphs.sparkSession))
    n_shards = F.least(F.ceil(F.col("n_sources") / SOURCES_PER_TASK), n_tasks)
    with_shard_count = subgraphs.withColumn("n_shares", n_shards)
    return with_shard_count.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )


def _shard_index() -> Column:
    return F.hash("piece") + F.col("share")


def _iter_source_batches(subgraphs: DataFrame) -> Iterator[DataFrame]:
    """Sample `n_sources` vertices per subgraph and yield batches with `load`, `bundle`, `lane`."""
    n_visits = subgraphs.agg(F.sum(F.col("n_sources").cast("double"))).first()[0]
    if n_visits is None:
        return
    n_batches = math.ceil(
        n_visits / (VISITS_PER_TASK * get_task_count(subgraphs.sparkSession))
    )
    vertices = (
        _build_arcs_with_loads(subgraphs)
        .select("piece", "n_sources", "id", "load")
        .distinct()
    )
    position_exprs = (
        f"place div {len(_LANE_COLUMNS)} AS bundle",
        f"place % {len(_LANE_COLUMNS)} AS lane",
    )
    sources = materialize(
        with_row_numbers(vertices, "place", [F.xxhash64("id")], ["piece"])
        .filter("place < n_sources")
        .selectExpr("piece", "id", "load", *position_exprs)
        .withColumn("batch", F.col("bundle") % n_batches)
    )
    for batch in range(sources.agg(F.max("batch")).first()[0] + 1):
        yield sources.filter(F.col("batch") == batch)


def _build_arcs_with_loads(subgraphs: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the endpoint weights `load` and `neighbor_load`."""
    arcs_expr = """inline(array(
        struct(src AS id, dst AS neighbor, src_load AS load, dst_load AS neighbor_load),
        struct(dst AS id, src AS neighbor, dst_load AS load, src_load AS neighbor_load)
    ))"""
    return subgraphs.selectExpr(
        *COMPONENT_COLUMNS, "piece", "n_sources", "src", "dst", arcs_expr
    )


def _collect_by_lane(sources: DataFrame, column: str) -> DataFrame:
    """Collect `column` from each bundle's sources into the array `by_lane`, indexed by lane."""
    values = (
        f"max(if(lane = {lane}, {column}, NULL))" for lane in range(len(_LANE_COLUMNS))
    )
    return aggregate_for_join(
        sources, _BUNDLE_KEYS, by_lane=F.expr(f"array({', '.join(values)})")
    )


def _project_lanes(df: DataFrame, vertex_col: str, load: str, value: str) -> DataFrame:
    """Select `vertex_col` as `id` and compute each lane from the SQL template `value`.

    The template may refer to the lane's column name as `{lane}` and its index as `{number}`.
    """
    lanes = (
        f"{value.format(lane=lane, number=n)} AS {lane}"
        for n, lane in enumerate(_LANE_COLUMNS)
    )
    return df.selectExpr(
        *_BUNDLE_KEYS, f"{vertex_col} AS id", f"double({load}) AS load", *lanes
    )


def _sum_lanes(*dfs: DataFrame) -> DataFrame:
    """Materialize per-vertex lane sums, keeping vertices with a `load` and a positive lane."""
    sums = (
        F.expr(f"greatest(nanvl(sum({lane}), 0), 0) AS {lane}")
        for lane in _LANE_COLUMNS
    )
    totals = (
        union_all(dfs)
        .groupBy(*_BUNDLE_KEYS, "id")
        .agg(F.max("load").alias("load"), *sums)
    )
    return materialize(
        totals.filter(F.col("load").isNotNull() & (F.greatest(*_LANE_COLUMNS) > 0))
    )


def _compute_bfs_levels(subgraphs: DataFrame, sources: DataFrame) -> list[DataFrame]:
    """Return the BFS frontier at each depth, with each source's shortest path count in its lane."""
    arcs = _build_arcs_with_loads(subgraphs)
    levels = []
    frontier = _project_lanes(sources, "id", "load", "double(lane = {number})")
    while not frontier.isEmpty():
        levels.append(frontier)
        neighbors = _project_lanes(
            frontier.join(arcs, ["piece", "id"]), "neighbor", "neighbor_load", "{lane}"
        )
        visited = _project_lanes(
            union_all(levels[-2:]),
            "id",
            "NULL",
            f"if({{lane}} > 0, {_VISITED_SENTINEL}, 0)",
        )
        frontier = _sum_lanes(neighbors, visited)
    return levels


def _accumulate_edge_credits(
    subgraphs: DataFrame, sources: DataFrame, so_far: list[DataFrame]
) -> DataFrame:
    """Propagate flow back towards the sources and add the resulting edge credits to `so_far`."""
    arcs = _build_arcs_with_loads(subgraphs)
    source_loads = materialize(_collect_by_lane(sources, "load"))
    target_flow_expr = (
        f"if({{lane}} > 0, by_lane[{{number}}] * load / {{lane}}, {_VISITED_SENTINEL})"
    )
    flows, path_counts, propagated = [], [], []
    for depth, (level, next_level) in reversed(
        list(enumerate(pairwise(_compute_bfs_levels(subgraphs, sources))))
    ):
        target_flow = _project_lanes(
            next_level.join(source_loads, _BUNDLE_KEYS), "id", "load", target_flow_expr
        )
        flow = _sum_lanes(target_flow, *propagated)
        propagated = [
            _project_lanes(
                flow.join(arcs, ["piece", "id"]), "neighbor", "NULL", "{lane}"
            )
        ]
        flows.append(flow.withColumn("depth", F.lit(depth)))
        path_counts.append(
            level.select(
                *_BUNDLE_KEYS,
                "id",
                F.lit(depth).alias("depth"),
                F.array(*_LANE_COLUMNS),
            )
        )

    join_keys = [*_BUNDLE_KEYS, "neighbor", "depth"]
    arc_flows = union_all(flows).join(arcs, ["piece", "id"])
    arc_flows = arc_flows.join(
        union_all(path_counts).toDF(*join_keys, "paths"), join_keys
    )
    credit_expr = " + ".join(
        f"{lane} * paths[{number}]" for number, lane in enumerate(_LANE_COLUMNS)
    )
    credits = arc_flows.selectExpr(
        *COMPONENT_COLUMNS, "src", "dst", f"({credit_expr}) / 2 AS credit"
    )
    by_edge = union_all([credits, *so_far]).groupBy(*COMPONENT_COLUMNS, "src", "dst")
    return by_edge.agg(F.sum("credit").alias("credit"))
