"""Community detection by removing edges in descending order of betweenness.

Betweenness is computed once. Each step removes all edges with the highest remaining score, and the
resulting components are evaluated by their modularity on the remaining edges.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tastemill.functions.numbers import cut_to_tenths, integer_divide
from tastemill.kernels import graphs as kernel
from tastemill.operators.components import (
    to_directed_edges,
    with_component_stats,
    component_members,
    connected_components,
)
from tastemill.operators.paths import TASK_EDGES, compute_edge_betweenness
from tastemill.plans.ordering import with_row_numbers, with_running_sums
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import apply_per_group

# A step runs only while more than this many edges remain.
MIN_EDGES = 1000

_SHORTLIST_SIZE = 16


def score_edges(edges: DataFrame, use_float_division: bool = False) -> DataFrame:
    """Materialize the edges with their component, exact `betweenness` and one-decimal `score`."""
    scored_edges = compute_edge_betweenness(with_component_stats(materialize(edges)))
    score = cut_to_tenths(F.col("betweenness"), use_float_division)
    return materialize(scored_edges.withColumn("score", score))


def cut_schedule(scored_edges: DataFrame, min_edges: int = MIN_EDGES) -> DataFrame:
    """Return each edge's `score` and the `cut_step` that removes it, or null if none does."""
    score_levels = scored_edges.groupBy("score").agg(F.count("*").alias("n_removed"))
    steps = _steps(score_levels, scored_edges.count(), min_edges)
    return scored_edges.join(steps, "score", "left").select(
        "src", "dst", "score", "cut_step"
    )


def modularity_sweep(
    scored_edges: DataFrame,
    min_edges: int = MIN_EDGES,
    max_edges_per_task: int = TASK_EDGES,
) -> DataFrame:
    """Compute the `score`, `edges_left`, `n_communities` and `modularity` of each `cut_step`.

    With m remaining edges, c of them in each component, modularity is 1 - sum(c * c) / (m * m); the
    exact sum is returned as `squares`. The intermediate graphs are never built. Instead, edges are
    reinserted by ascending score, and running sums of their deltas give all steps at once.
    """
    a, b, size = (
        F.col(name).cast("decimal(16,0)") for name in ("edges_a", "edges_b", "n_edges")
    )
    aggregates = F.count("*"), F.sum("n_edges"), F.max("n_edges"), F.sum(size * size)
    components = scored_edges.select("component", "n_edges").distinct()
    n_components, n_edges, max_component_edges, sum_squares = (
        n or 0 for n in components.agg(*aggregates).first()
    )
    score_levels = materialize(
        apply_per_group(
            _pieces(scored_edges, max_component_edges, max_edges_per_task),
            ["component", "piece"],
            kernel.growth,
            ["score", "src", "dst", "src_load", "dst_load"],
            "score double, joins boolean, edges_a bigint, edges_b bigint",
        )
        .groupBy("score")
        .agg(
            F.count("*").alias("n_removed"),
            F.count_if("joins").alias("n_splits"),
            F.sum((a + b + 1) * (a + b + 1) - a * a - b * b).alias("growth"),
        )
    )
    steps = _steps(
        score_levels,
        n_edges,
        min_edges,
        splits=F.col("n_splits"),
        lost_squares=F.col("growth"),
    ).withColumn("squares", F.lit(sum_squares) - F.col("lost_squares"))
    concentration = F.try_divide(
        F.col("squares").cast("double"), F.pow("edges_left", 2)
    )
    return steps.select(
        "cut_step",
        "score",
        "edges_left",
        (F.col("splits") + n_components).alias("n_communities"),
        F.coalesce(1 - concentration, F.lit(0.0)).alias("modularity"),
        "squares",
    )


def best_communities(scored_edges: DataFrame, min_edges: int = MIN_EDGES) -> DataFrame:
    """Return `user_id, community_id, community_size` after the earliest step of highest modularity.

    If no step has positive modularity, the communities are the components of the original graph.
    """
    best_step = _find_best_step(modularity_sweep(scored_edges, min_edges))
    remaining_edges = (
        scored_edges
        if best_step is None
        else scored_edges.filter(F.col("score") < best_step.score)
    )
    members = component_members(
        to_directed_edges(scored_edges).select("id").distinct(), remaining_edges
    )
    return members.toDF("user_id", "community_id", "community_size")


def _find_best_step(sweep: DataFrame) -> Row | None:
    """Collect the steps within floating-point tolerance of the best, then compare them exactly."""
    concentration = F.col("squares").cast("double") / F.pow("edges_left", 2)
    candidates = sweep.filter(F.col("modularity") > 0).withColumn(
        "concentration", concentration
    )
    limit = _SHORTLIST_SIZE
    while (
        len(steps := candidates.orderBy("concentration", "cut_step").take(limit))
        == limit
    ):
        if steps[-1].concentration > steps[0].concentration * (1 + 1e-12):
            break
        limit *= 2
    return min(
        steps,
        key=lambda s: (Fraction(int(s.squares), s.edges_left**2), s.cut_step),
        default=None,
    )


def _steps(
    score_levels: DataFrame, n_edges: int, min_edges: int, **sum_columns: Column
) -> DataFrame:
    """Number the scores in descending order, keeping steps that start with over `min_edges` edges."""
    steps = with_running_sums(
        score_levels,
        [F.desc("score")],
        cut_step=F.lit(1),
        n_gone=F.col("n_removed"),
        **sum_columns,
    ).withColumn("edges_left", n_edges - F.col("n_gone"))
    return steps.filter(F.col("edges_left") + F.col("n_removed") > min_edges)


def _pieces(
    scored_edges: DataFrame, max_component_edges: int, max_edges_per_task: int
) -> DataFrame:
    """Partition each component's edges by score into chunks that tasks can process independently.

    Within a chunk (`piece`), each subgraph connected by earlier chunks is contracted to one vertex,
    whose load is its internal edge count. Repeated bisection takes a logarithmic number of rounds.
    """
    zero = F.lit(0).cast("bigint")
    edges = scored_edges.select(
        "component", "n_edges", "score", "src", "dst"
    ).withColumns({"piece": zero, "src_load": zero, "dst_load": zero})
    if max_component_edges <= max_edges_per_task:
        return edges
    fits_in_task = F.col("n_edges") <= max_edges_per_task
    oversized = with_row_numbers(
        edges.filter(~fits_in_task), "position", ["score", "src", "dst"], ["component"]
    )
    oversized = materialize(oversized)
    for level in reversed(
        range(math.ceil(math.log2(max_component_edges / max_edges_per_task)))
    ):
        oversized = _bisect_edges(oversized, max_edges_per_task << level)
    return edges.filter(fits_in_task).unionByName(oversized.drop("position"))


def _bisect_edges(edges: DataFrame, half_size: int) -> DataFrame:
    """Split each chunk at `half_size` edges, contracting the first half's components in the second."""
    chunk_keys = ["component", "piece"]
    is_first_half = F.col("position") % (2 * half_size) < half_size
    first_half = edges.filter(is_first_half)
    second_half = edges.filter(~is_first_half)

    endpoints = [
        first_half.select(*chunk_keys, endpoint, f"{endpoint}_load")
        for endpoint in ("src", "dst")
    ]
    vertices = (
        endpoints[0]
        .union(endpoints[1])
        .toDF(*chunk_keys, "id", "load")
        .groupBy(*chunk_keys, "id")
        .agg((2 * F.max("load") + F.count("*")).alias("edge_ends"))
        .join(connected_components(first_half, chunk_keys), [*chunk_keys, "id"])
    )
    loads = aggregate_for_join(
        vertices, [*chunk_keys, "root"], load=integer_divide(F.sum("edge_ends"), 2)
    )
    vertex_mapping = vertices.join(loads, [*chunk_keys, "root"]).select(
        *chunk_keys, "id", "root", "load"
    )
    vertex_mapping = materialize(vertex_mapping)
    for endpoint in ("src", "dst"):
        load_col = f"{endpoint}_load"
        second_half = (
            second_half.join(
                vertex_mapping.withColumnRenamed("id", endpoint),
                [*chunk_keys, endpoint],
                "left",
            )
            .withColumns(
                {
                    endpoint: F.coalesce("root", endpoint),
                    load_col: F.coalesce("load", load_col),
                }
            )
            .drop("root", "load")
        )
    combined = first_half.unionByName(second_half)
    return materialize(
        combined.withColumn("piece", integer_divide(F.col("position"), half_size))
    )
