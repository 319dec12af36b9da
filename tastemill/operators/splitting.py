"""Split each component once, recomputing betweenness after each removal (Girvan-Newman, 2002)."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import cut_to_tenths
from tastemill.kernels import graphs as kernel
from tastemill.operators.components import to_directed_edges, connected_components
from tastemill.operators.paths import compute_edge_betweenness
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize, union_all
from tastemill.plans.tasks import apply_per_group

# Up to this value of vertices * edges, recomputing a component's betweenness in a single task is
# faster than distributing the work.
MAX_VISITS_PER_TASK = 300_000_000
# Checkpoint a component after this many visits to limit the work lost if an executor fails.
MAX_VISITS_PER_PASS = 3_000_000_000


def split_components(
    graph: DataFrame,
    task_visits: int = MAX_VISITS_PER_TASK,
    pass_visits: int = MAX_VISITS_PER_PASS,
) -> DataFrame:
    """Return `user_id, component_id, community_id` and `n_rounds`, the component's removal rounds.

    Each round removes all edges tied for the component's highest betweenness at one decimal place.
    `graph` is the materialized output of `components.with_component_stats`.
    """
    n_visits = F.col("n_vertices").cast("double") * F.col("n_edges")
    fits_in_task = n_visits <= task_visits
    communities = list(
        _split_in_tasks(graph.filter(fits_in_task), F.ceil(pass_visits / n_visits))
    )

    unsplit_edges = graph.filter(~fits_in_task)
    for n_removals in count(1):
        if unsplit_edges.isEmpty():
            break
        remaining_edges = _remove_most_central_edges(unsplit_edges)
        members = materialize(
            to_directed_edges(unsplit_edges, ["component"])
            .select("component", "id")
            .distinct()
            .join(connected_components(remaining_edges), "id", "left")
            .withColumn("root", F.coalesce("root", "id"))
        )
        disconnected = members.filter(F.col("root") != F.col("component"))
        disconnected = aggregate_for_join(
            disconnected, ["component"], n_removals=F.lit(n_removals).cast("bigint")
        )
        if disconnected.isEmpty():
            unsplit_edges = remaining_edges
        else:
            communities.append(members.join(disconnected, "component"))
            unsplit_edges = materialize(
                remaining_edges.join(disconnected, "component", "left_anti")
            )
    result = union_all(communities).select("id", "component", "root", "n_removals")
    return result.toDF("user_id", "component_id", "community_id", "n_rounds")


def _split_in_tasks(graph: DataFrame, rounds_per_pass: Column) -> Iterator[DataFrame]:
    """Yield the members of the components split in each pass of up to `rounds_per_pass` rounds."""
    unsplit_edges = graph.withColumns(
        {"n_done": F.lit(0), "n_allowed": rounds_per_pass}
    )
    while True:
        pass_result = materialize(
            apply_per_group(
                unsplit_edges,
                ["component", "n_done", "n_allowed"],
                kernel.thin,
                ["n_done", "n_allowed", "src", "dst"],
                "n_removals bigint, is_apart boolean, src bigint, dst bigint",
            )
        )
        yield pass_result.filter("is_apart").selectExpr(
            "component", "src id", "dst root", "n_removals"
        )
        unsplit_edges = pass_result.filter("NOT is_apart").withColumn(
            "n_done", F.col("n_removals")
        )
        if unsplit_edges.isEmpty():
            return


def _remove_most_central_edges(graph: DataFrame) -> DataFrame:
    scored_edges = compute_edge_betweenness(graph).withColumn(
        "score", cut_to_tenths(F.col("betweenness"))
    )
    scored_edges = materialize(scored_edges)
    max_scores = aggregate_for_join(scored_edges, ["component"], highest=F.max("score"))
    remaining_edges = scored_edges.join(max_scores, "component").filter(
        F.col("score") < F.col("highest")
    )
    return materialize(remaining_edges.select(*graph.columns))
