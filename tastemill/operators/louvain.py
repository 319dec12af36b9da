"""Louvain community detection, optimizing standard modularity within each connected component.

Vertices move to their best neighbouring communities, half of them per sweep. The connected parts
of each community are then contracted into the vertices of a smaller, weighted graph. Levels run
distributed until a component fits in one task, which continues with the same algorithm. The result
does not depend on when that switch happens.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import louvain as kernel
from tastemill.operators.components import to_directed_edges, connected_components
from tastemill.operators.overlap import crowded
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import apply_per_group

MAX_EDGES_PER_TASK = 1_000_000

_COMPONENT_COLUMNS = ["component", "n_edges"]


def detect_communities(
    graph: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return `user_id, component_id, community_id, community_size` and the component `modularity`.

    Merging any two of the resulting communities does not increase modularity. `graph` is the
    materialized output of `components.with_component_stats`.
    """
    members = (
        to_directed_edges(graph, _COMPONENT_COLUMNS)
        .groupBy(*_COMPONENT_COLUMNS, "id")
        .agg(F.count("*").alias("degree"))
    )
    members = members.withColumn("node", F.col("id"))
    edges = graph.selectExpr(
        *_COMPONENT_COLUMNS, "0 AS level", "src", "dst", "1L AS weight"
    )
    for level in count():
        oversized = crowded(edges, ["component"], max_edges_per_task)
        oversized_edges = edges.join(oversized, "component", "left_semi")
        if oversized.isEmpty() or not _can_improve_modularity(oversized_edges):
            break
        roots = _move_vertices(oversized_edges, level)
        members = materialize(_remap_to_roots(members, "node", roots))
        contracted = _remap_to_roots(
            _remap_to_roots(oversized_edges, "src", roots), "dst", roots
        )
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        contracted = contracted.groupBy(
            *_COMPONENT_COLUMNS, F.lit(level + 1).alias("level"), *endpoints
        ).sum("weight")
        edges = materialize(
            edges.join(oversized, "component", "left_anti").union(contracted)
        )

    hash_columns = {
        f"{endpoint}_coin": F.xxhash64(endpoint) for endpoint in ("src", "dst")
    }
    roots = apply_per_group(
        edges.join(oversized, "component", "left_anti").withColumns(hash_columns),
        ["component", "level"],
        kernel.communities,
        ["level", "src", "dst", *hash_columns, "weight"],
        "id bigint, root bigint",
    )
    return _build_community_output(
        materialize(_remap_to_roots(members, "node", roots.select("id", "root"))), graph
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return aggregate_for_join(
        to_directed_edges(edges, ["n_edges", "weight"]),
        ["id", "n_edges"],
        degree=F.sum("weight"),
    )


def _join_endpoints(edges: DataFrame, vertices: DataFrame, column: str) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            vertices.select("id", column).toDF(endpoint, f"{endpoint}_{column}"),
            endpoint,
        )
    return edges


def _can_improve_modularity(edges: DataFrame) -> bool:
    has_positive_gain = (
        "src != dst AND 2.0D * n_edges * weight > double(src_degree) * dst_degree"
    )
    return (
        not _join_endpoints(edges, _compute_degrees(edges), "degree")
        .filter(has_positive_gain)
        .isEmpty()
    )


def _move_vertices(edges: DataFrame, level: int) -> DataFrame:
    """Run the local moving phase for one level.

    Returns `id, root` for the vertices that end up connected to others in their community.
    """
    directed_edges = to_directed_edges(edges.filter("src != dst"), ["weight"])
    vertices = materialize(_compute_degrees(edges).withColumn("label", F.col("id")))
    for sweep in range(kernel.MAX_SWEEPS):
        community_degrees = aggregate_for_join(
            vertices, ["label"], total=F.sum("degree")
        ).toDF("option", "total")
        neighbor_labels = vertices.select("id", "label").toDF("neighbor", "option")
        candidates = directed_edges.join(neighbor_labels, "neighbor").select(
            "id", "option", "weight"
        )
        candidates = candidates.union(
            vertices.select("id", F.explode(F.array("label", "id")), F.lit(0))
        )
        total_excluding_self = "zeroifnull(total) - if(option = label, degree, 0)"
        gain = f"2.0D * n_edges * pull - double({total_excluding_self}) * degree"
        best_label = F.expr(
            f"max(struct({gain}, option = label, option)).option AS best"
        )
        is_scheduled = f"getbit(xxhash64(id), {kernel.schedule_bit_index(level, sweep)}) = {sweep % 2}"
        vertices = materialize(
            aggregate_for_join(candidates, ["id", "option"], pull=F.sum("weight"))
            .join(vertices, "id")
            .join(community_degrees, "option", "left")
            .groupBy("id", "n_edges", "degree", "label")
            .agg(best_label)
            .withColumn("restless", F.expr("best != label"))
            .withColumn("label", F.expr(f"if({is_scheduled}, best, label)"))
        )
        if vertices.filter("restless").isEmpty():
            break
    internal_edges = _join_endpoints(edges, vertices, "label").filter(
        "src_label = dst_label"
    )
    return connected_components(materialize(internal_edges.select("src", "dst")))


def _remap_to_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _build_community_output(members: DataFrame, graph: DataFrame) -> DataFrame:
    communities = aggregate_for_join(
        members,
        ["component", "node"],
        community_id=F.min("id"),
        community_size=F.count("*"),
        share=F.sum("degree") / (2 * F.max("n_edges")),
    )
    internal_fraction = F.avg((F.col("src_node") == F.col("dst_node")).cast("int"))
    observed = aggregate_for_join(
        _join_endpoints(graph, members, "node"), ["component"], inner=internal_fraction
    )
    expected = aggregate_for_join(
        communities, ["component"], expected=F.sum(F.pow("share", 2))
    )
    scores = materialize(observed.join(expected, "component"))
    return (
        members.join(communities, ["component", "node"])
        .join(scores, "component")
        .select(
            F.col("id").alias("user_id"),
            F.col("component").alias("component_id"),
            "community_id",
            "community_size",
            (F.col("inner") - F.col("expected")).alias("modularity"),
        )
    )
