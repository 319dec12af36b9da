"""Connected components of an undirected graph, given as `src, dst` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import graphs as kernel
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import apply_per_group

# A graph is contracted until at most this many edges remain, then processed in a single task.
LOCAL_EDGE_THRESHOLD = 250_000


def to_directed_edges(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each edge in both directions, as `id, neighbor`."""
    directions = [
        F.struct(F.col(source).alias("id"), F.col(target).alias("neighbor"))
        for source, target in [("src", "dst"), ("dst", "src")]
    ]
    return edges.select(*group_cols, F.inline(F.array(*directions)))


def connected_components(
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    local_edge_threshold: int = LOCAL_EDGE_THRESHOLD,
) -> DataFrame:
    """Label each vertex `id` with its `root`, the smallest id in its component.

    `edges` should be materialized. Each `group_cols` group is a separate graph. Uses randomized
    contraction: in each round, every vertex is mapped to the vertex with the lowest hash among
    itself and its neighbours. This shrinks any graph by a constant factor, regardless of its
    diameter or degree skew (Bögeholz, Brand and Todor, 2020).
    """
    leader_mappings = []
    while (
        not edges.groupBy(*group_cols)
        .count()
        .filter(F.col("count") > local_edge_threshold)
        .isEmpty()
    ):
        leader_mappings.append(
            _choose_leaders(edges, group_cols, seed=len(leader_mappings))
        )
        edges = _contract_edges(edges, leader_mappings[-1], group_cols)

    remaining_edges = edges.withColumn("graph", F.lit(0))
    output_schema = "id bigint, root bigint"
    roots = apply_per_group(
        remaining_edges,
        [*group_cols, "graph"],
        kernel.components,
        ["src", "dst"],
        output_schema,
    )
    roots = materialize(roots.drop("graph"))
    if not leader_mappings:
        return roots
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            roots.withColumnRenamed("id", "leader"), [*group_cols, "leader"], "left"
        )
        roots = joined.select(
            *group_cols, "id", F.coalesce("root", "leader").alias("root")
        )
    min_ids = aggregate_for_join(roots, [*group_cols, "root"], smallest=F.min("id"))
    labeled = roots.join(min_ids, [*group_cols, "root"])
    return materialize(
        labeled.select(*group_cols, "id", F.col("smallest").alias("root"))
    )


def component_members(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `id, root, size` for each vertex; isolated vertices form singleton components."""
    roots = connected_components(edges)
    connected = roots.join(
        aggregate_for_join(roots, ["root"], size=F.count("*")), "root"
    )
    return vertices.join(connected, "id", "left").select(
        "id",
        F.coalesce("root", "id").alias("root"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def with_component_stats(edges: DataFrame) -> DataFrame:
    """Materialize the edges with their `component` and its `n_vertices` and `n_edges`.

    Path searches start from this table, because the sizes determine how each component is handled.
    """
    roots = connected_components(edges).toDF("src", "component")
    labeled_edges = edges.select("src", "dst").join(roots, "src")
    sizes = aggregate_for_join(
        labeled_edges.unionByName(roots, allowMissingColumns=True),
        ["component"],
        n_vertices=F.count("*") - F.count("dst"),
        n_edges=F.count("dst"),
    )
    return materialize(labeled_edges.join(sizes, "component"))


def _choose_leaders(
    edges: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    vertex_hash, neighbor_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("id", "neighbor")
    )
    min_hash_id = F.when(vertex_hash <= neighbor_hash, F.col("id")).otherwise(
        F.col("neighbor")
    )
    leader = F.min_by(min_hash_id, F.least(vertex_hash, neighbor_hash))
    return materialize(
        to_directed_edges(edges, group_cols)
        .groupBy(*group_cols, "id")
        .agg(leader.alias("leader"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            leaders.toDF(*group_cols, endpoint, f"{endpoint}_leader"),
            [*group_cols, endpoint],
        )
    leader_cols = ["src_leader", "dst_leader"]
    contracted = edges.select(
        *group_cols,
        F.least(*leader_cols).alias("src"),
        F.greatest(*leader_cols).alias("dst"),
    )
    return materialize(contracted.filter(F.col("src") != F.col("dst")).distinct())
