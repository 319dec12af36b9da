"""Biconnected components (blocks): maximal subgraphs that stay connected if any vertex is removed.

Every edge belongs to exactly one block, and blocks overlap only at cut vertices. Both are derived
from a spanning tree whose edges are labelled with their block. If a connected component fits in one
task, its tree is computed locally. Larger components get a BFS tree built with joins, in which each
non-tree edge closes a cycle; tree edges linked by cycles form a block (Tarjan and Vishkin, 1985).
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import graphs as kernel
from tastemill.operators.components import to_directed_edges, connected_components
from tastemill.plans.skew import suffix_columns, aggregate_for_join
from tastemill.plans.stages import materialize, union_all
from tastemill.plans.tasks import apply_per_group, run_concurrently

TASK_EDGES = 2_000_000

_TREE_SCHEMA = "id bigint, parent bigint, depth bigint, size bigint, block bigint"


@dataclass(frozen=True)
class BlockDecomposition:
    """A graph's `edges` labelled by `block`, and its `members` as `block, id, block_size, load` rows.

    A member's load is the number of vertices reachable from the block through it, including itself.
    """

    edges: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, graph: DataFrame, max_edges_per_task: int = TASK_EDGES) -> Self:
        """Decompose the edges produced by `components.with_component_stats` into blocks."""
        fits_in_task = F.col("n_edges") <= max_edges_per_task
        component_key = ["component", "n_vertices"]
        tree = apply_per_group(
            graph.filter(fits_in_task),
            component_key,
            kernel.block_tree,
            ["src", "dst"],
            _TREE_SCHEMA,
        )
        tree = tree.drop("component")
        if not graph.filter(~fits_in_task).isEmpty():
            tree = tree.unionByName(
                _build_block_tree_with_joins(graph.filter(~fits_in_task))
            )
        tree = materialize(tree)

        edges = _join_endpoints(
            graph, tree.select("id", F.struct("depth", "block").alias("place"))
        )
        deeper_endpoint = F.greatest("place_src", "place_dst")
        edges = edges.select(*graph.columns, deeper_endpoint.block.alias("block"))
        materialize_jobs = (
            partial(materialize, df) for df in (edges, _block_members(tree))
        )
        return cls(*run_concurrently(graph.sparkSession, *materialize_jobs))

    def loaded_edges(self) -> DataFrame:
        """Return the edges with `block_size`, `block_edges`, `src_load` and `dst_load` added."""
        edges = self.edges.join(
            aggregate_for_join(self.edges, ["block"], block_edges=F.count("*")), "block"
        )
        for endpoint in ("src", "dst"):
            members = self.members.withColumnsRenamed(
                {"id": endpoint, "load": f"{endpoint}_load"}
            )
            edges = edges.drop("block_size").join(members, ["block", endpoint])
        return edges

    def described(self) -> DataFrame:
        """Return each member with its block's smallest edge and sizes, plus cut-vertex statistics.

        Removing a vertex splits its component into `n_blocks` pieces and leaves `n_cut_off`
        vertices outside the largest piece.
        """
        min_edge = F.min(F.struct("src", "dst"))
        label_cols = {"block_src": min_edge.src, "block_dst": min_edge.dst}
        block_stats = aggregate_for_join(
            self.edges, ["block"], **label_cols, block_edges=F.count("*")
        )
        cut_stats = aggregate_for_join(
            self.members, ["id"], n_blocks=F.count("*"), n_cut_off=F.min("load") - 1
        )
        member_stats = self.members.join(block_stats, "block").join(cut_stats, "id")
        stat_cols = ["block_size", "block_edges", "n_blocks", "n_cut_off"]
        return member_stats.select(*label_cols, "id", *stat_cols)


def _block_members(tree: DataFrame) -> DataFrame:
    """List each block's members: the child vertices of its tree edges, plus its root (`head`)."""
    level_stats = tree.groupBy("block", "n_vertices", "depth").agg(
        F.min("parent").alias("head"),
        F.sum("size").alias("below"),
        F.count("*").alias("count"),
    )
    top_level_aggs = {
        name: F.min_by(name, "depth") for name in ("head", "below", "n_vertices")
    }
    blocks = aggregate_for_join(
        level_stats, ["block"], block_size=F.sum("count") + 1, **top_level_aggs
    )
    block_roots = blocks.withColumnRenamed("head", "id")
    descendant_counts = aggregate_for_join(block_roots, ["id"], hanging=F.sum("below"))
    non_root_members = tree.join(blocks, "block").join(descendant_counts, "id", "left")
    return non_root_members.selectExpr(
        "block", "id", "block_size", "1 + zeroifnull(hanging) AS load"
    ).union(block_roots.selectExpr("block", "id", "block_size", "n_vertices - below"))


def _join_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            suffix_columns(vertices, endpoint).withColumnRenamed(
                f"id_{endpoint}", endpoint
            ),
            endpoint,
            "left",
        )
    return edges


def _bfs_levels(graph: DataFrame) -> list[DataFrame]:
    """Return one `id, n_vertices, depth, parent` DataFrame per BFS level, starting at depth 1."""
    directed_edges = to_directed_edges(graph)
    levels = [graph.selectExpr("component AS id", "n_vertices").distinct()]
    while not levels[-1].isEmpty():
        frontier_edges = (
            levels[-1].select("id", "n_vertices").join(directed_edges, "id")
        )
        frontier_edges = frontier_edges.toDF("parent", "n_vertices", "id")
        reached = frontier_edges.groupBy(
            "id", "n_vertices", F.lit(len(levels)).alias("depth")
        )
        visited = union_all(level.select("id") for level in levels[-2:])
        level = reached.agg(F.min("parent").alias("parent")).join(
            visited, "id", "left_anti"
        )
        levels.append(materialize(level))
    return levels[1:-1]


def _build_block_tree_with_joins(graph: DataFrame) -> DataFrame:
    """Label the BFS tree with blocks by walking up from both endpoints of all non-tree edges at once.

    Each step links a tree edge, identified by its child vertex, to the next one on the cycle. Walks
    that reach the same pair of vertices are deduplicated.
    """
    levels = _bfs_levels(graph)
    non_tree_edges = materialize(
        _join_endpoints(graph, union_all(levels))
        .filter("NOT (parent_src <=> dst OR parent_dst <=> src)")
        .select("src", "dst", F.greatest("depth_src", "depth_dst").alias("depth"))
    )
    cycle_links = []
    levels_with_sizes = []
    active_walks = []
    child_sizes = []
    for depth, level in reversed(list(enumerate(levels, start=1))):
        pairs = union_all(
            [
                non_tree_edges.filter(F.col("depth") == depth).drop("depth"),
                *active_walks,
            ]
        ).distinct()
        steps = _join_endpoints(pairs, level.select("id", "parent")).selectExpr(
            "src",
            "dst",
            "nvl(parent_src, src) AS up_src",
            "nvl(parent_dst, dst) AS up_dst",
        )
        subtrees = union_all([level.selectExpr("id", "1L AS size"), *child_sizes])
        subtrees = level.join(
            aggregate_for_join(subtrees, ["id"], size=F.sum("size")), "id"
        )
        materialize_jobs = (partial(materialize, df) for df in (steps, subtrees))
        steps, subtrees = run_concurrently(graph.sparkSession, *materialize_jobs)

        unconverged = steps.filter("up_src != up_dst")
        cycle_links += [
            steps.select("src", "dst"),
            unconverged.selectExpr("src", "up_src AS dst"),
        ]
        endpoint_exprs = (
            "least(up_src, up_dst) AS src",
            "greatest(up_src, up_dst) AS dst",
        )
        active_walks = [unconverged.selectExpr(*endpoint_exprs)]
        child_sizes = [subtrees.selectExpr("parent AS id", "size")]
        levels_with_sizes.append(subtrees)
    block_labels = connected_components(
        materialize(union_all(cycle_links).filter("src != dst").distinct())
    )
    tree = union_all(levels_with_sizes).join(block_labels, "id", "left")
    return tree.withColumn("block", F.coalesce("root", "id")).drop("root")
