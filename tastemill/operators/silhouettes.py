"""Choosing each batch's number of clusters by the mean silhouette, without labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.kernels import silhouettes as kernel
from tastemill.operators import linkage
from tastemill.plans.ordering import with_row_numbers
from tastemill.plans.skew import aggregate_for_join, get_task_count
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import apply_per_group

POINTS_PER_TASK = 1024

_SHARD_COLUMNS = ["share", "n_shares"]
_TREE_COLUMNS = ["point_no", "features", "left_no", "right_no"]


def best_clusters(points: DataFrame, k: int | None = None) -> DataFrame:
    """Add `n_clusters`, `cluster_no`, `member_pos`, `cluster_size` and `silhouette` to each point.

    `n_clusters` is `k` capped at the batch size or, if `k` is None, the smallest count that
    maximizes the mean silhouette. A silhouette needs the distances to every point in the batch, so
    large batches are sharded across tasks, each of which reads the whole batch once.
    """
    points = points.filter(F.col("batch_id").isNotNull())
    points = materialize(
        with_row_numbers(points, "point_no", ["point_id"], ["batch_id"])
    )
    merges = linkage.merge_tree(points).withColumn("point_no", F.col("merge_step") - 1)
    n_tasks = F.lit(get_task_count(points.sparkSession))
    n_shards = F.least(F.ceil(F.count("*") / POINTS_PER_TASK), n_tasks)
    batches = aggregate_for_join(
        points, ["batch_id"], n_points=F.count("*"), n_shares=n_shards
    )
    trees = points.join(merges, ["batch_id", "point_no"], "left").fillna(
        0, ["left_no", "right_no"]
    )
    shards = materialize(
        trees.select("batch_id", *_TREE_COLUMNS).join(batches, "batch_id")
    )
    shards = shards.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )

    if k is None:
        keys = ["batch_id", "n_points", *_SHARD_COLUMNS]
        output_schema = "k bigint, total double"
        sums = apply_per_group(
            shards,
            keys,
            kernel.totals,
            [*_SHARD_COLUMNS, *_TREE_COLUMNS],
            output_schema,
        )
        mean = round_for_comparison(F.sum("total") / F.col("n_points")).alias("mean")
        means = sums.groupBy("batch_id", "n_points", "k").agg(mean)
        selected_k = aggregate_for_join(
            means, ["batch_id"], n_clusters=F.min(F.struct(-F.col("mean"), "k")).k
        )
    else:
        n_clusters = F.least("n_points", F.lit(min(k, 2**63 - 1))).alias("n_clusters")
        selected_k = batches.select("batch_id", n_clusters)
    assignments = apply_per_group(
        shards.join(materialize(selected_k), "batch_id"),
        ["batch_id", "n_clusters", *_SHARD_COLUMNS],
        kernel.at_count,
        ["n_clusters", *_SHARD_COLUMNS, *_TREE_COLUMNS],
        "point_no bigint, cluster_no bigint, member_pos bigint, cluster_size bigint, "
        "silhouette double",
    ).drop(*_SHARD_COLUMNS)
    clustered_points = points.join(assignments, ["batch_id", "point_no"])
    return clustered_points.withColumn("silhouette", round_for_comparison("silhouette"))
