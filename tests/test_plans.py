import random
from contextlib import contextmanager
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tastemill.plans import ordering, skew, stages
from tastemill.queries import averages, graph, holdout, itemsets, neighbors
from tastemill.session import PLAN_SETTINGS
from tastemill.sources.filesystem import glob_paths
from tests.comparing import assert_rows_equal
from tests.datasets import make_df


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        stages.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_stages_use_checkpoint_dir_and_only_temporary_stages_are_deleted(spark):
    persistent_df = stages.materialize(spark.range(3))
    with stages.temporary_stages(spark):
        temporary_file = stages.materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in temporary_file
        assert glob_paths(spark, temporary_file)
    assert not glob_paths(spark, temporary_file)
    assert persistent_df.count() == 3


def test_running_sums_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), key, rng.randint(-5, 9)) for key in range(400)]
    expected = []
    for group in "ab":
        group_rows = [row for row in reversed(rows) if row[0] == group]
        expected += [
            (*row, t)
            for row, t in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = make_df(spark, rows, "g string, key long, x long")
        actual = ordering.with_running_sums(
            df, [F.desc("key")], ["g"], total=F.col("x")
        )
        assert_rows_equal(actual, expected)


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    left = spark.range(300).select(
        F.greatest(F.col("id") - 199, F.lit(0)).alias("key"), "id"
    )
    right = left.withColumnRenamed("id", "other")
    joined = skew.salted_join(left, right, ["key"], tile_members=20)
    assert_rows_equal(joined, left.join(right, "key").collect())
    partition_sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 200 * 200 / 3


def test_aggregate_for_join_allows_adaptive_skew_join(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined = df.join(skew.aggregate_for_join(df, ["key"], n=F.count("*")), "key")
        assert "skew=true" in get_final_plan(joined, capsys)


@pytest.mark.parametrize(
    "query",
    [
        averages.single_genre_rollup,
        itemsets.candidate_set_matches,
        neighbors.user_pair_overlap,
        neighbors.holdout_neighbors,
    ],
)
def test_plans_use_equi_joins_without_python_udfs_or_single_partition(
    spark, small_dir, query, written_plans
):
    stages.materialize(query(spark, small_dir))
    for operator in ("Cartesian", "NestedLoop", "Python", "InArrow", "SinglePartition"):
        assert operator not in "".join(written_plans)


def test_external_session_gets_defaults_only_for_unset_configs(spark, small_dir):
    unset_key, overridden_key, *_ = PLAN_SETTINGS
    session = spark.newSession()
    session.conf.unset(unset_key)
    session.conf.set(overridden_key, "1000")
    holdout.holdout_truth(session, small_dir)
    assert (session.conf.get(unset_key), session.conf.get(overridden_key)) == (
        PLAN_SETTINGS[unset_key],
        "1000",
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(holdout.holdout_truth(spark, small_dir), capsys)
    assert "rated_at" not in plan
    assert "LessThanOrEqual(rating,5.0)" in plan
