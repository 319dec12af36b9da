"""Tests for partitioning when building baskets from ratings."""

import pytest
from pyspark.sql import functions as F

from tastemill.operators import baskets
from tests.plans import get_executed_plan


def test_deduplication_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_RATINGS", 200, raising=False)
    ratings = spark.range(8000).selectExpr(
        "id % 4000 div 100 AS user_id", "id % 100 AS movie_id"
    )
    rows = (
        baskets.movies_by_user(ratings)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [divmod(n, 100) for n in range(4000)]
    assert len({row.task for row in rows}) == 40


@pytest.mark.parametrize(
    ("user", "n_tasks"), [("id div 10", 40), ("7 * (id div 4000)", None)]
)
def test_gender_filter_partition_count_scales_with_input_size(
    spark, monkeypatch, user, n_tasks
):
    monkeypatch.setattr(baskets, "TASK_RATINGS", 200)
    ratings = spark.range(8000).selectExpr(f"{user} AS user_id", "id AS movie_id")
    viewers = spark.range(800).selectExpr(
        "id AS user_id", "if(id % 2 = 1, 'M', 'F') AS gender"
    )
    pairs = baskets.rated_pairs_for_gender(ratings, viewers, baskets.MALE)
    rows = pairs.withColumn("task", F.spark_partition_id()).collect()
    expected = baskets.filter_by_gender(ratings, viewers, baskets.MALE).collect()
    assert sorted(row[:2] for row in rows) == sorted(map(tuple, expected))
    if n_tasks:
        assert len({row.task for row in rows}) == n_tasks
    else:
        assert "REPARTITION_BY_NUM" not in get_executed_plan(pairs)
