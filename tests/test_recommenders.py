import re

import numpy as np
import pytest

from tastemill.operators import blending, evaluation, holdout
from tastemill.plans.stages import materialize
from tastemill.queries.holdout import (
    baseline_error_metrics,
    read_panel_tables,
    user_mean_baseline,
)
from tastemill.queries.neighbors import cf_quarterly_backtest
from tests.comparing import assert_rows_equal
from tests.datasets import make_df

RATINGS_SCHEMA = "user_id long, movie_id long, rating double"
TARGETS_SCHEMA = "user_id long, movie_id long, truth double"


@pytest.fixture(scope="module")
def train(spark, rough_dir):
    return holdout.select_training_rows(*read_panel_tables(spark, rough_dir))


@pytest.fixture(scope="module")
def baseline(spark, rough_dir):
    return baseline_error_metrics(spark, rough_dir).first()


def test_absolute_and_signed_errors_fall_into_different_buckets(spark):
    predictions = make_df(
        spark, [(1.0, 4.0), (5.0, 4.0), (None, 3.0)], "truth double, prediction double"
    )
    assert_rows_equal(
        evaluation.summarize_errors(predictions), [(2, 0, 1, 0, 1, 0, 5.0, 5**0.5)]
    )
    assert_rows_equal(
        evaluation.compute_signed_error_histogram(predictions),
        [(">=0 and <1", 1), (">=1 and <2", 1)],
    )


@pytest.mark.parametrize(
    ("rows", "weight"),
    [
        ([], 0.5),
        ([(4, 3, 3)], 0.5),
        ([(5, 3, 4)], 1),
        ([(2, 3, 4)], 0),
        ([(2, 1, 5)], 0.25),
    ],
)
def test_blend_weight_is_clamped_between_zero_and_one(spark, rows, weight):
    predictions = make_df(
        spark, rows, "truth double, cf_prediction double, als_prediction double"
    )
    assert blending.fit_blend_weight(predictions) == weight
