"""Jobs that predict held-out ratings. Inputs are CSV files with headers, or tables.

The prediction jobs also write an error report, by default to `<output>.errors`.
"""

import time

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import blending, evaluation, factorization, holdout
from tastemill.operators.factorization import FactorModel, RatingMatrix
from tastemill.operators.fans import fit_predictor
from tastemill.operators.neighborhood import NEIGHBOR_PCT
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import run_concurrently
from tastemill.sources import reports
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.inputs import Source, load
from tastemill.sources.layouts import (
    TIMESTAMPED_RATING_LOG_CSV,
    PAIRS_CSV,
    RATING_LOG_CSV,
)


def predict_with_factors(
    spark: SparkSession,
    ratings: Source,
    pairs: Source,
    output: str,
    *,
    error_report: str | None = None,
    save_model: str | None = None,
    rank: int = factorization.RANK,
    regularization: float = factorization.REGULARIZATION,
    iterations: int = factorization.ITERATIONS,
    score_all: bool = False,
    positive_start: bool = False,
) -> DataFrame:
    """Hold out the test pairs, fit a matrix factorization model, and write its predictions."""
    error_report = error_report or _sibling_path(output)
    validate_output_paths(spark, [ratings, pairs], [output, error_report, save_model])
    train_df, test_df = _load_train_test_split(spark, ratings, pairs)
    matrix = RatingMatrix.of(train_df, is_stored=True)
    model = matrix.factorize(
        rank, regularization, iterations, positive_start=positive_start
    )
    if save_model:
        model.save(save_model)
    return _write_predictions(
        model.predict(test_df, matrix.train, score_all), output, error_report
    )


def predict_with_neighbors(
    spark: SparkSession,
    ratings: Source,
    pairs: Source,
    output: str,
    *,
    error_report: str | None = None,
    neighbor_pct: int = NEIGHBOR_PCT,
) -> DataFrame:
    """Hold out the test pairs, and write user-based collaborative filtering predictions.

    Each prediction uses the movie's raters who are most correlated with the target user.
    """
    if not 1 <= neighbor_pct <= 100:
        raise ValueError(
            f"the neighbours' share must be from 1 to 100, not {neighbor_pct}"
        )
    error_report = error_report or _sibling_path(output)
    validate_output_paths(spark, [ratings, pairs], [output, error_report])
    train_df, test_df = _load_train_test_split(spark, ratings, pairs)
    predictions_df = fit_predictor(train_df, test_df).predict(test_df, neighbor_pct)
    return _write_predictions(predictions_df, output, error_report)


def predict_with_both_models(
    spark: SparkSession, ratings: Source, pairs: Source, output: str
) -> list[DataFrame]:
    """Run both models on one train/test split, writing `neighbors` and `factors` under `output`."""
    neighbors_path = f"{output}/neighbors"
    factors_path = f"{output}/factors"
    output_paths = [
        neighbors_path,
        factors_path,
        _sibling_path(neighbors_path),
        _sibling_path(factors_path),
    ]
    validate_output_paths(spark, [ratings, pairs], output_paths)
    train_df, test_df = _load_train_test_split(spark, ratings, pairs)

    def run_neighbor_model() -> DataFrame:
        predictions_df = fit_predictor(train_df, test_df).predict(test_df)
        return _write_predictions(
            predictions_df, neighbors_path, _sibling_path(neighbors_path)
        )

    def run_factor_model() -> DataFrame:
        model = RatingMatrix.of(train_df, is_stored=True).factorize()
        return _write_predictions(
            model.predict(test_df, train_df), factors_path, _sibling_path(factors_path)
        )

    return run_concurrently(spark, run_neighbor_model, run_factor_model)


def predict_with_blend(
    spark: SparkSession, ratings: Source, pairs: Source, output: str
) -> DataFrame:
    """Fit blending weights for both recommenders, and write blended predictions for the test pairs.

    The elapsed time in seconds is written to `<output>.time`.
    """
    start_time = time.monotonic()
    error_report = _sibling_path(output)
    time_report = _sibling_path(output, "time")
    validate_output_paths(spark, [ratings, pairs], [output, error_report, time_report])
    blended_df = blending.blend(
        load(spark, ratings, TIMESTAMPED_RATING_LOG_CSV), load(spark, pairs, PAIRS_CSV)
    )
    _write_predictions(blended_df.filter("part = 'test'"), output, error_report)
    reports.write_elapsed(spark, time.monotonic() - start_time, time_report)
    return blended_df


def add_users(
    spark: SparkSession, model: str, ratings: Source, output: str
) -> DataFrame:
    """Fold new users from a rating log into a saved factorization model without retraining it."""
    validate_output_paths(spark, [model, ratings], [output])
    extended_model = FactorModel.load(spark, model).extended(
        load(spark, ratings, RATING_LOG_CSV)
    )
    return extended_model.save(output).factors


def report_errors(predictions_df: DataFrame, output: str) -> DataFrame:
    """Write the error buckets and RMSE, and return them as a single row."""
    summary_df = materialize(evaluation.summarize_errors(predictions_df))
    reports.write_error_summary(summary_df, output)
    return summary_df


def _load_train_test_split(
    spark: SparkSession, ratings: Source, pairs: Source
) -> tuple[DataFrame, DataFrame]:
    return holdout.split(
        load(spark, ratings, RATING_LOG_CSV), load(spark, pairs, PAIRS_CSV)
    )


def _sibling_path(output: str, suffix: str = "errors") -> str:
    return f"{output.rstrip('/')}.{suffix}"


def _write_predictions(
    predictions_df: DataFrame, output: str, error_report: str
) -> DataFrame:
    predictions_df = materialize(predictions_df)
    run_concurrently(
        predictions_df.sparkSession,
        lambda: reports.write_predictions(predictions_df, output),
        lambda: reports.write_error_summary(
            evaluation.summarize_errors(predictions_df), error_report
        ),
    )
    return predictions_df
