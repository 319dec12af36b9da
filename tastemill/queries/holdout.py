"""Queries for the train/test split of the panel ratings and user-mean baseline evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import evaluation, holdout
from tastemill.plans.stages import new_shared_path
from tastemill.sources.tables import read_tables, write_table

SPLIT_SQL = """
    usable AS (
        SELECT user_id, movie_id, rating FROM panel_ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
    ),
    train AS (FROM usable ANTI JOIN holdout_pairs USING (user_id, movie_id)),
    highest AS (SELECT user_id, movie_id, max(rating) AS rating FROM train GROUP BY ALL),
    targets AS (
        SELECT user_id, movie_id, max(rating) AS truth
        FROM holdout_pairs LEFT JOIN usable USING (user_id, movie_id)
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        GROUP BY ALL
    )
"""


def error_summary_sql(predictions_sql: str) -> str:
    """Build SQL that aggregates a predictions query into a single row of error metrics."""
    return f"""
        SELECT count(miss) AS n_scored,
            count(*) FILTER (stars = 0) AS err_0_1, count(*) FILTER (stars = 1) AS err_1_2,
            count(*) FILTER (stars = 2) AS err_2_3, count(*) FILTER (stars = 3) AS err_3_4,
            count(*) FILTER (stars >= 4) AS err_4_up,
            avg(miss * miss) AS mse, sqrt(mse) AS rmse
        FROM (
            SELECT abs(truth - prediction) AS miss, floor(round(miss, 9)) AS stars
            FROM ({predictions_sql})
        )
    """


def read_panel_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the `panel_ratings` and `holdout_pairs` tables."""
    return read_tables(spark, data_dir, "panel_ratings", "holdout_pairs")


def holdout_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set: holdout pairs joined to their actual ratings, keeping duplicates."""
    return holdout.select_holdout_rows(*read_panel_tables(spark, data_dir))


HOLDOUT_TRUTH_SQL = (
    f"WITH {SPLIT_SQL} FROM usable JOIN holdout_pairs USING (user_id, movie_id)"
)


def holdout_train(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write the training set to a table and return it."""
    train = holdout.select_training_rows(*read_panel_tables(spark, data_dir))
    return write_table(train, output or new_shared_path(spark, "training-ratings"))


HOLDOUT_TRAIN_SQL = f"WITH {SPLIT_SQL} FROM train"


def distinct_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated training set, equivalent to valid ratings EXCEPT holdout ratings."""
    return holdout.select_training_rows(*read_panel_tables(spark, data_dir)).distinct()


DISTINCT_TRAINING_RATINGS_SQL = (
    f"WITH {SPLIT_SQL} FROM usable EXCEPT ({HOLDOUT_TRUTH_SQL})"
)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sparse vector of training ratings and mean rating."""
    return holdout.profiles(
        holdout.keep_highest_ratings(
            holdout.select_training_rows(*read_panel_tables(spark, data_dir))
        )
    )


USER_RATING_PROFILES_SQL = f"""
    WITH {SPLIT_SQL}
    SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids,
        list(rating ORDER BY movie_id) AS movie_ratings,
        count(*) AS n_movies, avg(rating) AS mean_rating
    FROM highest GROUP BY ALL
"""


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test pairs by cold-start status and ground-truth presence, as a pre-scoring check."""
    return holdout.compute_coverage(*read_panel_tables(spark, data_dir))


HOLDOUT_COVERAGE_SQL = f"""
    WITH {SPLIT_SQL}, judged AS (
        SELECT *, user_id NOT IN (SELECT user_id FROM train) AS cold_user,
            movie_id NOT IN (SELECT movie_id FROM train) AS cold_movie
        FROM holdout_pairs LEFT JOIN targets USING (user_id, movie_id)
    )
    SELECT
        CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
            WHEN cold_user AND cold_movie THEN 'cold_both' WHEN cold_user THEN 'cold_user'
            WHEN cold_movie THEN 'cold_movie' ELSE 'warm' END AS status,
        truth IS NOT NULL AS has_truth,
        count(*) AS n_rows, count(DISTINCT [user_id, movie_id]) AS n_pairs
    FROM judged GROUP BY ALL
"""


def user_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test pair's rating as the user's mean training rating.

    This serves as both the fallback prediction and the baseline for other models.
    """
    return holdout.predict_user_means(*read_panel_tables(spark, data_dir))


USER_MEAN_BASELINE_SQL = f"""
    WITH {SPLIT_SQL}
    SELECT user_id, targets.movie_id, avg(rating) AS prediction, count(*) AS n_train, truth
    FROM targets JOIN train USING (user_id) GROUP BY ALL
"""


def baseline_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's MSE, RMSE and absolute error counts in one-star buckets."""
    return evaluation.summarize_errors(user_mean_baseline(spark, data_dir))


BASELINE_ERROR_METRICS_SQL = error_summary_sql(USER_MEAN_BASELINE_SQL)


def signed_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the baseline's signed errors (`truth - prediction`) in one-star buckets.

    Over-predictions have negative errors and are counted in the first bucket.
    """
    return evaluation.compute_signed_error_histogram(
        user_mean_baseline(spark, data_dir)
    )


SIGNED_ERROR_HISTOGRAM_SQL = f"""
    SELECT
        CASE WHEN miss < 1 THEN '>=0 and <1' WHEN miss < 2 THEN '>=1 and <2'
            WHEN miss < 3 THEN '>=2 and <3' WHEN miss < 4 THEN '>=3 and <4'
            ELSE '>=4' END AS bucket,
        count(*) AS n_pairs
    FROM (SELECT round(truth - prediction, 9) AS miss FROM ({USER_MEAN_BASELINE_SQL}))
    WHERE miss IS NOT NULL GROUP BY ALL
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of the baseline's absolute error."""
    return evaluation.compute_error_quantiles(
        user_mean_baseline(spark, data_dir), (25, 50, 75, 90, 99)
    )
