"""Running aggregates over a stream of ratings, reusing the batch operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, is_valid_rating, month_start
from tastemill.operators import averages, evaluation, upserts
from tastemill.streaming.job import StreamJob, upsert_aggregates


def track_movie_gender_averages(
    ratings: DataFrame, viewers: DataFrame, folder: str
) -> StreamJob:
    """Maintain the mean rating per movie and gender."""
    means = averages.mean_by_movie_and_gender(ratings, viewers)
    return upsert_aggregates(means, ["movie_id", "gender"], folder)


def track_monthly_genre_averages(
    ratings: DataFrame, movies: DataFrame, folder: str
) -> StreamJob:
    """Maintain the mean rating per month and genre combination, including past months."""
    means = averages.mean_by_month_and_genres(ratings, movies)
    return upsert_aggregates(means, ["month_start", "genres"], folder)


def upsert_latest_ratings(ratings: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest rating per viewer and movie, regardless of arrival order."""
    return upsert_aggregates(upserts.current_ratings(ratings), RATING_KEY, folder)


def track_prediction_errors(
    ratings: DataFrame, predictions: DataFrame, folder: str
) -> StreamJob:
    """Evaluate stored predictions against incoming ratings, grouped by rating month."""
    ground_truth = ratings.filter(is_valid_rating()).withColumn(
        "truth", F.col("rating")
    )
    scored = ground_truth.join(
        predictions.select(*RATING_KEY, "prediction"), RATING_KEY
    )
    return upsert_aggregates(
        evaluation.compute_errors_by_group(scored, month_start()),
        ["month_start"],
        folder,
    )
