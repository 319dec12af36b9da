"""Reports of mean ratings by gender. Inputs are headerless '::'-delimited files or tables."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import averages
from tastemill.plans.stages import materialize
from tastemill.sources import reports
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.inputs import Source, load
from tastemill.sources.layouts import MOVIES_DAT, RATING_LOG_DAT, USERS_DAT


def movie_report(
    spark: SparkSession, ratings: Source, users: Source, output: str
) -> DataFrame:
    """Write the mean rating of each movie by user gender."""
    validate_output_paths(spark, [ratings, users], [output])
    means_df = averages.mean_by_movie_and_gender(
        load(spark, ratings, RATING_LOG_DAT), load(spark, users, USERS_DAT)
    )
    return _write_report(means_df, "movie_id", output)


def genre_report(
    spark: SparkSession, ratings: Source, users: Source, movies: Source, output: str
) -> DataFrame:
    """Write the mean rating of each genre combination by user gender."""
    validate_output_paths(spark, [ratings, users, movies], [output])
    means_df = averages.mean_by_genres_and_gender(
        load(spark, ratings, RATING_LOG_DAT),
        load(spark, users, USERS_DAT),
        load(spark, movies, MOVIES_DAT),
    )
    return _write_report(means_df, "genres", output)


def _write_report(means_df: DataFrame, key_col: str, output: str) -> DataFrame:
    means_df = materialize(means_df)
    reports.write_averages(means_df, key_col, output)
    return means_df
