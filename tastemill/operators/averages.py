"""Mean ratings and audience sizes by movie, genre and gender.

Genders and genre strings are not normalized: grouping is case- and whitespace-sensitive, and the
empty string is its own group. Rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.ratings import is_valid_rating, month_start

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def with_gender(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Add the viewer's `gender` to each rating, dropping ratings without one."""
    return ratings.join(viewers.select("user_id", "gender").dropna(), "user_id")


def with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the movie's `genres` string to each rating, dropping ratings without one."""
    return ratings.join(movies.select("movie_id", "genres").dropna(), "movie_id")


def enrich_ratings(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Inner-join ratings to viewers and movies to add gender, title and genres."""
    joined = ratings.join(viewers, "user_id").join(movies, "movie_id")
    return joined.select(*ratings.columns, "gender", "title", "genres")


def mean_by_movie_and_gender(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per movie and gender. `ratings` may be a stream."""
    return _mean_rating(
        with_gender(ratings.filter(is_valid_rating()), viewers), "movie_id", "gender"
    )


def mean_by_month_and_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per month and genre string. `ratings` may be a stream."""
    dated_ratings = ratings.filter(is_valid_rating() & F.col("rated_at").isNotNull())
    return _mean_rating(with_genres(dated_ratings, movies), month_start(), "genres")


def mean_by_genres_and_gender(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per full genre string and gender."""
    return _mean_from_totals(
        _movie_totals(ratings, viewers, movies).groupBy("genres", "gender")
    )


def mean_by_single_genre(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` per genre and gender; null gender marks the subtotal."""
    genres = F.array_remove(F.array_distinct(F.split("genres", r"\|")), "")
    totals = _movie_totals(ratings, viewers, movies).withColumn(
        "genre", F.explode(genres)
    )
    return _mean_from_totals(
        totals.groupingSets([["genre", "gender"], ["genre"]], "genre", "gender")
    )


def top_gender_gaps(
    ratings: DataFrame,
    viewers: DataFrame,
    movies: DataFrame,
    count: int,
    min_ratings: int,
) -> DataFrame:
    """Return the `count` movies whose mean ratings differ most between genders 'M' and 'F'.

    A movie needs at least `min_ratings` ratings from each gender. Ties go to the smaller movie id.
    """
    male_rating, female_rating = (
        F.when(F.col("gender") == code, F.col("rating")) for code in "MF"
    )
    means = (
        with_gender(
            ratings.filter(is_valid_rating()),
            viewers.filter(F.col("gender").isin("M", "F")),
        )
        .groupBy("movie_id")
        .agg(
            F.count(male_rating).alias("n_male"),
            F.count(female_rating).alias("n_female"),
            F.avg(male_rating).alias("mean_male"),
            F.avg(female_rating).alias("mean_female"),
        )
        .filter(F.least("n_male", "n_female") >= min_ratings)
    )
    sort_keys = [
        round_for_comparison(F.abs(F.col("mean_male") - F.col("mean_female"))).desc(),
        "movie_id",
    ]
    top_movies = means.orderBy(*sort_keys).limit(count)
    return (
        top_movies.withColumn("place", F.row_number().over(Window.orderBy(*sort_keys)))
        .join(movies, "movie_id", "left")
        .select(
            "place",
            "movie_id",
            "title",
            "n_male",
            "n_female",
            "mean_male",
            "mean_female",
        )
    )


def audience_sizes(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute exact `n_rows` and HyperLogLog `approx_viewers` per genre string and gender."""
    viewers_sketch = F.hll_sketch_agg("user_id", _SKETCH_BITS)
    return (
        with_genres(with_gender(ratings, viewers), movies)
        .groupBy("genres", "gender")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(viewers_sketch).alias("approx_viewers"),
        )
    )


def _mean_rating(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def _movie_totals(
    ratings: DataFrame, viewers: DataFrame, movies: DataFrame
) -> DataFrame:
    """Pre-aggregate by movie and gender so that popular movies do not skew the join to `movies`."""
    totals = (
        with_gender(ratings.filter(is_valid_rating()), viewers)
        .groupBy("movie_id", "gender")
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("stars"))
    )
    return with_genres(totals, movies)


def _mean_from_totals(grouped_totals: GroupedData) -> DataFrame:
    n_ratings = F.sum("n_ratings")
    return grouped_totals.agg(
        n_ratings.alias("n_ratings"), (F.sum("stars") / n_ratings).alias("mean_rating")
    )
