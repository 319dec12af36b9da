"""Rating averages, audience sizes and data quality checks for the ratings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.averages import genre_report, movie_report
from tastemill.operators import averages, quality
from tastemill.plans.stages import new_shared_path, union_all
from tastemill.sources.tables import read_table, read_tables, write_table

_STAR_JOIN_SQL = """
    ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
    WHERE rating BETWEEN 0 AND 5 AND gender IS NOT NULL AND genres IS NOT NULL
"""


def movie_gender_averages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the mean rating per movie and viewer gender, and write a sorted text report."""
    tables = read_tables(spark, data_dir, "ratings", "viewers")
    return movie_report(
        spark, *tables, output or new_shared_path(spark, "movie-averages")
    )


MOVIE_GENDER_AVERAGES_SQL = """
    SELECT movie_id, gender, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ratings JOIN viewers USING (user_id)
    WHERE movie_id IS NOT NULL AND rating BETWEEN 0 AND 5 AND gender IS NOT NULL
    GROUP BY ALL
"""


def genre_gender_averages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return the mean rating per genre combination and gender, and write a sorted text report."""
    tables = _read_star_schema(spark, data_dir)
    return genre_report(
        spark, *tables, output or new_shared_path(spark, "genre-averages")
    )


GENRE_GENDER_AVERAGES_SQL = f"""
    SELECT genres, gender, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {_STAR_JOIN_SQL} GROUP BY ALL
"""


def single_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per individual genre and gender; genre subtotals have a null gender."""
    return averages.mean_by_single_genre(*_read_star_schema(spark, data_dir))


SINGLE_GENRE_ROLLUP_SQL = f"""
    SELECT genre, gender, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM (
        SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, gender, rating
        FROM {_STAR_JOIN_SQL}
    )
    WHERE genre <> ''
    GROUP BY GROUPING SETS ((genre, gender), (genre))
"""


def gender_gap_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 movies with the largest difference in mean rating between men and women.

    Only movies with at least five ratings from each group are included.
    """
    return averages.top_gender_gaps(
        *_read_star_schema(spark, data_dir), count=100, min_ratings=5
    )


GENDER_GAP_MOVIES_SQL = """
    WITH means AS (
        SELECT movie_id,
            count(*) FILTER (gender = 'M') AS n_male, count(*) FILTER (gender = 'F') AS n_female,
            avg(rating) FILTER (gender = 'M') AS mean_male,
            avg(rating) FILTER (gender = 'F') AS mean_female
        FROM ratings JOIN viewers USING (user_id)
        WHERE movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
        GROUP BY ALL HAVING n_male >= 5 AND n_female >= 5
    )
    SELECT
        row_number() OVER (ORDER BY round(abs(mean_male - mean_female), 9) DESC, movie_id)::INT
            AS place,
        movie_id, title, n_male, n_female, mean_male, mean_female
    FROM means LEFT JOIN movies USING (movie_id)
    QUALIFY place <= 100
"""


def enriched_ratings(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Enrich ratings with viewer gender, movie title and genres, and write them as a table."""
    enriched_df = averages.enrich_ratings(*_read_star_schema(spark, data_dir))
    return write_table(
        enriched_df, output or new_shared_path(spark, "enriched-ratings")
    )


ENRICHED_RATINGS_SQL = """
    SELECT user_id, movie_id, rating, rated_at, gender, title, genres
    FROM ratings JOIN viewers USING (user_id) JOIN movies USING (movie_id)
"""


def rating_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null IDs, invalid ratings, unknown IDs and duplicates in both ratings tables."""
    viewers, movies = read_tables(spark, data_dir, "viewers", "movies")
    return union_all(
        quality.audit_integrity(
            read_table(spark, data_dir, name), viewers, movies
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("ratings", "panel_ratings")
    )


RATING_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS n_null_id,
        count(*) FILTER ((rating BETWEEN 0 AND 5) IS NOT TRUE) AS n_bad_rating,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM viewers)) AS n_unknown_user,
        count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unknown_movie,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_exact_repeats,
        (SELECT count(*) FROM (
            SELECT user_id, movie_id FROM {table}
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
            GROUP BY ALL HAVING count(DISTINCT rating) > 1
        )) AS n_conflicting_pairs
    FROM {table}
    """ for table in ("ratings", "panel_ratings"))


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers per genre combination and gender."""
    return averages.audience_sizes(*_read_star_schema(spark, data_dir))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with at least 0.5% of all ratings, which are hot keys in downstream jobs."""
    return quality.find_popular_movies(
        read_table(spark, data_dir, "ratings"), share=0.005
    )


def _read_star_schema(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "ratings", "viewers", "movies")
