"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches.

Rerunning a backfill with the same `output` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.points import LabelCentroids, from_columns
from tastemill.plans.stages import new_shared_path, materialize
from tastemill.queries.deliveries import READ_RATINGS_DAT_SQL, dat_lines
from tastemill.queries.holdout import USER_MEAN_BASELINE_SQL, user_mean_baseline
from tastemill.queries.itemsets import CANDIDATE_SET_MATCHES_SQL
from tastemill.queries.points import DIMS, POINTS_SQL, specimens
from tastemill.sources.tables import read_table
from tastemill.streaming import baskets, deliveries, points, ratings
from tastemill.streaming.replay import replay_as_stream


def stream_movie_gender_averages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert each movie's mean rating by gender on every micro-batch."""
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "ratings"), output
    )
    viewers = read_table(spark, data_dir, "viewers")
    return ratings.track_movie_gender_averages(stream, viewers, job_dir).catch_up()


def stream_monthly_genre_averages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Track mean ratings per month and genre combination, including late-arriving ratings."""
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "ratings"), output
    )
    movies = read_table(spark, data_dir, "movies")
    return ratings.track_monthly_genre_averages(stream, movies, job_dir).catch_up()


MONTHLY_GENRE_AVERAGES_SQL = """
    SELECT date_trunc('month', rated_at)::DATE AS month_start, genres, count(*) AS n_ratings,
        avg(rating) AS mean_rating
    FROM ratings JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0 AND 5
        AND genres IS NOT NULL
    GROUP BY ALL
"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert the latest rating per user and movie, handling duplicates, updates and late data."""
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "ratings"), output
    )
    return ratings.upsert_latest_ratings(stream, job_dir).catch_up()


LATEST_RATINGS_SQL = """
    SELECT user_id, movie_id, rating, rated_at, count(*) OVER pair AS n_received
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""


def stream_holdout_errors(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Track the baseline's monthly prediction errors as the actual ratings arrive."""
    predictions = materialize(user_mean_baseline(spark, data_dir))
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "panel_ratings"), output
    )
    return ratings.track_prediction_errors(stream, predictions, job_dir).catch_up()


MONTHLY_ERRORS_SQL = f"""
    SELECT date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n_scored,
        avg(abs(rating - prediction)) AS mae, sqrt(avg((rating - prediction) ** 2)) AS rmse
    FROM panel_ratings JOIN ({USER_MEAN_BASELINE_SQL}) USING (user_id, movie_id)
    WHERE rating BETWEEN 0 AND 5 GROUP BY ALL
"""


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Ingest rating lines into typed and quarantine tables and return status counts per file."""
    stream, job_dir = _prepare_backfill_stream(
        dat_lines(spark, data_dir, "ratings"), output
    )
    return deliveries.ingest_ratings(stream, job_dir).catch_up()


RATING_FILE_LEDGER_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) - count(status) AS n_blank,
        count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'missing_field') AS n_missing_field,
        count(*) FILTER (status = 'bad_id') AS n_bad_id,
        count(*) FILTER (status = 'bad_rating') AS n_bad_rating
    FROM dat_lines LEFT JOIN ({READ_RATINGS_DAT_SQL}) USING (file_name, line_no)
    WHERE kind = 'ratings' GROUP BY ALL
"""


def stream_candidate_set_support(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Incrementally update the support of each candidate itemset as user baskets grow."""
    candidate_sets = read_table(spark, data_dir, "candidate_sets")
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "ratings"), output
    )
    return baskets.track_itemset_support(stream, candidate_sets, job_dir).catch_up()


CANDIDATE_SET_SUPPORT_SQL = f"""
    SELECT set_id, set_size, coalesce(support, 0) AS support
    FROM (SELECT set_id, count(DISTINCT movie_id) AS set_size FROM candidate_sets GROUP BY ALL)
    LEFT JOIN (SELECT set_id, count(*) AS support FROM ({CANDIDATE_SET_MATCHES_SQL}) GROUP BY ALL)
        USING (set_id)
"""


def stream_corating_edges(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Build the co-rating graph incrementally, linking users once they share three movies."""
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "panel_ratings"), output
    )
    return baskets.corating_edges(stream, job_dir).catch_up()


def stream_nearest_centroid(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Classify incoming points by nearest label centroid and flag whether their label matches."""
    centroids = LabelCentroids.fit(specimens(spark, data_dir), DIMS)
    stream, job_dir = _prepare_backfill_stream(
        read_table(spark, data_dir, "specimens"), output
    )
    return points.assign_nearest_centroid(
        from_columns(stream), centroids, job_dir
    ).catch_up()


NEAREST_CENTROID_SQL = f"""
    WITH {POINTS_SQL}, centroids AS (
        SELECT label AS assigned_label,
            [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4])] AS centroid
        FROM points WHERE label IS NOT NULL GROUP BY ALL
    )
    SELECT point_id, assigned_label, round(list_distance(features, centroid), 9) AS distance,
        label = assigned_label AS agrees
    FROM points, centroids
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, assigned_label) = 1
"""


def _prepare_backfill_stream(df: DataFrame, output: str) -> tuple[DataFrame, str]:
    """Return a stream that replays `df` and the working directory for the job that reads it."""
    job_dir = output or new_shared_path(df.sparkSession, "stream")
    return replay_as_stream(df, f"{job_dir}/input"), job_dir
