"""Queries for user and movie similarity and neighborhood-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.ratings import is_valid_rating
from tastemill.jobs.predictions import predict_with_neighbors, report_errors
from tastemill.jobs.screening import screen_raters
from tastemill.operators import (
    backtest,
    corating,
    evaluation,
    fan_similarity,
    holdout,
    similarity,
)
from tastemill.operators.baskets import rated_pairs
from tastemill.operators.fans import fit_predictor
from tastemill.operators.neighborhood import NeighborhoodModel, Predictor
from tastemill.plans.stages import new_shared_path, materialize
from tastemill.queries.holdout import SPLIT_SQL, error_summary_sql, read_panel_tables
from tastemill.sources.tables import read_table, read_tables, write_table


def overlap_sql(table: str) -> str:
    """Build the CTEs `rated` (distinct user-movie pairs) and `shared` (overlap per user pair)."""
    return f"""
        rated AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n_movies
            FROM (SELECT DISTINCT user_id, movie_id FROM {table})
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        ),
        shared AS (
            SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
                a.n_movies AS n_movies_a, b.n_movies AS n_movies_b
            FROM rated AS a JOIN rated AS b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
            GROUP BY ALL
        )
    """


def histogram_sql(table: str) -> str:
    """Build a query that counts user pairs by their number of co-rated movies."""
    return f"""
        WITH {overlap_sql(table)}, users AS (SELECT DISTINCT user_id FROM rated)
        SELECT coalesce(n_shared, 0) AS n_shared, count(*) AS n_pairs
        FROM users AS a JOIN users AS b ON a.user_id < b.user_id
        LEFT JOIN shared ON user_a = a.user_id AND user_b = b.user_id
        GROUP BY ALL
    """


OVERLAP_SQL = overlap_sql("panel_ratings")

_PEARSON_SQL = """if(
    min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
        AND abs(corr(a.rating, b.rating)) > 1e-12,
    corr(a.rating, b.rating), 0
)"""

_WEIGHTS_SQL = f"""
    {SPLIT_SQL},
    means AS (SELECT user_id, avg(rating) AS user_mean FROM highest GROUP BY ALL),
    weights AS (
        SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_shared,
            avg(a.rating) AS own_mean, avg(b.rating) AS neighbor_mean, {_PEARSON_SQL} AS weight,
            if(sum(a.rating * b.rating) = 0, 0,
                sum(a.rating * b.rating) / sqrt(sum(a.rating ** 2) * sum(b.rating ** 2))) AS cosine
        FROM highest AS a JOIN highest AS b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
        GROUP BY ALL
    )
"""


def _predictions_sql(pairs_sql: str, neighbor_pcts: str = "20") -> str:
    """Build the `neighbors` and `predictions` CTEs for the pairs by ranking all movie raters."""
    return f"""
        WITH {_WEIGHTS_SQL}, asked AS (SELECT *, unnest([{neighbor_pcts}]) AS pct FROM ({pairs_sql})),
        raters AS (
            SELECT pct, asked.user_id, movie_id, rater.user_id AS neighbor_id,
                coalesce(weight, 0) AS weight, rating AS neighbor_rating, neighbor_mean
            FROM asked JOIN highest AS rater USING (movie_id)
            LEFT JOIN weights ON weights.user_id = asked.user_id
                AND weights.neighbor_id = rater.user_id
        ),
        neighbors AS (
            SELECT *, count(*) OVER pair AS n_raters,
                row_number() OVER (pair ORDER BY round(weight, 9) DESC, neighbor_id) AS place
            FROM raters WINDOW pair AS (PARTITION BY pct, user_id, movie_id)
            QUALIFY place <= n_raters * pct // 100 AND weight <> 0
        ),
        predictions AS (
            SELECT pct, user_id, movie_id, truth, count(weight) AS n_neighbors,
                least(5, greatest(0, user_mean + coalesce(
                    sum(weight * (neighbor_rating - neighbor_mean)) / sum(abs(weight)), 0
                ))) AS prediction
            FROM asked JOIN means USING (user_id)
            LEFT JOIN neighbors USING (pct, user_id, movie_id)
            GROUP BY pct, user_id, movie_id, truth, user_mean
        )
    """


def user_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with at least two co-rated movies, the minimum needed to compare them."""
    return corating.user_overlaps(
        read_table(spark, data_dir, "panel_ratings"), min_shared=2
    )


USER_PAIR_OVERLAP_SQL = f"WITH {OVERLAP_SQL} FROM shared WHERE n_shared >= 2"


def user_overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user pairs by overlap size, including zero, to help choose the graph's threshold."""
    return corating.overlap_histogram(read_table(spark, data_dir, "panel_ratings"))


USER_OVERLAP_HISTOGRAM_SQL = histogram_sql("panel_ratings")


def user_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's peers by overlap size, including zero, to find users with few neighbors."""
    return corating.partner_counts(read_table(spark, data_dir, "panel_ratings"))


USER_PARTNER_COUNTS_SQL = f"""
    WITH {OVERLAP_SQL}, users AS (SELECT DISTINCT user_id FROM rated)
    SELECT a.user_id, coalesce(n_shared, 0) AS n_shared, count(*) AS n_partners
    FROM users AS a JOIN users AS b ON a.user_id <> b.user_id
    LEFT JOIN shared
        ON user_a = least(a.user_id, b.user_id) AND user_b = greatest(a.user_id, b.user_id)
    GROUP BY ALL
"""


def contrary_rater_screen(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Return each user's correlation with the consensus of the other raters.

    Also writes the ratings to `output`, excluding users flagged as negatively correlated.
    """
    output = output or new_shared_path(spark, "screened-ratings")
    return screen_raters(spark, read_table(spark, data_dir, "panel_ratings"), output)


CONTRARY_RATER_SCREEN_SQL = """
    WITH kept AS (
        SELECT user_id, movie_id, max(rating) AS rating, count(*) AS n_rows FROM panel_ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5 GROUP BY ALL
    ),
    compared AS (
        SELECT a.*, round(avg(b.rating), 13) AS consensus
        FROM kept AS a LEFT JOIN kept AS b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
        GROUP BY ALL
    )
    SELECT user_id, sum(n_rows)::BIGINT AS n_rows, count(consensus) AS n_compared,
        if(regr_sxx(rating, consensus) > 1e-20 AND regr_syy(rating, consensus) > 1e-20,
            round(corr(rating, consensus), 9), 0) AS agreement,
        n_compared >= 5 AND agreement < 0 AS is_contrary
    FROM compared GROUP BY user_id
"""


def user_pearson_similarity(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Write and return Pearson correlations and co-rated means per user pair in the training set."""
    weights = (
        similarity.compute_correlations(
            _load_training_ratings(spark, data_dir), "user_id", "movie_id"
        )
        .withColumnsRenamed({"member_a": "user_a", "member_b": "user_b"})
        .withColumn("weight", round_for_comparison("weight"))
    )
    return write_table(weights, output or new_shared_path(spark, "user-similarity"))


USER_PEARSON_SIMILARITY_SQL = f"""
    WITH {_WEIGHTS_SQL}
    SELECT user_id AS user_a, neighbor_id AS user_b, n_shared, own_mean AS mean_a,
        neighbor_mean AS mean_b, round(weight, 9) AS weight
    FROM weights WHERE user_id < neighbor_id AND n_shared >= 2
"""


def user_correlation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket correlations by overlap size to show how much overlap makes them reliable."""
    return fan_similarity.compute_correlation_histogram(
        _load_training_ratings(spark, data_dir)
    )


USER_CORRELATION_HISTOGRAM_SQL = f"""
    WITH {_WEIGHTS_SQL}
    SELECT n_shared, floor(round(weight * 10, 9))::INT AS tenths, count(*) AS n_pairs
    FROM weights WHERE user_id < neighbor_id AND n_shared >= 2 GROUP BY ALL
"""


def corated_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 neighbors by cosine similarity over at least 3 co-rated movies."""
    return fan_similarity.find_nearest_users(
        _load_training_ratings(spark, data_dir), count=10, min_shared=3
    )


CORATED_COSINE_NEIGHBORS_SQL = f"""
    WITH {_WEIGHTS_SQL}
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT
            AS place,
        neighbor_id, n_shared, cosine
    FROM weights WHERE n_shared >= 3 QUALIFY place <= 10
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 most correlated movies, requiring at least 5 raters in common."""
    valid_ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    ratings = materialize(holdout.keep_highest_ratings(valid_ratings))
    return similarity.find_similar_movies(ratings, count=10, min_shared=5)


SIMILAR_MOVIES_SQL = f"""
    WITH highest AS (
        SELECT user_id, movie_id, max(rating) AS rating FROM ratings
        WHERE rating BETWEEN 0 AND 5 GROUP BY ALL
    ),
    weights AS (
        SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared, {_PEARSON_SQL} AS weight
        FROM highest AS a JOIN highest AS b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY ALL
    )
    SELECT movie_id,
        row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 9) DESC, similar_id)::INT
            AS place,
        similar_id, n_shared, weight
    FROM weights WHERE n_shared >= 5 AND round(weight, 9) > 0 QUALIFY place <= 10
"""


def user_cf_predict_holdout(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Predict holdout ratings from each movie's most correlated raters and write a text report."""
    output = output or new_shared_path(spark, "neighbor-predictions")
    return predict_with_neighbors(spark, *read_panel_tables(spark, data_dir), output)


USER_CF_PREDICT_HOLDOUT_SQL = f"""
    {_predictions_sql("FROM targets")} SELECT user_id, movie_id, prediction, truth FROM predictions
"""


def user_cf_error_report(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute error buckets and metrics for the neighborhood predictions and write a report."""
    output = output or new_shared_path(spark, "neighbor-errors")
    summary = report_errors(neighborhood_predictions(spark, data_dir), output)
    return summary.withColumn(
        "mse_pow_neg2", F.try_divide(F.lit(1.0), F.col("mse") * F.col("mse"))
    )


USER_CF_ERROR_REPORT_SQL = f"""
    SELECT *, 1 / nullif(mse * mse, 0) AS mse_pow_neg2
    FROM ({error_summary_sql(USER_CF_PREDICT_HOLDOUT_SQL)})
"""


def holdout_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors used for each prediction, with their ranks, weights and ratings."""
    pairs = rated_pairs(read_table(spark, data_dir, "holdout_pairs"))
    return _fit_model(spark, data_dir, pairs).neighbors(pairs)


HOLDOUT_NEIGHBORS_SQL = f"""
    {_predictions_sql("FROM targets")}
    SELECT user_id, movie_id, neighbor_id, n_raters, place, weight, neighbor_rating, neighbor_mean
    FROM neighbors
"""


def cf_errors_by_genre_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate neighborhood prediction errors by genres and gender, keeping null groups."""
    viewers, movies = read_tables(spark, data_dir, "viewers", "movies")
    predictions = neighborhood_predictions(spark, data_dir)
    enriched = predictions.join(viewers, "user_id", "left").join(
        movies, "movie_id", "left"
    )
    return evaluation.compute_errors_by_group(enriched, "genres", "gender")


CF_ERRORS_BY_GENRE_GENDER_SQL = f"""
    SELECT genres, gender, count(*) AS n_scored, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT *, round(abs(truth - prediction), 9) AS miss FROM ({USER_CF_PREDICT_HOLDOUT_SQL}))
    LEFT JOIN viewers USING (user_id) LEFT JOIN movies USING (movie_id)
    WHERE truth IS NOT NULL GROUP BY ALL
"""


def cf_neighborhood_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE using 10, 20, 50 and 100 percent of a movie's raters as neighbors."""
    targets = _load_targets(spark, data_dir)
    return _fit_holdout_predictor(spark, data_dir, targets).sweep(
        targets, (10, 20, 50, 100)
    )


CF_NEIGHBORHOOD_SWEEP_SQL = f"""
    {_predictions_sql("FROM targets WHERE truth IS NOT NULL", "10, 20, 50, 100")}
    SELECT pct AS neighbor_pct, count(truth) AS n_scored,
        count(*) FILTER (n_neighbors = 0) AS n_fallback,
        sqrt(avg((truth - prediction) ** 2)) AS rmse
    FROM (VALUES (10), (20), (50), (100)) AS tried(pct) LEFT JOIN predictions USING (pct)
    GROUP BY ALL
"""


def cf_quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictions of each quarter's new ratings, training on all earlier ratings."""
    return backtest.backtest_by_quarter(read_table(spark, data_dir, "panel_ratings"))


def user_cf_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated movies per user based on the ratings of similar users."""
    return _fit_model(spark, data_dir).recommend(count=10)


_CANDIDATES_SQL = """
    SELECT *, NULL AS truth FROM (
        SELECT weights.user_id, movie_id
        FROM weights
        JOIN (FROM highest QUALIFY count(*) OVER (PARTITION BY movie_id) >= 5) AS rater
            ON rater.user_id = neighbor_id
        WHERE weight > 0
        EXCEPT SELECT user_id, movie_id FROM highest
    )
"""

USER_CF_TOP_MOVIES_SQL = f"""
    {_predictions_sql(_CANDIDATES_SQL)}
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id)::INT
            AS place,
        movie_id, prediction
    FROM predictions QUALIFY place <= 10
"""


def neighborhood_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `user_cf_predict_holdout` without writing a report."""
    targets = _load_targets(spark, data_dir)
    return _fit_holdout_predictor(spark, data_dir, targets).predict(targets)


def _load_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        holdout.keep_highest_ratings(
            holdout.select_training_rows(*read_panel_tables(spark, data_dir))
        )
    )


def _fit_model(
    spark: SparkSession, data_dir: str, target_pairs: DataFrame | None = None
) -> NeighborhoodModel:
    return NeighborhoodModel.fit(
        holdout.select_training_rows(*read_panel_tables(spark, data_dir)), target_pairs
    )


def _fit_holdout_predictor(
    spark: SparkSession, data_dir: str, targets: DataFrame
) -> Predictor:
    return fit_predictor(
        holdout.select_training_rows(*read_panel_tables(spark, data_dir)), targets
    )


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(holdout.build_targets(*read_panel_tables(spark, data_dir)))
