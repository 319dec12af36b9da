"""Walk-forward backtest of neighbourhood-based collaborative filtering.

When two users rate the same movie, the earlier rater is a candidate neighbour of the later one,
weighted by their similarity on previously co-rated movies. Each pair's similarity terms are
aggregated once per quarter, and running sums give the weights for all quarters. This avoids
replicating ratings into later quarters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.ratings import RATING_KEY, is_valid_rating
from tastemill.operators import similarity
from tastemill.operators.evaluation import prediction_error, rmse
from tastemill.operators.fans import fit_predictor
from tastemill.operators.hits import PopularMovies
from tastemill.operators.neighborhood import NEIGHBOR_PCT, prediction, shifts_among
from tastemill.operators.overlap import overlaps
from tastemill.operators.vicinities import NeighborhoodBlocks, extract_prediction_shifts
from tastemill.plans.skew import suffix_columns, aggregate_for_join
from tastemill.plans.stages import materialize, union_all

# A user pair needs two co-rated movies to compute a weight, plus a third one to predict.
_MIN_SHARED = 3


def backtest_by_quarter(ratings: DataFrame) -> DataFrame:
    """Evaluate each calendar quarter by predicting its ratings from all earlier quarters.

    Ratings are deduplicated to the earliest per user and movie. Returns `quarter_start, n_train,
    n_test`, `n_scored` (ratings by previously seen users), `n_fallback` (scored ratings with no
    contributing neighbour), `cf_rmse`, and `mean_rmse` for the user-mean baseline. With three or
    more popular movies there are too many user pairs, so the model is refitted for each quarter.
    """
    dated_ratings = ratings.filter(is_valid_rating() & F.col("rated_at").isNotNull())
    earliest = F.min(F.struct("rated_at", -F.col("rating"), "rating"))
    quarter = F.trunc(earliest.rated_at.cast("date"), "quarter").alias("quarter")
    first_ratings = materialize(
        dated_ratings.groupBy(*RATING_KEY).agg(quarter, earliest.rating.alias("rating"))
    )
    popular = PopularMovies.of(first_ratings)
    shifts = (
        _neighborhood_shifts(first_ratings, popular)
        if len(popular.movie_ids) < _MIN_SHARED
        else _shifts_by_refitting(first_ratings)
    )

    prior_user_totals = _prior_quarter_totals(
        first_ratings, ["user_id"], n_rated=F.lit(1), total=F.col("rating")
    )
    scored = (
        first_ratings.withColumnRenamed("rating", "truth")
        .join(prior_user_totals, ["user_id", "quarter"])
        .join(shifts.toDF(*RATING_KEY, "shift"), RATING_KEY, "left")
        .withColumn("user_mean", F.col("total") / F.col("n_rated"))
        .withColumn("prediction", prediction("shift"))
    )
    metrics = scored.groupBy(F.col("quarter").alias("quarter_start")).agg(
        F.count("*").alias("n_test"),
        F.count("user_mean").alias("n_scored"),
        (F.count("user_mean") - F.count("shift")).alias("n_fallback"),
        rmse(prediction_error()).alias("cf_rmse"),
        rmse(prediction_error("user_mean")).alias("mean_rmse"),
    )
    n_train = F.sum("n_test").over(Window.orderBy("quarter_start")) - F.col("n_test")
    return metrics.select(
        "quarter_start", n_train.alias("n_train"), *metrics.columns[1:]
    )


def _prior_quarter_totals(
    df: DataFrame, keys: list[str], **measures: Column
) -> DataFrame:
    """Sum each measure over all earlier quarters, per key and `quarter`; null in a key's first."""
    key_window = Window.partitionBy(*keys).orderBy("quarter")
    prior_quarters = key_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, "quarter").agg(
        *(F.sum(col).alias(name) for name, col in measures.items())
    )
    return totals.withColumns(
        {name: F.sum(name).over(prior_quarters) for name in measures}
    )


def _neighborhood_shifts(ratings: DataFrame, popular: PopularMovies) -> DataFrame:
    """Compute running sums in the tasks that form the pairs; use joins if a user is oversized."""
    period_ratings = ratings.selectExpr(
        *RATING_KEY, "double(rating) AS rating", "unix_date(quarter) AS period"
    )
    blocks = NeighborhoodBlocks.of(period_ratings, popular, is_asked=F.lit(True))
    if blocks.oversized is not None:
        return _shifts_by_running_sums(ratings)
    return extract_prediction_shifts(blocks.outcomes([NEIGHBOR_PCT]), [NEIGHBOR_PCT])


def _shifts_by_running_sums(ratings: DataFrame) -> DataFrame:
    co_ratings = _shared_movies(ratings).withColumn(
        "quarter", F.greatest("quarter_a", "quarter_b")
    )
    co_ratings = materialize(co_ratings)
    pair_key = ["user_id_a", "user_id_b"]
    terms = {
        "n_shared": F.lit(1),
        **similarity.terms(F.col("rating_a"), F.col("rating_b")),
    }

    def earlier_rater_col(name: str) -> Column:
        return F.expr(f"if(quarter_a < quarter_b, {name}_a, {name}_b)")

    candidate_neighbors = (
        co_ratings.filter("quarter_a != quarter_b")
        .join(
            _prior_quarter_totals(co_ratings, pair_key, **terms).filter("n_shared > 1"),
            [*pair_key, "quarter"],
        )
        .select(
            F.expr("if(quarter_a > quarter_b, user_id_a, user_id_b) AS user_id"),
            "movie_id",
            "quarter",
            earlier_rater_col("user_id").alias("neighbor_id"),
            earlier_rater_col("rating").alias("neighbor_rating"),
            (earlier_rater_col("sum") / F.col("n_shared")).alias("neighbor_mean"),
            similarity.pearson({name: F.col(name) for name in terms}).alias("weight"),
        )
        .filter(round_for_comparison("weight") != 0)
        .join(
            _prior_quarter_totals(ratings, ["movie_id"], n_raters=F.lit(1)),
            ["movie_id", "quarter"],
        )
    )
    return shifts_among(candidate_neighbors, [NEIGHBOR_PCT])


def _shared_movies(ratings: DataFrame) -> DataFrame:
    """Return both ratings of each co-rated movie for user pairs with enough overlap.

    The join starts from the user with fewer ratings.
    """
    rating_counts = aggregate_for_join(
        ratings.selectExpr("user_id AS member"), ["member"], size=F.count("*")
    )
    pairs = overlaps(ratings, *RATING_KEY, _MIN_SHARED)
    for side in "ab":
        pairs = pairs.join(suffix_columns(rating_counts, side), f"member_{side}")
    pairs = pairs.selectExpr(
        "if(size_a <= size_b, member_a, member_b) AS user_id_a",
        "if(size_a <= size_b, member_b, member_a) AS user_id_b",
    )
    ratings_a, ratings_b = (
        suffix_columns(ratings, side, keep=["movie_id"]) for side in "ab"
    )
    return pairs.join(ratings_a, "user_id_a").join(ratings_b, ["user_id_b", "movie_id"])


def _shifts_by_refitting(ratings: DataFrame) -> DataFrame:
    shifts = []
    for [quarter] in ratings.select("quarter").distinct().collect():
        train = ratings.filter(ratings.quarter < quarter)
        targets = ratings.filter(ratings.quarter == quarter)
        shifts.append(
            materialize(fit_predictor(train, targets).shifts(targets, [NEIGHBOR_PCT]))
        )
    return union_all(shifts)
