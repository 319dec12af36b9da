"""Detect users whose ratings are negatively correlated with the consensus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.ratings import RATING_KEY
from tastemill.functions.vectors import cosine_from_sums
from tastemill.plans.skew import aggregate_for_join

MIN_COMPARED_RATINGS = 5

# Differences between means below this tolerance are floating-point rounding error.
_EPSILON = 1e-12


def flag_contrary_raters(
    valid_ratings: DataFrame, min_compared: int = MIN_COMPARED_RATINGS
) -> DataFrame:
    """Return each user's `n_rows`, `agreement` with the consensus, and `is_contrary` flag.

    Ratings are deduplicated to the highest per user and movie, and the consensus is the movie's
    leave-one-out mean. `agreement` is the correlation between the two over the `n_compared` movies
    that have another rater, or 0 if either has zero variance. A user is flagged if the agreement
    is negative and based on at least `min_compared` movies.
    """
    deduplicated = valid_ratings.groupBy(*RATING_KEY).agg(
        F.max("rating").alias("rating"), F.count("*").alias("n_rows")
    )
    # Decimal sums are exact, so subtracting the user's own rating leaves no rounding residue.
    decimal_rating = F.col("rating").cast("decimal(27,20)")
    movie_totals = aggregate_for_join(
        deduplicated, ["movie_id"], total=F.sum(decimal_rating), n=F.count("*")
    )
    consensus = F.try_divide(
        (F.col("total") - decimal_rating).cast("double"), F.col("n") - 1
    )
    with_consensus = deduplicated.join(movie_totals, "movie_id").withColumns(
        {"consensus": consensus, "own": F.when(F.col("n") > 1, F.col("rating"))}
    )
    variances = (
        F.when(F.max(x) - F.min(x) > _EPSILON, F.var_pop(x))
        for x in ("own", "consensus")
    )
    user_stats = with_consensus.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("consensus").alias("n_compared"),
        round_for_comparison(
            cosine_from_sums(F.covar_pop("own", "consensus"), *variances)
        ).alias("agreement"),
    )
    is_contrary = (F.col("n_compared") >= min_compared) & (F.col("agreement") < 0)
    return user_stats.withColumn("is_contrary", is_contrary)
