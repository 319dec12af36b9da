"""Nearest users and correlation histograms that handle skew from co-rated popular movies.

Both are exact and expect a materialized table with one rating per `user_id, movie_id`. With fewer
than `min_shared` popular movies, the overlap join suffices, as it never self-joins on them.
Otherwise, fans (users who rated at least `min_shared` popular movies) are compared by profile
class, and the result is corrected for the user pairs that also share a non-popular movie.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison, integer_divide
from tastemill.functions.ratings import RATING_KEY
from tastemill.functions.vectors import cosine_from_sums
from tastemill.operators import similarity
from tastemill.operators.hit_profiles import SIMILARITY_TERMS, PopularMovieProfiles
from tastemill.operators.hits import PopularMovies
from tastemill.plans.ordering import (
    with_row_numbers,
    with_running_sums,
    top_n_per_group,
)
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize

_NEIGHBOR_KEYS = ["user_id", "neighbor_id"]
_SIMILARITY_COLUMNS = ["n_shared", "cosine"]


def find_nearest_users(ratings: DataFrame, count: int, min_shared: int) -> DataFrame:
    """Find each user's `count` nearest neighbours by cosine similarity over shared ratings.

    Ties are broken by the smaller id. Fans are ranked once per profile class. Each fan skips its
    own entry and users with whom it shares a non-popular movie, so it only needs to read `count`
    entries plus the number skipped.
    """
    popular_movies = PopularMovies.of(ratings)
    if len(popular_movies.movie_ids) < min_shared:
        return similarity.find_cosine_neighbors(ratings, count, min_shared)
    profiles = PopularMovieProfiles.of(ratings, popular_movies)
    is_ranked = (F.col("on_hits.n_shared") >= min_shared).alias("is_ranked")
    explicit_pairs = similarity.symmetrize_pairs(
        profiles.acquaintances(min_shared), *_NEIGHBOR_KEYS
    )
    explicit_pairs = materialize(
        explicit_pairs.select(
            *_NEIGHBOR_KEYS, *_similarity_columns("on_all"), is_ranked
        )
    )

    skip_counts = aggregate_for_join(
        explicit_pairs.filter("is_ranked"), ["user_id"], n_passed=F.count("*")
    )
    fans = profiles.fans(min_shared).join(skip_counts, "user_id", "left")
    fans = materialize(fans.withColumn("depth", F.zeroifnull("n_passed") + 1 + count))
    class_neighbors = (
        fans.selectExpr("user_id", "class", "explode(sequence(0, depth - 1)) AS turn")
        .join(
            _rankings(fans, profiles.class_links(fans, min_shared)), ["class", "turn"]
        )
        .filter("user_id != neighbor_id")
        .join(explicit_pairs.filter("is_ranked"), _NEIGHBOR_KEYS, "left_anti")
    )
    candidates = class_neighbors.select(*_NEIGHBOR_KEYS, *_SIMILARITY_COLUMNS).union(
        explicit_pairs.select(*_NEIGHBOR_KEYS, *_SIMILARITY_COLUMNS)
    )
    order_by = [round_for_comparison("cosine").desc(), "neighbor_id"]
    nearest = top_n_per_group(candidates, ["user_id"], order_by, count)
    return nearest.select("user_id", "place", "neighbor_id", *_SIMILARITY_COLUMNS)


def compute_correlation_histogram(ratings: DataFrame, min_shared: int = 2) -> DataFrame:
    """Count user pairs (`n_pairs`) by `n_shared` movies and Pearson correlation in `tenths`.

    Correlations are rounded down, and are 0 if either user's shared ratings have zero variance.
    """
    popular_movies = PopularMovies.of(ratings)
    if len(popular_movies.movie_ids) < min_shared:
        pairs = similarity.sum_shared_terms(ratings, *RATING_KEY, min_shared)
        bin_counts = pairs.select(
            F.inline(F.array(_histogram_entry(F.struct(*SIMILARITY_TERMS), F.lit(2))))
        )
    else:
        profiles = PopularMovieProfiles.of(ratings, popular_movies)
        class_pairs = profiles.class_links(
            materialize(profiles.fans(min_shared)), min_shared
        )
        n_ordered_pairs = F.expr("n_members * (n_others - int(class = other))")
        baseline_counts = class_pairs.select(
            F.inline(F.array(_histogram_entry(F.col("on_hits"), n_ordered_pairs)))
        )
        corrections = F.array(
            _histogram_entry(F.col("on_hits"), F.lit(-2)),
            _histogram_entry(F.col("on_all"), F.lit(2)),
        )
        bin_counts = baseline_counts.union(
            profiles.acquaintances(min_shared).select(F.inline(corrections))
        )
    return (
        bin_counts.filter(F.col("n_shared") >= min_shared)
        .groupBy("n_shared", "tenths")
        .agg(integer_divide(F.sum("n_ordered"), 2).alias("n_pairs"))
        .filter("n_pairs > 0")
    )


def _rankings(fans: DataFrame, class_pairs: DataFrame) -> DataFrame:
    """Rank each class's nearest fans (zero-based `turn`), up to its members' maximum `depth`.

    Classes with equal cosine similarity form a level. Only the levels within that depth are
    expanded to individual users, with at most `depth` users per class.
    """
    class_pairs = class_pairs.select(
        "class", "other", "n_others", *_similarity_columns("on_hits")
    )
    class_pairs = materialize(
        class_pairs.withColumn("level", round_for_comparison("cosine"))
    )
    levels = class_pairs.groupBy("class", "level").agg(
        F.sum("n_others").alias("n_level")
    )
    top_levels = (
        with_running_sums(
            levels, [F.desc("level")], ["class"], n_so_far=F.col("n_level")
        )
        .join(aggregate_for_join(fans, ["class"], depth=F.max("depth")), "class")
        .filter("n_so_far - n_level < depth")
    )
    members = fans.selectExpr("class AS other", "user_id AS neighbor_id")
    candidates = (
        class_pairs.join(top_levels, ["class", "level"])
        .selectExpr(
            "*", "explode(sequence(0, least(depth, n_others) - 1)) AS member_no"
        )
        .join(
            with_row_numbers(members, "member_no", ["neighbor_id"], ["other"]),
            ["other", "member_no"],
        )
        .select("class", "depth", "level", "neighbor_id", *_SIMILARITY_COLUMNS)
    )
    ranked = with_row_numbers(
        candidates, "turn", [F.desc("level"), "neighbor_id"], ["class"]
    )
    return materialize(ranked.filter("turn < depth").drop("depth", "level"))


def _similarity_columns(sums_col: str) -> list[Column]:
    sums = F.col(sums_col)
    cosine = cosine_from_sums(sums["product"], sums["squares_a"], sums["squares_b"])
    return [sums["n_shared"].cast("bigint").alias("n_shared"), cosine.alias("cosine")]


def _histogram_entry(sums: Column, n_ordered_pairs: Column) -> Column:
    """Build a struct that adds `n_ordered_pairs` to the bin for the summed `SIMILARITY_TERMS`."""
    correlation = similarity.pearson({name: sums[name] for name in SIMILARITY_TERMS})
    return F.struct(
        sums["n_shared"].cast("bigint").alias("n_shared"),
        F.floor(round_for_comparison(correlation * 10)).cast("int").alias("tenths"),
        n_ordered_pairs.cast("bigint").alias("n_ordered"),
    )
