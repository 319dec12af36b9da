"""Dense per-user rating vectors over the popular movies, used to avoid a skewed self-join.

The similarity of two users who share only popular movies depends only on their profiles, so users
with identical profiles form an equivalence class that is compared once. Pairs that also share a
non-popular movie are few, and are compared individually.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY
from tastemill.operators import similarity
from tastemill.operators.hits import PopularMovies
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize

SIMILARITY_TERMS = ["n_shared", "sum_a", "sum_b", "squares_a", "squares_b", "product"]


@dataclass(frozen=True)
class PopularMovieProfiles:
    """Ratings together with the `user_id, profile` of every user who rated a popular movie.

    `ratings` must be materialized, with one row per user and movie.
    """

    ratings: DataFrame
    hits: PopularMovies
    profiles: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, popular_movies: PopularMovies) -> Self:
        """Build profiles with one element per popular movie, null if the user has not rated it."""
        rating_columns = (
            F.max(F.when(ratings.movie_id == movie_id, ratings.rating))
            for movie_id in popular_movies.movie_ids
        )
        by_user = ratings.filter(popular_movies.is_hit()).groupBy("user_id")
        return cls(
            ratings,
            popular_movies,
            materialize(by_user.agg(F.array(*rating_columns).alias("profile"))),
        )

    def fans(self, min_popular_movies: int) -> DataFrame:
        """Return the users who rated at least `min_popular_movies` popular movies.

        Each user's `class` is the smallest user id with the same `profile`.
        """
        users = self.profiles.filter(
            F.size(F.array_compact("profile")) >= min_popular_movies
        )
        return users.join(
            aggregate_for_join(users, ["profile"], **{"class": F.min("user_id")}),
            "profile",
        )

    def acquaintances(self, min_shared: int, involving: str | None = None) -> DataFrame:
        """Return the pairs `member_a < member_b` that share a non-popular movie.

        A pair must share at least `min_shared` movies in total. Its `SIMILARITY_TERMS` are summed
        over the popular movies in `on_hits`, and over all movies in `on_all`.
        """
        pairs = similarity.sum_shared_terms(
            self.ratings.filter(~self.hits.is_hit()), *RATING_KEY, 1, involving
        )
        for side in "ab":
            pairs = pairs.join(
                self.profiles.toDF(f"member_{side}", side), f"member_{side}", "left"
            )
        n_shared_popular = F.zeroifnull(F.array_size(_shared_popular_ratings("a", "b")))
        total_terms = F.struct(
            *(
                (F.col(name) + F.col("on_hits")[name]).alias(name)
                for name in SIMILARITY_TERMS
            )
        )
        return (
            pairs.filter(F.col("n_shared") + n_shared_popular >= min_shared)
            .withColumn("on_hits", sum_profile_terms("a", "b"))
            .select("member_a", "member_b", "on_hits", total_terms.alias("on_all"))
        )

    def class_links(self, users: DataFrame, min_shared: int) -> DataFrame:
        """Pair each `class` with itself and every `other` class that shares enough popular movies.

        `users` is the materialized result of `fans`. Each row has the class sizes `n_members` and
        `n_others`, and the summed `SIMILARITY_TERMS` in `on_hits`. Which of the two classes is
        side a of these terms is unspecified.
        """
        classes = materialize(
            users.groupBy("class", "profile").agg(F.count("*").alias("n_members"))
        )
        representatives = classes.selectExpr("class AS user_id")
        class_ratings = self.ratings.filter(self.hits.is_hit()).join(
            representatives, "user_id", "left_semi"
        )
        pairs = similarity.sum_shared_terms(
            materialize(class_ratings), *RATING_KEY, min_shared
        )
        popular_terms = F.struct(
            *(F.col(name).cast("double").alias(name) for name in SIMILARITY_TERMS)
        )
        inter_class = similarity.symmetrize_pairs(pairs, "class", "other").select(
            "class", "other", popular_terms
        )
        intra_class = classes.select(
            "class", "class", sum_profile_terms("profile", "profile")
        )
        sizes = classes.drop("profile")
        links = inter_class.union(intra_class).toDF("class", "other", "on_hits")
        return links.join(sizes, "class").join(sizes.toDF("other", "n_others"), "other")


def sum_profile_terms(profile_a: str, profile_b: str) -> Column:
    """Sum the `SIMILARITY_TERMS` of two profile columns.

    Uses `aggregate` because the unrolled sums generate more code than the JVM will compile.
    """

    def add_terms(acc: Column, rating_pair: Column) -> Column:
        terms = {
            "n_shared": F.lit(1),
            **similarity.terms(rating_pair[0], rating_pair[1]),
        }
        return F.struct(
            *((acc[name] + terms[name]).alias(name) for name in SIMILARITY_TERMS)
        )

    zeros = F.struct(*(F.lit(0.0).alias(name) for name in SIMILARITY_TERMS))
    return F.coalesce(
        F.aggregate(_shared_popular_ratings(profile_a, profile_b), zeros, add_terms),
        zeros,
    )


def _shared_popular_ratings(profile_a: str, profile_b: str) -> Column:
    """Return the pair of ratings for each popular movie that is rated in both profiles."""
    rating_pairs = F.zip_with(
        profile_a, profile_b, lambda x, y: F.when((x + y).isNotNull(), F.array(x, y))
    )
    return F.array_compact(rating_pairs)
