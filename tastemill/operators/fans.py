"""Neighbourhood predictions that avoid self-joining the raters of co-rated popular movies.

A fan is a user who rated at least two popular movies, and so has a weight for nearly every other
fan. If two users share no other movie, their weight depends only on their popular-movie ratings.
Users with identical popular-movie ratings therefore form a profile class, and a movie's raters are
ranked once per class, grouped by their own class.

A fan's ranking differs from the class ranking only in the `n_known` raters with whom the fan shares
a non-popular movie. These move the neighbourhood cutoff by at most `n_known` positions. Raters
before that boundary range are aggregated with running sums, and only the range itself is ranked per
user. If the cutoff falls among zero-weight raters, no ranking is needed: the neighbourhood includes
every positive weight and no negative one.

This applies only to a fan's predictions for popular movies. All others use `NeighborhoodBlocks`.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.functions.ratings import RATING_KEY
from tastemill.operators import holdout, neighborhood, similarity
from tastemill.operators.hit_profiles import (
    SIMILARITY_TERMS,
    PopularMovieProfiles,
    sum_profile_terms,
)
from tastemill.operators.hits import PopularMovies
from tastemill.operators.neighborhood import NeighborhoodModel, Predictor
from tastemill.operators.vicinities import (
    NeighborhoodBlocks,
    BlockNeighborhoodModel,
    extract_prediction_shifts,
)
from tastemill.plans.ordering import with_running_sums
from tastemill.plans.skew import salted_join, aggregate_for_join
from tastemill.plans.stages import materialize, union_all

_REQUEST_KEYS = ["class", "movie_id"]
_WEIGHT_LEVEL_KEYS = [*_REQUEST_KEYS, "ranked_weight"]
_RATER_GROUP_KEYS = ["movie_id", "rater_class"]
_PREDICTION_KEYS = [*RATING_KEY, "pct"]
# Neighbourhood sums: rater count, non-zero weight count, weighted deviations and absolute weights.
_SUM_COLUMNS = ["places", "voices", "pull", "mass"]


def fit_predictor(train: DataFrame, target_users: DataFrame) -> Predictor:
    """Fit the cheaper of two models that are equivalent for the `user_id`s in `target_users`.

    Training rows from `holdout.split` are used as is; other inputs are materialized first.
    """
    ratings = holdout.keep_highest_ratings(train)
    if "is_highest" not in train.columns:
        ratings = materialize(ratings)
    popular_movies = PopularMovies.of(ratings)
    if len(popular_movies.movie_ids) > 1:
        return ProfileClassModel.of(
            materialize(neighborhood.with_served(ratings, target_users)), popular_movies
        )
    return BlockNeighborhoodModel(ratings, popular_movies)


@dataclass(frozen=True)
class ProfileClassModel(Predictor):
    """Predictor that shares neighbour rankings between users of the same profile class.

    `fans` holds each fan's `class` and rating `profile`; `profiles` covers all users.
    """

    fans: DataFrame
    profiles: PopularMovieProfiles

    @classmethod
    def of(cls, ratings: DataFrame, popular_movies: PopularMovies) -> Self:
        """Fit the model on the output of `neighborhood.stored_ratings`."""
        profiles = PopularMovieProfiles.of(ratings, popular_movies)
        return cls(ratings.drop("served"), materialize(profiles.fans(2)), profiles)

    @cached_property
    def acquainted(self) -> NeighborhoodModel:
        """Materialized weights between `served` users and those sharing a non-popular movie.

        Each row includes the `class_weight` and `class_mean` that it overrides.
        """
        user_pairs = _with_denoised_weight(
            self.profiles.acquaintances(2, "served"), "weight", "on_all"
        )
        user_pairs = _with_denoised_weight(user_pairs, "class_weight", "on_hits")
        directions = [
            F.struct(
                F.col(f"member_{user_side}").alias("user_id"),
                F.col(f"member_{neighbor_side}").alias("neighbor_id"),
                _shared_mean("on_all", neighbor_side).alias("neighbor_mean"),
                _shared_mean("on_hits", neighbor_side).alias("class_mean"),
            )
            for user_side, neighbor_side in ("ab", "ba")
        ]
        neighbors = materialize(
            user_pairs.select(F.inline(F.array(*directions)), "weight", "class_weight")
        )
        return NeighborhoodModel(
            self.ratings, neighbors.filter("weight != 0 OR class_weight != 0")
        )

    def shifts(self, pairs: DataFrame, pcts: Sequence[int]) -> DataFrame:
        popular_movies = self.profiles.hits
        blocks = NeighborhoodBlocks.around(pairs, self.ratings, popular_movies)
        block_results = materialize(blocks.outcomes(pcts))
        shifts = extract_prediction_shifts(block_results, pcts)
        known_raters = block_results.filter(F.col("shifts").isNull()).drop("shifts")
        class_requests = pairs.select(*RATING_KEY).filter(popular_movies.is_hit())
        if (remaining_pairs := blocks.left_over(pairs)) is not None:
            served_ratings = neighborhood.stored_ratings(self.ratings, remaining_pairs)
            fallback_model = replace(
                self, profiles=replace(self.profiles, ratings=served_ratings)
            )
            neighbor_ratings = materialize(
                fallback_model.acquainted.rating_peers(remaining_pairs, max(pcts))
            )
            non_fan_rows = neighbor_ratings.join(self.fans, "user_id", "left_anti")
            shifts = shifts.unionByName(neighborhood.shifts_among(non_fan_rows, pcts))
            known_raters = known_raters.unionByName(
                neighbor_ratings.select(*known_raters.columns)
            )
            class_requests = class_requests.unionByName(
                remaining_pairs.filter(~popular_movies.is_hit())
            )
        return shifts.unionByName(
            self._class_shifts(class_requests, known_raters, pcts)
        )

    def _class_shifts(
        self, pairs: DataFrame, known_raters: DataFrame, pcts: Sequence[int]
    ) -> DataFrame:
        """Compute prediction shifts for pairs whose user is a fan, correcting for `known_raters`."""
        terms = _terms_by_sign("weight", "neighbor_mean")
        class_terms = _terms_by_sign("class_weight", "class_mean")
        deltas = F.struct(
            *(F.sum(terms[name] - class_terms[name]).alias(name) for name in terms)
        )
        corrections = aggregate_for_join(
            known_raters, RATING_KEY, n_known=F.count("*"), changes=deltas
        )
        requests = materialize(
            pairs.join(self.fans, "user_id")
            .join(self.audiences(max(pcts)), "movie_id")
            .join(corrections, RATING_KEY, "left")
            .fillna({"n_known": 0})
            .withColumn("pct", F.explode(F.lit(sorted(set(pcts)))))
            .withColumn("quota", neighborhood.n_neighbors(F.col("pct")))
            .filter("quota > 0")
        )
        raters, weights = self._class_weights(requests)
        totals = {
            name: F.sum(term * F.col("n_members")) for name, term in terms.items()
        }
        corrected_totals = {
            name: F.col(name) + F.zeroifnull(F.col("changes")[name]) for name in terms
        }
        requests = materialize(
            requests.join(
                aggregate_for_join(weights, _REQUEST_KEYS, **totals), _REQUEST_KEYS
            )
            .withColumns(corrected_totals)
            .drop("changes", "profile")
        )
        has_zero_weight_cutoff = F.expr("quota BETWEEN voices AND n_raters - n_opposed")
        unranked_sums = requests.filter(has_zero_weight_cutoff)

        requests = (
            requests.filter(~has_zero_weight_cutoff)
            .drop(*terms)
            .withColumn("last_sure", F.col("quota") - F.col("n_known"))
            .withColumn("last_possible", F.expr("least(quota + n_known, n_raters)"))
        )
        known_raters = known_raters.join(
            materialize(requests.select(*RATING_KEY).distinct()),
            RATING_KEY,
            "left_semi",
        )
        known_raters = materialize(
            known_raters.withColumn("ranked_weight", round_for_comparison("weight"))
        )
        ranks = F.explode(
            F.sequence(F.greatest("last_sure", F.lit(1)), "last_possible")
        )
        boundary_ranges = requests.select(
            *_PREDICTION_KEYS, "class", "last_sure", ranks.alias("places")
        )
        rankings = self._rankings(requests, raters, weights)
        boundary_ranges = materialize(
            boundary_ranges.join(rankings, [*_REQUEST_KEYS, "places"])
        )

        ranked_sums = _aggregate_neighborhoods(requests, known_raters, boundary_ranges)
        all_sums = union_all(
            df.select(*_PREDICTION_KEYS, *_SUM_COLUMNS[1:])
            for df in (unranked_sums, ranked_sums)
        )
        shift = F.when(F.col("voices") > 0, F.col("pull") / F.col("mass"))
        shift_cols = (
            F.max(F.when(F.col("pct") == p, shift)).alias(f"shift_{p}") for p in pcts
        )
        return all_sums.groupBy(*RATING_KEY).agg(*shift_cols)

    def _class_weights(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the requested movies' raters and the weights between user and rater classes."""
        class_requests = materialize(
            requests.select(*_REQUEST_KEYS, "profile").distinct()
        )
        rater_profiles = self.fans.selectExpr(
            "user_id neighbor_id", "class rater_class", "profile theirs"
        )
        movies = materialize(class_requests.select("movie_id").distinct())
        raters = self.opinions().join(movies, "movie_id", "left_semi")
        raters = raters.join(rater_profiles, "neighbor_id", "left")
        raters = materialize(raters.withColumn("rater_class", F.struct("rater_class")))
        rater_groups = raters.groupBy(*_RATER_GROUP_KEYS, "theirs").agg(
            F.count("*").alias("n_members"),
            F.avg("neighbor_rating").alias("neighbor_rating"),
        )
        weights = salted_join(class_requests, rater_groups, ["movie_id"])
        weights = weights.withColumn("on_hits", sum_profile_terms("profile", "theirs"))
        return raters.drop("theirs"), materialize(
            _with_denoised_weight(weights, "weight", "on_hits")
            .withColumn("neighbor_mean", _shared_mean("on_hits", "b"))
            .withColumn("ranked_weight", round_for_comparison("weight"))
            .drop("profile", "theirs", "on_hits")
        )

    def _rankings(
        self, requests: DataFrame, raters: DataFrame, weights: DataFrame
    ) -> DataFrame:
        """Rank each class's raters around its neighbourhood cutoffs, with running sums.

        Classes with equal weight form a level. Only the levels that overlap the boundary range are
        expanded to individual users.
        """
        rank_bounds = aggregate_for_join(
            requests,
            _REQUEST_KEYS,
            first=F.min("last_sure"),
            last=F.max("last_possible"),
        )
        weights = weights.join(materialize(rank_bounds), _REQUEST_KEYS)
        level_aggs = (
            F.sum(term * F.col("n_members")).alias(f"own_{n}")
            for n, term in _neighbor_terms().items()
        )
        levels = weights.groupBy(*_WEIGHT_LEVEL_KEYS, "first", "last").agg(*level_aggs)
        level_sums = {name: F.col(f"own_{name}") for name in _SUM_COLUMNS}
        preceding_sums = F.struct(
            *(
                (F.col(name) - level_sum).alias(name)
                for name, level_sum in level_sums.items()
            )
        )
        boundary_levels = (
            with_running_sums(
                levels, [F.desc("ranked_weight")], _REQUEST_KEYS, **level_sums
            )
            .filter("places >= first AND places - own_places < last")
            .select(*_WEIGHT_LEVEL_KEYS, preceding_sums.alias("before"))
        )
        weights = weights.drop("n_members", "neighbor_rating").join(
            materialize(boundary_levels), _WEIGHT_LEVEL_KEYS
        )
        boundary_raters = salted_join(materialize(weights), raters, _RATER_GROUP_KEYS)
        ranked = with_running_sums(
            boundary_raters, ["neighbor_id"], _WEIGHT_LEVEL_KEYS, **_neighbor_terms()
        )
        ranked = ranked.withColumns(
            {name: F.col(name) + F.col("before")[name] for name in _SUM_COLUMNS}
        )
        return ranked.filter("places BETWEEN first AND last")


def _aggregate_neighborhoods(
    requests: DataFrame, known_raters: DataFrame, boundary_ranges: DataFrame
) -> DataFrame:
    """Compute each request's neighbourhood sums from the class ranking and the known raters."""

    def union_and_sum(*dfs: DataFrame) -> DataFrame:
        return aggregate_for_join(
            union_all(dfs),
            _PREDICTION_KEYS,
            **{name: F.sum(name) for name in _SUM_COLUMNS},
        )

    def select_terms(
        df: DataFrame, terms: dict[str, Column], sign: int = 1
    ) -> DataFrame:
        return df.select(
            *_PREDICTION_KEYS,
            *((sign * term).alias(name) for name, term in terms.items()),
        )

    known_raters = known_raters.join(requests.select(*_PREDICTION_KEYS), RATING_KEY)
    prefix_ends = boundary_ranges.filter("places = last_sure")
    prefix_end_key = F.struct(
        (-F.col("ranked_weight")).alias("rank"), "neighbor_id"
    ).alias("border")
    class_sort_key = F.struct(
        (-round_for_comparison("class_weight")).alias("rank"), "neighbor_id"
    )
    overridden = known_raters.join(
        prefix_ends.select(*_PREDICTION_KEYS, prefix_end_key), _PREDICTION_KEYS
    )
    overridden = overridden.filter(class_sort_key <= F.col("border"))
    corrections = select_terms(
        overridden, _neighbor_terms("class_weight", "class_mean"), sign=-1
    )
    prefix_sums = union_and_sum(
        prefix_ends.select(*_PREDICTION_KEYS, *_SUM_COLUMNS), corrections
    )

    class_raters = boundary_ranges.filter("places > last_sure")
    class_raters = class_raters.join(
        known_raters, [*_PREDICTION_KEYS, "neighbor_id"], "left_anti"
    )
    rater_cols = [
        *_PREDICTION_KEYS,
        "neighbor_id",
        "weight",
        "ranked_weight",
        "neighbor_rating",
        "neighbor_mean",
    ]
    remaining_slots = (F.col("quota") - F.zeroifnull("places")).alias("room")
    rank_window = Window.partitionBy(*_PREDICTION_KEYS).orderBy(
        F.desc("ranked_weight"), "neighbor_id"
    )
    selected_raters = (
        union_all(df.select(*rater_cols) for df in (known_raters, class_raters))
        .withColumn("turn", F.row_number().over(rank_window))
        .join(
            requests.join(prefix_sums, _PREDICTION_KEYS, "left").select(
                *_PREDICTION_KEYS, remaining_slots
            ),
            _PREDICTION_KEYS,
        )
        .filter("turn <= room")
    )
    return union_and_sum(prefix_sums, select_terms(selected_raters, _neighbor_terms()))


def _neighbor_terms(
    weight_col: str = "weight", mean_col: str = "neighbor_mean"
) -> dict[str, Column]:
    weighted_deviation = F.col(weight_col) * (
        F.col("neighbor_rating") - F.col(mean_col)
    )
    return dict(
        zip(
            _SUM_COLUMNS,
            [
                F.lit(1),
                (F.col(weight_col) != 0).cast("int"),
                weighted_deviation,
                F.abs(weight_col),
            ],
        )
    )


def _terms_by_sign(weight_col: str, mean_col: str) -> dict[str, Column]:
    """Return a rater's contributions to the positive-weight sums and the negative-weight count."""
    terms = _neighbor_terms(weight_col, mean_col)
    positive_terms = {
        name: F.when(F.col(weight_col) > 0, terms[name]).otherwise(0)
        for name in _SUM_COLUMNS[1:]
    }
    return positive_terms | {"n_opposed": (F.col(weight_col) < 0).cast("int")}


def _with_denoised_weight(df: DataFrame, output_col: str, sums_col: str) -> DataFrame:
    df = df.withColumn(
        output_col,
        similarity.pearson({term: F.col(sums_col)[term] for term in SIMILARITY_TERMS}),
    )
    return df.withColumn(
        output_col,
        F.when(round_for_comparison(output_col) != 0, F.col(output_col)).otherwise(0.0),
    )


def _shared_mean(sums_col: str, side: str) -> Column:
    return F.col(sums_col)[f"sum_{side}"] / F.greatest(
        F.col(sums_col).n_shared, F.lit(1)
    )
