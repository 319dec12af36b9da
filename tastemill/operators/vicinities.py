"""Neighborhood predictions that replicate ratings to user blocks instead of shuffling user pairs.

A user's neighborhood is every rating of the movies they rated or need a prediction for, excluding
popular movies (`hits`). Users are sorted so that similar neighborhoods are adjacent, then
partitioned into blocks, and each block receives each rating it needs once. The block's task builds,
weights and ranks the user pairs, a few users at a time.

Users whose neighborhood is too large for one task fall back to the joins in `neighborhood`.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import COMPARED_DECIMALS, integer_divide
from tastemill.functions.ratings import RATING_KEY, has_ids
from tastemill.kernels import neighbors as kernel
from tastemill.operators.hits import PopularMovies
from tastemill.operators.neighborhood import (
    NeighborhoodModel,
    Predictor,
    stored_ratings,
)
from tastemill.plans.ordering import with_running_sums
from tastemill.plans.skew import aggregate_for_join, get_task_count
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import apply_per_block

# Limits on neighborhood rows: an approximate total per block, and a hard maximum per user.
MAX_BLOCK_LOAD = 2_000_000
USER_LOAD = 500_000
# Each row includes its user's popular-movie ratings. This many cost as much as the row itself.
_POPULAR_MOVIES_PER_ROW = 4


@dataclass(frozen=True)
class NeighborhoodBlocks:
    """Rating rows and the assignment of their users to blocks.

    `rows` has `user_id, movie_id, rating, period`, and `users` has each user's `hit_rows` and
    `block`. `oversized` holds the `user_id`s whose neighborhoods are too large for a block, if any.
    """

    rows: DataFrame
    hits: PopularMovies
    users: DataFrame
    n_blocks: int
    crowded: DataFrame | None
    oversized: DataFrame | None

    @classmethod
    def around(
        cls, pairs: DataFrame, ratings: DataFrame, popular_movies: PopularMovies
    ) -> Self:
        """Build the blocks for predicting distinct `pairs` from materialized `ratings`."""
        query_rows = pairs.filter(has_ids()).selectExpr(
            *RATING_KEY, "0D AS rating", "1 AS period"
        )
        rows = ratings.selectExpr(*RATING_KEY, "double(rating)", "0 AS period").union(
            query_rows
        )
        return cls.of(rows, popular_movies, F.col("period") > 0)

    @classmethod
    def of(
        cls, rows: DataFrame, popular_movies: PopularMovies, is_asked: Column
    ) -> Self:
        """Assign a block to each user with a row matching `is_asked`. Scans `rows` several times.

        Users are sorted by a MinHash key, `circle`: a movie's key is the minimum hash of its
        raters, and a user's is the minimum over their movies. This only reduces replication; a
        block's load is bounded whether or not users share keys.
        """
        min_hash = F.min(F.hash("user_id"))
        movie_stats = aggregate_for_join(
            rows.filter(~popular_movies.is_hit()),
            ["movie_id"],
            n_rows=F.count("*"),
            circle=min_hash,
        )
        popular_row = F.struct(F.col("movie_id").cast("bigint"), "period", "rating")
        popular_rows = F.sort_array(
            F.collect_list(F.when(popular_movies.is_hit(), popular_row))
        )
        user_stats = aggregate_for_join(
            rows, ["user_id"], is_asked=F.bool_or(is_asked), hit_rows=popular_rows
        )
        with_movie_stats = (
            rows.filter(~popular_movies.is_hit())
            .select(*RATING_KEY)
            .join(movie_stats, "movie_id")
        )
        user_loads = aggregate_for_join(
            with_movie_stats, ["user_id"], load=F.sum("n_rows"), circle=F.min("circle")
        )
        users = user_loads.join(user_stats, "user_id")
        users = materialize(users.filter("load > 0"))
        row_cost = 1 + len(popular_movies.movie_ids) // _POPULAR_MOVIES_PER_ROW
        fits_in_task = F.col("load") <= USER_LOAD // row_cost
        eligible_users = users.filter(fits_in_task & F.col("is_asked")).select(
            "user_id", "circle", "load"
        )
        total_load, n_large, n_oversized = users.agg(
            F.sum(F.when(fits_in_task & F.col("is_asked"), F.col("load"))),
            F.count_if(~fits_in_task),
            F.count_if(~fits_in_task & F.col("is_asked")),
        ).first()
        total_load = total_load or 0
        block_load = min(
            MAX_BLOCK_LOAD // row_cost,
            total_load // get_task_count(rows.sparkSession) + 1,
        )
        cumulative_loads = with_running_sums(
            eligible_users, ["circle", "user_id"], so_far=F.col("load")
        )
        block = (
            integer_divide(F.col("so_far") - F.col("load"), block_load)
            .cast("int")
            .alias("block")
        )
        user_blocks = cumulative_loads.select("user_id", block)
        oversized_movies = movie_stats.filter(
            F.col("n_rows") > USER_LOAD // row_cost
        ).select("movie_id")
        return cls(
            rows,
            popular_movies,
            users.select("user_id", "hit_rows").join(user_blocks, "user_id", "left"),
            total_load // block_load + 1,
            materialize(oversized_movies) if n_large else None,
            users.filter(~fits_in_task).select("user_id") if n_oversized else None,
        )

    def outcomes(self, pcts: Sequence[int]) -> DataFrame:
        """Compute `kernel.OUTCOME` for each row of a block's users, using earlier periods' rows."""
        rows = self.rows.filter(~self.hits.is_hit())
        if self.crowded is not None:
            rows = rows.join(self.crowded, "movie_id", "left_anti")
        target_blocks = F.collect_set("home").over(Window.partitionBy("movie_id"))
        replicated_rows = (
            rows.join(self.users.withColumnRenamed("block", "home"), "user_id")
            .withColumn("receivers", target_blocks)
            .withColumn("block", F.explode("receivers"))
            .withColumn("is_own", F.col("home").eqNullSafe(F.col("block")))
        )
        return apply_per_block(
            replicated_rows,
            self.n_blocks,
            partial(kernel.outcomes, pcts, COMPARED_DECIMALS, self._hit_raters()),
            [*RATING_KEY, "rating", "period", "is_own", "hit_rows"],
            kernel.OUTCOME,
        ).drop("block")

    def left_over(self, pairs: DataFrame) -> DataFrame | None:
        """Materialize the pairs of oversized users, or return None if none needs a prediction."""
        if self.oversized is None:
            return None
        return materialize(
            pairs.select(*RATING_KEY).join(self.oversized, "user_id", "left_semi")
        )

    def _hit_raters(self) -> dict[tuple[int, int], int]:
        counts = (
            self.rows.filter(self.hits.is_hit()).groupBy("movie_id", "period").count()
        )
        running_counts, prior_counts = Counter(), {}
        for movie_id, period, count in sorted(counts.collect()):
            prior_counts[movie_id, period] = running_counts[movie_id]
            running_counts[movie_id] += count
        return prior_counts


@dataclass(frozen=True)
class BlockNeighborhoodModel(Predictor):
    """A predictor that computes weights on demand, for ratings with at most one popular movie."""

    hits: PopularMovies

    def shifts(self, pairs: DataFrame, pcts: Sequence[int]) -> DataFrame:
        blocks = NeighborhoodBlocks.around(pairs, self.ratings, self.hits)
        shifts = extract_prediction_shifts(blocks.outcomes(pcts), pcts)
        if (fallback_pairs := blocks.left_over(pairs)) is None:
            return shifts
        fallback_model = NeighborhoodModel.of(
            stored_ratings(self.ratings, fallback_pairs)
        )
        return shifts.unionByName(fallback_model.shifts(fallback_pairs, pcts))


def extract_prediction_shifts(outcomes: DataFrame, pcts: Sequence[int]) -> DataFrame:
    """Return the pairs that have a prediction, with one `shift_<pct>` column per percentage."""
    shifts = (F.col("shifts")[n].alias(f"shift_{pct}") for n, pct in enumerate(pcts))
    return outcomes.filter(F.col("shifts").isNotNull()).select(*RATING_KEY, *shifts)
