"""Find movies with too many raters to self-join, and encode each user's set of them as a bitmask."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A movie is popular if its raters form more than this many ordered pairs per input row.
PAIRS_PER_ROW = 16
# A class is a bigint bitmask. Popular movies beyond this limit use the regular tiled self-join.
MAX_POPULAR_MOVIES = 63


@dataclass(frozen=True)
class PopularMovies:
    """The most rated movies, ordered by descending number of raters and then by id."""

    movie_ids: tuple[int, ...]

    @classmethod
    def of(cls, pairs: DataFrame, pairs_per_row: float | None = None) -> Self:
        """Find the popular movies in a materialized table with one row per user and movie."""
        pair_threshold = (pairs_per_row or PAIRS_PER_ROW) * pairs.count()
        return cls.most_rated(
            pairs, MAX_POPULAR_MOVIES, above=math.sqrt(pair_threshold)
        )

    @classmethod
    def most_rated(cls, pairs: DataFrame, count: int, above: float = 0) -> Self:
        """Return the top `count` movies among those with more than `above` raters."""
        if not 0 <= count <= MAX_POPULAR_MOVIES:
            raise ValueError(
                f"a class can hold up to {MAX_POPULAR_MOVIES} movies, not {count}"
            )
        rater_counts = pairs.groupBy("movie_id").count().filter(F.col("count") > above)
        top_movies = rater_counts.orderBy(F.desc("count"), "movie_id").limit(count)
        return cls(tuple(row.movie_id for row in top_movies.collect()))

    def is_hit(self) -> Column:
        """Return whether the row's `movie_id` is a popular movie."""
        return F.col("movie_id").isin(*self.movie_ids)

    def classes(self, pairs: DataFrame) -> DataFrame:
        """Return each `user_id` with its `class`, a bitmask where bit n marks `movie_ids[n]`."""
        position = F.array_position(self._listed(), F.col("movie_id")).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position - 1)
        bitmask = F.bit_or(F.when(position > 0, bit).otherwise(0))
        return pairs.groupBy("user_id").agg(bitmask.alias("class"))

    def bits_of(self, bitmask: Column) -> Column:
        """Split a class bitmask into an array of single-bit masks."""
        all_bits = F.lit([1 << n for n in range(len(self.movie_ids))]).cast(
            "array<bigint>"
        )
        return F.filter(all_bits, lambda bit: bit.bitwiseAND(bitmask) != 0)

    def movies_of(self, bitmask: Column) -> Column:
        """Decode a class bitmask into its movie ids, in ascending order."""
        return F.sort_array(
            F.filter(self._listed(), lambda _, n: F.getbit(bitmask, n) == 1)
        )

    def _listed(self) -> Column:
        return F.lit(list(self.movie_ids)).cast("array<bigint>")
