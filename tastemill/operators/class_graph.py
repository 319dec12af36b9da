"""Co-rating graph for data whose popular movies (hits) have too many raters in common to self-join.

Users who rated the same popular movies form an equivalence class, and all its members have the same
overlap on those movies with any other user. These edges are never enumerated: they are counted from
the class sizes, and each clique is replaced by a star. Pairs who share only one non-popular movie
are not enumerated either: their classes are compared within tiles of that movie's raters, which
emit only counts and a spanning forest. Only users who share at least two non-popular movies are
paired explicitly. The cost does not grow with the popular movies' audiences, and results are exact
regardless of which movies are treated as popular.

A class is narrow if it has fewer subsets than there are classes, and wide otherwise. Narrow classes
are joined on their subsets; only the few wide classes are compared pairwise with other classes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.kernels import audiences as kernel
from tastemill.operators.components import to_directed_edges, component_members
from tastemill.operators.hits import MAX_POPULAR_MOVIES, PAIRS_PER_ROW, PopularMovies
from tastemill.operators.overlap import crowded, overlaps
from tastemill.plans.skew import (
    TILE_COLUMNS,
    repartition_by_keys,
    aggregate_for_join,
    tile_side,
    partition_into_tiles,
)
from tastemill.plans.stages import materialize, union_all
from tastemill.plans.tasks import run_concurrently

# Cap on popular movies per narrow class, so that its subsets fit in a row and their sums in a bigint.
NARROW_HITS = 16
# A movie's raters are compared in tiles, each made of two blocks of about this many users.
TILE_USERS = 2048
_TASK_ROWS = 500_000

_CELL_KEY = ["group", "class"]


@dataclass(frozen=True)
class ClassGraph:
    """Graph with an edge between any two users who share at least `min_shared` movies.

    Attributes:
        users: each `user_id` with its `class`, a bitmask of the popular movies the user rated.
        classes: each `class` with its `first_user`, `n_users` and `is_wide`.
        subsets: each `subset` of a narrow `class` that is large enough to form an edge.
        class_edges: `src, dst, n_shared` for linked class pairs with at least one wide class.
        acquainted: `src, dst, n_shared, n_hits` for edges with two or more non-popular movies.
        others: `user_id, movie_id, class` for non-popular movies, or None if a single such movie
            cannot complete an edge.
    """

    min_shared: int
    hits: PopularMovies
    users: DataFrame
    classes: DataFrame
    subsets: DataFrame
    class_edges: DataFrame
    acquainted: DataFrame
    others: DataFrame | None

    @classmethod
    def of(
        cls, pairs: DataFrame, min_shared: int, popular: PopularMovies | None = None
    ) -> Self:
        """Build the graph from a materialized DataFrame with one row per user and movie."""
        if min_shared < 1:
            raise ValueError(
                f"an edge needs at least one shared movie, not {min_shared}"
            )
        popular = popular or _select_linking_hits(pairs, min_shared)
        users = materialize(popular.classes(pairs))
        classes, non_popular_pairs = run_concurrently(
            pairs.sparkSession,
            partial(_build_classes, users),
            partial(
                materialize, pairs.filter(~popular.is_hit()).join(users, "user_id")
            ),
        )
        eligible_classes = classes.filter(F.bit_count("class") >= min_shared)
        eligible_classes = eligible_classes.withColumn(
            "bits", popular.bits_of(F.col("class"))
        )
        return cls(
            min_shared,
            popular,
            users,
            classes,
            _explode_subsets(eligible_classes.filter("NOT is_wide"), min_shared),
            _class_edges(eligible_classes, min_shared),
            _find_edges_via_other_movies(
                non_popular_pairs, users, min_shared, len(popular.movie_ids)
            ),
            non_popular_pairs if len(popular.movie_ids) + 1 >= min_shared else None,
        )

    def stored(self) -> Self:
        """Return a copy with the explicit edges materialized, for reuse across queries."""
        materialize_jobs = (
            partial(materialize, df) for df in (self.class_edges, self.acquainted)
        )
        class_edges, explicit_edges = run_concurrently(
            self.users.sparkSession, *materialize_jobs
        )
        return replace(self, class_edges=class_edges, acquainted=explicit_edges)

    def partner_counts(self, groups: DataFrame | None = None) -> DataFrame:
        """Count each `user_id`'s neighbours (`n_partners`) by exact overlap `n_shared`.

        If `groups` is given, with one `user_id, group` row per user, only neighbours in the same
        group are counted. Users missing from it belong to the null group.
        """
        grouped_terms = self._count_terms(groups).groupBy("user_id", "n_shared")
        return grouped_terms.agg(F.sum("n_partners").alias("n_partners")).filter(
            "n_partners > 0"
        )

    def _count_terms(
        self, groups: DataFrame | None, max_shared_popular: int = MAX_POPULAR_MOVIES
    ) -> DataFrame:
        """Return signed `user_id, n_shared, n_partners` rows that sum to `partner_counts`.

        For neighbours who share more than `max_shared_popular` popular movies, `n_shared` counts
        only the popular ones.
        """
        members = self.users.withColumn("group", F.lit(0))
        explicit_edges = self.acquainted
        if groups is not None:
            members = self.users.join(groups, "user_id", "left")
            members = materialize(members.withColumn("group", F.struct("group")))
            for endpoint in ("src", "dst"):
                endpoint_groups = members.select("user_id", "group").toDF(
                    endpoint, f"{endpoint}_group"
                )
                explicit_edges = explicit_edges.join(endpoint_groups, endpoint)
            explicit_edges = explicit_edges.filter("src_group = dst_group")
        cell_sizes = aggregate_for_join(members, _CELL_KEY, n_users=F.count("*"))
        base_counts = members.join(self._partners_on_hits(cell_sizes), _CELL_KEY)
        # Move each explicit edge's count from its overlap on popular movies to its full overlap.
        explicit_edges = explicit_edges.filter(F.col("n_hits") <= max_shared_popular)
        overlap_counts = explicit_edges.withColumn(
            "user_id", F.explode(F.array("src", "dst"))
        )
        overlap_counts = overlap_counts.groupBy("user_id", "n_hits", "n_shared").count()
        if self.others is not None:
            # Tiles also count these edges at `n_hits + 1`, once per non-popular movie; subtract that.
            correction = {
                "n_shared": F.col("n_hits") + 1,
                "count": F.expr("count * (n_hits - n_shared)"),
            }
            overlap_counts = materialize(overlap_counts)
            non_popular_pairs = self.others.withColumn("group", F.lit(0))
            if groups is not None:
                non_popular_pairs = self.others.join(members.drop("class"), "user_id")
            overlap_counts = union_all(
                [
                    overlap_counts,
                    overlap_counts.withColumns(correction),
                    self._single_steps(non_popular_pairs, max_shared_popular),
                ]
            )
        adjustments = overlap_counts.selectExpr(
            "user_id", "stack(2, n_shared, count, n_hits, -count)"
        )
        terms = base_counts.select("user_id", "n_shared", "n_partners").union(
            adjustments
        )
        return terms.filter(F.col("n_shared") >= self.min_shared)

    def degrees(self, groups: DataFrame | None = None) -> DataFrame:
        """Return every `user_id` with its `degree`, possibly 0; within its group if given `groups`."""
        counts = self._count_terms(groups, self.min_shared - 1).drop("n_shared")
        counts = counts.union(self.users.select("user_id", F.lit(0)))
        return counts.groupBy("user_id").agg(F.sum("n_partners").alias("degree"))

    def edge_counts(self) -> DataFrame:
        """Count the edges (`n_pairs`) for each overlap `n_shared`."""
        n_pairs = integer_divide(F.sum("n_partners"), 2).alias("n_pairs")
        return self.partner_counts().groupBy("n_shared").agg(n_pairs)

    def spanning_edges(self, thresholds: Sequence[int]) -> DataFrame:
        """Return `src, dst, n_shared` rows that preserve the graph's connectivity at each threshold.

        Each row is an edge of the graph, and `n_shared` is a lower bound on its overlap.
        """
        representatives = self.classes.select("class", "first_user")
        intra_class_edges = self.users.join(representatives, "class").withColumn(
            "n_shared", F.bit_count("class")
        )
        class_subsets = self.subsets.withColumn("n_shared", F.bit_count("subset"))
        class_subsets = class_subsets.filter(F.col("n_shared").isin(*thresholds)).join(
            representatives, "class"
        )
        star_edges = class_subsets.join(
            aggregate_for_join(class_subsets, ["subset"], user_id=F.min("first_user")),
            "subset",
        )
        wide_edges = self.class_edges.join(
            representatives.toDF("src", "user_id"), "src"
        )
        wide_edges = wide_edges.join(representatives.toDF("dst", "first_user"), "dst")
        edges = self.acquainted.drop("n_hits")
        for edge_df in (intra_class_edges, star_edges, wide_edges):
            edges = edges.union(edge_df.select("user_id", "first_user", "n_shared"))
        if self.others is not None:
            find_links = partial(kernel.spanning_links, thresholds)
            edges = edges.union(
                self._per_tile(self.others, ["movie_id"], find_links, edges.columns)
            )
        return edges.filter(
            (F.col("src") != F.col("dst")) & (F.col("n_shared") >= min(thresholds))
        )

    def components(self) -> DataFrame:
        """Return every `user_id` with its `component_id` (smallest user id) and `component_size`."""
        edges = materialize(self.spanning_edges([self.min_shared]))
        members = component_members(self.users.selectExpr("user_id AS id"), edges)
        return members.toDF("user_id", "component_id", "component_size")

    def described_classes(self) -> DataFrame:
        """Return each class's `class_id` (smallest user id), popular `movie_ids` and `n_users`.

        `n_links` is the number of users each member is linked to through popular movies alone.
        """
        cell_sizes = self.classes.select(F.lit(0).alias("group"), "class", "n_users")
        link_counts = aggregate_for_join(
            self._partners_on_hits(cell_sizes), ["class"], n_links=F.sum("n_partners")
        )
        return self.classes.join(link_counts, "class", "left").select(
            F.col("first_user").alias("class_id"),
            self.hits.movies_of(F.col("class")).alias("movie_ids"),
            "n_users",
            F.zeroifnull("n_links").alias("n_links"),
        )

    def _single_steps(
        self, non_popular_pairs: DataFrame, max_shared_popular: int
    ) -> DataFrame:
        """Count co-occurrences on non-popular movies within each `group`, per user and `n_hits`."""
        count_overlaps = partial(kernel.shared_hit_counts, self.min_shared - 1)
        counts = self._per_tile(
            non_popular_pairs,
            ["group", "movie_id"],
            count_overlaps,
            ["user_id", "n_hits", "count"],
        )
        counts = counts.filter(F.col("n_hits") <= max_shared_popular)
        by_user = repartition_by_keys(counts, ["user_id"], self._n_tasks).groupBy(
            "user_id", "n_hits"
        )
        return by_user.agg(
            (F.col("n_hits") + 1).alias("n_shared"), F.sum("count").alias("count")
        )

    def _per_tile(
        self,
        pairs: DataFrame,
        key: Sequence[str],
        tile_fn: Callable,
        names: Sequence[str],
    ) -> DataFrame:
        """Apply `tile_fn` to each tile's users, classes and sides, returning bigint columns `names`."""

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in (batch["tile"] for batch in batches):
                columns = [np.asarray(field) for field in tiles.values.flatten()]
                tile_slices = (
                    slice(*bounds) for bounds in pairwise(tiles.offsets.to_pylist())
                )
                if results := [
                    result
                    for tile_slice in tile_slices
                    for result in tile_fn(*(col[tile_slice] for col in columns))
                ]:
                    values = [
                        np.concatenate(chunks, dtype=np.int64)
                        for chunks in zip(*results)
                    ]
                    yield pa.record_batch(values, names=names)

        skewed_movie_sizes = materialize(crowded(self.others, ["movie_id"], TILE_USERS))
        pairs = pairs.join(skewed_movie_sizes, "movie_id", "left")
        n_users = F.coalesce("n_rows", F.lit(1))
        return (
            partition_into_tiles(
                pairs, key, "user_id", n_users, TILE_USERS, self._n_tasks
            )
            .groupBy(*key, *TILE_COLUMNS)
            .agg(
                F.collect_list(
                    F.struct("user_id", "class", tile_side("user_id"))
                ).alias("tile")
            )
            .filter(F.size("tile") > 1)
            .select("tile")
            .mapInArrow(process_tiles, ", ".join(f"{name} bigint" for name in names))
        )

    @cached_property
    def _n_tasks(self) -> int:
        return math.ceil(self.others.count() / _TASK_ROWS)

    def _partners_on_hits(self, cell_sizes: DataFrame) -> DataFrame:
        """Count a member's same-group neighbours by exact overlap `n_shared` on popular movies.

        Returns `n_partners` per `group, class` cell and overlap. Among narrow classes, the counts
        are derived by inclusion-exclusion from the number of users who have each subset. This also
        counts the member itself, which is then subtracted.
        """
        cell_subsets = cell_sizes.join(self.subsets, "class")
        subset_sizes = range(NARROW_HITS + 1)
        coefficients = F.lit(
            [
                [(-1) ** (k - j) * math.comb(k, j) for j in range(k + 1)]
                for k in subset_sizes
            ]
        )
        narrow_counts = (
            cell_subsets.join(
                aggregate_for_join(
                    cell_subsets, ["group", "subset"], n=F.sum("n_users")
                ),
                ["group", "subset"],
            )
            .groupBy(*_CELL_KEY, F.bit_count("subset").alias("size"))
            .agg(F.sum("n").alias("n"))
            .select(
                "*",
                F.posexplode(coefficients[F.col("size")]).alias("n_shared", "factor"),
            )
            .selectExpr(*_CELL_KEY, "n_shared", "factor * n AS n_users")
        )
        wide_counts = to_directed_edges(self.class_edges, ["n_shared"]).toDF(
            "n_shared", "class", "other"
        )
        wide_counts = wide_counts.join(
            cell_sizes.withColumnRenamed("class", "other"), "other"
        ).drop("other")
        intra_class_counts = cell_sizes.join(
            self.classes.select("class", "is_wide"), "class"
        ).selectExpr(
            *_CELL_KEY,
            "bit_count(class) AS n_shared",
            "if(is_wide, n_users, 0) - 1 AS n_users",
        )
        counts = union_all([narrow_counts, wide_counts, intra_class_counts]).filter(
            F.col("n_shared") >= self.min_shared
        )
        return aggregate_for_join(
            counts, [*_CELL_KEY, "n_shared"], n_partners=F.sum("n_users")
        )


def _select_linking_hits(pairs: DataFrame, min_shared: int) -> PopularMovies:
    """Select movies that generate at least one user pair per input row; none if they link few users."""
    popular = PopularMovies.of(pairs, pairs_per_row=1)
    if len(popular.movie_ids) >= min_shared:
        n_eligible_users = (
            popular.classes(pairs).filter(F.bit_count("class") >= min_shared).count()
        )
        if n_eligible_users**2 > PAIRS_PER_ROW * pairs.count():
            return popular
    return PopularMovies(())


def _build_classes(users: DataFrame) -> DataFrame:
    classes = aggregate_for_join(
        users, ["class"], first_user=F.min("user_id"), n_users=F.count("*")
    )
    classes = materialize(classes)
    max_narrow_bits = min(classes.count().bit_length(), NARROW_HITS)
    return classes.withColumn("is_wide", F.bit_count("class") > max_narrow_bits)


def _explode_subsets(classes: DataFrame, min_shared: int) -> DataFrame:
    subsets = F.aggregate(
        "bits",
        F.array(F.lit(0).cast("bigint")),
        lambda acc, bit: F.concat(acc, F.transform(acc, lambda subset: subset + bit)),
    )
    class_subsets = repartition_by_keys(classes, ["class"]).select(
        "class", F.explode(subsets).alias("subset")
    )
    # Hint a sort-merge join: the planner estimates one subset per class and would broadcast them.
    return class_subsets.filter(F.bit_count("subset") >= min_shared).hint("merge")


def _class_edges(classes: DataFrame, min_shared: int) -> DataFrame:
    if classes.filter("is_wide").isEmpty():
        return classes.selectExpr(
            "class AS src", "class AS dst", "0L AS n_shared"
        ).limit(0)
    class_bits = materialize(classes.withColumn("bits", F.explode("bits")))
    class_overlaps = overlaps(
        class_bits, "class", "bits", min_shared, involving="is_wide"
    )
    return class_overlaps.toDF("src", "dst", "n_shared")


def _find_edges_via_other_movies(
    non_popular_pairs: DataFrame, users: DataFrame, min_shared: int, n_popular: int
) -> DataFrame:
    """Find the edges between users who share at least two non-popular movies.

    Few co-occurring users share more than one, so classes are joined in only after that filter.
    """
    pairs = overlaps(
        non_popular_pairs, "user_id", "movie_id", max(2, min_shared - n_popular)
    )
    n_shared_popular = F.lit(0)
    if n_popular:
        for side in "ab":
            pairs = pairs.join(
                users.toDF(f"member_{side}", f"class_{side}"), f"member_{side}"
            )
        n_shared_popular = F.bit_count(F.col("class_a").bitwiseAND(F.col("class_b")))
    return (
        pairs.withColumn("n_hits", n_shared_popular.cast("bigint"))
        .selectExpr(
            "member_a AS src",
            "member_b AS dst",
            "n_shared + n_hits AS n_shared",
            "n_hits",
        )
        .filter(F.col("n_shared") >= min_shared)
    )
