"""Streaming jobs that incrementally maintain results computed over whole baskets.

Basket state is a table of distinct `user_id, movie_id` rows. Each micro-batch appends its new
pairs and recomputes only the part of the result that involves the affected users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.ratings import RATING_KEY
from tastemill.operators.baskets import rated_pairs
from tastemill.operators.containment import (
    find_containing_baskets,
    canonical_set_ids,
    distinct_set_items,
)
from tastemill.operators.corating import MIN_SHARED
from tastemill.operators.overlap import overlaps
from tastemill.plans.ordering import top_n_per_group
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.job import StreamJob

# When updated baskets hold more than this fraction of all pairs, they overlap most other baskets.
WIDE_BATCH_FRACTION = 0.25


def corating_edges(
    ratings: DataFrame, folder: str, min_shared: int = MIN_SHARED
) -> StreamJob:
    """Upsert the co-rating edges that are new or whose shared count increases in each batch."""
    schema = StructType.fromDDL("src bigint, dst bigint, n_shared bigint")
    edges = VersionedTable(
        ratings.sparkSession, f"{folder}/result", schema, ["src", "dst"]
    )

    def upsert_edges(batch: DataFrame, batch_id: int) -> None:
        pairs, updated_baskets = _update_baskets(batch, batch_id, folder)
        candidate_edges = overlaps(
            materialize(_filter_candidate_pairs(pairs, updated_baskets, min_shared)),
            "user_id",
            "movie_id",
            min_shared,
            involving="is_active",
            value="is_new",
            sums={"n_new": (F.col("value_a") | F.col("value_b")).cast("int")},
        )
        endpoints = F.least("member_a", "member_b"), F.greatest("member_a", "member_b")
        changed = candidate_edges.filter(F.col("n_new") > 0).select(
            *endpoints, "n_shared"
        )
        edges.commit(changed.toDF(*schema.names), batch_id)

    return StreamJob(ratings, folder, upsert_edges, edges)


def track_itemset_support(
    ratings: DataFrame, candidate_sets: DataFrame, folder: str
) -> StreamJob:
    """Maintain the support of each candidate itemset: the number of baskets that contain it.

    Identical itemsets with different ids are deduplicated before matching.
    """
    id_mapping = materialize(canonical_set_ids(distinct_set_items(candidate_sets)))
    canonical_ids = id_mapping.filter(F.col("set_id") == F.col("original"))
    itemsets = materialize(
        distinct_set_items(candidate_sets).join(canonical_ids, "set_id", "left_semi")
    )
    candidate_movies = aggregate_for_join(
        candidate_sets, ["movie_id"], n_listed=F.count("*")
    )
    initial_supports = candidate_sets.groupBy("set_id").agg(
        F.count_distinct("movie_id").alias("set_size"),
        F.lit(0).cast("bigint").alias("support"),
    )
    supports = VersionedTable(
        itemsets.sparkSession, f"{folder}/result", initial_supports.schema, ["set_id"]
    )
    supports.seed(initial_supports)

    def update_supports(batch: DataFrame, batch_id: int) -> None:
        _, updated_baskets = _update_baskets(
            batch.join(candidate_movies, "movie_id", "left_semi"), batch_id, folder
        )
        deltas = materialize(
            id_mapping.join(
                _compute_support_deltas(itemsets, updated_baskets).toDF(
                    "original", "gain"
                ),
                "original",
            )
        )
        changed = supports.read(before=batch_id, among=deltas).join(deltas, "set_id")
        supports.commit(
            changed.withColumn("support", F.col("support") + F.col("gain")), batch_id
        )

    return StreamJob(ratings, folder, update_supports, supports)


def _compute_support_deltas(
    itemsets: DataFrame, updated_baskets: DataFrame
) -> DataFrame:
    """Compute support increases, counting updated baskets as +1 and their prior states as -1."""
    signs = F.when(F.col("is_new"), F.lit([1])).otherwise(F.lit([1, -1]))
    baskets = updated_baskets.select(*RATING_KEY, F.explode(signs)).toDF(
        "basket", "item", "sign"
    )
    matches = find_containing_baskets(
        itemsets.withColumn("sign", F.explode(F.lit([1, -1]))), baskets, ["sign"]
    )
    return (
        matches.groupBy("set_id")
        .agg(F.sum("sign").alias("gain"))
        .filter(F.col("gain") > 0)
    )


def _filter_candidate_pairs(
    pairs: DataFrame, updated_baskets: DataFrame, min_shared: int
) -> DataFrame:
    """Keep pairs that may contribute to an updated basket's edges; flag its user as `is_active`.

    Uses prefix filtering: a neighbor must share a movie outside the basket's `min_shared - 1` most
    popular ones, so those movies are counted but not used to generate candidates. Filtering is
    skipped when a large fraction of the baskets changed, since nearly all pairs are then
    candidates and pruning would cost more than it saves.
    """
    active_users = aggregate_for_join(
        updated_baskets, ["user_id"], is_active=F.lit(True)
    )
    if updated_baskets.count() > WIDE_BATCH_FRACTION * pairs.count():
        return pairs.join(active_users, "user_id", "left").fillna({"is_active": False})

    def materialize_keys(df: DataFrame, key: str) -> DataFrame:
        return materialize(df.select(key).distinct())

    related_pairs = pairs.join(
        materialize_keys(updated_baskets, "movie_id"), "movie_id", "left_semi"
    )
    with_popularity = updated_baskets.join(
        aggregate_for_join(related_pairs, ["movie_id"], n_users=F.count("*")),
        "movie_id",
    )
    most_popular = top_n_per_group(
        with_popularity, ["user_id"], [F.desc("n_users"), "movie_id"], min_shared - 1
    )
    prefix_movies = materialize_keys(
        updated_baskets.join(most_popular, RATING_KEY, "left_anti"), "movie_id"
    )
    candidate_users = materialize_keys(
        pairs.join(prefix_movies, "movie_id", "left_semi"), "user_id"
    )
    candidate_pairs = related_pairs.join(candidate_users, "user_id", "left_semi").join(
        active_users, "user_id", "left"
    )
    return candidate_pairs.fillna({"is_active": False})


def _update_baskets(
    batch: DataFrame, batch_id: int, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Commit the batch's new pairs and return all pairs and the pairs of updated baskets.

    Both results have an `is_new` flag. The history is joined only to materialized key tables, so
    for a small batch Spark broadcasts the keys and filters the history during the scan.
    """
    batch_pairs = materialize(rated_pairs(batch))
    baskets = VersionedTable(
        batch.sparkSession, f"{folder}/baskets", batch_pairs.schema
    )
    history = baskets.read(before=batch_id).withColumn("is_new", F.lit(False))
    batch_users = aggregate_for_join(batch_pairs, ["user_id"], n_arrived=F.count("*"))
    existing_pairs = materialize(history.join(batch_users, "user_id", "left_semi"))
    baskets.commit(batch_pairs.join(existing_pairs, RATING_KEY, "left_anti"), batch_id)
    new_pairs = baskets.changes(batch_id).withColumn("is_new", F.lit(True))
    previous_baskets = existing_pairs.join(
        aggregate_for_join(new_pairs, ["user_id"], n_new=F.count("*")),
        "user_id",
        "left_semi",
    )
    return new_pairs.unionByName(history), materialize(
        new_pairs.unionByName(previous_baskets)
    )
