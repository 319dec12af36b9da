"""User-movie interactions without rating values, for itemset mining and the co-rating graph.

Baskets are represented as distinct `basket, item` rows rather than arrays, so that a basket of any
size can be distributed across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, has_ids
from tastemill.plans.skew import repartition_by_keys

MALE = "M"
FEMALE = "F"

# Target number of ratings per join or deduplication task, which holds them in memory.
TASK_RATINGS = 500_000


def has_gender(gender_code: str) -> Column:
    """Check if `gender` contains the code, case-sensitively: 'M' matches 'Male' and 'FEMALE', not 'm'."""
    return F.col("gender").contains(gender_code)


def filter_by_gender(
    ratings: DataFrame, viewers: DataFrame, gender_code: str
) -> DataFrame:
    """Keep the ratings of viewers whose gender contains `gender_code`."""
    return ratings.join(viewers.filter(has_gender(gender_code)), "user_id", "left_semi")


def rated_pairs_for_gender(
    ratings: DataFrame, viewers: DataFrame, gender_code: str
) -> DataFrame:
    """Return the `user_id, movie_id` of the ratings that `filter_by_gender` keeps.

    The join's partition count scales with the input size. If a single user has too many ratings
    for one task, the skewed join is left to adaptive query execution to split.
    """
    pairs = ratings.filter(has_ids()).select(*RATING_KEY)
    n_partitions = -(-pairs.count() // TASK_RATINGS)
    skewed_users = (
        pairs.groupBy("user_id").count().filter(F.col("count") > TASK_RATINGS)
    )
    if n_partitions < 2 or not skewed_users.isEmpty():
        return filter_by_gender(pairs, viewers, gender_code)
    # A semi join would be pushed below the repartition and run with the session's partition count.
    matching_users = repartition_by_keys(
        viewers.filter(has_gender(gender_code)).select("user_id"),
        ["user_id"],
        n_partitions,
    )
    return repartition_by_keys(pairs, ["user_id"], n_partitions).join(
        matching_users.distinct(), "user_id"
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct `user_id, movie_id` pairs in `ratings`."""
    return ratings.filter(has_ids()).select(*RATING_KEY).distinct()


def movies_by_user(ratings: DataFrame) -> DataFrame:
    """Build one basket per user, with the movies they rated as items."""
    return _partitioned_rated_pairs(ratings).toDF("basket", "item")


def users_by_movie(ratings: DataFrame) -> DataFrame:
    """Build one basket per movie, with the users who rated it as items."""
    return _partitioned_rated_pairs(ratings).toDF("item", "basket")


def count_baskets(baskets: DataFrame) -> int:
    """Count the distinct baskets."""
    return baskets.select("basket").distinct().count()


def relative_support(n_baskets: int, percent: int = 1, at_least: int = 20) -> int:
    """Return a minimum support of `percent`% of the baskets, rounded up and at least `at_least`."""
    return max(at_least, -(-n_baskets * percent // 100))


def item_support(baskets: DataFrame) -> DataFrame:
    """Compute each item's `support`, `share` of baskets, and whether it meets `relative_support`."""
    n_baskets = count_baskets(baskets)
    support = F.count("*")
    return baskets.groupBy("item").agg(
        support.alias("support"),
        F.lit(n_baskets).cast("bigint").alias("n_baskets"),
        F.try_divide(support, F.lit(n_baskets)).alias("share"),
        (support >= relative_support(n_baskets)).alias("is_frequent"),
    )


def collect_item_lists(ratings: DataFrame, basket: str, item: str) -> DataFrame:
    """Return one row per `basket` with its sorted, distinct `items` and their count `n_items`.

    For export only. Each row holds an entire basket, so no other operator builds on this.
    """
    items = F.sort_array(F.collect_set(item))
    item_lists = ratings.filter(has_ids()).groupBy(basket).agg(items.alias("items"))
    return item_lists.withColumn("n_items", F.size("items").cast("bigint"))


def _partitioned_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Compute `rated_pairs` with a partition count that scales with the input size."""
    pairs = ratings.filter(has_ids()).select(*RATING_KEY)
    n_partitions = -(-pairs.count() // TASK_RATINGS)
    return rated_pairs(
        repartition_by_keys(pairs, RATING_KEY, n_partitions)
        if n_partitions > 1
        else pairs
    )
