"""Queries for baskets, frequent itemsets and association rules over the main ratings table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.itemsets import (
    MOVIE_SETS_CASE,
    VIEWER_SETS_CASE,
    build_case_baskets,
    frequent_sequences,
    frequent_sets,
    report_frequent_itemsets,
)
from tastemill.operators import baskets, containment, itemsets, patterns, sequences
from tastemill.plans.stages import new_shared_path, materialize
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.tables import read_table, read_tables

MIN_PAIR_SUPPORT = 10
MIN_VIEWER_SET_SUPPORT = 20
BASKETS_PER_CHUNK = 2000
MIN_SEQUENCE_SUPPORT = 20
SEQUENCE_SUPPORT_DIVISOR = 1000

_RATED_SQL = """rated AS (
    SELECT DISTINCT user_id, movie_id, gender FROM ratings LEFT JOIN viewers USING (user_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""


def _itemsets_sql(basket_items_sql: str) -> str:
    """Build a recursive WITH clause that mines frequent `itemsets`, adding one item per iteration.

    The input query returns `scope, n_baskets, min_support, basket, item` rows.
    """
    return f"""
        WITH RECURSIVE {_RATED_SQL},
        baskets(scope, n_baskets, min_support, basket, item) AS ({basket_items_sql}),
        kept AS (FROM baskets QUALIFY count(*) OVER (PARTITION BY scope, item) >= min_support),
        grown(scope, n_baskets, items, holders) AS (
            SELECT scope, n_baskets, [item], list(basket) FROM kept GROUP BY scope, n_baskets, item
            UNION ALL
            SELECT scope, n_baskets, list_append(items, item), list(basket)
            FROM (SELECT scope, items, unnest(holders) AS basket FROM grown)
            JOIN kept USING (scope, basket)
            WHERE item > items[-1]
            GROUP BY scope, n_baskets, min_support, items, item HAVING count(*) >= min_support
        ),
        itemsets AS (SELECT scope, n_baskets, items, len(holders) AS support FROM grown)
    """


def _audience_sql(gender_code: str) -> str:
    return f"""
        SELECT '{gender_code}', count(DISTINCT user_id) OVER () AS n, greatest(20, ceil(n / 100)) AS s,
            user_id, movie_id
        FROM rated WHERE contains(gender, '{gender_code}')
    """


_MOVIE_SETS_SQL = _itemsets_sql(_audience_sql("M"))
_VIEWER_SETS_SQL = _itemsets_sql(
    "SELECT 0, 0, 20, movie_id, user_id FROM rated WHERE contains(gender, 'F')"
)
_LOCAL_SETS_SQL = _itemsets_sql(f"""
    SELECT chunk_no, count(DISTINCT user_id) OVER (PARTITION BY chunk_no) AS size,
        ceil(s * size / n), user_id, movie_id
    FROM (
        SELECT *, ceil(n / 2000)::BIGINT AS c, (user_id % c + c) % c AS chunk_no
        FROM ({_audience_sql("M")})
    )
""")


def viewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct movies rated by each viewer into an array."""
    movie_lists = baskets.collect_item_lists(
        read_table(spark, data_dir, "ratings"), "user_id", "movie_id"
    )
    return movie_lists.toDF("user_id", "movie_ids", "basket_size")


VIEWER_BASKETS_SQL = f"""
    WITH {_RATED_SQL}
    SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*) AS basket_size
    FROM rated GROUP BY ALL
"""


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each movie to the female viewers who rated it."""
    female_ratings = baskets.filter_by_gender(
        *read_tables(spark, data_dir, "ratings", "viewers"), baskets.FEMALE
    )
    user_lists = baskets.collect_item_lists(female_ratings, "movie_id", "user_id")
    return user_lists.toDF("movie_id", "user_ids", "audience_size")


MOVIE_AUDIENCES_SQL = f"""
    WITH {_RATED_SQL}
    SELECT movie_id, list(user_id ORDER BY user_id) AS user_ids, count(*) AS audience_size
    FROM rated WHERE contains(gender, 'F') GROUP BY ALL
"""


def movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers per movie, flagging it as frequent at 1% of all viewers (minimum 20)."""
    return baskets.item_support(_build_all_baskets(spark, data_dir)).withColumnRenamed(
        "item", "movie_id"
    )


MOVIE_SUPPORT_SQL = f"""
    WITH {_RATED_SQL}, counted AS (
        SELECT movie_id, count(*) AS support,
            (SELECT count(DISTINCT user_id) FROM rated) AS n_baskets
        FROM rated GROUP BY movie_id
    )
    SELECT *, support / n_baskets AS share,
        support >= 20 AND 100 * support >= n_baskets AS is_frequent
    FROM counted
"""


def frequent_movie_sets(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Mine movie sets rated by at least 1% of male viewers (minimum 20) and write a report."""
    basket_items = _build_male_baskets(spark, data_dir)
    validate_output_paths(spark, [basket_items], [output])
    basket_items = materialize(basket_items)
    min_support = baskets.relative_support(baskets.count_baskets(basket_items))
    movie_sets = report_frequent_itemsets(
        basket_items, min_support, output or new_shared_path(spark, "movie-sets")
    )
    return itemsets.with_set_size(movie_sets, "movie_ids")


FREQUENT_MOVIE_SETS_SQL = f"""
    {_MOVIE_SETS_SQL} SELECT items AS movie_ids, len(items)::INT AS set_size, support FROM itemsets
"""


def frequent_viewer_sets(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Mine sets of female viewers with at least 20 rated movies in common and write a report."""
    tables = read_tables(spark, data_dir, "ratings", "viewers")
    output = output or new_shared_path(spark, "viewer-sets")
    viewer_sets = frequent_sets(
        spark, VIEWER_SETS_CASE, *tables, MIN_VIEWER_SET_SUPPORT, output
    )
    return itemsets.with_set_size(viewer_sets, "user_ids")


FREQUENT_VIEWER_SETS_SQL = f"""
    {_VIEWER_SETS_SQL} SELECT items AS user_ids, len(items)::INT AS set_size, support FROM itemsets
"""


def approx_frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `frequent_movie_sets` from a sample of male viewers, with estimated support."""
    basket_items = _build_male_baskets(spark, data_dir)
    min_support = baskets.relative_support(baskets.count_baskets(basket_items))
    return itemsets.mine_sampled_itemsets(basket_items, min_support).withColumnRenamed(
        "items", "movie_ids"
    )


def frequent_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie pairs co-rated by at least ten viewers."""
    pairs = itemsets.mine_frequent_pairs(
        materialize(_build_all_baskets(spark, data_dir)), MIN_PAIR_SUPPORT
    )
    return pairs.select(*_items_to_columns("ab"), "support")


FREQUENT_MOVIE_PAIRS_SQL = f"""
    WITH {_RATED_SQL}
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS support
    FROM rated AS a JOIN rated AS b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL HAVING support >= 10
"""


def triple_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate Apriori candidate triples from `frequent_movie_pairs` and flag the frequent ones."""
    basket_items = materialize(_build_all_baskets(spark, data_dir))
    pairs = materialize(itemsets.mine_frequent_pairs(basket_items, MIN_PAIR_SUPPORT))
    triples = containment.count_support(
        itemsets.generate_candidates(pairs), basket_items
    )
    is_frequent = (F.col("support") >= MIN_PAIR_SUPPORT).alias("is_frequent")
    return triples.select(*_items_to_columns("abc"), "support", is_frequent)


TRIPLE_CANDIDATES_SQL = f"""
    WITH {_RATED_SQL}, pairs AS (SELECT movie_a, movie_b FROM ({FREQUENT_MOVIE_PAIRS_SQL})),
    audiences AS (SELECT movie_id, list(user_id) AS users FROM rated GROUP BY ALL)
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, c.movie_id AS movie_c,
        len(list_intersect(a.users, list_intersect(b.users, c.users))) AS support,
        support >= 10 AS is_frequent
    FROM pairs AS ab
    JOIN pairs AS bc ON bc.movie_a = ab.movie_b
    JOIN pairs AS ac ON ac.movie_a = ab.movie_a AND ac.movie_b = bc.movie_b
    JOIN audiences AS a ON a.movie_id = ab.movie_a
    JOIN audiences AS b ON b.movie_id = ab.movie_b
    JOIN audiences AS c ON c.movie_id = bc.movie_b
"""


def chunk_local_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SON pass one: mine locally frequent itemsets per chunk of about 2000 male viewers."""
    local_itemsets, _, _ = _run_first_pass(spark, data_dir)
    return local_itemsets.withColumnRenamed("items", "movie_ids")


CHUNK_LOCAL_ITEMSETS_SQL = f"""
    {_LOCAL_SETS_SQL}
    SELECT scope AS chunk_no, items AS movie_ids, support AS local_support, n_baskets AS chunk_size
    FROM itemsets
"""


def verified_chunk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SON pass two: count each candidate's support across all male viewers.

    False positives are kept, with `is_frequent` set to false.
    """
    verified_candidates = itemsets.verify_candidates(*_run_first_pass(spark, data_dir))
    return verified_candidates.withColumnRenamed("items", "movie_ids")


VERIFIED_CHUNK_CANDIDATES_SQL = f"""
    {_LOCAL_SETS_SQL},
    candidates AS (SELECT items, count(*) AS n_chunks FROM itemsets GROUP BY ALL),
    lists AS (SELECT list(item) AS held FROM baskets GROUP BY basket)
    SELECT items AS movie_ids, n_chunks, count(*) AS support,
        count(*) >= (SELECT greatest(20, ceil(count(*) / 100)) FROM lists) AS is_frequent
    FROM candidates JOIN lists ON list_has_all(held, items)
    GROUP BY items, n_chunks
"""


def candidate_set_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each analyst-tracked set in `candidate_sets` to viewers who rated all its movies."""
    candidate_sets = read_table(spark, data_dir, "candidate_sets")
    return containment.viewers_of_sets(
        candidate_sets, materialize(_build_all_baskets(spark, data_dir))
    )


CANDIDATE_SET_MATCHES_SQL = f"""
    WITH {_RATED_SQL}
    SELECT set_id, user_id, set_size, basket_size
    FROM (
        SELECT *, count(*) OVER (PARTITION BY set_id) AS set_size
        FROM (SELECT DISTINCT * FROM candidate_sets WHERE movie_id IS NOT NULL)
    )
    JOIN (SELECT *, count(*) OVER (PARTITION BY user_id) AS basket_size FROM rated) USING (movie_id)
    GROUP BY ALL HAVING count(*) = set_size
"""


def closed_viewer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed itemsets in `frequent_viewer_sets`.

    All other frequent itemsets and their support can be derived from these.
    """
    closed_itemsets = patterns.find_closed_itemsets(_mine_viewer_sets(spark, data_dir))
    return closed_itemsets.withColumnRenamed("items", "user_ids")


CLOSED_VIEWER_SETS_SQL = f"""
    {_VIEWER_SETS_SQL}
    SELECT s.items AS user_ids, s.support, count(larger.items) = 0 AS is_maximal
    FROM itemsets AS s
    LEFT JOIN itemsets AS larger ON larger.items <> s.items AND list_has_all(larger.items, s.items)
    GROUP BY ALL HAVING coalesce(max(larger.support), 0) < s.support
"""


def viewer_set_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `frequent_viewer_sets` at increasing support thresholds, to help tune the threshold."""
    sweep = patterns.sweep_support_thresholds(
        _mine_viewer_sets(spark, data_dir), (20, 25, 30, 40)
    )
    return sweep.withColumnRenamed("n_items", "n_users")


VIEWER_SET_SUPPORT_SWEEP_SQL = f"""
    {_VIEWER_SETS_SQL}
    SELECT min_support, len(items)::INT AS set_size, count(*) AS n_sets,
        len(list_distinct(flatten(list(items)))) AS n_users
    FROM itemsets JOIN (VALUES (20), (25), (30), (40)) AS t(min_support) ON support >= min_support
    GROUP BY ALL
"""


def movie_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine single-consequent association rules for male viewers with confidence of at least 0.5."""
    return _mine_rules(materialize(_build_male_baskets(spark, data_dir)))


MOVIE_ASSOCIATION_RULES_SQL = f"""
    {_MOVIE_SETS_SQL}
    SELECT given.items AS antecedent, item AS consequent, whole.support,
        whole.support / given.support AS confidence,
        confidence / (alone.support / alone.n_baskets) AS lift
    FROM (SELECT *, unnest(items) AS item FROM itemsets) AS whole
    JOIN itemsets AS given ON given.items = [other FOR other IN whole.items IF other <> item]
    JOIN itemsets AS alone ON alone.items = [item]
    WHERE confidence >= 0.5
"""


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies each male viewer has not rated, using `movie_association_rules`.

    Each recommendation includes the rule that produced it.
    """
    basket_items = materialize(_build_male_baskets(spark, data_dir))
    recommendations = patterns.apply_rules(_mine_rules(basket_items), basket_items)
    return recommendations.withColumnsRenamed({"basket": "user_id", "item": "movie_id"})


def frequent_movie_sequences(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Mine and write movie sequences rated in order by at least 0.1% of viewers (minimum 20)."""
    ratings = read_table(spark, data_dir, "ratings")
    n_viewers = (
        sequences.get_first_rating_times(ratings).select("user_id").distinct().count()
    )
    min_support = max(
        MIN_SEQUENCE_SUPPORT, math.ceil(n_viewers / SEQUENCE_SUPPORT_DIVISOR)
    )
    return frequent_sequences(
        spark, ratings, min_support, output or new_shared_path(spark, "sequences")
    )


FREQUENT_MOVIE_SEQUENCES_SQL = """
    WITH RECURSIVE visits AS (
        SELECT user_id, movie_id, min(rated_at) AS rated_at FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
    ),
    needed AS (SELECT greatest(20, ceil(count(DISTINCT user_id) / 1000)) FROM visits),
    grown(movie_ids, followers, confidence) AS (
        SELECT [movie_id], list({'user_id': user_id, 'since': rated_at}), NULL::DOUBLE
        FROM visits GROUP BY movie_id HAVING count(*) >= (FROM needed)
        UNION ALL
        SELECT list_append(movie_ids, movie_id), list({'user_id': user_id, 'since': rated_at}),
            count(*) / n
        FROM (SELECT movie_ids, len(followers) AS n, unnest(followers, max_depth := 2) FROM grown)
        JOIN visits USING (user_id) WHERE rated_at > since
        GROUP BY movie_ids, n, movie_id HAVING count(*) >= (FROM needed)
    )
    SELECT movie_ids, len(movie_ids)::INT AS n_movies, len(followers) AS support, confidence
    FROM grown
"""


def movie_sets_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie sets frequent among male or female viewers, with exact support in each group."""
    audiences = {"male": baskets.MALE, "female": baskets.FEMALE}
    viewers = read_table(spark, data_dir, "viewers")
    comparison = patterns.compare_audiences(
        _build_all_baskets(spark, data_dir), viewers, audiences
    )
    return comparison.withColumnRenamed("items", "movie_ids")


MOVIE_SETS_BY_GENDER_SQL = f"""
    {_itemsets_sql(f"{_audience_sql('M')} UNION ALL {_audience_sql('F')}")},
    frequent AS (
        SELECT items,
            if(count(*) = 2, 'both', if(min(scope) = 'M', 'male', 'female')) AS frequent_in
        FROM itemsets GROUP BY ALL
    ),
    lists AS (SELECT scope, list(item) AS held FROM baskets GROUP BY scope, basket)
    SELECT items AS movie_ids, count(*) FILTER (scope = 'M') AS male_support,
        count(*) FILTER (scope = 'F') AS female_support, frequent_in
    FROM frequent JOIN lists ON list_has_all(held, items)
    GROUP BY ALL
"""


def _build_all_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.movies_by_user(read_table(spark, data_dir, "ratings"))


def _build_male_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_case_baskets(
        MOVIE_SETS_CASE, *read_tables(spark, data_dir, "ratings", "viewers")
    )


def _mine_viewer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    basket_items = build_case_baskets(
        VIEWER_SETS_CASE, *read_tables(spark, data_dir, "ratings", "viewers")
    )
    return materialize(
        itemsets.mine_frequent_itemsets(basket_items, MIN_VIEWER_SET_SUPPORT)
    )


def _run_first_pass(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the locally frequent itemsets, the input baskets and the global minimum support."""
    basket_items = materialize(_build_male_baskets(spark, data_dir))
    n_baskets = baskets.count_baskets(basket_items)
    min_support = baskets.relative_support(n_baskets)
    n_chunks = max(1, math.ceil(n_baskets / BASKETS_PER_CHUNK))
    return (
        itemsets.mine_local_itemsets(basket_items, min_support, n_chunks),
        basket_items,
        min_support,
    )


def _mine_rules(basket_items: DataFrame) -> DataFrame:
    n_baskets = baskets.count_baskets(basket_items)
    frequent_itemsets = materialize(
        itemsets.mine_frequent_itemsets(
            basket_items, baskets.relative_support(n_baskets)
        )
    )
    return patterns.generate_association_rules(
        frequent_itemsets, n_baskets, min_confidence=0.5
    )


def _items_to_columns(suffixes: str) -> list[Column]:
    return [
        F.get("items", index).alias(f"movie_{suffix}")
        for index, suffix in enumerate(suffixes)
    ]
