"""Frequent itemset and sequence mining. Inputs are headerless '::'-delimited files or tables."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import baskets, itemsets, sequences
from tastemill.plans.stages import materialize
from tastemill.sources import reports
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.inputs import Source, load
from tastemill.sources.layouts import PAIRS_DAT, USERS_DAT, VISITS_DAT
from tastemill.sources.tables import write_table

MOVIE_SETS_CASE = 1
VIEWER_SETS_CASE = 2


def build_case_baskets(case: int, ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Build baskets of movies per male user (case 1) or of female users per movie (case 2)."""
    if case == MOVIE_SETS_CASE:
        return baskets.movies_by_user(
            baskets.rated_pairs_for_gender(ratings, users, baskets.MALE)
        )
    return baskets.users_by_movie(
        baskets.rated_pairs_for_gender(ratings, users, baskets.FEMALE)
    )


def frequent_sets(
    spark: SparkSession,
    case: int,
    ratings: Source,
    users: Source,
    support: int,
    output: str,
    *,
    chunks: int = 1,
) -> DataFrame:
    """Write frequent itemsets of movies per male user (case 1) or female users per movie (case 2).

    Only the user and movie ids of each rating are read. Setting `chunks` above 1 enables two-pass
    mining, which finds the same itemsets.
    """
    if case not in (MOVIE_SETS_CASE, VIEWER_SETS_CASE):
        raise ValueError(
            f"the case must be {MOVIE_SETS_CASE} or {VIEWER_SETS_CASE}, not {case!r}"
        )
    _check_support(support)
    validate_output_paths(spark, [ratings, users], [output])
    baskets_df = build_case_baskets(
        case, load(spark, ratings, PAIRS_DAT), load(spark, users, USERS_DAT)
    )
    return report_frequent_itemsets(materialize(baskets_df), support, output, chunks)


def report_frequent_itemsets(
    baskets_df: DataFrame, support: int, output: str, chunks: int = 1
) -> DataFrame:
    """Mine frequent itemsets from materialized baskets, and write one line per itemset size."""
    if chunks > 1:
        itemsets_df = itemsets.mine_itemsets_two_pass(baskets_df, support, chunks)
    else:
        itemsets_df = itemsets.mine_frequent_itemsets(baskets_df, support)
    itemsets_df = materialize(itemsets_df)
    reports.write_itemsets(itemsets_df, output)
    return itemsets_df


def frequent_sequences(
    spark: SparkSession, ratings: Source, support: int, output: str
) -> DataFrame:
    """Write a table of the movie sequences that at least `support` users first rated in order."""
    _check_support(support)
    validate_output_paths(spark, [ratings], [output])
    first_ratings_df = materialize(
        sequences.get_first_rating_times(load(spark, ratings, VISITS_DAT))
    )
    return write_table(sequences.frequent_sequences(first_ratings_df, support), output)


def _check_support(support: int) -> None:
    if support < 1:
        raise ValueError(f"the support must be at least 1, not {support}")
