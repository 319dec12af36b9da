"""Screen a rating log for anomalous raters. The input is CSV files with headers, or a table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.ratings import is_valid_rating
from tastemill.operators import screening
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import run_concurrently
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.inputs import Source, load
from tastemill.sources.layouts import TIMESTAMPED_RATING_LOG_CSV
from tastemill.sources.tables import write_table


def screen_raters(
    spark: SparkSession,
    ratings: Source,
    output: str,
    *,
    min_compared: int = screening.MIN_COMPARED_RATINGS,
) -> DataFrame:
    """Quarantine the ratings of users who rate against the consensus, and keep the rest.

    Valid rows are written unchanged to `<output>/quarantine` for flagged users and to
    `<output>/screened` for all others. Per-user screening results go to `<output>/raters`.
    """
    output_paths = [f"{output}/{name}" for name in ("raters", "quarantine", "screened")]
    validate_output_paths(spark, [ratings], output_paths)
    valid_df = load(spark, ratings, TIMESTAMPED_RATING_LOG_CSV).filter(
        is_valid_rating()
    )
    raters_df = materialize(screening.flag_contrary_raters(valid_df, min_compared))
    split_dfs = (
        valid_df.join(raters_df.filter("is_contrary"), "user_id", join_type).select(
            *valid_df.columns
        )
        for join_type in ("left_semi", "left_anti")
    )
    run_concurrently(
        spark,
        *(
            partial(write_table, *args)
            for args in zip([raters_df, *split_dfs], output_paths)
        ),
    )
    return raters_df
