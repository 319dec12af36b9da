"""Ingestion jobs for raw deliveries (text files or tables of lines) that may be malformed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.ratings import RATING_KEY
from tastemill.jobs.averages import genre_report
from tastemill.jobs.itemsets import (
    MOVIE_SETS_CASE,
    build_case_baskets,
    report_frequent_itemsets,
)
from tastemill.jobs.predictions import predict_with_both_models
from tastemill.operators import upserts
from tastemill.operators.baskets import count_baskets, relative_support
from tastemill.operators.evaluation import prediction_error, rmse
from tastemill.plans.stages import materialize, union_all, with_global_aggregates
from tastemill.plans.tasks import run_concurrently
from tastemill.sources import text
from tastemill.sources.filesystem import validate_output_paths
from tastemill.sources.inputs import Source, load, load_lines
from tastemill.sources.layouts import (
    MOVIES_DAT,
    PAIRS_CSV,
    PAIRS_DAT,
    RATING_LOG_CSV,
    RATINGS_CSV,
    RATINGS_DAT,
    USERS_DAT,
    Layout,
)
from tastemill.sources.tables import SCHEMAS, write_table
from tastemill.sources.versioned import VersionedTable


def ingest(
    spark: SparkSession,
    layout: Layout,
    delivery: Source,
    table: str,
    quarantine: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write a delivery's valid lines to a typed table and quarantine the invalid ones.

    Returns one row per non-blank, non-header line, with its status. In strict mode, any rejected
    line raises an error before the table is modified.
    """
    validate_output_paths(spark, [delivery], [table, quarantine])
    validated_df = _load_and_validate(spark, delivery, layout)
    if strict:
        text.raise_if_rejected(text.rejected(validated_df))
    accepted_df, rejected_df = run_concurrently(
        spark,
        partial(write_table, text.get_valid_rows(validated_df, layout), table),
        partial(write_table, text.rejected(validated_df), quarantine),
    )
    result_df = accepted_df.withColumn("status", F.lit(text.OK))
    result_df = result_df.unionByName(rejected_df, allowMissingColumns=True)
    return result_df.select(*text.LINEAGE_COLUMNS, "status", *layout.columns)


def delivered_genre_report(
    spark: SparkSession,
    ratings: Source,
    users: Source,
    movies: Source,
    output: str,
    quarantine: str,
) -> DataFrame:
    """Write the genre report from raw '::'-delimited deliveries, quarantining invalid lines.

    Users and movies are deduplicated by id, keeping the last line delivered.
    """
    validate_output_paths(spark, [ratings, users, movies], [output, quarantine])
    deliveries = [(ratings, RATINGS_DAT), (users, USERS_DAT), (movies, MOVIES_DAT)]
    ratings_df, users_df, movies_df = _load_valid_rows(spark, deliveries, quarantine)
    users_df = upserts.get_latest_records(users_df, "user_id")
    return genre_report(
        spark,
        ratings_df,
        users_df,
        upserts.get_latest_records(movies_df, "movie_id"),
        output,
    )


def delivered_movie_sets(
    spark: SparkSession, ratings: Source, users: Source, output: str, quarantine: str
) -> DataFrame:
    """Write the frequent movie itemsets of male users from raw '::'-delimited deliveries.

    Minimum support is 1 percent of the baskets, and at least five. Only the user and movie ids of
    a rating line are parsed, so an invalid rating value never causes a line to be rejected.
    """
    validate_output_paths(spark, [ratings, users], [output, quarantine])
    ratings_df, users_df = _load_valid_rows(
        spark, [(ratings, PAIRS_DAT), (users, USERS_DAT)], quarantine
    )
    baskets_df = materialize(
        build_case_baskets(
            MOVIE_SETS_CASE, ratings_df, upserts.get_latest_records(users_df, "user_id")
        )
    )
    return report_frequent_itemsets(
        baskets_df, relative_support(count_baskets(baskets_df), at_least=5), output
    )


def refresh_recommenders(
    spark: SparkSession,
    ratings: Source,
    pairs: Source,
    delivered_ratings: Source,
    delivered_pairs: Source,
    output: str,
) -> DataFrame:
    """Append raw CSV deliveries to the ratings and test pairs, and retrain both recommenders.

    Writes `quarantine`, the `neighbors` and `factors` predictions, and their error reports under
    `output`.
    """
    validate_output_paths(
        spark, [ratings, pairs, delivered_ratings, delivered_pairs], [output]
    )
    deliveries = [(delivered_ratings, RATINGS_CSV), (delivered_pairs, PAIRS_CSV)]
    incoming_dfs = _load_valid_rows(spark, deliveries, f"{output}/quarantine")
    input_dfs = [
        load(spark, source, layout)
        .select(layout.columns)
        .union(incoming_df.select(layout.columns))
        for source, layout, incoming_df in zip(
            (ratings, pairs), (RATING_LOG_CSV, PAIRS_CSV), incoming_dfs
        )
    ]
    cf_df, als_df = predict_with_both_models(spark, *input_dfs, output)
    als_df = als_df.select(*RATING_KEY, "prediction", "source").toDF(
        *RATING_KEY, "als_prediction", "als_source"
    )
    joined_df = cf_df.select(
        *RATING_KEY, "truth", F.col("prediction").alias("cf_prediction")
    ).join(als_df, RATING_KEY)
    rmse_exprs = {
        f"{name}_rmse": rmse(prediction_error(f"{name}_prediction"))
        for name in ("cf", "als")
    }
    return with_global_aggregates(joined_df, **rmse_exprs)


def ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of current ratings, keyed by user and movie."""
    return VersionedTable(
        spark, path, StructType.fromDDL(SCHEMAS["ratings"]), RATING_KEY
    )


def catalog_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of current titles and genres, keyed by movie."""
    return VersionedTable(
        spark, path, StructType.fromDDL(SCHEMAS["movies"]), ["movie_id"]
    )


def merge_ratings(
    spark: SparkSession, delivery: Source, table: str, quarantine: str
) -> DataFrame:
    """Upsert '::'-delimited ratings into the current ratings table, ignoring stale records."""
    validate_output_paths(spark, [delivery, table], [quarantine])
    [incoming_df] = _load_valid_rows(spark, [(delivery, RATINGS_DAT)], quarantine)
    target_table = ratings_table(spark, table)
    return _commit_changes(
        target_table,
        upserts.detect_rating_changes(
            target_table.read(among=incoming_df), incoming_df
        ),
    )


def merge_catalog(
    spark: SparkSession, delivery: Source, table: str, quarantine: str
) -> DataFrame:
    """Upsert '::'-delimited movies into the catalog, overwriting existing records."""
    validate_output_paths(spark, [delivery, table], [quarantine])
    [incoming_df] = _load_valid_rows(spark, [(delivery, MOVIES_DAT)], quarantine)
    target_table = catalog_table(spark, table)
    return _commit_changes(
        target_table,
        upserts.detect_catalog_changes(
            target_table.read(among=incoming_df), incoming_df
        ),
    )


def _load_and_validate(
    spark: SparkSession, delivery: Source, layout: Layout
) -> DataFrame:
    return materialize(text.validate(load_lines(spark, delivery), layout))


def _load_valid_rows(
    spark: SparkSession, deliveries: Sequence[tuple[Source, Layout]], quarantine: str
) -> list[DataFrame]:
    """Return each delivery's valid, typed rows, and write all rejected lines to one quarantine."""
    validated_dfs = run_concurrently(
        spark,
        *(partial(_load_and_validate, spark, *delivery) for delivery in deliveries),
    )
    write_table(union_all(map(text.rejected, validated_dfs)), quarantine)
    return [
        text.get_valid_rows(df, layout)
        for df, (_, layout) in zip(validated_dfs, deliveries)
    ]


def _commit_changes(table: VersionedTable, changes_df: DataFrame) -> DataFrame:
    """Commit only the changed rows, and return the full table with each row's `action`."""
    changes_df = materialize(changes_df)
    previous_df = table.read()
    table.commit(changes_df)
    return upserts.apply_changes(previous_df, changes_df, table.key)
