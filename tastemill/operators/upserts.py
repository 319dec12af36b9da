"""Deduplication, change detection and upserts for incoming records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import RATING_KEY, is_valid_rating, recency_sort_key
from tastemill.sources.text import LINEAGE_COLUMNS


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating and `n_received` per user and movie. Supports streaming."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy(*RATING_KEY)
        .agg(
            F.max(recency_sort_key()).alias("latest"), F.count("*").alias("n_received")
        )
        .select(*RATING_KEY, "latest.rating", "latest.rated_at", "n_received")
    )


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key, ordered by file name and line number."""
    value_columns = [
        name for name in records.columns if name not in (key, *LINEAGE_COLUMNS)
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct(*LINEAGE_COLUMNS))
    return records.groupBy(key).agg(latest.alias("last")).select(key, "last.*")


def detect_rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ratings that are new or more recent than existing ones, with an `action`."""
    return _detect_changes(
        existing,
        current_ratings(incoming),
        RATING_KEY,
        recency_sort_key(),
        lambda new, old: new > old,
    )


def detect_catalog_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming movies that are new or differ from the existing record, with an `action`."""
    attributes = F.struct("title", "genres")
    latest = get_latest_records(incoming, "movie_id")
    return _detect_changes(
        existing, latest, ["movie_id"], attributes, lambda new, old: new != old
    )


def apply_changes(
    existing: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `existing`, with every row marked 'inserted', 'updated' or 'kept'."""
    unchanged = existing.join(changes, list(key), "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return unchanged.unionByName(changes)


def _detect_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: list[str],
    value: Column,
    should_update: Callable[[Column, Column], Column],
) -> DataFrame:
    new, old = F.col("new"), F.col("old")
    action = F.when(old.isNull(), "inserted").when(should_update(new, old), "updated")
    return (
        incoming.select(*key, value.alias("new"))
        .join(existing.select(*key, value.alias("old")), key, "left")
        .select(*key, "new.*", action.alias("action"))
        .filter(F.col("action").isNotNull())
    )
