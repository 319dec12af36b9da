"""Loaders for job inputs, given as a DataFrame or as a path to a table or text files."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.session import apply_default_settings
from tastemill.sources import text
from tastemill.sources.layouts import Layout
from tastemill.sources.versioned import VersionedTable

Source = DataFrame | str


def load(spark: SparkSession, source: Source, layout: Layout) -> DataFrame:
    """Load an input as a typed DataFrame.

    Text input must fully conform to `layout`, so that jobs never silently report on partial data.
    Run files with malformed records through `jobs.deliveries.ingest` first.
    """
    table = _try_read_table(apply_default_settings(spark), source)
    return text.read_rows(spark, source, layout) if table is None else table


def load_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load raw lines from text files or from a table of `file_name, line_no, line`."""
    table = _try_read_table(apply_default_settings(spark), source)
    return text.read_lines(spark, source) if table is None else table


def normalize_ratings(
    df: DataFrame, user_col: str, movie_col: str, rating_col: str
) -> DataFrame:
    """Map columns to the ratings schema. Non-numeric values become null, which jobs filter out."""
    return df.select(
        df[user_col].try_cast("bigint").alias("user_id"),
        df[movie_col].try_cast("bigint").alias("movie_id"),
        df[rating_col].try_cast("double").alias("rating"),
    )


def _try_read_table(spark: SparkSession, source: Source) -> DataFrame | None:
    """Read a DataFrame, versioned table or Parquet source, or return None for any other source."""
    if isinstance(source, DataFrame):
        return source
    if versioned_table := VersionedTable.find(spark, source):
        return versioned_table.read()
    parquet_files = spark.read.load(
        source, format="binaryFile", pathGlobFilter="*.parquet"
    )
    return (
        None if parquet_files.select("path").isEmpty() else spark.read.parquet(source)
    )
