"""Parquet table I/O and the schemas of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.session import apply_default_settings
from tastemill.sources.filesystem import get_overwrite_writer

_RATING_LOG_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)
_RAW_LINES_SCHEMA = "file_name string, line_no bigint, kind string, line string"

SCHEMAS = {
    "ratings": _RATING_LOG_SCHEMA,
    "panel_ratings": _RATING_LOG_SCHEMA,
    "viewers": "user_id bigint, gender string, age int, occupation int, postcode string",
    "movies": "movie_id bigint, title string, genres string",
    "holdout_pairs": "user_id bigint, movie_id bigint",
    "candidate_sets": "set_id bigint, movie_id bigint",
    "specimens": (
        "point_id bigint, batch_id bigint, x0 double, x1 double, x2 double, x3 double, label string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "dat_lines": _RAW_LINES_SCHEMA,
    "csv_lines": _RAW_LINES_SCHEMA,
    "point_lines": "file_name string, line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, with its declared schema."""
    return (
        apply_default_settings(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, overwriting any existing table, and read it back."""
    get_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
