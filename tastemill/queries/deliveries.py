"""Validate delivered text files and upsert their records into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs import deliveries
from tastemill.operators.itemsets import with_set_size
from tastemill.operators.upserts import current_ratings
from tastemill.plans.stages import new_shared_path
from tastemill.sources import layouts
from tastemill.sources.tables import read_table, read_tables

_WHITESPACE_SQL = "' ' || chr(9) || chr(13)"


def _fields_sql(table: str, kind: str, separator: str, has_header: bool = False) -> str:
    """Build a subquery that splits non-blank, non-header lines into `raw` and trimmed fields `f`."""
    is_header_sql = f"""line IN (
        SELECT line FROM {table} WHERE file_name = delivered.file_name AND line_no = 1
    )"""
    return f"""(
        SELECT file_name, line_no,
            string_split(regexp_replace(line, '\\r$', ''), '{separator}') AS raw,
            [trim(field, {_WHITESPACE_SQL}) FOR field IN raw] AS f
        FROM {table} AS delivered
        WHERE {f"kind = '{kind}'" if kind else "true"} AND trim(line, {_WHITESPACE_SQL}) <> ''
            AND NOT {is_header_sql if has_header else "false"}
    )"""


def _ratings_sql(fields_sql: str) -> str:
    return f"""
        SELECT file_name, line_no,
            CASE WHEN len(f) < 3 THEN 'missing_field'
                WHEN NOT (f[1] ~ '^[0-9]{{1,18}}$' AND f[2] ~ '^[0-9]{{1,18}}$') THEN 'bad_id'
                WHEN NOT f[3] ~ '^[0-9]+([.][0-9]+)?$' OR try_cast(f[3] AS DOUBLE) > 5
                    THEN 'bad_rating'
                ELSE 'ok' END AS status,
            if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS user_id,
            if(status = 'ok', try_cast(f[2] AS BIGINT), NULL) AS movie_id,
            if(status = 'ok', try_cast(f[3] AS DOUBLE), NULL) AS rating,
            if(status = 'ok' AND f[4] ~ '^[0-9]{{1,10}}$',
                make_timestamp(try_cast(f[4] AS BIGINT) * 1000000), NULL) AS rated_at
        FROM {fields_sql}
    """


def read_ratings_dat(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse and validate '::'-delimited ratings, and write `table` and `quarantine`."""
    return _ingest(dat_lines(spark, data_dir, "ratings"), layouts.RATINGS_DAT, output)


READ_RATINGS_DAT_SQL = _ratings_sql(_fields_sql("dat_lines", "ratings", "::"))


def read_users_dat(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse and validate '::'-delimited users, and write `table` and `quarantine`.

    Gender values are kept verbatim.
    """
    return _ingest(dat_lines(spark, data_dir, "users"), layouts.USERS_DAT, output)


READ_USERS_DAT_SQL = f"""
    SELECT file_name, line_no,
        CASE WHEN len(f) < 2 THEN 'missing_field' WHEN NOT f[1] ~ '^[0-9]{{1,18}}$' THEN 'bad_id'
            ELSE 'ok' END AS status,
        if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(status = 'ok', raw[2], NULL) AS gender
    FROM {_fields_sql("dat_lines", "users", "::")}
"""


def read_movies_dat(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse and validate '::'-delimited movies, and write `table` and `quarantine`.

    Titles and genres are kept verbatim.
    """
    return _ingest(dat_lines(spark, data_dir, "movies"), layouts.MOVIES_DAT, output)


READ_MOVIES_DAT_SQL = f"""
    SELECT file_name, line_no,
        CASE WHEN len(f) < 3 THEN 'missing_field' WHEN NOT f[1] ~ '^[0-9]{{1,18}}$' THEN 'bad_id'
            ELSE 'ok' END AS status,
        if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS movie_id,
        if(status = 'ok', raw[2], NULL) AS title,
        if(status = 'ok', raw[3], NULL) AS genres
    FROM {_fields_sql("dat_lines", "movies", "::")}
"""


def read_ratings_csv(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse and validate CSV ratings, and write `table` and `quarantine`."""
    return _ingest(
        _read_csv_lines(spark, data_dir, "ratings"), layouts.RATINGS_CSV, output
    )


READ_RATINGS_CSV_SQL = _ratings_sql(
    _fields_sql("csv_lines", "ratings", ",", has_header=True)
)


def read_holdout_csv(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Parse and validate CSV holdout (user, movie) pairs, and write `table` and `quarantine`."""
    return _ingest(_read_csv_lines(spark, data_dir, "pairs"), layouts.PAIRS_CSV, output)


READ_HOLDOUT_CSV_SQL = f"""
    SELECT file_name, line_no,
        CASE WHEN len(f) < 2 THEN 'missing_field'
            WHEN NOT (f[1] ~ '^[0-9]{{1,18}}$' AND f[2] ~ '^[0-9]{{1,18}}$') THEN 'bad_id'
            ELSE 'ok' END AS status,
        if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(status = 'ok', try_cast(f[2] AS BIGINT), NULL) AS movie_id
    FROM {_fields_sql("csv_lines", "pairs", ",", has_header=True)}
"""


def read_labeled_points(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Parse and validate labeled points, and write `table` and `quarantine`.

    Valid points are numbered from 0 within each file.
    """
    return _ingest(
        read_table(spark, data_dir, "point_lines"),
        layouts.build_labeled_points_layout(),
        output,
    )


READ_LABELED_POINTS_SQL = f"""
    WITH judged AS (
        SELECT *,
            [
                try_cast(x AS DOUBLE) FOR x IN f[1:4]
                IF x ~ '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'
                    AND isfinite(try_cast(x AS DOUBLE))
            ] AS numbers,
            CASE WHEN len(f) < 5 THEN 'missing_field' WHEN len(numbers) < 4 THEN 'bad_number'
                ELSE 'ok' END AS status
        FROM {_fields_sql("point_lines", "", ",")}
    )
    SELECT file_name, line_no, status,
        if(status = 'ok', row_number() OVER (PARTITION BY file_name, status ORDER BY line_no) - 1,
            NULL) AS point_no,
        if(status = 'ok', numbers, NULL) AS features,
        if(status = 'ok', f[5], NULL) AS label
    FROM judged
"""


def delivered_genre_averages(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Average raw delivered ratings by genres and gender, and write `report` and `quarantine`."""
    output = output or new_shared_path(spark, "delivered-averages")
    line_dfs = [
        dat_lines(spark, data_dir, kind) for kind in ("ratings", "users", "movies")
    ]
    output_paths = f"{output}/report", f"{output}/quarantine"
    return deliveries.delivered_genre_report(spark, *line_dfs, *output_paths)


def _latest_records_sql(records_sql: str, key: str) -> str:
    return f"""(
        SELECT * FROM ({records_sql}) WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) = 1
    )"""


DELIVERED_GENRE_AVERAGES_SQL = f"""
    SELECT genres, gender, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM ({READ_RATINGS_DAT_SQL})
    JOIN {_latest_records_sql(READ_USERS_DAT_SQL, "user_id")} USING (user_id)
    JOIN {_latest_records_sql(READ_MOVIES_DAT_SQL, "movie_id")} USING (movie_id)
    GROUP BY ALL
"""


def delivered_movie_sets(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Mine men's frequent movie itemsets from raw deliveries, and write `report` and `quarantine`."""
    output = output or new_shared_path(spark, "delivered-sets")
    line_dfs = [dat_lines(spark, data_dir, kind) for kind in ("ratings", "users")]
    output_paths = f"{output}/report", f"{output}/quarantine"
    return with_set_size(
        deliveries.delivered_movie_sets(spark, *line_dfs, *output_paths), "movie_ids"
    )


def delivered_recommender_refresh(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Add raw deliveries to the panel data and return both recommenders' predictions and errors."""
    panel_dfs = read_tables(spark, data_dir, "panel_ratings", "holdout_pairs")
    line_dfs = [_read_csv_lines(spark, data_dir, kind) for kind in ("ratings", "pairs")]
    output = output or new_shared_path(spark, "refreshed-recommenders")
    return deliveries.refresh_recommenders(spark, *panel_dfs, *line_dfs, output)


def upsert_delivered_ratings(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert delivered ratings into `table`, write `quarantine`, and return the current ratings."""
    output = output or new_shared_path(spark, "current-ratings")
    table = deliveries.ratings_table(spark, f"{output}/table")
    table.commit(current_ratings(read_table(spark, data_dir, "ratings")), version=0)
    lines_df = dat_lines(spark, data_dir, "ratings")
    return deliveries.merge_ratings(spark, lines_df, table.path, f"{output}/quarantine")


UPSERT_DELIVERED_RATINGS_SQL = f"""
    WITH offered AS (
        SELECT user_id, movie_id, rating, rated_at, true AS was_stored FROM ratings
        UNION ALL
        SELECT user_id, movie_id, rating, rated_at, false FROM ({READ_RATINGS_DAT_SQL})
    )
    SELECT user_id, movie_id, rating, rated_at,
        CASE WHEN was_stored THEN 'kept'
            WHEN bool_or(was_stored) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
            ELSE 'inserted' END AS action
    FROM offered
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, rating DESC, was_stored DESC
    ) = 1
"""


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Upsert delivered movies into `table`, write `quarantine`, and return the updated catalog."""
    output = output or new_shared_path(spark, "catalog")
    table = deliveries.catalog_table(spark, f"{output}/table")
    table.commit(read_table(spark, data_dir, "movies"), version=0)
    lines_df = dat_lines(spark, data_dir, "movies")
    return deliveries.merge_catalog(spark, lines_df, table.path, f"{output}/quarantine")


UPSERT_MOVIE_CATALOG_SQL = f"""
    SELECT movie_id,
        if(status IS NULL, old.title, new.title) AS title,
        if(status IS NULL, old.genres, new.genres) AS genres,
        CASE WHEN old.movie_id IS NULL THEN 'inserted'
            WHEN status IS NULL OR (old.title = new.title AND old.genres = new.genres) THEN 'kept'
            ELSE 'updated' END AS action
    FROM movies AS old
    FULL JOIN {_latest_records_sql(READ_MOVIES_DAT_SQL, "movie_id")} AS new USING (movie_id)
"""


def dat_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the raw lines of the delivered '::'-delimited files of the given `kind`."""
    return read_table(spark, data_dir, "dat_lines").filter(F.col("kind") == kind)


def _read_csv_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines").filter(F.col("kind") == kind)


def _ingest(lines_df: DataFrame, layout: layouts.Layout, output: str) -> DataFrame:
    spark = lines_df.sparkSession
    output = output or new_shared_path(spark, "delivery")
    return deliveries.ingest(
        spark, layout, lines_df, f"{output}/table", f"{output}/quarantine"
    )
