"""Jobs with two recommenders share one train/holdout split. All ratings are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from tastemill.jobs.deliveries import refresh_recommenders
from tastemill.queries.holdout import read_panel_tables
from tests.datasets import make_df

RATINGS = [(u, m, (u * m) % 5 + 0.5) for u in range(12) for m in range(8)]
PAIRS = [(user, user % 8) for user in range(12)]


@pytest.fixture
def data_dir(spark, tmp_path):
    ratings = make_df(spark, RATINGS, "user_id long, movie_id long, rating double")
    timestamped_df = ratings.selectExpr(
        "*", "make_timestamp_ntz(2023, 1, 1, int(movie_id), 0, 0) rated_at"
    )
    timestamped_df.write.parquet(f"{tmp_path}/in/panel_ratings.parquet")
    pairs = make_df(spark, PAIRS, "user_id long, movie_id long")
    pairs.write.parquet(f"{tmp_path}/in/holdout_pairs.parquet")
    return f"{tmp_path}/in"


@pytest.fixture
def passes(data_dir, monkeypatch):
    """Record, for each Parquet write, whether it scans the source rating log."""
    scan_flags = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        scan_flags.append(
            any("panel_ratings" in path for path in writer._df.inputFiles())
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return scan_flags


def test_refresh_scans_rating_log_once(spark, data_dir, passes, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n0,9,4.5,1700000000\n"
    )
    (tmp_path / "pairs.csv").write_text("userId,movieId\n0,9\n")
    input_paths = (str(tmp_path / name) for name in ("ratings.csv", "pairs.csv"))
    result = refresh_recommenders(
        spark, *read_panel_tables(spark, data_dir), *input_paths, f"{tmp_path}/out"
    )
    assert sum(passes) == 1
    assert result.count() == len(PAIRS) + 1
    assert result.filter("movie_id = 9").first().truth == 4.5
