"""Streaming jobs match their batch results after a mid-batch failure and restart."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from tastemill.queries import graph, streams
from tastemill.queries.deliveries import READ_RATINGS_DAT_SQL, dat_lines
from tastemill.sources import versioned
from tastemill.sources.tables import read_table
from tastemill.streaming import baskets, deliveries, ratings
from tastemill.streaming.replay import replay_as_stream
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_max_shuffle_rows


@pytest.fixture
def interrupted(monkeypatch):
    """Return a job runner that injects failures just before and after the second batch's commit."""

    def run_with_failures(job):
        create_marker = versioned.create_marker

        def fail_before_commit(spark, location):
            if "result/changes/000000000001" in location:
                raise RuntimeError("stopped")
            create_marker(spark, location)

        def fail_after_commit(batch_df, batch_id):
            job.handle_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(versioned, "create_marker", fail_before_commit)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job.catch_up()
        assert job.table.versions() == [0]
        with pytest.raises(StreamingQueryException, match="stopped"):
            replace(job, handle_batch=fail_after_commit).catch_up()
        assert job.table.versions() == [0, 1]
        result = job.catch_up()
        assert job.table.versions() == [0, 1, 2]
        return result

    return run_with_failures


def test_latest_ratings_match_batch_after_restart(
    spark, rough_dir, tmp_path, interrupted
):
    stream = replay_as_stream(read_table(spark, rough_dir, "ratings"), f"{tmp_path}/in")
    result = interrupted(ratings.upsert_latest_ratings(stream, f"{tmp_path}/job"))
    assert_matches_sql(result, streams.LATEST_RATINGS_SQL, rough_dir)


def test_corating_edges_match_batch_after_restart(
    spark, medium_dir, tmp_path, interrupted
):
    stream = replay_as_stream(
        read_table(spark, medium_dir, "panel_ratings"), f"{tmp_path}/in"
    )
    job = baskets.corating_edges(stream, f"{tmp_path}/job")
    assert_matches_sql(interrupted(job), graph.CORATING_EDGES_SQL, medium_dir)
    assert job.table.changes(2).intersect(job.table.read(before=2)).isEmpty()


def test_itemset_support_matches_batch_after_restart(
    spark, rough_dir, tmp_path, interrupted
):
    stream = replay_as_stream(read_table(spark, rough_dir, "ratings"), f"{tmp_path}/in")
    itemsets = read_table(spark, rough_dir, "candidate_sets")
    result = interrupted(
        baskets.track_itemset_support(stream, itemsets, f"{tmp_path}/job")
    )
    assert_matches_sql(result, streams.CANDIDATE_SET_SUPPORT_SQL, rough_dir)


def test_itemset_support_is_zero_for_empty_stream(
    spark, rough_dir, empty_dir, tmp_path
):
    stream = replay_as_stream(read_table(spark, empty_dir, "ratings"), f"{tmp_path}/in")
    itemsets = read_table(spark, rough_dir, "candidate_sets")
    result = baskets.track_itemset_support(
        stream, itemsets, f"{tmp_path}/job"
    ).catch_up()
    assert_rows_equal(
        result.select("set_id", "support"),
        {(row.set_id, 0) for row in itemsets.collect()},
    )


@pytest.mark.parametrize(
    ("watches_sets", "changes"), [(True, [(1, 3, 2)]), (False, [(0, 1, 3)])]
)
def test_small_batch_does_not_shuffle_history(
    spark, tmp_path, request, watches_sets, changes
):
    """Each user in the history has rated one shared movie (a hot key) and two unique movies."""
    history = spark.range(20_000).selectExpr(
        "id", "explode(array(-1, 2 * id, 2 * id + 1))"
    )
    history = history.toDF("user_id", "movie_id")
    if watches_sets:
        itemsets = make_df(
            spark, [(1, -1), (1, 2), (1, 3), (2, -1)], "set_id long, movie_id long"
        )
        job = baskets.track_itemset_support(history, itemsets, str(tmp_path))
    else:
        job = baskets.corating_edges(history, str(tmp_path))
    job.handle_batch(history, 0)

    plans = request.getfixturevalue("written_plans")
    job.handle_batch(
        make_df(spark, [(0, -1), (0, 2), (0, 3)], "user_id long, movie_id long"), 1
    )
    assert_rows_equal(job.table.changes(1), changes)
    assert get_max_shuffle_rows(plans) < 100


def test_every_line_is_ingested_exactly_once(spark, rough_dir, tmp_path, interrupted):
    stream = replay_as_stream(dat_lines(spark, rough_dir, "ratings"), f"{tmp_path}/in")
    ledger = interrupted(deliveries.ingest_ratings(stream, f"{tmp_path}/job"))
    assert_matches_sql(ledger, streams.RATING_FILE_LEDGER_SQL, rough_dir)

    valid_table, quarantine_table = deliveries.open_ingestion_tables(
        spark, f"{tmp_path}/job"
    )
    valid_sql = (
        f"SELECT * EXCLUDE (status) FROM ({READ_RATINGS_DAT_SQL}) WHERE status = 'ok'"
    )
    assert_matches_sql(valid_table.read(), valid_sql, rough_dir)
    line_status_sql = f"SELECT file_name, line_no, status FROM ({READ_RATINGS_DAT_SQL})"
    rejected_sql = f"{line_status_sql} WHERE status <> 'ok'"
    assert_matches_sql(quarantine_table.read().drop("line"), rejected_sql, rough_dir)


def test_rerunning_completed_backfill_is_idempotent(spark, rough_dir, tmp_path):
    for _ in range(2):
        result = streams.stream_monthly_genre_averages(spark, rough_dir, str(tmp_path))
    assert_matches_sql(result, streams.MONTHLY_GENRE_AVERAGES_SQL, rough_dir)


def test_running_job_ingests_new_files_and_compacts_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 2)

    def append_rating(rating, rated_at_sql):
        df = spark.sql(
            f"SELECT 1L user_id, 2L movie_id, {rating}D rating, {rated_at_sql} rated_at"
        )
        df.write.mode("append").parquet(f"{tmp_path}/in")
        return df.schema

    schema = append_rating(2, "timestamp_ntz '2024-01-02'")
    stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
    job = ratings.upsert_latest_ratings(stream, str(tmp_path))
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        append_rating(5, "timestamp_ntz '2021-01-01'")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.read().select("rating", "n_received").collect() == [(2.0, 2)]
    assert all("snapshot" in path for path in job.table.read().inputFiles())
