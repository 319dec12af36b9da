"""Tests for text ingestion and versioned tables. All lines, valid or malformed, are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.jobs import deliveries
from tastemill.sources import layouts, text
from tastemill.sources.versioned import VersionedTable
from tests.comparing import assert_rows_equal
from tests.datasets import make_df
from tests.plans import get_executed_plan


def test_read_lines_preserves_line_numbers_across_splits_files_and_directories(
    spark, tmp_path
):
    lines = [f"line {n}\r" if n % 7 else "" for n in range(1, 3001)]
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "long.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "short.gz").write_bytes(gzip.compress("é\nlone\rreturn\n".encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    actual = text.read_lines(session, str(tmp_path))
    expected = [
        ("long.txt", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    expected += [("short.gz", 1, "é"), ("short.gz", 2, "lone\rreturn")]
    assert_rows_equal(
        actual.withColumn("file_name", F.substring_index("file_name", "/", -1)),
        expected,
    )


def test_filtering_typed_rows_does_not_reparse_lines(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text("1::2::3\n4::5::10\n")
    df = text.read_rows(spark, str(tmp_path), layouts.RATING_LOG_DAT)
    filtered_df = df.filter("user_id > 0 AND movie_id > 0 AND rating BETWEEN 0 AND 5")
    assert_rows_equal(filtered_df, [(1, 2, 3.0)])
    assert get_executed_plan(filtered_df).count("RLIKE") == len(df.columns)


def test_ingest_writes_valid_rows_and_quarantines_invalid_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [b"u,m,r,t", b"01,2,3.5,60", b"", b"u,m,r,t", b"1,2,11,0", b""]
    (tmp_path / "in" / "a.csv").write_bytes(b"\r\n".join(lines))
    (tmp_path / "in" / "b.csv").write_text("7,7,1\nx,2,3\n4,5\n4,5,0,soon,extra\n")
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    deliveries.ingest(
        spark, layouts.RATINGS_CSV, str(tmp_path / "in"), table_path, quarantine_path
    )
    valid_rows = [(2, 1, 2, 3.5, datetime(1970, 1, 1, 0, 1)), (4, 4, 5, 0.0, None)]
    assert_rows_equal(spark.read.parquet(table_path).drop("file_name"), valid_rows)
    assert_rows_equal(
        spark.read.parquet(quarantine_path).drop("file_name"),
        [
            (5, "bad_rating", "1,2,11,0\r"),
            (2, "bad_id", "x,2,3"),
            (3, "missing_field", "4,5"),
        ],
    )

    with pytest.raises(text.RejectedLineError, match="b.csv, line 2: bad_id"):
        malformed_path = str(tmp_path / "in" / "b.csv")
        deliveries.ingest(
            spark,
            layouts.RATINGS_CSV,
            malformed_path,
            table_path,
            quarantine_path,
            strict=True,
        )
    assert_rows_equal(spark.read.parquet(table_path).drop("file_name"), valid_rows)


def test_byte_order_mark_is_treated_as_part_of_first_line(spark, tmp_path):
    files = {
        "marked": "\ufeffu,m\n1,2\n\ufeffu,m\nu,m\n",
        "plain": "u,m\n\ufeffu,m\nu,m\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, encoding="utf-8")
    validated_df = text.validate(
        text.read_lines(spark, str(tmp_path)), layouts.PAIRS_CSV
    )
    actual = validated_df.select(
        F.substring_index("file_name", "/", -1), "line_no", "status"
    )
    assert_rows_equal(
        actual, [("marked", 2, "ok"), ("marked", 4, "bad_id"), ("plain", 2, "bad_id")]
    )


def test_valid_text_is_read_without_materialization_or_shuffle(
    spark, tmp_path, written_plans
):
    (tmp_path / "ratings.dat").write_text("1::2::3\n\n4::5::10\n")
    df = text.read_rows(spark, str(tmp_path), layouts.RATING_LOG_DAT)
    assert_rows_equal(df, [(1, 2, 3.0), (4, 5, 10.0)])
    assert not written_plans
    assert "Exchange" not in get_executed_plan(df)


def test_merge_is_idempotent_and_ignores_stale_records(spark, tmp_path):
    def merge(*lines):
        rows = [
            ("ratings.dat", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ]
        batch_df = make_df(spark, rows, "file_name string, line_no long, line string")
        merged_df = deliveries.merge_ratings(
            spark, batch_df, f"{tmp_path}/t", f"{tmp_path}/q"
        )
        return merged_df.select("movie_id", "rating", "action")

    first_batch = ["1::1::3::100", "1::2::3", "1::3::3::100"]
    assert_rows_equal(
        merge(*first_batch), [(movie, 3.0, "inserted") for movie in (1, 2, 3)]
    )
    second_batch = ["1::1::5::99", "1::2::1::0", "1::3::4::100"]
    assert_rows_equal(
        merge(*second_batch),
        [(1, 3.0, "kept"), (2, 1.0, "updated"), (3, 4.0, "updated")],
    )
    assert_rows_equal(
        merge(*second_batch, *first_batch),
        [(1, 3.0, "kept"), (2, 1.0, "kept"), (3, 4.0, "kept")],
    )
    stored_df = deliveries.ratings_table(spark, f"{tmp_path}/t").read()
    assert_rows_equal(
        stored_df.select("movie_id", "rating"), [(1, 3.0), (2, 1.0), (3, 4.0)]
    )


def test_versioned_table_stays_consistent_after_failed_commit_and_compaction(
    spark, tmp_path
):
    schema = "id long, name string"
    table = VersionedTable(spark, str(tmp_path), StructType.fromDDL(schema), ["id"])
    assert_rows_equal(table.read(), [])
    table.commit(make_df(spark, [(1, "a"), (2, "b")], schema))

    failing_col = (
        F.when(F.col("id") == 7, F.raise_error("stopped"))
        .otherwise("lost")
        .alias("name")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(spark.range(0, 8, numPartitions=4).select("id", failing_col))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])

    assert table.commit(make_df(spark, [(2, None), (3, "c")], schema), version=1)
    assert not table.commit(make_df(spark, [(4, "again")], schema), version=1)
    table.compact()
    table.commit(make_df(spark, [(1, "z")], schema))
    assert_rows_equal(table.read(), [(1, "z"), (2, None), (3, "c")])
    assert_rows_equal(table.read(before=1), [(1, "a"), (2, "b")])
    assert not any("changes/000000000000" in path for path in table.read().inputFiles())
