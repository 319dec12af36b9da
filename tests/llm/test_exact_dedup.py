from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.exact_dedup import ExactDeduplicator
from tastemill.sources.versioned import VersionedTable
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import corpora

BATCHES = [
    [(5, "ab"), (3, "ab"), (4, "cd"), (1, None), (2, "Ab"), (20, "lone")],
    [(9, "ab"), (6, ""), (7, "ef"), (8, "cd"), (0, "ef"), (10, "ab ")],
    [(11, "ef"), (-1, "cd"), (12, "gh"), (21, "only")],
]


def group_duplicates_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    for ids in groups.values():
        *duplicate_ids, keep_id = sorted(
            ids, key=lambda doc_id: (doc_id is not None, doc_id)
        )
        yield from ((doc_id, keep_id, len(ids), False) for doc_id in duplicate_ids)
        yield keep_id, keep_id, len(ids), True


def assert_duplicate_groups(deduplicator, rows):
    groups_df = deduplicator.groups().select("doc_id", "keep_id", "group_size", "kept")
    assert_rows_equal(groups_df, group_duplicates_brute_force(rows))


def deliver(deduplicator, rows):
    docs = corpora.table(deduplicator.spark, [(*row, "en", "web") for row in rows])
    docs.write.mode("append").parquet(deduplicator.source)


def by_length(content):
    """Use the text length as the digest to force hash collisions between equal-length texts."""
    return F.length(content).cast("string").cast("binary")


@pytest.fixture
def deduplicator(spark, tmp_path):
    return ExactDeduplicator(
        spark, str(tmp_path / "new arrivals"), str(tmp_path / "progress")
    )


@pytest.mark.parametrize(
    "options", [{}, {"digest": by_length}], ids=["sha256", "colliding"]
)
def test_originals_persist_across_restarts(deduplicator, options):
    original_ids = {}
    for batch in BATCHES:
        deliver(deduplicator, batch)
        replace(deduplicator, **options).catch_up()
        for doc_id, text in sorted(batch, reverse=True):
            original_ids.setdefault(text or "", doc_id)
    rows = [row for batch in BATCHES for row in batch]
    assert_duplicate_groups(deduplicator, rows)
    assert_rows_equal(
        deduplicator.decisions().select("doc_id", "original.doc_id", "duplicate"),
        [
            (n, original_ids[text or ""], n != original_ids[text or ""])
            for n, text in rows
        ],
    )


def test_state_store_uses_rocksdb_and_stores_locator_instead_of_text(
    spark, deduplicator
):
    deliver(deduplicator, BATCHES[0])
    query = deduplicator.job().start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    state_df = spark.read.format("statestore").load(f"{deduplicator.folder}/checkpoint")
    [entry] = state_df.filter(F.col("key.digest") == sha256(b"ab").digest()).collect()
    n_seen, (_, doc_id, locator) = entry.value
    assert (n_seen, doc_id) == (2, 5)
    source_cols = "doc_id", "_metadata.file_path", "_metadata.row_index"
    assert (5, *locator) in spark.read.parquet(deduplicator.source).select(
        *source_cols
    ).collect()


def test_state_partition_count_is_fixed_and_independent_of_session_conf(
    spark, deduplicator
):
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for batch, requested_partitions in zip(BATCHES, [3, 5]):
        deliver(deduplicator, batch)
        query = (
            replace(deduplicator, state_partitions=requested_partitions)
            .job()
            .start(availableNow=True)
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions
    assert_duplicate_groups(deduplicator, BATCHES[0] + BATCHES[1])


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_batch_is_counted_exactly_once(
    deduplicator, monkeypatch, after_commit
):
    original_commit = VersionedTable.commit

    def failing_commit(table, rows, version):
        if version != 1 or after_commit:
            original_commit(table, rows, version)
        if version == 1:
            raise OSError("the machine went away")

    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 40}") for n in range(300)]
    deliver(deduplicator, rows)
    deduplicator = replace(deduplicator, batch_bytes=1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", failing_commit)
        deduplicator.catch_up()
    assert_duplicate_groups(deduplicator.catch_up(), rows)


def test_edge_case_rows_and_conflicting_columns(spark, deduplicator):
    rows = corpora.make_edge_case_rows()
    rows += [
        (201, *rows[-1][1:]),
        (202, rows[-1][1] + ".", None, None),
        (None, "one", None, None),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "locator", "kept", "_metadata"
    )
    docs.write.parquet(deduplicator.source)
    assert_duplicate_groups(deduplicator.catch_up(), rows)
    deduplicated_df = deduplicator.documents()
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.text or "" for row in deduplicated_df.collect()) == {
        row[1] or "": 1 for row in rows
    }


def test_empty_table(deduplicator):
    deliver(deduplicator, [])
    assert (
        deduplicator.catch_up().groups().isEmpty()
        and deduplicator.documents().isEmpty()
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.exact_duplicates(spark, medium_dir)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, medium_dir, ["documents"])
