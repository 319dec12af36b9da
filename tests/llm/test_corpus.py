from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemill.llm.corpus import document_key, checkpoint_stage, resample_rows
from tests.llm import corpora
from tests.plans import get_executed_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def no_broadcasts(spark):
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


def replicate_by_text_length(docs):
    """Resample each distinct document to one row per character of its text."""
    agg_exprs = [
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.max("n_chars")).alias("copies"),
    ]
    return resample_rows(
        docs, document_key(), docs.groupBy(document_key().alias("key")).agg(*agg_exprs)
    )


def test_resample_splits_copy_count_across_duplicate_rows(spark):
    texts = [None, "", "a", "ab", "abc", "abcdefg"]
    groups = [(1, 1), (2, 2), (None, 3)]
    rows = [
        (doc_id, text, "en", None)
        for doc_id, n_rows in groups
        for text in texts * n_rows
    ]
    docs = checkpoint_stage(
        corpora.with_conflicting_columns(
            corpora.table(spark, rows), "copies", "each", "rest"
        )
    )
    result = replicate_by_text_length(docs)
    assert result.dtypes == docs.dtypes
    expected = {
        (doc_id, text): len(text) for doc_id, _ in groups for text in texts if text
    }
    assert Counter((row.doc_id, row.text) for row in result.collect()) == expected


def test_resample_shuffles_text_at_most_once(spark, no_broadcasts):
    plan = get_executed_plan(
        replicate_by_text_length(
            checkpoint_stage(corpora.documents(spark, ["", "a", "ab"]))
        )
    )
    plan = plan.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 2, "one for each side of the join"
    assert "Aggregate" not in plan
