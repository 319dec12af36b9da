from statistics import mean

import pytest
from pyspark.sql import functions as F

from tastemill.llm import fingerprints
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents


def run(start, end, salt=0):
    """Return a text of distinct words with `end - start - 4` shingles."""
    return " ".join(f"w{salt}x{i}" for i in range(start, end))


def collect_sketch_estimates(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(fingerprints.sketch(name).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    similarity_cols = fingerprints.estimate_jaccard(
        a, b
    ), fingerprints.estimate_containment(a, b)
    return list(
        map(
            tuple,
            sketches_df.select(
                *similarity_cols, fingerprints.estimate_distinct_count(a)
            ).collect(),
        )
    )


def test_estimates_are_exact_when_sketch_holds_all_shingles(spark):
    cases = {
        (run(0, 24), run(10, 44)): (10 / 40, 10 / 20, 20),
        ("a b c d e " * 50, "a b  c\nd e"): (1 / 5, 1 / 5, 5),
        ("a b", "a b b"): (0, 0, 1),
        (None, " "): (1, 1, 0),
        ("word", None): (0, 0, 1),
    }
    assert collect_sketch_estimates(spark, list(cases)) == list(cases.values())


def test_estimates_for_long_texts_are_unbiased_and_within_tolerance(spark):
    rows = collect_sketch_estimates(
        spark, [(run(0, 6004, salt), run(2000, 10_004, salt)) for salt in range(30)]
    )
    for estimates, expected in zip(zip(*rows), (4000 / 10_000, 4000 / 6000, 6000)):
        assert mean(estimates) == pytest.approx(expected, rel=0.06)
        assert all(
            estimate == pytest.approx(expected, rel=0.4) for estimate in estimates
        )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    rows = [
        (start, run(start, min(start + 1004, 9000)), None, "book")
        for start in range(0, 9000, 1000)
    ]
    rows += [(0, run(0, 9000), None, None), (1, None, None, "blank")]
    sketches_df = fingerprints.fingerprint_documents(corpora.table(spark, rows))
    full_sketch = sketches_df.filter("source IS NULL").first().sketch
    assert len(full_sketch) == fingerprints.DEFAULT_SKETCH_SIZE
    merged = dict(fingerprints.merge_sketches(sketches_df, ["source"]).collect())
    assert merged == {"book": full_sketch, None: full_sketch, "blank": []}

    partial_sketches = (
        fingerprints.sketch(F.lit(text)) for text in (run(0, 5004), run(5000, 9000))
    )
    assert (
        spark.range(1).select(fingerprints.merge(*partial_sketches)).first()[0]
        == full_sketch
    )


def test_edge_case_rows_conflicting_columns_and_empty_table(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "sketch", "n_shingles"
    )
    result = fingerprints.fingerprint_documents(docs)
    assert (result.columns, result.count()) == (docs.columns, len(rows))
    rows_by_id = collect_by_doc_id(result)
    assert [rows_by_id[doc_id].n_shingles for doc_id in (100, 101, 102, 104, 109)] == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert rows_by_id[200].n_shingles == pytest.approx(120_000, rel=0.3)
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []


def test_sketch_contains_smallest_distinct_shingle_hashes(spark):
    words = f"{run(0, 9000)} {run(4000, 4500)}".split()
    shingles_df = documents(
        spark, (" ".join(words[start : start + 5]) for start in range(len(words) - 4))
    )
    hashes = {
        value for [[value]] in shingles_df.select(fingerprints.sketch()).collect()
    }
    [sketch] = documents(spark, [" ".join(words)]).select(fingerprints.sketch()).first()
    assert (
        len(hashes) == 9000
        and sketch == sorted(hashes)[: fingerprints.DEFAULT_SKETCH_SIZE]
    )
