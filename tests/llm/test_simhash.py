import random
from itertools import combinations

import pytest
import xxhash

from tastemill.llm import queries, simhash
from tastemill.llm.corpus import read_documents
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents


def fingerprint(text):
    words = corpora.words(corpora.ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def close(fingerprints, max_bits):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_bits
    ]


@pytest.mark.parametrize(
    "max_bits, cell_rows", [(0, 128), (2, 10_000), (2, 3), (4, 20)]
)
def test_finds_all_close_pairs_in_dense_cluster(
    spark, monkeypatch, max_bits, cell_rows
):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(4)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for base_values, bits, count in (
        (values, range(64), 300),
        (values[5:6], range(0, 64, 5), 400),
    ):
        for _ in range(count):
            flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            values.append(rng.choice(base_values) ^ flip_mask)
    values = sorted({value - 2**63 for value in values})

    df = spark.createDataFrame([(value,) for value in values * 2], "fingerprint long")
    actual = sorted(map(tuple, simhash.find_close_pairs(df, max_bits).collect()))
    assert actual == [(values[a], values[b]) for a, b in close(values, max_bits)]


def test_query_matches_brute_force(spark, small_dir, tmp_path):
    rng = random.Random(5)
    texts = [
        row.text for row in read_documents(spark, small_dir).collect()
    ] + corpora.EDGE_CASE_TEXTS
    texts.append(corpora.prose(rng, 400))
    for _ in range(60):
        texts.append(corpora.replace_random_words(rng, texts[-1], 1))
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = list(map(fingerprint, texts))
    roots = corpora.find_connected_components(len(texts), close(fingerprints, 2))
    expected = [
        (n, f"{value:016x}", root)
        for n, (value, root) in enumerate(zip(fingerprints, roots))
    ]
    assert (
        sorted(queries.simhash_components(spark, str(tmp_path)).collect()) == expected
    )


def test_deduplication_keeps_one_row_per_group_on_edge_case_rows(spark):
    rows = corpora.make_edge_case_rows()
    rows += [(None, rows[1][1].upper(), None, None), (None, rows[3][1], None, None)]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "fingerprint", "component_id"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert [ids.count(n) for n in (0, 3, 100, 101, 102, 103, 200)] == [
        1,
        1,
        1,
        0,
        0,
        0,
        1,
    ]

    groups = simhash.near_duplicate_groups(docs)
    assert groups.count() == len(rows)
    assert collect_by_doc_id(groups)[103][1:] == (0, 100)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
