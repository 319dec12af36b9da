import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import line_dedup, line_links, post
from tastemill.llm.minhash import LineSimilarity
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents, replace_random_words, prose


def shingles(line, width=LineSimilarity.shingle_chars):
    return {
        line[start : start + width] for start in range(max(1, len(line) - width + 1))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def deduplicate_lines_brute_force(texts):
    lines = list(
        dict.fromkeys(x for text in texts for x in text.split("\n") if corpora.words(x))
    )
    shingle_sets = list(map(shingles, lines))
    pairs = combinations(range(len(lines)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    unseen_roots = {
        lines[root] for root in corpora.find_connected_components(len(lines), edges)
    }
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if line in unseen_roots or not corpora.words(line):
                retained_lines.append(line)
                unseen_roots.discard(line)
        yield "\n".join(retained_lines)


@pytest.mark.parametrize("crowded_lines", [None, 2, 1000])
def test_matches_brute_force_on_clusters_near_threshold(
    spark, monkeypatch, crowded_lines
):
    if crowded_lines:
        monkeypatch.setattr(line_links, "CROWDED_LINES", crowded_lines)
        monkeypatch.setattr(line_links, "BLOCK_LINES", 5)
        monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)
        monkeypatch.setattr(post, "FAN_OUT", 5)
    rng = random.Random(2)
    lines = [prose(rng, rng.randint(1, 60)) for _ in range(150)] + ["", " "] * 10
    for size in (2, 3, 5, 20, 120):
        cluster = [prose(rng, 45)]
        for _ in range(size):
            cluster.append(
                replace_random_words(rng, rng.choice(cluster[:9]), rng.randint(0, 4))
            )
        lines += cluster
    lines += ["Accept all cookies"] * 150
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]

    result = line_dedup.dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in result] == list(deduplicate_lines_brute_force(texts))


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    """Cover two clusters: templated lines below the threshold, and near-duplicates of one base line."""
    rng = random.Random(4)
    original_links_in_tiles = line_links._links_in_tiles
    tiled_row_counts = []

    def spy_links_in_tiles(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_links_in_tiles(tiled_df, *args)

    monkeypatch.setattr(line_links, "_links_in_tiles", spy_links_in_tiles)
    monkeypatch.setattr(line_links, "CROWDED_LINES", 50)
    template, base_line = (rng.randbytes(n_bytes).hex(" ", 3) for n_bytes in (40, 90))
    texts = [f"{template} {rng.randbytes(10).hex()}" for _ in range(2000)]
    texts += [
        base_line,
        *(replace_random_words(rng, base_line, 1) for _ in range(2000)),
    ]
    unchanged_df = line_dedup.dedup_lines(documents(spark, texts)).filter(
        "n_removed_lines = 0"
    )
    assert sorted(row.doc_id for row in unchanged_df.collect()) == list(range(2001))
    assert tiled_row_counts[0] < len(texts)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (300, "same\n" * 30_000, None, None),
        (301, "same", None, None),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "line", "n_removed_lines"
    )
    result = line_dedup.dedup_lines(docs)
    assert result.columns == docs.columns
    assert result.count() == len(rows)
    rows_by_id = collect_by_doc_id(result)
    assert (rows_by_id[300].text, rows_by_id[300].n_removed_lines) == ("same\n", 29_999)
    assert (rows_by_id[301].text, rows_by_id[301].n_removed_lines) == ("", 1)
    assert all(
        rows_by_id[doc_id].text == text
        for doc_id, text, *_ in rows[:-2]
        if doc_id is not None
    )


def test_empty_table(spark):
    assert line_dedup.dedup_lines(documents(spark, [])).collect() == []


CHARACTERS = st.characters(codec="utf-8", min_codepoint=11)
LINES = st.text("ab", min_size=1) | st.text(CHARACTERS, min_size=1)


@settings(deadline=None)
@given(st.lists(LINES, min_size=2, max_size=12), st.sampled_from([1, 2, 3, 30]))
def test_verification_matches_exact_jaccard(lines, width):
    similarity = LineSimilarity(threshold=0.5, shingle_chars=width)
    pairs = list(combinations(range(len(lines)), 2))
    expected = [
        jaccard(shingles(lines[a], width), shingles(lines[b], width)) >= 0.5
        for a, b in pairs
    ]
    sides = (pa.array([lines[i] for i in indices]) for indices in zip(*pairs))
    assert similarity.are_alike(*sides).tolist() == expected
    similar_pairs = list(zip(*similarity.alike_pairs(pa.array(lines))))
    assert similar_pairs == [
        pair for pair, is_similar in zip(pairs, expected) if is_similar
    ]


def test_lsh_bands_have_high_recall_just_above_threshold():
    rng = random.Random(3)
    similarity = LineSimilarity()
    originals = [prose(rng, 40) for _ in range(8000)]
    pairs = [(line, replace_random_words(rng, line, 2)) for line in originals]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.83]
    left_buckets, right_buckets = (
        similarity.buckets(pa.array(side)) for side in zip(*pairs)
    )
    assert len(pairs) > 1000
    assert similarity.recall > 0.999
    assert (left_buckets == right_buckets).any(axis=1).mean() > 0.997
