import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.collocations import (
    select_top_collocations,
    count_phrases,
    score_phrases,
)
from tastemill.llm.corpus import checkpoint_stage
from tastemill.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from tastemill.llm.texts import offsets_from_sizes
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import corpora

RANKED_COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "head_count",
    "tail_count",
    "n_words",
    "score",
]


def get_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def count_ngrams_brute_force(rows, max_words, min_count):
    counts = Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", corpora.ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, phrase) for phrase in get_ngrams(words, size))
    return {key: count for key, count in counts.items() if count >= min_count}


def rank_collocations_brute_force(counts, top_k):
    max_extension_counts = Counter()
    for (lang, words), count in counts.items():
        for ngram in (
            ngram for size in range(2, len(words)) for ngram in get_ngrams(words, size)
        ):
            max_extension_counts[lang, ngram] = max(
                max_extension_counts[lang, ngram], count
            )
    by_lang = {}
    for (lang, words), freq in counts.items():
        if len(words) > 1 and 100 * max_extension_counts[lang, words] < 50 * freq:
            split_points = range(1, len(words))
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            head, tail = min(
                splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
            )
            score = 10**6 * freq * freq // (head * tail)
            by_lang.setdefault(lang, []).append(
                (-score, -freq, " ".join(words).encode(), head, tail)
            )
    return [
        (lang, rank, phrase.decode(), -freq, head, tail, counts[lang, ()], -score)
        for lang, candidates in by_lang.items()
        for rank, (score, freq, phrase, head, tail) in enumerate(
            sorted(candidates)[:top_k], start=1
        )
    ]


def make_repetitive_rows(n_rows):
    """Generate rows with a small vocabulary and many separators, so phrases repeat, overlap and tie."""
    rng = random.Random(3)
    terms = [
        *"abcdeFGÉé😀ｚ",
        "New York",
        "new york city",
        "ha ha ha",
        "\x00",
        "a\xa0b",
    ]
    separators = [" "] * 14 + ["\t", "  ", ". ", ",", "\r\n", "!?", "\v", " ; "]
    langs = ["en", "en", "de", None, "und", "", "two\nlines"]
    texts = (
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(n % 90))
        for n in range(n_rows)
    )
    return [(n, text, rng.choice(langs), "web") for n, text in enumerate(texts)]


@given(
    st.lists(st.lists(st.integers(0, 3), max_size=12), max_size=8),
    st.lists(st.sampled_from([LEFT, RIGHT]), max_size=6),
)
def test_index_counts_all_ngrams_for_any_extension_order(segments, directions):
    words = np.array([word for segment in segments for word in segment], np.int32)
    index = BidirectionalIndex(
        words, offsets_from_sizes([len(segment) for segment in segments])
    )
    phrases = index.root()
    for size, direction in enumerate(directions, start=1):
        phrases = index.extend(phrases, direction)
        expected = Counter(
            phrase for segment in segments for phrase in get_ngrams(segment, size)
        )
        assert sorted(zip(map(tuple, phrases.words.T), phrases.counts)) == sorted(
            expected.items()
        )


@pytest.mark.parametrize(
    "max_words, sizes",
    [(3, {}), (4, {"shard_bytes": 20_000}), (3, {"shard_bytes": 5000, "fan_out": 3})],
    ids=["one shard a task", "many shards", "relayed parcels"],
)
def test_counts_and_ranking_match_brute_force(spark, max_words, sizes):
    rows = make_repetitive_rows(500)
    expected = count_ngrams_brute_force(rows, max_words, 3)
    counts_df = checkpoint_stage(
        count_phrases(corpora.table(spark, rows), max_words, 3, **sizes)
    )
    assert_rows_equal(
        counts_df, [(lang, " ".join(words), n) for (lang, words), n in expected.items()]
    )
    top_df = select_top_collocations(score_phrases(counts_df), 150)
    assert_rows_equal(
        top_df.select(*RANKED_COLUMNS), rank_collocations_brute_force(expected, 150)
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "phrase", "route", "score", "rank"
    )
    top_df = select_top_collocations(
        score_phrases(checkpoint_stage(count_phrases(docs))), 2000
    )
    assert_rows_equal(
        top_df.select(*RANKED_COLUMNS),
        rank_collocations_brute_force(count_ngrams_brute_force(rows, 3, 10), 2000),
    )


@pytest.mark.parametrize("texts", [[], [None], ["", " .,\n"]])
def test_input_without_words_returns_no_phrases(spark, texts):
    counts_df = checkpoint_stage(
        count_phrases(corpora.documents(spark, texts), min_count=1)
    )
    assert (
        counts_df.isEmpty()
        and select_top_collocations(score_phrases(counts_df), 5).isEmpty()
    )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    n = 10**15
    counts = {
        "": 9 * n,
        "a": n + 1,
        "b": 3 * n,
        "c": n + 2,
        "a b": n,
        "b c": n,
        "a b c": n,
    }
    rows = [("en", phrase, count) for phrase, count in counts.items()]
    scored_df = score_phrases(
        spark.createDataFrame(rows, "lang string, phrase string, count bigint")
    )
    assert_rows_equal(
        scored_df.select("phrase", "cut", "score", "left_extension", "right_extension"),
        [
            ("a b c", 1, 999_999, 0, 0),
            ("a b", 1, 333_333, 0, n),
            ("b c", 1, 333_333, n, 0),
        ],
    )


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.top_collocations(spark, medium_dir)
    assert_matches_sql(result, queries.TOP_COLLOCATIONS_SQL, medium_dir, ["documents"])


def test_only_top_ranked_phrases_are_joined_on_lang(spark, monkeypatch):
    docs = corpora.table(spark, make_repetitive_rows(500))
    left_dfs = []
    original_join = type(docs).join

    def spy_join(left, right, on=None, how=None):
        if on == "lang":
            left_dfs.append(left)
        return original_join(left, right, on, how)

    monkeypatch.setattr(type(docs), "join", spy_join)
    monkeypatch.setattr(queries, "read_documents", lambda *_: docs)
    n_ranked = queries.top_collocations(spark, "").count()
    assert [df.count() for df in left_dfs] == [n_ranked]
