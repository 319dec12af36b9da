import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.corpus import read_documents
from tastemill.llm.quality import QualityRules, assess_quality
from tastemill.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents


def find_repeated_positions(items, width):
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    counts = Counter(windows)
    return {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(width)
    }


def basic_measures(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    n_repeated = len(find_repeated_positions(words, 5))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{number:04}" for number in range(count))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_and_maximal_repeats_match_brute_force(items):
    items = [*items, 0]
    suffix_order = build_suffix_array(np.array(items)).tolist()
    assert suffix_order == sorted(range(len(items)), key=lambda start: items[start:])
    repeats = list(zip(*find_maximal_repeats(np.array(items))))
    for a, b, length in repeats:
        assert items[a : a + length] == items[b : b + length]
        assert items[a + length] != items[b + length] and items[a - 1] != items[b - 1]
    for width in (1, 2, 5, 9):
        covered = {
            start + i
            for a, b, n in repeats
            if n >= width
            for start in (a, b)
            for i in range(n)
        }
        assert covered == find_repeated_positions(items, width)


def test_query_matches_brute_force(spark, medium_dir, tmp_path):
    rng = random.Random(8)
    texts = [
        row.text for row in read_documents(spark, medium_dir).collect()
    ] + corpora.EDGE_CASE_TEXTS
    texts += ["".join(rng.choices(["a ", "é# ", "\n", "\r\n"], k=n)) for n in range(90)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_doc_id(queries.quality_verdicts(spark, str(tmp_path)))
    assert [actual[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(basic_measures, texts)
    )
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_repetition_thresholds_and_repeat_spans(spark):
    texts = [
        f"😀😀😀😀😀 {make_numbered_words('r', 5)}\n{make_numbered_words('x', 39)} {make_numbered_words('r', 5)}",
        f"{make_numbered_words('longword', 5)} {make_numbered_words('x', 50)} {make_numbered_words('longword', 5)}",
        f"{make_numbered_words('r', 200)} {make_numbered_words('x', 3000)} {make_numbered_words('r', 200)}",
        f"{make_numbered_words('r', 201)} {make_numbered_words('x', 3000)} {make_numbered_words('r', 201)}",
    ]
    rows = assess_quality(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in rows)
    actual = [(row.longest_repeat, row.kept) for row in rows]
    assert actual == [(5, True), (5, False), (200, True), (201, False)]
    assert rows[0].covered_fraction == 0.2
    assert [texts[0][start:end] for start, end in rows[0].repeat_spans] == [
        make_numbered_words("r", 5)
    ] * 2


def test_handles_edge_case_rows_conflicting_columns_and_empty_table(spark):
    rows = corpora.make_edge_case_rows()
    result = assess_quality(
        corpora.with_conflicting_columns(corpora.table(spark, rows), "kept", "n_words")
    )
    assert result.count() == len(rows)
    actual = collect_by_doc_id(result)
    assert [actual[doc_id].kept for doc_id in (0, 100, 109, 200)] == [
        True,
        False,
        False,
        True,
    ]
    assert actual[109].longest_repeat == 2999
    assert assess_quality(documents(spark, [])).collect() == []
    assert not assess_quality(documents(spark, [None])).first().kept


def test_coverage_longest_repeat_and_kept_flag_match_brute_force(spark):
    rng, word_lists = random.Random(2), []
    for _ in range(200):
        words = [f"w{n}" * rng.randint(1, 6) for n in range(rng.randint(5, 150))]
        for _ in range(rng.randint(0, 2)):
            start = rng.randrange(len(words))
            insert_pos = rng.randrange(len(words))
            words[insert_pos:insert_pos] = words[start : start + rng.randint(3, 14)]
        word_lists.append(words)
    rules = QualityRules(max_repeat_words=9)
    actual = collect_by_doc_id(
        assess_quality(documents(spark, map(" ".join, word_lists)), rules)
    )
    for doc_id, words in enumerate(word_lists):
        coverage = sum(
            len(words[pos]) for pos in find_repeated_positions(words, 5)
        ) / len("".join(words))
        longest_repeat = max(
            (n for n in range(5, 40) if find_repeated_positions(words, n)), default=0
        )
        should_keep = (
            not basic_measures(" ".join(words))[-1]
            and coverage <= 0.2
            and longest_repeat <= 9
        )
        row = actual[doc_id]
        assert (row.covered_fraction, row.longest_repeat, row.kept) == (
            coverage,
            longest_repeat,
            should_keep,
        )
    assert len({(row.base_failed, row.kept) for row in actual.values()}) == 3
