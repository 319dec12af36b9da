import math
import random
import zlib
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest

from tastemill.llm import ngram_model, post, queries
from tastemill.llm.bloom import LogFrequencyBloomCodec
from tastemill.llm.corpus import assign_fold, read_documents
from tastemill.llm.ngram_model import NgramModel
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents

END_TOKEN = "\n"


def tokenize(text):
    return [*corpora.words(corpora.ascii_lower(text)), END_TOKEN]


@cache
def quantized(count):
    lower, upper = 0, 1
    while upper <= count:
        lower, upper = upper, math.ceil(1.5 * upper)
    return (lower + upper - 1) / 2


def test_bloom_filter_errors_are_rare_and_only_overestimate():
    rng = np.random.default_rng(9)
    codec = LogFrequencyBloomCodec(1.5)
    keys = rng.integers(2**64, size=100_000, dtype=np.uint64)
    counts = np.concatenate([rng.zipf(2.0, 50_000), np.zeros(50_000, int)])
    blocks = codec.build(keys[counts > 0], counts[counts > 0])
    starts = np.zeros(len(keys), int)
    estimates = codec.count_at(codec.read(keys, blocks, starts, starts + len(blocks)))
    assert (estimates >= counts / 1.25).all()
    assert (estimates > counts * 1.25).mean() < 0.004


def test_query_matches_exact_counting(spark, medium_dir):
    docs = read_documents(spark, medium_dir).collect()
    held_out = {doc.doc_id for doc in docs if zlib.crc32(b"%d" % doc.doc_id) % 7 == 2}
    train_tokens = [tokenize(doc.text) for doc in docs if doc.doc_id not in held_out]
    unigram_counts = Counter(token for tokens in train_tokens for token in tokens)
    bigram_counts = Counter(
        pair for tokens in train_tokens for pair in pairwise([END_TOKEN, *tokens])
    )
    n_tokens = unigram_counts.total()

    def unigram_prob(token):
        return (unigram_counts[token] + 1) / (n_tokens + len(unigram_counts) + 1)

    def bigram_prob(context, token):
        lower_order_prob = (quantized(unigram_counts[token]) + 1) / (
            n_tokens + len(unigram_counts) + 1
        )
        bigram_count = quantized(bigram_counts[context, token])
        context_count = quantized(unigram_counts[context])
        return (bigram_count + 1000 * lower_order_prob) / (context_count + 1000)

    actual = collect_by_doc_id(queries.language_model_scores(spark, medium_dir))
    # With this many bits the Bloom filter has no false positives, so scores can be compared exactly.
    docs_df = read_documents(spark, medium_dir)
    error_free = collect_by_doc_id(
        NgramModel.fit(docs_df.filter(assign_fold(7) != 2), bits=1024).score(docs_df)
    )
    for doc in docs:
        row, tokens = actual[doc.doc_id], tokenize(doc.text)
        n_known = sum(token in unigram_counts for token in tokens)
        assert row[1:5] == (doc.doc_id in held_out, len(tokens), n_known, n_tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10(unigram_prob(t)) for t in tokens), rel=1e-9
        )
        exact_score = sum(
            math.log10(bigram_prob(*pair)) for pair in pairwise([END_TOKEN, *tokens])
        )
        assert error_free[doc.doc_id].score == pytest.approx(exact_score, rel=1e-9)
        # Bloom filter errors occur per distinct n-gram, so repeated n-grams multiply the error.
        repetition = len(tokens) / len(set(pairwise([END_TOKEN, *tokens])))
        assert row.score == pytest.approx(
            exact_score, abs=3 * repetition + 0.01 * len(tokens)
        )
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out) > 0
    )


def test_score_depends_on_word_order_and_model_size_grows_with_corpus(spark):
    rng = random.Random(10)
    texts = [corpora.prose(rng, 200) for _ in range(400)]
    small_model, large_model = (
        NgramModel.fit(documents(spark, texts[:n]), order=3) for n in (100, 400)
    )
    assert large_model.n_bytes > 2 * small_model.n_bytes
    scores = collect_by_doc_id(
        large_model.score(
            documents(spark, [texts[0], " ".join(texts[0].split()[::-1])])
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[1].score + 50


@pytest.mark.parametrize("n_training_rows", [0, 1, None])
def test_sharded_lookup_matches_broadcast_on_edge_case_rows(
    spark, monkeypatch, n_training_rows
):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "score", "shard", "bundle"
    )
    model = NgramModel.fit(corpora.table(spark, rows[:n_training_rows]), order=3)
    broadcast_scores = model.score(docs).collect()
    assert len(broadcast_scores) == len(rows)
    assert all(-math.inf < row.score <= 0 for row in broadcast_scores)
    assert {
        row.n_tokens for row in broadcast_scores if row.doc_id in (100, 101, 102)
    } == {1}

    monkeypatch.setattr(ngram_model, "BROADCAST_BYTES", -1)
    assert_rows_equal(model.score(docs), broadcast_scores)
    assert model.score(documents(spark, [])).collect() == []


def test_multi_hop_routing_and_shard_replication_preserve_scores(spark, monkeypatch):
    rng = random.Random(11)
    docs = documents(spark, [corpora.prose(rng, 50) for _ in range(300)]).repartition(
        40
    )
    monkeypatch.setattr(ngram_model, "_MIN_SHARDS", 5)
    expected = NgramModel.fit(docs).score(docs).collect()
    monkeypatch.setattr(ngram_model, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(post, "FAN_OUT", 4)
    assert_rows_equal(NgramModel.fit(docs).score(docs), expected)


def test_sharded_lookup_materializes_packed_tokens_instead_of_text(spark, monkeypatch):
    rng, materialized_dfs = random.Random(12), []
    words = corpora.prose(rng, 300).split()
    texts = [" ".join(rng.choices(words, k=4000)) for _ in range(800)]
    docs = documents(spark, texts).repartition(2)
    model = NgramModel.fit(docs)
    expected = model.score(docs).collect()
    original_materialize = ngram_model.materialize

    def spy_materialize(df, **kwargs):
        materialized_dfs.append(original_materialize(df, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(ngram_model, "materialize", spy_materialize)
    monkeypatch.setattr(ngram_model, "BROADCAST_BYTES", -1)
    assert_rows_equal(model.score(docs), expected)
    batches = materialized_dfs[0].toArrow()
    assert len(batches) > 2
    assert batches.nbytes < sum(map(len, texts)) / 3
