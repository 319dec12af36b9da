import os
import random
import re
import zlib
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest

from tastemill.llm import language, queries
from tastemill.llm.corpus import read_documents
from tastemill.llm.language import fit_language_model
from tests.llm import corpora
from tests.llm.corpora import SYLLABLES, collect_by_doc_id, documents, prose


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    langs = ["en"] * 600 + ["de"] * 200 + ["fi"] * 60
    rows = [(n, prose(rng, 70, lang), lang, None) for n, lang in enumerate(langs)]
    return corpora.table(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_docs=600)


def test_held_out_accuracy(spark, medium_dir):
    result = queries.predicted_languages(spark, medium_dir)
    rows = result.join(read_documents(spark, medium_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) > 0.98
    assert mean(row.rejected for row in rows if row.n_chars > 100) < 0.005


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_rejects_language_unseen_in_training(spark, medium_dir, unknown):
    docs = read_documents(spark, medium_dir)
    rows = (
        fit_language_model(docs.filter(docs.lang != unknown)).identify(docs).collect()
    )
    assert mean(row.rejected for row in rows if row.lang == unknown) > 0.9
    assert mean(row.rejected for row in rows if row.lang != unknown) < 0.005


def test_scores_match_reference_implementation(spark, model):
    def hash_to_bucket(subword):
        hash_value = 1
        for char in subword:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
        return hash_value >> 15

    texts = ["The", "ge-ED, 12 jo", "Üb er", "st", prose(random.Random(4), 3, "fi")]
    predictions = collect_by_doc_id(model.identify(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        buckets = [hash_to_bucket(ngram) for ngram in ngrams if ngram != "\0"]
        scale = model.sharpness * (len(buckets) / 100) ** model.length_power
        exp_logits = np.exp(
            scale * model.embeddings[buckets, :-2].mean(axis=0) @ model.weights
        )
        assert predictions[doc_id].lang_pred == model.languages[exp_logits.argmax()]
        assert predictions[doc_id].score == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-5
        )


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=0 * model.weights)
    assert zero_weight_model.identify(documents(spark, ["the"])).first()[-3:] == (
        "de",
        1 / 3,
        True,
    )


def test_high_cardinality_labels_do_not_increase_sample_size(spark):
    rows = [
        (n, f"word {n}", "en" if n < 50 else f"label {n}", None) for n in range(300)
    ]
    languages = fit_language_model(corpora.table(spark, rows), sample_docs=10).languages
    assert len(languages) == 10 and "en" in languages


def test_short_text_scores_are_calibrated(spark, model):
    rng = random.Random(2)
    langs = [*SYLLABLES] * 400
    predictions = collect_by_doc_id(
        model.identify(documents(spark, [prose(rng, 2, lang) for lang in langs]))
    )
    accuracy = mean(
        predictions[doc_id].lang_pred == lang for doc_id, lang in enumerate(langs)
    )
    assert accuracy > 0.9
    assert mean(row.score for row in predictions.values()) == pytest.approx(
        accuracy, abs=0.03
    )


def test_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 + 34 😀",
        "это совсем другой язык " * 9,
        "日本語のテキストです" * 9,
    ]
    predictions = collect_by_doc_id(model.identify(documents(spark, texts)))
    assert all(row.rejected for row in predictions.values())
    assert [(predictions[n].lang_pred, predictions[n].score) for n in range(3)] == [
        ("und", 0.0)
    ] * 3
    assert {predictions[3].lang_pred, predictions[4].lang_pred} <= set(SYLLABLES)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = f"{prose(rng, 20_000, 'en')} {prose(rng, 100_000, 'de')}"
    assert model.identify(documents(spark, [text])).first().lang_pred == "de"


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(7), sample_docs=600)
    assert np.allclose(refit_model.embeddings, model.embeddings, atol=1e-5)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "score", "draw", "place"
    )
    result = fit_language_model(docs).identify(docs).collect()
    assert len(result) == len(rows)
    assert all(
        row.lang_pred == row.lang and not row.rejected for row in result if row.lang
    )


def test_empty_and_single_language_training_sets(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some words"])
    untrained_model = fit_language_model(empty_df)
    assert untrained_model.identify(empty_df).collect() == []
    assert untrained_model.identify(docs).first()[-3:] == ("und", 0.0, True)
    assert fit_language_model(docs).identify(docs).first()[-3:] == ("en", 1.0, False)


def test_training_does_not_run_on_driver(labelled, monkeypatch):
    original_learn = language._learn
    driver_pid = os.getpid()

    def learn_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise MemoryError
        return original_learn(*args)

    monkeypatch.setattr(language, "_learn", learn_on_executor_only)
    assert fit_language_model(labelled, sample_docs=60).languages == ("de", "en", "fi")
