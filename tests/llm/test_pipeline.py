import random
from collections import Counter

import pytest

import corpus_pipeline
from tastemill.llm.corpus import checkpoint_stage
from tests.llm import corpora
from tests.llm.corpora import SYLLABLES, documents, prose


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        (n, "\n".join(prose(rng, 50, lang) for _ in range(3)), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    unique_line = prose(rng, 50)
    existing_line = rows[0][1].split("\n")[1]
    injected_texts = {
        100: "12345 67890",
        101: "это совсем другой язык " * 20,
        102: rows[0][1],
        103: f"{corpora.replace_random_words(rng, existing_line, 1)}\n{unique_line}",
        104: rows[3][1].replace("\n", " "),
    }
    rows += [(doc_id, text, None, "web") for doc_id, text in injected_texts.items()]
    corpora.table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    decoded_text = (
        corpus_pipeline.load_default_codec().decode("token_ids").cast("string")
    )
    result = result.withColumn("text", decoded_text).collect()
    expected = {doc_id: text for doc_id, text, *_ in rows[:60]} | {103: unique_line}
    assert {row.doc_id: row.text for row in result} == expected
    assert all(row.round_trips for row in result)
    assert {row.lang for row in result if row.doc_id == 103} == {"en"}
    assert set(Counter(row.doc_id for row in result).values()) == {1, 2}
    n_words = sum(len(corpora.words(row.text)) for row in result)
    assert n_words == pytest.approx(1.5 * (60 * 150 + 50), abs=75)


def test_language_identification_keeps_text_in_unlabelled_corpus(spark):
    docs = corpora.table(
        spark, [(n, x, None, "web") for n, x in enumerate(["words", "12", None])]
    )
    filtered_df = corpus_pipeline.identify_languages(spark, docs, "unused")
    assert [row.text for row in filtered_df.collect()] == ["words"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_tables(
    spark, name, stage
):
    conflicting_columns = (
        "score",
        "rejected",
        "n_removed_lines",
        "fingerprint",
        "copies",
        "token_ids",
    )
    docs = checkpoint_stage(
        corpora.with_conflicting_columns(
            corpora.table(spark, corpora.make_edge_case_rows()), *conflicting_columns
        )
    )
    result = checkpoint_stage(stage(spark, docs, "unused"))
    rows = result.collect()
    assert {*range(36), 200, None, -(2**63), 2**63 - 1} <= {row.doc_id for row in rows}
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == docs.dtypes
        assert {row[column] for row in rows for column in docs.columns[5:]} == {
            "clutter"
        }
    assert stage(spark, documents(spark, []), "unused").collect() == []
