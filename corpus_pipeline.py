"""Build a tokenized training mix from raw documents: python corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function of (spark, docs, data_dir) that processes the full output of the previous
stage. All stages except the last preserve their input columns, regardless of column names. Any
column may contain nulls, text is never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.corpus import WORD_PATTERN, read_documents, checkpoint_stage
from tastemill.llm.language import fit_language_model
from tastemill.llm.line_dedup import dedup_lines
from tastemill.llm.queries import load_default_codec, plan_default_mix
from tastemill.llm.simhash import drop_near_duplicates
from tastemill.plans.stages import new_stage_path, temporary_stages
from tastemill.session import build_session


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Predict `lang` with a model trained on the corpus, and drop the documents it rejects.

    Documents whose text is null or has no letters are dropped, and duplicate rows get the same
    result. If there are no `lang` labels to train on, every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    updated_row = F.col("row").withField("lang", F.col("lang_pred"))
    accepted_df = model.identify(_wrap_row_in_struct(docs)).filter("NOT rejected")
    return accepted_df.select(updated_row.alias("row")).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, and drop documents that have no words left as a result.

    Documents with null or blank text have no lines to remove and are kept.
    """
    deduped_df = dedup_lines(_wrap_row_in_struct(docs))
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by a SimHash Hamming distance <= 2.

    Documents with no words, including null text, form one cluster. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, to match the target source weights.

    A null source is treated as its own source, documents with no words are dropped, and duplicate
    rows are counted separately.
    """
    return plan_default_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as `token_ids`, and flag whether they decode back to the original text.

    Null text is encoded as an empty string, and duplicate rows are preserved.
    """
    codec = load_default_codec()
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return codec.encode(docs).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        codec.decode("token_ids", "token_ends")
        .eqNullSafe(original_bytes)
        .alias("round_trips"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, and return the materialized token table."""
    return write_tokens(spark, sf_dir, new_stage_path(spark))


def write_tokens(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run the stages in order, checkpointing each to Parquet and writing the last to `output`.

    A stage's temporary data is cleaned up when that stage finishes. The checkpoints between stages
    are cleaned up at the end of the run.
    """
    docs = read_documents(spark, data_dir)
    with temporary_stages(spark):
        stage_paths = [*(new_stage_path(spark) for _ in STAGES[1:]), output]
        for (_, stage), stage_path in zip(STAGES, stage_paths):
            with temporary_stages(spark):
                docs = checkpoint_stage(stage(spark, docs, data_dir), stage_path)
    return docs


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid collisions with operator-added columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new location for the Parquet table of tokens")
    args = parser.parse_args()
    write_tokens(build_session("corpus pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
