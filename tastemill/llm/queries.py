"""Predefined queries that run the corpus operators on the tables in a data directory."""

import os
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite
from tastemill.llm import (
    collocations,
    credentials,
    line_dedup,
    mixing,
    quality,
    simhash,
)
from tastemill.llm.bpe import BytePairCodec, pack_token_ids
from tastemill.llm.corpus import assign_fold, read_documents, checkpoint_stage
from tastemill.llm.exact_dedup import ExactDeduplicator
from tastemill.llm.language import fit_language_model
from tastemill.llm.licenses import LicenseClassifier
from tastemill.llm.ngram_model import NgramModel
from tastemill.llm.whitening import WhiteningModel, identity_error
from tastemill.plans.stages import new_stage_path
from tastemill.sources.tables import read_table


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two passes."""
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    return mixing.plan_mix(docs, F.array("source"), weights, budget=1.5, max_passes=2)


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token byte-level BPE vocabulary, by default from `$TOKENIZER_DIR`."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.load(os.path.join(vocab_dir, "byte_bpe_50k.tiktoken"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = line_dedup.dedup_lines(read_documents(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_lines")


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of the strong findings."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint")

    return credentials.scan_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_findings(rule.name).alias(f"n_{rule.name}")
            for rule in credentials.CREDENTIAL_RULES
            if rule.strong
        ),
        F.sha2(format_spans(F.filter("findings", lambda f: f.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    docs = read_documents(spark, data_dir).withColumn("held_out", assign_fold(5) == 0)
    predictions = fit_language_model(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 2.
    """
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and likely license notice paragraphs."""
    docs = read_documents(spark, data_dir)
    return (
        LicenseClassifier.fit(docs).scan(docs).select("doc_id", "licenses", "notices")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = load_default_codec(tokenizer_dir)
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(codec.decode("token_ids", "token_ends"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix takes from each document, with its source's target."""
    mix = plan_default_mix(read_documents(spark, data_dir))
    quotas = mix.quotas.withColumn("sources", F.array("source"))
    return mix.selection.join(quotas, "sources").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, from a model with one of seven folds held out.

    The raw probability mostly reflects text length. The per-token `gain` over the unigram baseline
    does not, and is high for texts whose wording appears in the training data.
    """
    held_out = assign_fold(7) == 2
    docs = read_documents(spark, data_dir)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("(score - base_score) / n_tokens AS gain"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigrams and trigrams that occur at least ten times.

    `a` is the phrase count, `l` and `r` are the counts of the two parts of its lowest-scoring
    split, and `n` is the language's total word count.
    """
    counts = checkpoint_stage(
        collocations.count_phrases(read_documents(spark, data_dir))
    )
    top_phrases = collocations.select_top_collocations(
        collocations.score_phrases(counts, sized=False), 2000
    )
    return collocations.with_language_word_counts(top_phrases, counts).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "head_count AS l",
        "tail_count AS r",
        "n_words AS n",
        "score",
    )


TOP_COLLOCATIONS_SQL = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )), '[^\x20\x09]+') AS words
        FROM documents
    ),
    sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    counts AS (
        SELECT lang, words[start : start + size - 1] AS words, count(*) AS f
        FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 4) s(size)
        WHERE start + size - 1 <= len(words) GROUP BY ALL HAVING f >= 10
    ),
    cuts AS (
        SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
            (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
        JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
        JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
    ),
    inner_parts AS (SELECT lang, unnest([words[:-2], words[2:]]) AS words, f FROM counts)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM (
        SELECT *, array_to_string(words, ' ') AS phrase FROM cuts ANTI JOIN inner_parts AS part
        ON part.lang = cuts.lang AND part.words = cuts.words AND 100 * part.f >= 50 * a
    ) JOIN sizes USING (lang)
    QUALIFY rank <= 2000
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group; the highest id is kept."""
    deduplicator = ExactDeduplicator(
        spark, f"{data_dir}/documents.parquet", new_stage_path(spark)
    )
    groups = (
        deduplicator.catch_up()
        .groups()
        .withColumn("text_sha256", F.lower(F.hex("digest")))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each complete embedding, in fixed point, along the top eight principal components.

    Each element c is quantized to the integer x = floor(1024 c) + 100000; a vector is treated as
    incomplete if this overflows a bigint. For n vectors with element-wise sums S, `wide_deviation`
    is the exact value of |n x - S|^2, and `deviation` is its bigint cast, or null on overflow.
    """

    def to_fixed_point(element: Column) -> Column:
        scaled = F.floor(element.cast("double") * 1024)
        return F.when(is_finite(element), F.try_add(scaled, F.lit(100_000)))

    df = read_table(spark, data_dir, "embeddings")
    df = df.select("vec_id", F.transform("embedding", to_fixed_point).alias("x"))
    model = WhiteningModel.fit(df, "x", n_components=8)

    n, decimal_type = model.n_vectors, "decimal(38,0)"
    sums = F.array(*(F.lit(Decimal(total)) for total in model.sums)).cast(
        f"array<{decimal_type}>"
    )
    deviation = F.aggregate(
        F.zip_with("x", sums, lambda x, total: x.cast(decimal_type) * n - total),
        F.lit(0).cast(decimal_type),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    df = df.withColumn("coordinates", model.whiten("x"))
    df = checkpoint_stage(
        df.select("vec_id", deviation.alias("wide_deviation"), "coordinates")
    )
    explained_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return df.select("*", F.posexplode("coordinates").alias("axis", "whitened")).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        F.col("wide_deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(explained_ratios, "axis").alias("explained"),
        F.lit(identity_error(df, "coordinates", len(model.variances))).alias(
            "identity_error"
        ),
        "wide_deviation",
    )
