"""Collocation extraction: find phrases whose parts co-occur far more often than they occur apart.

Each shard of a few megabytes gets an FM-index over its word ids, which enumerates its distinct
phrases with their counts. The counts are summed across shards by phrase text, so they are exact
and include phrases that are rare in every shard but frequent overall.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.llm import texts
from tastemill.llm.corpus import sanitize_text
from tastemill.llm.fm_index import BidirectionalIndex
from tastemill.llm.language import UNDETERMINED
from tastemill.llm.tallies import FAN_OUT, MESSAGE_SCHEMA, BucketRouter, KeyCounts
from tastemill.plans.ordering import with_row_numbers, top_n_per_group
from tastemill.plans.skew import aggregate_for_join, get_task_count

# Characters that end a text segment, and characters that only separate words within a segment.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

# Scores are in parts per million. A phrase whose parts occur nowhere else gets the maximum.
SCORE_SCALE = 1_000_000
SHARD_BYTES = 3 << 20

_PHRASE_KEY = ["lang", "phrase"]


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `lang, phrase, count` for phrases of up to `max_words` words that reach `min_count`.

    ASCII letters are lowercased. A phrase is a run of consecutive words in one segment, joined by
    spaces, and occurrences may overlap. The empty phrase holds its language's total word count.

    Only `text` and `lang` are read. A null text has no words, a null language becomes `und`,
    duplicate rows are each counted, and empty input gives no rows. A text is never split across
    shards, so a task needs about 60 times the larger of the text size and `shard_bytes` in memory.
    """
    lang_or_default = F.coalesce("lang", F.lit(UNDETERMINED))
    sanitized_docs = docs.select(
        sanitize_text().alias("text"), sanitize_text(lang_or_default).alias("lang")
    )
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    router = BucketRouter(math.ceil(n_bytes * max_words / (3 * shard_bytes)), fan_out)

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield router.send(
                KeyCounts.joined(
                    _count_shard_phrases(shard, max_words, router.n_buckets)
                )
            )
            pa.default_memory_pool().release_unused()

    phrase = F.substring_index("key", "\n", -1)
    lang = F.left("key", F.length("key") - F.length(phrase) - 1)
    totals = router.totals(
        sanitized_docs.mapInArrow(count_shards, MESSAGE_SCHEMA), min_count
    )
    return totals.select(lang.alias("lang"), phrase.alias("phrase"), "count")


def score_phrases(counts: DataFrame, sized: bool = True) -> DataFrame:
    """Return the multi-word phrases of a materialized `count_phrases` result with their `score`.

    Each split into a head and a tail scores `count^2 / (head_count * tail_count)`, in whole parts
    per million using exact arithmetic. The lowest score is kept, with ties going to the first
    split. `left_extension` and `right_extension` are the counts of the phrase's most frequent
    one-word extensions in `counts`, or 0. If `sized` is true, the language's `n_words` is added.
    When only a few phrases will be kept, add it after filtering instead.
    """
    words = F.split("phrase", " ")
    phrases = counts.filter(F.col("phrase").contains(" "))
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    parts = {
        "head": _join_words(words, 1, F.col("cut")),
        "tail": _join_words(words, F.col("cut") + 1),
    }
    splits = splits.withColumns(parts)
    for part in parts:
        splits = splits.join(counts.toDF("lang", part, f"{part}_count"), ["lang", part])
    count, head_count, tail_count = (
        F.col(f"{x}count").cast("decimal(19,0)") for x in ("", "head_", "tail_")
    )
    splits = splits.withColumn(
        "score", integer_divide(count * count * SCORE_SCALE, head_count * tail_count)
    )

    subphrases = F.array(
        _join_words(words, 2), _join_words(words, 1, F.size(words) - 1)
    )
    extensions = aggregate_for_join(
        phrases.select(
            "lang", "count", F.posexplode(subphrases).alias("side", "phrase")
        ),
        _PHRASE_KEY,
        left_extension=F.max(F.when(F.col("side") == 0, F.col("count"))),
        right_extension=F.max(F.when(F.col("side") == 1, F.col("count"))),
    )
    min_score_splits = top_n_per_group(
        splits.drop(*parts), _PHRASE_KEY, ["score", "cut"], 1
    ).drop("place")
    scored = min_score_splits.join(extensions, _PHRASE_KEY, "left").fillna(0)
    return with_language_word_counts(scored, counts) if sized else scored


def with_language_word_counts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the `n_words` of each phrase's language, from a materialized `count_phrases` result."""
    word_counts = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n_words")
    )
    return phrases.join(word_counts, "lang")


def select_top_collocations(
    scored: DataFrame, count: int, nested_pct: int = 50
) -> DataFrame:
    """Return the `count` highest-scoring phrases per language, with a 1-based `rank`.

    A phrase is excluded if a single longer phrase accounts for at least `nested_pct` percent of its
    occurrences. Ties in score are broken by descending frequency, then by byte order.
    """
    is_nested = 100 * F.greatest(
        "left_extension", "right_extension"
    ) >= nested_pct * F.col("count")
    order = [F.desc("score"), F.desc("count"), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(get_task_count(scored.sparkSession)))
    salted = scored.filter(~is_nested).withColumn("heat", salt)
    candidates = top_n_per_group(salted, ["lang", "heat"], order, count).drop(
        "heat", "place"
    )
    # Each language still has up to `count` candidates per task, so rank these in parallel too.
    ranked = with_row_numbers(candidates, "rank", order, ["lang"])
    return ranked.filter(F.col("rank") < count).withColumn("rank", F.col("rank") + 1)


def _join_words(
    words: Column, start: Column | int, n_words: Column | None = None
) -> Column:
    return F.array_join(
        F.slice(words, start, F.size(words) if n_words is None else n_words), " "
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks, n_bytes = [], 0
    for batch in batches:
        for row_slice in texts.text_slices(
            batch["text"], min(shard_bytes, texts.SLICE_BYTES)
        ):
            chunks.append(batch[row_slice])
            n_bytes += chunks[-1].nbytes
            if n_bytes >= shard_bytes:
                yield pa.concat_batches(chunks)
                chunks, n_bytes = [], 0
    if chunks:
        yield pa.concat_batches(chunks)


def _count_shard_phrases(
    shard: pa.RecordBatch, max_words: int, n_buckets: int
) -> Iterator[KeyCounts]:
    """Yield a shard's phrase counts by length. A key is the language, a newline and the phrase."""
    words, text_offsets, segment_offsets = _pieces(shard["text"])
    lang_codes, langs = texts.number(shard["lang"].cast(pa.binary()))
    word_codes, terms = texts.number(words)
    word_langs = np.repeat(lang_codes, np.diff(text_offsets))
    # Each (word, language) pair gets its own id, so a single index covers all languages.
    word_ids, vocabulary = texts.number(
        pa.array(word_codes * np.int64(len(langs)) + word_langs)
    )
    term_indices, lang_indices = np.divmod(np.asarray(vocabulary), len(langs))

    def to_key_counts(
        keys: pa.Array, counts: np.ndarray, hashes: np.ndarray
    ) -> KeyCounts:
        return KeyCounts(keys, counts, (hashes % np.uint64(n_buckets)).astype(np.int64))

    lang_hashes = texts.word_hashes(langs)
    word_hashes = texts.word_hashes(terms)[term_indices]
    n_words = np.bincount(word_langs, minlength=len(langs))
    yield to_key_counts(
        pc.binary_join_element_wise(langs, b"", b"\n"), n_words, lang_hashes
    )

    terms = terms.take(term_indices)
    key_prefixes = pc.binary_join_element_wise(langs.take(lang_indices), terms, b"\n")
    for phrases in BidirectionalIndex(word_ids, segment_offsets).phrases(max_words):
        first, *rest = phrases.words
        hashes = lang_hashes[lang_indices[first]]
        for word in phrases.words:
            hashes = texts.splitmix64(hashes + word_hashes[word])
        keys = pc.binary_join_element_wise(
            key_prefixes.take(first), *map(terms.take, rest), b" "
        )
        yield to_key_counts(keys, phrases.counts, hashes)


def _pieces(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase words and return them with their offsets by text and by segment."""
    text_bytes, offsets = texts.unpack(
        pc.binary_join_element_wise(pc.ascii_lower(batch), "", "\n")
    )
    in_word = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_SEPARATORS))[
        text_bytes
    ]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    segment_ends = np.flatnonzero(
        np.isin(np.arange(256), list(SEGMENT_DELIMITERS))[text_bytes]
    )
    words = texts.pack(text_bytes[in_word], texts.offsets_from_sizes(ends - starts))
    segment_offsets = np.append(
        0, texts.distinct(np.searchsorted(starts, segment_ends))
    )
    return words, np.searchsorted(starts, offsets), segment_offsets
