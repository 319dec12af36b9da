"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training texts is counted, keyed by a 64-bit hash. The hash space is range
partitioned into shards of bounded size, each with a filter sized for its n-grams, so the model
grows with the corpus at a constant error rate. A model of up to `BROADCAST_BYTES` is broadcast, and
scoring is map-only. A larger model stays distributed, and lookups are shuffled to its shards. Both
strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.bloom import BITS_PER_ENTRY, LogFrequencyBloomCodec
from tastemill.llm.corpus import apply_text_udf, checkpoint_stage, sanitize_text
from tastemill.llm.post import ShuffleRouter
from tastemill.plans.stages import materialize

BROADCAST_BYTES = 256 << 20

_BATCH_BYTES = 8 << 20
_BUNDLE_BYTES = 4 << 20
_SHARD_TEXT_BYTES = 16 << 20
_MIN_SHARDS = 256
_ARRAY_DTYPES = {"blocks": np.uint64, "words": np.uint64, "counts": np.int64}
# Key of the end token, which is also the context of a text's first word. Unigrams have odd keys,
# and higher-order n-grams have even keys.
_END_TOKEN = np.uint64(1)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_BUNDLE_SCHEMA = "turn bigint, vocabulary binary, codes binary, offsets binary"


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as `shards`, trained on `n_tokens` tokens, `n_types` of them distinct.

    A text's tokens are its words, with A-Z lowercased, followed by one end token. In addition to
    its filter, each shard stores exact unigram counts, which provide a baseline for comparison.
    """

    shards: DataFrame
    n_shards: int
    order: int
    scale: LogFrequencyBloomCodec
    n_tokens: int
    n_types: int
    n_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        base: float = 1.5,
        bits: int = BITS_PER_ENTRY,
    ) -> "NgramModel":
        """Count the n-grams up to `order` in all texts, and log-quantize the counts using `base`.

        The filter uses `bits` bits per quantization level of each count. A null text is treated as
        empty and contributes only its end token. Duplicate rows count separately.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        scale = LogFrequencyBloomCodec(base, bits)
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_shards = max(_MIN_SHARDS, math.ceil(n_bytes * order / _SHARD_TEXT_BYTES))
        router = ShuffleRouter.to(n_shards, keys=np.uint64, counts=np.uint32)
        count_ngrams = partial(
            _count_ngrams, order=order, post=router, n_shards=n_shards
        )
        partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
            count_ngrams, router.parcel
        )
        schema = (
            "shard bigint, n_tokens bigint, blocks binary, words binary, counts binary"
        )
        by_shard = router.deliver(partial_counts)
        shards = checkpoint_stage(
            by_shard.applyInArrow(
                lambda messages: _build_shard(messages, router, scale), schema
            )
        )
        sizes = {name: F.sum(F.octet_length(name)) for name in _ARRAY_DTYPES}
        totals = shards.agg(
            F.sum("n_tokens"), sizes["words"] / 8, sum(sizes.values())
        ).first()
        return cls(
            shards, n_shards, order, scale, *(int(total or 0) for total in totals)
        )

    def score(self, docs: DataFrame, prior: float = 1000.0) -> DataFrame:
        """Return `doc_id, n_tokens, n_known, base_score, score` per row, ignoring other columns.

        Both scores are log10 probabilities of the whole text. `base_score` uses exact unigram
        counts with add-one smoothing, and `n_known` is the number of tokens seen in training.
        `score` uses only the filter: each order is smoothed towards the next lower order, which is
        weighted as `prior` occurrences of the context (MacKay and Peto, 1995).

        A null or blank text is a single end token. A model trained on no data scores every text 0.
        A task needs up to 100 times a text's size in memory.
        """
        if prior <= 0:
            raise ValueError("prior must be positive")
        denominator = self.n_tokens + self.n_types + 1
        scorer = partial(_score_texts, self.order, self.scale, denominator, prior)
        if self.n_bytes > BROADCAST_BYTES:
            return self._score_at_shards(docs, scorer)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._gather())
        scale = self.scale

        def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            offsets, *arrays = broadcast_model.value
            shard = _shard_of(keys, len(offsets) - 1)
            return _lookup_keys(
                keys, scale, offsets[shard], np.diff(offsets)[shard], *arrays
            )

        scores = apply_text_udf(
            lambda batch: scorer(look_up, _TokenBatch.of(batch)), _SCORES_SCHEMA, "text"
        )
        return docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )

    def _gather(self) -> tuple[np.ndarray, ...]:
        """Collect the filter offsets, then each `_ARRAY_DTYPES` array concatenated over shards."""
        sizes = np.zeros((len(_ARRAY_DTYPES), self.n_shards), np.int64)
        for shard, *n_bytes in self.shards.select(
            "shard", *map(F.octet_length, _ARRAY_DTYPES)
        ).collect():
            sizes[:, shard] = np.array(n_bytes) // 8
        offsets = [texts.offsets_from_sizes(row) for row in sizes]
        compact_dtypes = {**_ARRAY_DTYPES, "counts": np.min_scalar_type(self.n_tokens)}
        arrays = [
            np.empty(bounds[-1], dtype)
            for bounds, dtype in zip(offsets, compact_dtypes.values())
        ]
        for shard, *blobs in self.shards.select(
            "shard", *_ARRAY_DTYPES
        ).toLocalIterator(True):
            for array, bounds, blob, dtype in zip(
                arrays, offsets, blobs, _ARRAY_DTYPES.values()
            ):
                array[bounds[shard] : bounds[shard + 1]] = np.frombuffer(blob, dtype)
        return offsets[0], *arrays

    def _score_at_shards(self, docs: DataFrame, scorer: Callable) -> DataFrame:
        """Score by shuffling lookups to the shards, deduplicated per bundle to avoid hot keys.

        Texts are tokenized once, and only their packed tokens are materialized and shuffled. If the
        input is much larger than the training corpus, shards are replicated to spread the load.
        """
        id_type = docs.schema["doc_id"].dataType.simpleString()
        rows = docs.select("doc_id", sanitize_text().alias("text"))
        bundles = rows.mapInArrow(
            _bundle_texts, f"doc_ids array<{id_type}>, {_BUNDLE_SCHEMA}"
        )
        bundles = materialize(
            bundles.withColumn("task", F.spark_partition_id()), bulky=True
        )
        bundle_stats = bundles.agg(F.count("*"), F.max("task") + 1, F.max("turn") + 1)
        n_bundles, n_tasks, max_bundles_per_task = bundle_stats.fillna(1).first()
        bundles = bundles.withColumn("bundle", F.col("turn") * n_tasks + F.col("task"))
        load_factor = (
            n_bundles * _BUNDLE_BYTES * self.order / (self.n_shards * _SHARD_TEXT_BYTES)
        )
        sizes = (
            self.n_tokens,
            self.n_shards,
            max(round(load_factor), 1),
            n_tasks * max_bundles_per_task,
        )
        lookup = _ShardLookup(self.order, self.scale, *sizes)

        last_replica_id = F.col("shard") + (lookup.n_copies - 1) * self.n_shards
        replica_id = F.explode(
            F.sequence("shard", last_replica_id, F.lit(self.n_shards))
        )
        shards = self.shards.withColumn("copy", replica_id).groupBy("copy")
        requests = lookup.asking.deliver(
            bundles.mapInArrow(lookup.ask, lookup.asking.parcel)
        )
        responses = shards.cogroup(requests).applyInArrow(
            lambda shard, messages: lookup.reply(shard, messages),
            lookup.answering.parcel,
        )
        cogrouped = bundles.groupBy("bundle").cogroup(
            lookup.answering.deliver(checkpoint_stage(responses))
        )
        schema = f"doc_id {id_type}, {_SCORES_SCHEMA}"
        return cogrouped.applyInArrow(
            lambda bundle, messages: lookup.score(scorer, bundle, messages), schema
        )


@dataclass(frozen=True)
class _ShardLookup:
    """Routes n-gram lookup requests from text bundles to shard replicas, and the responses back."""

    order: int
    scale: LogFrequencyBloomCodec
    n_tokens: int
    n_shards: int
    n_copies: int
    n_bundles: int

    @property
    def asking(self) -> ShuffleRouter:
        bundle_dtype = np.min_scalar_type(self.n_bundles)
        return ShuffleRouter.to(
            self.n_copies * self.n_shards, keys=np.uint64, bundles=bundle_dtype
        )

    @property
    def answering(self) -> ShuffleRouter:
        shard_dtype, count_dtype = map(
            np.min_scalar_type, (self.n_shards, self.n_tokens)
        )
        return ShuffleRouter.to(
            self.n_bundles, shards=shard_dtype, levels=np.uint8, counts=count_dtype
        )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            tokens = _TokenBatch.unpacked(bundle)
            bundle_id = bundle["bundle"][0].as_py()
            keys = np.append(
                texts.distinct(tokens.longer(self.order).ravel()), tokens.vocabulary
            )
            replica_ids = bundle_id % self.n_copies * self.n_shards + _shard_of(
                keys, self.n_shards
            )
            yield self.asking.send(replica_ids, keys, np.full(len(keys), bundle_id))

    def reply(self, shard: pa.Table, requests: pa.Table) -> pa.Table:
        """Look up the requested keys. A shard with no n-grams has no row and returns zeros."""
        keys, bundle_ids = self.asking.open(requests)
        arrays = [
            texts.unpack(shard[name].combine_chunks(), t)[0]
            for name, t in _ARRAY_DTYPES.items()
        ]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        starts = np.zeros(len(unique_keys), np.int64)
        results = _lookup_keys(
            unique_keys, self.scale, starts, starts + len(arrays[0]), *arrays
        )
        columns = _shard_of(keys, self.n_shards), *(
            values[inverse] for values in results
        )
        return pa.table(self.answering.send(bundle_ids.astype(np.int64), *columns))

    def score(
        self, scorer: Callable, bundle: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Score a bundle. Its responses line up with its requests once both are sorted by shard."""
        response_shards, *columns = self.answering.open(responses)

        def look_up(keys: np.ndarray) -> list[np.ndarray]:
            request_shards = _shard_of(keys, self.n_shards).astype(
                response_shards.dtype
            )
            indices = np.empty(len(keys), np.int64)
            indices[np.argsort(request_shards, kind="stable")] = np.argsort(
                response_shards, kind="stable"
            )
            return [values[indices] for values in columns]

        scores = pa.Table.from_struct_array(
            scorer(look_up, _TokenBatch.unpacked(bundle))
        )
        return scores.add_column(0, "doc_id", bundle["doc_ids"][0].values)


@dataclass(frozen=True)
class _TokenBatch:
    """Dictionary-encoded tokens: `codes` into a `vocabulary` of keys, with per-text `offsets`."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.Array) -> Self:
        words, offsets = texts.split_words(pc.ascii_lower(batch))
        codes, unique_words = texts.number(words)
        vocabulary = np.append(texts.vocabulary_hashes(unique_words) | 1, _END_TOKEN)
        codes = np.insert(codes, offsets[1:], len(unique_words))
        return cls(vocabulary, codes, offsets + np.arange(len(offsets)))

    @classmethod
    def unpacked(cls, row: pa.RecordBatch | pa.Table) -> Self:
        vocabulary, codes, offsets = (
            row[n][0].as_py() for n in ("vocabulary", "codes", "offsets")
        )
        codes = (
            np.frombuffer(zstandard.decompress(codes), np.uint8)
            .reshape(4, -1)
            .T.tobytes()
        )
        return cls(
            *map(np.frombuffer, (vocabulary, codes, offsets), ("u8", "i4", "i8"))
        )

    def packed(self) -> dict[str, list[bytes]]:
        """Serialize to the columns of one row. Codes compress best when split into byte planes."""
        byte_planes = self.codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        return {
            "vocabulary": [self.vocabulary.tobytes()],
            "codes": [zstandard.compress(byte_planes, 1)],
            "offsets": [self.offsets.tobytes()],
        }

    def longer(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, for each n from 2 to `order`."""
        prev_keys = unigram_keys = self.vocabulary[self.codes]
        keys = np.empty((order - 1, len(unigram_keys)), np.uint64)
        for length, row in enumerate(keys, start=2):
            contexts = np.roll(prev_keys, 1)
            contexts[self.offsets[:-1]] = _END_TOKEN
            prev_keys = row[:] = (
                texts.splitmix64(texts.splitmix64(contexts + length) + unigram_keys)
                << 1
            )
        return keys


def _shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard. Keys are range partitioned, so sorted keys are grouped by shard."""
    return (keys >> 33).view(np.int64) * n_shards >> 31


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, post: ShuffleRouter, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in texts.rebatch_texts(batches, _BATCH_BYTES):
        tokens = _TokenBatch.of(batch)
        ngram_keys = np.sort(tokens.longer(order), axis=None)
        runs = texts.run_offsets(ngram_keys)
        keys = np.append(ngram_keys[runs[:-1]], tokens.vocabulary)
        counts = np.append(np.diff(runs), np.bincount(tokens.codes))
        yield post.send(_shard_of(keys, n_shards), keys, counts)


def _build_shard(
    partial_counts: pa.Table, post: ShuffleRouter, scale: LogFrequencyBloomCodec
) -> pa.Table:
    keys, counts = post.open(partial_counts)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    runs = texts.run_offsets(keys)
    keys = keys[runs[:-1]]
    counts = texts.row_sums(counts[sort_order].astype(np.int64), runs)
    is_unigram = keys & 1 == 1
    arrays = scale.build(keys, counts), keys[is_unigram], counts[is_unigram]
    blobs = {name: [array.tobytes()] for name, array in zip(_ARRAY_DTYPES, arrays)}
    return pa.table(
        {
            "shard": partial_counts["route"][:1],
            "n_tokens": [counts[is_unigram].sum()],
            **blobs,
        }
    )


def _lookup_keys(
    keys: np.ndarray,
    scale: LogFrequencyBloomCodec,
    starts: np.ndarray,
    sizes: np.ndarray,
    blocks: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's quantization level in the filter and, for unigrams, its exact count."""
    levels = scale.read(keys, blocks, starts, sizes)
    exact_counts = np.zeros(len(keys), np.int64)
    if len(words):
        unigram_idx = np.flatnonzero(keys & 1)
        unigram_idx = unigram_idx[np.argsort(keys[unigram_idx])]
        vocab_idx = np.minimum(
            np.searchsorted(words, keys[unigram_idx]), len(words) - 1
        )
        exact_counts[unigram_idx] = counts[vocab_idx] * (
            words[vocab_idx] == keys[unigram_idx]
        )
    return levels, exact_counts


def _score_texts(
    order: int,
    scale: LogFrequencyBloomCodec,
    denominator: int,
    prior: float,
    look_up: Callable[[np.ndarray], Sequence[np.ndarray]],
    tokens: _TokenBatch,
) -> pa.Array:
    unique_keys, inverse = np.unique(tokens.longer(order), return_inverse=True)
    levels, exact_counts = look_up(np.append(unique_keys, tokens.vocabulary))
    counts = scale.count_at(levels)
    offsets = tokens.offsets
    prev_counts, exact_counts = (
        values[len(unique_keys) :][tokens.codes] for values in (counts, exact_counts)
    )

    n_end_tokens = prev_counts[-1]
    probs = (prev_counts + 1) / denominator
    for ngram_counts in counts[inverse]:
        context_counts = np.roll(prev_counts, 1)
        context_counts[offsets[:-1]] = n_end_tokens
        # An n-gram is no more frequent than its prefix or suffix, which fixes many false positives.
        prev_counts = np.minimum(ngram_counts, np.minimum(context_counts, prev_counts))
        probs = (prev_counts + prior * probs) / (context_counts + prior)
    return texts.to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=texts.row_sums(exact_counts > 0, offsets),
        base_score=texts.row_sums(np.log10((exact_counts + 1) / denominator), offsets),
        score=texts.row_sums(np.log10(np.minimum(probs, 1)), offsets),
    )


def _bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bundle a partition's texts into rows of packed tokens, with `turn` as the sequence number."""
    parts, turn = [], 0
    for batch in batches:
        for rows in texts.text_slices(batch["text"]):
            parts.append(batch[rows])
            if sum(part.nbytes for part in parts) >= _BUNDLE_BYTES:
                yield _pack_bundle(parts, turn)
                parts, turn = [], turn + 1
    if parts:
        yield _pack_bundle(parts, turn)


def _pack_bundle(parts: list[pa.RecordBatch], turn: int) -> pa.RecordBatch:
    docs = pa.concat_batches(parts)
    ids = texts.to_list_array(docs["doc_id"], np.array([0, len(docs)]))
    return pa.record_batch(
        {"doc_ids": ids, "turn": [turn], **_TokenBatch.of(docs["text"]).packed()}
    )
