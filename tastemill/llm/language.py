"""Language identification from averaged, hashed subword embeddings (Joulin et al., 2017)."""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import draw, apply_text_udf, sanitize_text, with_struct_fields
from tastemill.plans.ordering import top_n_per_group

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 14
_MAX_SUBWORD_LENGTH = 4
# Each sampled text yields one full-length example, plus one excerpt of each of these lengths so
# that the model also handles short texts.
_EXCERPT_CHARS = (12, 30, 80, 300)
_BATCH, _LEARNING_RATE = 64, 0.5
# Small samples are trained for extra epochs to reach at least this many SGD steps.
_MIN_STEPS = 200
# A subword is "known" if it is among the most frequent ones covering this fraction of any
# language's subword occurrences.
_KNOWN_SUBWORD_RATIO = 0.9
# Quotations and boilerplate cause some excerpts to be mislabelled. Training assumes the highest of
# these noise rates, and calibration selects the best-fitting one.
_LABEL_NOISE_RATES = (0.001, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_SAMPLE_SCHEMA = pa.schema(
    {"lang": pa.string(), "place": pa.int32(), "text": pa.string()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Linear softmax classifier over a text's mean subword embedding, with a fixed size of 8 MB.

    The last two columns of `embeddings` are a known-subword flag and a constant 1 used to count
    subwords. The last row is an all-zero padding vector for positions without a subword.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0
    leeway: float = 0.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with `lang_pred`, its probability `score`, and a `rejected` flag.

        Predictions use only the text, without truncation. A prediction is rejected if its score is
        below the calibrated threshold, or if too few subwords are known, as with a language not
        seen in training. Texts that are null or contain no letters are labelled `und`, score 0 and
        are rejected; an untrained model treats every text this way. Ties are broken by language
        name. Each input row yields one output row, and existing columns with the output names are
        overwritten. A task needs about 50 times a text's size in memory.
        """
        return with_struct_fields(
            docs, apply_text_udf(self._predict, _PREDICTION_SCHEMA, "text")
        )

    def calibrated(self, batch: pa.Array, labels: np.ndarray, max_error: float) -> Self:
        """Return a copy with the temperature and score threshold fitted on held-out texts."""
        chunks = (self._evidence(batch[rows]) for rows in texts.text_slices(batch))
        logits, _, n_subwords = map(np.concatenate, zip(*chunks))

        def log_loss(candidate: tuple[LanguageModel, float]) -> float:
            model, noise = candidate
            probs = _softmax(logits * model._scale(n_subwords))[
                np.arange(len(labels)), labels
            ]
            return -np.log((1 - noise) * probs + noise / len(self.languages)).mean()

        grid = product(np.geomspace(0.1, 10, 21), (0, 0.25, 0.5, 0.75, 1))
        models = [replace(self, sharpness=s, length_power=p) for s, p in grid]
        model, noise = min(product(models, _LABEL_NOISE_RATES), key=log_loss)
        scores = _softmax(logits * model._scale(n_subwords)).max(axis=1)
        ranked = np.argsort(-scores, kind="stable")
        errors = np.cumsum(logits.argmax(axis=1)[ranked] != labels[ranked])
        accepted = ranked[
            errors <= np.ceil((max_error + noise) * np.arange(1, len(labels) + 1))
        ]
        min_score = (
            0.5
            if accepted[-1] == ranked[-1]
            else np.clip(scores[accepted[-1]], 0.5, 0.9)
        )
        return replace(model, min_score=float(min_score))

    def _predict(self, batch: pa.Array) -> pa.Array:
        logits, known_ratio, n_subwords = self._evidence(batch)
        is_scorable = (n_subwords > 0) & bool(self.languages)
        probs = _softmax(logits * self._scale(n_subwords)) * is_scorable[:, None]
        probs = np.column_stack([probs, np.zeros(len(batch))])
        predicted = np.where(is_scorable, probs.argmax(axis=1), len(self.languages))
        score = probs.max(axis=1)
        is_unseen = (
            known_ratio + self.leeway / np.sqrt(n_subwords + 1) < self.min_familiarity
        )
        return texts.to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score=score,
            rejected=(score < self.min_score) | is_unseen,
        )

    def _evidence(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, known-subword ratio and subword count of each text."""
        words, offsets = texts.split_words(batch)
        word_ids, vocabulary = texts.number(words)
        buckets, word_offsets = _hash_subwords(vocabulary)
        vectors = np.zeros((len(vocabulary), self.embeddings.shape[1]))
        for rows in texts.slice_by_size(np.diff(word_offsets), 1 << 13):
            bounds = word_offsets[rows.start : rows.stop + 1]
            embedded = sum(
                self.embeddings.take(row[bounds[0] : bounds[-1]], axis=0)
                for row in buckets
            )
            vectors[rows] = texts.row_sums(embedded, bounds - bounds[0])
        sums = np.column_stack(
            [texts.row_sums(dim[word_ids], offsets) for dim in vectors.T.copy()]
        )
        means = sums / np.maximum(sums[:, -1:], 1)
        return (
            np.einsum("td,dl->tl", means[:, :-2], self.weights),
            means[:, -2],
            sums[:, -1],
        )

    def _scale(self, n_subwords: np.ndarray) -> np.ndarray:
        """Return the inverse temperature, which grows with length since mean pooling ignores it."""
        clipped = np.clip(n_subwords, 1, _MAX_SUBWORD_LENGTH * max(_EXCERPT_CHARS))
        return self.sharpness * (clipped[:, None] / 100) ** self.length_power


@dataclass(frozen=True)
class _SubwordBags:
    """Labelled examples, each stored as its distinct subword `buckets` and their `counts`."""

    labels: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, examples: pa.Array, labels: np.ndarray) -> Self:
        chunks = [
            (np.empty(0, np.int32), np.empty(0, np.float32), np.empty(0, np.int64))
        ]
        for rows in texts.text_slices(examples, 1 << 17):
            buckets, offsets = _hash_subwords(examples[rows])
            keys = (texts.row_indices(offsets) << _BUCKET_BITS) + buckets
            keys = np.sort(keys[buckets < 1 << _BUCKET_BITS])
            runs = texts.run_offsets(keys)
            row_ids, buckets = np.divmod(keys[runs[:-1]], 1 << _BUCKET_BITS)
            sizes = np.bincount(row_ids, minlength=len(offsets) - 1)
            chunks.append(
                (buckets.astype(np.int32), np.diff(runs).astype(np.float32), sizes)
            )
        buckets, counts, sizes = map(np.concatenate, zip(*chunks))
        return cls(labels, buckets, counts, texts.offsets_from_sizes(sizes))

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the buckets and counts of the given examples, and each entry's index in `rows`."""
        offsets = texts.offsets_from_sizes(np.diff(self.offsets)[rows])
        row_ids = texts.row_indices(offsets)
        indices = np.arange(offsets[-1]) + (self.offsets[rows] - offsets[:-1])[row_ids]
        return self.buckets[indices], self.counts[indices], row_ids

    def common_buckets(self, label: int) -> np.ndarray:
        """Return a mask of a language's most frequent buckets, covering `_KNOWN_SUBWORD_RATIO`."""
        buckets, counts, _ = self.entries(np.flatnonzero(self.labels == label))
        totals = np.bincount(buckets, counts, 1 << _BUCKET_BITS)
        sorted_totals = np.sort(totals)
        n_rare = np.cumsum(sorted_totals).searchsorted(
            (1 - _KNOWN_SUBWORD_RATIO) * totals.sum()
        )
        return totals >= max(sorted_totals[n_rare], 1)


def fit_language_model(
    docs: DataFrame,
    sample_docs: int = 4000,
    passes: int = 1,
    max_error: float = 0.02,
    seed: int = 1,
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` of at most `sample_docs` documents.

    The sample is split evenly across languages, or across the most common ones if there are more
    than `sample_docs` languages. Training runs for at least `passes` epochs. A fifth of the sample
    is held out to calibrate two rejection thresholds:

    - The minimum score is chosen between 0.5 and 0.9 so that the error rate of accepted examples,
      excluding label noise, is at most `max_error`.
    - The minimum known-subword ratio is estimated by leaving out each language in turn, to measure
      how high the ratio can be for an unseen language.

    Rows with a null language or no letters are ignored, and texts are deduplicated per language.
    Training needs many times the sample's size in memory, so it runs in a task, not on the driver.
    """

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> LanguageModel:
        sample = pa.Table.from_batches(
            [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
        )
        sample = sample.sort_by([("lang", "ascending"), ("place", "ascending")])
        return _learn(sample, passes, max_error, seed)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [pickle.dumps(vars(fit_batches(batches)))]})
        pa.default_memory_pool().release_unused()

    sample = (
        _sample_by_language(docs, sample_docs, seed)
        .select(*_SAMPLE_SCHEMA.names)
        .repartition(1)
    )
    model_rows = sample.mapInArrow(train_partition, "model binary").collect()
    return (
        LanguageModel(**pickle.loads(model_rows[0].model))
        if model_rows
        else fit_batches([])
    )


def _sample_by_language(docs: DataFrame, sample_docs: int, seed: int) -> DataFrame:
    """Return a seeded, stratified sample of `lang, place, text`, independent of partitioning."""
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    labelled = labelled.withColumn("draw", draw(seed, "text")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("n_texts")
    )
    counts = counts.orderBy(F.desc("n_texts"), "lang").limit(sample_docs).collect()
    quota = sample_docs // max(1, len(counts))
    rates = [
        F.lit(value)
        for lang, n in counts
        for value in (lang, (1.2 * quota + 20) / max(n, 1))
    ]
    rate = F.try_element_at(F.create_map(*rates).cast("map<string, double>"), "lang")
    sampled = labelled.filter(F.col("draw") < rate).distinct()
    return top_n_per_group(sampled, ["lang"], ["draw", "text"], quota).drop("draw")


def _learn(sample: pa.Table, passes: int, max_error: float, seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(np.asarray(sample["lang"]), return_inverse=True)

    def with_excerpts(text: str) -> list[str]:
        starts = rng.integers(np.maximum(len(text) - np.array(_EXCERPT_CHARS), 0) + 1)
        return [
            text,
            *(text[start : start + n] for start, n in zip(starts, _EXCERPT_CHARS)),
        ]

    examples = (
        example for text in sample["text"] for example in with_excerpts(text.as_py())
    )
    examples = pa.array(examples, pa.string())
    valid_indices = np.flatnonzero(pc.match_substring_regex(examples, r"\pL"))
    examples = examples.take(valid_indices)
    source_rows = valid_indices // (1 + len(_EXCERPT_CHARS))
    labels = labels[source_rows]
    is_holdout = np.asarray(sample["place"])[source_rows] % 5 == 0

    training = _SubwordBags.of(examples.filter(~is_holdout), labels[~is_holdout])
    embeddings, weights = _train_sgd(training, len(languages), passes, rng)
    n_users = sum(training.common_buckets(label) for label in range(len(languages)))
    embeddings[:-1, -2] = n_users > 0
    model = LanguageModel(tuple(languages), embeddings, weights)
    if not is_holdout.any():
        return model
    examples = examples.filter(is_holdout)
    labels = labels[is_holdout]
    threshold, margin = _fit_rejection_threshold(
        training, _SubwordBags.of(examples, labels), n_users
    )
    model = replace(model, min_familiarity=threshold, leeway=margin)
    return model.calibrated(examples, labels, max_error)


def _fit_rejection_threshold(
    training: _SubwordBags, holdout: _SubwordBags, n_users: np.ndarray
) -> tuple[float, float]:
    """Return the minimum known-subword ratio for long texts, and the margin for short ones.

    The threshold lies between the lowest per-language median ratio and the highest median ratio
    when a language is left out, but at least 10% below the former. A text with n subwords may miss
    it by margin / sqrt(n). `n_users` holds the number of languages in which each bucket is common.
    """
    seen_medians = []
    unseen_medians = []
    deviations = []
    for label in np.unique(holdout.labels):
        buckets, counts, row_ids = holdout.entries(
            np.flatnonzero(holdout.labels == label)
        )
        sizes = np.maximum(np.bincount(row_ids, counts, 1), 1)
        seen_ratios, unseen_ratios = (
            np.bincount(row_ids, counts * (language_counts > 0)[buckets], 1) / sizes
            for language_counts in (n_users, n_users - training.common_buckets(label))
        )
        seen_medians.append(np.median(seen_ratios))
        unseen_medians.append(np.median(unseen_ratios))
        deviations.append(np.abs(seen_ratios - seen_medians[-1]) * np.sqrt(sizes))
    threshold = min(
        0.6 * min(seen_medians) + 0.4 * max(unseen_medians), 0.9 * min(seen_medians)
    )
    return float(threshold), float(np.quantile(np.concatenate(deviations), 0.95))


def _hash_subwords(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword length and position, and each string's offsets.

    A subword is an n-gram of lowercase letters that may include a word boundary on either side.
    """
    boundary = pa.scalar(" ", strings.type)
    separator = pa.scalar("", strings.type)
    padded = pc.binary_join_element_wise(boundary, pc.utf8_lower(strings), separator)
    code_points, offsets = texts.code_points(padded)
    distinct_points, characters = texts.distinct_code_points(code_points)
    letter_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    letter_lookup[distinct_points] = distinct_points * np.asarray(
        pc.utf8_is_alpha(characters)
    )
    letters = np.pad(letter_lookup[code_points], (0, _MAX_SUBWORD_LENGTH))

    buckets = np.empty((_MAX_SUBWORD_LENGTH, len(code_points)), np.int32)
    hashes = np.ones(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    has_letter = np.zeros(len(code_points), bool)
    for shift, row in enumerate(buckets):
        last_chars = letters[shift : shift + len(code_points)]
        hashes = ((hashes ^ (hashes >> 15)) + last_chars) * np.uint32(0x9E3779B1)
        has_letter |= last_chars > 0
        row[:] = np.where(
            within_word & has_letter, hashes >> (32 - _BUCKET_BITS), 1 << _BUCKET_BITS
        )
        if shift:
            within_word &= last_chars > 0
    return buckets, offsets


def _train_sgd(
    bags: _SubwordBags, n_languages: int, passes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with mini-batch SGD, using per-bucket AdaGrad step sizes."""
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, _DIMENSIONS + 2), np.float32)
    embeddings[:-1, -1] = 1
    weights = rng.normal(0, 1 / math.sqrt(_DIMENSIONS), (_DIMENSIONS, n_languages))
    bucket_sq_grads = np.full(len(embeddings), 1e-3)
    weight_sq_grads = 1e-3
    passes = max(passes, math.ceil(_MIN_STEPS * _BATCH / max(len(bags.labels), _BATCH)))
    order = np.concatenate([rng.permutation(len(bags.labels)) for _ in range(passes)])
    for start in range(0, len(order), _BATCH):
        batch_rows = order[start : start + _BATCH]
        buckets, counts, row_ids = bags.entries(batch_rows)
        col_ids, active_buckets = map(np.asarray, texts.number(pa.array(buckets)))
        freqs = np.zeros((len(batch_rows), len(active_buckets)), np.float32)
        freqs[row_ids, col_ids] = counts / np.bincount(row_ids, counts)[row_ids]
        label_index = np.arange(len(batch_rows)), bags.labels[batch_rows]

        means = freqs @ embeddings[active_buckets, :-2]
        errors = _softmax(means @ weights)
        label_probs = errors[label_index][:, None]
        errors[label_index] -= 1
        errors *= label_probs / (label_probs + max(_LABEL_NOISE_RATES) / n_languages)
        bucket_grad = freqs.T @ (errors @ weights.T).astype(np.float32)
        weight_grad = means.T @ errors
        bucket_sq_grads[active_buckets] += np.square(bucket_grad).mean(axis=1)
        weight_sq_grads += np.square(weight_grad).mean()
        lr = _LEARNING_RATE * (1 - start / len(order))
        embeddings[active_buckets, :-2] -= (
            lr * bucket_grad / np.sqrt(bucket_sq_grads[active_buckets, None])
        )
        embeddings[active_buckets, -2] = 1
        weights -= lr * weight_grad / np.sqrt(weight_sq_grads)
    return embeddings, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exps = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exps / exps.sum(axis=1, keepdims=True)
