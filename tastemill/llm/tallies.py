"""Exact count aggregation by string key, where most keys are too rare to justify a row each.

Keys are hashed into task-sized buckets and shuffled in compressed messages. A task builds at most
`FAN_OUT` messages at a time. With more buckets than that, each message is routed to a range of
buckets, where it is merged with others and repartitioned. This keeps messages large at any scale.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.llm import texts
from tastemill.llm.corpus import checkpoint_stage
from tastemill.llm.post import compute_hop_spans
from tastemill.plans.stages import materialize, union_all

FAN_OUT = 1024
MESSAGE_SCHEMA = (
    "route bigint, letters binary, sizes binary, counts binary, places binary"
)

# Packed message columns. A key's bucket is the message's `route` plus the key's offset in `places`.
_PACKED_DTYPES = {
    "letters": np.uint8,
    "sizes": np.int32,
    "counts": np.int64,
    "places": np.uint32,
}
_MAX_UNMERGED_KEYS = 1 << 20
_WAVES = 4


@dataclass(frozen=True)
class KeyCounts:
    """Keys with their counts and buckets. Equal keys must have equal buckets."""

    keys: pa.Array
    counts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        """Concatenate the entries of one or more `KeyCounts`."""
        keys, counts, buckets = zip(
            *((part.keys, part.counts, part.buckets) for part in parts)
        )
        return cls(
            pa.concat_arrays(keys), np.concatenate(counts), np.concatenate(buckets)
        )

    def summed(self) -> Self:
        """Sum the counts by key, returning one entry per key."""
        codes, keys = texts.number(self.keys)
        counts, buckets = np.zeros((2, len(keys)), np.int64)
        np.add.at(counts, codes, self.counts)
        buckets[codes] = self.buckets
        return type(self)(keys, counts, buckets)


@dataclass(frozen=True)
class BucketRouter:
    """Routes messages to `n_buckets` buckets in one or more shuffle hops."""

    n_buckets: int
    fan_out: int = FAN_OUT

    def send(self, key_counts: KeyCounts) -> pa.RecordBatch:
        """Encode `key_counts` as `MESSAGE_SCHEMA` rows for the first hop."""
        return _encode_messages(
            key_counts, compute_hop_spans(self.n_buckets, self.fan_out)[0]
        )

    def totals(self, messages: DataFrame, min_count: int) -> DataFrame:
        """Return the `key` and total `count` of keys whose total is at least `min_count`.

        Messages that need multiple hops are materialized and then processed in waves, so they are
        held on disk once rather than once per hop.
        """
        spans = compute_hop_spans(self.n_buckets, self.fan_out)
        wave_totals = []
        if len(spans) == 1:
            return _aggregate_frequent_keys(messages, min_count)
        messages = materialize(messages, bulky=True)
        for wave in range(_WAVES):
            wave_messages = messages.filter(
                integer_divide(F.col("route"), spans[0]) % _WAVES == wave
            )
            for span, next_span in pairwise(spans):
                wave_messages = _relay(wave_messages, span, next_span)
            wave_totals.append(
                checkpoint_stage(_aggregate_frequent_keys(wave_messages, min_count))
            )
        return union_all(wave_totals)


def _aggregate_frequent_keys(messages: DataFrame, min_count: int) -> DataFrame:
    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_counts = _merge_messages(batches)
        is_frequent = key_counts.counts >= min_count
        keys = key_counts.keys.filter(is_frequent).cast(pa.string())
        yield pa.record_batch({"key": keys, "count": key_counts.counts[is_frequent]})

    return messages.groupBy("route").applyInArrow(
        aggregate_bucket, "key string, count bigint"
    )


def _relay(messages: DataFrame, span: int, next_span: int) -> DataFrame:
    def merge_and_reroute(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _encode_messages(_merge_messages(batches), next_span)

    salted = messages.withColumn("share", F.pmod(F.xxhash64("letters"), F.lit(span)))
    return salted.groupBy("route", "share").applyInArrow(
        merge_and_reroute, MESSAGE_SCHEMA
    )


def _encode_messages(key_counts: KeyCounts, span: int) -> pa.RecordBatch:
    range_ids = key_counts.buckets // span
    order = np.argsort((range_ids - range_ids.min()).astype(np.uint16), kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    messages = []
    for start, end in pairwise(texts.run_offsets(range_ids[order])):
        indices = order[start:end]
        route = int(range_ids[indices[0]]) * span
        key_bytes, offsets = texts.unpack(key_counts.keys.take(indices))
        columns = (
            key_bytes,
            np.diff(offsets),
            key_counts.counts[indices],
            key_counts.buckets[indices] - route,
        )
        packed = {
            name: compressor.compress(values.astype(dtype).tobytes())
            for (name, dtype), values in zip(_PACKED_DTYPES.items(), columns)
        }
        messages.append({"route": route, **packed})
    return pa.RecordBatch.from_pylist(messages)


def _merge_messages(batches: Iterable[pa.RecordBatch]) -> KeyCounts:
    """Sum message counts by key. Memory scales with distinct keys, not the number of messages."""
    pa.default_memory_pool().release_unused()
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    remaining_capacity = _MAX_UNMERGED_KEYS
    for message in (message for batch in batches for message in batch.to_pylist()):
        if remaining_capacity < 0:
            parts = [KeyCounts.joined(parts).summed()]
            remaining_capacity = max(_MAX_UNMERGED_KEYS, len(parts[0].keys))
        key_bytes, key_sizes, counts, bucket_offsets = (
            np.frombuffer(decompressor.decompress(message[name]), dtype)
            for name, dtype in _PACKED_DTYPES.items()
        )
        keys = texts.pack(key_bytes, texts.offsets_from_sizes(key_sizes))
        parts.append(
            KeyCounts(keys, counts, bucket_offsets + np.int64(message["route"]))
        )
        remaining_capacity -= len(keys)
    return KeyCounts.joined(parts).summed()
