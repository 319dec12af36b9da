"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks."""

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import texts
from tastemill.llm.corpus import apply_text_udf, with_struct_fields
from tastemill.llm.pretokenizer import Pretokenizer

# Each task caches the tokens for up to this many bytes of pieces. On overflow it evicts the newest
# half, since frequent pieces tend to appear early.
CACHE_BYTES = 2 << 20
# Pieces up to this many bytes use the vectorized merge; longer ones use a heap.
_SHORT_PIECE_THRESHOLD = 48
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Encodes and decodes columns. A token's id is its rank: lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            id_to_token[rank] = token
        self._spellings = pa.array(id_to_token, pa.binary())
        self._encoder = _Encoder(
            ranks, np.asarray(pc.binary_length(self._spellings).fill_null(0))
        )

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a `.tiktoken` file. The path only needs to be readable on the submitting machine."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each full text, adding `token_ids` and their end byte offsets, `token_ends`.

        Special tokens are not supported and are encoded as ordinary text. A null or empty text has
        no tokens. Ties in rank are merged leftmost first. Each input row produces one output row,
        so empty input gives empty output, and existing columns with the same names are replaced.
        A task needs up to 100 times a text's size in memory.
        """
        return_type = "token_ids array<int>, token_ends array<int>"
        return with_struct_fields(
            docs, apply_text_udf(self._encoder.encode, return_type, "text")
        )

    def decode(self, ids: Column | str, ends: Column | str | None = None) -> Column:
        """Decode an array of token ids to bytes, or to null if it is null or has an unknown id.

        If the `ends` from encoding are given, the result is also null unless every token ends at
        its recorded offset. This detects corrupt ids or a vocabulary mismatch.
        """
        id_to_token = self._spellings

        def decode(*columns: pa.Array) -> pa.Array:
            slices = texts.slice_by_size(np.diff(columns[0].offsets))
            return pa.concat_arrays(
                [
                    _decode_token_ids(id_to_token, *(c[s] for c in columns))
                    for s in slices
                ]
            )

        arguments = [ids] if ends is None else [ids, ends]
        return F.arrow_udf(decode, "binary")(*arguments)


def pack_token_ids(ids: Column | str) -> Column:
    """Serialize token ids as little-endian uint32 values, the format used in training shards."""

    def pack(column: pa.Array) -> pa.Array:
        offsets = texts.offsets_from_sizes(
            np.asarray(pc.list_value_length(column).fill_null(0))
        )
        return texts.pack(np.asarray(column.flatten()).astype("<u4"), offsets)

    return F.arrow_udf(pack, "binary")(ids)


def _decode_token_ids(
    id_to_token: pa.Array, ids: pa.Array, ends: pa.Array | None = None
) -> pa.Array:
    is_valid = ids.is_valid()
    if ends is not None:
        is_valid = pc.equal(
            pc.list_value_length(ids), pc.list_value_length(ends)
        ).fill_null(False)
    offsets = texts.offsets_from_sizes(np.where(is_valid, np.diff(ids.offsets), 0))
    flat_ids = np.asarray(ids.filter(is_valid).flatten().fill_null(-1))
    tokens = id_to_token.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(id_to_token)))
    )
    content, byte_offsets = texts.unpack(tokens)
    is_bad_token = np.asarray(tokens.is_null())
    if ends is not None:
        actual_ends = byte_offsets[1:] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        is_bad_token = is_bad_token | (
            actual_ends != np.asarray(ends.filter(is_valid).flatten().fill_null(-1))
        )
    is_valid = np.asarray(is_valid) & (
        np.diff(np.searchsorted(np.flatnonzero(is_bad_token), offsets)) == 0
    )
    return pc.if_else(is_valid, texts.pack(content, byte_offsets[offsets]), None)


class _Encoder:
    """Holds the BPE merge tables. Each task gets its own copy and populates its own cache."""

    def __init__(self, ranks: Mapping[bytes, int], token_lengths: np.ndarray) -> None:
        self._ranks = dict(ranks)
        self._lengths = token_lengths
        self._pretokenizer = Pretokenizer()
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array([*merges, (2**63 - 1, _NO_MERGE)]).T.copy()
        self._merged_bytes = self._rank_of(self._byte_ids[:, None], self._byte_ids)
        # Seed the cache with the vocabulary, since a piece that is already a token is never merged.
        self._pieces = pa.array(list(ranks), pa.binary())
        self._tokens = texts.pack(
            np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
        )

    def encode(self, batch: pa.Array) -> pa.Array:
        pieces, piece_offsets = self._pretokenizer.split(batch)
        codes, unique_pieces = texts.number(pieces)
        ids, token_offsets = texts.unpack(
            self._tokens_of(unique_pieces).take(codes), np.int32
        )
        offsets = token_offsets[piece_offsets]
        ends = texts.offsets_from_sizes(self._lengths.take(ids))
        ends = (ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )
        return texts.to_struct_array(
            token_ids=texts.to_list_array(ids, offsets),
            token_ends=texts.to_list_array(ends, offsets),
        )

    def _tokens_of(self, unique_pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, running merges only on cache misses."""
        while self._pieces.nbytes > CACHE_BYTES and len(self._pieces) > len(
            self._ranks
        ):
            n_retained = (len(self._ranks) + len(self._pieces)) // 2
            self._pieces, self._tokens = (
                self._pieces[:n_retained],
                self._tokens[:n_retained],
            )
        hits = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[hits.drop_null()] = np.flatnonzero(hits.is_valid())

        is_long = np.asarray(pc.binary_length(unique_pieces)) > _SHORT_PIECE_THRESHOLD
        short_misses, long_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (~is_long, is_long)
        )
        misses = np.concatenate([short_misses, long_misses])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        long_tokens = [
            np.fromiter(self._merge_long(unique_pieces[i].as_py()), np.int32)
            for i in long_misses
        ]
        new_tokens = self._merge_short(unique_pieces.take(short_misses)), pa.array(
            map(bytes, long_tokens), pa.binary()
        )
        self._pieces = pa.concat_arrays([self._pieces, unique_pieces.take(misses)])
        self._tokens = pa.concat_arrays([self._tokens, *new_tokens])
        return self._tokens.take(cache_indices)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        codes, unique_pairs = map(np.asarray, texts.number(pa.array(pairs.ravel())))
        indices = np.searchsorted(self._pairs, unique_pairs)
        ranks = np.where(
            self._pairs[indices] == unique_pairs, self._merged[indices], _NO_MERGE
        )
        return ranks[codes].reshape(pairs.shape)

    def _merge_short(self, pieces: pa.Array) -> pa.Array:
        """Merge the lowest-rank pair of every piece in vectorized rounds until no merges remain."""
        content, offsets = texts.unpack(pieces)
        ids = self._byte_ids[content]
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids))
        next_pos[offsets[1:] - 1], prev_pos[offsets[:-1]] = -1, -1
        ranks = np.where(
            next_pos < 0, _NO_MERGE, self._merged_bytes[content, content[next_pos]]
        )
        priorities = ranks << 32 | np.arange(len(ids))
        bounds = np.column_stack([offsets[:-1], offsets[1:] - 1])
        while len(bounds):
            best = np.minimum.reduceat(priorities, bounds.ravel())[::2]
            can_merge = best >> 32 != _NO_MERGE
            bounds, best = bounds[can_merge], best[can_merge]
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right] = best >> 32, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            priorities[left] = priorities[right] = _NO_MERGE << 32
            changed = np.concatenate(
                [left[next_pos[left] >= 0], prev_pos[left][prev_pos[left] >= 0]]
            )
            priorities[changed] = (
                self._rank_of(ids[changed], ids[next_pos[changed]]) << 32 | changed
            )
        return texts.pack(
            ids[ids >= 0].astype(np.int32), texts.offsets_from_sizes(ids >= 0)[offsets]
        )

    def _merge_long(self, piece: bytes) -> Iterator[int]:
        """Apply the same merges as `_merge_short` to one piece in O(n log n), using a heap."""
        end_of = list(range(1, len(piece) + 2))
        start_of = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int, end: int) -> None:
            if start >= 0 and end <= len(piece) and piece[start:end] in self._ranks:
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(len(piece)):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = end_of[start]
            if middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                push_candidate(start_of[start], end)
                push_candidate(start, end_of[end])
        return (
            self._ranks[piece[start:end]]
            for start, end in enumerate(end_of[:-1])
            if end
        )
