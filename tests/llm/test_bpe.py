import base64
import hashlib
import os
import random
import struct
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import bpe, queries
from tastemill.llm.corpus import read_documents
from tastemill.llm.pretokenizer import Pretokenizer
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"'''   \n\tstmdrevlSé1²!\x00\x1c\x85 　日😀",
    "'ll",
    "'re",
    "'ve",
]
PRETOKENIZER = Pretokenizer()


def get_vocabulary_path(name="byte_bpe_50k"):
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def load_tiktoken_encoding(path):
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
    )
)
def test_pretokenizer_matches_reference_regex(texts):
    pieces, offsets = PRETOKENIZER.split(pa.array(texts))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    assert [pieces[a:b] for a, b in pairwise(offsets)] == [
        regex.findall(PRETOKENIZER_PATTERN, t) for t in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 600_000)
    rng = random.Random(6)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200)) for _ in range(200)]
    texts += [
        unit * count
        for unit in ("a", "ab", "=", " ", "\n", "日")
        for count in range(1, 70)
    ]
    texts += ["<|endoftext|>", corpora.prose(rng, 3000).replace(" ", "")]
    texts += [
        " a".join(map(chr, range(0xD800))),
        " a".join(map(chr, range(0x10000, 0x20000))),
    ]
    rows = corpora.make_edge_case_rows() + [(None, text, None, None) for text in texts]
    docs = corpora.with_conflicting_columns(corpora.table(spark, rows), "token_ids")

    path = get_vocabulary_path(name)
    codec = bpe.BytePairCodec.load(path)
    reference = load_tiktoken_encoding(path)
    result = codec.encode(docs).withColumn(
        "decoded", codec.decode("token_ids", "token_ends")
    )
    assert len(result := result.collect()) == len(rows)
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        lengths = map(len, reference.decode_tokens_bytes(row.token_ids))
        assert row.token_ends == list(accumulate(lengths))
        assert row.decoded == (row.text or "").encode()


def test_decode_returns_null_for_unknown_ids_and_invalid_offsets(spark):
    codec = bpe.BytePairCodec(
        {**{bytes([value]): value for value in range(256)}, b"ab": 257}
    )
    cases = [
        ([257, 99], [2, 3], b"abc", b"abc"),
        ([257, 99], [1, 3], b"abc", None),
        ([257, 99], [2], b"abc", None),
        ([255], None, b"\xff", None),
        ([], [], b"", b""),
        *(
            ([97, unknown_id], [1, 1], None, None)
            for unknown_id in (256, 258, -1, None)
        ),
        (None, None, None, None),
    ]
    tokens_df = spark.createDataFrame(
        [case[:2] for case in cases], "ids array<int>, ends array<int>"
    )
    decoded_df = tokens_df.coalesce(1).select(
        codec.decode("ids"), codec.decode("ids", "ends")
    )
    assert list(map(tuple, decoded_df.collect())) == [case[2:] for case in cases]


def test_query_digests_match_tiktoken(spark, medium_dir):
    reference = load_tiktoken_encoding(get_vocabulary_path())
    rows_by_id = collect_by_doc_id(queries.token_round_trip(spark, medium_dir))
    for doc in read_documents(spark, medium_dir).collect():
        ids = reference.encode_ordinary(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert rows_by_id[doc.doc_id][1:] == (len(ids), *digests)


def test_empty_table(spark):
    assert queries.load_default_codec().encode(documents(spark, [])).collect() == []
