"""Tests for credential scanning. All keys, passwords, users and hosts in this file are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.corpus import read_documents
from tastemill.llm.credentials import ROLES, scan_credentials
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000TESTING"
FAKE_SECRET = "madeUpForTests0123/madeUpForTests4567xyz"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
)


def find_strong_spans(text):
    spans = []
    for rule_index, (kind, pattern, min_length) in enumerate(STRONG_RULES):
        for match in re.finditer(pattern, text or ""):
            if len(match[match.lastindex]) >= min_length:
                spans.append(
                    (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
                )
    return [span for *_, span in sorted(spans)]


def collect_findings(spark, texts, **options):
    rows_by_id = collect_by_doc_id(scan_credentials(documents(spark, texts), **options))
    return [
        [(f.kind, t[f.start : f.end]) for f in rows_by_id[n].findings]
        for n, t in enumerate(texts)
    ]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        "password=hunter2": [],
        f"the blob {FAKE_SECRET} alone": [],
        "user=alice at 10.0.0.1": [],
        "password=hunter2 pwd=other1": [],
        "user=alice\n\npassword=hunter2": [],
        "[one]\nuser=alice\n[two]\npassword=hunter2": [],
        "user=alice\npassword=hunter2": [("user", "alice"), ("password", "hunter2")],
        "pwd: hunter2 on 10.0.0.1:22": [
            ("password", "hunter2"),
            ("address", "10.0.0.1:22"),
        ],
        f"😀 {FAKE_ACCESS_KEY} {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random", FAKE_SECRET),
        ],
        FAKE_ACCESS_KEY: [("access", FAKE_ACCESS_KEY)],
        "login=bob token=made.up.token": [
            ("user", "bob"),
            ("assign", "token=made.up.token"),
        ],
        "see db://bob:pw@db.example.org:5432/x": [
            ("url_user", "bob"),
            ("url_password", "pw"),
            ("url_host", "db.example.org:5432"),
        ],
    }
    assert collect_findings(spark, list(cases)) == list(cases.values())


def test_max_link_distance_is_inclusive_across_bin_boundaries(spark):
    texts = [
        f"{' ' * offset}{FAKE_ACCESS_KEY}{' ' * gap}{FAKE_SECRET}"
        for gap in (30, 31)
        for offset in range(35)
    ]
    assert (
        list(map(len, collect_findings(spark, texts, reach=30))) == [2] * 35 + [1] * 35
    )


def test_links_each_secret_to_its_user_in_large_dump(spark):
    text = "".join(f"user=u{i:05} pwd=p{i:05}{' ' * 20}\n" for i in range(3000))
    [row] = scan_credentials(documents(spark, [text])).collect()
    assert len(row.findings) == 6000
    assert [f.identifier_at for f in row.findings[1::2]] == [
        f.start for f in row.findings[::2]
    ]


def test_links_match_brute_force(spark):
    fragment_roles = {
        "10.0.0.1": "endpoint",
        FAKE_SECRET: "secret",
        FAKE_ACCESS_KEY: "identifier",
        "\n\n": "",
        "é": "",
    }
    rng, texts, expected = random.Random(6), [], []
    for _ in range(150):
        text, matches, findings = "", [], []
        for fragment in rng.choices(list(fragment_roles), k=12):
            if fragment_roles[fragment]:
                matches.append(
                    (
                        len(text),
                        len(text) + len(fragment),
                        fragment_roles[fragment],
                        text.count("\n\n"),
                    )
                )
            text += fragment + " !" * rng.randint(1, 12)
        for start, end, role, scope in matches:
            links = sorted(
                (max(other_start - end, start - other_end), other_start, other_role)
                for other_start, other_end, other_role, other_scope in matches
                if other_scope == scope
                and (role == "secret") != (other_role == "secret")
            )
            nearest_by_role = {
                link_role: offset
                for gap, offset, link_role in reversed(links)
                if gap <= 40
            }
            if nearest_by_role or role == "identifier":
                findings.append((start, end, *map(nearest_by_role.get, ROLES)))
        texts.append(text)
        expected.append(findings)
    rows_by_id = collect_by_doc_id(scan_credentials(documents(spark, texts), reach=40))
    assert [
        [(*f[:2], *f[-3:]) for f in rows_by_id[n].findings] for n in range(len(texts))
    ] == expected


def test_duplicate_rows_do_not_multiply_findings(spark):
    text = F.lit(f"user=alice password=hunter2 {FAKE_ACCESS_KEY} {FAKE_SECRET}").alias(
        "text"
    )
    duplicates_df = spark.range(100_000).select(
        F.lit(1).cast("bigint").alias("doc_id"), text
    )
    assert scan_credentials(duplicates_df).groupBy(
        F.size("findings")
    ).count().collect() == [(4, 100_000)]


def test_query_matches_reference_regexes(spark, medium_dir, tmp_path):
    texts = [
        'é😀 API_KEY\' :  "0123456789abcdef0" Token=short secret=elevenchars passwd:twelve.chars',
        f"token=token=abcdefghijkl apikey={FAKE_ACCESS_KEY} AKIA1234567890123 0123456789abcde",
        "paſſword=abcdefghijklmnop toKen=abcdefghijklmnop token=abcdefghijkK",
    ]
    extra_rows = [
        (-1 - i, text, None, None) for i, text in enumerate([*texts, None, ""])
    ]
    docs = read_documents(spark, medium_dir).union(corpora.table(spark, extra_rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows_by_id = collect_by_doc_id(queries.credential_findings(spark, str(tmp_path)))
    for doc in docs.collect():
        spans, row = find_strong_spans(doc.text), rows_by_id[doc.doc_id]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in STRONG_RULES
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_edge_case_rows_conflicting_columns_and_empty_table(spark):
    rows = [*corpora.make_edge_case_rows(), *[(None, FAKE_ACCESS_KEY, None, None)] * 2]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "findings", "parts", "start"
    )
    finding_counts = sorted(
        len(row.findings) for row in scan_credentials(docs).collect()
    )
    assert finding_counts == [0] * (len(rows) - 2) + [1, 1]
    assert scan_credentials(documents(spark, [])).collect() == []
