"""Detect credentials in text by linking their component parts.

A usable credential is a secret together with an identifier or an endpoint. Strong candidates look
like credentials on their own. Weak candidates, such as a short password, a user name or an address,
are common, so they are reported only when a complementary part is nearby in the same scope.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.corpus import document_key, apply_text_udf, checkpoint_stage

ROLES = ("identifier", "secret", "endpoint")


@dataclass(frozen=True)
class CredentialRule:
    """A rule for one kind of part. The pattern's last group is the value and must match all `needs`.

    A strong rule's span covers the whole match, including the name. A weak rule's covers the value.
    """

    name: str
    role: str
    pattern: str
    min_length: int
    strong: bool = False
    needs: tuple[str, ...] = ()

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of the leftmost non-overlapping matches that meet `min_length` and `needs`."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[match.re.groups]
            if len(value) >= self.min_length and all(
                re.search(regex, value) for regex in self.needs
            ):
                yield match.span(0 if self.strong else match.re.groups)


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)(?:{key_pattern})["']? *[:=] *["']?({value_pattern}+)"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_NAMES = rf"{_SECRET_NAMES}|secret_?(?:access_?)?key|passphrase|\bpass|\bpwd"
_USER_NAMES = r"user(?:_?name|_?id)?|login|\buid|(?:client|account|key)_?id"
_HOST_NAMES = "host(?:_?name)?|server|endpoint"

# Rule order determines the order of findings that start at the same offset.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        "secret",
        _assignment_pattern(_SECRET_NAMES, "[A-Za-z0-9+/_.=-]"),
        12,
        strong=True,
    ),
    CredentialRule("access", "identifier", "AKIA[A-Z0-9]+", 18, strong=True),
    CredentialRule("hex", "secret", "[0-9a-f]{16,}", 16, strong=True),
    CredentialRule(
        "password",
        "secret",
        _assignment_pattern(_PASSWORD_NAMES, r"""[^ \t-\r"',;<>{}]"""),
        4,
    ),
    CredentialRule("url_password", "secret", r"://[\w.%+-]+:([^ \t-\r/@]+)@", 1),
    CredentialRule(
        "random",
        "secret",
        "[A-Za-z0-9+/_-]{24,}=*",
        24,
        needs=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    CredentialRule(
        "user", "identifier", _assignment_pattern(_USER_NAMES, r"[\w.@+-]"), 2
    ),
    CredentialRule("url_user", "identifier", r"://([\w.%+-]+):[^ \t-\r/@]+@", 1),
    CredentialRule(
        "host", "endpoint", _assignment_pattern(_HOST_NAMES, r"[\w.:/-]"), 3
    ),
    CredentialRule(
        "url_host", "endpoint", r"://(?:[^ \t-\r/@]+@)?([\w.-]*\w(?::\d+)?)", 3
    ),
    CredentialRule(
        "address", "endpoint", r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b", 7
    ),
)

# A scope ends at a blank line, and before a section header such as `[production]` or `---`.
_SCOPE_BREAK_PATTERN = r"\n(?=[ \t\r]*\n|\[[^\n\]]+\]|---)"
_PARTS_TYPE = "array<struct<start: bigint, kind_no: int, end: bigint, scope: bigint>>"


def scan_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return `doc_id, findings` for every row of `docs`, with findings sorted by start and kind.

    Each finding has a `kind`, a `role`, a `strong` flag, and `start` and exclusive `end` offsets in
    code points. `identifier_at`, `secret_at` and `endpoint_at` hold the start of the nearest linked
    part with that role. Two parts are linked if exactly one is a secret, they are in the same scope
    without overlapping, and they are at most `reach` code points apart.

    Texts are scanned in full. Null or empty text has no findings. Duplicate rows each get their
    findings, rows with a null or shared id are treated separately, and other columns are ignored.
    Distance ties resolve to the earlier part. Empty input returns no rows.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    candidates = apply_text_udf(_find_candidate_parts, _PARTS_TYPE, "text")
    scanned = checkpoint_stage(
        docs.select(document_key().alias("document"), candidates.alias("parts"))
    )

    def lookup_rule(attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in CREDENTIAL_RULES])[
            F.col("kind_no")
        ]

    parts = scanned.select("document", F.inline("parts")).distinct()
    parts = parts.withColumns(
        {
            "kind": lookup_rule("name"),
            "role": lookup_rule("role"),
            "strong": lookup_rule("strong"),
        }
    )
    link_cols = [f"{role}_at" for role in ROLES]
    reported = _link_nearby_parts(parts, reach).filter(
        F.col("strong") | F.coalesce(*link_cols).isNotNull()
    )
    finding = F.struct("start", "kind_no", "end", "kind", "role", "strong", *link_cols)
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda f: f.dropFields("kind_no")
    )
    findings_by_doc = reported.groupBy("document").agg(
        sorted_findings.alias("findings")
    )
    return scanned.join(findings_by_doc, "document", "left").select(
        "document.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Link parts with a range join, implemented as an equi-join on bins of `reach` code points.

    Each bin holds few parts, so the work stays linear even for a dump of a million keys.
    """

    def explode_bins(margin: int) -> DataFrame:
        bounds = [F.col("start") - margin, F.col("end") + margin]
        return parts.withColumn(
            "bin", F.explode(F.sequence(*(F.floor(b / reach) for b in bounds)))
        )

    left = explode_bins(reach).select(
        "document", "scope", "bin", F.struct(*parts.columns).alias("own")
    )
    right = explode_bins(0).select(
        "document", "scope", "bin", F.struct("role", "start", "end")
    )
    right = right.toDF("other_document", "other_scope", "other_bin", "other")
    gap = F.expr("greatest(other.start - own.end, own.start - other.end)")
    is_complementary = F.expr("(own.role = 'secret') != (other.role = 'secret')")
    same_bin = [
        F.col(key) == F.col(f"other_{key}") for key in ("document", "scope", "bin")
    ]
    pairs = left.join(
        right, [*same_bin, is_complementary, gap.between(0, reach)], "left"
    )
    nearest = {
        f"{role}_at": F.min(
            F.when(F.col("other.role") == role, F.struct(gap, "other.start"))
        ).start
        for role in ROLES
    }
    linked = pairs.groupBy("own").agg(
        *(start.alias(name) for name, start in nearest.items())
    )
    return linked.select("own.*", *nearest)


def _find_candidate_parts(texts: pa.Array) -> pa.Array:
    """Prefilter texts per rule with Arrow's regex engine, then extract spans from those that match."""
    candidates = [[] for _ in range(len(texts))]
    get_text = cache(lambda row: texts[row].as_py())
    for rule_idx, rule in enumerate(CREDENTIAL_RULES):
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).tolist():
            seen_ends = {
                end
                for _, idx, end in candidates[row]
                if CREDENTIAL_RULES[idx].role == rule.role
            }
            for start, end in rule.spans(get_text(row)):
                if rule.strong or end not in seen_ends:
                    candidates[row].append((start, rule_idx, end))
    for row, parts in enumerate(candidates):
        if parts:
            breaks = [
                match.start()
                for match in re.finditer(_SCOPE_BREAK_PATTERN, get_text(row))
            ]
            scopes = np.searchsorted(breaks, [start for start, _, _ in parts])
            candidates[row] = [(*part, scope) for part, scope in zip(parts, scopes)]
    fields = {
        "start": pa.int64(),
        "kind_no": pa.int32(),
        "end": pa.int64(),
        "scope": pa.int64(),
    }
    return pa.array(candidates, pa.list_(pa.struct(fields)))
