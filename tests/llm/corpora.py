"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.corpus import SCHEMA, WORD_PATTERN

SYLLABLES = {
    "en": "th the ing er and wh ou ly st ed".split(),
    "de": "sch ein ung ber keit ü ge ver ach tz".split(),
    "fi": "kka ää ssa lla nen ui yö tta inen jo".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two words",
    "1234 5678 !!",
    "naïve ÉCOLE no break 😀 𝒳 \x00 end\r\n",
    "日本語のテキストには空白がありません",
    "again " * 3000,
    "x" * 100_000,
]


def prose(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate `n_words` random words from the syllables of a synthetic language."""
    lengths = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=n)) for n in lengths)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` after `n_edits` random word substitutions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = prose(rng, 1)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from `doc_id, text, lang, source` rows."""
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    records = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, r)) for r in records], pa.schema(zip(columns, types))
    )
    return spark.createDataFrame(arrow_table, SCHEMA).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its `doc_id`."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_edge_case_rows() -> list[tuple]:
    """Build normal rows plus edge-case texts, nulls in each column, extreme ids and a duplicate."""
    rng = random.Random(5)
    langs = [*SYLLABLES] * 12
    rows = [
        (i, prose(rng, 60, lang), lang, f"s{i % 4}") for i, lang in enumerate(langs)
    ]
    rows += [(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    for doc_id in (None, None, -(2**63), 2**63 - 1):
        rows.append((doc_id, prose(rng, 40), "en", "s0"))
    return [*rows, rows[0], (200, prose(rng, 120_000), "en", "s1")]


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names might collide with an operator's internal columns."""
    common_names = (
        "id",
        "key",
        "root",
        "row",
        "document",
        "size",
        "count",
        "_",
        "________",
        "a.b",
    )
    return docs.withColumns(
        dict.fromkeys([*common_names, *extra_names], F.lit("clutter"))
    )


def collect_by_doc_id(result: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in result.collect()}


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node in each node's connected component."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
