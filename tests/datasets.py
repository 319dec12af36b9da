"""Test dataset builders. All rows and lines defined here are synthetic."""

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.tables import SCHEMAS

HUGE_ID = 2**63 - 1
_MONTH_END = datetime(2023, 1, 31, 23, 59, 59)

_EDGE_CASE_RATINGS = [
    (None, None, None, None),
    (None, None, None, None),
    (-5, 123, nan, _MONTH_END),
    (-5, 123, inf, None),
    (-5, 123, 0.0, None),
    (-5, 123, 0.0, None),
    (HUGE_ID, -7, 5.0, _MONTH_END),
    (HUGE_ID, -7, 1.0, _MONTH_END),
    *[
        (user, movie, 3.3, None)
        for user in (-5, -6, HUGE_ID)
        for movie in (-7, -8, -9, HUGE_ID)
    ],
    *[(-4, movie, 0.0, _MONTH_END) for movie in (-7, -8, -9)],
]
_EDGE_CASE_RATING_LINES = [
    "007|1|5.0|0",
    "1|2|5.01|1",
    "1|2|.5|1",
    "1|2|4.|1",
    "+1|2|3",
    "1|2|3|9999999999",
    "1|2|3|99999999999",
    "1|2\u2028|3",
    " \t1\r|2 |\t3\r",
    "||",
    " \t\r",
]

_EDGE_CASE_ROWS = {
    "ratings": _EDGE_CASE_RATINGS,
    "panel_ratings": _EDGE_CASE_RATINGS,
    "viewers": [(-5, "", None, None, None), (HUGE_ID, "FEMALE", 0, -1, "")],
    "movies": [(-7, None, "|Drama||Drama|é"), (-8, "", ""), (HUGE_ID, "🎬", None)],
    "holdout_pairs": [
        (None, None),
        (None, None),
        (-6, -7),
        (-6, -7),
        (-6, 999),
        (-99, -99),
    ],
    "candidate_sets": [
        (-1, None),
        (-2, -7),
        (-2, -7),
        (-2, None),
        (-3, -7),
        (-3, -8),
        (-3, -9),
    ],
    "specimens": [
        *[(-i, -1, 1.0, 2.0, 3.0, 0.0, "copy") for i in range(1, 6)],
        (-6, -1, 1.0, 2.0, 3.0, -0.0, None),
        (-7, -1, 1.0, 2.0, 3.0, 1e-10, ""),
        (-8, -2, -1e6, 0.0, 0.0, 1e6, "far"),
        (-9, None, 1.0, 2.0, 3.0, 4.0, "stray"),
        (-10, -1, nan, 2.0, 3.0, 4.0, "copy"),
        (-11, -1, 1.0, -inf, 3.0, None, "copy"),
    ],
    "embeddings": [
        (-1, [], 1),
        (-2, None, 1),
        (-3, [0.0, 0.0], 1),
        (-4, [1.0, -2.0], 1),
        (-5, [1.0, None], 1),
        (-6, [nan, 1.0], 1),
        (-7, [1.0, 1.0], None),
    ],
    "dat_lines": [
        *[
            ("z/r", line_no, "ratings", line.replace("|", "::"))
            for line_no, line in enumerate(_EDGE_CASE_RATING_LINES, 1)
        ],
        ("z/u", 1, "users", "7:: M \r\r"),
        ("z/u", 2, "users", "1::"),
        ("z/m", 1, "movies", '1::A "lone quote:::Drama\r'),
        ("z/m", 2, "movies", "2::::"),
        ("z/m", 3, "movies", "3::no genres"),
    ],
    "csv_lines": [
        *[
            ("z/r", line_no, "ratings", line.replace("|", ","))
            for line_no, line in enumerate(_EDGE_CASE_RATING_LINES, 2)
        ],
        ("z/p", 1, "pairs", "1,2"),
        ("z/p", 2, "pairs", "1,2"),
        ("z/p", 3, "pairs", "1,2,"),
    ],
    "point_lines": [
        ("z/x", 1, "5.,-.25,+1e2,1E-2,"),
        ("z/x", 2, "1,2,3,.,a"),
        ("z/x", 5_000_000, "1,2,3,4, b ,extra"),
    ],
}


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, to_arrow_schema(struct)), struct)


def write_dirty_tables(source_dir: str, folder: Path) -> str:
    """Copy every table, appending nulls, duplicates, extreme ids and other edge-case rows."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        dirty_table = pa.concat_tables(
            [table, _to_arrow_table(_EDGE_CASE_ROWS[name], table.schema)]
        )
        pq.write_table(dirty_table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(source_dir: str, folder: Path) -> str:
    """Write an empty table with the same schema for every table in `source_dir`."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def _to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
