"""The documents table reader and DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.texts import text_slices
from tastemill.plans.stages import materialize, released_shuffles
from tastemill.session import apply_default_settings

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TASK_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table `<data_dir>/documents.parquet`.

    A table too small for Spark to split is dealt out, since a text is far more work than its scan.
    """
    docs = (
        apply_default_settings(spark)
        .read.schema(SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )
    n_bytes = int(str(docs._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    n_tasks = math.ceil(n_bytes / _TASK_BYTES)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(min(n_tasks, n_cores), "doc_id")
        if 1 < n_tasks < 3 * n_cores
        else docs
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique.

    Only duplicate rows share a key.
    """
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def assign_fold(n_folds: int) -> Column:
    """Return a document's zero-based fold, using CRC32 so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def draw(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def resample_rows(docs: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Drop or replicate rows of `docs` according to the `key, n_rows, copies` columns of `counts`.

    A key's `copies` are divided evenly among its `n_rows` rows, and one of those rows supplies the
    remainder. Only duplicate rows with a remainder need grouping; all others are just left-joined
    to the keys whose row count changes.
    """
    key_col = unused_column_name(docs)
    count_col = f"{key_col}count"
    changed_counts = counts.filter("copies != n_rows")
    allocations = checkpoint_stage(
        changed_counts.selectExpr(
            "key", "copies div n_rows each", "copies % n_rows rest"
        )
    )
    keyed_docs = docs.withColumn(key_col, key)
    joined = keyed_docs.join(
        allocations.drop("rest").toDF(key_col, count_col), key_col, "left"
    )
    remainders = allocations.filter("rest > 0").drop("each").toDF(key_col, count_col)
    if not remainders.isEmpty():
        joined = joined.union(
            keyed_docs.join(remainders, key_col).dropDuplicates([key_col])
        )
    repeats = F.array_repeat(F.lit(True), F.coalesce(count_col, F.lit(1)).cast("int"))
    return joined.withColumn(count_col, F.explode(repeats)).drop(key_col, count_col)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply vectorized `func` as a scalar Arrow UDF, passing it size-bounded slices of whole texts."""

    def run(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )
        pa.default_memory_pool().release_unused()
        return values

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again in a downstream filter.
    return F.arrow_udf(run, return_type).asNondeterministic()(sanitize_text(text))


def checkpoint_stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage and release the shuffle files used to compute it.

    Shuffle data is as large as the corpus itself, so cleanup cannot wait for garbage collection.
    """
    with released_shuffles(apply_default_settings(df.sparkSession)):
        return materialize(df, path)
