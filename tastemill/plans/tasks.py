"""Apply NumPy functions to groups of bounded size, and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.kernels.arrays import to_numpy
from tastemill.plans.skew import repartition_round_robin, repartition_by_keys

# Bytes of input that a task buffers before splitting it into one compressed batch per block.
_BATCH_BUFFER_BYTES = 32 << 20
# Above this block count, each batch has too few rows to be worth compressing.
BUNDLED_BLOCKS = 4096


def apply_per_group(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_schema: str,
    turn: Column | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Call `func` once per group. The caller must ensure that group sizes are bounded.

    Grouping keys in `input_cols` are passed as Python scalars and other columns as NumPy arrays.
    `func` yields tuples of columns matching `output_schema`; the keys are prepended to the output.
    Groups are distributed over at least `min_tasks` tasks: round-robin by the index `turn` if it
    is given, otherwise by hash.
    """
    df = df.select(*dict.fromkeys([*by, *input_cols]))
    if turn is None:
        grouped = repartition_by_keys(df, by, min_tasks).groupBy(*by)
    else:
        grouped = repartition_round_robin(df, turn, min_tasks).groupBy(*by, "task")
    key_fields = [df.schema[name] for name in by]
    schema = StructType([*key_fields, *StructType.fromDDL(output_schema)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        key_values = dict(zip(by, key))
        args = [
            key_values[n].as_py() if n in key_values else to_numpy(group[n])
            for n in input_cols
        ]
        for columns in func(*args):
            key_arrays = [
                pa.repeat(value, len(columns[0])) for value in key_values.values()
            ]
            yield pa.record_batch([*key_arrays, *columns], schema=arrow_schema)

    return grouped.applyInArrow(process_group, schema)


def apply_per_block(
    df: DataFrame,
    n_blocks: int,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Run `apply_per_group`, grouping by an integer `block` column in the range [0, `n_blocks`).

    Narrow rows take several times their size in a shuffle, so they are shuffled as compressed
    Arrow batches unless `n_blocks` exceeds `BUNDLED_BLOCKS`.
    """
    block_col = F.col("block")
    if n_blocks > BUNDLED_BLOCKS:
        return apply_per_group(
            df, ["block"], func, input_cols, output_schema, block_col, n_blocks
        )
    df = df.select(
        block_col.cast("int"), *(name for name in input_cols if name != "block")
    )
    arrow_schema = to_arrow_schema(df.schema.toNullable())

    def compress_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            chunk = (
                chunk.cast(arrow_schema)
                .combine_chunks()
                .to_batches()[0]
                .sort_by("block")
            )
            blocks, starts, counts = np.unique(
                chunk["block"], return_index=True, return_counts=True
            )
            buffers = [chunk.slice(*span).serialize() for span in zip(starts, counts)]
            payloads = [pa.compress(buf, "zstd", asbytes=True) for buf in buffers]
            yield pa.record_batch(
                {"block": blocks, "bundle": payloads, "size": [*map(len, buffers)]}
            )

    def decompress_and_apply(
        block: int, payloads: np.ndarray, sizes: np.ndarray
    ) -> Iterable[tuple]:
        buffers = (
            pa.decompress(payload, size, "zstd")
            for payload, size in zip(payloads, sizes)
        )
        group = pa.Table.from_batches(
            pa.ipc.read_record_batch(buf, arrow_schema) for buf in buffers
        )
        return func(
            *(block if n == "block" else to_numpy(group[n]) for n in input_cols)
        )

    compressed_df = df.mapInArrow(
        compress_by_block, "block int, bundle binary, size bigint"
    )
    return apply_per_group(
        compressed_df,
        ["block"],
        decompress_and_apply,
        compressed_df.columns,
        output_schema,
        block_col,
        n_blocks,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BATCH_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
