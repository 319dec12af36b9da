"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized stage survives executor loss, truncates the lineage of iterative jobs, and gives
the planner an actual size instead of an estimate when it chooses the next join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.filesystem import resolve_hadoop_path

# By default, Parquet buffers 100 rows before checking their size.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stage_dir: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tastemill-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_stage_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when `temporary_stages`, or else the application, exits."""
    return f"{_stage_dir.get() or _get_application_stage_dir(spark)}/{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, bulky: bool = False
) -> DataFrame:
    """Write `rows` to Parquet and read them back. Set `bulky` for megabyte-sized rows."""
    path = path or new_stage_path(rows.sparkSession)
    rows.write.options(**_WIDE_ROW_PARQUET_OPTIONS if bulky else {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Materialize `rows` and add each global numeric aggregate as a constant column."""
    rows = materialize(rows)
    values = rows.agg(*aggregates.values()).first()
    return rows.withColumns(
        {name: F.lit(x).cast("double") for name, x in zip(aggregates, values)}
    )


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Write stages materialized in this context to a new directory that is deleted on exit."""
    stage_dir = new_shared_path(spark, "stages")
    token = _stage_dir.set(stage_dir)
    try:
        yield
    finally:
        _stage_dir.reset(token)
        filesystem, path = resolve_hadoop_path(spark, stage_dir)
        filesystem.delete(path, True)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


@cache
def _get_application_stage_dir(spark: SparkSession) -> str:
    stage_dir = new_shared_path(spark, "stages")
    filesystem, path = resolve_hadoop_path(spark, stage_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return stage_dir
