"""Replay a static table as a stream to backfill a streaming job from historical data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.sources.filesystem import create_marker, glob_paths, get_overwrite_writer

DEFAULT_NUM_BATCHES = 3
_STAGED_MARKER = "_DEALT"


def replay_as_stream(
    df: DataFrame, folder: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Return the rows of `df`, unchanged, as a file stream of about `n_batches` micro-batches.

    A file source reads whole files, so the rows are first staged as enough separate files in
    `folder`. Staging runs once per folder, so a resumed job finds the files listed in its
    checkpoint.
    """
    spark = df.sparkSession
    if not glob_paths(spark, f"{folder}/{_STAGED_MARKER}"):
        staged = df.withColumn("delivery", F.monotonically_increasing_id() % n_batches)
        get_overwrite_writer(staged, folder).partitionBy("delivery").parquet(folder)
        create_marker(spark, f"{folder}/{_STAGED_MARKER}")
    n_files = spark.read.load(folder, format="binaryFile").count()
    reader = spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max(1, math.ceil(n_files / n_batches)),
    )
    return reader.parquet(folder)
