"""Shared framework for streaming jobs, with exactly-once commits to versioned tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill.plans.stages import temporary_stages
from tastemill.session import STREAM_SETTINGS, fork_session, apply_default_settings
from tastemill.sources.filesystem import resolve_hadoop_path
from tastemill.sources.versioned import VersionedTable

# On a mounted file system, Spark's default checkpoint manager spawns subprocesses for each rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and its result table.

    The Spark checkpoint and the job's tables are all stored under `folder`. Recreating a job on
    the same folder resumes it: an interrupted batch is replayed with the same batch id, which is
    also its commit version, so no row is lost or double-counted.
    """

    stream: DataFrame
    folder: str
    handle_batch: Callable[[DataFrame, int], None]
    table: VersionedTable

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, passing keyword arguments to `DataStreamWriter.trigger`."""

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_stages(batch.sparkSession):
                self.handle_batch(batch, batch_id)

        apply_default_settings(self.stream.sparkSession, STREAM_SETTINGS)
        writer = self.stream.writeStream.outputMode("update").foreachBatch(run_batch)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def create_stateful_session(
    spark: SparkSession, folder: str, n_partitions: int
) -> SparkSession:
    """Create a session for one stream with `n_partitions` state store partitions under `folder`.

    Each partition keeps a database open for the lifetime of the stream, so use far fewer
    partitions than for the shuffles of a large batch.
    """
    session = fork_session(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})
    filesystem, _ = resolve_hadoop_path(spark, folder)
    return apply_default_settings(
        session,
        _MOUNTED_CHECKPOINT_CONF if filesystem.getUri().getScheme() == "file" else {},
    )


def upsert_aggregates(
    aggregates: DataFrame, key: Sequence[str], folder: str
) -> StreamJob:
    """Upsert the groups of a streaming aggregation that change in each batch.

    There is no watermark, so arbitrarily late data still updates its group.
    """
    table = VersionedTable(
        aggregates.sparkSession, f"{folder}/result", aggregates.schema, key
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.commit(batch, batch_id):
            # Force evaluation on replay: Spark saves a batch's state only if its rows are computed.
            batch.write.format("noop").mode("overwrite").save()

    return StreamJob(aggregates, folder, upsert_batch, table)
