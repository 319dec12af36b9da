"""Nearest-centroid classification of streaming points."""

from pyspark.sql import DataFrame

from tastemill.operators.points import LabelCentroids
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.job import StreamJob


def assign_nearest_centroid(
    points: DataFrame, centroids: LabelCentroids, folder: str
) -> StreamJob:
    """Append each point's nearest-centroid label and whether it matches the recorded label."""
    schema = centroids.assign(points).schema
    table = VersionedTable(
        points.sparkSession, f"{folder}/result", schema, compacts=False
    )

    def classify_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(centroids.assign(batch), batch_id)

    return StreamJob(points, folder, classify_batch, table)
