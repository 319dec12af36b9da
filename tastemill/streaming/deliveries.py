"""Streaming ingestion of raw rating lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.plans.stages import materialize
from tastemill.plans.tasks import run_concurrently
from tastemill.sources import text
from tastemill.sources.layouts import RATINGS_DAT
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.job import StreamJob

_STATUSES = (text.BLANK, text.OK, text.MISSING_FIELD, "bad_id", "bad_rating")


def ingest_ratings(lines: DataFrame, folder: str) -> StreamJob:
    """Append '::'-delimited rating lines to the ratings table, quarantining invalid lines.

    The job's result is an audit table of status counts per file. Use `open_ingestion_tables` to
    open the ratings and quarantine tables.
    """
    spark = lines.sparkSession
    validated = text.validate(lines, RATINGS_DAT)
    ratings_table, quarantine_table = open_ingestion_tables(spark, folder)
    audit_table = VersionedTable(
        spark,
        f"{folder}/result",
        _count_statuses_by_file(validated).schema,
        ["file_name"],
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        batch_counts = materialize(_count_statuses_by_file(batch))
        previous_counts = audit_table.read(before=batch_id, among=batch_counts)
        sums = [F.sum(name).alias(name) for name in batch_counts.columns[1:]]
        run_concurrently(
            spark,
            partial(
                ratings_table.commit, text.get_valid_rows(batch, RATINGS_DAT), batch_id
            ),
            partial(quarantine_table.commit, text.rejected(batch), batch_id),
            partial(
                audit_table.commit,
                batch_counts.union(previous_counts).groupBy("file_name").agg(*sums),
                batch_id,
            ),
        )

    return StreamJob(validated, folder, ingest_batch, audit_table)


def open_ingestion_tables(
    spark: SparkSession, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    """Return the ratings and quarantine tables that `ingest_ratings` writes to."""

    def open_table(name: str, columns_ddl: str) -> VersionedTable:
        schema = StructType.fromDDL(f"file_name string, line_no bigint, {columns_ddl}")
        return VersionedTable(spark, f"{folder}/{name}", schema, compacts=False)

    return open_table("ratings", SCHEMAS["ratings"]), open_table(
        "quarantine", "status string, line string"
    )


def _count_statuses_by_file(validated: DataFrame) -> DataFrame:
    return validated.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in _STATUSES
        ),
    )
