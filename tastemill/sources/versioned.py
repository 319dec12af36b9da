"""A versioned Parquet table that supports appends and upserts and stays readable during writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tastemill.sources.filesystem import create_marker, glob_paths, get_overwrite_writer

# Write a snapshot after this many commits to limit the number of folders a read has to merge.
COMPACT_EVERY = 50

_COMMIT_MARKER = "_COMMITTED"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_SEED = "seed"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table stored as one subfolder per commit.

    A commit writes only its own rows and becomes visible once its marker file exists, so an
    interrupted write leaves the previous state intact. With a `key`, reads return the latest row
    per key; without one, the table is append-only. If `compacts` is set, snapshots are written
    periodically. Nothing is ever deleted: folders older than the last two snapshots are no longer
    needed and may be removed by a retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    compacts: bool = True

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at `path` with its latest commit's schema and key, or return None."""
        markers = glob_paths(spark, f"{path}/{_CHANGES}/*/{_COMMIT_MARKER}")
        if not markers:
            return None
        *fields, version_field = spark.read.parquet(
            markers[-1].removesuffix(_COMMIT_MARKER)
        ).schema
        return cls(spark, path, StructType(fields), version_field.metadata["key"])

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return self._committed(_CHANGES)

    def commit(self, df: DataFrame, version: int | None = None) -> bool:
        """Commit `df` as `version`, which defaults to the next version.

        `df` must have at most one row per key. Returns False without writing if the version is
        already committed.
        """
        versions = self.versions()
        if version in versions:
            return False
        if version is None:
            version = max(versions, default=-1) + 1
        self._write(df, _CHANGES, version)
        if self.compacts and (version + 1) % COMPACT_EVERY == 0:
            self.compact()
        return True

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows that precede the first version, unless already seeded."""
        if not self._committed(_SEED):
            self._write(df, _SEED, -1)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to version `before`.

        If a materialized DataFrame `among` is given, rows are filtered to its keys before their
        versions are merged.
        """
        versions = [v for v in self.versions() if before is None or v < before]
        base_version = max(
            set(versions).intersection(self._committed(_SNAPSHOT)), default=-1
        )
        folders = [
            self._folder(_CHANGES, version)
            for version in versions
            if version > base_version
        ]
        if base_version >= 0:
            folders.append(self._folder(_SNAPSHOT, base_version))
        elif self._committed(_SEED):
            folders.append(self._folder(_SEED, base_version))

        columns = self.schema.names
        df = self._read(*folders)
        if among is not None:
            df = df.join(among.select(*self.key), list(self.key), "left_semi")
        if self.key and len(folders) > 1:
            latest_values = [
                F.max_by(c, "version").alias(c) for c in columns if c not in self.key
            ]
            df = df.groupBy(*self.key).agg(*latest_values)
        return df.select(*columns)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a single committed version."""
        return self._read(self._folder(_CHANGES, version)).drop("version")

    def compact(self) -> None:
        """Write the current state as a snapshot that subsequent reads start from."""
        versions = self.versions()
        if versions and versions[-1] not in self._committed(_SNAPSHOT):
            self._write(self.read(), _SNAPSHOT, versions[-1])

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/{version:012d}"

    def _committed(self, kind: str) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/{kind}/*/{_COMMIT_MARKER}")
        return [int(marker.split("/")[-2]) for marker in markers]

    def _read(self, *folders: str) -> DataFrame:
        storage_schema = StructType([*self.schema, StructField("version", LongType())])
        return self.spark.read.schema(storage_schema).parquet(*folders)

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        folder = self._folder(kind, version)
        version_col = (
            F.lit(version)
            .cast("bigint")
            .alias("version", metadata={"key": list(self.key)})
        )
        get_overwrite_writer(
            df.select(*self.schema.names, version_col), folder
        ).parquet(folder)
        create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")
