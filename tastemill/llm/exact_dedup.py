"""Exact deduplication of a growing set of Parquet files, as a stateful stream.

State is keyed by digest, stored in RocksDB and never expires. For each digest it holds the id and
locator (file and row index) of the original, the document that introduced the text. Text is not
stored in the state. When a digest repeats, the texts are fetched by locator and compared byte for
byte, so a hash collision cannot cause different texts to be treated as duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.llm.corpus import unused_column_name
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize, new_stage_path
from tastemill.session import apply_default_settings
from tastemill.sources.versioned import VersionedTable
from tastemill.streaming.job import StreamJob, create_stateful_session

BATCH_BYTES = 256 << 30

_BITMAP_WORDS = 1 << 21
_INPUT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file: string, row: bigint>"
_DECISION_SCHEMA = (
    f"doc_id bigint, digest binary, locator {_LOCATOR_TYPE}, "
    f"original struct<doc_id: bigint, locator: {_LOCATOR_TYPE}>"
)


def sha256(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest."""
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Incrementally deduplicates `source`, a Parquet file or directory, checkpointing to `folder`.

    Files may be added at any time but must not change afterwards. Each micro-batch reads about
    `batch_bytes`. A new deduplicator on the same folder resumes from the checkpoint and processes
    every row exactly once. The first run fixes the number of `state_partitions`, which defaults to
    one per core. State takes about 200 bytes per distinct text.

    Texts are compared as bytes, and null equals the empty string. Rows are identified by locator,
    so repeated rows and rows that share an id are separate documents. A null id ranks lowest, and
    among equal ids the later row ranks higher. Only `doc_id` and `text` are read to detect
    duplicates. An empty source gives empty results. A task needs memory of a few times the size of
    a text.
    """

    spark: SparkSession
    source: str
    folder: str
    batch_bytes: int = BATCH_BYTES
    digest: Callable[[Column], Column] = sha256
    state_partitions: int | None = None

    def job(self) -> StreamJob:
        """Build the streaming job, which can be started with any trigger."""
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        n_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        session = create_stateful_session(
            apply_default_settings(self.spark), self.folder, n_partitions
        )
        reader = session.readStream.schema(_INPUT_SCHEMA)
        # The file source rejects a single file path, but accepts a glob matching a file or directory.
        rows = reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            f"{parent}{slash}{{{name}}}"
        )
        rows = self._identified(rows)
        # Also emit a state key per file, so each micro-batch can tell which files it covers.
        state_keys = F.array(
            F.struct("digest", F.lit(None).cast("string").alias("file")),
            F.struct(F.lit(None).cast("binary").alias("digest"), "locator.file"),
        )
        batch_priority = -F.unix_millis(F.current_timestamp())
        state = (
            rows.select(
                F.inline(state_keys),
                F.struct(batch_priority, "doc_id", "locator").alias("claim"),
            )
            .groupBy("digest", "file")
            .agg(F.count("*").alias("n_seen"), F.max("claim").alias("claim"))
        )
        return StreamJob(state, self.folder, self._decide, self._log())

    def catch_up(self) -> Self:
        """Process all currently available rows, then stop."""
        self.job().catch_up()
        return self

    def decisions(self) -> DataFrame:
        """Return each row's `doc_id`, `digest`, `locator`, `original` and `duplicate` flag.

        Decisions are immutable: the original is the row with the largest id in the first batch that
        contained the text.
        """
        is_duplicate = F.col("locator") != F.col("original.locator")
        return self._log().read().withColumn("duplicate", is_duplicate)

    def groups(self) -> DataFrame:
        """Return decisions with `group_size`, `keep_id` (largest id) and one `kept` row per group."""
        rows = self.decisions()
        groups = aggregate_for_join(
            rows, ["original"], group_size=F.count("*"), keeper=F.max(_row_key())
        )
        keep_cols = {
            "keep_id": F.col("keeper.doc_id"),
            "kept": F.expr("locator = keeper.locator"),
        }
        return rows.join(groups, "original").withColumns(keep_cols).drop("keeper")

    def documents(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        rows = self.spark.read.parquet(self.source)
        join_key = unused_column_name(rows)
        kept_locators = (
            self.groups().filter("kept").select(F.col("locator").alias(join_key))
        )
        return (
            rows.withColumn(join_key, _row_locator(rows))
            .join(kept_locators, join_key, "left_semi")
            .drop(join_key)
        )

    def _decide(self, updates: DataFrame, batch_id: int) -> None:
        """Commit the decisions for a micro-batch, given the state entries it updated.

        Joins run in the caller's session because a stateful stream's would not split skewed keys.
        """
        stage_path = new_stage_path(self.spark)
        log = self._log()
        materialize(updates, stage_path)
        if batch_id in log.versions():
            return
        updates = self.spark.read.schema(updates.schema).parquet(stage_path)
        original = F.struct("claim.doc_id", "claim.locator").alias("original")
        batch_rows = self._identified(self._files(updates.select("file").dropna()))
        rows = materialize(
            batch_rows.join(updates.select("digest", "n_seen", original), "digest")
        )

        candidates = rows.filter("n_seen > 1 AND locator != original.locator").select(
            "digest", "locator"
        )
        originals = updates.filter("n_seen > 1 AND file IS NULL").select(
            "digest", "claim.locator"
        )
        contents = (
            self._with_content(candidates.union(originals))
            .select("digest", "content")
            .distinct()
        )
        collisions = materialize(contents.groupBy("digest").count().filter("count > 1"))
        if not collisions.isEmpty():
            colliding = (
                df.join(collisions, "digest", "left_semi") for df in (rows, log.read())
            )
            non_colliding = rows.join(collisions, "digest", "left_anti").drop("n_seen")
            rows = non_colliding.unionByName(self._told_apart(*colliding))
        log.commit(rows, batch_id)

    def _told_apart(self, rows: DataFrame, prior_decisions: DataFrame) -> DataFrame:
        """Resolve hash collisions by matching rows to their originals on content."""
        known_originals = prior_decisions.select(
            "digest", "original.*", F.lit(True).alias("is_known")
        ).distinct()
        new_rows = rows.select(
            "digest", "doc_id", "locator", F.lit(False).alias("is_known")
        )
        texts = self._with_content(known_originals.union(new_rows))
        original = F.max(F.struct("is_known", _row_key().alias("identity"))).identity
        originals = aggregate_for_join(texts, ["content"], original=original)
        return (
            texts.filter("NOT is_known")
            .join(originals, "content")
            .drop("content", "is_known")
        )

    def _with_content(self, locators: DataFrame) -> DataFrame:
        """Look up each `locator` in the source and add its `content`.

        Only the referenced files are read. A broadcast bitmap of bounded size filters out nearly
        all other rows in those files before the shuffle.
        """
        locators = materialize(locators)
        word_idx = F.pmod(
            F.expr("xxhash64(locator.file, locator.row div 64)"), F.lit(_BITMAP_WORDS)
        )
        bit_mask = F.expr("shiftleft(1L, int(locator.row % 64))")
        bitmap = locators.groupBy(word_idx.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        rows = self._files(locators.select("locator.file").distinct())
        rows = rows.select(_row_locator(rows), _text_bytes().alias("content"))
        in_bitmap = (word_idx == F.col("word")) & (
            bit_mask.bitwiseAND(F.col("bits")) != 0
        )
        return rows.join(F.broadcast(bitmap), in_bitmap, "left_semi").join(
            locators, "locator"
        )

    def _files(self, paths: DataFrame) -> DataFrame:
        rows = self.spark.read.schema(_INPUT_SCHEMA).parquet(self.source)
        return rows.filter(
            F.col("_metadata.file_path").isin([row.file for row in paths.collect()])
        )

    def _identified(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            "doc_id", self.digest(_text_bytes()).alias("digest"), _row_locator(rows)
        )

    def _log(self) -> VersionedTable:
        schema = StructType.fromDDL(_DECISION_SCHEMA)
        return VersionedTable(
            self.spark, f"{self.folder}/decisions", schema, compacts=False
        )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _row_key() -> Column:
    return F.struct("doc_id", "locator")


def _row_locator(rows: DataFrame) -> Column:
    metadata = rows.metadataColumn("_metadata")
    return F.struct(
        metadata.file_path.alias("file"), metadata.row_index.alias("row")
    ).alias("locator")
