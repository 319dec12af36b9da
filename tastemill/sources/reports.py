"""Text report writers.

A report is a directory of part files, sorted and written in parallel. Concatenate them in file
name order (`cat part-*`) to get the full report; a long line may span several part files.
Writing a report overwrites the output of any previous run.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numbers import full_text, integer_divide, short_text
from tastemill.operators.evaluation import ERROR_BUCKETS
from tastemill.plans.ordering import with_row_numbers
from tastemill.plans.skew import aggregate_for_join, get_task_count
from tastemill.plans.stages import materialize, union_all
from tastemill.sources.filesystem import get_overwrite_writer

# Report headers and line templates.
PREDICTIONS_HEADER = "userID,movieID,rating"
RMSE_LINE = "RMSE = %s"
ELAPSED_LINE = "Elapsed: %.3f seconds"
CLUSTER_HEADER = "cluster:%s"
CLUSTER_FOOTER = "Number of points in this cluster:%d\n"
MISASSIGNED_LINE = "Number of points wrongly assigned:%d"
NO_LABEL = "None"

# List entries written per task, increased if needed to keep part file numbers within five digits.
TASK_ENTRIES = 500_000
_MAX_CHUNKS = 50_000


def write_averages(averages: DataFrame, key: str, path: str) -> None:
    """Write 'key,gender,mean' lines, ordered by key and gender."""
    line = F.concat_ws(",", key, "gender", short_text(F.col("mean_rating")))
    _write(averages, line, [key, "gender"], path)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write a single header, then 'user,movie,prediction' lines ordered by user and movie."""
    header = predictions.sparkSession.range(1).select(
        F.lit(PREDICTIONS_HEADER).alias("header")
    )
    report_df = predictions.unionByName(header, allowMissingColumns=True)
    line = F.concat_ws(",", "user_id", "movie_id", full_text(F.col("prediction")))
    _write(
        report_df,
        F.coalesce("header", line),
        [F.asc_nulls_first("user_id"), "movie_id"],
        path,
    )


def write_error_summary(summary: DataFrame, path: str) -> None:
    """Write one line per error bucket, followed by the RMSE."""
    bucket_lines = [
        F.format_string(f"{label}: %d", name) for name, label in ERROR_BUCKETS.items()
    ]
    lines = F.array(*bucket_lines, F.format_string(RMSE_LINE, full_text(F.col("rmse"))))
    get_overwrite_writer(summary.select(F.explode(lines)), path).text(path)


def write_elapsed(spark: SparkSession, seconds: float, path: str) -> None:
    """Write a single line with the run's elapsed time."""
    line = spark.range(1, numPartitions=1).select(F.lit(ELAPSED_LINE % seconds))
    get_overwrite_writer(line, path).text(path)


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write one line per itemset size, such as '(4, 17), (4, 23)', in numeric order."""
    entries = itemsets.select(F.size("items"), "items", _listed("(%s)", F.col("items")))
    _write_grouped_lines(entries, "", "", path)


def write_betweenness(scores: DataFrame, path: str) -> None:
    """Write '(src,dst,score)' lines, ordered by source and destination."""
    _write(
        scores,
        F.format_string("(%d,%d,%.1f)", "src", "dst", "score"),
        ["src", "dst"],
        path,
    )


def write_communities(members: DataFrame, path: str) -> None:
    """Write one line per community, such as '[7, 42]', ordered by smallest member ID."""
    entries = members.select("community_id", "user_id", F.col("user_id").cast("string"))
    _write_grouped_lines(entries, "[", "]", path)


def write_clusters(
    members: DataFrame, path: str, by: Sequence[str] = ("batch_id",)
) -> None:
    """Write each cluster's points, followed by the number of misassigned points, if any.

    Writes one report per `by` partition (`batch_id=<id>` by default), or a single report if `by`
    is empty.
    """

    def build_section(
        df: DataFrame, cluster_no: Column, position: Column, line: Column
    ) -> DataFrame:
        return df.select(
            *by,
            cluster_no.alias("section"),
            position.alias("position"),
            line.alias("line"),
        )

    label = F.coalesce(F.concat(F.lit("'"), "label", F.lit("'")), F.lit(NO_LABEL))
    point_line = _listed(
        "[%s]", F.array_append(F.transform("features", full_text), label)
    )
    header = F.format_string(
        CLUSTER_HEADER, F.coalesce("cluster_label", F.lit(NO_LABEL))
    )
    footer = F.format_string(CLUSTER_FOOTER, "cluster_size")
    clusters = members.filter(F.col("member_pos") == 0)
    misassigned_counts = (
        members.groupBy(*by)
        .agg(
            F.max("cluster_no").alias("cluster_no"),
            F.count_if("misassigned").alias("n_wrong"),
        )
        .filter(F.col("n_wrong") > 0)
    )
    section_no = F.col("cluster_no")
    sections = [
        build_section(clusters, section_no, F.lit(-1), header),
        build_section(members, section_no, F.col("member_pos"), point_line),
        build_section(clusters, section_no, F.col("cluster_size"), footer),
        build_section(
            misassigned_counts,
            section_no + 1,
            F.lit(0),
            F.format_string(MISASSIGNED_LINE, "n_wrong"),
        ),
    ]
    sort_cols = [*by, "section", "position"]
    lines = (
        union_all(sections)
        .repartitionByRange(get_task_count(members.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*by, "line")
    )
    get_overwrite_writer(lines, path).partitionBy(*by).text(path)


def _listed(template: str, values: Column) -> Column:
    return F.format_string(template, F.array_join(values.cast("array<string>"), ", "))


def _write_grouped_lines(
    entries: DataFrame, prefix: str, suffix: str, path: str
) -> None:
    """Write (group key, sort key, text) rows as one line per group.

    Entries are split into fixed-size chunks with two part files each. The first holds the groups
    that end in the chunk. The second holds the group that continues into the next chunk, if any,
    and is terminated with the entry separator instead of a newline.
    """
    entries = entries.toDF("list", "order", "text")
    n_entries = entries.count()
    chunk_size = max(TASK_ENTRIES, math.ceil(n_entries / _MAX_CHUNKS))
    n_chunks = max(1, math.ceil(n_entries / chunk_size))
    if n_chunks == 1:
        entries = entries.withColumns(
            dict.fromkeys(["stretch", "first", "last"], F.lit(0))
        )
    else:
        entries = with_row_numbers(entries, "position", ["list", "order"])
        entries = materialize(
            entries.withColumn("stretch", integer_divide(F.col("position"), chunk_size))
        )
        chunk_ranges = aggregate_for_join(
            entries, ["list"], first=F.min("stretch"), last=F.max("stretch")
        )
        entries = entries.join(chunk_ranges, "list")
    has_next_chunk = F.col("stretch") < F.col("last")

    def build_fragments(df: DataFrame, fragment_suffix: str) -> DataFrame:
        fragment_prefix = (
            F.when(F.col("stretch") == F.col("first"), prefix)
            .otherwise("")
            .alias("start")
        )
        sorted_texts = F.sort_array(F.collect_list(F.struct("order", "text")))["text"]
        return (
            df.withColumn(
                "part", (2 * F.col("stretch") + has_next_chunk.cast("int")).cast("int")
            )
            .repartitionById(2 * n_chunks - 1, "part")
            .groupBy("part", "list", fragment_prefix)
            .agg(F.array_join(sorted_texts, ", ").alias("texts"))
            .sortWithinPartitions("list")
            .select(F.concat("start", "texts", F.lit(fragment_suffix)))
        )

    final_fragments = build_fragments(entries.filter(~has_next_chunk), suffix)
    if n_chunks == 1:
        get_overwrite_writer(final_fragments, path).text(path)
    else:
        partial_line_writer = get_overwrite_writer(
            build_fragments(entries.filter(has_next_chunk), ""), path
        )
        partial_line_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        partial_line_writer.text(path, lineSep=", ")
        final_fragments.write.mode("append").text(path)


def _write(
    df: DataFrame, line: Column, order: Sequence[str | Column], path: str
) -> None:
    get_overwrite_writer(df.orderBy(*order).select(line), path).text(path)
