"""Parse and validate raw text input into typed rows.

Text is represented as `file_name, line_no, line` rows, whether it comes from files or from a
table, so that every rejected line can be traced back to its source file and line number.
"""

from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.plans.ordering import with_row_numbers
from tastemill.plans.stages import materialize
from tastemill.sources.layouts import Layout, trimmed

LINEAGE_COLUMNS = ["file_name", "line_no"]
OK = "ok"
BLANK = "blank"
MISSING_FIELD = "missing_field"

# Large files are numbered in chunks of this many lines, with one task per chunk.
LINES_PER_CHUNK = 1_000_000

_BYTE_ORDER_MARK = "\ufeff"


class RejectedLineError(ValueError):
    """Raised when a strict read encounters a line that does not match its layout."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, glob pattern or directory tree, numbered from 1 within each file.

    Large files are read in parallel splits. Carriage returns and byte order marks are preserved.
    """
    bom_files = materialize(_find_files_with_bom(spark, path))
    lines = _with_line_numbers(_read_splits(spark, path)).join(
        bom_files, LINEAGE_COLUMNS, "left"
    )
    return lines.select(*LINEAGE_COLUMNS, F.concat_ws("", "mark", "line").alias("line"))


def read_rows(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read text files as typed rows, raising if any line does not match `layout`.

    Byte order marks are ignored. The text is validated in one pass and then parsed directly from
    the source files. Line numbers are computed only if the layout has a counter column, or to
    report an error.
    """
    lines = _read_splits(spark, path).withColumn(
        "line", F.ltrim("line", F.lit(_BYTE_ORDER_MARK))
    )
    if not layout.counter:
        data_lines = lines.filter(trimmed(F.col("line")) != "")
        if layout.has_header:
            first_splits = lines.filter(F.col("split_start") == 0).groupBy("file_name")
            headers = materialize(
                first_splits.agg(F.min_by("line", "read_order").alias("line"))
            )
            data_lines = data_lines.join(headers, ["file_name", "line"], "left_anti")
        parsed = _parse_with_status(data_lines.select("line"), layout)
        if parsed.agg(F.count_if(F.col("status") != OK)).first()[0] == 0:
            return parsed.select(*layout.columns)
    validated = materialize(validate(_with_line_numbers(lines), layout))
    raise_if_rejected(rejected(validated))
    return get_valid_rows(validated, layout)


def validate(lines: DataFrame, layout: Layout) -> DataFrame:
    """Drop header lines, then add a `status` and the layout's typed fields to each line.

    The status is 'blank', 'missing_field', the error code of the first invalid field, or 'ok'.
    The raw `line` is set to null when the status is 'ok'. A header is a file's first line, or any
    later line equal to it. Layouts without a header also support streaming DataFrames.
    """
    if layout.has_header:
        headers = materialize(
            lines.filter(F.col("line_no") == 1).select("file_name", "line")
        )
        lines = lines.join(headers, ["file_name", "line"], "left_anti")
    parsed = _parse_with_status(lines.select(*LINEAGE_COLUMNS, "line"), layout)
    return parsed.withColumn("line", F.when(F.col("status") != OK, F.col("line")))


def get_valid_rows(validated: DataFrame, layout: Layout) -> DataFrame:
    """Return the typed rows with status 'ok', including their lineage columns."""
    valid_rows = validated.filter(F.col("status") == OK)
    if layout.counter:
        chunk_id = integer_divide(F.col("line_no"), LINES_PER_CHUNK)
        valid_rows = with_row_numbers(
            valid_rows, layout.counter, ["line_no"], ["file_name"], chunk_id
        )
    return valid_rows.select(*LINEAGE_COLUMNS, *layout.columns)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their lineage columns and status."""
    return validated.filter(~F.col("status").isin(OK, BLANK)).select(
        *LINEAGE_COLUMNS, "status", "line"
    )


def raise_if_rejected(rejected_lines: DataFrame) -> None:
    """Raise `RejectedLineError` for the first rejected line, if any."""
    first = rejected_lines.orderBy(*LINEAGE_COLUMNS).first()
    if first is not None:
        raise RejectedLineError(
            f"{first.file_name}, line {first.line_no}: {first.status}"
        )


def _read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their split metadata. Spark strips each file's leading byte order mark."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )


def _find_files_with_bom(spark: SparkSession, path: str) -> DataFrame:
    """Return the first line's lineage and `mark` for each file starting with a byte order mark.

    With the BOM as the line separator, such a file starts with an empty line. The reader skips
    lines over the length limit, so a whole file is never loaded into memory.
    """
    max_line_length = len(_BYTE_ORDER_MARK.encode()) + 1
    return (
        spark.read.option(
            "mapreduce.input.linerecordreader.line.maxlength", max_line_length
        )
        .text(path, lineSep=_BYTE_ORDER_MARK, recursiveFileLookup=True)
        .filter((F.col("_metadata.file_block_start") == 0) & (F.col("value") == ""))
        .select(
            F.col("_metadata.file_path"),
            F.lit(1).cast("bigint"),
            F.lit(_BYTE_ORDER_MARK),
        )
        .toDF(*LINEAGE_COLUMNS, "mark")
        .distinct()
    )


def _with_line_numbers(splits: DataFrame) -> DataFrame:
    lines = with_row_numbers(
        materialize(splits),
        "line_no",
        ["read_order"],
        ["file_name"],
        F.col("split_start"),
    )
    return lines.select("file_name", (F.col("line_no") + 1).alias("line_no"), "line")


def _parse_with_status(lines: DataFrame, layout: Layout) -> DataFrame:
    content = F.regexp_replace("line", r"\r\z", "")
    tokenized = lines.withColumn("parts", F.split(content, layout.separator))
    parts = (F.get("parts", position) for position in count())
    values = [
        field.parse(*islice(parts, field.width)).alias(field.name)
        for field in layout.fields
    ]
    n_required = sum(field.width for field in layout.fields if field.required)
    status = F.when(trimmed(F.col("line")) == "", BLANK)
    status = status.when(F.size("parts") < n_required, MISSING_FIELD)
    for field in layout.fields:
        if field.fault:
            status = status.when(F.col(field.name).isNull(), field.fault)
    # Use a generator to stop Catalyst from inlining the parsing into every downstream filter.
    parsed = tokenized.select("*", F.inline(F.array(F.struct(*values))))
    return parsed.withColumn("status", status.otherwise(OK)).drop("parts")
