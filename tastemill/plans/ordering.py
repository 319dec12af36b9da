"""Rankings and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.stages import materialize

SortOrder = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `place`.

    For `n` up to 1000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles at most `n` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def mode_per_group(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's most frequent non-null `value_col`; ties go to the smallest value."""
    counts_df = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    mode = F.min(F.struct(-F.col("count"), F.col(value_col)))[value_col]
    return aggregate_for_join(counts_df, by, **{output_col: mode})


def with_running_sums(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    bucket_expr: Column | None = None,
    **value_exprs: Column,
) -> DataFrame:
    """Add a per-group running sum of each expression, up to and including the current row.

    The sort order is split into buckets that are summed in parallel, and offsets are computed from
    one row of totals per bucket. Pass `bucket_expr` if an expression is available that increases
    with the sort order and yields buckets of bounded size. Otherwise the rows are range-partitioned
    and materialized, so that the sampled range boundaries stay fixed.
    """
    if bucket_expr is None:
        partitioned_df = df.repartitionByRange(*by, *order)
        df = materialize(partitioned_df.withColumn("stretch", F.spark_partition_id()))
    else:
        df = df.withColumn("stretch", bucket_expr)
    keys = [*by, "stretch"]
    start = Window.unboundedPreceding
    offset_window = Window.partitionBy(*by).orderBy("stretch").rowsBetween(start, -1)
    bucket_window = (
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(start, Window.currentRow)
    )

    totals_df = df.groupBy(*keys).agg(
        *(F.sum(expr).alias(n) for n, expr in value_exprs.items())
    )
    offsets = F.struct(
        *(
            F.coalesce(F.sum(n).over(offset_window), F.lit(0)).alias(n)
            for n in value_exprs
        )
    )
    sums = {
        n: F.col("carried")[n] + F.sum(expr).over(bucket_window)
        for n, expr in value_exprs.items()
    }
    return (
        df.join(totals_df.select(*keys, offsets.alias("carried")), keys)
        .withColumns(sums)
        .drop("stretch", "carried")
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order: SortOrder,
    by: Sequence[str] = (),
    bucket_expr: Column | None = None,
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group, in the given order."""
    numbered_df = with_running_sums(
        df, order, by, bucket_expr, **{output_col: F.lit(1)}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) - 1)
