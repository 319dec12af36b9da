"""Frequent itemset mining: find every set of items that meets a minimum support.

Results have the columns `items`, sorted ascending, and `support`, the number of baskets containing
them. Thresholds are inclusive, and there is no limit on itemset size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.functions.sampling import in_sample
from tastemill.kernels import itemsets as kernel
from tastemill.operators.baskets import count_baskets
from tastemill.operators.containment import count_support
from tastemill.operators.overlap import overlaps
from tastemill.plans.skew import (
    salted_join,
    repartition_by_keys,
    suffix_columns,
    aggregate_for_join,
)
from tastemill.plans.stages import materialize, union_all
from tastemill.plans.tasks import apply_per_group

# A search branch is narrow if it has at most this many distinct items, which bounds its basket size.
MAX_NARROW_ITEMS = 256
# A narrow branch with at most this many rows is mined in a single task.
MAX_ROWS_PER_TASK = 500_000
# Approximate mining picks a sampling rate that scales the minimum support down to this value.
_TARGET_SAMPLE_SUPPORT = 256


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: int | Column,
    by: Sequence[str] = (),
    task_rows: int = MAX_ROWS_PER_TASK,
    narrow_items: int = MAX_NARROW_ITEMS,
) -> DataFrame:
    """Mine distinct `basket, item` rows, each `by` group independently with its own threshold.

    The search space is partitioned by each itemset's least frequent item. Each branch is a
    conditional database: the baskets containing that item, restricted to the items that are
    frequent together with it. A branch whose size, known from the pair supports, fits in one task
    is mined there. Larger branches are split recursively using joins.
    """
    if isinstance(min_support, int) and min_support < 1:
        raise ValueError(f"the support must be at least 1, not {min_support}")
    prefix: list[str] = []
    branch = [*by, "min_support"]
    rows = baskets.select(
        *by, F.lit(min_support).alias("min_support"), "basket", "item"
    )
    counts, rows = _filter_frequent_items(rows, branch)

    results = []
    while True:
        results.append(
            _prepend_prefix(counts.withColumn("items", F.array("item")), by, prefix)
        )
        pending = aggregate_for_join(
            counts, branch, n_items=F.count("*"), n_rows=F.sum("support")
        )
        pending = pending.filter(F.col("n_items") > 1)
        if by or prefix:
            fits_in_task = (F.col("n_rows") <= task_rows) & (
                F.col("n_items") <= narrow_items
            )
            mined = _mine_branches_in_tasks(
                rows.join(pending.filter(fits_in_task), branch, "left_semi"), branch
            )
            results.append(_prepend_prefix(mined, by, prefix))
            pending = pending.filter(~fits_in_task)
            rows = rows.join(pending, branch, "left_semi")

        max_items = pending.agg(F.max("n_items")).first()[0]
        if max_items is None:
            return union_all(results)
        split_branches = (
            _split_narrow_branches
            if max_items <= narrow_items
            else _split_wide_branches
        )
        prefix.append(f"prefix_{len(prefix)}")
        counts, rows = split_branches(rows, counts, branch, prefix[-1])
        branch = [*branch, prefix[-1]]


def _filter_frequent_items(
    rows: DataFrame, branch: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the supports of each branch's frequent items, and the rows for those items."""
    counts = rows.groupBy(*branch, "item").agg(F.count("*").alias("support"))
    counts = materialize(counts.filter(F.col("support") >= F.col("min_support")))
    return counts, rows.join(counts, [*branch, "item"], "left_semi")


def _mine_branches_in_tasks(rows: DataFrame, branch: Sequence[str]) -> DataFrame:
    output_schema = "items array<bigint>, support bigint"
    return apply_per_group(
        rows,
        branch,
        kernel.combinations,
        ["min_support", "item", "basket"],
        output_schema,
    )


def _prepend_prefix(
    suffixes: DataFrame, by: Sequence[str], prefix: Sequence[str]
) -> DataFrame:
    items = F.sort_array(F.concat(F.array(*prefix), "items"))
    return suffixes.select(*by, items.alias("items"), "support")


def _split_narrow_branches(
    rows: DataFrame, counts: DataFrame, branch: Sequence[str], pivot: str
) -> tuple[DataFrame, DataFrame]:
    """Return the supports and rows of sub-branches keyed by `pivot`, pairing items per basket."""
    support_window = Window.partitionBy("basket", *branch).orderBy(
        F.desc("support"), "item"
    )
    preceding_window = support_window.rowsBetween(Window.unboundedPreceding, -1)
    conditional_baskets = materialize(
        rows.join(counts, [*branch, "item"])
        .withColumn("items", F.collect_list("item").over(preceding_window))
        .filter(F.size("items") > 0)
        .select(*branch, F.col("item").alias(pivot), "basket", "items")
    )
    cooccurrences = conditional_baskets.withColumn("item", F.explode("items")).drop(
        "items"
    )
    return _filter_frequent_items(cooccurrences, [*branch, pivot])


def _split_wide_branches(
    rows: DataFrame, counts: DataFrame, branch: Sequence[str], pivot: str
) -> tuple[DataFrame, DataFrame]:
    """Split branches with baskets of any size: find frequent pairs first, then their baskets."""
    rows = materialize(rows)
    supports = counts.withColumnRenamed("item", "member")
    a_is_rarer = F.col("support_a") <= F.col("support_b")
    pairs = materialize(
        overlaps(rows, "item", "basket", F.col("min_support"), by=branch)
        .join(suffix_columns(supports, "a", branch), [*branch, "member_a"])
        .join(suffix_columns(supports, "b", branch), [*branch, "member_b"])
        .select(
            *branch,
            F.when(a_is_rarer, F.col("member_a"))
            .otherwise(F.col("member_b"))
            .alias(pivot),
            F.when(a_is_rarer, F.col("member_b"))
            .otherwise(F.col("member_a"))
            .alias("item"),
            F.col("n_shared").alias("support"),
        )
    )
    pivot_rows = rows.withColumnRenamed("item", pivot)
    candidate_rows = salted_join(pairs.drop("support"), pivot_rows, [*branch, pivot])
    return pairs, candidate_rows.join(rows, [*branch, "basket", "item"], "left_semi")


def mine_local_itemsets(
    baskets: DataFrame, min_support: int, n_chunks: int
) -> DataFrame:
    """Run the first pass of the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

    Baskets are partitioned into chunks by id, and each chunk is mined with the threshold scaled to
    its share of the baskets. A globally frequent itemset is frequent in at least one chunk. Returns
    `chunk_no, items, local_support, chunk_size`.
    """
    n_baskets = max(count_baskets(baskets), 1)
    chunked = baskets.withColumn("chunk_no", F.pmod("basket", F.lit(n_chunks)))
    sizes = materialize(
        aggregate_for_join(chunked, ["chunk_no"], chunk_size=F.count_distinct("basket"))
    )
    local_threshold = integer_divide(
        F.col("chunk_size") * min_support + n_baskets - 1, n_baskets
    )
    local_itemsets = mine_frequent_itemsets(
        chunked.join(sizes, "chunk_no"), local_threshold, ["chunk_no", "chunk_size"]
    )
    return local_itemsets.select(
        "chunk_no", "items", F.col("support").alias("local_support"), "chunk_size"
    )


def verify_candidates(
    local_itemsets: DataFrame, baskets: DataFrame, min_support: int
) -> DataFrame:
    """Run the second pass: compute each candidate's `n_chunks`, `support` and `is_frequent`."""
    candidates = local_itemsets.groupBy("items").agg(F.count("*").alias("n_chunks"))
    counted = count_support(candidates, baskets)
    return counted.withColumn("is_frequent", F.col("support") >= min_support)


def mine_itemsets_two_pass(
    baskets: DataFrame, min_support: int, n_chunks: int
) -> DataFrame:
    """Compute the same result as `mine_frequent_itemsets` in two passes.

    The number of chunks is capped at half the minimum support, because a local threshold of 1
    would make every subset of every basket a candidate.
    """
    local_itemsets = mine_local_itemsets(
        baskets, min_support, max(1, min(n_chunks, min_support // 2))
    )
    verified = verify_candidates(local_itemsets, baskets, min_support)
    return verified.filter("is_frequent").select("items", "support")


def mine_frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Mine only the frequent itemsets of size two from a materialized table of baskets.

    Infrequent items are pruned before pairs are generated.
    """
    _, rows = _filter_frequent_items(
        baskets.withColumn("min_support", F.lit(min_support)), ["min_support"]
    )
    pairs = overlaps(
        materialize(rows.select("basket", "item")), "item", "basket", min_support
    )
    return pairs.select(F.array("member_a", "member_b"), "n_shared").toDF(
        "items", "support"
    )


def generate_candidates(level: DataFrame) -> DataFrame:
    """Generate the next Apriori candidates (Agrawal and Srikant, 1994).

    These are the (k+1)-itemsets whose k-subsets are all in `level`. Each itemset is joined on its
    subset with the fewest extensions, which avoids a quadratic join when one item is frequent
    together with thousands of others.
    """
    subsets = explode_subsets(level.select("items"))
    extension_counts = aggregate_for_join(
        subsets, ["subset"], n_extensions=F.count("*")
    )
    most_selective_subsets = (
        subsets.join(extension_counts, "subset")
        .groupBy("items")
        .agg(F.min(F.struct("n_extensions", "subset"))["subset"].alias("subset"))
    )
    candidates = (
        repartition_by_keys(most_selective_subsets, ["items"])
        .join(subsets.drop("items"), "subset")
        .filter(F.col("item") > F.array_max("items"))
        .select(F.array_append("items", F.col("item")).alias("items"))
    )
    return (
        explode_subsets(candidates)
        .join(level.select(F.col("items").alias("subset")), "subset", "left_semi")
        .groupBy("items")
        .count()
        .filter(F.col("count") == F.size("items"))
        .select("items")
    )


def with_set_size(itemsets: DataFrame, alias: str) -> DataFrame:
    """Select `items` renamed to `alias`, with its `set_size` and `support`."""
    return itemsets.select(
        F.col("items").alias(alias), F.size("items").alias("set_size"), "support"
    )


def explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Return one row per itemset and `item`, with the remaining items as `subset`."""
    exploded = itemsets.withColumn("item", F.explode("items"))
    return exploded.withColumn("subset", F.array_remove("items", F.col("item")))


def mine_sampled_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Mine a sample of whole baskets and estimate `approx_support` (Toivonen, 1996).

    The sample is sized so that an itemset at the threshold appears in about 256 sampled baskets,
    regardless of input size. An error of half the threshold is then more than six standard
    deviations.
    """
    sampled_support = min(min_support, _TARGET_SAMPLE_SUPPORT)
    sample_rate = sampled_support / min_support
    itemsets = mine_frequent_itemsets(
        baskets.filter(in_sample("basket", sample_rate)), sampled_support
    )
    approx_support = F.round(F.col("support") / sample_rate).cast("bigint")
    return itemsets.select("items", approx_support.alias("approx_support"))
