"""Set containment join: find the baskets that contain every item of a set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.plans.ordering import top_n_per_group
from tastemill.plans.skew import salted_join, repartition_by_keys, aggregate_for_join
from tastemill.plans.stages import materialize

# Duplicate sets are detected up to this size. Larger ones match too few baskets to matter.
_COMPARED_ITEMS = 16


def distinct_set_items(candidate_sets: DataFrame) -> DataFrame:
    """Return the distinct, non-null `set_id, item` rows of a table of movie sets."""
    return (
        candidate_sets.select("set_id", F.col("movie_id").alias("item"))
        .dropna()
        .distinct()
    )


def canonical_set_ids(sets: DataFrame) -> DataFrame:
    """Map each `set_id` to its `original`, the smallest id among identical sets."""
    first_items = top_n_per_group(sets, ["set_id"], ["item"], _COMPARED_ITEMS + 1)
    contents = first_items.groupBy("set_id").agg(
        F.struct(
            F.sort_array(F.collect_list("item")),
            F.when(F.count("*") > _COMPARED_ITEMS, F.col("set_id")),
        ).alias("content")
    )
    canonical_ids = aggregate_for_join(contents, ["content"], original=F.min("set_id"))
    return contents.join(canonical_ids, "content").select("set_id", "original")


def find_containing_baskets(
    sets: DataFrame, baskets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a `set_id, basket, set_size` row for each basket that contains all items of a set.

    `sets` has one row per `set_id` and `item`; `baskets` should be materialized. A set is checked
    only against baskets containing its two rarest items, and these candidates are computed once per
    item pair. A popular item therefore costs one lookup per candidate rather than one per basket
    containing it. Before any lookup, a basket's bitmask signature filters out most absent items.
    """
    probe_keys = [*group_cols, "rarest", "second_rarest"]
    basket_item_keys = [*group_cols, "basket", "item"]
    probes = _rarest_items(sets, baskets, group_cols)
    signatures = aggregate_for_join(
        baskets, [*group_cols, "basket"], signature=F.bit_or(_signature_bit("item"))
    )
    baskets_with_signature = baskets.select(*basket_item_keys).join(
        signatures, [*group_cols, "basket"]
    )
    might_contain = F.col("signature").bitwiseAND(F.col("bit")) != 0
    candidate_baskets = materialize(
        repartition_by_keys(
            probes.select(*probe_keys)
            .distinct()
            .withColumn("bit", _signature_bit("second_rarest")),
            probe_keys,
        )
        .join(
            repartition_by_keys(
                baskets_with_signature, basket_item_keys
            ).withColumnRenamed("item", "rarest"),
            [*group_cols, "rarest"],
        )
        .filter(might_contain)
        .withColumn("item", F.col("second_rarest"))
        .join(baskets, basket_item_keys, "left_semi")
        .drop("item", "bit")
    )
    is_probe = F.col("item").isin(F.col("rarest"), F.col("second_rarest"))
    is_small_set = F.col("set_size") <= 2
    items_to_check = sets.join(probes, [*group_cols, "set_id"]).filter(
        F.when(is_small_set, F.col("item") == F.col("rarest")).otherwise(~is_probe)
    )
    output_cols = [*group_cols, "set_id", "basket", "set_size"]
    candidates = salted_join(
        items_to_check.withColumn("bit", _signature_bit("item")),
        candidate_baskets,
        probe_keys,
    )
    verified = (
        candidates.filter(~is_small_set & might_contain)
        .join(baskets, basket_item_keys, "left_semi")
        .groupBy(*output_cols)
        .count()
        .filter(F.col("count") == F.col("set_size") - 2)
    )
    return (
        candidates.filter(is_small_set)
        .select(*output_cols)
        .union(verified.select(*output_cols))
    )


def count_support(
    itemsets: DataFrame, baskets: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the `support` count of each `items` array, or 0 if no basket contains it."""
    itemsets = materialize(
        itemsets.withColumn("set_id", F.monotonically_increasing_id())
    )
    sets = itemsets.select(*group_cols, "set_id", F.explode("items").alias("item"))
    matches = find_containing_baskets(sets, baskets, group_cols)
    support_counts = matches.groupBy("set_id").agg(F.count("*").alias("support"))
    return (
        itemsets.join(support_counts, "set_id", "left")
        .fillna({"support": 0})
        .drop("set_id")
    )


def viewers_of_sets(candidate_sets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the users whose basket contains all movies of a set, with the set and basket sizes."""
    basket_sizes = aggregate_for_join(baskets, ["basket"], basket_size=F.count("*"))
    return (
        find_containing_baskets(distinct_set_items(candidate_sets), baskets)
        .join(basket_sizes, "basket")
        .select("set_id", F.col("basket").alias("user_id"), "set_size", "basket_size")
    )


def _signature_bit(item_col: str) -> Column:
    """Return an item's signature bit. Ids are hashed as strings, so their type width is irrelevant."""
    return F.expr(f"shiftleft(1L, int(pmod(xxhash64(string({item_col})), 64)))")


def _rarest_items(
    sets: DataFrame, baskets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each set's `set_size`, `rarest` and `second_rarest` item (equal for singleton sets)."""
    item_counts = aggregate_for_join(
        baskets, [*group_cols, "item"], n_baskets=F.count("*")
    )
    set_keys = [*group_cols, "set_id"]
    set_items = sets.join(item_counts, [*group_cols, "item"], "left")
    ranked = top_n_per_group(set_items, set_keys, ["n_baskets", "item"], 2)
    rarest = ranked.groupBy(*set_keys).agg(
        F.min_by("item", "place").alias("rarest"),
        F.max_by("item", "place").alias("second_rarest"),
    )
    return materialize(
        rarest.join(aggregate_for_join(sets, set_keys, set_size=F.count("*")), set_keys)
    )
