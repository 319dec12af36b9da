"""Analyses derived from a complete, materialized table of frequent itemsets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import round_for_comparison
from tastemill.operators.baskets import has_gender, relative_support
from tastemill.operators.containment import find_containing_baskets, count_support
from tastemill.operators.itemsets import mine_frequent_itemsets, explode_subsets
from tastemill.plans.skew import salted_join
from tastemill.plans.stages import materialize


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support; `is_maximal` if no superset is frequent.

    Support never increases as a set grows, so only supersets with one more item need checking.
    """
    superset_supports = (
        explode_subsets(itemsets)
        .groupBy(F.col("subset").alias("items"))
        .agg(F.max("support").alias("extended_support"))
    )
    return (
        itemsets.join(superset_supports, "items", "left")
        .filter(~F.col("support").eqNullSafe(F.col("extended_support")))
        .select(
            "items", "support", F.col("extended_support").isNull().alias("is_maximal")
        )
    )


def generate_association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate association rules from an `antecedent` itemset to a single `consequent` item."""
    antecedents = itemsets.select(
        F.col("items").alias("subset"), F.col("support").alias("n_if")
    )
    consequents = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("item"), F.col("support").alias("n_then")
    )
    confidence = F.col("support") / F.col("n_if")
    return (
        explode_subsets(itemsets.filter(F.size("items") > 1))
        .join(antecedents, "subset")
        .filter(confidence >= min_confidence)
        .join(consequents, "item")
        .select(
            F.col("subset").alias("antecedent"),
            F.col("item").alias("consequent"),
            "support",
            confidence.alias("confidence"),
            (confidence * n_baskets / F.col("n_then")).alias("lift"),
        )
    )


def apply_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Recommend items for each basket in a materialized table, with the best rule for each item.

    Returns `basket, item, place, n_rules, antecedent, confidence, lift`. The best rule has the
    highest confidence, with ties broken by antecedent length and then lexicographic order. Each
    distinct antecedent is matched only once.
    """
    rules = materialize(rules)
    antecedents = rules.select("antecedent").distinct()
    antecedents = materialize(
        antecedents.withColumn("set_id", F.monotonically_increasing_id())
    )
    antecedent_items = antecedents.select(
        "set_id", F.explode("antecedent").alias("item")
    )
    matching_baskets = materialize(
        find_containing_baskets(antecedent_items, baskets).select("set_id", "basket")
    )
    rule_columns = ["antecedent", "confidence", "lift"]
    rule_sort_key = F.struct(
        -round_for_comparison("confidence"), F.size("antecedent"), *rule_columns
    )
    rank_window = Window.partitionBy("basket").orderBy(
        round_for_comparison("best.confidence").desc(), "item"
    )
    return (
        salted_join(rules.join(antecedents, "antecedent"), matching_baskets, ["set_id"])
        .withColumnRenamed("consequent", "item")
        .join(baskets, ["basket", "item"], "left_anti")
        .groupBy("basket", "item")
        .agg(F.count("*").alias("n_rules"), F.min(rule_sort_key).alias("best"))
        .withColumn("place", F.row_number().over(rank_window))
        .select(
            "basket",
            "item",
            "place",
            "n_rules",
            *(f"best.{name}" for name in rule_columns),
        )
    )


def sweep_support_thresholds(
    itemsets: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count itemsets (`n_sets`) and distinct items (`n_items`) per `min_support` and `set_size`."""
    return (
        itemsets.withColumn("min_support", F.explode(F.lit(list(thresholds))))
        .filter(F.col("support") >= F.col("min_support"))
        .select("min_support", F.size("items").alias("set_size"), F.posexplode("items"))
        .groupBy("min_support", "set_size")
        .agg(
            F.count_if(F.col("pos") == 0).alias("n_sets"),
            F.count_distinct("col").alias("n_items"),
        )
    )


def compare_audiences(
    baskets: DataFrame, viewers: DataFrame, audiences: Mapping[str, str]
) -> DataFrame:
    """Find the itemsets that meet the relative support threshold in either of two audiences.

    `audiences` maps each audience name to its gender code. Returns `items`, an exact
    `<audience>_support` for both, and `frequent_in`, which is an audience name or 'both'. A viewer
    whose gender contains both codes counts in both audiences.
    """
    audience_names = F.array(
        *(F.when(has_gender(code), name) for name, code in audiences.items())
    )
    members = viewers.select(
        F.col("user_id").alias("basket"),
        F.explode(F.array_compact(audience_names)).alias("audience"),
    )
    baskets = materialize(baskets.join(members, "basket"))
    audience_sizes = dict(
        baskets.groupBy("audience").agg(F.count_distinct("basket")).collect()
    )
    thresholds = [relative_support(audience_sizes.get(name, 0)) for name in audiences]
    threshold = F.map_from_arrays(F.lit(list(audiences)), F.lit(thresholds))[
        F.col("audience")
    ]

    frequent = materialize(mine_frequent_itemsets(baskets, threshold, ["audience"]))
    infrequent = (
        frequent.groupBy("items")
        .agg(
            F.array_except(F.lit(list(audiences)), F.collect_list("audience")).alias(
                "others"
            )
        )
        .select(F.explode("others").alias("audience"), "items")
    )
    supports = frequent.unionByName(count_support(infrequent, baskets, ["audience"]))
    frequent_audience = F.when(F.col("support") >= threshold, F.col("audience"))
    return supports.groupBy("items").agg(
        *(
            F.max(F.when(F.col("audience") == name, F.col("support"))).alias(
                f"{name}_support"
            )
            for name in audiences
        ),
        F.when(F.count(frequent_audience) > 1, "both")
        .otherwise(F.max(frequent_audience))
        .alias("frequent_in"),
    )
