"""Sample a corpus to target source weights, where a document may belong to several sources.

Documents with the same set of sources form a pool. A min-cost flow determines how many words each
pool allocates to each source. Each pool's documents are then put in a seeded random order, repeated
for each pass, and its sources are assigned consecutive word ranges of that sequence. Near the
cutoff, documents are selected by best fit, so that one long document cannot push the pool far from
its allocation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import integer_divide
from tastemill.llm import flow
from tastemill.llm.corpus import (
    WORD_PATTERN,
    document_key,
    draw,
    checkpoint_stage,
    sanitize_text,
    resample_rows,
)
from tastemill.llm.union_find import components
from tastemill.plans.ordering import with_row_numbers, with_running_sums
from tastemill.plans.skew import aggregate_for_join
from tastemill.plans.tasks import apply_per_group

# Number of documents on either side of a pool's cutoff that are selected by size, not position.
_MAX_BEST_FIT_DOCS = 32


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    `quotas` has `source, source_size, weight, target` for every source. `selection` has a row for
    every input row: its `doc_id`, `sources` and `size`, the number of `copies` and of words
    `taken`, and the source that each copy is `credited` to.
    """

    quotas: DataFrame
    selection: DataFrame
    _docs: DataFrame
    _key: Column

    def documents(self) -> DataFrame:
        """Return each input row once per selected copy, with its columns unchanged."""
        totals = [F.count("*").alias("n_rows"), F.sum("copies").alias("copies")]
        return resample_rows(
            self._docs, self._key, self.selection.groupBy("key").agg(*totals)
        )


def plan_mix(
    docs: DataFrame,
    sources: Column,
    weights: DataFrame,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 1,
) -> MixPlan:
    """Allocate `budget` times the word count of `docs` to sources, given `source, weight` rows.

    `sources` is an array column of each document's sources. Each target is capped at `max_passes`
    times its source's size, and the excess is redistributed by weight. No document is selected more
    than `max_passes` times, so if sources overlap too much to meet all targets, their total
    allocation is maximized instead. Documents are never split, so a source can deviate from its
    allocation by about one document per pool.

    Null is treated as a regular source. A source without a positive weight gets no allocation, and
    multiple weights for a source are summed. A document with no sources, or with null or blank
    text, is never selected. Duplicate rows count separately. Other columns are ignored, and empty
    input produces an empty mix. The result is deterministic for a given seed.
    """
    if budget < 0 or max_passes < 1:
        raise ValueError(
            "budget must not be negative, and max_passes must be at least 1"
        )
    sources = F.sort_array(F.array_distinct(F.coalesce(sources, F.array())))
    pool = F.xxhash64(F.transform(sources, lambda source: F.xxhash64(source)))
    key = F.struct(document_key().alias("document"), pool.alias("pool"))
    size = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = checkpoint_stage(
        docs.select(key, pool, sources, size).toDF("key", "pool", "sources", "size")
    )

    pools = checkpoint_stage(
        doc_sizes.groupBy("pool", "sources").agg(F.sum("size").alias("pool_size"))
    )
    edges = pools.select("pool", "pool_size", F.explode("sources").alias("source"))
    n_words = budget * (pools.agg(F.sum("pool_size")).first()[0] or 0)
    quotas = _compute_quotas(edges, weights, n_words, max_passes)
    return MixPlan(
        quotas,
        _select_documents(
            doc_sizes, _allocate_pool_words(edges, quotas, max_passes), seed
        ),
        docs,
        key,
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source, weight` rows, assigning `cycle` round-robin by code point, null last."""
    ranked = with_row_numbers(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(w) for w in cycle])[(F.col("place") % len(cycle)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _compute_quotas(
    edges: DataFrame, weights: DataFrame, n_words: float, max_passes: int
) -> DataFrame:
    """Compute targets by water filling: `level` words per unit of weight, up to a source's cap."""
    combined = edges.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    totals = [F.sum("pool_size").alias("source_size"), F.sum("weight").alias("weight")]
    sources = checkpoint_stage(combined.groupBy("source").agg(*totals).fillna(0))
    cap = F.col("source_size") * max_passes
    weight = F.col("weight").cast("double")

    # Every candidate set of capped sources but the right one underestimates the level, so take max.
    weighted = sources.filter(weight > 0)
    total_cap = weighted.agg(F.sum(cap)).first()[0] or 0
    by_cap_ratio_desc = [(cap / weight).desc(), "source"]
    running_sums = with_running_sums(
        weighted, by_cap_ratio_desc, open_weight=weight, open_ceilings=cap
    )
    candidate_level = (n_words - (total_cap - F.col("open_ceilings"))) / F.col(
        "open_weight"
    )
    level = running_sums.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(cap, level * F.greatest(weight, F.lit(0.0)))
    )


def _allocate_pool_words(
    edges: DataFrame, quotas: DataFrame, max_passes: int
) -> DataFrame:
    """Return `pool, pool_size, source, words`, solving overlapping sources together in one task.

    A task holds one row per (pool, source) edge of its flow network, regardless of document count.
    """
    node_id = F.xxhash64("source").alias("id")
    demands = quotas.select(node_id, F.round("target").cast("bigint").alias("quota"))
    edges = checkpoint_stage(edges.select("*", node_id).join(demands, "id"))
    min_node_id = F.min("id").over(Window.partitionBy("pool"))
    overlaps = checkpoint_stage(
        edges.select(min_node_id, "id").toDF("src", "dst").filter("src != dst")
    )
    networks = edges.join(components(overlaps), "id", "left")
    flows = apply_per_group(
        networks.withColumn("root", F.coalesce("root", "id")),
        ["root"],
        partial(flow.route, max_passes=max_passes),
        ["pool", "pool_size", "id", "quota"],
        "pool bigint, id bigint, words bigint",
    )
    return edges.join(flows.filter("words > 0"), ["pool", "id"])


def _select_documents(
    doc_sizes: DataFrame, allocations: DataFrame, seed: int
) -> DataFrame:
    """Select document copies, crediting each to the source whose word range holds its midpoint."""
    range_end = F.sum("words").over(Window.partitionBy("pool").orderBy("id"))
    ranges = F.sort_array(F.collect_list(F.struct("reach", "source")))
    pool_ranges = aggregate_for_join(
        allocations.withColumn("reach", range_end),
        ["pool", "pool_size"],
        stretches=ranges,
    )
    n_words = F.array_max("stretches.reach")
    pass_columns = {
        "laps": integer_divide(n_words, F.col("pool_size")),
        "rest": n_words % F.col("pool_size"),
    }
    randomized = doc_sizes.withColumn("draw", draw(seed, "key"))
    ranked = with_running_sums(
        randomized, ["draw", "key"], ["pool"], end=F.col("size"), place=F.lit(1)
    )
    ranked = checkpoint_stage(
        ranked.join(
            checkpoint_stage(pool_ranges.withColumns(pass_columns)), "pool", "left"
        )
    )

    in_partial_pass = F.expr("place < first_place OR array_contains(picked, place)")
    copies = F.zeroifnull(
        F.when(F.col("size") > 0, F.col("laps") + in_partial_pass.cast("int"))
    )

    def get_credited_source(_: Column, pass_index: Column) -> Column:
        midpoint = F.col("end") - F.col("size") / 2 + pass_index * F.col("pool_size")
        return F.filter(
            "stretches", lambda r: r.reach > F.least(midpoint, n_words - 1)
        )[0].source

    return (
        ranked.join(_fit_partial_passes(ranked), "pool", "left")
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumn(
            "credited",
            F.transform(
                F.array_repeat("size", copies.cast("int")), get_credited_source
            ),
        )
        .select(
            "key",
            "key.document.doc_id",
            "sources",
            "size",
            "copies",
            "taken",
            "credited",
        )
    )


def _fit_partial_passes(ranked: DataFrame) -> DataFrame:
    """Return the positions `picked` for each pool's final partial pass, from `first_place` onward.

    Greedily selects the longest documents that fit, then one more if that reduces the error.
    """
    cutoffs = ranked.filter("rest BETWEEN end - size AND end - 1")
    cutoffs = cutoffs.selectExpr("pool", "place AS border")
    candidates = ranked.join(cutoffs, "pool").filter(
        F.expr("abs(place - border)") <= _MAX_BEST_FIT_DOCS
    )

    def add_if_fits(acc: Column, doc: Column) -> Column:
        appended = acc.withField("picked", F.array_append(acc.picked, doc.place))
        updated = appended.withField("room", acc.room - doc.size)
        return F.when(doc.size <= acc.room, updated).otherwise(
            acc.withField("passed", doc)
        )

    def finish(acc: Column) -> Column:
        with_last_skipped = F.array_append(acc.picked, acc.passed.place)
        return F.when(acc.passed.size < 2 * acc.room, with_last_skipped).otherwise(
            acc.picked
        )

    initial = F.struct(
        F.expr("max(rest - end + size) AS room"),
        F.array().cast("array<bigint>").alias("picked"),
        F.lit(None).cast("struct<size: bigint, place: bigint>").alias("passed"),
    )
    longest_first = F.sort_array(F.collect_list(F.struct("size", "place")), asc=False)
    picked = F.aggregate(longest_first, initial, add_if_fits, finish)
    return aggregate_for_join(
        candidates, ["pool"], first_place=F.min("place"), picked=picked
    )
