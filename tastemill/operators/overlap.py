"""Set overlap join: find the pairs of members that share a minimum number of tokens.

Used for users who share movies, movies that share raters and items that share baskets. A plain
self-join is quadratic in the members of a hot token. However, two members that share `t` tokens
still share one after each defers its `t - 1` most frequent tokens (prefix filtering; Chaudhuri,
Ganti and Kaushik, 2006). Candidate pairs are therefore generated from the remaining tokens, and
deferred tokens are looked up afterwards for the pairs that may share them. The result is exact.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.plans.ordering import top_n_per_group
from tastemill.plans.skew import (
    TILE_COLUMNS,
    TILE_MEMBERS,
    is_home_tile,
    repartition_by_keys,
    suffix_columns,
    aggregate_for_join,
    get_task_count,
    partition_into_tiles,
)
from tastemill.plans.stages import materialize
from tastemill.plans.tasks import run_concurrently

# A token with more members than this is hot. Below it, a self-join is cheaper than a lookup.
HOT_TOKEN_THRESHOLD = 256
# Maximum tokens deferred per member; its other hot tokens go through the tiled self-join.
_MAX_DEFERRED_TOKENS = 32
# A member with more tokens than this is salted, so its pairs are counted across many tasks.
MAX_TOKENS_PER_TASK = 20_000
# Target number of co-occurrences per task, so that its pair aggregation fits in memory.
TASK_MEETINGS = 2_000_000

# Per member: the number of deferred tokens, their bitmask, and the bitmask of all its hot tokens.
_BITMASK_COLUMNS = ["n_aside", "aside_mark", "hot_mark"]


def overlaps(
    rows: DataFrame,
    member: str,
    token: str,
    min_shared: int | Column,
    *,
    by: Sequence[str] = (),
    value: str | None = None,
    sums: Mapping[str, Column] | None = None,
    involving: str | None = None,
    hot_members: int = HOT_TOKEN_THRESHOLD,
    tile_members: int = TILE_MEMBERS,
    task_tokens: int = MAX_TOKENS_PER_TASK,
) -> DataFrame:
    """Return the pairs `member_a < member_b` whose overlap, `n_shared`, is at least `min_shared`.

    Args:
        rows: one row per member and token. Scanned several times, so pass a materialized table.
        min_shared: the minimum number of shared tokens, as an integer or an expression on the
            `by` columns.
        by: columns that partition the rows into independent groups.
        value: a non-null column that `sums` can refer to as `value_a` and `value_b`.
        sums: additional output columns, each the sum of an expression over the shared tokens.
        involving: a boolean column that flags members. Only pairs with a flagged member are
            returned, and that member comes first.
    """
    terms = {"n_shared": F.lit(1), **(sums or {})}
    rows = rows.select(
        *by,
        F.col(member).alias("member"),
        F.col(token).alias("token"),
        (F.col(value) if value else F.lit(0)).alias("value"),
        (F.col(involving) if involving else F.lit(True)).alias("wanted"),
    )
    key = [*by, "token"]
    hot_tokens, skewed_members, n_cooccurrences = _find_hot_keys(
        rows, by, hot_members, task_tokens
    )
    use_prefix_filter = hot_tokens is not None and (
        isinstance(min_shared, Column) or min_shared > 1
    )
    join_rows = rows.withColumns(dict.fromkeys(_BITMASK_COLUMNS, F.lit(0)))
    token_loads = hot_tokens
    if use_prefix_filter:
        hot_tokens = hot_tokens.drop("n_meetings")
        hot_rows, deferred = _defer_hot_tokens(
            rows.join(hot_tokens, key), by, min_shared
        )
        cold_rows = rows.join(hot_tokens, key, "left_anti")
        join_rows, token_loads = _exclude_deferred_tokens(
            hot_rows, cold_rows, deferred, by
        )
    elif hot_tokens is not None:
        join_rows = join_rows.join(hot_tokens, key, "left")
    n_members, n_hot_tokens = F.lit(1), 0
    if hot_tokens is not None:
        n_members = F.coalesce("n_rows", n_members)
        n_hot_tokens = hot_tokens.count()
        n_cooccurrences += token_loads.agg(F.sum("n_meetings")).first()[0] or 0

    n_tasks = math.ceil(n_cooccurrences / TASK_MEETINGS)
    tiles = partition_into_tiles(
        join_rows, key, "member", n_members, tile_members, min_tasks=n_tasks // 8
    )
    use_bitmasks = (
        n_hot_tokens > 1 and not isinstance(min_shared, Column) and min_shared == 2
    )
    n_missed = (
        _max_missed_tokens(use_bitmasks) if use_prefix_filter else F.col("n_aside")
    )
    partner_lists = _partner_lists(tiles.drop("n_rows"), by)
    pairs = _aggregate_cooccurrences(
        partner_lists, skewed_members, by, min_shared, terms, n_missed, n_tasks
    )
    if not use_prefix_filter:
        pairs = pairs.drop("n_missed")
    else:
        pairs = materialize(pairs)
        verified = _add_aside(
            pairs.filter("n_missed > 0"), deferred, hot_rows, by, min_shared, terms
        )
        pairs = pairs.filter("n_missed = 0").drop("n_missed").unionByName(verified)
    return pairs.filter(F.col("n_shared") >= min_shared)


def crowded(rows: DataFrame, key: Sequence[str], limit: int) -> DataFrame:
    """Return the keys with more than `limit` rows, and their `n_rows`."""
    return aggregate_for_join(rows, key, n_rows=F.count("*")).filter(
        F.col("n_rows") > limit
    )


def _find_hot_keys(
    rows: DataFrame, by: Sequence[str], hot_members: int, task_tokens: int
) -> tuple[DataFrame | None, DataFrame | None, float]:
    """Return the hot tokens, the skewed members and the co-occurrence count of all other tokens.

    Both tables are materialized, and an empty table is returned as None.
    """
    token_loads = _estimate_token_loads(rows, by)
    is_hot = F.col("n_rows") > hot_members
    skewed_members = crowded(rows, [*by, "member"], task_tokens)
    cold_loads = (
        token_loads.filter(~is_hot)
        .groupBy("n_rows")
        .agg(F.sum("n_meetings").alias("elsewhere"))
    )
    key_stats = token_loads.filter(is_hot).unionByName(
        skewed_members, allowMissingColumns=True
    )
    key_stats = materialize(key_stats.unionByName(cold_loads, allowMissingColumns=True))
    totals = key_stats.agg(F.count("token"), F.count("member"), F.sum("elsewhere"))
    n_tokens, n_members, n_cooccurrences = totals.first()
    return (
        (
            key_stats.select(*token_loads.columns).dropna(subset="token")
            if n_tokens
            else None
        ),
        (
            key_stats.select(*skewed_members.columns).dropna(subset="member")
            if n_members
            else None
        ),
        n_cooccurrences or 0,
    )


def _estimate_token_loads(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each token's `n_rows`, and `n_meetings`: its estimated pairs with a flagged member."""
    n_rows = F.count("*")
    n_flagged = F.count_if("wanted")
    n_cooccurrences = n_flagged * (n_rows - n_flagged / 2)
    return aggregate_for_join(
        rows, [*by, "token"], n_rows=n_rows, n_meetings=n_cooccurrences
    )


def _defer_hot_tokens(
    hot_rows: DataFrame, by: Sequence[str], min_shared: int | Column
) -> list[DataFrame]:
    """Materialize the hot rows and each member's deferred tokens.

    `aside` holds a member's most frequent tokens, and the cutoff `cut` is the least frequent of
    these. A member with too many hot tokens to rank them all has every bit set in its `hot_mark`.
    """
    order = [F.desc("n_rows"), F.desc("token")]
    top_tokens = top_n_per_group(hot_rows, [*by, "member"], order, _MAX_DEFERRED_TOKENS)
    when_deferred = partial(F.when, F.col("place") < min_shared)
    token_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(token), 64)))")
    deferred = top_tokens.groupBy(*by, "member").agg(
        F.min(when_deferred(F.struct("n_rows", "token"))).alias("cut"),
        F.collect_list(when_deferred(F.struct("token", "value"))).alias("aside"),
        F.count(when_deferred(token_bit)).cast("tinyint").alias("n_aside"),
        F.bit_or(when_deferred(token_bit)).alias("aside_mark"),
        F.bit_or(
            F.when(F.col("place") < _MAX_DEFERRED_TOKENS, token_bit).otherwise(-1)
        ).alias("hot_mark"),
    )
    jobs = [
        partial(materialize, table)
        for table in (hot_rows, deferred.filter("n_aside > 0"))
    ]
    return run_concurrently(hot_rows.sparkSession, *jobs)


def _exclude_deferred_tokens(
    hot_rows: DataFrame, cold_rows: DataFrame, aside: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-deferred rows with `_BITMASK_COLUMNS`, and the remaining hot token loads.

    The loads are materialized.
    """
    member_key = [*by, "member"]
    remaining_hot_rows = hot_rows.join(aside, member_key, "left").filter(
        F.col("cut").isNull() | (F.struct("n_rows", "token") < F.col("cut"))
    )
    token_loads = materialize(_estimate_token_loads(remaining_hot_rows, by))
    join_rows = (
        remaining_hot_rows.drop("n_rows")
        .join(token_loads, [*by, "token"])
        .unionByName(
            cold_rows.join(aside, member_key, "left"), allowMissingColumns=True
        )
        .select(*cold_rows.columns, "n_rows", *_BITMASK_COLUMNS)
        .fillna(0, _BITMASK_COLUMNS)
    )
    return join_rows, token_loads


def _max_missed_tokens(use_bitmasks: bool) -> Column:
    """Return an upper bound on the uncounted tokens shared by a member and its partner at `index`.

    Each such token is deferred by one member and hot for the other, so every bit missing from the
    other's bitmask rules one out. Bitmasks double the size of the partner lists, so they are only
    shuffled when one more token would qualify every candidate pair and counts alone prune little.
    """
    member_stats = {name: F.col(name) for name in _BITMASK_COLUMNS}
    partner_stats = {name: F.get(f"{name}s", "index") for name in _BITMASK_COLUMNS}
    if not use_bitmasks:
        return F.least(member_stats["n_aside"], partner_stats["n_aside"])
    bounds = (
        a["n_aside"]
        - F.bit_count(a["aside_mark"].bitwiseAND(F.bitwise_not(b["hot_mark"])))
        for a, b in [(member_stats, partner_stats), (partner_stats, member_stats)]
    )
    return F.least("n_aside", F.greatest(*bounds))


def _partner_lists(tiles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per member and tile, listing the members that sort after it in that tile.

    Shuffling these lists is much cheaper than shuffling one row per pair.
    """
    tile_window = Window.partitionBy("token", *by, *TILE_COLUMNS).orderBy(
        "wanted", F.desc("member")
    )
    partner_window = tile_window.rowsBetween(Window.unboundedPreceding, -1)
    list_columns = {
        f"{name}s": F.collect_list(name).over(partner_window)
        for name in ("member", "value", *_BITMASK_COLUMNS)
    }
    return (
        tiles.withColumns(list_columns)
        .filter(F.col("wanted") & (F.size("members") > 0))
        .withColumnsRenamed({"member": "member_a", "value": "value_a"})
    )


def _aggregate_cooccurrences(
    partner_lists: DataFrame,
    skewed_members: DataFrame | None,
    by: Sequence[str],
    min_shared: int | Column,
    terms: Mapping[str, Column],
    n_missed: Column,
    n_tasks: int,
) -> DataFrame:
    """Sum the terms per pair, keeping pairs that could reach `min_shared` with `n_missed` more.

    Partner lists are partitioned by member, so most pairs are pruned without ever being shuffled.
    Skewed members are salted, and their partial sums are combined in a second aggregation.
    """
    member_key = [*by, "member_a"]
    pair_key = [*by, "member_a", "member_b"]
    is_candidate = F.col("n_shared") + F.col("n_missed") >= min_shared

    def sum_pair_terms(
        partner_lists: DataFrame, partition_key: Sequence[str]
    ) -> DataFrame:
        return (
            repartition_by_keys(partner_lists, partition_key, n_tasks)
            .select("*", F.posexplode("members").alias("index", "member_b"))
            .filter(is_home_tile("member_a", "member_b"))
            .withColumns({"value_b": F.get("values", "index"), "n_missed": n_missed})
            .groupBy(*partition_key, "member_b", "n_missed")
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        )

    if skewed_members is None:
        return sum_pair_terms(partner_lists, member_key).filter(is_candidate)
    salt = F.pmod(
        F.xxhash64("token"), F.lit(get_task_count(partner_lists.sparkSession))
    )
    salted = partner_lists.join(
        skewed_members.toDF(*member_key, "n_rows"), member_key, "left"
    ).withColumn("salt", F.when(F.col("n_rows").isNotNull(), salt))
    return (
        sum_pair_terms(salted, [*member_key, "salt"])
        .filter(is_candidate | F.col("salt").isNotNull())
        .groupBy(*pair_key, "n_missed")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )


def _add_aside(
    pairs: DataFrame,
    aside: DataFrame,
    hot_rows: DataFrame,
    by: Sequence[str],
    min_shared: int | Column,
    terms: Mapping[str, Column],
) -> DataFrame:
    """Add the shared deferred tokens to each pair's sums.

    The member with the lower cutoff deferred all of them, so they are looked up in the other
    member's rows. Pairs with nothing to look up get hashed dummy join keys to avoid null-key skew.
    """

    def choose_by_cutoff(column_if_a_lower: str, column_if_b_lower: str) -> Column:
        a_has_lower_cutoff = F.col("cut_a") <= F.col("cut_b")
        return F.when(a_has_lower_cutoff, F.col(column_if_a_lower)).when(
            ~a_has_lower_cutoff, F.col(column_if_b_lower)
        )

    deferred_tokens = choose_by_cutoff("aside_a", "aside_b")
    lookups = (
        pairs.join(suffix_columns(aside, "a", by), [*by, "member_a"], "left")
        .join(suffix_columns(aside, "b", by), [*by, "member_b"], "left")
        .filter(
            F.col("n_shared") + F.coalesce(F.array_size(deferred_tokens), F.lit(0))
            >= min_shared
        )
        .withColumn("own", F.explode_outer(deferred_tokens))
        .withColumns(
            {
                "member": choose_by_cutoff("member_b", "member_a"),
                "token": F.col("own.token"),
            }
        )
        .withColumn("member", F.coalesce("member", F.xxhash64("member_a", "member_b")))
    )
    joined = lookups.join(
        hot_rows.select(*by, "member", "token", "value", F.lit(True).alias("shared")),
        [*by, "member", "token"],
        "left",
    ).withColumns(
        {
            "value_a": choose_by_cutoff("own.value", "value"),
            "value_b": choose_by_cutoff("value", "own.value"),
        }
    )
    totals = [
        (F.first(name) + F.sum(F.when(F.col("shared"), term).otherwise(0))).alias(name)
        for name, term in terms.items()
    ]
    return joined.groupBy(*by, "member_a", "member_b").agg(*totals)
