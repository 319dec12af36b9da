"""Join and partitioning helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TILE_COLUMNS = ["n_blocks", "low_block", "high_block"]
TILE_MEMBERS = 512


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that should use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> DataFrame:
    """Hash-partition rows that are far more expensive to process than their size suggests.

    Adaptive query execution (AQE) coalesces partitions by size; an explicit count prevents that.
    """
    return df.repartition(max(get_task_count(df.sparkSession), min_tasks), *keys)


def repartition_round_robin(
    df: DataFrame, index: Column, min_tasks: int = 1
) -> DataFrame:
    """Partition by a new `task` column that assigns consecutive `index` values to different tasks.

    Hash partitioning could put several of a few expensive work items in the same task.
    """
    n_tasks = max(get_task_count(df.sparkSession), min_tasks)
    task_id = F.pmod(index, F.lit(n_tasks)).cast("int")
    return df.withColumn("task", task_id).repartitionById(n_tasks, "task")


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining back to a DataFrame that may be skewed on that key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle.
    A plain aggregate is already partitioned by its key and is not shuffled again, which would
    leave the hot key in one task. Also grouping by a hash of the key forces that shuffle.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys, F.xxhash64(*keys).alias("key_hash"))
        .agg(*agg_exprs)
        .drop("key_hash")
    )


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add a suffix to all columns except `keep`, so that a table can be joined more than once."""
    return df.toDF(
        *(name if name in keep else f"{name}_{suffix}" for name in df.columns)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Run a salted inner join, for results far larger than the inputs. Reads both inputs twice.

    AQE detects skew by input size, so it misses keys that are only skewed in the output. Keys with
    many rows are salted on both sides instead, and each pair of salts gets its own join key.
    """
    sides = {"left_salt": left, "right_salt": right}
    left_keys, right_keys = (
        df.select(*keys, F.lit(salt).alias("side")) for salt, df in sides.items()
    )
    n_salts = {s: F.ceil(F.count_if(F.col("side") == s) / tile_members) for s in sides}
    hot_keys = aggregate_for_join(left_keys.union(right_keys), keys, **n_salts).filter(
        "left_salt * right_salt > 1"
    )

    def add_salts(salt_col: str, other_salt_col: str) -> DataFrame:
        salts = {
            salt_col: F.pmod(F.xxhash64(*sides[salt_col].columns), F.col(salt_col)),
            other_salt_col: F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
        }
        df = sides[salt_col].join(hot_keys, list(keys), "left").fillna(1, list(sides))
        return repartition_by_keys(df.withColumns(salts), [*keys, *sides])

    salted_right = add_salts("right_salt", "left_salt").hint("merge")
    return (
        add_salts("left_salt", "right_salt")
        .join(salted_right, [*keys, *sides])
        .drop(*sides)
    )


def partition_into_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    group_size: Column,
    tile_members: int = TILE_MEMBERS,
    min_tasks: int = 1,
) -> DataFrame:
    """Partition each group into tiles of bounded size for pairwise comparison of its members.

    Each group is salted into blocks of about `tile_members` rows. Each pair of blocks forms a tile,
    keyed by `TILE_COLUMNS`. Rows from the same block appear together in multiple tiles; filter on
    `is_home_tile` to deduplicate these pairs.
    """
    tiles_df = (
        df.withColumn("n_blocks", F.ceil(group_size / tile_members).cast("int"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("low_block", F.least(_block_id(member_col), "facing"))
        .withColumn("high_block", F.greatest(_block_id(member_col), "facing"))
    )
    return repartition_by_keys(
        tiles_df.drop("facing"), [*group_cols, *TILE_COLUMNS], min_tasks
    )


def is_home_tile(member_a_col: str, member_b_col: str) -> Column:
    """Return a condition that is true in exactly one of the tiles containing both members."""
    return (F.col("low_block") == F.col("high_block")) | (
        _block_id(member_a_col) != _block_id(member_b_col)
    )


def tile_side(member_col: str) -> Column:
    """Return -1 for a member of the tile's low block, 1 for its high block, or 0 if they are equal.

    Two members' sides sum to 0 exactly when `is_home_tile` is true for the pair.
    """
    in_block = [
        (_block_id(member_col) == F.col(name)).cast("int")
        for name in ("high_block", "low_block")
    ]
    return in_block[0] - in_block[1]


def _block_id(member_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), F.col("n_blocks")).cast("int")
