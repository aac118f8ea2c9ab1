"""Join and grouping utilities that preserve parallelism on skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickerloom.columns import temp_column_name
from tickerloom.runtime import task_count

# Target rows per task for a single key, when each row joins to one row or to a full price history, respectively.
ROWS_PER_TASK = 100_000
HISTORIES_PER_TASK = 2_000
MAX_BROADCAST_ROWS = 1_000_000

# Only the most frequent keys are salted. Any key past this limit holds less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 1_000
# Salts are hash-partitioned, so an even distribution requires several per task.
_SALTS_PER_TASK = 8
_KEY_COUNT_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, list[Row]]] = (
    WeakKeyDictionary()
)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    keys: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with a bounded number of rows per key.

    Join keys are counted eagerly, so materialize ``rows`` or pass its materialized source as ``keys``.
    Hot keys are salted across several tasks, and their ``table`` rows are replicated for each salt.
    The salt is a hash of the ``spread_by`` columns, or of all columns by default.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot_keys = _find_hot_keys(rows if keys is None else keys, list(on), rows_per_task)
    return _salted_join(rows, table, list(on), how, hot_keys, rows_per_task, spread_by)


def skew_join_with_counts(
    rows: DataFrame, table: DataFrame, on: Sequence[str], count: str
) -> DataFrame:
    """Inner ``skew_join`` to a materialized ``table`` whose ``count`` column holds the per-key counts of ``rows``."""
    hot_keys = _collect_top_counts(table.select(*on, count), ROWS_PER_TASK)
    return _salted_join(rows, table, list(on), "inner", hot_keys, ROWS_PER_TASK, ())


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    hot_keys: list[Row],
    rows_per_task: int,
    spread_by: Sequence[str],
) -> DataFrame:
    if not hot_keys:
        return rows.join(table, on, how)

    spark = rows.sparkSession
    salt_col = temp_column_name()
    n_salts_col = temp_column_name()
    n_tasks = task_count(spark)
    salt_counts = [
        (*key, min(math.ceil(n_rows / rows_per_task), _SALTS_PER_TASK * n_tasks))
        for *key, n_rows in hot_keys
    ]
    salt_lookup = F.broadcast(
        spark.createDataFrame(
            salt_counts, rows.select(*on, F.lit(1).alias(n_salts_col)).schema
        )
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted = rows.join(salt_lookup, on, "left").withColumn(
        salt_col, F.pmod(F.hash(*(spread_by or rows.columns)), n_salts)
    )
    replicated = table.join(salt_lookup, on, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Without this shuffle, the replicated rows would stay in one task whenever Spark broadcasts the other side.
    replicated = replicated.drop(n_salts_col).repartition(n_tasks, *on, salt_col)
    return (
        salted.drop(n_salts_col).join(replicated, [*on, salt_col], how).drop(salt_col)
    )


def _find_hot_keys(rows: DataFrame, on: list[str], threshold: int) -> list[Row]:
    """Return ``(*key, count)`` for the top keys with more than ``threshold`` rows. Counts are cached per DataFrame."""
    cache = _KEY_COUNT_CACHE.setdefault(rows, {})
    cache_threshold = min(threshold, HISTORIES_PER_TASK)
    if (cache_threshold, *on) not in cache:
        cache[cache_threshold, *on] = _collect_top_counts(
            rows.groupBy(on).agg(F.count("*").alias(temp_column_name())),
            cache_threshold,
        )
    return [row for row in cache[cache_threshold, *on] if row[-1] > threshold]


def _collect_top_counts(counts: DataFrame, threshold: int) -> list[Row]:
    count = F.col(counts.columns[-1])
    return (
        counts.filter(count > threshold)
        .orderBy(count.desc())
        .limit(_MAX_SALTED_KEYS)
        .collect()
    )


def broadcast_or_skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, max_rows: int
) -> DataFrame:
    """Broadcast join the narrow ``table`` if it has at most ``max_rows`` rows; otherwise use ``skew_join``."""
    if table.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(table), list(on), how)
    return skew_join(rows, table, on, how)


def has_group_larger_than(
    rows: DataFrame, group_cols: Sequence[str], size: int
) -> bool:
    """Return whether any group has more than ``size`` rows."""
    return not rows.groupBy(*group_cols).count().filter(F.col("count") > size).isEmpty()


def split_into_batches(
    rows: DataFrame, key: Sequence[str], keys_per_task: int
) -> list[DataFrame]:
    """Split materialized rows by key into one or more batches sized to fill the cluster, for sequential commits."""
    n_keys = rows.select(*key).distinct().count()
    n_batches = max(
        1, math.ceil(n_keys / (keys_per_task * task_count(rows.sparkSession)))
    )
    return [
        rows.filter(F.pmod(F.xxhash64(*key), n_batches) == batch_id)
        for batch_id in range(n_batches)
    ]


def assign_blocks(
    rows: DataFrame, group_cols: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Hash each group's members into blocks of about ``block_size``, adding ``n_blocks`` and the ``block`` index."""
    if not has_group_larger_than(rows, group_cols, block_size):
        return with_block(rows, member_col, F.lit(1))
    counts = rows.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("n_blocks")
    )
    large_groups = counts.filter(F.col("n_blocks") > 1)
    return with_block(
        skew_join(rows, large_groups, group_cols, "left"),
        member_col,
        F.coalesce("n_blocks", F.lit(1)),
    )


def with_block(rows: DataFrame, member_col: str, n_blocks: Column) -> DataFrame:
    """Add ``n_blocks`` and the ``block`` that each member hashes to."""
    return rows.withColumns(
        {
            "n_blocks": n_blocks,
            "block": F.pmod(F.xxhash64(member_col), n_blocks).cast("int"),
        }
    )


def replicate_to_tiles(
    blocks: DataFrame, block_filter: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Replicate each member to every ``tile`` that pairs its block with a block of its group, including itself.

    Any two members of a group appear on opposite sides of exactly one tile, and no tile holds more than
    two blocks. Pairwise work can therefore be split into tasks of bounded size without enumerating the pairs.
    The optional ``block_filter`` takes the other block's index and returns whether the member needs that tile.
    """
    block = F.col("block")
    other_block = F.col("_other")
    return (
        blocks.withColumn(
            "_other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .filter(block_filter(other_block) if block_filter else F.lit(True))
        .withColumns(
            {
                "tile": F.least(block, other_block).cast("bigint") * F.col("n_blocks")
                + F.greatest(block, other_block),
                "on_left": block <= other_block,
                "on_right": block >= other_block,
            }
        )
        .drop("n_blocks", "block", "_other")
    )


def find_matching_pairs(
    blocks: DataFrame,
    group_cols: Sequence[str],
    condition: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct symbol pairs that share a group and satisfy ``condition`` on aliases ``a`` and ``b``.

    The self-join runs per tile with the condition as a join predicate, so non-matching pairs are never emitted.
    The ``keep`` columns are included with each pair and must be constant within a group.
    """
    tiles = replicate_to_tiles(blocks)
    symbol_a = F.col("a.symbol")
    symbol_b = F.col("b.symbol")
    join_conditions = [
        F.col(f"a.{name}") == F.col(f"b.{name}") for name in [*group_cols, "tile"]
    ]
    join_conditions += [
        ~F.col("a.on_right") | (symbol_a < symbol_b),
        F.lit(True) if condition is None else condition,
    ]
    joined = (
        tiles.filter("on_left")
        .alias("a")
        .join(tiles.filter("on_right").alias("b").hint("merge"), join_conditions)
    )
    pair_cols = F.least(symbol_a, symbol_b).alias("symbol_a"), F.greatest(
        symbol_a, symbol_b
    ).alias("symbol_b")
    return joined.select(*pair_cols, *(f"a.{name}" for name in keep)).distinct()
