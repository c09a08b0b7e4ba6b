"""Distributed dense positions and the pair and grid expansions built on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root

# Side tables up to this size are broadcast; beyond it the same join runs as a shuffle
# join. The size is the measured row count times a generous width for each column.
BROADCAST_BYTES, COLUMN_BYTES = 64 << 20, 64


def with_running_total(df: DataFrame, order_cols: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Add ``name`` = sum of the whole-number ``amount`` of each row and of all rows before it in the total order ``order_cols``.

    No single task sees all rows: rows are range-partitioned on the order, summed up
    inside their partition, and shifted by the totals of the partitions before
    (one small row per partition). Rows equal in every order column follow each other in an unspecified order.
    """
    cols = list(order_cols)
    checkpoint_root(df.sparkSession)
    # written once: the range bounds are sampled anew whenever the partitioning is planned again
    ranged = df.withColumn("_amount", amount).repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_amount").over(so_far))
    sizes = ranged.groupBy("_part").agg(F.sum("_amount").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset", "_amount")
    )


def with_row_position(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 0-based position of each row in the total order ``order_cols``, found without a task that sees all rows."""
    return with_running_total(df, order_cols, F.lit(1), name).withColumn(name, F.col(name) - 1)


def values_at(df: DataFrame, keys: Sequence[str], value: str, places: Callable[[Column], Column]) -> DataFrame:
    """The exact values at some places (from 1) of each group's ascending order: ``keys``, ``place``, ``value``.

    ``places`` makes the array of places from the number of rows of a group. Equal values are counted first, and
    a large group is ordered by many tasks. Keys and values must not be null.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    running = with_running_total(counts, [*keys, value], F.col("_n"), "_end")
    groups = running.groupBy(*keys).agg(F.min(F.col("_end") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size"))
    ranked = running.join(groups, list(keys))
    last = F.col("_end") - F.col("_start")
    here = F.filter(places(F.col("_size")), lambda p: (p > last - F.col("_n")) & (p <= last))
    return ranked.select(*keys, F.explode(here).alias("place"), value)


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of each group, the mean of the middle two for an even number of rows."""
    middle = values_at(df, keys, value, lambda n: F.array(F.floor((n + 1) / 2), F.floor((n + 2) / 2)))
    return middle.groupBy(*keys).agg(F.avg(value).alias(name))


def dense_index(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` with their 0-based rank in ascending (byte) order."""
    return with_row_position(keys.select(key).distinct(), [key], name)


def small_enough(df: DataFrame, rows: int) -> bool:
    """Whether ``df``, which has ``rows`` rows, may be broadcast."""
    return rows * len(df.columns) * COLUMN_BYTES <= BROADCAST_BYTES


def join_small(big: DataFrame, small: DataFrame, on, small_rows: int, how: str = "inner") -> DataFrame:
    """Join with a side table, broadcasting it only when its measured size is bounded."""
    side = F.broadcast(small) if small_enough(small, small_rows) else small
    return big.join(side, on, how)


def upper_pairs(indexed: DataFrame, idx: str, n: int, prefix_a: str = "a_", prefix_b: str = "b_") -> DataFrame:
    """Every unordered pair of distinct rows of ``indexed`` (positions 0..n-1 in ``idx``).

    Each row expands to the positions after its own and meets the partner's row by
    an equi-join on the position: no cartesian product is planned, the expansion of
    each row runs where the row lives, and the partner table is broadcast only when
    ``n`` is within the broadcast bound. Columns come out prefixed ``a_`` / ``b_``.
    """
    cols = indexed.columns
    left = indexed.select(*[F.col(c).alias(prefix_a + c) for c in cols])
    left = left.where(F.col(prefix_a + idx) < F.lit(n - 1)).withColumn(
        "_partner", F.explode(F.sequence(F.col(prefix_a + idx) + 1, F.lit(n - 1).cast("long")))
    )
    right = indexed.select(*[F.col(c).alias(prefix_b + c) for c in cols])
    right = right.withColumnRenamed(prefix_b + idx, "_partner")
    out = join_small(left, right, "_partner", n)
    return out.withColumnRenamed("_partner", prefix_b + idx)


def grid(rows: DataFrame, cols: DataFrame, col_idx: str, n_cols: int) -> DataFrame:
    """Every row of ``rows`` with every row of ``cols`` (positions 0..n_cols-1 in ``col_idx``).

    Built as an expansion of each row to all column positions plus an equi-join on
    the position, so the plan holds no cartesian product and each row's expansion is
    produced where that row lives.
    """
    if n_cols == 0:
        return rows.withColumn(col_idx, F.lit(-1).cast("long")).join(cols, col_idx)
    expanded = rows.withColumn(col_idx, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_cols - 1).cast("long"))))
    return join_small(expanded, cols, col_idx, n_cols)
