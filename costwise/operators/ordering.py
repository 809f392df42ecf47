"""Exact row positions in a sort order, computed without a single-task window.

``Window.orderBy`` without a partition key, or with a key one group dominates,
sends all of those rows to one task.  ``positions`` instead range-partitions
the rows on ``(by, order)``, so a hot group is spread over many partitions,
numbers rows inside each partition with ``monotonically_increasing_id`` and
adds the counts of earlier partitions of the same group.  Only one small
table of (partition, group) counts is ever ordered as a whole.

Everything that needs a global or per-group order builds on this: lag and
rolling frames, gap-free id assignment, the few rows next to a split's hash
threshold, and exact percentiles that cannot be settled by aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costwise.session import freeze

_LOCAL_MASK = (1 << 33) - 1
# Rows that one sorted range may hold.
RANGE_ROWS = 1 << 21


def _target_partitions(df: DataFrame) -> int:
    """Ranges for sorting ``df``: as many as shuffles have, and more for a table beyond them."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-df.count() // RANGE_ROWS))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null keys match each other; keeps left's key columns."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def positions(df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (),
              pos_col: str = "pos", size_col: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order`` within its ``by`` group.

    Rows that tie on every order column get distinct, arbitrary positions.
    ``size_col``, when given, receives the group's row count.  The sorted rows
    are checkpointed once so every later step sees one placement.
    """
    by = list(by)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n_parts = partitions or _target_partitions(df)
    keys = [F.col(k) for k in by] + order
    ranked = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__p_rid", F.monotonically_increasing_id())
        .withColumn("__p_pid", F.shiftright(F.col("__p_rid"), 33))
        .withColumn("__p_loc", F.col("__p_rid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("__p_rid")
    )
    ranked = freeze(ranked)

    blocks = ranked.groupBy("__p_pid", *by).agg(
        F.min("__p_loc").alias("__p_first"), F.count(F.lit(1)).alias("__p_cnt"))
    if by:
        w_prev = Window.partitionBy(*by).orderBy("__p_pid").rowsBetween(
            Window.unboundedPreceding, -1)
        w_all = Window.partitionBy(*by)
    else:
        # At most one row per partition: ordering this table is cheap.
        w_prev = Window.orderBy("__p_pid").rowsBetween(Window.unboundedPreceding, -1)
        w_all = Window.partitionBy(F.lit(0))
    blocks = blocks.withColumn("__p_off", F.coalesce(F.sum("__p_cnt").over(w_prev), F.lit(0)))
    if size_col:
        blocks = blocks.withColumn(size_col, F.sum("__p_cnt").over(w_all))
    blocks = blocks.drop("__p_cnt")
    if by:
        # One row per (partition, group); AQE broadcasts it when it is small,
        # and a hot group is spread over many partition keys otherwise.
        out = null_safe_join(ranked, blocks, ["__p_pid", *by])
    else:
        out = ranked.join(F.broadcast(blocks), "__p_pid")
    out = out.withColumn(pos_col, F.col("__p_off") + F.col("__p_loc") - F.col("__p_first"))
    return out.drop("__p_pid", "__p_loc", "__p_first", "__p_off")


def framed(df: DataFrame, pos_col: str, by: Sequence[str], lookback: int,
           block_rows: int) -> DataFrame:
    """Prepare positioned rows for a frame of ``lookback`` preceding rows.

    Rows are cut into blocks of ``block_rows`` consecutive positions per
    group; each block also receives copies of the last ``lookback`` rows of
    the block before it, marked ``_halo``.  A window partitioned by
    ``(by, _block)`` and ordered by ``pos_col`` then sees every frame whole,
    and dropping halo rows afterwards leaves each row exactly once.
    """
    if block_rows <= lookback:
        raise ValueError("block_rows must exceed lookback")
    base = df.withColumn("_block", F.floor(F.col(pos_col) / block_rows)).withColumn(
        "_halo", F.lit(False))
    if lookback == 0:
        return base
    halo = (
        base.where((F.col(pos_col) % block_rows) >= block_rows - lookback)
        .withColumn("_block", F.col("_block") + 1)
        .withColumn("_halo", F.lit(True))
    )
    return base.unionByName(halo)


def frame_window(pos_col: str, by: Sequence[str]) -> Window:
    return Window.partitionBy(*by, "_block").orderBy(pos_col)


def default_block_rows(lookback: int) -> int:
    """Rows per frame block: large enough that halo copies are negligible."""
    return max(1 << 20, 64 * (lookback + 1))
