"""Order-dependent operators that never put a whole key into one task.

A per-key window (``Window.partitionBy(key)``) sends every row of a key to one
task; a key that holds a third of the data would then stall the job.  The
operators here cut each key's ordered rows into fixed-size blocks of the order
column, work inside each block with bounded windows, and stitch blocks together
through a small per-block summary table.

``global_rank`` numbers rows 1..n in a total order using a range-partitioned
sort and per-partition offsets instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginalia.session import checkpoint_root, materialize

DEFAULT_BLOCK = 1 << 16
_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _block(order_col: str, block_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("long")


def exclusive_running_sum(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                          out_col: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: per key, the sum of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a non-negative integer, unique within a key.
    """
    keys = list(keys)
    blocked = df.withColumn("_blk", _block(order_col, block_size))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)))
    totals = blocked.groupBy(*keys, "_blk").agg(F.sum(value_col).alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_bo"))
    return (within.join(offsets, [*keys, "_blk"])
            .withColumn(out_col, (F.col("_in") + F.col("_bo")).cast("long"))
            .drop("_blk", "_in", "_bo"))


def previous_row(df: DataFrame, keys: Sequence[str], order_col: str, carry: Sequence[str],
                 prefix: str = "prev_", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prefix + c`` for ``order_col`` and each ``carry`` column, taken from the row
    immediately before in ``order_col`` order within the same key (null for the first row).
    """
    keys = list(keys)
    fields = [order_col, *carry]
    blocked = df.withColumn("_blk", _block(order_col, block_size))
    w = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    with_lag = blocked.withColumn("_lag", F.lag(F.struct(*fields)).over(w))
    last_in_block = blocked.groupBy(*keys, "_blk").agg(
        F.max_by(F.struct(*fields), F.col(order_col)).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_blk")
    carried = last_in_block.select(*keys, "_blk", F.lag("_last").over(wb).alias("_from_prev_block"))
    joined = with_lag.join(carried, [*keys, "_blk"])
    prev = F.coalesce(F.col("_lag"), F.col("_from_prev_block"))
    out = joined
    for f in fields:
        out = out.withColumn(prefix + f, prev.getField(f))
    return out.drop("_blk", "_lag", "_from_prev_block")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n in ``order`` (restarting per ``group_cols`` if given).

    Rows equal in every sort key get distinct consecutive numbers.  The sorted rows are
    checkpointed so that the per-partition counts and the numbering see the same split.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    marked = df.orderBy(*sort_exprs).withColumn("_mid", F.monotonically_increasing_id())
    marked = materialize(marked, "rank")
    part = F.shiftright(F.col("_mid"), _PART_SHIFT)
    counts = marked.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    # One row per partition of the sorted data: a size bound fixed by the partition count.
    ranked = (marked.withColumn("_pid", part)
              .join(F.broadcast(offsets), "_pid")
              .withColumn("_grank", F.col("_off") + F.col("_mid").bitwiseAND((1 << _PART_SHIFT) - 1) + 1)
              .drop("_pid", "_off", "_mid"))
    if group_cols:
        starts = ranked.groupBy(*group_cols).agg(F.min("_grank").alias("_start"))
        starts = starts.select(*[F.col(c).alias("_g_" + c) for c in group_cols], "_start")
        cond = [ranked[c].eqNullSafe(starts["_g_" + c]) for c in group_cols]
        ranked = (ranked.join(starts, cond)
                  .withColumn("_grank", F.col("_grank") - F.col("_start") + 1)
                  .drop("_start", *["_g_" + c for c in group_cols]))
    return ranked.withColumnRenamed("_grank", rank_col)
