"""Merging timestamped cells of a wide-column store.

A cell is ``(family, row_key, col_name)``.  Over all writes, the winner has the
greatest ``write_ts``; among writes with that time, the greatest ``value`` in
unsigned bytewise order (a proper prefix is smaller, null is smallest).  Spark
orders structs field by field with nulls first and compares binary values as
unsigned bytes, so ``max(struct(write_ts, value))`` is exactly that rule; ``max``
is partially aggregated before the shuffle, so a cell written millions of times
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.functions.cells import CELL_KEY, decoded_int, is_bad_integer
from marginalia.operators.ordered import previous_row

CELL_COLUMNS = (*CELL_KEY, "value", "write_ts")


def all_writes(*tables: DataFrame) -> DataFrame:
    out = None
    for t in tables:
        t = t.select(*CELL_COLUMNS)
        out = t if out is None else out.unionByName(t)
    return out


def _winners(writes: DataFrame) -> DataFrame:
    return writes.groupBy(*CELL_KEY).agg(F.max(F.struct("write_ts", "value")).alias("_w"),
                                         F.count(F.lit(1)).alias("_n_writes"))


def newest_per_cell(writes: DataFrame) -> DataFrame:
    """One row per cell of ``writes``: its winning write."""
    w = _winners(writes.select(*CELL_COLUMNS))
    return w.select(*CELL_KEY, F.col("_w.value").alias("value"), F.col("_w.write_ts").alias("write_ts"))


def keyed_upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per cell: its winning write.  Idempotent, and the inputs may be swapped."""
    return newest_per_cell(all_writes(current, updates))


def cell_value_decode(merged: DataFrame) -> DataFrame:
    """``(family, row_key, col_name, write_ts, int_value)`` of merged cells."""
    return merged.select(*CELL_KEY, "write_ts", decoded_int("col_name", "value").alias("int_value"))


def upsert_conflicts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Cells whose newest time is shared by writes holding at least two distinct values.

    Writes are first reduced to distinct (cell, time, value) with a null flag, then to
    the newest time per cell, so each shuffle carries pre-aggregated rows only.
    """
    writes = all_writes(current, updates)
    per_time = writes.groupBy(*CELL_KEY, "write_ts").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_values"))
    newest = per_time.groupBy(*CELL_KEY).agg(F.max(F.struct("write_ts", "n_values")).alias("_t"))
    return (newest.select(*CELL_KEY, F.col("_t.write_ts").alias("write_ts"),
                          F.col("_t.n_values").cast("long").alias("n_values"))
            .where(F.col("n_values") >= 2))


def family_summary(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per family: distinct cells, input writes, malformed winning integers, newest time."""
    w = _winners(all_writes(current, updates))
    bad = is_bad_integer(F.col("col_name"), F.col("_w.value"))
    return w.groupBy("family").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("_n_writes").cast("long").alias("n_writes"),
        F.count_if(bad).alias("n_bad"),
        F.max("_w.write_ts").alias("max_write_ts"))


DAY_MS = 86_400_000


def cell_history(*tables: DataFrame) -> DataFrame:
    """``(family, row_key, col_name, value, valid_from, valid_to)``: every value a cell has held and when.

    Of writes at one time the greatest value counts.  Successive equal values make one span; the
    last span is open, with a null ``valid_to``.  A cell's writes are compared day by day, so one that
    is written all the time is no single task.
    """
    writes = all_writes(*tables).groupBy(*CELL_KEY, "write_ts").agg(F.max("value").alias("value"))
    paired = previous_row(writes, CELL_KEY, "write_ts", ["value"], block_size=DAY_MS)
    same = F.col("prev_write_ts").isNotNull() & F.col("value").eqNullSafe(F.col("prev_value"))
    starts = paired.where(~same).select(*CELL_KEY, "value", "write_ts", (-F.col("write_ts")).alias("back"))
    spans = previous_row(starts, CELL_KEY, "back", ["write_ts"], prefix="next_", block_size=DAY_MS)
    return spans.select(*CELL_KEY, "value", F.col("write_ts").alias("valid_from"), F.col("next_write_ts").alias("valid_to"))
