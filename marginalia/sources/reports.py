"""Plain-text ranked reports: one ``label: count`` line per ranked row, in rank order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginalia.sources import versioned


def report_sink(ranked: DataFrame, path: str, label_col: str, count_col: str = "n",
                rank_col: str = "rank") -> str:
    """Write ``ranked`` (a top-k result, so at most k rows) as one text file in rank order.

    A second write replaces the first report once it is complete.
    """
    lines = (ranked.coalesce(1)
             .sortWithinPartitions(rank_col)
             .select(F.concat_ws(": ", F.col(label_col), F.col(count_col).cast("string")).alias("value")))
    return versioned.replace(lines, path, fmt="text")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The current report as ``(line_no, line)``; ``line_no`` follows file order from 1."""
    text = versioned.read_current(spark, path, fmt="text")
    ordered = text.select(F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    # A report holds a top-k result, so numbering its lines in one partition is bounded by k.
    return ordered.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"), "line")
