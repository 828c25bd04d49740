"""Approximate aggregates with stated error bounds and bounded memory.

* distinct authors: Apache DataSketches HLL sketches (``hll_sketch_agg``), merged
  across tasks; relative standard error about 1.04 / sqrt(2^lgk), exact for small
  sets (the sketch stores coupons until it fills);
* heavy hitters: Spark's ``approx_top_k``, a frequent-items sketch per task, merged across
  tasks; with 10,000 names tracked the error is below 0.05% of all entries;
* quantiles: Spark's Greenwald-Khanna ``percentile_approx`` with rank error
  n / accuracy, merged across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.functions.venues import DEFAULT_MIN_YEAR, DEFAULT_VENUES
from marginalia.operators.bibliography import author_occurrences, venue_year_filter, with_venue
from marginalia.operators.logs import load_samples

HLL_LG_K = 14
TRACKED_NAMES = 10_000
QUANTILE_ACCURACY = 1000


def approx_distinct_authors_by_venue_year(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                                          min_year: int = DEFAULT_MIN_YEAR, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(venue, year, approx_authors)``: sketch estimate of distinct names per group."""
    # A paper without authors still makes its group appear, with an estimate of 0.
    occ = with_venue(pubs, venues, min_year).select("venue", "year", F.explode_outer("author").alias("author"))
    return occ.groupBy("venue", "year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author", lg_k)).cast("double").alias("approx_authors"))


def heavy_hitters(names: DataFrame, fraction: float, tracked: int = TRACKED_NAMES) -> DataFrame:
    """``(author, approx_n)`` for every name holding at least ``fraction`` of all entries.

    Estimates err by at most 3.5 / ``tracked`` of all entries.  A name is reported from half a
    tenth of ``fraction`` below it, so none at or above it is missed.
    """
    at_most = int(1 / fraction * 1.2) + 1  # names that can reach the threshold
    top = F.call_function("approx_top_k", F.col("author"), F.lit(at_most), F.lit(tracked))
    found = names.where(F.col("author").isNotNull()).agg(top.alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(0.95 * fraction) * F.col("total"))
            .select(F.col("t.item").alias("author"), F.col("t.count").cast("double").alias("approx_n")))


def approx_top_authors(pubs: DataFrame, venues: Sequence[str] = DEFAULT_VENUES, min_year: int = DEFAULT_MIN_YEAR,
                       fraction: float = 0.01) -> DataFrame:
    """Heavy-hitter authors at the venues since ``min_year`` with approximate counts."""
    return heavy_hitters(author_occurrences(venue_year_filter(pubs, venues, min_year)), fraction)


def approx_load_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(log_id, p50_load5, p95_load5)`` per log with samples."""
    q = F.percentile_approx("load5", [0.5, 0.95], accuracy)
    return (load_samples(lines).groupBy("log_id").agg(q.alias("_q"))
            .select("log_id", F.col("_q")[0].alias("p50_load5"), F.col("_q")[1].alias("p95_load5")))
