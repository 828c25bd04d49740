"""Years in which a title word was in fashion.

Each year of a word is calm, with its usual share of all words, or a burst with twice that share.
The labelling under which the counts are likeliest is found, less a cost of ln(years) for each
burst that begins, so that a single good year does not make a fashion (Kleinberg, 2002).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginalia.functions.venues import DEFAULT_MIN_YEAR, DEFAULT_VENUES
from marginalia.operators.bibliography import keyword_year_counts
from marginalia.session import materialize

_EQUAL = 1e-9  # costs closer than this are equal; the fewer burst years win


def burst_years(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which years (columns) are bursts of each word (row), by Viterbi's algorithm for all words at once.

    Costs are relative to a word that is always calm.
    """
    share = counts.sum(axis=1, keepdims=True) / totals.sum()
    possible = 2 * share < 1
    share = np.where(possible, share, 0.25)
    more = (totals - counts) * (np.log1p(-share) - np.log1p(-2 * share)) - counts * np.log(2)
    begin = np.log(len(totals))

    def cheaper(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.where(np.abs(a[0] - b[0]) > _EQUAL, a[0] < b[0], a[1] < b[1])

    calm = np.zeros(len(counts)), np.zeros(len(counts))  # cost and number of burst years so far
    burst = np.full(len(counts), np.inf), np.zeros(len(counts))
    from_burst = np.zeros((2, *counts.shape), bool)  # for calm and burst years: was the year before a burst
    for year in range(len(totals)):
        ends, stays = cheaper(burst, calm), ~cheaper((calm[0] + begin, calm[1]), burst)
        from_burst[:, :, year] = ends, stays
        calm, burst = (tuple(np.where(ends, b, c) for b, c in zip(burst, calm, strict=True)),
                       (np.where(stays, burst[0], calm[0] + begin) + more[:, year], np.where(stays, burst[1], calm[1]) + 1))
    out = np.zeros(counts.shape, bool)
    now = cheaper(burst, calm)
    for year in reversed(range(len(totals))):
        out[:, year] = now
        now = np.where(now, from_burst[1, :, year], from_burst[0, :, year])
    return out & possible


def keyword_bursts(pubs: DataFrame, stopwords: DataFrame, venues: Sequence[str] = DEFAULT_VENUES,
                   min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """``(word, first_year, last_year, n)``: each unbroken run of burst years with the word's occurrences."""
    counts = materialize(keyword_year_counts(pubs, stopwords, venues, min_year).select("year", "word", "n"), "keyword-years")
    # One row a year.
    years = sorted((r.year, r.total) for r in counts.groupBy("year").agg(F.sum("n").alias("total")).collect())
    names, totals = (np.array(x) for x in (zip(*years, strict=True) if years else ([], [])))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pc.list_flatten(batch.column(1)).to_numpy().reshape(batch.num_rows, len(totals))
            edges = np.diff(np.pad(burst_years(n, totals), ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (word, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            so_far = np.pad(np.cumsum(n, axis=1), ((0, 0), (1, 0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(word)), pa.array(names[first], pa.int32()), pa.array(names[end - 1], pa.int32()),
                 pa.array(so_far[word, end] - so_far[word, first], pa.int64())], names=["word", "first_year", "last_year", "n"])

    each = [F.coalesce(F.sum(F.when(F.col("year") == year, F.col("n"))), F.lit(0)) for year, _ in years]
    words = counts.groupBy("word").agg(F.array(*each).cast("array<long>").alias("counts"))
    return words.mapInArrow(runs, "word string, first_year int, last_year int, n long")
