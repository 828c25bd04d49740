"""Hard negatives for contrastive training: rows of another label nearly as close as a positive.

An anchor's positives are the rows of its label with the highest scores.  For each positive, the
hard negatives are the closest rows of other labels whose score lies within a share of the
positive's.  A score is the inner product of vectors rounded down to steps of 1/256, so it is exact
and ties are real ones; they go to the smaller key.

Vectors are held by dimension and scanned vertically: for each anchor the dimensions come in order
of their magnitude in it, and after a few of them the least and greatest values that the others can
still add bound every score.  Rows whose bounds rule them out leave the set of candidates, and
those that stay to the end have exact scores.

All rows are compared with all anchors, block by block.  A task holds one block of each, whatever
the number of rows, and returns a few rows an anchor.

Rows take no part if their label or vector is null or a component is null or not finite.  A shorter
vector counts as filled up with zeros.  Rows that repeat a key are rows of their own; of those of an
anchor one asks, and none is its own positive.  An empty table gives an empty result.  Components may
be as large as a million with vectors of thousands of dimensions before sums overflow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marginalia.session import materialize

BLOCK_ROWS = 4096
SCALE = 256
STEP = 8  # dimensions between two looks at the bounds
Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_steps(vectors: pa.Array) -> np.ndarray:
    """Rounded vectors as a matrix with a row a dimension; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(pc.list_flatten(vectors).to_numpy().astype(float) * SCALE)
    return np.ascontiguousarray(out.T)


@dataclass
class VerticalScan:
    """Vectors by dimension, with the least and the greatest value of each."""

    columns: np.ndarray

    def __post_init__(self):
        self.low = self.columns.min(axis=1, initial=0)
        self.high = self.columns.max(axis=1, initial=0)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``keep`` never rules out by the bounds of their scores, and the scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([(anchor * self.low)[order], (anchor * self.high)[order]], axis=0)
        rest = np.c_[np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [0, 0]]
        found = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            found += anchor[read] @ self.columns[np.ix_(read, rows)]
            low, high = rest[:, min(at + STEP, len(order))]
            stay = keep(found + low, found + high)
            if not stay.all():
                rows, found = rows[stay], found[stay]
        return rows, found


def among_best(count: int) -> Keep:
    """Rows that may be among the ``count`` best."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if len(low) <= count:
            return np.ones(len(low), bool)
        return high >= np.partition(low, -count)[-count]

    return keep


def best_in_windows(windows: list[tuple[int, int]], count: int) -> Keep:
    """Rows that may be among the ``count`` best of a window of scores, both ends included."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, most in windows:
            may = (high >= least) & (low <= most)
            sure = low[(low >= least) & (high <= most)]
            if len(sure) > count:
                may &= high >= np.partition(sure, -count)[-count]
            stay |= may
        return stay

    return keep


def _first(scores: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((keys, -scores))[:count]


def _compared(rows: DataFrame, anchors: DataFrame, blocks: int, parts: int,
              compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` every block of rows with every part of the anchors."""
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # A number of partitions that is asked for is kept: small blocks are much work all the same.
    sides = [side.repartition(blocks * parts, "block", "part").groupBy("block", "part")
             for side in (rows.withColumn("part", every(parts)), anchors.withColumn("block", every(blocks)))]
    return sides[0].cogroup(sides[1]).applyInArrow(compare, schema)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   key: str = "vec_id") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchor`` says which rows of ``vectors`` (``key``, ``embedding``, ``label``) are anchors.  A hard
    negative scores at least ``least_percent`` % of what the positive does, and no more than it.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("label").isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), "label", "embedding", anchor.alias("asks"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    anchors = (rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("x"))
               .select("id", "x.label", "x.embedding", part(parts).alias("part")))
    rows = rows.select("id", "label", "embedding", part(blocks).alias("block"))

    def find_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        scan, asked = _scans(rows, anchors)
        out = []
        for i, (a, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), strict=True)):
            at, scores = scan.scores(asked[:, i], np.flatnonzero((labels == label) & (ids != a)), among_best(positives))
            out += [(a, int(ids[at[j]]), int(scores[j])) for j in _first(scores, ids[at], positives)]
        return _table(out, "anchor_id", "id", "score")

    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    found = _compared(rows, anchors, blocks, parts, find_positives, "anchor_id long, id long, score long")
    found = (found.withColumn("place", best).where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct("place", F.col("id").alias("positive_id"), "score"))).alias("positives")))
    anchors = materialize(anchors.join(found, "id"), "anchors-with-positives")

    def find_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        scan, asked = _scans(rows, anchors)
        out = []
        for i, (a, label, near) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")), strict=True)):
            windows = [(-(-least_percent * p["score"] // 100), p["score"]) for p in near]
            at, scores = scan.scores(asked[:, i], np.flatnonzero(labels != label), best_in_windows(windows, negatives))
            for p, (least, most) in zip(near, windows, strict=True):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                inside = inside[_first(scores[inside], ids[at[inside]], negatives)]
                out += [(a, p["place"], p["positive_id"], p["score"], int(ids[at[j]]), int(scores[j])) for j in inside]
        return _table(out, "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score")

    best = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return (_compared(rows, anchors, blocks, parts, find_negatives, "anchor_id long, place long, positive_id long, "
                      "positive_score long, negative_id long, negative_score long")
            .withColumn("rank", best).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _scans(rows: pa.Table, anchors: pa.Table) -> tuple[VerticalScan, np.ndarray]:
    """The rows by dimension and the anchors' rounded vectors, with equally many dimensions."""
    columns, asked = (whole_steps(t["embedding"].combine_chunks()) for t in (rows, anchors))
    size = max(len(columns), len(asked))
    return VerticalScan(np.pad(columns, ((0, size - len(columns)), (0, 0)))), np.pad(asked, ((0, size - len(asked)), (0, 0)))


def _table(rows: list[tuple], *names: str) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [()] * len(names))], names=list(names))
