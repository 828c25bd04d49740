"""A keyed table kept merge-on-read across micro-batches.

Each micro-batch publishes its rows as a *delta* (``<root>/deltas/batch=<id>``);
every ``compact_every``-th batch also folds the newest *snapshot* (or the initial
table) and the deltas since it into a new snapshot (``<root>/snapshots/batch=<id>``).
Readers fold the newest snapshot with the later deltas.  ``reduce`` turns any set of
rows into one row per key; it must be associative and idempotent (newest write wins,
newest batch wins), so the batch split, replays and the compaction schedule never
change what readers see, and each batch costs its own size rather than the table's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.sources import versioned

DEFAULT_COMPACT_EVERY = 8
BATCH_COL = "_batch"


class KeyedStore:
    def __init__(self, root: str, columns, reduce: Callable[[DataFrame], DataFrame],
                 initial_path: str | None = None, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.root, self.columns, self.reduce = root.rstrip("/"), list(columns), reduce
        self.initial_path, self.compact_every = initial_path, compact_every

    def _parts_before(self, spark: SparkSession, batch_id: int) -> tuple[str | None, list[str]]:
        """The newest snapshot before ``batch_id`` (or the initial table) and the deltas since."""
        deltas = []
        for n in range(batch_id - 1, -1, -1):
            snapshot = versioned.batch_path(spark, f"{self.root}/snapshots", n)
            delta = versioned.batch_path(spark, f"{self.root}/deltas", n)
            if snapshot:
                return snapshot, deltas[::-1]
            if delta:
                deltas.append(delta)
        return self.initial_path, deltas[::-1]

    def _fold(self, spark: SparkSession, base: str | None, deltas: list[str], schema) -> DataFrame:
        parts = ([spark.read.parquet(base).select(*self.columns)] if base else []) + \
                [spark.read.parquet(p).select(*self.columns) for p in deltas]
        if not parts:
            return spark.createDataFrame([], schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self.reduce(rows)

    def number_of(self, spark: SparkSession, batch_id: int) -> int:
        """The number in this store of batch ``batch_id`` of the running stream."""
        return versioned.first_batch(spark, f"{self.root}/deltas") + batch_id

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Publish ``batch`` (already one row per key) as a delta; compact when due."""
        spark = batch.sparkSession
        versioned.publish_batch(batch.select(*self.columns), f"{self.root}/deltas", batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            base, deltas = self._parts_before(spark, batch_id + 1)
            snapshot = self._fold(spark, base, deltas, batch.select(*self.columns).schema)
            versioned.publish_batch(snapshot, f"{self.root}/snapshots", batch_id)

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """The current table: one row per key."""
        base, deltas = self._parts_before(spark, versioned.last_batch(spark, f"{self.root}/deltas") + 1)
        return self._fold(spark, base, deltas, schema)


def newest_batch_per_key(keys) -> Callable[[DataFrame], DataFrame]:
    """A ``reduce`` keeping, per key, the row from the highest batch (rows carry ``_batch``)."""
    keys = list(keys)

    def reduce(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
    return reduce
