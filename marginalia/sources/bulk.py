"""Bulk table writes: generated sequences, sharded writes, verified copies, cell snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.operators.cells import keyed_upsert
from marginalia.sources import versioned


ROWS_PER_PARTITION = 8 * 1024 * 1024


def repeated_sequence(spark: SparkSession, n: int = 1031168, times: int = 256, start: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """``(pos, value)``: the integers ``start .. start + n - 1``, each repeated ``times`` times
    in a row.  ``spark.range`` splits positions evenly across tasks (at least one per
    core, at most about ``ROWS_PER_PARTITION`` rows each); nothing is buffered."""
    total = n * times
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-total // ROWS_PER_PARTITION))
    ids = spark.range(0, total, 1, partitions)
    return ids.select(F.col("id").alias("pos"), (F.floor(F.col("id") / times) + start).cast("int").alias("value"))


def sharded_write(df: DataFrame, path: str, key: str, shards: int = 4) -> str:
    """Write ``df`` as at most ``shards`` files, each a contiguous key range sorted by key.

    Range partitioning never splits one key value across shards.  Writes a new version
    under ``path`` and returns its folder.
    """
    laid_out = df.repartitionByRange(shards, F.col(key)).sortWithinPartitions(key)
    return versioned.publish(laid_out, path)


def dataset_copy(spark: SparkSession, src: str, dst: str) -> str:
    """Copy the Parquet table at ``src`` to ``dst`` in place of what was there (no shuffle), then
    check that source and copy hold the same number of rows."""
    source = spark.read.parquet(src)
    written = versioned.replace(source, dst)
    n_src, n_dst = spark.read.parquet(src).count(), spark.read.parquet(written).count()
    if n_src != n_dst:
        raise RuntimeError(f"copy of {src} has {n_dst} rows, source has {n_src}")
    return written


def cell_store_load(current: DataFrame, updates: DataFrame, store_root: str) -> str:
    """Merge ``updates`` into ``current`` and publish the snapshot partitioned by family.

    The new snapshot becomes current only once completely written; reruns on the same
    inputs publish an identical snapshot.
    """
    merged = keyed_upsert(current, updates)
    # The merge leaves rows hash-partitioned by cell; sorting inside each task (no further
    # shuffle) writes at most one file per family per task, so a family holding most rows
    # is still written by every task rather than by one.
    return versioned.replace(merged.sortWithinPartitions("family", "row_key"), store_root, partition_by=["family"])
