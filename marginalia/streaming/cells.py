"""Merging streamed cell updates into the stored cell table, batch by batch.

The store is a :class:`~marginalia.streaming.keyed_store.KeyedStore` that starts as
the initial cell table: each batch publishes its writes reduced to one winning row
per cell, and snapshots are folded every few batches.  The newest-write-wins rule is
associative, commutative and idempotent, so the batch split, replays and the
compaction schedule never change the merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginalia.operators.cells import CELL_COLUMNS, newest_per_cell
from marginalia.streaming.keyed_store import DEFAULT_COMPACT_EVERY, KeyedStore

CELL_SCHEMA = "family string, row_key string, col_name string, value binary, write_ts bigint"


def cell_store(store_root: str, initial_path: str, compact_every: int = DEFAULT_COMPACT_EVERY) -> KeyedStore:
    return KeyedStore(store_root, CELL_COLUMNS, newest_per_cell, initial_path, compact_every)


def read_cell_store(spark: SparkSession, store_root: str, initial_path: str) -> DataFrame:
    """The merged cell table: newest snapshot (or the initial table) plus later deltas."""
    return cell_store(store_root, initial_path).read(spark, CELL_SCHEMA)


def streaming_cell_upsert(updates_stream: DataFrame, initial_path: str, store_root: str, checkpoint: str,
                          trigger: dict | None = None, compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    store = cell_store(store_root, initial_path, compact_every)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(newest_per_cell(batch).sortWithinPartitions("family", "row_key"),
                           store.number_of(batch.sparkSession, batch_id))

    return (updates_stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())
