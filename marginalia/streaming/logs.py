"""Per-log statistics maintained as log lines stream in.

Lines of a log may arrive in any order and batch: every statistic is an
order-independent aggregate (counts, sums, and the clock of the sample with the
highest or lowest line number), kept per log in the stream's state store.  Update
mode emits only the logs a batch changed, with their complete new statistics; they
go to a :class:`~marginalia.streaming.keyed_store.KeyedStore` where the newest batch's
row of each log wins, so a batch writes what it changed, not every log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginalia.operators.logs import log_stats
from marginalia.streaming.keyed_store import BATCH_COL, DEFAULT_COMPACT_EVERY, KeyedStore, newest_batch_per_key

STATS_COLUMNS = ("log_id", "n_lines", "span_s", "n_nonzero_load5", "even_line_chars")
STATS_SCHEMA = ("log_id string, n_lines bigint, span_s bigint, n_nonzero_load5 bigint, "
                f"even_line_chars bigint, {BATCH_COL} bigint")


def stats_store(out_root: str, compact_every: int = DEFAULT_COMPACT_EVERY) -> KeyedStore:
    return KeyedStore(out_root, (*STATS_COLUMNS, BATCH_COL), newest_batch_per_key(["log_id"]),
                      compact_every=compact_every)


def read_log_stats(spark: SparkSession, out_root: str) -> DataFrame:
    return stats_store(out_root).read(spark, STATS_SCHEMA).select(*STATS_COLUMNS)


def streaming_log_stats(lines_stream: DataFrame, out_root: str, checkpoint: str,
                        trigger: dict | None = None, compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    store = stats_store(out_root, compact_every)

    def merge(batch: DataFrame, batch_id: int) -> None:
        number = store.number_of(batch.sparkSession, batch_id)
        store.append_batch(batch.withColumn(BATCH_COL, F.lit(number).cast("long")), number)

    return (log_stats(lines_stream).writeStream.outputMode("update")
            .foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())
