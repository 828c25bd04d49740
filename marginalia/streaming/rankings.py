"""Keeping the venue author ranking current as publication rows stream in.

Running counts per author live in the stream's state store (update mode emits only
the authors whose counts changed in a batch).  Because counts only grow, the new
top-k is the top-k of the previous ranking (minus changed authors) together with
the changed authors' new counts, so each batch touches k + changed rows, not the
whole count table.  Each batch publishes its ranking as ``batch=<id>``; a replayed
batch reads the ranking published before it, so the result does not depend on
replays.  A stream with a new checkpoint counts anew, so its first ranking starts empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginalia.functions.venues import DEFAULT_MIN_YEAR, DEFAULT_VENUES
from marginalia.operators.bibliography import author_occurrences, top_k, venue_year_filter
from marginalia.sources import versioned

RANKING_SCHEMA = "rank int, author string, n bigint"


def merge_ranking(batch: DataFrame, batch_id: int, out_root: str, k: int) -> None:
    spark = batch.sparkSession
    first = versioned.first_batch(spark, out_root)
    prev_path = versioned.latest_batch_before(spark, out_root, first + batch_id, first)
    prev = (spark.read.parquet(prev_path).select("author", "n") if prev_path
            else spark.createDataFrame([], "author string, n bigint"))
    changed = batch.select("author", "n")
    candidates = prev.join(changed, "author", "left_anti").unionByName(changed)
    versioned.publish_batch(top_k(candidates, "author", k), out_root, first + batch_id)


def streaming_top_authors(pubs_stream: DataFrame, out_root: str, checkpoint: str, k: int = 100,
                          venues: Sequence[str] = DEFAULT_VENUES, min_year: int = DEFAULT_MIN_YEAR,
                          trigger: dict | None = None) -> StreamingQuery:
    counts = (author_occurrences(venue_year_filter(pubs_stream, venues, min_year))
              .groupBy("author").agg(F.count(F.lit(1)).alias("n")))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, bid: merge_ranking(df, bid, out_root, k))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())
