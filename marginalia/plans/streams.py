"""Streaming jobs run over whole tables: each reads its input table as a stream,
processes everything available, and returns the final published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginalia.session import work_path
from marginalia.sources import versioned
from marginalia.sources.catalog import stream_table, table_path
from marginalia.streaming.cells import read_cell_store, streaming_cell_upsert as start_cell_upsert
from marginalia.streaming.log_gaps import read_log_gaps, streaming_log_gaps as start_log_gaps
from marginalia.streaming.logs import read_log_stats, streaming_log_stats as start_log_stats
from marginalia.streaming.rankings import streaming_top_authors as start_top_authors

PUBLICATION_SCHEMA = "pub_id string, title string, author array<string>, year int, url string"
LINE_SCHEMA = "log_id string, line_no bigint, line string"
CELL_SCHEMA = "family string, row_key string, col_name string, value binary, write_ts bigint"

RANKING_SCHEMA = "rank int, author string, n bigint"
AVAILABLE_NOW = {"availableNow": True}


def streaming_top_authors(spark: SparkSession, tables_dir: str, k: int = 100, out_root: str | None = None) -> DataFrame:
    """Stream ``publications`` through the running venue author ranking; return the last ranking."""
    root = out_root or work_path(spark, "streaming-top-authors")
    q = start_top_authors(stream_table(spark, tables_dir, "publications", PUBLICATION_SCHEMA),
                          f"{root}/ranking", f"{root}/_checkpoint", k=k, trigger=AVAILABLE_NOW)
    q.awaitTermination()
    current = versioned.current_path(spark, f"{root}/ranking", prefix="batch=")
    if current is None:  # nothing arrived: an empty ranking
        return spark.createDataFrame([], RANKING_SCHEMA)
    return spark.read.parquet(current).select("rank", "author", "n")


def streaming_log_stats(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream ``uptime_lines`` through the per-log statistics; return the merged table."""
    root = out_root or work_path(spark, "streaming-log-stats")
    q = start_log_stats(stream_table(spark, tables_dir, "uptime_lines", LINE_SCHEMA),
                        f"{root}/stats", f"{root}/_checkpoint", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return read_log_stats(spark, f"{root}/stats")


def streaming_cell_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream ``cell_updates`` into a store starting as ``cells``; return the merged store."""
    root = out_root or work_path(spark, "streaming-cell-upsert")
    q = start_cell_upsert(stream_table(spark, tables_dir, "cell_updates", CELL_SCHEMA),
                          table_path(tables_dir, "cells"), f"{root}/store", f"{root}/_checkpoint",
                          trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return read_cell_store(spark, f"{root}/store", table_path(tables_dir, "cells"))


def streaming_log_gaps(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stream ``uptime_lines`` through the watch for late samples and restarts; return its reports."""
    root = out_root or work_path(spark, "streaming-log-gaps")
    q = start_log_gaps(stream_table(spark, tables_dir, "uptime_lines", LINE_SCHEMA),
                       f"{root}/gaps", f"{root}/_checkpoint", trigger=AVAILABLE_NOW)
    q.awaitTermination()
    return read_log_gaps(spark, f"{root}/gaps")
