"""Streaming jobs: whole-table runs against reference SQL, and several-batch runs with a
restart against the batch answers."""

import os

import duckdb
import pytest

from marginalia.plans import bibliography, cells, logs, streams
from marginalia.sources import versioned
from marginalia.streaming.cells import read_cell_store, streaming_cell_upsert
from marginalia.streaming.logs import read_log_stats, streaming_log_stats
from marginalia.streaming.rankings import streaming_top_authors
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_whole_table_streams_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(streams.streaming_top_authors(spark, tables_dir), bibliography.TOP_AUTHORS_SQL, tables_dir)
    assert_same_rows(streams.streaming_log_stats(spark, tables_dir), logs.LOG_STATS_SQL, tables_dir)
    assert_same_rows(streams.streaming_cell_upsert(spark, tables_dir), cells.KEYED_UPSERT_SQL, tables_dir)


def split_into_files(table_path, out_dir, n_parts):
    """Write a table as n files, row i going to file i mod n (a made-up arrival order for
    the test that interleaves each key's rows across batches); returns the paths."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    paths = []
    for i in range(n_parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (file_row_number) FROM read_parquet('{table_path}', "
                    f"file_row_number = true) WHERE file_row_number % {n_parts} = {i}) TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


def staged_stream(spark, src_dir, files, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src_dir)


def run_in_two_legs(spark, start, files, src_dir):
    """Feed half the files, stop, feed the rest, restart from the same checkpoint."""
    import shutil
    for f in files[: len(files) // 2]:
        shutil.copy(f, src_dir)
    start().awaitTermination()
    for f in files[len(files) // 2:]:
        shutil.copy(f, src_dir)
    start().awaitTermination()


def test_log_stats_over_batches_and_restart(spark, sf01, scratch):
    parts = split_into_files(f"{sf01}/uptime_lines.parquet", f"{scratch}/parts", 6)
    src = f"{scratch}/src"
    os.makedirs(src)
    out, ckpt = f"{scratch}/stats", f"{scratch}/ckpt"
    run_in_two_legs(spark, lambda: streaming_log_stats(
        staged_stream(spark, src, parts, streams.LINE_SCHEMA), out, ckpt, trigger={"availableNow": True},
        compact_every=4), parts, src)
    assert len(versioned.committed_versions(spark, f"{out}/deltas", "batch=")) == 6
    assert versioned.committed_versions(spark, f"{out}/snapshots", "batch=") == ["batch=000000000003"]
    assert_same_rows(read_log_stats(spark, out), logs.LOG_STATS_SQL, sf01)


def test_top_authors_over_batches_and_restart(spark, sf01, scratch):
    parts = split_into_files(f"{sf01}/publications.parquet", f"{scratch}/parts", 5)
    src = f"{scratch}/src"
    os.makedirs(src)
    out, ckpt = f"{scratch}/ranking", f"{scratch}/ckpt"
    run_in_two_legs(spark, lambda: streaming_top_authors(
        staged_stream(spark, src, parts, streams.PUBLICATION_SCHEMA), out, ckpt, k=20,
        trigger={"availableNow": True}), parts, src)
    want = bibliography.TOP_AUTHORS_SQL.replace("LIMIT 100", "LIMIT 20")
    assert_same_rows(versioned.read_current(spark, out, prefix="batch="), want, sf01)


def test_cell_upsert_over_batches_and_restart(spark, sf01, scratch):
    parts = split_into_files(f"{sf01}/cell_updates.parquet", f"{scratch}/parts", 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"
    run_in_two_legs(spark, lambda: streaming_cell_upsert(
        staged_stream(spark, src, parts, streams.CELL_SCHEMA), f"{sf01}/cells.parquet", store, ckpt,
        trigger={"availableNow": True}, compact_every=3), parts, src)
    assert versioned.committed_versions(spark, f"{store}/snapshots", "batch=") == ["batch=000000000002"]
    assert len(versioned.committed_versions(spark, f"{store}/deltas", "batch=")) == 4
    assert_same_rows(read_cell_store(spark, store, f"{sf01}/cells.parquet"), cells.KEYED_UPSERT_SQL, sf01)


def test_streams_over_empty_tables(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    # Made-up empty input tables with the expected columns.
    tables = {
        "publications": pa.schema([("pub_id", pa.string()), ("title", pa.string()),
                                   ("author", pa.list_(pa.string())), ("year", pa.int32()), ("url", pa.string())]),
        "uptime_lines": pa.schema([("log_id", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]),
        "cells": pa.schema([("family", pa.string()), ("row_key", pa.string()), ("col_name", pa.string()),
                            ("value", pa.binary()), ("write_ts", pa.int64())]),
    }
    tables["cell_updates"] = tables["cells"]
    for name, schema in tables.items():
        pq.write_table(schema.empty_table(), f"{scratch}/{name}.parquet")
    assert streams.streaming_top_authors(spark, scratch).count() == 0
    assert streams.streaming_log_stats(spark, scratch).count() == 0
    assert streams.streaming_cell_upsert(spark, scratch).count() == 0


def test_statistics_and_rankings_start_anew_with_a_new_checkpoint(spark, odd, scratch):
    for leg in ("a", "b"):
        streaming_log_stats(spark.readStream.schema(streams.LINE_SCHEMA).option("pathGlobFilter", "uptime_lines.parquet").parquet(odd),
                            f"{scratch}/stats", f"{scratch}/stats-{leg}", trigger={"availableNow": True}).awaitTermination()
        streaming_top_authors(spark.readStream.schema(streams.PUBLICATION_SCHEMA).option("pathGlobFilter", "publications.parquet").parquet(odd),
                              f"{scratch}/top", f"{scratch}/top-{leg}", trigger={"availableNow": True}).awaitTermination()
    assert_same_rows(read_log_stats(spark, f"{scratch}/stats"), logs.LOG_STATS_SQL, odd)
    assert_same_rows(versioned.read_current(spark, f"{scratch}/top", prefix="batch="), bibliography.TOP_AUTHORS_SQL, odd)
