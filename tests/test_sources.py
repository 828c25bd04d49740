"""Sources and sinks: round trips, layout properties, numbering of raw files."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marginalia.plans import bibliography
from marginalia.sources import bulk, versioned
from marginalia.sources.catalog import read_table
from marginalia.sources.reports import read_report, report_sink
from tests.compare import spark_rows


def test_sharded_write_layout(spark, sf01, scratch):
    cells = read_table(spark, sf01, "cells")
    path = bulk.sharded_write(cells, os.path.join(scratch, "shards"), "row_key", shards=4)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    assert 1 <= len(files) <= 4
    ranges = []
    for f in files:
        keys = pq.read_table(os.path.join(path, f), columns=["row_key"]).column("row_key").to_pylist()
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo  # contiguous ranges, no key value in two shards
    assert Counter(spark_rows(spark.read.parquet(path))) == Counter(spark_rows(cells))




def test_repeated_sequence_values(spark):
    df = bulk.repeated_sequence(spark, n=4, times=3, start=1)
    assert [r.value for r in df.orderBy("pos").collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert df.agg(F.sum("value")).collect()[0][0] == 30


def test_dataset_copy_round_trip(spark, sf01, scratch):
    out = bulk.dataset_copy(spark, f"{sf01}/uptime_lines.parquet", os.path.join(scratch, "copy"))
    assert Counter(spark_rows(spark.read.parquet(out))) == Counter(spark_rows(read_table(spark, sf01, "uptime_lines")))


def test_report_replaced_by_second_write(spark, sf01, scratch):
    path = os.path.join(scratch, "report")
    ranked = bibliography.top_authors(spark, sf01, k=20)
    report_sink(ranked, path, "author")
    report_sink(ranked, path, "author")
    lines = read_report(spark, path).orderBy("line_no").collect()
    want = [f"{r.author}: {r.n}" for r in ranked.orderBy("rank").collect()]
    assert [r.line for r in lines] == want and [r.line_no for r in lines] == list(range(1, 21))
    assert spark.read.text(path).count() == 20


def test_reader_sees_newest_complete_version(spark, scratch):
    root = os.path.join(scratch, "table")
    versioned.publish(spark.range(3), root)
    versioned.publish(spark.range(5), root)
    os.makedirs(os.path.join(root, "v=9999999999999-unfinished"))  # a write still in progress
    assert versioned.read_current(spark, root).count() == 5


def test_replayed_batch_keeps_first_complete_attempt(spark, scratch):
    root = os.path.join(scratch, "stream-out")
    os.makedirs(os.path.join(root, "batch=000000000000", "a=0000000000000-dead"))  # an abandoned attempt
    first = versioned.publish_batch(spark.range(3), root, 0)
    again = versioned.publish_batch(spark.range(7), root, 0)
    assert first == again
    versioned.publish_batch(spark.range(5), root, 1)
    assert versioned.committed_versions(spark, root, "batch=") == ["batch=000000000000", "batch=000000000001"]
    assert versioned.read_all_batches(spark, root, "id long").count() == 8
    assert spark.read.parquet(versioned.latest_batch_before(spark, root, 1)).count() == 3


def test_command_line_writes_a_result_table(spark, sf001, scratch):
    from marginalia.__main__ import jobs, main
    assert "top_authors" in jobs() and "log_stats_report" in jobs()
    out = os.path.join(scratch, "cli-out")
    main(["top_authors", sf001, "--out", out])
    assert versioned.read_current(spark, out).count() > 0
