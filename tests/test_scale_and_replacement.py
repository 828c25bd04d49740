"""Answers that must not depend on a table's size, and outputs that replace earlier ones."""

import time

from pyspark.sql import functions as F
from marginalia.operators import graph, logs
from marginalia.operators.lookups import author_match
from marginalia.session import materialize
from marginalia.sources import bulk, reports
from marginalia.sources.catalog import read_table


def test_a_second_write_replaces_the_first(spark, scratch):
    for n in (3, 2):
        ranked = spark.range(1, n + 1).select(F.col("id").alias("rank"), F.concat(F.lit("a"), "id").alias("author"), F.lit(n).alias("n"))
        reports.report_sink(ranked, f"{scratch}/report", "author")
        ranked.write.parquet(f"{scratch}/source-{n}")
        bulk.dataset_copy(spark, f"{scratch}/source-{n}", f"{scratch}/copy")
    assert [r.value for r in spark.read.text(f"{scratch}/report").collect()] == ["a1: 2", "a2: 2"]
    copy = spark.read.parquet(f"{scratch}/copy")
    assert copy.columns == ["rank", "author", "n"] and copy.count() == 2


def test_log_restart_points(spark):
    # Made-up log: the uptime drops at lines 4 and 7; other lines are skipped.
    ups = ["5 days,  3:02", "5 days", None, "1 min", "59 min", "1:00", "2 min", "1 day,  4 min", "1 day"]
    rows = [("h-1", i, "error" if u is None else f" 10:00:00 up {u},  2 users,  load average: 0.1, 0.2, 0.3")
            for i, u in enumerate(ups, 1)]
    frame = spark.createDataFrame(rows, "log_id string, line_no long, line string")
    for block in (2, 1000):
        got = sorted(tuple(r)[1:] for r in logs.log_restart_points(frame, block_size=block).collect())
        assert got == [(2, 7200, 1, 7382), (4, 1, 2, 7200), (7, 2, 6, 60), (9, 1440, 8, 1444)]


def test_pairs_of_a_paper_with_many_authors(spark):
    paper = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: i.cast("string")).alias("author"))
    assert graph.coauthor_pairs(paper).count() == 3000 * 2999 // 2
    chain = spark.range(300).select(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string")).alias("author"))
    assert graph.coauthor_components(chain).select("component", "component_size").distinct().collect() == [("0", 301)]


def test_written_steps_leave_no_shuffle_files(spark):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in found.split("\n") if "/shuffle_" in name}

    before = files()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert materialize(counts, "counts").select("k").collect()
    deadline = time.time() + 10
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before
