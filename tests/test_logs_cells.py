import time
from pathlib import Path

import pytest

from marginalia.plans import cells, logs
from tests.compare import assert_same_rows

LOG_CASES = [
    ("load_samples", logs.SAMPLES_SQL),
    ("log_ingest", logs.SAMPLES_SQL),
    ("log_reject_lines", logs.REJECT_LINES_SQL),
    ("nth_lines", logs.NTH_LINES_SQL),
    ("log_line_count", logs.LOG_LINE_COUNT_SQL),
    ("log_time_span", logs.LOG_TIME_SPAN_SQL),
    ("nonzero_load_count", logs.NONZERO_LOAD_COUNT_SQL),
    ("even_line_chars", logs.EVEN_LINE_CHARS_SQL),
    ("log_stats_report", logs.LOG_STATS_SQL),
    ("host_load_summary", logs.HOST_LOAD_SUMMARY_SQL),
    ("sample_gaps", logs.SAMPLE_GAPS_SQL),
    ("file_mtime_scan", logs.FILE_MTIME_SCAN_SQL),
    ("log_lag", logs.LOG_LAG_SQL),
    ("log_lag_report", logs.LOG_LAG_SQL),
    ("log_file_check", logs.LOG_FILE_CHECK_SQL),
]

CELL_CASES = [
    ("keyed_upsert", cells.KEYED_UPSERT_SQL),
    ("cell_store_load", cells.KEYED_UPSERT_SQL),
    ("cell_value_decode", cells.CELL_VALUE_DECODE_SQL),
    ("upsert_conflicts", cells.UPSERT_CONFLICTS_SQL),
    ("family_summary", cells.FAMILY_SUMMARY_SQL),
    ("sharded_write", cells.SHARDED_WRITE_SQL),
    ("dataset_copy", cells.DATASET_COPY_SQL),
]


@pytest.mark.parametrize("name,sql", LOG_CASES, ids=[c[0] for c in LOG_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_logs_match_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(logs, name)(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("name,sql", CELL_CASES, ids=[c[0] for c in CELL_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_cells_match_reference_sql(spark, request, which, name, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(cells, name)(spark, tables_dir), sql, tables_dir)


def test_raw_log_files(spark, scratch):
    import os
    from marginalia.operators.logs import log_lag
    # Made-up raw logs: two hosts, one with an error line.
    a = [" 10:00:00 up 5 min,  1 user,  load average: 0.00, 0.10, 0.05",
         "-bash: uptime: command not found",
         " 10:00:20 up 5 min,  1 user,  load average: 0.20, 0.00, 0.05"]
    b = [" 10:00:00 up 1 day,  2:00,  3 users,  load average: 1.00, 2.00, 3.00"]
    for name, lines, mtime in (("wrk-1-20240101.log", a, 1_700_000_050), ("wrk-2-20240101.log", b, 1_700_001_070)):
        path = os.path.join(scratch, name)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (mtime, mtime))
    samples = logs.ingest_log_files(spark, os.path.join(scratch, "*.log"), os.path.join(scratch, "out"))
    got = sorted((r.log_id, r.line_no, r.clock_s, r.load5) for r in samples.collect())
    assert got == [("wrk-1-20240101", 1, 36000, 0.1), ("wrk-1-20240101", 3, 36020, 0.0),
                   ("wrk-2-20240101", 1, 36000, 2.0)]
    files = logs.log_files_from_disk(spark, os.path.join(scratch, "*.log"))
    assert sorted((r.log_id, r.host) for r in files.collect()) == [("wrk-1-20240101", "wrk-1"),
                                                                  ("wrk-2-20240101", "wrk-2")]
    lag = dict((r.log_id, r.lag_s) for r in log_lag(files, "wrk-1-20240101").collect())
    assert lag == {"wrk-1-20240101": 0, "wrk-2-20240101": 1020}


def test_hourly_load_follows_the_clock_past_midnight(spark):
    import datetime as dt
    # Made-up samples; blocks of two lines, so that days carry over from block to block.
    clocks = [86395, 5, 3600, 10, 20]
    rows = [("wrk-0001-20230105", i + 1, c, 1.0 + i) for i, c in enumerate(clocks)] + [("other", 1, 0, 9.0), ("x-20231399", 1, 0, 9.0)]
    samples = spark.createDataFrame(rows, "log_id string, line_no bigint, clock_s int, load5 double")
    from marginalia.operators.logs import hourly_load
    got = {(r.host, r.hour): (r.n_samples, r.avg_load5, r.max_load5) for r in hourly_load(samples, block_size=2).collect()}
    at = lambda day, hour: ("wrk-0001", dt.datetime(2023, 1, day, hour))
    assert got == {at(5, 23): (1, 1.0, 1.0), at(6, 0): (1, 2.0, 2.0), at(6, 1): (1, 3.0, 3.0), at(7, 0): (2, 4.5, 5.0)}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_log_copies_match_reference_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(logs.log_copy_verify(spark, tables_dir), logs.LOG_COPY_VERIFY_SQL, tables_dir)


def test_log_checksums_span_batches():
    import hashlib

    import pandas as pd
    from marginalia.operators.logs import _digests
    # Made-up lines, with a log cut across two batches and an empty batch.
    batches = [pd.DataFrame({"log_id": ids, "line": lines}) for ids, lines in
               ((["a", "b"], ["1", "é"]), ([], []), (["b", "c"], ["", "3"]))]
    got = pd.concat(_digests(iter(batches)))
    md5 = lambda text: hashlib.md5(text.encode()).hexdigest()
    assert list(got.itertuples(index=False, name=None)) == [("a", md5("1\n")), ("b", md5("é\n\n")), ("c", md5("3\n"))]


def test_log_names_come_quickly_from_long_paths(spark, scratch):
    folder = Path(scratch, *["d" * 200] * 12)
    folder.mkdir(parents=True)
    (folder / "wrk-0001-20230101.old.log").write_text("a line\n" * 50_000)
    began = time.monotonic()
    got = logs.raw_log_lines(spark, str(folder)).groupBy("log_id").count().collect()
    assert [tuple(r) for r in got] == [("wrk-0001-20230101.old", 50_000)]
    assert time.monotonic() - began < 60
