"""Host load-log jobs over the ``uptime_lines`` and ``log_files`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.operators import logs
from marginalia.session import work_path
from marginalia.sources import versioned
from marginalia.sources.catalog import read_table
from marginalia.sources.text_files import file_mtimes, numbered_lines

DEFAULT_BASELINE = "wrk-0000-20230101"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uptime_lines", ["log_id", "line_no", "line"])


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def load_samples(spark, tables_dir) -> DataFrame:
    """Typed samples (clock seconds and three loads) of every uptime line."""
    return logs.load_samples(_lines(spark, tables_dir))


def log_reject_lines(spark, tables_dir) -> DataFrame:
    """Log lines that are not load samples."""
    return logs.reject_lines(_lines(spark, tables_dir))


def nth_lines(spark, tables_dir, start: int = 2, step: int = 2) -> DataFrame:
    """Every step-th line of each log from line start on."""
    return logs.nth_lines(_lines(spark, tables_dir), start, step)


def log_line_count(spark, tables_dir) -> DataFrame:
    """Lines per log, error and blank lines included."""
    return logs.log_line_count(_lines(spark, tables_dir))


def log_time_span(spark, tables_dir) -> DataFrame:
    """Clock span from each log's first to its last sample."""
    return logs.log_time_span(_lines(spark, tables_dir))


def nonzero_load_count(spark, tables_dir, metric: str = "load5") -> DataFrame:
    """Samples per log whose chosen load average is not zero."""
    return logs.nonzero_load_count(_lines(spark, tables_dir), metric)


def even_line_chars(spark, tables_dir) -> DataFrame:
    """Characters plus newlines on each log's even-numbered lines."""
    return logs.even_line_chars(_lines(spark, tables_dir))


def host_load_summary(spark, tables_dir) -> DataFrame:
    """Mean and peak of the three load averages per log."""
    return logs.host_load_summary(_lines(spark, tables_dir))


def sample_gaps(spark, tables_dir) -> DataFrame:
    """Consecutive samples of a log that are not the nominal 10 s apart."""
    return logs.sample_gaps(_lines(spark, tables_dir))


def log_restart_points(spark, tables_dir) -> DataFrame:
    """Lines where a log's uptime drops back: the host, or the sampler's file, started over."""
    return logs.log_restart_points(_lines(spark, tables_dir))


def load_beside_baseline(spark, tables_dir, baseline: str = DEFAULT_BASELINE) -> DataFrame:
    """Each host's load samples beside the baseline host's load at the same moment."""
    return logs.load_beside_baseline(_lines(spark, tables_dir), baseline)


def log_stats_report(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Per-log statistics, written as a new version of the statistics table and read back."""
    root = out_root or work_path(spark, "log-stats")
    versioned.publish(logs.log_stats(_lines(spark, tables_dir)), root)
    return versioned.read_current(spark, root)


def log_ingest(spark, tables_dir, out_root: str | None = None) -> DataFrame:
    """Typed samples to ``<out>/samples``, other lines to ``<out>/rejects``; returns the samples."""
    root = out_root or work_path(spark, "log-ingest")
    lines = _lines(spark, tables_dir)
    versioned.publish(logs.load_samples(lines), f"{root}/samples")
    versioned.publish(logs.reject_lines(lines), f"{root}/rejects")
    return versioned.read_current(spark, f"{root}/samples")


def file_mtime_scan(spark, tables_dir) -> DataFrame:
    """Each log file's latest modification time, to the minute."""
    return logs.file_mtimes(_files(spark, tables_dir))


def log_lag(spark, tables_dir, baseline: str = DEFAULT_BASELINE) -> DataFrame:
    """Signed seconds from the baseline log's modification time to each log's."""
    return logs.log_lag(_files(spark, tables_dir), baseline)


def log_lag_report(spark, tables_dir, baseline: str = DEFAULT_BASELINE, out_root: str | None = None) -> DataFrame:
    """The lag table, written as a new version and read back."""
    root = out_root or work_path(spark, "log-lag")
    versioned.publish(logs.log_lag(_files(spark, tables_dir), baseline), root)
    return versioned.read_current(spark, root)


def log_file_check(spark, tables_dir) -> DataFrame:
    """Recorded copies and sizes of each log file next to the lines actually collected."""
    return logs.log_file_check(_lines(spark, tables_dir), _files(spark, tables_dir))


def log_copy_verify(spark, tables_dir) -> DataFrame:
    """Whether each copy of a log file holds the bytes of the collected log, by checksum."""
    return logs.log_copy_verify(_lines(spark, tables_dir), read_table(spark, tables_dir, "log_copies"))


def _log_id(path: str) -> Column:
    """The file name without its extension.  It is cut off first: a pattern that looks for it along the
    whole path takes longer than all else that is done with a line."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "").alias("log_id")


def raw_log_lines(spark: SparkSession, logs_path: str) -> DataFrame:
    """``(log_id, line_no, line)`` from raw log files; ``log_id`` is the file name without
    its extension, lines are numbered per file in file order."""
    lines = numbered_lines(spark, logs_path)
    return lines.select(_log_id("path"), "line_no", "line")


def ingest_log_files(spark: SparkSession, logs_path: str, out_root: str) -> DataFrame:
    """Raw log files to typed samples (``<out>/samples``) and rejects (``<out>/rejects``)."""
    lines = raw_log_lines(spark, logs_path)
    versioned.publish(logs.load_samples(lines), f"{out_root}/samples")
    versioned.publish(logs.reject_lines(lines), f"{out_root}/rejects")
    return versioned.read_current(spark, f"{out_root}/samples")


def log_file_hourly_load(spark: SparkSession, logs_path: str, out_root: str) -> DataFrame:
    """Ingest raw log files as :func:`ingest_log_files` does; return each host's load per hour."""
    return logs.hourly_load(ingest_log_files(spark, logs_path, out_root))


def log_files_from_disk(spark: SparkSession, logs_path: str) -> DataFrame:
    """``(log_id, host, mtime, size_bytes)`` of raw log files named ``<host>-<yyyymmdd>...``."""
    files = file_mtimes(spark, logs_path)
    host = F.regexp_extract(_log_id("path"), r"^(.*)-[0-9]{8}(-[0-9]+)?$", 1)
    return files.select(_log_id("path"), host.alias("host"), "mtime", "size_bytes")


# Reference SQL (DuckDB).
_N = r"[0-9]+(?:\.[0-9]+)?"
_SAMPLE_RE = rf"(?s) *[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} up .*load average: {_N}, {_N}, {_N}"
_LOADS_RE = rf"(?s)^.*load average: ({_N}), ({_N}), ({_N})$"

SAMPLES_SQL = f"""
SELECT log_id, line_no,
  CAST(CAST(regexp_extract(line, '^ *([0-9]+):', 1) AS INT) * 3600
     + CAST(regexp_extract(line, '^ *[0-9]+:([0-9]+):', 1) AS INT) * 60
     + CAST(regexp_extract(line, '^ *[0-9]+:[0-9]+:([0-9]+)', 1) AS INT) AS INT) AS clock_s,
  CAST(regexp_extract(line, '{_LOADS_RE}', 1) AS DOUBLE) AS load1,
  CAST(regexp_extract(line, '{_LOADS_RE}', 2) AS DOUBLE) AS load5,
  CAST(regexp_extract(line, '{_LOADS_RE}', 3) AS DOUBLE) AS load15
FROM uptime_lines WHERE regexp_full_match(line, '{_SAMPLE_RE}')
"""

REJECT_LINES_SQL = f"SELECT log_id, line_no, line FROM uptime_lines WHERE NOT regexp_full_match(line, '{_SAMPLE_RE}')"

NTH_LINES_SQL = "SELECT log_id, line_no, line FROM uptime_lines WHERE line_no >= 2 AND (line_no - 2) % 2 = 0"

LOG_LINE_COUNT_SQL = "SELECT log_id, count(*) AS n_lines FROM uptime_lines GROUP BY log_id"

LOG_STATS_SQL = f"""
WITH s AS ({SAMPLES_SQL}),
st AS (SELECT log_id, CAST(arg_max(clock_s, line_no) - arg_min(clock_s, line_no) AS BIGINT) AS span_s,
              count(*) FILTER (WHERE load5 <> 0) AS nz FROM s GROUP BY log_id),
l AS (SELECT log_id, count(*) AS n_lines,
             CAST(coalesce(sum(CASE WHEN line_no % 2 = 0 THEN length(line) + 1 ELSE 0 END), 0) AS BIGINT) AS ec
      FROM uptime_lines GROUP BY log_id)
SELECT l.log_id, l.n_lines, st.span_s, coalesce(st.nz, 0) AS n_nonzero_load5, l.ec AS even_line_chars
FROM l LEFT JOIN st USING (log_id)
"""

LOG_TIME_SPAN_SQL = f"SELECT log_id, span_s FROM ({LOG_STATS_SQL})"
NONZERO_LOAD_COUNT_SQL = f"SELECT log_id, n_nonzero_load5 AS n FROM ({LOG_STATS_SQL})"
EVEN_LINE_CHARS_SQL = f"SELECT log_id, even_line_chars AS n_chars FROM ({LOG_STATS_SQL})"

HOST_LOAD_SUMMARY_SQL = f"""
SELECT log_id, count(*) AS n_samples,
       CAST(sum(CAST(load1 AS DECIMAL(18,2))) AS DOUBLE) / count(load1) AS avg_load1,
       CAST(sum(CAST(load5 AS DECIMAL(18,2))) AS DOUBLE) / count(load5) AS avg_load5,
       CAST(sum(CAST(load15 AS DECIMAL(18,2))) AS DOUBLE) / count(load15) AS avg_load15,
       max(load1) AS max_load1, max(load5) AS max_load5, max(load15) AS max_load15
FROM ({SAMPLES_SQL}) GROUP BY log_id
"""

SAMPLE_GAPS_SQL = f"""
WITH s AS ({SAMPLES_SQL}),
p AS (SELECT log_id, lag(line_no) OVER w AS prev_line_no, line_no,
             CAST(((clock_s - lag(clock_s) OVER w) % 86400 + 86400) % 86400 AS INT) AS delta_s
      FROM s WINDOW w AS (PARTITION BY log_id ORDER BY line_no))
SELECT * FROM p WHERE prev_line_no IS NOT NULL AND delta_s <> 10
"""

LOAD_BESIDE_BASELINE_SQL = f"""
WITH named AS (SELECT *, try_strptime(regexp_extract(log_id, '^(.+)-([0-9]{{8}})(-[0-9]+)?$', 2), '%Y%m%d') AS day
               FROM ({SAMPLES_SQL})),
turned AS (SELECT *, coalesce(clock_s < lag(clock_s) OVER (PARTITION BY log_id ORDER BY line_no), false) AS t
           FROM named WHERE day IS NOT NULL),
dated AS (SELECT log_id, line_no, load5, day + to_seconds(clock_s)
                 + to_days(CAST(sum(CAST(t AS INT)) OVER (PARTITION BY log_id ORDER BY line_no) AS INT)) AS moment FROM turned),
base AS (SELECT moment, arg_max(load5, line_no) AS load5 FROM dated WHERE log_id = '{DEFAULT_BASELINE}' GROUP BY moment)
SELECT d.log_id, d.line_no, d.moment::TIMESTAMPTZ AS sampled_at, d.load5, b.moment::TIMESTAMPTZ AS base_at, b.load5 AS base_load5
FROM dated d ASOF LEFT JOIN base b ON d.moment >= b.moment WHERE d.log_id <> '{DEFAULT_BASELINE}'
"""

FILE_MTIME_SCAN_SQL = """
SELECT log_id, arg_max(host, mtime) AS host, date_trunc('minute', max(mtime)) AS mtime FROM log_files GROUP BY log_id
"""

LOG_LAG_SQL = f"""
WITH t AS (SELECT log_id, date_trunc('minute', max(mtime)) AS m FROM log_files GROUP BY log_id)
SELECT t.log_id, CAST(epoch(t.m) - epoch(b.m) AS BIGINT) AS lag_s
FROM t, (SELECT m FROM t WHERE log_id = '{DEFAULT_BASELINE}') b
"""

LOG_FILE_CHECK_SQL = """
WITH c AS (SELECT log_id, count(*) AS n_lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS line_bytes
           FROM uptime_lines GROUP BY log_id),
f AS (SELECT log_id, count(*) AS n_copies, arg_max(size_bytes, mtime) AS size_bytes FROM log_files GROUP BY log_id)
SELECT coalesce(f.log_id, c.log_id) AS log_id, coalesce(f.n_copies, 0) AS n_copies, f.size_bytes,
       coalesce(c.n_lines, 0) AS n_lines, coalesce(c.line_bytes, 0) AS line_bytes
FROM f FULL OUTER JOIN c ON f.log_id = c.log_id
"""

LOG_COPY_VERIFY_SQL = """
WITH collected AS (SELECT log_id, md5(string_agg(line || chr(10), '' ORDER BY line_no)) AS digest
                   FROM uptime_lines GROUP BY log_id),
versions AS (SELECT log_id, count(DISTINCT lower(md5)) AS n_versions FROM log_copies GROUP BY log_id)
SELECT copy_id, c.log_id, CASE WHEN c.md5 IS NULL THEN 'unknown'
         WHEN lower(c.md5) = coalesce(digest, md5('')) THEN 'same' ELSE 'different' END AS status, n_versions
FROM log_copies c JOIN versions USING (log_id) LEFT JOIN collected USING (log_id)
"""
