"""Host load-log operators over ``(log_id, line_no, line)`` tables.

Per-log statistics are single hash aggregations (partial aggregation runs before
the shuffle, so a log holding a large share of all lines costs no more than its
bytes).  Order-dependent steps use the blocked operators of
:mod:`marginalia.operators.ordered` instead of one window per log.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginalia.functions.uptime import clock_seconds, is_sample, load_value, parse_sample_columns, uptime_minutes
from marginalia.operators.ordered import DEFAULT_BLOCK, exclusive_running_sum, previous_row
from marginalia.session import materialize

LOAD_METRICS = ("load1", "load5", "load15")
NOMINAL_GAP_S = 10
SECONDS_PER_DAY = 86400


def load_samples(lines: DataFrame) -> DataFrame:
    """``(log_id, line_no, clock_s, load1, load5, load15)`` for every sample line."""
    return lines.where(is_sample("line")).select("log_id", "line_no", *parse_sample_columns("line"))


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not samples (error text, blank lines), unchanged."""
    return lines.where(~is_sample("line")).select("log_id", "line_no", "line")


def nth_lines(lines: DataFrame, start: int = 2, step: int = 2) -> DataFrame:
    """Every ``step``-th line of each log from line ``start`` on (``1, 1`` keeps all)."""
    return lines.where((F.col("line_no") >= start) & (((F.col("line_no") - start) % step) == 0)).select(
        "log_id", "line_no", "line")


def _span() -> Column:
    """Clock of the last sample by line number minus clock of the first (null without samples).
    Non-sample lines have a null ordering value, which ``max_by`` and ``min_by`` skip."""
    order = F.when(is_sample("line"), F.col("line_no"))
    clock = clock_seconds("line")
    return (F.max_by(clock, order) - F.min_by(clock, order)).cast("long")


def _metric(metric: str) -> Column:
    return load_value("line", LOAD_METRICS.index(metric) + 1)


def _even_chars() -> Column:
    return F.coalesce(F.sum(F.when(F.col("line_no") % 2 == 0, F.length("line") + 1).otherwise(0)),
                      F.lit(0)).cast("long")


def log_line_count(lines: DataFrame) -> DataFrame:
    return lines.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_lines"))


def log_time_span(lines: DataFrame) -> DataFrame:
    return lines.groupBy("log_id").agg(_span().alias("span_s"))


def nonzero_load_count(lines: DataFrame, metric: str = "load5") -> DataFrame:
    if metric not in LOAD_METRICS:
        raise ValueError(f"metric must be one of {LOAD_METRICS}")
    return lines.groupBy("log_id").agg(F.count_if(is_sample("line") & (_metric(metric) != 0)).alias("n"))


def even_line_chars(lines: DataFrame) -> DataFrame:
    return lines.groupBy("log_id").agg(_even_chars().alias("n_chars"))


def log_stats(lines: DataFrame) -> DataFrame:
    """``(log_id, n_lines, span_s, n_nonzero_load5, even_line_chars)`` in one aggregation."""
    return lines.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _span().alias("span_s"),
        F.count_if(is_sample("line") & (_metric("load5") != 0)).alias("n_nonzero_load5"),
        _even_chars().alias("even_line_chars"))


def _exact_mean(col: str) -> Column:
    """Mean of decimal numbers: summed exactly, to 18 places, and divided once, so the result does
    not depend on the order in which partial sums are combined."""
    return (F.sum(F.col(col).cast("decimal(38,18)")).cast("double") / F.count(col)).alias(f"avg_{col}")


def host_load_summary(lines: DataFrame) -> DataFrame:
    """Per log with samples: count, mean and maximum of each load average."""
    s = load_samples(lines)
    return s.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[_exact_mean(m) for m in LOAD_METRICS],
        *[F.max(m).alias(f"max_{m}") for m in LOAD_METRICS])


def sample_gaps(lines: DataFrame, nominal_s: int = NOMINAL_GAP_S, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(log_id, prev_line_no, line_no, delta_s)`` where consecutive samples are not
    ``nominal_s`` apart; ``delta_s`` is taken modulo one day, so midnight is no gap."""
    s = load_samples(lines).select("log_id", "line_no", "clock_s")
    paired = previous_row(s, ["log_id"], "line_no", ["clock_s"], block_size=block_size)
    delta = F.pmod(F.col("clock_s") - F.col("prev_clock_s"), F.lit(SECONDS_PER_DAY)).cast("int")
    return (paired.where(F.col("prev_line_no").isNotNull())
            .select("log_id", "prev_line_no", "line_no", delta.alias("delta_s"))
            .where(F.col("delta_s") != nominal_s))


def file_mtimes(log_files: DataFrame) -> DataFrame:
    """``(log_id, host, mtime)``: each log's latest copy time, truncated to the minute."""
    latest = log_files.groupBy("log_id").agg(F.max_by("host", "mtime").alias("host"),
                                             F.max("mtime").alias("mtime"))
    return latest.select("log_id", "host", F.date_trunc("minute", "mtime").alias("mtime"))


def log_lag(log_files: DataFrame, baseline: str) -> DataFrame:
    """``(log_id, lag_s)``: signed seconds from the baseline log's time to each log's.

    The baseline time is a scalar subquery (one value), so no join or broadcast of a
    table is involved; an absent baseline gives an empty result.
    """
    times = file_mtimes(log_files)
    base = times.where(F.col("log_id") == baseline).select(F.max("mtime")).scalar()
    lag = (F.unix_seconds("mtime") - F.unix_seconds(base)).cast("long")
    return times.select("log_id", lag.alias("lag_s")).where(F.col("lag_s").isNotNull())


def log_file_check(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """``(log_id, n_copies, size_bytes, n_lines, line_bytes)`` for every log in either table:
    copies and latest recorded size from the file metadata next to the lines and UTF-8
    bytes (newlines included) actually collected, to spot empty, missing or truncated logs."""
    collected = lines.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("line_bytes"))
    files = log_files.groupBy("log_id").agg(F.count(F.lit(1)).alias("n_copies"),
                                            F.max_by("size_bytes", "mtime").alias("size_bytes"))
    joined = files.join(collected, "log_id", "full")
    return joined.select("log_id", F.coalesce("n_copies", F.lit(0)).alias("n_copies"), "size_bytes",
                         F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                         F.coalesce("line_bytes", F.lit(0)).cast("long").alias("line_bytes"))


def log_restart_points(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(log_id, line_no, uptime_min, prev_line_no, prev_uptime_min)`` of samples whose uptime is lower
    than that of the log's previous sample: a log cut there has an uptime that never drops."""
    samples = (lines.where(is_sample("line")).select("log_id", "line_no", uptime_minutes("line").alias("uptime_min"))
               .where(F.col("uptime_min").isNotNull()))
    return (previous_row(samples, ["log_id"], "line_no", ["uptime_min"], block_size=block_size)
            .where(F.col("uptime_min") < F.col("prev_uptime_min"))
            .select("log_id", "line_no", "uptime_min", "prev_line_no", "prev_uptime_min"))


LOG_NAME = r"(?s)^(.+)-([0-9]{8})(?:-[0-9]+)?\z"


def dated_samples(samples: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(log_id, line_no, at, load5)``, with ``at`` in seconds since 1970.

    A log is named ``<host>-<yyyymmdd>``, perhaps with ``-<n>`` behind; that is the date of its first
    sample, and each time its clock goes back a day has passed.  Logs named otherwise are left out.
    """
    first_day = F.try_to_timestamp(F.nullif(F.regexp_extract("log_id", LOG_NAME, 2), F.lit("")), F.lit("yyyyMMdd"))
    dated = samples.select("log_id", "line_no", "clock_s", "load5", F.unix_seconds(first_day).alias("day_s"))
    paired = previous_row(dated.where(F.col("day_s").isNotNull()), ["log_id"], "line_no", ["clock_s"], block_size=block_size)
    turned = paired.withColumn("turned", F.coalesce((F.col("clock_s") < F.col("prev_clock_s")).cast("long"), F.lit(0)))
    days = exclusive_running_sum(turned, ["log_id"], "line_no", "turned", "days", block_size)
    at = F.col("day_s") + (F.col("days") + F.col("turned")) * SECONDS_PER_DAY + F.col("clock_s")
    return days.select("log_id", "line_no", at.alias("at"), "load5")


def hourly_load(samples: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``(host, hour, n_samples, avg_load5, max_load5)`` of :func:`dated_samples`."""
    hour = F.timestamp_seconds(F.col("at") - F.col("at") % 3600)
    return dated_samples(samples, block_size).groupBy(F.regexp_extract("log_id", LOG_NAME, 1).alias("host"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_samples"), _exact_mean("load5"), F.max("load5").alias("max_load5"))


def load_beside_baseline(lines: DataFrame, baseline: str, span_s: int = 600) -> DataFrame:
    """``(log_id, line_no, sampled_at, load5, base_at, base_load5)``: every sample of the other logs
    beside the baseline's latest sample at or before it, null if there is none.

    An as-of join without a join: all samples are sorted together within short spans of time, and
    the baseline's last sample runs along.  Spans that begin without one take it from a table of
    one row a span.
    """
    is_base = F.col("log_id") == baseline
    span = F.floor(F.col("at") / span_s)
    samples = materialize(dated_samples(load_samples(lines)).select("*", is_base.alias("is_base"), span.alias("span")),
                          "dated-samples")
    base = F.when(F.col("is_base"), F.struct("at", "line_no", "load5"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (samples.groupBy("span").agg(F.max(base).alias("newest"))
               .select("span", F.last("newest", ignorenulls=True).over(before).alias("carried")))
    so_far = Window.partitionBy("span").orderBy("at", F.desc("is_base"), "line_no").rowsBetween(Window.unboundedPreceding, 0)
    return (samples.withColumn("base", F.last(base, ignorenulls=True).over(so_far)).where(~F.col("is_base")).join(carried, "span")
            .withColumn("base", F.coalesce("base", "carried"))
            .select("log_id", "line_no", F.timestamp_seconds("at").alias("sampled_at"), "load5",
                    F.timestamp_seconds("base.at").alias("base_at"), F.col("base.load5").alias("base_load5")))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """MD5 of each log in lines sorted by log; a log may span batches, so one digest stays open."""
    open_log, digest = None, None
    for batch in batches:
        done = []
        for log_id, lines in batch.groupby("log_id", sort=False)["line"]:
            if log_id != open_log:
                if digest:
                    done.append((open_log, digest.hexdigest()))
                open_log, digest = log_id, hashlib.md5(usedforsecurity=False)
            digest.update(("\n".join(lines) + "\n").encode())
        yield pd.DataFrame(done, columns=["log_id", "collected_md5"])
    if digest:
        yield pd.DataFrame([(open_log, digest.hexdigest())], columns=["log_id", "collected_md5"])


def log_copy_verify(lines: DataFrame, copies: DataFrame) -> DataFrame:
    """``(copy_id, log_id, status, n_versions)`` for every copy of a log file.

    ``status`` says whether the copy's checksum is that of the collected log (``same``, ``different``,
    or ``unknown`` without a checksum); ``n_versions`` counts the log's different checksums.  A
    checksum needs a log's bytes in order, so each log streams through one task, a batch at a time.
    """
    copies = copies.select("copy_id", "log_id", F.lower("md5").alias("md5"))
    versions = copies.groupBy("log_id").agg(F.count_distinct("md5").alias("n_versions"))
    collected = (lines.select("log_id", "line_no", "line").join(versions, "log_id", "left_semi")
                 .repartition("log_id").sortWithinPartitions("log_id", "line_no").select("log_id", "line")
                 .mapInPandas(_digests, "log_id string, collected_md5 string"))
    known = versions.join(collected, "log_id", "left").withColumn(
        "collected_md5", F.coalesce("collected_md5", F.md5(F.lit("").cast("binary"))))
    status = (F.when(F.col("md5").isNull(), "unknown").when(F.col("md5") == F.col("collected_md5"), "same")
              .otherwise("different"))
    return copies.join(known, "log_id").select("copy_id", "log_id", status.alias("status"), "n_versions")
