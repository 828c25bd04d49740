"""Late samples and restarts, reported while the log lines arrive.

The lines of a log may come in any order and batch.  What has arrived forms *stretches* of
neighbouring line numbers, and the state keeps only the bounds and the outer samples of each.
Lines that arrive in order make one stretch, however long the log is.  Where two stretches meet, the
samples on both sides are known to be neighbours, and their report is final.

Until then, the samples on both sides of missing lines are compared with each other as well, so a
failing host is seen at once.  Such a report is corrected when the missing lines arrive: reports
go to a :class:`~marginalia.streaming.keyed_store.KeyedStore`, where the newest one of a line counts.
Lines that are delivered again change nothing.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marginalia.functions.uptime import clock_seconds, is_sample, uptime_minutes
from marginalia.operators.logs import NOMINAL_GAP_S, SECONDS_PER_DAY
from marginalia.streaming.keyed_store import BATCH_COL, DEFAULT_COMPACT_EVERY, KeyedStore, newest_batch_per_key

GAP_COLUMNS = ("log_id", "line_no", "prev_line_no", "kind", "gap_s")
GAP_SCHEMA = "log_id string, line_no bigint, prev_line_no bigint, kind string, gap_s int"
Sample = tuple[int, int, int]  # line number, clock in seconds, uptime in minutes


class Stretches:
    """Lines seen of one log: ``[start, end, first sample, last sample, whether the first is reported]``."""

    def __init__(self, rows: list[list], nominal_s: int = NOMINAL_GAP_S):
        self.rows, self.nominal_s = rows, nominal_s
        self.reports: dict[int, tuple] = {}

    def _report(self, before: Sample, sample: Sample, known: bool) -> bool:
        """Report ``sample`` if it is late or a restart, or if an earlier report no longer holds."""
        gap = (sample[1] - before[1]) % SECONDS_PER_DAY
        kind = "restart" if sample[2] < before[2] else "gap" if gap > self.nominal_s else None
        if kind or known:
            self.reports[sample[0]] = before[0], kind, gap
        return kind is not None

    def add(self, line: int, sample: Sample | None) -> None:
        at = bisect_right(self.rows, line, key=lambda row: row[0])
        if at and self.rows[at - 1][1] >= line:
            return
        self.rows.insert(at, [line, line, sample, sample, False])
        for i in (at + 1, at):  # join the stretch behind, then the one before
            if 0 < i < len(self.rows) and self.rows[i - 1][1] + 1 == self.rows[i][0]:
                left, right = self.rows[i - 1], self.rows.pop(i)
                if left[3] and right[2]:
                    self._report(left[3], right[2], right[4])
                left[1] = right[1]
                if not left[2]:
                    left[2], left[4] = right[2], right[4]
                left[3] = right[3] or left[3]

    def compare_across_gaps(self) -> None:
        """Report on the first sample of each stretch by what has arrived so far."""
        before = None
        for row in self.rows:
            if before and row[2]:
                row[4] = self._report(before, row[2], row[4])
            before = row[3] or before


def _watch(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stretches = Stretches(json.loads(state.get[0]) if state.exists else [])
    for part in parts:
        for line, clock, uptime in part.sort_values("line_no")[["line_no", "clock_s", "uptime_min"]].itertuples(index=False):
            stretches.add(int(line), None if pd.isna(clock) else (int(line), int(clock), int(uptime)))
    stretches.compare_across_gaps()
    state.update((json.dumps(stretches.rows),))
    rows = [(key[0], line, *report) for line, report in stretches.reports.items()]
    yield pd.DataFrame(rows, columns=list(GAP_COLUMNS)).astype({"line_no": "int64", "prev_line_no": "int64", "gap_s": "int32"})


def gap_store(out_root: str, compact_every: int = DEFAULT_COMPACT_EVERY) -> KeyedStore:
    return KeyedStore(out_root, (*GAP_COLUMNS, BATCH_COL), newest_batch_per_key(["log_id", "line_no"]), compact_every=compact_every)


def read_log_gaps(spark: SparkSession, out_root: str) -> DataFrame:
    """All reports as they stand: ``(log_id, line_no, prev_line_no, kind, gap_s)``."""
    return gap_store(out_root).read(spark, f"{GAP_SCHEMA}, {BATCH_COL} bigint").where("kind is not null").select(*GAP_COLUMNS)


def streaming_log_gaps(lines_stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None,
                       compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start the watch on a stream of ``(log_id, line_no, line)``."""
    store = gap_store(out_root, compact_every)
    uptime = F.when(is_sample("line"), uptime_minutes("line"))
    samples = lines_stream.select("log_id", "line_no", uptime.alias("uptime_min"),
                                  F.when(uptime.isNotNull(), clock_seconds("line")).alias("clock_s"))
    reports = samples.groupBy("log_id").applyInPandasWithState(
        _watch, GAP_SCHEMA, "stretches string", "append", GroupStateTimeout.NoTimeout)

    def merge(batch: DataFrame, batch_id: int) -> None:
        number = store.number_of(batch.sparkSession, batch_id)
        store.append_batch(batch.withColumn(BATCH_COL, F.lit(number).cast("long")), number)

    return (reports.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
