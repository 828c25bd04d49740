"""The watch for late samples and restarts, with lines in any order, and after a stop."""

import random

from marginalia.streaming.log_gaps import read_log_gaps, streaming_log_gaps

LINES = "log_id string, line_no long, line string"


def made_up_log(rng, name, n):
    """Lines of an invented host log, and the reports it should give."""
    lines, reports, before, clock, up = [], [], None, 86000, 100
    for line in range(1, n + 1):
        clock, up = (clock + rng.choice([10, 10, 10, 12, 5, 90])) % 86400, up + 1 if rng.random() > 0.1 else 3
        if rng.random() < 0.2:
            lines.append((name, line, rng.choice(["", "ssh: timed out"])))
            continue
        stamp = f"{clock // 3600:02}:{clock // 60 % 60:02}:{clock % 60:02}"
        lines.append((name, line, f" {stamp} up {up // 60}:{up % 60:02},  2 users,  load average: 0.00, 0.10, 0.05"))
        if before:
            gap = (clock - before[1]) % 86400
            if up < before[2] or gap > 10:
                reports.append((name, line, before[0], "restart" if up < before[2] else "gap", gap))
        before = line, clock, up
    return lines, reports


def test_order_batches_and_a_stop_change_nothing(spark, scratch):
    rng = random.Random(4)
    logs = [made_up_log(rng, f"h-{i}", n) for i, n in enumerate((1, 60, 90))]
    lines = [line for found, _ in logs for line in found]
    want = sorted(report for _, found in logs for report in found)
    rng.shuffle(lines)
    lines += lines[:20]  # delivered again
    spark.createDataFrame([], LINES).write.parquet(f"{scratch}/lines")
    source = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/lines")

    def arrive(part):
        for i in range(0, len(part), 60):
            spark.createDataFrame(part[i:i + 60], LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        streaming_log_gaps(source, f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
        return sorted(tuple(r) for r in read_log_gaps(spark, f"{scratch}/out").collect())

    early = arrive(lines[:100])
    assert early and early != want
    assert arrive(lines[100:]) == want
