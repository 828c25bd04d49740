"""The language model against plain estimates from dictionaries."""

from __future__ import annotations

import math
from collections import Counter

from marginalia.llm.quality import LENGTH, kneser_ney, run_counts


def plain_estimates(counts: dict[bytes, int]) -> dict[bytes, float]:
    """Interpolated modified Kneser-Ney probability of each run's last byte after the others."""
    if b"" in counts:
        return {b"": 1 / 256}
    shorter = Counter({run[1:]: 0 for run in counts})
    for run, n in counts.items():
        shorter[run[1:]] += n > 0
    below = plain_estimates(shorter)
    of = Counter(counts.values())
    share = of[1] / max(of[1] + 2 * of[2], 1)
    cut = [0] + [min(max(i - (i + 1) * share * of[i + 1] / of[i] if of[i] and of[i + 1] else 0.5, 0.1), i - 0.1)
                 for i in (1, 2, 3)]
    total, left = Counter(), Counter()
    for run, n in counts.items():
        total[run[:-1]] += n
        left[run[:-1]] += cut[min(n, 3)]
    return {run: (n - cut[min(n, 3)] + left[run[:-1]] * below[run[1:]]) / total[run[:-1]] if total[run[:-1]] else below[run[1:]]
            for run, n in counts.items()}


def test_model_matches_plain_estimates(spark):
    texts = ["the river", "the stone", "the river bed", "a river é", "a stone bed", "", "the the the", "stone river bed"]
    held = Counter()
    for text in texts:
        padded = bytes(LENGTH - 1) + text.encode()
        held.update({padded[i:i + LENGTH] for i in range(len(padded) - LENGTH + 1)})
    rows = spark.createDataFrame([(1, t, False) for t in texts] + [(1, "only a copy", True)], "lang long, text string, copy boolean")
    found = {r.run.to_bytes(LENGTH, "big"): r.n for r in run_counts(rows.repartition(3)).collect()}
    assert {run: n for run, n in found.items() if n} == held and len(found) > len(held)
    counts = spark.createDataFrame([(1, int.from_bytes(run, "big"), n) for run, n in found.items()], "lang long, run long, n long")
    values = {r.run.to_bytes(LENGTH, "big"): r.value for r in kneser_ney(counts).collect()}
    expected = plain_estimates(found)
    assert values.keys() == expected.keys()
    assert all(math.isclose(values[run], math.log(p), abs_tol=1e-5) for run, p in expected.items())
