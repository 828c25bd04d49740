"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginalia.llm import hard_negatives as module
from marginalia.llm.hard_negatives import VerticalScan, among_best, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string, block int"


def expected(rows, asks):
    valid = [(i, [math.floor(256 * float(np.float32(x))) for x in v], lab) for i, v, lab, *_ in rows
             if lab is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, label in valid:
        if not asks(i):
            continue
        scored = sorted((-score(v, w), j, lab) for j, w, lab in valid if j != i)
        for ps, p, _ in [x for x in scored if x[2] == label][:5]:
            window = [(-s, j) for s, j, lab in scored if lab != label and 80 * -ps <= 100 * -s <= 100 * -ps]
            out += [(i, p, rank, j, -ps, s) for rank, (s, j) in enumerate(window[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [16, 4096])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(size=12) * 0.7).tolist(), int(rng.integers(3)), "x", 1) for i in range(150)]
    rows += [(200 + i, rows[6][1], i % 2, "x", 1) for i in range(12)]  # ties
    rows += [(300, None, 1, "x", 1), (301, [0.5] * 12, None, "x", 1), (302, [float("nan")] * 12, 1, "x", 1),
             (303, [None, 1.0], 1, "x", 1), (305, [float("inf")], 1, "x", 1), (310, [1.0, 2.0], 1, "x", 1), (315, [], 1, "x", 1)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    got = sorted(tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                                "negative_score").collect())
    assert got == expected(rows, lambda i: i % 5 == 0) and got


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 1, "", 0), (0, [1.0, 0.0], 1, "", 0), (1, [1.0, 0.0], 1, "", 0), (2, [0.9, 0.0], 2, "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(table.where("false"), F.lit(True)).collect() == []
    assert hard_negatives(table, F.lit(False)).collect() == []


def test_bounds_rule_rows_out_before_the_last_dimension():
    rng = np.random.default_rng(0)
    scan = VerticalScan(rng.integers(-50, 50, (64, 2000)))
    anchor = (1000 / np.arange(1, 65) ** 2).astype(int)
    seen = []
    best = among_best(5)
    scan.scores(anchor, np.arange(2000), lambda low, high: seen.append(len(low)) or best(low, high))
    assert seen[0] == 2000 and seen[-1] < 100
