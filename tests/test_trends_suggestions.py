"""Word fashions and name suggestions against exhaustive searches, and publication refreshes."""

import itertools
import math
import random

import numpy as np

from marginalia.operators.suggestions import request_name_suggestions
from marginalia.operators.trends import burst_years, keyword_bursts


def cheapest_labels(counts, totals):
    share = sum(counts) / sum(totals)
    if 2 * share >= 1:
        return [False] * len(totals)

    def cost(labels):
        out = 0
        for i, (r, d, burst) in enumerate(zip(counts, totals, labels)):
            q = 2 * share if burst else share
            out -= r * math.log(q) + (d - r) * math.log(1 - q)
            out += math.log(len(totals)) * (burst and not (i and labels[i - 1]))
        return round(out, 9), sum(labels)

    return list(min(itertools.product([False, True], repeat=len(totals)), key=cost))


def test_bursts_are_the_cheapest_labelling():
    rng = random.Random(1)
    totals = np.array([rng.randrange(20, 90) for _ in range(8)])
    counts = np.array([[rng.randrange(0, rng.choice([3, 12])) for _ in totals] for _ in range(60)] + [totals])
    assert burst_years(counts, totals).tolist() == [cheapest_labels(c, totals) for c in counts.tolist()]


def test_keyword_bursts(spark):
    url = "db/conf/icde/x"
    rows = [("common words here", year, url) for year in range(2000, 2010) for _ in range(20)]
    rows += [("Graphs <i>of</i> graphs", year, url) for year in (2004, 2005) for _ in range(9)] + [("graphs", 2008, url), (None, 2001, url)]
    pubs = spark.createDataFrame(rows, "title string, year int, url string")
    stop = spark.createDataFrame([("of",)], "word string")
    assert [tuple(r) for r in keyword_bursts(pubs, stop).collect()] == [("graphs", 2004, 2005, 36)]
    assert keyword_bursts(pubs.where("false"), stop).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_all_names(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aBcü ") for _ in range(rng.randrange(1, 8)))
    names = [word() for _ in range(60)] + ["Lior Tambesku", "lior tambeskü", "X", ""]
    pubs = [[rng.choice(names) for _ in range(rng.randrange(4))] + [None] for _ in range(90)] + [["Lior Tambesku", "X"]] * 2
    values = [f"author: {word()}q{word()}" for _ in range(40)] + ["author: lior tambesqu", "coauthor: Zy", "clique: qq, lior tambesk[2]", "bad"]
    requests = spark.createDataFrame([(i, None, v) for i, v in enumerate(values * 2) for i in [i % len(values)]],
                                     "request_id long, received_at timestamp, value string")
    got = {(r.request_id, r.needle): (r.distance, r.suggestion)
           for r in request_name_suggestions(requests, spark.createDataFrame([(p,) for p in pubs], "author array<string>")).collect()}
    papers = {n: sum(n in p for p in pubs) for p in pubs for n in p if n is not None}
    want = {}
    for i, value in enumerate(values):
        kind, _, rest = value.partition(": ")
        for needle in {"author": [rest], "coauthor": [rest], "clique": rest.split("[")[0].split(", ")}.get(kind, []):
            if not any(needle.lower() in n.lower() for n in papers):
                best = min((edits(needle.lower().strip(" "), n.lower().strip(" ")), -papers[n], n) for n in papers)
                if best[0] <= 2:
                    want[i, needle] = best[0], best[2]
    assert got == want and (40, "lior tambesqu") in got
