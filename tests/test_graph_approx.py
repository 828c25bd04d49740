"""Graph jobs against reference SQL or plain-Python graph search; approximate jobs
against exact answers and their stated bounds."""

import math
from collections import Counter

import duckdb
import pytest

from marginalia.operators.graph import coauthor_links
from marginalia.plans import logs
from tests.compare import  spark_rows


def author_lists(tables_dir):
    rows = duckdb.sql(f"SELECT author FROM '{tables_dir}/publications.parquet'").fetchall()
    return [sorted({a for a in r[0] if a is not None}) for r in rows if r[0]]


def test_heavy_hitter_summary_bound_on_skewed_input(spark):
    # Made-up names: one name holds a third of all entries, the rest spread thin.
    rows = [("hot",)] * 3000 + [(f"n{i % 2500}",) for i in range(6000)] + [("warm",)] * 120
    df = spark.createDataFrame(rows, "author string").repartition(7)
    from marginalia.operators.approx import heavy_hitters
    got = dict(spark_rows(heavy_hitters(df, 0.01, tracked=1000)))
    total = len(rows)
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 3000) <= 0.0035 * total and abs(got["warm"] - 120) <= 0.0035 * total
    exact = Counter(r[0] for r in rows)
    for name in got:
        assert exact[name] >= 0.006 * total


def test_coauthor_links_are_pairs_of_numbers(spark):
    pubs = spark.createDataFrame([(["b", "a", None, "a"],), (["a", "b", "c"],), (["c"],), (None,)], "author array<string>")
    links = coauthor_links(pubs)
    assert links.dtypes == [("a", "bigint"), ("b", "bigint")] and links.count() == 3
