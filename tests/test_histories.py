"""Cell histories, loads beside a baseline, clustering and namesakes."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from marginalia.operators import cells as cell_operators
from marginalia.operators import graph as graph_operators
from marginalia.plans import logs

CELLS = "family string, row_key string, col_name string, value binary, write_ts long"


def test_cell_history(spark):
    day = cell_operators.DAY_MS
    rows = [("f", "1", "c", b"5", 10), ("f", "1", "c", b"5", 20), ("f", "1", "c", b"6", 30), ("f", "1", "c", b"4", 30),
            ("f", "1", "c", None, 3 * day), ("f", "1", "c", None, 5 * day), ("f", "1", "c", b"", 9 * day)]
    table = spark.createDataFrame(rows, CELLS)
    got = sorted((r.valid_from, r.valid_to, r.value and bytes(r.value)) for r in cell_operators.cell_history(table, table).collect())
    assert got == [(10, 30, b"5"), (30, 3 * day, b"6"), (3 * day, 9 * day, None), (9 * day, None, b"")]


def test_clustering(spark):
    pubs = spark.createDataFrame([(["a", "b", "c"],), (["a", "d"],), (["a", "d", "a", None],), ([],), (None,), (["e"],)], "author array<string>")
    got = {r[0]: tuple(r)[1:] for r in graph_operators.author_clustering(pubs).collect()}
    assert got == {"a": (3, 1, pytest.approx(1 / 3)), "b": (2, 1, 1.0), "c": (2, 1, 1.0), "d": (1, 0, None), "e": (0, 0, None)}


def test_namesakes(spark):
    papers = {"p1": ["Ann", "Bo"], "p2": ["Ann", "Bo", "Cy"], "p3": ["Cy", "Ann", None], "p4": ["Ann", "Di"], "p5": ["Ann"],
              "p6": ["Bo", "Di"], "p7": None}
    pubs = spark.createDataFrame([*papers.items(), *papers.items()], "pub_id string, author array<string>")
    got = {(r.author, r.pub_id): r.person for r in graph_operators.author_namesakes(pubs).collect()}
    assert [got["Ann", f"p{i}"] for i in range(1, 6)] == ["p1", "p1", "p1", "p4", "p5"]
    assert {k: v for k, v in got.items() if k[0] != "Ann"} == {
        ("Bo", "p1"): "p1", ("Bo", "p2"): "p1", ("Bo", "p6"): "p6", ("Cy", "p2"): "p2", ("Cy", "p3"): "p2",
        ("Di", "p4"): "p4", ("Di", "p6"): "p6"}


def test_names_that_write_together_once_link_no_publications(spark, monkeypatch):
    papers = [("p1", ["Ann", "Bo", "Cy"]), ("p2", ["Ann", "Di"]), ("p3", ["Bo", "Di", "Ed"]), ("p4", ["Ann", "Bo"])]
    linked = []
    components = graph_operators.connected_components
    monkeypatch.setattr(graph_operators, "connected_components", lambda edges: linked.append(edges.count()) or components(edges))
    got = {(r.author, r.pub_id): r.person for r in
           graph_operators.author_namesakes(spark.createDataFrame(papers, "pub_id string, author array<string>")).collect()}
    assert linked == [2]  # p1 and p4, once for Ann and once for Bo
    assert (got["Ann", "p4"], got["Bo", "p4"], got["Ann", "p2"], got["Di", "p3"]) == ("p1", "p1", "p2", "p3")


def test_triangles_are_found_across_parts(spark):
    """The papers are made up for this test; their pairs fill several parts."""
    rng = random.Random(5)
    papers = [sorted(rng.sample([f"n{i}" for i in range(60)], rng.randint(1, 6))) for _ in range(120)]
    near = defaultdict(set)
    for paper in papers:
        for a in paper:
            near[a] |= set(paper) - {a}
    found = graph_operators.author_clustering(spark.createDataFrame([(p,) for p in papers], "author array<string>"), pairs_at_once=70)
    got = {r.author: (r.n_coauthors, r.n_triangles) for r in found.collect()}
    assert got == {a: (len(near[a]), sum(y in near[x] for x, y in combinations(near[a], 2))) for a in {a for p in papers for a in p}}
