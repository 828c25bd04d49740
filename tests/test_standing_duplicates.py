"""Standing, communities and duplicate entries, against plain Python on small tables."""

import random
from itertools import combinations

import numpy as np
import pytest

from marginalia.operators.duplicates import duplicate_papers
from marginalia.operators.standing import author_pagerank, coauthor_communities
from marginalia.session import _written

SCHEMA = "pub_id string, title string, author array<string>"


def exact_scores(lists, damping=0.85):
    """PageRank by solving the linear system."""
    lists = [sorted({a for a in names or [] if a is not None}) for names in lists]
    names = sorted({a for group in lists if len(group) > 1 for a in group})
    at = {a: i for i, a in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for group in lists:
        for a in group:
            for b in group:
                if a != b:
                    w[at[a], at[b]] += 1
    scores = np.linalg.solve(np.eye(len(names)) - damping * w / w.sum(0), np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, scores))


# Made-up author lists: a hub, a chain, a separate pair, repeated names and rows, nulls, a solo author.
LISTS = ([["hub", f"a{i}"] for i in range(40)] + [[f"c{i}", f"c{i + 1}"] for i in range(12)]
         + [["x", "y"], ["x", "y"], ["x", "x", None], ["solo"], None, [], ["hub", "a1", "a2", "a3", "c0", "a1"]])


@pytest.mark.parametrize("copies", [1, 2])
def test_pagerank_matches_the_exact_solution(spark, copies):
    pubs = spark.createDataFrame([("k", "t", names) for names in LISTS * copies], SCHEMA)
    got = {r.author: r.score for r in author_pagerank(pubs).collect()}
    want = exact_scores(LISTS)
    assert got.keys() == want.keys()
    assert all(abs(got[a] / want[a] - 1) < 1e-3 for a in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_communities_are_the_dense_groups(spark):
    """Three groups in which all write with all, joined in a ring by single papers."""
    groups = [[f"{g}{i}" for i in range(6)] for g in "abc"]
    lists = [[one, other] for names in groups for one in names for other in names if one < other]
    lists += [["a0", "b0"], ["b1", "c0"], ["c1", "a1"], ["solo"], None]
    pubs = spark.createDataFrame([("k", "t", names) for names in lists], SCHEMA)
    got = {r.author: (r.community, r.community_size) for r in coauthor_communities(pubs).collect()}
    assert got == {name: (names[0], 6) for names in groups for name in names}


def test_communities_merge_until_modularity_stays(spark):
    """A chain among many separate pairs: few groups merge in a level, and more in the next."""
    lists = [[f"p{i}", f"q{i}"] for i in range(1500)] + [[f"c{i:02}", f"c{i + 1:02}"] for i in range(31)]
    pubs = spark.createDataFrame([("k", "t", names) for names in lists], SCHEMA)
    got, full = ({r.author: r.community for r in coauthor_communities(pubs, sweeps=4, gain=gain).collect()}
                 for gain in (1e-5, 0.0))
    assert got == full
    assert len({c for a, c in got.items() if a[0] == "c"}) <= 3


def test_graph_jobs_without_coauthors(spark):
    pubs = spark.createDataFrame([("k", "t", ["solo"]), ("k", "t", None)], SCHEMA)
    assert author_pagerank(pubs).collect() == []
    assert coauthor_communities(pubs).collect() == []


def test_duplicates_by_hand(spark):
    rows = [
        ("1", "One two three four five", ["Ann"]),
        ("2", "five FOUR three, two <i>one</i>!", ["Bob", "Ann"]),
        ("3", "one two three four", ["Ann", None]),
        ("4", "one two three four five", ["Cy", None]),   # no common author
        ("5", "one two three", ["Ann"]),                  # 3 of 5 words, but 3 of 4 of entry 3
        ("3", "one two three four", ["Ann", None]),       # a repeated row
        ("6", None, ["Ann"]), ("7", "...", ["Ann"]), ("8", "one two three four five", None),
        ("1", "one two three four five", ["Ann"]),        # the same key with another title
    ]
    got = {(r.pub_id_a, r.title_a[:3], r.pub_id_b, r.title_b[:3], r.similarity)
           for r in duplicate_papers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("1", "One", "1", "one", 1.0), ("1", "One", "2", "fiv", 1.0), ("1", "one", "2", "fiv", 1.0),
                   ("1", "One", "3", "one", 0.8), ("1", "one", "3", "one", 0.8), ("2", "fiv", "3", "one", 0.8)}


@pytest.mark.parametrize("similarity", [0.2, 0.5, 0.8, 1.0])
def test_duplicates_equal_a_comparison_of_all(spark, similarity):
    rng = random.Random(5)
    titles = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 12))) for _ in range(60)]
    rows = [(str(i), title, rng.choices(["Ann", "Bo", "Cy", None], k=2)) for i, title in enumerate(titles)]
    want = set()
    for one, two in combinations(rows, 2):
        a, b = set(one[1].split()), set(two[1].split())
        if len(a & b) / len(a | b) >= similarity and set(one[2]) & set(two[2]) - {None}:
            want.add(tuple(sorted((one[0], two[0]))))
    got = duplicate_papers(spark.createDataFrame(rows, SCHEMA), similarity)
    assert {(r.pub_id_a, r.pub_id_b) for r in got.collect()} == want


def test_few_words_and_a_common_author_bring_few_entries_together(spark):
    """One author on all entries, whose titles are drawn from 60 words: each word is in hundreds of them."""
    rng = random.Random(6)
    rows = [(str(i), " ".join(rng.sample([f"w{n}" for n in range(60)], 10)), ["Ann"]) for i in range(3000)]
    before = len(_written)
    duplicate_papers(spark.createDataFrame(rows, SCHEMA))
    pairs = [path for path in _written[before:] if "duplicates-pairs" in path]
    assert len(pairs) == 1 and spark.read.parquet(*pairs).count() < len(rows) ** 2 / 2 / 50
