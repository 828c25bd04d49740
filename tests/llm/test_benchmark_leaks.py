"""Benchmark passages in documents against a scan of every window."""

import random
import re

import pytest

from marginalia.llm.benchmark_leaks import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, row string, words int, window int"
ITEMS = "item_id long, text string, row string, shingle int"


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, items):
    windows = {}
    for item, text, *_ in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    out = []
    for doc, text, *_ in documents:
        w, hit, found = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids - {None}
        out.append((doc, len(w), len(hit), tuple(sorted(map(str, found)))))
    return sorted(out)


def found(spark, documents, items):
    result = benchmark_leaks(spark.createDataFrame(documents, DOCUMENTS).repartition(3), spark.createDataFrame(items, ITEMS))
    return sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in result.collect())


@pytest.mark.parametrize("vocabulary", [3, 40])
def test_equals_a_scan_of_all_windows(spark, vocabulary):
    rng = random.Random(vocabulary)
    some = lambda n: [rng.choice(("Of", "über", "x9", "THE", "İstanbul", "a")[:vocabulary] if rng.random() < 0.5 else ("w%d" % rng.randrange(vocabulary),))
                      for _ in range(n)]
    texts = [some(rng.choice([1, 2, 3, 4, 9, 10, 11, 25])) for _ in range(25)]
    items = [(i, " ".join(t), "x", 1) for i, t in enumerate(texts)]
    items += [(3, items[5][1], "x", 1), (None, items[6][1], "x", 1), (90, None, "x", 1), (91, " -- ", "x", 1), (92, "", "x", 1)]
    documents = []
    for i in range(60):
        part = rng.choice(texts)
        text = some(rng.randrange(30)) + part[rng.randrange(3):] + some(rng.randrange(20))
        documents.append((i, rng.choice([" ", ", ", "\n"]).join(text).swapcase() if i % 3 else " ".join(text), "x", 1, 2))
    documents += [(100, None, "x", 1, 2), (101, "", "x", 1, 2), (1, documents[1][1], "x", 1, 2)]
    # Python's upper and lower case change letters beyond ASCII too; the reference sees the same text.
    assert found(spark, documents, items) == expected(documents, items)


def test_long_text_and_empty_tables(spark):
    item = " ".join(f"q{i}" for i in range(12))
    text = "common words come first " * 60000 + item
    assert found(spark, [(1, text, "", 0, 0)], [(7, item, "", 0)]) == [(1, 240012, 12, ("7",))]
    assert found(spark, [], [(7, item, "", 0)]) == []
    assert found(spark, [(1, "one two", "", 0, 0)], []) == [(1, 2, 0, ())]
