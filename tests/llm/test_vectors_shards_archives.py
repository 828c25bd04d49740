"""Embeddings, shards and archives against brute force on small made-up rows."""

import io
import zipfile
from hashlib import sha1

import numpy as np
import pyarrow as pa
import pytest

from marginalia.llm.archives import SHARED_BYTES, members, read_packages, write_packages
from marginalia.llm.grouped_shards import best_fit, pack, shard
from marginalia.llm.similar_vectors import similar_vectors
from marginalia.session import work_path

NAN = float("nan")


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24))
    near = base[rng.integers(0, 12, 160)] + rng.normal(size=(160, 24)) * rng.choice([0.02, 0.1, 0.2], (160, 1))
    vectors = [v.tolist() for v in np.concatenate([base, near])]
    labels = [int(i) % 2 for i in rng.integers(0, 2, len(vectors))]
    vectors += [None, [], [0.0] * 24, [NAN] + [1.0] * 23, [None] + [1.0] * 23, vectors[0], vectors[0], [1.0, 0.0]]
    labels += [0, 0, 0, 0, 0, labels[0], None, 0]
    rows = list(zip(range(len(vectors)), vectors, labels, strict=True))
    got = {r.vec_id: r for r in similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    def linked(i, j):
        a, b = vectors[i], vectors[j]
        if i == j or labels[i] is None or labels[i] != labels[j] or not a or not b or len(a) != len(b):
            return False
        if None in a or None in b:
            return False
        a, b = np.array(a), np.array(b)
        return bool(a.any() and b.any()) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98

    component = list(range(len(rows)))
    for i in component[:]:
        links = [j for j in range(len(rows)) if linked(i, j)]
        assert got[i].n_links == len(links)
        for j in links:
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    assert [got[i].component_id for i in range(len(rows))] == component
    assert all(got[i].kept == (component[i] == i) for i in range(len(rows)))


def test_packing():
    assert best_fit([7, 5, 4, 3, 1], 10) == [0, 1, 1, 0, 1]
    assert best_fit([12, 3], 10) == [0, 1]  # a group over the capacity has a bin to itself
    sizes = sorted(np.random.default_rng(2).integers(1, 100, 300).tolist(), reverse=True)
    bins = np.bincount(pack(sizes, 7), sizes)
    assert len(bins) == 7 and bins.max() - bins.min() <= 3
    assert pack([], 4) == []
    for large in ([33_000], [90_000, 20_000]):  # groups above an equal share
        bins = np.bincount(pack(large + [100] * 670, 8), large + [100] * 670, 8)
        rest = np.sort(bins)[:8 - len(large)]
        assert sorted(bins)[8 - len(large):] == sorted(large) and rest.max() - rest.min() <= 700
    assert pack([5], 1) == [0] and pack([5, 3], 8) == [0, 1]


def test_shards_keep_copies_together(spark):
    texts = [None, "", "é", "same", "same", *("x" * n for n in range(1, 200)), *["hot"] * 500]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    placed = shard(spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3), 4).collect()
    assert len(placed) == len(rows)
    by_text, sizes = {}, [0] * 4
    for r in placed:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        by_text.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values()) and max(sizes) - min(sizes) < 200
    for s in range(4):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    assert shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_archives_round_trip(spark):
    big = "<p>é</p>\r\n\r\n" * 200
    pages = [(1, "http://a.example/x", big), (2, None, big), (5, "http://b.example/\r\n?q= ü", big), (3, "u", "small"), (4, "u", "small"),
             (6, "u", None), (7, "u", ""), (8, "u", big + "!")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    records = read_packages(write_packages(frame, work_path(spark, "archives"))).collect()
    got = {int(r.page): r for r in records}
    assert len(got) == len(records) == len(pages)
    assert len(big.encode()) >= SHARED_BYTES
    for page, _, html in pages:
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha1(payload).hexdigest())
        revisit = page in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", "5") if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload


def test_archives_keep_all_versions_of_a_page(spark):
    shared, own = "<p>shared</p>" * 200, "<p>own</p>" * 200
    pages = spark.createDataFrame([(1, "u", shared), (1, "u", own), (2, "u", shared)], "page_id long, url string, html string")
    records = read_packages(write_packages(pages, work_path(spark, "archives"))).collect()
    assert sorted((r.page, r.record_type, bytes(r.payload or b"")) for r in records) == [
        ("1", "response", own.encode()), ("1", "revisit", b""), ("2", "response", shared.encode())]


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_zip_files(wide):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("a/data", "w", force_zip64=wide) as member:
            member.write(b"0123456789")
        package.writestr("b", b"xyz")
        package.comment = b"a comment"
    found = members(pa.BufferReader(out.getvalue()))
    assert {n: out.getvalue()[a:a + size] for n, (a, size) in found.items()} == {"a/data": b"0123456789", "b": b"xyz"}
