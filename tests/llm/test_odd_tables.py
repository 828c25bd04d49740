"""Base spans against Python's ``re``, checksums, empty tables and columns with clashing names."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from marginalia.llm.archives import read_packages, write_packages
from marginalia.llm.grouped_shards import sharded_documents
from marginalia.llm.mixing import mix_sources
from marginalia.llm.private_terms import KINDS, private_spans
from marginalia.llm.similar_vectors import similar_vectors

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}[kind]():
                out.append((m.start(), rank, m.end()))
    return sorted(out)


def test_base_spans_equal_those_of_re(spark):
    # Invented addresses and numbers.
    texts = ["a@b.c@d.e f", "..x@y-z.example.", "1.2.3.4.5.6.7.8 999.1.1.1 010.0.0.255", "4111 1111-1111 1111 4111111111111112",
             "+1 (555) 010-9999 +12345678901234567 +1", "😀 é@é.fr ann@x.fr 😀 10.0.0.1", "a@@b.c a@b a@b..c", "1 2 3 4 5 6 7 8 9 0 1 2 3 7",
             "", None, "x@y.z" * 300, "+49 30 1234567-1.2.3.4", "00000000000000"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.start, KINDS.index(x.kind), x.end) for x in r.base] for r in private_spans(frame).collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}


def test_sizes_and_checksums_of_sharded_documents(spark, scratch):
    texts = ["ä b", None, "", "ä b", "x" * 5000]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    for r in sharded_documents(spark, scratch).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_a_copy_column_is_replaced(spark):
    rows = [(i, "text", "s", "old") for i in range(50)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, copy string"), copy="copy")
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    assert {r.copy for r in mixed.select(F.col("copy").cast("string")).distinct().collect()} <= {str(n) for n in range(1, 20)}


def test_empty_tables(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_packages(write_packages(pages, f"{scratch}/none")).collect() == []
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors(vectors).collect() == []


@pytest.mark.parametrize("packages", [3])
def test_packages_are_read_by_several_tasks(spark, scratch, packages):
    parts = []
    for i in range(packages):
        pages = spark.createDataFrame([(i * 10 + j, "u", f"page {i} {j}") for j in range(5)], "page_id long, url string, html string")
        parts.append(write_packages(pages, f"{scratch}/p{i}").select("package"))
    found = read_packages(parts[0].union(parts[1]).union(parts[2])).withColumn("task", F.spark_partition_id())
    rows = found.select("page", "task").collect()
    assert len(rows) == 5 * packages and len({r.task for r in rows}) > 1
