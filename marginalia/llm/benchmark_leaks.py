"""Benchmark passages inside training documents.

A document is contaminated by an item if it holds a *window*: ten words of the item in a row, or
the whole item if it is shorter.  Each window is a set of shingles of five words, and a document
holds the window only if it holds every one of them.  So the rarest is enough to find candidates:

* shingles of benchmark windows are looked up in the documents and counted there;
* the shingles of a window are put in order of rarity, and only its first one is joined.  A
  window with a shingle that no document has is gone by then;
* a candidate is left out if the window would begin before the document or end after it;
* the words of those that are left are compared one by one.

Benchmark shingles are broadcast up to two million; beyond that the join shuffles.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as
a-z.  Null and empty texts hold no words and no windows.  Repeated documents each get their own
result, repeated items count once.  Items without an id mark words but are not listed.  Empty tables
and other columns are fine.  Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.operators.sizing import bounded_broadcast
from marginalia.session import materialize

LENGTH = 10  # words in a window
SHINGLE = 5
MAX_SHINGLES = 2_000_000


def plain_words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    text = F.coalesce(text, F.lit(""))
    # ``lower`` is much faster and does the same where no other letter has a lower case.
    lowered = F.when(text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: Column, length: int) -> Column:
    """All runs of ``length`` words; a shorter array that is not empty is one run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))
    places = F.sequence(F.lit(0), F.least(F.size(words), F.lit(length)) - 1)
    # ``slice`` copies the whole array each time, ``get`` does not.
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.transform(places, lambda j: F.get(words, i + j))))


def benchmark_windows(items: DataFrame, length: int = LENGTH, item: str = "item_id") -> DataFrame:
    """``item`` (as text) and ``window``, an array of words."""
    words = items.select(F.col(item).cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    return words.select("item", F.explode(_runs(F.col("words"), length)).alias("window")).distinct()


def _shingles(rows: DataFrame, words: str, size: int, *keep: str) -> DataFrame:
    """``keep``, ``at`` and ``shingle`` (a hash) for each run of ``size`` words."""
    shifted = [F.slice(words, i + 1, 1 << 30).alias(f"w{i}") for i in range(size)]
    return (rows.select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
            .where(F.col(f"run.w{size - 1}").isNotNull())
            .select(*keep, "at", F.xxhash64(*(f"run.w{i}" for i in range(size))).alias("shingle")))


def _covered(spans: Column) -> Column:
    """How many words lie in sorted spans that may overlap."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(spans, start, lambda x, span: F.struct(
        (x.n + F.greatest(span.end - F.greatest(span.start, x.upto), F.lit(0))).alias("n"),
        F.greatest(span.end, x.upto).alias("upto")), lambda x: x.n)


def benchmark_leaks(documents: DataFrame, items: DataFrame, length: int = LENGTH, key: str = "doc_id",
                    item: str = "item_id") -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` (words inside a window), ``spans`` (word positions of the windows,
    from 0, without the end) and ``items`` (ids as text, sorted) of every document."""
    # The number of words has a column of its own, or each shingle below would carry the array along.
    texts = materialize(documents.select(F.col(key), plain_words(F.col("text")).alias("words")).select(
        key, "words", F.size("words").alias("n_words"), F.monotonically_increasing_id().alias("row")), "document-words")
    windows = materialize(benchmark_windows(items, length, item), "benchmark-windows")

    different = windows.select("window", F.least(F.size("window"), F.lit(SHINGLE)).alias("size")).distinct()
    sizes = sorted(r[0] for r in different.select("size").distinct().collect()) or [SHINGLE]  # at most five
    parts = materialize(reduce(DataFrame.union, (_shingles(different.where(F.col("size") == n), "window", n, "window")
                                                 for n in sizes)), "window-shingles")
    wanted = bounded_broadcast(parts.select("shingle").distinct(), MAX_SHINGLES)
    found = reduce(DataFrame.union, (_shingles(texts, "words", n, "row", "n_words").join(wanted, "shingle") for n in sizes))
    found = materialize(found, "shingles-found")
    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (parts.join(counts, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("first"))
              .where("first.n > 0").select("window", F.col("first.at").alias("offset"), "first.shingle"))
    start = F.col("at") - F.col("offset")
    candidates = (found.join(materialize(rarest, "rarest-shingles"), "shingle")
                  .where((start >= 0) & (start + F.size("window") <= F.col("n_words")))
                  .groupBy("row").agg(F.collect_list(F.struct(start.alias("start"), "window")).alias("candidates")))

    same = F.filter("candidates", lambda c: F.forall(
        F.sequence(F.lit(0), F.size(c.window) - 1), lambda i: F.get("words", c.start + i) == F.get(c.window, i)))
    candidates = materialize(candidates, "leak-candidates")
    # Few texts have candidates; only theirs are shuffled.
    near = texts.join(bounded_broadcast(candidates.select("row"), MAX_SHINGLES), "row", "left_semi")
    held = materialize(near.join(candidates, "row").select("row", same.alias("held"))
                       .where(F.size("held") > 0), "benchmark-leaks")
    listed = (held.select("row", F.explode(F.array_distinct("held.window")).alias("window")).join(windows, "window")
              .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    spans = F.array_sort(F.transform("held", lambda c: F.struct(c.start.alias("start"), (c.start + F.size(c.window)).alias("end"))))
    hits = held.select("row", spans.alias("spans")).join(listed, "row")
    return texts.select(key, "row", F.col("n_words").cast("long")).join(hits, "row", "left").select(
        key, "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found in it."""
    found = benchmark_leaks(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
