"""Publications that were entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.functions.text import title_words
from marginalia.operators.sizing import bounded_broadcast
from marginalia.session import materialize

MAX_BROADCAST_ENTRIES = 1_000_000  # a number each


def _after(words: Column, place: Column) -> Column:
    return F.slice(words, place + 1, F.size(words))


def _common_words(words: Column, needed: Column) -> Column:
    """Hashes of words taken three at a time, one of which any title has too that shares ``needed`` of
    these sorted words or more.

    Of the words that two titles share, the first three have ``needed - 3`` others behind them, so the
    last places need not be tried.  Titles that may share fewer than three also give pairs or single words.
    """
    first = F.slice(words, 1, F.size(words) - F.greatest(needed, F.lit(3)) + 3)
    threes = F.flatten(F.transform(first, lambda x, i: F.flatten(F.transform(
        _after(first, i + 1), lambda y, j: F.transform(_after(first, i + j + 2), lambda z: F.xxhash64(x, y, z))))))
    twos = F.flatten(F.transform(words, lambda x, i: F.transform(_after(words, i + 1), lambda y: F.xxhash64(x, y))))
    none = F.array().cast("array<bigint>")
    return F.concat(F.when(F.size(words) >= 3, threes).otherwise(none), F.when(needed <= 2, twos).otherwise(none),
                    F.when(needed <= 1, words).otherwise(none))


def duplicate_papers(pubs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``(pub_id_a, title_a, pub_id_b, title_b, similarity)``: entries with similar titles and a
    common author.

    Similarity is the share of all words of two titles that both have; ``min_similarity`` must
    be above 0.  Only entries with an author and three words in common are compared (fewer words where
    titles are that short), so neither a very productive author nor common words bring many together.
    Lower similarities need more combinations of words.
    """
    listed = (pubs.where(F.col("title").isNotNull())
              .select("pub_id", "title", F.explode("author").alias("author")).where(F.col("author").isNotNull())
              .groupBy("pub_id", "title").agg(F.collect_set("author").alias("authors"))
              .where(F.size(title_words("title")) > 0))
    papers = materialize(listed.withColumn("paper", F.monotonically_increasing_id()), "duplicates-papers")

    words = F.array_sort(F.transform(F.array_distinct(title_words("title")), lambda w: F.xxhash64(w)))
    # The small term keeps 0.8 * 15 from being rounded up to 13 words.
    needed = F.ceil(F.size("words") * min_similarity - 1e-9).cast("int")
    keys = (papers.select("paper", "authors", words.alias("words"))
            .select("paper", "authors", F.explode(_common_words(F.col("words"), needed)).alias("common"))
            .select("paper", "common", F.explode("authors").alias("author"))
            .select("paper", F.xxhash64("common", "author").alias("key")))
    # Keys are many more than papers, so they are never broadcast, however small the papers are.
    pairs = (keys.withColumnRenamed("paper", "a").hint("merge").join(keys.withColumnRenamed("paper", "b"), "key")
             .where(F.col("a") < F.col("b")))
    pairs = materialize(pairs.select("a", "b").distinct(), "duplicates-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("paper")).distinct()
    entries = (papers.join(bounded_broadcast(met, MAX_BROADCAST_ENTRIES), "paper", "left_semi")
               .select("paper", F.struct("pub_id", "title").alias("entry")))
    both = pairs.join(entries.toDF("a", "one"), "a").join(entries.toDF("b", "two"), "b")
    words_a, words_b = (F.array_distinct(title_words(F.col(f"{side}.title"))) for side in ("one", "two"))
    both = both.select("one", "two", words_a.alias("words_a"), words_b.alias("words_b"))
    common = F.size(F.array_intersect("words_a", "words_b"))
    similarity = common / (F.size("words_a") + F.size("words_b") - common)
    return (both.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"),
                        similarity.alias("similarity"))
            .where(F.col("similarity") >= min_similarity)
            .select(F.col("a.pub_id").alias("pub_id_a"), F.col("a.title").alias("title_a"),
                    F.col("b.pub_id").alias("pub_id_b"), F.col("b.title").alias("title_b"), "similarity"))
