"""Similarity join of documents on the Jaccard overlap of their word n-grams.

Two texts link when their n-gram sets share at least 85 % of their union.  The join is a
T-occurrence search over inverted lists: a partner must occur in at least T of a text's lists.

* Each text posts a part of its n-grams, the first ones in hash order.  Linked texts have at
  least ``slack`` of those in common, so a text that meets others in fewer lists is done, and
  the others leave their longest lists out.
* Texts that meet in a list that is left form a block with its lowest text.  In each block,
  short lists are merged to count occurrences, and long ones are only probed for the texts
  that could still reach T (DivideSkip).
* Components come from the links found.  A text already in the component of a candidate need
  not be compared with it, which keeps large groups of copies cheap.

Equal n-gram sets count as one text throughout, so exact copies add nothing.  A large block is
split by the size of the sets, and each pair of parts that could hold a link is one unit of work.

Null texts and texts without words have an empty set and link with nothing.  Repeated rows
are kept; they are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm.words import Words, mix, slices, span_hashes
from marginalia.operators.graph import connected_components
from marginalia.session import materialize

PERCENT = 85
NGRAM = 4
BLOCK = 2048  # texts compared in one unit of work


def ngram_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct n-gram hashes in one array, sorted within each text, and their bounds.

    A text shorter than an n-gram has its whole word sequence as the only one.
    """
    at, grams = words.windows(length)
    text = words.text_of[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    grams = np.r_[grams, span_hashes(words.hashes, words.first[short], words.first[short + 1])]
    text = np.r_[text, short]
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(len(words.offsets)))


def posted(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of its n-grams a text posts.

    Linked texts share all but ``lacking`` n-grams of either.  So the first ``slack`` shared ones
    stand among the first lacking + slack of both.
    """
    lacking = size * (100 - percent) // 100
    return np.minimum(lacking + np.maximum(1, lacking // 5), size)


def _posts(documents: DataFrame, key: str, kind: str, length: int, percent: int) -> DataFrame:
    """One row per document: size and hash of its n-gram set, and the posted n-grams."""

    def posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in slices(batches, "text", lower=True):
            grams, bounds = ngram_sets(words, length)
            size = np.diff(bounds)
            name = mix(span_hashes(grams, bounds[:-1], bounds[1:]) + size.astype(np.uint64))
            n = posted(size, percent)
            take = np.arange(len(grams)) - np.repeat(bounds[:-1], size) < np.repeat(n, size)
            raw = pa.Array.from_buffers(pa.large_binary(), len(size), [
                None, pa.py_buffer(np.r_[0, np.cumsum(n)] * 8), pa.py_buffer(grams[take])])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(size), pa.array(name.view(np.int64)), raw.cast(pa.binary())],
                names=[key, "n_shingles", "name", "posted"])

    return documents.select(key, "text").mapInArrow(posts, f"`{key}` {kind}, n_shingles long, name long, posted binary")


_ENTRY = np.dtype([("gram", np.uint64), ("name", np.int64)])


def _meetings(posts: DataFrame) -> DataFrame:
    """``name``, ``met`` (number of texts in the list) and ``centre`` (its lowest text) for each
    list in which a text meets another.

    Lists travel packed, by ranges of n-gram hashes: two numbers an entry, without row overhead.
    """
    parts = max(64, 4 * int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, raw = batch.column(0).to_numpy(), batch.column(1)
            grams = np.frombuffer(b"".join(raw.to_pylist()), np.uint64)
            entry = np.empty(len(grams), _ENTRY)
            entry["gram"] = grams
            entry["name"] = np.repeat(names, [len(x) // 8 for x in raw.to_pylist()])
            part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            entry, bounds = entry[order], np.searchsorted(part[order], np.arange(parts + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)),
                 pa.array([entry[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                names=["part", "entries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = b"".join(x for batch in batches for x in batch.column(1).to_pylist())
        entry = np.unique(np.frombuffer(raw, _ENTRY))
        gram = entry["gram"]
        head = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]][:len(gram)])
        n = np.diff(np.r_[head, len(gram)])
        head, n = head[n > 1], n[n > 1]
        take = np.repeat(head, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        for at in range(0, len(take), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry["name"][take[part]]), pa.array(np.repeat(n, n)[part]),
                 pa.array(np.repeat(entry["name"][head], n)[part])], names=["name", "met", "centre"])

    return (posts.where("n_shingles > 0").select("name", "posted").mapInArrow(pack, "part int, entries binary")
            .repartition(parts, "part").mapInArrow(meet, "name long, met long, centre long"))


def _blocks(posts: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``name``, ``document``, ``n_shingles`` and ``centre`` of each text in each block with at least two, and their number ``n``."""
    # The slack of the smallest text that this one could link with: both post that many in common.
    smallest = F.ceil(percent * F.col("n_shingles") / 100)
    slack = F.greatest(F.lit(1), F.floor(F.floor((100 - percent) * smallest / 100) / 5)).cast("int")
    lists = (_meetings(posts).groupBy("name").agg(F.array_sort(F.collect_list(F.struct("met", "centre"))).alias("lists"))
             .join(texts, "name").withColumn("slack", slack).where(F.size("lists") >= F.col("slack")))
    # Either text of a pair may leave out under half of the lists they surely share.
    kept = F.slice("lists", F.lit(1), F.size("lists") - F.floor((F.col("slack") - 1) / 2).cast("int"))
    members = materialize(lists.select("name", "document", "n_shingles", F.explode(F.array_distinct(
        F.transform(kept, lambda x: x.centre))).alias("centre")), "blocks")
    sizes = members.groupBy("centre").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes, "centre")


def _units(blocks: DataFrame, percent: int, most: int = BLOCK) -> DataFrame:
    """``centre``, ``low``, ``high``, ``part``, ``name`` and ``document``: the texts of each unit of work.

    A block over the limit is cut into parts by the size of the texts' sets, and those into parts
    under the limit.  Linked sets are nearly equal in size, so only parts of the same or the next
    range of sizes meet.
    """
    # Linked sizes differ by less than one range; the small term covers rounding.
    size_range = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-3)).cast("int")
    ranged = blocks.withColumn("range", F.when(F.col("n") > most, size_range).otherwise(0))
    sizes = ranged.where(F.col("n") > most).groupBy("centre", "range").agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    sizes = sizes.groupBy("centre").agg(F.map_from_entries(F.collect_list(F.struct("range", "parts"))).alias("parts"))

    def parts(step: int) -> Column:
        return F.coalesce(F.try_element_at("parts", F.col("range") + step), F.lit(0 if step else 1))

    def numbered(step: int, part: Column) -> Column:
        return (F.col("range") + step).cast("long") * (1 << 32) + part

    def others(step: int) -> Column:
        n = parts(step)
        return F.when(n > 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1), lambda i: numbered(step, i))).otherwise(
            F.array().cast("array<bigint>"))

    return (ranged.join(sizes, "centre", "left").withColumn("part", numbered(0, F.pmod(F.xxhash64("name"), parts(0))))
            .withColumn("other", F.explode(F.concat(others(-1), others(0), others(1))))
            .select("centre", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "name", "document"))


def _needed(a: int, b: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of linked sets of these sizes: 100 * both >= percent * (a + b - both)."""
    return -(-percent * (a + b) // (100 + percent))


def block_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the linked texts of a block into components.

    ``side``: 0 and 1 for the two parts of a split block, whose texts are compared across
    only; -1 where all are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    component = np.arange(len(sets))
    links = []
    for i in range(1, len(sets)):
        mine = sets[i]
        start, end = np.searchsorted(grams, mine), np.searchsorted(grams, mine, "right")
        by_length = np.argsort(end - start, kind="stable")
        least = -(-percent * sizes[i] // 100)
        short = by_length[:len(mine) - least + max(1, least // 10)]
        probe = mine[np.sort(by_length[len(short):])]
        # Merge the short lists; a partner is in at least as many of them as T leaves over.
        length = (end - start)[short]
        at = np.repeat(start[short] - np.cumsum(length) + length, length) + np.arange(length.sum())
        seen = np.bincount(owner[at], minlength=len(sets))[:i]
        need = _needed(sizes[i], sizes[:i], percent)
        fits = (seen >= np.maximum(1, need - len(probe))) & (component[:i] != component[i])
        if side[i] >= 0:
            fits &= side[:i] != side[i]
        rest = np.flatnonzero(fits)
        rest = rest[np.argsort(-seen[rest], kind="stable")]
        while len(rest):
            j, rest = rest[0], rest[1:]
            other = sets[j]
            found = np.minimum(np.searchsorted(other, probe), len(other) - 1)
            if seen[j] + np.count_nonzero(other[found] == probe) >= need[j]:
                links.append((i, int(j)))
                component[component == component[i]] = component[j]
                rest = rest[component[rest] != component[i]]
    return links


def _links(members: DataFrame, length: int, percent: int) -> DataFrame:
    """``u`` and ``v``: names of linked texts."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, names, sides, sets = None, [], [], []

        def done() -> pa.RecordBatch:
            pairs = block_links(sets, np.array(sides), percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[a] for a, _ in pairs], pa.int64()),
                                               pa.array([names[b] for _, b in pairs], pa.int64())], names=["u", "v"])

        for rows, words in slices(batches, "text", lower=True):
            grams, bounds = ngram_sets(words, length)
            columns = (rows.column(i).to_pylist() for i in range(5))
            for i, (centre, low, high, part, name) in enumerate(zip(*columns, strict=True)):
                if block != (centre, low, high):
                    yield done()
                    block, names, sides, sets = (centre, low, high), [], [], []
                names.append(name)
                sides.append(-1 if low == high else int(part == high))
                sets.append(grams[bounds[i]:bounds[i + 1]].copy())
        yield done()

    keys = ["centre", "low", "high"]
    return (members.select(*keys, "part", "name", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "u long, v long"))


def similar_texts(documents: DataFrame, percent: int = PERCENT, length: int = NGRAM, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``: the least key that links lead to."""
    kind = documents.schema[key].dataType.simpleString()
    posts = materialize(_posts(documents, key, kind, length, percent), "posted-ngrams")
    texts = (posts.where("n_shingles > 0").groupBy("name")
             .agg(F.min(key).alias("document"), F.first("n_shingles").alias("n_shingles")))
    members = (_units(_blocks(posts, texts, percent), percent).withColumnRenamed("document", key)
               .join(documents.select(key, "text").where(F.col("text").isNotNull()), key))
    groups = connected_components(_links(members, length, percent))
    named = texts.join(groups.withColumnRenamed("node", "name"), "name").select("name", "component", "document")
    least = named.groupBy("component").agg(F.min("document").alias("component_id"))
    single = texts.select("name", F.col("document").alias("own"))
    return (posts.select(key, "n_shingles", "name")
            .join(single.join(named.join(least, "component").select("name", "component_id"), "name", "left"), "name", "left")
            .select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "own"))
                    .otherwise(F.col(key)).alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
