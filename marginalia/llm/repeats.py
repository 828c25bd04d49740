"""Removal of long passages that occur more than once in a corpus.

Texts are cut into blocks, each the neighbourhood of an anchor: a short word sequence picked by
content, so that equal passages have equal anchors.  Any window of ``length`` words holds at
least one.  Blocks and windows are compared by their hashes.

* An index on anchors says which blocks meet a partner at all.
* A block that occurs elsewhere as a whole is a duplicate span; neighbouring ones join
  into one long passage.
* Where a passage ends, blocks differ in part.  There each window is looked up by itself, and
  one text stands for all that share a block.

So a passage of thousands of copies costs one row a block and copy, and windows are compared
only at the ends of passages.

Null texts have no words.  Rows equal in key and text are copies of each other like any other
texts.  Texts shorter than a window lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm.words import Words, covered, mix, slices, span_hashes
from marginalia.session import materialize

LENGTH = 35
ANCHOR = 8  # words


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def anchors(words: Words, length: int = LENGTH, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each anchor: the runs of ``size`` words whose hash is the least in
    some window of ``length`` words.  Every window holds one, found again wherever it recurs."""
    at, hashes = words.windows(size)
    width = length - size + 1
    if len(at) < width:
        return at[:0], hashes[:0]
    text = words.text_of[at]
    low = _slide(hashes, width, np.minimum)
    low[text[:len(low)] != text[width - 1:]] = 0  # not within one text
    pad = np.zeros(width - 1, np.uint64)
    chosen = _slide(np.concatenate([pad, low, pad]), width, np.maximum) == hashes
    return at[chosen], hashes[chosen]


def _block(words: Words, at: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all windows around the anchors, within their texts."""
    text = words.text_of[at]
    return np.maximum(at - (length - size), words.first[text]), np.minimum(at + length, words.first[text + 1])


def _index(documents: DataFrame, length: int, size: int) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in slices(batches, "text"):
            at, hashes = anchors(words, length, size)
            start, end = _block(words, at, length, size)
            block = mix(span_hashes(words.hashes, start, end) + ((at - start) * 1024 + (end - at)).astype(np.uint64))
            text = words.text_of[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(block.view(np.int64)), rows.column(0).take(pa.array(text)),
                 pa.array((at - words.first[text]).astype(np.int32))], names=["anchor", "block", "row", "at"])

    return documents.select("row", "text").mapInArrow(index, "anchor long, block long, row long, at int")


def _positions(column: pa.Array, words: Words) -> np.ndarray:
    """Word numbers from one list of positions per text."""
    return words.first[pc.list_parent_indices(column).to_numpy()] + pc.list_flatten(column).to_numpy()


def _spread(at: np.ndarray, words: Words, length: int, size: int) -> np.ndarray:
    """First words of all windows that hold one of the anchors."""
    start, end = _block(words, at, length, size)
    return np.flatnonzero(covered(len(words.starts), start, np.maximum(end - length + 1, start)))


def _edge_windows(texts: DataFrame, length: int, size: int) -> DataFrame:
    """``window`` (hash), ``row``, ``at`` and ``open``: whether the window still needs an answer."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in slices(batches, "text"):
            unsure = _spread(_positions(rows.column(2), words), words, length, size)
            at = np.union1d(unsure, _spread(_positions(rows.column(3), words), words, length, size))
            text = words.text_of[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(words.hashes, at, at + length).view(np.int64)),
                 rows.column(0).take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32)),
                 pa.array(np.isin(at, unsure, assume_unique=True))], names=["window", "row", "at", "open"])

    return (texts.where("size(unsure) + size(known) > 0").select("row", "text", "unsure", "known")
            .mapInArrow(windows, "window long, row long, at int, open boolean"))


def _without(texts: DataFrame, key: str, kind: str, length: int, size: int, keep_text: bool) -> DataFrame:
    """Remove the spans in ``whole`` (blocks) and ``windows`` from each text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in slices(batches, "text"):
            start, end = _block(words, _positions(rows.column(2), words), length, size)
            at = _positions(rows.column(3), words)
            drop = covered(len(words.starts), np.r_[start, at], np.r_[end, at + length])
            kept = [b" ".join(compress(words.data[a:b].tobytes().split(), ~drop[i:j]) if drop[i:j].any()
                              else words.data[a:b].tobytes().split())
                    for a, b, i, j in zip(words.offsets[:-1], words.offsets[1:], words.first[:-1], words.first[1:],
                                          strict=True)]
            removed = np.diff(np.r_[0, np.cumsum(drop)][words.first])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)),
                 pa.array([sha256(x).hexdigest() for x in kept]),
                 *([pa.array(kept, pa.binary()).cast(pa.string())] if keep_text else [])],
                names=[key, "n_words", "n_removed", "kept_sha256", *(["kept"] if keep_text else [])])

    return texts.select(key, "text", "whole", "windows").mapInArrow(
        remove, f"`{key}` {kind}, n_words long, n_removed long, kept_sha256 string" + ", kept string" * keep_text)


def remove_repeats(documents: DataFrame, length: int = LENGTH, size: int = ANCHOR, key: str = "doc_id",
                   keep_text: bool = True) -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``kept_sha256`` and, if wanted, the ``kept`` text.

    Every word is removed that lies in a window of ``length`` words found at another place
    of the corpus too; the words left are joined by single spaces.
    """
    kind = documents.schema[key].dataType.simpleString()
    documents = documents.select(F.col(key), "text", F.xxhash64(key, "text").alias("row"))
    index = _index(documents, length, size)
    met = index.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = materialize(index.join(met, "anchor"), "shared-blocks")

    blocks = shared.groupBy("anchor", "block").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("one"))
    several = blocks.groupBy("anchor").count().where("count > 1").select("anchor")
    nothing = F.lit(None).cast("int")
    whole = (shared.join(blocks.where("n > 1").select("anchor", "block"), ["anchor", "block"])
             .select("row", F.col("at").alias("whole"), nothing.alias("unsure"), nothing.alias("known")))
    edges = blocks.join(several, "anchor").select(
        "one.row", nothing, F.when(F.col("n") == 1, F.col("one.at")), F.when(F.col("n") > 1, F.col("one.at")))
    tasks = whole.union(edges).groupBy("row").agg(*(F.collect_set(c).alias(c) for c in ("whole", "unsure", "known")))

    none = F.array().cast("array<int>")
    # Texts without a partner are done; the others are written out once for the two steps left.
    joined = documents.join(tasks, "row", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("whole", "unsure", "known")})
    texts = materialize(joined, "texts-with-blocks")
    windows = _edge_windows(texts, length, size)
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    found = (windows.where("open").join(twice, "window").groupBy("row")
             .agg(F.collect_set("at").alias("windows")))
    touched = texts.where("size(unsure) > 0").join(found, "row", "left").withColumn("windows", F.coalesce("windows", none))
    rest = texts.where("size(unsure) = 0").withColumn("windows", none)
    return _without(touched.select(*rest.columns).union(rest), key, kind, length, size, keep_text)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages found elsewhere, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep_text=False)
