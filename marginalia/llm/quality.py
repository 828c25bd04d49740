"""Quality rules for documents: text statistics and n-gram perplexity.

Perplexity comes from a modified Kneser-Ney model over runs of up to six bytes, which see a
word's spelling and the end of the word before it.  Spark counts the runs, and the model grows
with the corpus.  It lies in shared storage as sorted arrays of runs and their values.  A task
sorts the runs of a chunk of texts and reads through these arrays block by block, so that it
never holds a language, and neither texts nor their runs are written.

A run counts once for each text that holds it, less one for the text that is judged, so no
text makes itself likely.  Of texts that are equal or nearly so, one counts: in the model, in
the usual surprise of the language and in its spread.

A document is judged by its mean surprise per byte against the median of its language.  It may
differ by ``WIDTH`` times the spread in that language, or what chance allows a text of its
length if that is more.  Text above the band is noise, text below it is repetitive or written by rote.

Null texts count as empty; a null language is a language of its own.  Texts without words and
languages with under ``TEXTS`` texts are judged by the other rules alone.  Repeated rows are
kept and each is judged.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginalia.llm.similar_texts import ngram_sets
from marginalia.llm.storage import filesystem
from marginalia.llm.words import Words, covered, mix, slices
from marginalia.operators.sizing import bounded_broadcast
from marginalia.session import materialize

WIDTH = 3.0  # standard deviations
CHANCE = 0.5  # nats: least deviation of one word's mean surprise per byte
TEXTS = 20
LENGTH = 6  # bytes of the longest runs; a run and the number of its text share 64 bits
CHUNK_BYTES = 8 << 20  # of texts that are scored together
BLOCK = 1 << 19  # runs of the model that a task reads at once
ROOM = 1 << 22  # runs that a task counts before it passes them on
SKETCH = 16  # least hashes kept of each text
AGREE = 6  # of them, in texts that count once
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


# --- text statistics -------------------------------------------------------------------

def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of several texts: is it the first of its kind in its text; is there another."""
    _, first, which, n = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)),
                                   return_index=True, return_inverse=True, return_counts=True)
    earliest = np.zeros(len(text), bool)
    earliest[first] = True
    return earliest, n[which] > 1


def text_statistics(words: Words, window: int = 5) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated windows."""
    texts = len(words.offsets) - 1

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][words.offsets])

    cut = np.zeros(len(words.data) + 1, bool)
    cut[words.offsets] = True
    cut[1:] |= words.data == 10
    starts = np.flatnonzero(cut)
    ends = np.r_[starts[1:], len(words.data)]
    ends = ends - ((ends > starts) & (words.data[np.maximum(ends, 1) - 1] == 10) if len(words.data) else 0)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_text = np.searchsorted(words.offsets, starts, "right") - 1
    new, _ = _repeats(line_text, words.byte_hashes(starts, ends))

    at, hashes = words.windows(window)
    again = at[_repeats(words.text_of[at], hashes)[1]]
    repeated = covered(len(words.starts), again, again + window)
    return {"n_words": words.counts, "word_chars": per_text(_CHARACTER[words.data] & ~words.blank),
            "n_symbols": per_text(_SYMBOLS[words.data]),
            "n_dup_lines": np.bincount(line_text[~new], minlength=texts),
            "n_repeat_words": np.bincount(words.text_of[repeated], minlength=texts)}


# --- texts and their copies ------------------------------------------------------------

def _sketches(words: Words, langs: np.ndarray, window: int = 3) -> np.ndarray:
    """For each text the least value of its word windows under ``SKETCH`` hash functions.

    Two texts agree in such a value with the probability that is their windows' overlap.
    """
    grams, bounds = ngram_sets(words, window)
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(langs), SKETCH), np.uint64)
    grams = grams ^ np.repeat(langs.view(np.uint64), np.diff(bounds))
    for i in range(SKETCH if len(filled) else 0):
        out[filled, i] = np.minimum.reduceat(mix(grams + np.uint64(i * 0x9E3779B97F4A7C1)), bounds[filled])
    return out.view(np.int64)


def sketches(texts: DataFrame) -> DataFrame:
    """``name``, ``sketch`` and number of ``rows`` of each different text that has words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in slices(batches, "text"):
            filled = np.flatnonzero(words.counts)
            values = _sketches(words, rows.column(1).to_numpy())[filled]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1, dtype=np.int32) * SKETCH), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(filled)), lists], names=["name", "sketch"])

    return (texts.select("name", "lang", "text").mapInArrow(sketch, "name long, sketch array<long>")
            .groupBy("name").agg(F.first("sketch").alias("sketch"), F.count("*").alias("rows")))


def copies(texts: DataFrame) -> DataFrame:
    """``name`` of each sketched text that largely repeats another one, which stands for both."""
    values = texts.select("name", F.posexplode("sketch").alias("at", "value"))
    shared = (values.groupBy("at", "value").agg(F.min("name").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("at", "value", "first"))
    return (values.join(bounded_broadcast(shared), ["at", "value"]).where(F.col("first") != F.col("name"))
            .groupBy("name", "first").agg(F.count("*").alias("n")).where(F.col("n") >= AGREE).select("name").distinct())


# --- language model --------------------------------------------------------------------

def byte_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of each text, in order, with their text and how often it holds them.

    Each byte ends one run; before a text's first byte stand zeros.
    """
    texts = len(words.offsets) - 1
    ends = np.arange(len(words.data)) + np.repeat((LENGTH - 1) * np.arange(1, texts + 1), np.diff(words.offsets)) + 8 - LENGTH
    data = np.zeros(len(words.data) + (LENGTH - 1) * texts + 8 - LENGTH + 8, np.uint8)
    data[ends] = words.data
    runs = np.ndarray(len(data) - 7, np.dtype(">u8"), data, strides=(1,))[ends - 7].astype(np.uint64)
    runs = runs << np.uint64(64 - 8 * LENGTH) | np.repeat(np.arange(texts, dtype=np.uint64), np.diff(words.offsets))
    runs.sort()
    first = _changes(runs)
    times = np.diff(np.r_[first, len(runs)])
    runs = runs[first]
    return (runs >> np.uint64(64 - 8 * LENGTH)).view(np.int64), (runs & np.uint64((1 << 64 - 8 * LENGTH) - 1)).astype(np.uint16), times


def _changes(x: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.flatnonzero(np.r_[True, x[1:] != x[:-1]]) if len(x) else np.zeros(0, np.int64)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches short enough for the texts' numbers in :func:`byte_runs`."""
    most = 1 << 64 - 8 * LENGTH
    for batch in batches:
        yield from (batch.slice(at, most) for at in range(0, batch.num_rows, most))


def run_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``n``, the number of texts other than copies that hold the run."""

    def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        runs, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(runs, kind="stable")
        runs = runs[order]
        first = _changes(runs)
        return runs[first], np.add.reduceat(n[order], first)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                runs, n = total(parts)
                for at in range(0, len(runs), 1 << 18):
                    part = slice(at, at + (1 << 18))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n[part]), lang)), pa.array(runs[part]), pa.array(n[part])], names=["lang", "run", "n"])
            held.clear()

        size = merged = 0
        for batch, words in slices(_numbered(batches), "text"):
            langs = batch.column(0).to_numpy()
            counts = (~batch.column(2).to_numpy(zero_copy_only=False)).astype(np.int64)
            runs, text, _ = byte_runs(words)
            for lang in np.unique(langs):
                mine = (langs == lang)[text]
                if mine.any():
                    found = total([(runs[mine], counts[text[mine]])])
                    held.setdefault(int(lang), []).append(found)
                    size += len(found[0])
            if size > merged + ROOM // 4:
                for lang, parts in held.items():
                    held[lang] = [total(parts)]
                size = merged = sum(len(parts[0][0]) for parts in held.values())
                if size > ROOM:
                    yield from rows()
                    size = merged = 0
        yield from rows()

    return (texts.select("lang", "text", "copy").mapInArrow(count, "lang long, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``lang``, ``run`` and ``value``, the log probability of each run's last byte after the others.

    ``counts`` has ``lang``, ``run`` and ``n``.  These are interpolated modified Kneser-Ney
    estimates: a shorter run counts once for each byte met before it.  Runs with n = 0 get the
    value of a run that was not seen.
    """
    levels = [counts.select("lang", F.lit(LENGTH).alias("length"), "run", "n")]
    for length in range(LENGTH - 1, 0, -1):
        run = F.col("run").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("run")
        levels.append(levels[-1].groupBy("lang", run).agg(F.count_if(F.col("n") > 0).alias("n"))
                      .select("lang", F.lit(length).alias("length"), "run", "n"))
    table = levels[0]
    for level in levels[1:]:
        table = table.union(level)
    ones, twos, threes, fours = (F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))
    share = ones / F.greatest(ones + 2 * twos, F.lit(1))

    def discount(i: int, more: Column, fewer: Column) -> Column:
        rule = F.when((more > 0) & (fewer > 0), i - (i + 1) * share * more / fewer).otherwise(F.lit(0.5))
        return F.greatest(F.lit(0.1), F.least(rule, F.lit(i - 0.1)))

    # Six rows a language.
    discounts = bounded_broadcast(materialize(table.groupBy("lang", "length").agg(
        discount(1, twos, ones).alias("d1"), discount(2, threes, twos).alias("d2"), discount(3, fours, threes).alias("d3")), "discounts"))
    cut = (F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
    below = None
    for length, level in enumerate(reversed(levels), 1):
        after = Window.partitionBy("lang", F.shiftright("run", 8))
        level = (level.join(discounts, ["lang", "length"]).withColumn("cut", cut)
                 .select("lang", "run", (F.col("n") - F.col("cut")).alias("sure"), F.sum("n").over(after).alias("total"),
                         F.sum("cut").over(after).alias("left")))
        if below is None:
            level = level.withColumn("below", F.lit(1 / 256))
        else:
            level = (level.withColumn("end", F.col("run").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1)))
                     .join(below.select("lang", F.col("run").alias("end"), F.col("p").alias("below")), ["lang", "end"]))
        p = F.when(F.col("total") > 0, (F.col("sure") + F.col("left") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        below = level.select("lang", "run", p.alias("p"))
    return below.select("lang", "run", F.log("p").cast("float").alias("value"))


def language_model(texts: DataFrame) -> list[str]:
    """Paths of the model's sorted arrays in shared storage."""
    counts = materialize(run_counts(texts), "run-counts")
    # The text that is judged is one of those that hold its runs.
    model = kneser_ney(counts.withColumn("n", F.greatest(F.col("n") - 1, F.lit(0))))
    return materialize(model.repartitionByRange("lang", "run").sortWithinPartitions("lang", "run"), "language-model").inputFiles()


# --- verdicts --------------------------------------------------------------------------

def _blocks(paths: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Language, runs and values of each block of the model."""
    for path in paths:
        files, place = filesystem(path)
        with files.open_input_file(place) as file:
            for batch in pq.ParquetFile(file).iter_batches(BLOCK, columns=["lang", "run", "value"]):
                langs, runs, values = (c.to_numpy() for c in batch.columns)
                bounds = _changes(langs)
                for at, to in zip(bounds, np.r_[bounds[1:], len(langs)], strict=True):
                    yield int(langs[at]), runs[at:to], values[at:to]


def text_scores(texts: DataFrame, model: list[str], key: str = "doc_id") -> DataFrame:
    """``key``, ``name``, ``lang``, the text statistics and ``surprise`` (mean, in nats per byte) of each text."""

    def scored(chunk: list[tuple]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(rows.num_rows) for rows, *_ in chunk]
        for lang, keys, values in _blocks(model):
            for total, (*_, runs) in zip(totals, chunk, strict=True):
                if lang in runs:
                    run, text, times = runs[lang]
                    mine = slice(*np.searchsorted(run, [keys[0], keys[-1] + 1]))
                    found = values[np.searchsorted(keys, run[mine])]
                    total += np.bincount(text[mine], found * times[mine], len(total))
        for total, (rows, sizes, numbers, _) in zip(totals, chunk, strict=True):
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], *(pa.array(numbers[c].astype(np.int64)) for c in _STATISTICS),
                 pa.array(-total / np.maximum(sizes, 1), mask=numbers["n_words"] == 0)],
                names=[key, "name", "lang", *_STATISTICS, "surprise"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for rows, words in slices(_numbered(batches), "text"):
            langs = rows.column(2).to_numpy()
            run, text, times = byte_runs(words)
            runs = {}
            for lang in np.unique(langs):
                mine = (langs == lang)[text]
                runs[int(lang)] = run[mine], text[mine], times[mine].astype(np.float32)
            chunk.append((rows.select([key, "name", "lang"]), np.diff(words.offsets), text_statistics(words), runs))
            size += len(words.data)
            if size >= CHUNK_BYTES:
                yield from scored(chunk)
                chunk, size = [], 0
        if chunk:
            yield from scored(chunk)

    rows = texts.select(key, "name", "lang", "text")
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(score, f"`{key}` {kind}, name long, lang long, "
                           + ", ".join(f"{c} long" for c in _STATISTICS) + ", surprise double")


def judge(documents: DataFrame, width: float = WIDTH, key: str = "doc_id") -> DataFrame:
    """Statistics, perplexity and verdict of every document.

    ``base_failed``: under ten words, or over a fifth of the words lie in repeated five-word
    windows.  ``kept``: the document passes that rule and its perplexity lies in the band
    ``lower``..``upper`` of its language and length.
    """
    texts = (documents.select(key, F.xxhash64("lang").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("name", F.xxhash64("lang", "text")))
    sketched = materialize(sketches(texts), "text-sketches")
    near = bounded_broadcast(materialize(copies(sketched), "copies"))
    repeated = bounded_broadcast(sketched.where("rows > 1").select("name"))
    different = texts.join(repeated, "name", "left_anti").unionByName(
        texts.join(repeated, "name", "left_semi").dropDuplicates(["name"]))
    marked = different.join(near.withColumn("copy", F.lit(True)), "name", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scores = materialize(text_scores(texts, language_model(marked), key).withColumn("base_failed", failed), "text-scores")
    typical = scores.where(~F.col("base_failed")).join(near, "name", "left_anti").dropDuplicates(["name"])
    usual = materialize(typical.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 1000).alias("usual"),
                                                    F.percentile_approx("n_words", 0.5, 1000).alias("length"),
                                                    F.count("*").alias("texts")).where(F.col("texts") >= TEXTS), "usual-surprise")
    # One row a language: documents of a common language need not meet in one task.
    usual = bounded_broadcast(usual)
    off = F.abs(F.col("surprise") - F.col("usual"))
    deviation = lambda x: 1.4826 * F.percentile_approx(x, 0.5, 1000)  # of a normal distribution, from its median
    # Chance hardly moves the longer half of the texts: what differs there are the texts themselves.
    longer = F.when(F.col("n_words") >= F.col("length"), off)
    spread = materialize(typical.join(usual, "lang").groupBy("lang").agg(
        deviation(longer).alias("spread"), deviation(off * F.sqrt("n_words")).alias("chance")), "spread")
    room = width * F.greatest("spread", F.greatest(F.col("chance"), F.lit(CHANCE)) / F.sqrt(F.greatest("n_words", F.lit(1))))
    return (scores.join(usual, "lang", "left").join(bounded_broadcast(spread), "lang", "left")
            .select(key, *_STATISTICS, "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(off > room, F.lit(False))).alias("kept"),
                    F.exp("surprise").alias("perplexity"), F.exp(F.col("usual") - room).alias("lower"),
                    F.exp(F.col("usual") + room).alias("upper")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of each document."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
