"""Token counts of documents under a SentencePiece BPE vocabulary.

Texts are cut wherever no piece of the vocabulary could reach across, which gives short
pre-tokens, mostly words.  The distinct pre-tokens of a batch form one ragged array of
symbols, and merges run on all of them at once: each round finds every pre-token's most
urgent pair and applies it in all pre-tokens together.  The symbols left are the tokens.

Null and empty texts have no bytes and no tokens.  Every input row gives one output row, so
repeated rows stay, and other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm.pieces import SPACE, Merges, load, model_path, scored_pieces
from marginalia.llm.words import byte_hashes, slices

NO_RANK = np.iinfo(np.int64).max
CONTEXT_TOKENS = 4096


def _ranks(left: np.ndarray, right: np.ndarray, rules: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Priority of each pair and the symbol it makes."""
    keys = left * rules.n + right
    at = np.minimum(np.searchsorted(rules.keys, keys), len(rules.keys) - 1)
    found = rules.keys[at] == keys
    return np.where(found, rules.ranks[at], NO_RANK), rules.results[at]


def merged_lengths(symbols: np.ndarray, lengths: np.ndarray, rules: Merges,
                   cost: np.ndarray) -> np.ndarray:
    """Tokens of each sequence: the sum of ``cost`` over the symbols left after all merges.

    ``symbols`` holds the sequences one after another.  In each round every sequence merges
    its most urgent pair: at all its places, or only the leftmost where the new symbol could
    merge again before the pair's other places would.
    """
    out = np.zeros(len(lengths), np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    fresh = np.ones(len(symbols), bool)
    rank = np.full(len(symbols), NO_RANK)
    result = np.zeros(len(symbols), np.int64)
    while len(symbols):
        # Pairs (i, i + 1) of one sequence whose members have changed.
        look = np.flatnonzero((fresh[:-1] | fresh[1:]) & (owner[:-1] == owner[1:]))
        rank[look], result[look] = _ranks(symbols[look], symbols[look + 1], rules)
        heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[heads, len(symbols)])
        best = np.minimum.reduceat(rank, heads)
        live = best < NO_RANK
        done = np.repeat(~live, sizes)
        if done.any():
            out += np.bincount(owner[done], cost[done], len(out)).astype(np.int64)
        take = np.flatnonzero((rank == np.repeat(best, sizes)) & ~done)
        if not len(take):
            break
        first = np.r_[True, owner[take[1:]] != owner[take[:-1]]]
        # Of overlapping places (a run of neighbours) every other one is taken, from the left.
        run = np.flatnonzero(first | np.r_[True, np.diff(take) != 1])
        step = np.arange(len(take)) - np.repeat(run, np.diff(np.r_[run, len(take)]))
        take = take[first | ((step % 2 == 0) & ~np.repeat(rules.early[result[take[first]]],
                                                          np.diff(np.r_[np.flatnonzero(first), len(take)])))]
        symbols[take] = result[take]
        fresh[:] = False
        fresh[take] = True
        rank[take] = NO_RANK
        keep = ~done
        keep[take + 1] = False
        cost[take] = 1
        symbols, owner, fresh, rank, result, cost = (x[keep] for x in (symbols, owner, fresh, rank, result, cost))
        rank[-1:] = NO_RANK
        rank[:-1][owner[:-1] != owner[1:]] = NO_RANK
    return out


def _pretoken_lengths(texts: list[bytes], rules: Merges) -> np.ndarray:
    points = np.frombuffer(b"".join(texts).decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.array([len(t.decode()) for t in texts])
    at = np.minimum(np.searchsorted(rules.characters, points), len(rules.characters) - 1)
    found = rules.characters[at] == points
    width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    cost = np.where(found & rules.known[at], 1, width)
    return merged_lengths(np.where(found, at, rules.n - 1), lengths, rules, cost)


class Counter:
    """Token counts of texts, remembering those of pre-tokens it has met.

    A full memory is emptied, which costs time and changes no count.
    """

    def __init__(self, rules: Merges, room: int = 1 << 21):
        self.rules, self.room = rules, room
        self.seen, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _tokens(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of distinct pre-tokens, given in the order of their hashes."""
        at = np.searchsorted(self.seen, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.seen)
        new[inside] = self.seen[at[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            if len(self.seen) + len(texts) > self.room:
                self.seen, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                return self._tokens(hashes, data, starts, ends) if not new.all() else _pretoken_lengths(texts, self.rules)
            self.tokens = np.insert(self.tokens, at[new], _pretoken_lengths(texts, self.rules))
            self.seen = np.insert(self.seen, at[new], hashes[new])
            at = np.searchsorted(self.seen, hashes)
        return self.tokens[at]

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text; a non-empty text starts with the space that was put before it."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.rules.joined[data[:-1], data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        hashes, pick, which = np.unique(byte_hashes(data, starts, ends),
                                        return_index=True, return_inverse=True)
        total = np.r_[0, np.cumsum(self._tokens(hashes, data, starts[pick], ends[pick])[which])]
        return np.diff(total[np.searchsorted(starts, offsets)])


def token_counts(documents: DataFrame, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, n_bytes (UTF-8) and n_tokens of every row's whole text."""
    rules = Merges.of(scored_pieces(load(model)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(rules)
        for rows, words in slices(batches, "spaced"):
            tokens = counter.count(words.data, words.offsets)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(tokens)],
                                             names=[key, "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.when(whole != "", F.concat(F.lit(" "), F.replace(whole, F.lit(SPACE), F.lit(" ")))).otherwise("")
    rows = documents.select(F.col(key), spaced.alias("spaced"), F.octet_length(whole).cast("long").alias("n_bytes"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(documents, model_path(tokenizer_dir)).withColumn("over_limit", F.col("n_tokens") > limit)
