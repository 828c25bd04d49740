"""Sampled segmentations of texts into SentencePiece pieces, and decoding.

A text's segmentations are the paths of a lattice whose edges are pieces.  ``samples`` different
ones are drawn without replacement by a perturbed A* search.  Every set of paths has a Gumbel
key, the largest key any of its paths would get.  The search takes the set with the largest
key, draws its path, and splits the rest by the piece at which a path first differs; a part's
key depends only on its total weight, so nothing is enumerated.

Vocabularies made by merging have no probabilities.  Their order of merges is one of
frequency, so a piece weighs 1 / (2 + rank) ** ``sharpness``.

The random numbers are hashed from the row's key, the seed and the place in the text: a row
gets the same segmentations on any cluster.  Rows with equal keys and texts get equal ones.

Null and empty texts have one segmentation without pieces.  A text with fewer segmentations
than asked for gives all it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm.pieces import SPACE, joined_bytes, load, model_path, scored_pieces
from marginalia.llm.words import Words, mix, slices

SAMPLES = 2
_NOTHING = -40.0  # weights below exp(this) vanish next to the others in double precision


@dataclass
class Vocabulary:
    """Pieces as a trie over bytes, their weights, and their bytes for decoding."""

    steps: np.ndarray  # node * 256 + byte, sorted
    nodes: np.ndarray  # where each step leads
    piece: np.ndarray  # of each node, or -1
    weight: np.ndarray  # logarithm, by piece
    single: np.ndarray  # pieces for single bytes
    joined: np.ndarray
    text: np.ndarray  # all pieces' bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, path: str, sharpness: float = 1.0) -> Vocabulary:
        processor = load(path)
        pieces = scored_pieces(processor)
        order = {s: k for k, s in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        size = processor.get_piece_size()
        weight = np.full(size, -sharpness * np.log(2 + len(order)))
        content = [b""] * size
        steps, piece = {}, [-1]
        for string, (number, score) in pieces.items():
            node, content[number] = 0, string.encode()
            weight[number] = -sharpness * np.log(2 + order[score])
            for byte in content[number]:
                node = steps.setdefault(node * 256 + byte, len(piece))
                if node == len(piece):
                    piece.append(-1)
            piece[node] = number
        single = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        for byte, number in enumerate(single):
            content[number] = bytes([byte])
        keys = np.array(sorted(steps))
        return cls(keys, np.array([steps[k] for k in keys.tolist()]), np.array(piece), weight, single,
                   joined_bytes(pieces), np.frombuffer(b"".join(content), np.uint8),
                   np.r_[0, np.cumsum([len(c) for c in content])])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts that lists of pieces stand for."""
        start, size = self.bounds[ids], np.diff(self.bounds)[ids]
        end = np.cumsum(size)
        data = self.text[np.repeat(start - end + size, size) + np.arange(size.sum())]
        return data, np.r_[0, end][np.r_[0, np.cumsum(counts)]]


class _Column:
    """A numpy array that grows at its end."""

    def __init__(self, kind: type):
        self.room, self.size = np.zeros(1 << 16, kind), 0

    def extend(self, values: np.ndarray) -> None:
        if self.size + len(values) > len(self.room):
            grown = np.empty(3 * (self.size + len(values)) // 2, self.room.dtype)
            grown[:self.size] = self.room[:self.size]
            self.room = grown
        self.room[self.size:self.size + len(values)] = values
        self.size += len(values)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.room[at]


class Lattice:
    """Edges from the byte positions of pre-tokens, and the chance of each edge at its start.

    Pre-tokens met before are kept.  A full memory is emptied, which changes no result.
    """

    def __init__(self, vocabulary: Vocabulary, room: int = 1 << 21):
        self.vocabulary, self.room = vocabulary, room
        self.table = np.full((len(vocabulary.piece), 256), -1, np.int32)
        self.table.reshape(-1)[vocabulary.steps] = vocabulary.nodes
        self.clear()

    def clear(self) -> None:
        self.seen, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first = _Column(np.int32)  # of each position; its edges follow, the likeliest first
        self.size, self.piece = _Column(np.uint8), _Column(np.int32)
        self.log_p, self.reach = _Column(np.float32), _Column(np.float32)

    def place(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first position of each of the distinct pre-tokens, given in the order of their hashes."""
        if self.first.size > self.room:
            self.clear()
        at = np.searchsorted(self.seen, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.seen)
        new[inside] = self.seen[at[inside]] != hashes[inside]
        if new.any():
            size = (ends - starts)[new]
            place = np.cumsum(size) - size
            index = np.repeat(starts[new] - place, size) + np.arange(size.sum())
            self.seen = np.insert(self.seen, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], self.first.size + place)
            self._add(data[index], np.repeat(place + size, size).astype(np.int32))
            at = np.searchsorted(self.seen, hashes)
        return self.places[at]

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        head = (data & 0xC0) != 0x80
        at = np.flatnonzero(head).astype(np.int32)
        node, length, starts, lengths, ids = np.zeros(len(at), np.int32), 0, [], [], []
        while len(at):
            node = self.table[node, data[at + length]]
            length += 1
            good = node >= 0
            at, node = at[good], node[good]
            piece = self.vocabulary.piece[node]
            whole = piece >= 0
            starts.append(at[whole])
            lengths.append(np.full(np.count_nonzero(whole), length, np.int32))
            ids.append(piece[whole])
            more = at + length < ends[at]
            at, node = at[more], node[more]
        start, size, piece = (np.concatenate(x) for x in (starts, lengths, ids))
        # Characters that are no piece are spelled in bytes.
        character = np.cumsum(head) - 1
        alone = np.zeros(len(data), bool)
        alone[character[start[size == np.bincount(character)[character[start]]]]] = True
        spelled = np.flatnonzero(~alone[character]).astype(np.int32)
        return (np.r_[start, spelled], np.r_[size, np.ones(len(spelled), np.int32)],
                np.r_[piece, self.vocabulary.single[data[spelled]]])

    def _add(self, data: np.ndarray, ends: np.ndarray) -> None:
        start, size, piece = self._edges(data, ends)
        # Total weight of all ways from a position to its pre-token's end, from the end backwards.
        left = ends[start] - start
        order = np.argsort(start, kind="stable")
        if len(left) and left.max() < 1 << 15:
            left = left.astype(np.int16)  # sorted in linear time
        order = order[np.argsort(left[order], kind="stable")]
        start, size, piece, left = start[order], size[order], piece[order], left[order]
        onward = np.zeros(len(data) + 1)
        weight = self.vocabulary.weight[piece]
        rounds = np.flatnonzero(np.r_[True, left[1:] != left[:-1], True])
        for a, b in zip(rounds[:-1], rounds[1:], strict=True):
            there = start[a:b] + size[a:b]
            weight[a:b] += np.where(size[a:b] < left[a], onward[there], 0)
            heads = np.flatnonzero(np.r_[True, start[a + 1:b] != start[a:b - 1]])
            onward[start[a:b][heads]] = np.logaddexp.reduceat(weight[a:b], heads)
        log_p = np.minimum(weight - onward[start], 0)
        p = np.exp(log_p)
        order = np.argsort(start + (1 - p) * 0.999)
        start, p = start[order], p[order]
        first = np.r_[0, np.cumsum(np.bincount(start, minlength=len(data)))]
        run = np.r_[0, np.cumsum(p)]
        reach = run[1:] - run[first[start]]
        reach[first[1:] - 1] = 2  # the last edge takes what rounding leaves
        self.first.extend(first[:-1] + self.size.size)
        for column, values in ((self.size, size[order]), (self.piece, piece[order]), (self.log_p, log_p[order]),
                               (self.reach, reach)):
            column.extend(values)

    def draw(self, at: np.ndarray, u: np.ndarray) -> np.ndarray:
        """An edge from each position, picked by a number in [0, 1)."""
        edge = self.first[at]
        open_ = np.flatnonzero(u >= self.reach[edge])
        while len(open_):
            edge[open_] += 1
            open_ = open_[u[open_] >= self.reach[edge[open_]]]
        return edge

    def edges(self, position: int) -> range:
        """All edges from one position."""
        end = first = int(self.first.room[position])
        while self.reach.room[end] < 2:
            end += 1
        return range(first, end + 1)


def _uniform(row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) for places of rows."""
    bits = mix(row + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return ((bits >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


class Search:
    """Draws segmentations of one slice of texts, all texts at once."""

    def __init__(self, words: Words, rows: np.ndarray, lattice: Lattice):
        data, offsets = words.data, words.offsets
        self.rows, self.offsets, self.lattice = rows, offsets, lattice
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~lattice.vocabulary.joined[data[:-1], data[1:]]
        cut[offsets] = True
        self.bounds = np.flatnonzero(cut)
        starts, ends = self.bounds[:-1], self.bounds[1:]
        hashes, pick, which = np.unique(words.byte_hashes(starts, ends), return_index=True, return_inverse=True)
        place = lattice.place(hashes, data, starts[pick], ends[pick])[which]
        self.end = np.repeat(ends.astype(np.int32), ends - starts)
        self.shift = np.repeat((place - starts).astype(np.int32), ends - starts)  # from byte to lattice position
        self.text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))

    def walk(self, path: np.ndarray, at: np.ndarray, sample: int) -> None:
        """Continue ``path`` (the edge taken at each byte, or -1) from ``at`` to the pre-tokens' ends."""
        while len(at):
            text = self.text[at]
            u = _uniform(self.rows[text] + np.uint64(sample), at - self.offsets[text])
            edge = self.lattice.draw(at + self.shift[at], u)
            path[at] = edge
            there = at + self.lattice.size[edge]
            at = there[there < self.end[at]]

    def samples(self, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each draw: the texts that have one, their paths, log probabilities, and, once all
        draws are known, each text's bound: the key of the best path that was not drawn."""
        texts = len(self.offsets) - 1
        lattice = self.lattice
        key = -np.log(-np.log(_uniform(self.rows, np.full(texts, -1))))
        path = np.full(len(self.end), -1, np.int32)
        self.walk(path, self.bounds[:-1], 0)
        alive, fixed, left_out = np.ones(texts, bool), self.offsets[:-1].copy(), {}
        open_sets: list[list[tuple]] = [[] for _ in range(texts)]
        drawn = []
        for sample in range(n):
            at = np.flatnonzero(path >= 0)
            edge, text = path[at], self.text[at]
            log_p = lattice.log_p[edge].astype(float)
            total = np.r_[0, np.cumsum(log_p)]
            heads = np.searchsorted(at, self.offsets)
            before = total[:-1] - total[heads[text]]
            drawn.append((alive, path, total[heads[1:]] - total[heads[:-1]]))
            # Paths that follow this one up to a piece and differ there, with their keys.
            near = np.flatnonzero((before > _NOTHING) & (at >= fixed[text]) & alive[text])
            at, text, before, log_p = at[near], text[near], before[near], log_p[near]
            rest = -np.expm1(log_p)
            for t, gone in left_out.items():
                taken = [*gone, path[fixed[t]]]
                rest[np.searchsorted(at, fixed[t])] = max(0.0, 1 - np.exp(lattice.log_p[taken], dtype=float).sum())
            can = rest > 1e-12
            at, text, mass = at[can], text[can], before[can] + np.log(rest[can])
            noise = -np.log(-np.log(_uniform(self.rows[text] + np.uint64(sample + n), at - self.offsets[text])))
            keys = -np.logaddexp(-key[text], -(mass + noise))
            for _ in range(n - sample):  # no more sets of this path can matter
                if not len(keys):
                    break
                heads = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                best = np.repeat(np.maximum.reduceat(keys, heads), np.diff(np.r_[heads, len(text)])) == keys
                for t, x, k, e in zip(text[best].tolist(), at[best].tolist(), keys[best].tolist(),
                                      path[at[best]].tolist(), strict=True):
                    open_sets[t].append((k, x, sample, {*(left_out.get(t, ()) if x == fixed[t] else ()), e}))
                text, at, keys = text[~best], at[~best], keys[~best]
            # The best set of each text gives the next path.
            alive, key, new, left_out, start = np.zeros(texts, bool), np.full(texts, -np.inf), path, {}, []
            fixed = self.offsets[1:].copy()
            parent = np.zeros(texts, int)
            for t, sets in enumerate(open_sets):
                if sets:
                    best = max(range(len(sets)), key=lambda i: sets[i][0])
                    key[t], fixed[t], parent[t], gone = sets.pop(best)
                    alive[t], left_out[t] = True, gone
            if sample == n - 1:
                break
            path = np.full(len(new), -1, np.int32)
            for t in left_out:
                same = slice(self.offsets[t], fixed[t])
                path[same] = drawn[parent[t]][1][same]
            for t, gone in left_out.items():
                edges = np.array([e for e in lattice.edges(fixed[t] + self.shift[fixed[t]]) if e not in gone])
                p = np.cumsum(np.exp(lattice.log_p[edges]))
                u = _uniform(self.rows[t:t + 1] + np.uint64(sample + 1), np.array([-2]))[0]
                edge = edges[min(np.searchsorted(p, u * p[-1], "right"), len(edges) - 1)]
                path[fixed[t]] = edge
                there = fixed[t] + lattice.size[edge]
                if there < self.end[fixed[t]]:
                    start.append(there)
            later = self.bounds[:-1]
            later = later[later > fixed[self.text[later]]] if len(later) else later
            self.walk(path, np.r_[np.array(start, int), later[alive[self.text[later]]]], sample + 1)
        for had, path, log_p in drawn:
            yield np.flatnonzero(had), path, log_p, key


def sample_pieces(documents: DataFrame, model: str, samples: int = SAMPLES, seed: int = 0, sharpness: float = 1.0,
                  key: str = "doc_id") -> DataFrame:
    """``samples`` different segmentations of each text.

    Columns: ``key``, ``sample`` (1 is the first drawn), ``pieces`` (ids), ``log_p`` (of the
    segmentation), ``inclusion`` (the chance that a draw of this size holds it) and
    ``round_trip`` (whether the pieces decode to the text).
    """
    vocabulary = Vocabulary.of(model, sharpness)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        for rows, words in slices(batches, "spaced"):
            seeds = mix(rows.column(1).to_numpy().view(np.uint64))
            if not len(words.data):
                draws = [(np.arange(rows.num_rows), np.zeros(0, int), np.zeros(rows.num_rows), np.full(rows.num_rows, -np.inf))]
            else:
                search = Search(words, seeds, lattice)
                draws = search.samples(samples)
            for number, (texts, path, log_p, bound) in enumerate(draws, 1):
                at = np.flatnonzero(path >= 0)
                ids = lattice.piece[path[at]] if len(at) else np.zeros(0, int)
                count = np.diff(np.searchsorted(at, words.offsets))
                data, offsets = vocabulary.decode(ids, count)
                same = np.diff(offsets) == np.diff(words.offsets)
                if len(data) == len(words.data):
                    differ = np.r_[0, np.cumsum(data != words.data)]
                    same = differ[words.offsets[1:]] == differ[words.offsets[:-1]]
                else:
                    same &= [data[a:b].tobytes() == words.data[c:d].tobytes() for a, b, c, d in zip(
                        offsets[:-1], offsets[1:], words.offsets[:-1], words.offsets[1:], strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)].astype(np.int32)), pa.array(ids.astype(np.int32)))
                take = pa.array(texts)
                with np.errstate(over="ignore"):
                    inclusion = -np.expm1(-np.exp(log_p - bound))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(take), pa.array(np.full(len(texts), number, np.int32)), lists.take(take),
                     pa.array(log_p[texts]), pa.array(inclusion[texts]), pa.array(same[texts])],
                    names=[key, "sample", "pieces", "log_p", "inclusion", "round_trip"])

    text = F.coalesce("text", F.lit(""))
    spaced = F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(SPACE), F.lit(" ")))).otherwise("")
    rows = documents.select(key, F.xxhash64(F.lit(seed), key).alias("seed"), spaced.alias("spaced"))
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(sample, f"`{key}` {kind}, sample int, pieces array<int>, log_p double, inclusion double, "
                                   "round_trip boolean")


def decode_pieces(rows: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``rows`` with the ``text`` that their ``pieces`` stand for, as SentencePiece decodes them."""
    vocabulary = Vocabulary.of(model)

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        ids = np.concatenate([np.zeros(0, int), *lists]).astype(int)
        data, offsets = vocabulary.decode(ids, lists.map(len).to_numpy())
        texts = (data[a:b].tobytes().decode(errors="replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True))
        return pd.Series([t.removeprefix(" ") for t in texts], dtype=object)

    return rows.withColumn(text, decode(F.coalesce(pieces, F.array().cast("array<int>"))))


def sampled_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two different segmentations of each document into pieces."""
    return sample_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_path(tokenizer_dir))
