"""Near-duplicate embeddings, found by cross-polytope hashing.

A vector is turned by a fast Hadamard rotation and hashed to the nearest signed axis; two
such hashes name a bucket.  In every table a vector posts itself to its ``PROBES`` best buckets.
Two vectors at the threshold miss each other in one table with probability 0.02, in all four
with 2e-7.  Pairs that share a bucket are verified by their exact cosine.

A pair is counted in the lowest bucket it shares, so nothing needs to be collected to remove
repeats: tasks return a count per vector and a spanning forest of the links.  Large buckets are
split, and every two of their parts meet.

Only vectors of equal, non-null label and equal length are compared.  Null, empty and zero
vectors and those with null or non-finite components link with nothing.  Rows that repeat a
key are vectors of their own, but share one result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.operators.graph import connected_components
from marginalia.session import materialize

THRESHOLD = 0.98
TABLES = 4
PROBES = 4
BUCKET = 4096


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (length a power of two), kept at its norm."""
    n, size = x.shape
    step = 1
    while step < size:
        pair = x.reshape(n, -1, 2, step)
        x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(n, size)
        step *= 2
    return x / np.sqrt(size)


def _best_axes(x: np.ndarray, signs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` signed axes nearest to each rotated vector, and how near they are."""
    for sign in signs:
        x = _hadamard(x * sign)
    size = np.abs(x)
    axis = np.argsort(-size, axis=1, kind="stable")[:, :n]
    near = np.take_along_axis(size, axis, 1)
    return 2 * axis + (np.take_along_axis(x, axis, 1) > 0), near


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets of each unit vector, ``tables * probes`` distinct numbers."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (tables, 2, 3, width))
    out = []
    for table in range(tables):
        (a, near_a), (b, near_b) = (_best_axes(padded, signs[table, i], min(width, 6)) for i in (0, 1))
        near = (near_a[:, :, None] + near_b[:, None, :]).reshape(len(vectors), -1)
        code = ((table * 2 * width + a[:, :, None]) * 2 * width + b[:, None, :]).reshape(len(vectors), -1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(code, best, 1))
    return np.concatenate(out, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = pc.list_value_length(batch.column(2)).to_numpy()
        for width in np.unique(size):
            for at in np.array_split(np.flatnonzero(size == width), max(1, len(size) // 2048)):
                rows = batch.take(pa.array(at))
                if not rows.num_rows:
                    continue
                raw = _matrix(rows.column(2)).astype(float)
                largest = np.abs(raw).max(axis=1, keepdims=True)
                unit = raw / largest
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = buckets(unit)
                n = codes.shape[1]
                pick = pa.array(np.repeat(np.arange(len(codes)), n))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * n),
                                                 pa.array(np.sort(codes, axis=1).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pick), rows.column(1).take(pick),
                     pa.array(np.full(len(pick), width, np.int32)), pa.array(codes.ravel()),
                     rows.column(2).take(pick), lists.take(pick)],
                    names=["vec", "label", "width", "bucket", "vector", "codes"])


def _union(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked items the least label of their components."""
    while True:
        a, b = label[i], label[j]
        differ = a != b
        if not differ.any():
            return
        np.minimum.at(label, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
        while (label[label] != label).any():
            label[:] = label[label]


def _compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links within each bucket of ``rows``, which are sorted by bucket."""
    n = rows.num_rows
    vectors = _matrix(rows["vector"].combine_chunks()).astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = _matrix(rows["codes"].combine_chunks())
    bucket, side = rows["bucket"].to_numpy(), rows["part"].to_numpy()
    split = rows["low"].to_numpy() != rows["high"].to_numpy()
    keys = np.stack([rows[c].to_numpy() for c in ("label", "bucket", "low", "high")])
    ends = np.r_[np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, n]
    end = np.repeat(ends, np.diff(np.r_[0, ends]))
    count, label = np.zeros(n, np.int64), np.arange(n)
    i, step = np.arange(n), 1
    while len(i := i[i + step < end[i]]):
        for part in np.array_split(i, 1 + len(i) // 8192):
            j = part + step
            linked = np.einsum("ij,ij->i", vectors[part], vectors[j]) >= threshold
            linked &= ~split[part] | (side[part] != side[j])
            a, b = part[linked], j[linked]
            if len(a):
                # Counted here only if no lower bucket holds both.
                lower = (codes[a][:, :, None] == codes[b][:, None, :]) & (codes[a] < bucket[a, None])[:, :, None]
                first = ~lower.any(axis=(1, 2))
                count += np.bincount(a[first], minlength=n) + np.bincount(b[first], minlength=n)
                _union(label, a, b)
        step += 1
    told = np.flatnonzero((count > 0) | (label != np.arange(n)))
    vec = rows["vec"].combine_chunks()
    return pa.RecordBatch.from_arrays([vec.take(pa.array(told)), vec.take(pa.array(label[told])), pa.array(count[told])],
                                      names=["u", "v", "n"])


def _links(posts: DataFrame, threshold: float, kind: str) -> DataFrame:
    keys = ["width", "label", "bucket", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def last_group(batch: pa.RecordBatch) -> int:
            """Where the last bucket of a sorted batch starts."""
            same = np.ones(batch.num_rows, bool)
            for key in keys:
                values = batch.column(batch.schema.get_field_index(key)).to_numpy()
                same &= values == values[-1]
            return batch.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0

        def ready(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(rows)
            for width in pc.unique(table["width"]).to_pylist():
                yield _compare(table.filter(pc.field("width") == width), threshold)

        for batch in batches:
            if not batch.num_rows:
                continue
            cut = last_group(batch)
            if held and not all(held[-1].column(held[-1].schema.get_field_index(k))[-1].equals(
                    batch.column(batch.schema.get_field_index(k))[0]) for k in keys):
                yield from ready(held)
                held = []
            if cut:
                yield from ready([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from ready(held)

    return posts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, f"u {kind}, v {kind}, n long")


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links`` (other vectors linked directly), ``component_id`` (least key reachable
    through links) and ``kept`` (whether the row stands for its component)."""
    kind = vectors.schema[key].dataType.simpleString()
    sound = (F.col(label).isNotNull() & (F.size(vector) > 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = vectors.where(sound).select(F.col(key).alias("vec"), F.xxhash64(label).alias("label"),
                                       F.col(vector).cast("array<double>").alias("vector"))
    posts = rows.mapInArrow(
        _post, f"vec {kind}, label long, width int, bucket long, vector array<double>, codes array<long>")
    place = ["width", "label", "bucket"]
    large = materialize(posts.groupBy(*place).count().where(F.col("count") > BUCKET), "large-buckets")
    parts = F.ceil(F.coalesce("count", F.lit(1)) / BUCKET).cast("int")
    posts = (posts.join(large, place, "left").withColumn("part", F.pmod(F.xxhash64("vec"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("count", "other"))
    links = materialize(_links(posts, threshold, kind), "vector-links")
    counts = links.groupBy(F.col("u").alias(key)).agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select("u", "v")).withColumnsRenamed({"node": key, "component": "component_id"})
    found = vectors.select(key).join(counts, key, "left").join(groups, key, "left")
    component = F.coalesce("component_id", key)
    return found.select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (F.col(key) == component).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of one label."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
