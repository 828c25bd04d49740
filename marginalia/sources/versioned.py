"""Versioned table folders: replace a table atomically, without deleting anything.

A table root holds one sub-folder per version: ``v=<epoch-ms>-<id>`` for batch
writes, ``batch=<id>/a=<epoch-ms>-<id>`` (one folder per attempt) for stream
micro-batches.  A version counts once Spark has written its ``_SUCCESS`` marker, so
readers always see the newest *complete* version, even while a new one is being
written; a micro-batch's output is its first complete attempt, so a replayed batch
neither duplicates nor overwrites anything.  Old versions and abandoned attempts are
left in place for retention tooling to manage.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from marginalia.session import shuffles_removed

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Changes whenever the plain table at ``path`` is written: its total size and file count, and
    the times of the folder and of its completion marker.  The file system adds up the files, so
    the cost here does not grow with their number."""
    fs, p = _fs(spark, path)
    total = fs.getContentSummary(p)
    marker = p.suffix("/" + SUCCESS)
    written = fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None
    return total.getLength(), total.getFileCount(), fs.getFileStatus(p).getModificationTime(), written


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def data_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Length and modification time of each data file of the plain table at ``path``."""
    fs, p = _fs(spark, path)
    found, out = fs.listFiles(p, True), {}
    while found.hasNext():
        status = found.next()
        name = status.getPath().toString()
        if not re.search(r"/[_.][^/]*$", name) and not re.search(r"/_temporary/", name):
            out[name] = status.getLen(), status.getModificationTime()
    return out


def new_version_name() -> str:
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def batch_version_name(batch_id: int) -> str:
    return f"batch={int(batch_id):012d}"


def _complete(fs, path) -> bool:
    return bool(fs.exists(path.suffix("/" + SUCCESS)))


def committed_paths(spark: SparkSession, root: str, prefix: str = "") -> list[tuple[str, str]]:
    """``(name, path)`` of complete versions under ``root``, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not (status.isDirectory() and "=" in name and name.startswith(prefix)):
            continue
        if name.startswith("batch="):
            attempts = sorted((a.getPath().getName(), a.getPath()) for a in fs.listStatus(status.getPath())
                              if a.isDirectory() and _complete(fs, a.getPath()))
            if attempts:
                out.append((name, attempts[0][1].toString()))
        elif _complete(fs, status.getPath()):
            out.append((name, status.getPath().toString()))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of complete versions under ``root``, oldest first."""
    return [name for name, _ in committed_paths(spark, root, prefix)]


def current_path(spark: SparkSession, root: str, prefix: str = "") -> str | None:
    versions = committed_paths(spark, root, prefix)
    return versions[-1][1] if versions else None


def batch_path(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The complete output of micro-batch ``batch_id``, if it has one."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{batch_version_name(batch_id)}")
    if not fs.exists(p):
        return None
    attempts = sorted(a.getPath().toString() for a in fs.listStatus(p) if a.isDirectory() and _complete(fs, a.getPath()))
    return attempts[0] if attempts else None


def latest_batch_before(spark: SparkSession, root: str, batch_id: int, first: int = 0) -> str | None:
    """The newest complete output of the batches ``first`` to ``batch_id - 1``, looked up backwards."""
    found = (batch_path(spark, root, n) for n in range(batch_id - 1, first - 1, -1))
    return next((path for path in found if path), None)


def last_batch(spark: SparkSession, root: str) -> int:
    """The highest batch number under ``root``, complete or not; -1 if there is none."""
    fs, p = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n.split("=")[1]) for n in names if n.startswith("batch=")), default=-1)


def first_batch(spark: SparkSession, root: str) -> int:
    """The number that batch 0 of the running stream has in the table at ``root``.

    Every stream counts its batches from 0.  One that starts with a new checkpoint on a table
    that another stream wrote therefore goes on after the batches found there.  The number is
    kept as an empty folder ``_streams/<stream id>=<number>``, so restarts find it again.
    Outside a stream it is 0.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        return 0
    fs, known = _fs(spark, f"{root.rstrip('/')}/_streams")
    names = [s.getPath().getName() for s in fs.listStatus(known)] if fs.exists(known) else []
    numbers = [int(n.split("=")[1]) for n in names if n.startswith(f"{stream}=")]
    if numbers:
        return min(numbers)
    number = last_batch(spark, root) + 1
    fs.mkdirs(known.suffix(f"/{stream}={number}"))
    return number


def _write(df: DataFrame, path: str, fmt: str, partition_by) -> None:
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        w.save(path)


def publish(df: DataFrame, root: str, fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return the version path."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    _write(df, path, fmt, partition_by)
    return path


def replace(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> str:
    """Write ``df`` as the plain table at ``path``, in place of what was there.

    The table is written beside ``path`` and moved there once complete.  The previous copy is
    moved to ``<path>.old-<time>-<id>``, for retention tooling to manage.  If the job dies between
    the two moves, :func:`recover` finishes them.
    """
    path, name = path.rstrip("/"), new_version_name()[2:]
    recover(df.sparkSession, path)
    _write(df, f"{path}.new-{name}", fmt, partition_by)
    fs, target = _fs(df.sparkSession, path)
    moves = [(f"{path}.new-{name}", path)]
    if fs.exists(target):
        moves.insert(0, (path, f"{path}.old-{name}"))
    for source, to in moves:
        if not fs.rename(_fs(df.sparkSession, source)[1], _fs(df.sparkSession, to)[1]):
            raise OSError(f"could not move {source} to {to}")
    return path


def recover(spark: SparkSession, path: str) -> str:
    """Finish a replacement of the table at ``path`` that was cut short, and return ``path``.

    Only where nothing is at ``path``: the newest complete copy beside it is moved there, written
    but not yet in place, or else the one that was moved away.
    """
    path = path.rstrip("/")
    fs, target = _fs(spark, path)
    if fs.exists(target) or not target.getParent() or not fs.exists(target.getParent()):
        return path
    start = target.getName()
    beside = {s.getPath().getName(): s.getPath() for s in fs.listStatus(target.getParent())
              if s.getPath().getName().startswith((f"{start}.new-", f"{start}.old-"))}
    for kind in (f"{start}.new-", f"{start}.old-"):
        complete = [name for name in sorted(beside) if name.startswith(kind) and _complete(fs, beside[name])]
        if complete and fs.rename(beside[complete[-1]], target):
            break
    return path


def publish_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                  partition_by=None) -> str:
    """Write one micro-batch's version.  A replayed batch whose output is already
    complete is skipped; otherwise the batch is written as a new attempt folder."""
    spark = df.sparkSession
    done = batch_path(spark, root, batch_id)
    if done:
        return done
    path = f"{root.rstrip('/')}/{batch_version_name(batch_id)}/a={new_version_name()[2:]}"
    _write(df, path, fmt, partition_by)
    return batch_path(spark, root, batch_id) or path


def read_current(spark: SparkSession, root: str, fmt: str = "parquet", schema=None,
                 prefix: str = "") -> DataFrame:
    """The newest complete version of the table at ``root`` (or ``root`` itself if it is a
    plain, unversioned table)."""
    path = current_path(spark, root, prefix) or recover(spark, root)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_all_batches(spark: SparkSession, root: str, schema, fmt: str = "parquet") -> DataFrame:
    """Union of all complete micro-batch versions (empty with ``schema`` if none)."""
    paths = [path for _, path in committed_paths(spark, root, "batch=")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(paths)
