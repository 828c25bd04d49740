"""Web archives in ZIP packages: writing pages as WARC records, and reading them in place.

A package stores two members as they are: ``archive/data.warc.gz``, in which every record is
compressed by itself, and ``indexes/index.cdx``, whose lines give each record's offset and length.  The reader finds the members from the
central directory, with ZIP64 sizes where a package has them, and reads single records by
range from shared storage.  Nothing is unpacked, and records of one package are read by
many tasks.

Pages with equal payloads of at least ``SHARED_BYTES`` are stored once, under the largest key; the
others refer to it.  Null pages have an empty payload, null addresses are left out, and rows
that repeat a key are records of their own.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginalia.llm.storage import filesystem
from marginalia.session import materialize, work_path

SHARED_BYTES = 1000
PACKAGE_BYTES = 256 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_RANGE = 16 << 20  # bytes of records in one unit of reading


# --- writing ---------------------------------------------------------------------------

def _record(key, url: str | None, payload: bytes, digest: str, size: int, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """Write ``pages`` (``key``, url, html) as packages under ``folder``; return their paths.

    A package counts once its task has succeeded, so a lost executor leaves no half records
    in the result: its files are not listed.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col(key), "url", payload.alias("html"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"))
    same = (rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest")
            .agg(F.max(key).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = (rows.where(F.col("size") >= SHARED_BYTES).select(key, "digest").join(same, "digest")
               .where(F.col(key) != F.col("first")).select(key, "digest", F.col("first").alias("refers_to")).distinct())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            index, at = [], 0
            with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row and at < PACKAGE_BYTES:
                        name, url, html, digest, size, refers_to = row
                        record = gzip.compress(_record(name, url, html.encode(), digest, size, refers_to, date), 1)
                        data.write(record)
                        index.append(json.dumps({"offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"package": [path.removeprefix(root + "/")]})

    files, root = filesystem(folder)
    files.create_dir(root)
    full = rows.join(repeats, [key, "digest"], "left").select(key, "url", "html", "digest", "size", "refers_to")
    written = materialize(full.mapInArrow(write, "package string"), "packages")
    return written.select(F.concat(F.lit(folder + "/"), "package").alias("package"))


# --- reading ---------------------------------------------------------------------------

def _at(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the content of each stored member of an open ZIP file."""
    size = file.size()
    tail = _at(file, max(0, size - 65_557), min(size, 65_557))  # the end record and its longest comment
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # ZIP64
        record = _at(file, struct.unpack("<Q", tail[end - 12:end - 4])[0], 56)
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory, at, found = _at(file, start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, n, extra, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n].decode()
        fields, more = directory[at + 46 + n:at + 46 + n + extra], 0
        while more + 4 <= len(fields):
            tag, long = struct.unpack("<HH", fields[more:more + 4])
            if tag == 1:  # the sizes that did not fit, in this order
                wide = iter(struct.unpack(f"<{long // 8}Q", fields[more + 4:more + 4 + long // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            more += 4 + long
        if method == 0:
            n_local, extra_local = struct.unpack("<HH", _at(file, offset + 26, 4))
            found[name] = (offset + 30 + n_local + extra_local, packed)
        at += 46 + n + extra + comment
    return found


def parse_record(record: bytes) -> dict:
    """Type, page, payload and reference of one WARC record of an HTTP response."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    lines = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {"page": fields["WARC-Record-ID"][len("<urn:page:"):-1] or None, "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload,
            "payload_bytes": int(lines["Content-Length"]) if revisit else len(payload),
            "payload_digest": digest if revisit else sha1(payload).hexdigest(),
            "record_type": fields["WARC-Type"],
            "refers_to": fields["WARC-Refers-To"][len("<urn:page:"):-1] if revisit else None}


def read_packages(packages: DataFrame, payload: bool = True) -> DataFrame:
    """The records of all ``packages`` (a column of paths): page, url, payload (null for a
    revisit), payload_bytes, payload_digest, record_type and refers_to."""
    columns = {"page": pa.string(), "url": pa.string(), **({"payload": pa.binary()} if payload else {}),
               "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
               "refers_to": pa.string()}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, path = filesystem(package)
            with files.open_input_file(path) as file:
                inside = members(file)
                start = inside[DATA][0]
                places = [json.loads(line) for line in _at(file, *inside[INDEX]).decode().splitlines()]
            yield pa.RecordBatch.from_pydict({
                "package": [package] * len(places), "offset": [start + p["offset"] for p in places],
                "length": [p["length"] for p in places]})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                records = []
                for package, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    if package != opened:
                        files, path = filesystem(package)
                        opened, file = package, files.open_input_file(path)
                    records.append(parse_record(gzip.decompress(_at(file, offset, length))))
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in records], kind) for c, kind in columns.items()],
                                                 names=list(columns))

    # Both steps ask for a number of tasks: the rows are tiny, whatever they point to, and would
    # else be merged into one.
    places = materialize(packages.select("package").repartition(max(packages.count(), 1), "package")
                         .mapInArrow(find, "package string, offset long, length long"), "record-places")
    unit = F.floor(F.col("offset") / _RANGE)
    ranges = places.select("package", unit).distinct().count()
    return (places.repartition(max(ranges, 1), "package", unit).sortWithinPartitions("package", "offset").mapInArrow(
        fetch, ", ".join(f"{c} {'long' if k == pa.int64() else 'binary' if k == pa.binary() else 'string'}"
                         for c, k in columns.items())))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archive packages, read them back and describe each record."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_packages(write_packages(pages, work_path(spark, "page-archives")), payload=False)
    return records.select(F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))
