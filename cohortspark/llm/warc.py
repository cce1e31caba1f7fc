"""Writing pages as WARC archives in key order, and reading them back.

The key range is split into shards by size, each shard is sorted and written by
one task, and a file is closed once its compressed size reaches the limit.  The
same pages always give the same files.  A file gets its final name only when it
is complete, and readers take only the files listed in the manifest, so tasks
that failed or ran twice leave nothing half-written in the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import run_dir
from .sharding import by_task, place, shard_directory
from .tables import corpus_table, saved, whole_text

MANIFEST = "path string, shard string, records long, compressed_bytes long, first_id long, last_id long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)

READ_TASKS = 10_000  # most tasks that read archives back; each reads whole files, one after the other


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with new HTTP headers and digests; a revisit of ``refers_to`` leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target or _record_id(page_id)[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = _record_id(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class _Archive:
    """One archive file: written under a temporary name, renamed when complete."""

    def __init__(self, folder: str, shard: str, number: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.name, self.shard = f"pages-{shard or 'all'}-{number:05d}.warc.gz", shard
        self.temporary = f"{self.root}/{self.name}.{uuid.uuid4().hex}.tmp"
        self.file = self.store.open_output_stream(self.temporary, compression=None)
        self.records = self.bytes = 0
        self.first = self.last = None

    def add(self, page_id: int | None, record: bytes) -> None:
        packer = zlib.compressobj(wbits=31)  # each record is a gzip member of its own
        packed = packer.compress(record) + packer.flush()
        self.file.write(packed)
        self.first = page_id if not self.records else self.first
        self.last = page_id
        self.records += 1
        self.bytes += len(packed)

    def close(self) -> tuple:
        self.file.close()
        self.store.move(self.temporary, f"{self.root}/{self.name}")
        return self.name, self.shard, self.records, self.bytes, self.first, self.last


def write_archives(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 16 << 20,
    shard_bytes: int = 32 << 20,
    min_revisit_bytes: int = 0,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives to a new folder; returns the saved manifest.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest page_id is stored and the others refer to it.  A null
    html is an empty payload, a null url an address made of the page_id.
    Rows that repeat a page_id and payload are all stored in full.
    ``file_bytes`` bounds a file's compressed size up to its last record, and
    ``shard_bytes`` the payloads that one task writes.
    """
    pages = pages.select("page_id", "url", whole_text("html").cast("binary").alias("payload"))
    index = saved(
        pages.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("bytes")),
        "warc_index",
    )
    firsts = index.where(F.col("bytes") >= min_revisit_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    revisits = (
        index.join(firsts.where("last > refers_to").drop("last"), "sha1")
        .where("page_id > refers_to")
        .select("page_id", "sha1", "refers_to")
        .distinct()
    )
    low, high = index.agg(F.min("page_id"), F.max("page_id")).first()
    spread = (1 << 62) // ((high or 0) - (low or 0) + 1)

    def scaled(page_id: Column) -> Column:
        """The place of an id in the range of ids, as a 64-bit number in the same order."""
        return F.coalesce((page_id - F.lit(low)) * F.lit(spread), F.lit(0)).cast("long")

    directory = shard_directory(index.select(scaled(F.col("page_id")).alias("hashed"), "bytes"), shard_bytes)
    # a revisit's note travels to its page by key order, so the payloads move only once
    rows = pages.unionByName(revisits, allowMissingColumns=True)
    tasks = reduce(DataFrame.unionByName, [cells.select("shard_task") for _, cells in directory])
    placed = by_task(place(rows, scaled(F.col("page_id")), directory), tasks)
    ordered = placed.sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "payload", "url")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, number, page, notes, done = None, 0, None, {}, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, notes = row["page_id"], {}
                if row["payload"] is None:
                    notes[row["sha1"]] = row["refers_to"]
                    continue
                if archive and (archive.shard != row["shard"] or archive.bytes >= file_bytes):
                    number = number + 1 if archive.shard == row["shard"] else 0
                    done.append(archive.close())
                    archive = None
                archive = archive or _Archive(folder, row["shard"], number)
                refers_to = notes.get(hashlib.sha1(row["payload"]).hexdigest()) if notes else None
                archive.add(page, warc_record(page, row["url"], row["payload"], refers_to, date))
        if archive:
            done.append(archive.close())
        names = [part.split()[0] for part in MANIFEST.split(", ")]
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names
        )

    manifest = ordered.select("shard", "page_id", "url", "payload", "sha1", "refers_to").mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple]:
    while line := stream.readline():
        assert line.startswith(b"WARC/"), f"not a WARC record: {line[:80]!r}"
        headers = dict(h.decode().rstrip("\r\n").split(": ", 1) for h in iter(stream.readline, b"\r\n"))
        head, _, payload = stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
        yield (
            _page_id(headers["WARC-Record-ID"]),
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            _page_id(headers["WARC-Refers-To"]) if revisit else None,
            digest,
            int(head.rpartition(b"Content-Length: ")[2]),
            None if revisit else payload,
        )


def read_archives(spark: SparkSession, folder: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """Every record of the archives in the folder's manifest, its digest checked; revisits have a null payload."""
    files = spark.read.parquet(f"{folder}/manifest").select("path")
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for paths in batches:
            for path in paths.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_file(f"{root}/{path}") as file, gzip.open(file) as stream:
                    for record in _records(stream):
                        rows.append(record)
                        size += len(record[-1] or b"")
                        if size >= batch_bytes:
                            yield batch(rows)
                            rows, size = [], 0
                yield batch(rows)

    # the manifest is small: without a number, Spark would merge its rows into one task
    tasks = min(max(1, files.count()), READ_TASKS)
    return files.repartition(tasks, "path").mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    folder = run_dir(spark, "warc")
    if "://" not in folder:
        folder = f"file://{folder}" if folder.startswith("/") else folder.replace("file:", "file://", 1)
    write_archives(corpus_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
