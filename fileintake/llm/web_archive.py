"""Writes web pages as WARC records, with repeated payloads stored once, and reads them back in chunks.

Payloads travel as rows of a chunk table, (record, chunk number, bytes), both on the way to the
archives and back.  Digests are carried from chunk to chunk, so neither side ever
holds a whole record, however long it is.  Archives are gzip files with one member per record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fileintake.session import fresh_dir, materialize

CHUNK_BYTES = 1 << 20
#: A new archive begins once one has reached this size.
ARCHIVE_BYTES = 1 << 30
#: Shorter payloads are always stored, as a reference would take as much room.
LEAST_SHARED = 100

_PAGE = "urn:page:"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_END = b"\r\n\r\n"


def _qualified(spark, path: str) -> str:
    """The path with the scheme of its file system, for readers and writers inside tasks."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri().toString()


def with_references(pages: DataFrame) -> DataFrame:
    """Pages with size and digest of their payload and, for repeated ones, the page that keeps it (``refers_to``).

    Of equal payloads of at least ``LEAST_SHARED`` bytes the page with the smallest id keeps it.  Only digests
    are grouped; the pages meet the references of repeated ones alone, which Spark sends to them when they are few.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    known = materialize(sized.where(F.col("payload_bytes") >= LEAST_SHARED).select("page_id", "payload_digest"), "digests")
    firsts = known.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    later = known.join(firsts.where("n > 1 and refers_to is not null").drop("n"), "payload_digest")
    later = later.where("page_id is null or page_id > refers_to").distinct()
    return sized.alias("p").join(later.alias("r"), F.expr("p.page_id <=> r.page_id and p.payload_digest = r.payload_digest"), "left").select(
        "p.*", "refers_to")


def _header(kind: str, row: dict, date: str, length: int) -> bytes:
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_PAGE}{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
        "WARC-Target-URI: " + "".join((row["url"] or "about:blank").split()),
        f"WARC-Payload-Digest: sha256:{row['payload_digest']}", f"X-Payload-Length: {row['payload_bytes']}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {length}",
    ]
    if kind == "revisit":
        lines[-2:-2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_PAGE}{row['refers_to']}>"]
    return "\r\n".join(lines).encode() + _END


class _Archives:
    """Writes chunk rows to archives in ``folder``, and remembers path, records and size of each."""

    def __init__(self, folder: str, date: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.date, self.done = date, []
        self.out = self.member = self.digest = None

    def add(self, row: dict) -> None:
        if row["chunk_no"] == 0:
            if self.out is None:
                # A name of its own for each attempt: what a lost task has left is never read.
                self.path = f"{self.folder}/{uuid.uuid4().hex}.warc.gz"
                self.out, self.records = self.files.open_output_stream(self.path), 0
            self.member, self.digest = gzip.GzipFile("", "wb", 1, self.out, mtime=0), hashlib.sha256()
            revisit = row["refers_to"] is not None
            self.member.write(_header("revisit" if revisit else "response", row, self.date, len(_HTTP_HEAD) + (0 if revisit else row["payload_bytes"])))
            self.member.write(_HTTP_HEAD)
        self.digest.update(row["data"])
        self.member.write(row["data"])
        if row["last"]:
            if row["refers_to"] is None and self.digest.hexdigest() != row["payload_digest"]:
                raise ValueError(f"Page {row['page_id']} changed while it was written")
            self.member.write(_END)
            self.member.close()
            self.records += 1
            if self.out.tell() >= ARCHIVE_BYTES:
                self.close()

    def close(self) -> None:
        if self.out is not None:
            size = self.out.tell()
            self.out.close()
            self.done.append({"path": self.path, "records": self.records, "size": size})
            self.out = None


def write_archives(pages: DataFrame, folder: str | None = None, date: datetime | None = None,
                   chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Writes a record per page; returns the archives: path, records, size.

    Pages have page_id, url and html (null: empty).  ``folder`` must be shared by the cluster; by default it is a new one
    under ``spark.checkpoint.dir``.  A missing id is kept as missing and sorts last; rows with equal ids each get a record.
    """
    spark = pages.sparkSession
    folder = _qualified(spark, folder or fresh_dir(spark, "archives"))
    moment = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_references(pages)
    stored = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes), F.lit(1)).cast("int") - 1
    chunks = rows.withColumn("last_no", last).select("*", F.explode(F.sequence(F.lit(0), "last_no")).alias("chunk_no")).select(
        "page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk_no", (F.col("chunk_no") == F.col("last_no")).alias("last"),
        F.when(F.col("refers_to").isNull(), F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"))
        .otherwise(F.lit(b"")).alias("data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = None
        for batch in batches:
            archives = archives or _Archives(folder, moment)
            for row in batch.to_pylist():
                archives.add(row)
        if archives:
            archives.close()
            yield pa.RecordBatch.from_pylist(archives.done, pa.schema([("path", pa.string()), ("records", pa.int64()), ("size", pa.int64())]))

    files = fs.FileSystem.from_uri(folder)[0]
    files.create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    return materialize(chunks.mapInArrow(write, "path string, records long, size long"), "archives")


def _records(source: gzip.GzipFile, chunk_bytes: int) -> Iterator[dict]:
    """Chunk rows of every record of an archive, with the digest so far of what was read."""
    while first := source.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError("Not at the beginning of a record")
        fields = {}
        while (line := source.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        while (line := source.readline()) != b"\r\n":  # the head of the HTTP response
            left -= len(line)
        left -= 2
        page, refers_to = (fields.get(f, "").strip("<>").removeprefix(_PAGE) for f in ("warc-record-id", "warc-refers-to"))
        digest, chunk_no, n_read = hashlib.sha256(), 0, 0
        while True:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError("An archive ends within a record")
            left -= len(data)
            n_read += len(data)
            digest.update(data)
            yield {"page_id": int(page) if page else None, "record_type": fields["warc-type"], "refers_to": int(refers_to) if refers_to else None,
                   "declared_bytes": int(fields["x-payload-length"]), "declared_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
                   "chunk_no": chunk_no, "last": not left, "read_bytes": n_read, "read_digest": digest.hexdigest() if not left else None, "data": data}
            chunk_no += 1
            if not left:
                break
        if source.read(len(_END)) != _END:
            raise ValueError("A record is longer than declared")


_CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("declared_bytes", pa.int64()), ("declared_digest", pa.string()),
    ("chunk_no", pa.int32()), ("last", pa.bool_()), ("read_bytes", pa.int64()), ("read_digest", pa.string()), ("data", pa.binary()),
])


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives (path): one row per record and chunk, with the bytes read so far.

    The last chunk of a record carries the digest of all that was read.  Declared values are those of the record's header.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_stream(name) as raw, gzip.GzipFile(fileobj=raw) as source:
                    waiting, size = [], 0
                    for row in _records(source, chunk_bytes):
                        waiting.append(row)
                        size += len(row["data"]) + 200
                        if size >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(waiting, _CHUNKS)
                            waiting, size = [], 0
                    if waiting:
                        yield pa.RecordBatch.from_pylist(waiting, _CHUNKS)

    schema = ("page_id long, record_type string, refers_to long, declared_bytes long, declared_digest string, "
              "chunk_no int, last boolean, read_bytes long, read_digest string, data binary")
    n_files = archives.count()
    return archives.select("path").repartition(max(n_files, 1)).mapInArrow(read, schema)


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a response are those of the bytes read; a revisit states those of the payload it refers to.
    """
    response = F.col("record_type") == "response"
    return read_chunks(archives).where("last").select(
        "page_id", F.when(response, F.col("read_bytes")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
        F.when(response, F.col("read_digest")).otherwise(F.col("declared_digest")).alias("payload_digest"), "record_type", "refers_to")
