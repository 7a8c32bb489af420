"""Web archives: writing pages as WARC records and normalising monolithic gzip archives.

Archives are often written as one gzip stream over the whole file, which has to be inflated
from its start to reach any record. :func:`normalise` inflates such a file once, rewrites
every record as a gzip member of its own and puts an index of member offsets beside it.
Files stream through in small blocks, so neither archives nor records have to fit in memory.

Folders can be on any file system that pyarrow opens by address. A file is written under a
temporary name and then renamed, so a repeated task replaces its own output and readers never
see half a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root

_BLOCK = 1 << 18
#: An archive is closed and the next one begun after this many bytes of records.
ARCHIVE_BYTES = 1 << 28
GZIP_LEVEL = 3


def _open(address: str) -> tuple[fs.FileSystem, str]:
    # Spark's names for object stores that Arrow knows by another.
    address = re.sub("^s3[an]://", "s3://", address)
    return fs.FileSystem.from_uri(address) if "://" in address or address.startswith("file:") else (fs.LocalFileSystem(), address)


@contextmanager
def _replacing(address: str):
    """Write a file that appears under its name only when it is complete."""
    store, path = _open(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    context = TaskContext.get()
    unfinished = f"{path}.attempt-{context.taskAttemptId() if context else 0}"
    with store.open_output_stream(unfinished, compression=None) as out:
        yield out
    store.move(unfinished, path)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and drops the payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        *([f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the largest ``page_id`` with an equal payload, null for that page itself.

    Payloads under ``least_bytes`` bytes never refer to others. Rows that repeat a page id
    with its payload are all originals.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("_payload", F.sha1(html.cast("binary")))
    kept = keyed.where(F.octet_length(html) >= least_bytes).groupBy("_payload").agg(F.max("page_id").alias("_kept"), F.count("*").alias("_n"))
    # Joined on a new key, both sides are shuffled, which lets Spark split a hot payload.
    kept = kept.where("_n > 1").select(F.concat(F.lit("sha1:"), "_payload").alias("_key"), "_kept")
    joined = keyed.join(kept, F.concat(F.lit("sha1:"), "_payload") == F.col("_key"), "left")
    return joined.withColumn("refers_to", F.when(~F.col("_kept").eqNullSafe(F.col("page_id")), F.col("_kept"))).drop("_payload", "_key", "_kept")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page into whole-file gzip archives; returns their addresses (``archive``).

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to`` (null for responses).
    Each task writes its own archives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            page_record(row["page_id"], row["url"], row["html"], row["refers_to"], row["refers_to"] is not None)
            for batch in batches
            for part in range(0, batch.num_rows, 256)
            for row in batch.slice(part, 256).to_pylist()
        )
        task, number, record = TaskContext.get().partitionId(), 0, next(records, None)
        while record is not None:
            name, size = f"{folder}/pages-{task:05d}-{number:04d}.warc.gz", 0
            with _replacing(name) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=GZIP_LEVEL, mtime=0) as stream:
                while record is not None and size < ARCHIVE_BYTES:
                    stream.write(record)
                    size += len(record)
                    record = next(records, None)
            number += 1
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long")).mapInArrow(run, "archive string").checkpoint()


def _head(stream) -> tuple[list[bytes], dict[str, str]] | None:
    """The raw lines and the fields of the next record's header; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    lines, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return [*lines, b"\r\n"], fields


def split_members(source, target) -> Iterator[tuple[int, int, str, str]]:
    """Copy WARC records from one gzip stream into members of their own.

    Yields ``(offset, length, type, record id)`` of each member. Blocks are copied as they
    come. A record cut short by the end of the file raises ``EOFError``.
    """
    stream, offset = io.BufferedReader(gzip.GzipFile(fileobj=source, mode="rb"), _BLOCK), 0
    while (head := _head(stream)) is not None:
        lines, fields = head
        member = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
        length = target.write(first) if (first := member.compress(b"".join(lines))) else 0
        left = int(fields["content-length"])
        while left:
            block = stream.read(min(left, _BLOCK))
            if not block:
                raise EOFError("the archive ends inside a record")
            left -= len(block)
            packed = member.compress(block)
            length += target.write(packed) if packed else 0
        length += target.write(member.compress(b"\r\n\r\n") + member.flush())
        yield offset, length, fields.get("warc-type", ""), fields.get("warc-record-id", "")
        offset += length


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``) with a gzip member per record.

    Writes ``<name>.warc.gz`` and beside it ``<name>.warc.gz.idx``, with one line per record:
    offset, length, type and record id, separated by tabs. Returns the addresses of the new
    archives. Archives are independent of each other and run in parallel.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                name = f"{folder}/{address.rpartition('/')[2]}"
                store, path = _open(address)
                with store.open_input_stream(path, compression=None) as source, _replacing(name) as out, _replacing(f"{name}.idx") as index:
                    for entry in split_members(source, out):
                        index.write(("\t".join(map(str, entry)) + "\n").encode())
                yield pa.RecordBatch.from_pydict({"archive": [name]})

    tasks = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.repartition(tasks).mapInArrow(run, "archive string").checkpoint()


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_pages(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, reached through their offset indexes.

    ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html)``; revisits
    have the length and digest of the payload they refer to and no ``html``.
    """
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())]

    def page(member: bytes) -> dict:
        stream = io.BytesIO(zlib.decompress(member, 31))
        _, fields = _head(stream)
        block = stream.read(int(fields["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        row = {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"]}
        if row["record_type"] == "response":
            return row | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload), "html": payload.decode("utf-8", "surrogatepass")}
        size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        return row | {"payload_bytes": size, "payload_digest": digest, "refers_to": _page_id(fields["warc-refers-to"])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                store, path = _open(address)
                with store.open_input_file(path) as data, store.open_input_stream(f"{path}.idx", compression=None) as index:
                    rows = []
                    for line in io.BufferedReader(index):
                        offset, length = map(int, line.split(b"\t")[:2])
                        rows.append(page(data.read_at(length, offset)))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    checkpoint_root(archives.sparkSession)
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return archives.mapInArrow(run, schema)
