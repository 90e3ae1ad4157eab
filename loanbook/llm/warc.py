"""Web archives: pages written as WARC records and read back as chunks.

A payload of any length passes through in pieces.  Writing, Spark cuts the
payload into chunk rows; reading, the archive becomes a table of chunk rows,
each with the digest and the length up to there.  No task holds a whole record.

Archives are gzip files with one member for each record, as crawlers write
them, in a folder that every executor can reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.sources.storage import ensure_checkpoint_dir

CHUNK_BYTES = 1 << 20
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record ids carry the page's id; a page without one has the bare prefix.
PREFIX = "urn:page:"

CHUNKS = (
    "page_id string, url string, record_type string, refers_to string, chunk int, data binary, "
    "bytes_so_far long, digest_so_far string, last boolean"
)


def first_pages(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(digest, first_page) of payloads of ``min_bytes`` or more that several pages have."""
    same = pages.filter(F.col("payload_bytes") >= min_bytes).groupBy("digest")
    return same.agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")


def _uri(page_id: str | None) -> str:
    return f"<{PREFIX}{quote(page_id, safe='') if page_id is not None else ''}>"


def _page(uri: str | None) -> str | None:
    """The page's id in a record id; the id itself, without brackets, if others wrote it."""
    uri = (uri or "").strip("<>")
    return (unquote(uri.removeprefix(PREFIX)) if uri.startswith(PREFIX) else uri) or None


def _one_line(url: str) -> str:
    return url.replace("\r", "%0D").replace("\n", "%0A")


def _headers(row: dict, date: str) -> bytes:
    """The record's header and the HTTP header that its block begins with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {REVISIT if revisit else RESPONSE}",
        f"WARC-Record-ID: {_uri(row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_one_line(row['url'] or '')}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: {_uri(row['refers_to'])}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 100, date: str = "2024-01-01T00:00:00Z"
) -> DataFrame:
    """Write one record for each page; returns the archives' paths and sizes.

    The payload is the page in UTF-8 (null: empty).  Of pages with equal
    payloads of ``min_bytes`` or more, the one with the smallest id is a
    response and the others are revisits that refer to it; all others are
    responses, as are rows without an id and rows that repeat a response.

    Each task writes a file of its own; a task that runs again writes another,
    and only files in the returned table count.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    firsts = first_pages(rows.select("page_id", "payload_bytes", "digest"), min_bytes).hint("shuffle_hash")
    refers = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page").cast("string"))
    chunk = F.explode(F.sequence(F.lit(0), F.when(F.col("refers_to").isNull(), F.floor((F.col("payload_bytes") - 1) / CHUNK_BYTES)).otherwise(0).cast("int")))
    chunks = (
        rows.join(firsts, "digest", "left")
        .withColumn("refers_to", refers)
        .select(F.col("page_id").cast("string").alias("page_id"), "url", "digest", "payload_bytes", "refers_to", "payload", chunk.alias("chunk"))
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))))
    )

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            member = None
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    if row["chunk"] == 0:
                        if member:
                            member.write(b"\r\n\r\n")
                            member.close()
                        member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=6, mtime=0)
                        member.write(_headers(row, date))
                        records += 1
                    member.write(row["payload"] or b"")
            if member:
                member.write(b"\r\n\r\n")
                member.close()
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [size]})

    return chunks.mapInArrow(written, "path string, records long, bytes long").filter("records > 0").checkpoint()


def _fields(stream) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, and the bytes that they take."""
    out, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out, size


def _check(named: str | None):
    """An object to update with the payload, and its right digest; None where an archive names none that is known."""
    kind, _, value = (named or "").partition(":")
    if kind == "sha256":
        return hashlib.sha256(), (value.lower(), value.upper())
    if kind == "sha1":
        return hashlib.sha1(), (value.lower(), value.upper())
    return None, ()


def read_records(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of every response and revisit of an open archive, whoever wrote it.

    Lengths are the record's own, so the server's header may lack one.  A
    payload that doesn't match its SHA-256 or SHA-1 digest (hexadecimal or base
    32) is an error; without a digest it is taken as it is.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        fields, _ = _fields(stream)
        length, kind = int(fields["content-length"]), fields.get("warc-type")
        if kind not in (RESPONSE, REVISIT):
            while length and (skipped := stream.read(min(chunk_bytes, length))):
                length -= len(skipped)
            continue
        record = (_page(fields["warc-record-id"]), fields.get("warc-target-uri", "").strip("<>"), kind, _page(fields.get("warc-refers-to")))
        http = {}
        if length and "http" in fields.get("content-type", "http"):
            status = stream.readline()  # the HTTP status
            http, size = _fields(stream)
            length -= len(status) + size
        named = fields.get("warc-payload-digest")
        if kind == REVISIT:
            stream.read(length)
            told = http.get("content-length", "")
            yield *record, 0, b"", int(told) if told.isdigit() else None, named and named.removeprefix("sha256:"), True
            continue
        digest, done, chunk = hashlib.sha256(), 0, 0
        check, right = _check(named)
        while True:
            data = stream.read(min(chunk_bytes, length - done))
            if not data and done < length:
                raise ValueError(f"The archive ends within record {record[0]}")
            digest.update(data)
            if check:
                check.update(data)
            done += len(data)
            if done == length and check and not {check.hexdigest(), base64.b32encode(check.digest()).decode()} & set(right):
                raise ValueError(f"The payload of record {record[0]} doesn't match its digest")
            yield *record, chunk, data, done, digest.hexdigest(), done == length
            if done == length:
                break
            chunk += 1


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of archives (rows with a ``path`` in ``folder``'s file system).

    One row for each chunk of a payload, an empty one included: page_id, url,
    record_type, refers_to, ``chunk`` from 0, ``data``, the length and SHA-256
    of the payload up to there, and ``last``.  A revisit has one row without
    data, with length and digest of the payload it refers to.
    """
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    types = pa.schema(zip(names, [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()], strict=True))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[5]) + 200
                        if size >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.types, strict=True)], schema=types)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.types, strict=True)], schema=types)

    return archives.select("path").repartition(parts, "path").mapInArrow(opened, CHUNKS)
