"""Archives have to give back what was written."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from loanbook.llm import jobs
from loanbook.llm.warc import read_archives, read_records, write_archives


def expected(pages):
    first = {}
    for i, html in pages:
        data = (html or "").encode()
        if len(data) >= 100 and i is not None:
            first[data] = min(i, first.get(data, i))
    out = []
    for i, html in pages:
        data = (html or "").encode()
        refers = first.get(data) if i is not None and first.get(data) != i else None
        out.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_pages_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    got = [tuple(r) for r in jobs.page_archives(spark, folder).collect()]
    assert sorted(got, key=str) == expected(pages)


def test_odd_pages_and_chunks(spark, store):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100_000
    pages = [(5, long), (3, long), (None, long), (1, None), (2, ""), (7, "short"), (8, "short"), (9, "x" * 100), (9, "x" * 100), (10, "x" * 100)]
    rows = [(i, None if i == 5 else f"http://a.example/{i} é\r\nb%20", html, "clash") for i, html in pages]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    chunks = read_archives(write_archives(frame, store), store, chunk_bytes=100_000).collect()
    got = [(r.page_id and int(r.page_id), r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to and int(r.refers_to)) for r in chunks if r["last"]]
    assert sorted(got, key=str) == expected(pages)
    data = [bytes(r.data) for r in sorted((r for r in chunks if r.page_id == "3"), key=lambda r: r.chunk)]
    assert {r.url for r in chunks if r.page_id == "7"} == {"http://a.example/7 é%0D%0Ab%20"}
    assert b"".join(data).decode() == long and max(map(len, data)) == 100_000
    assert read_archives(write_archives(frame.limit(0), store), store).count() == 0


def test_altered_payload_is_an_error(spark, store):
    archive = write_archives(spark.createDataFrame([(1, "u", "some payload")], "page_id long, url string, html string"), store).first().path
    with gzip.open(archive) as f:
        record = f.read()
    assert len(list(read_records(io.BytesIO(record)))) == 1
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record.replace(b"some", b"same"))))


def test_archives_written_by_others():
    """Records as crawlers write them, made up for the test."""

    def record(kind, block, *lines):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:11-22>", *lines, f"Content-Length: {len(block)}"]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    payload = b"<p>hello</p>\r\n\r\nWARC/1.0"
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    served = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: none\r\n\r\n" + payload
    url = "WARC-Target-URI: http://a.example/b%20c"
    http = "Content-Type: application/http; msgtype=response"
    archive = (
        record("warcinfo", b"software: made up\r\n\r\n", "Content-Type: application/warc-fields")
        + record("request", b"GET / HTTP/1.1\r\n\r\n", url)
        + record("response", served, url, http, f"WARC-Payload-Digest: sha1:{sha1}")
        + record("response", payload, url, "Content-Type: text/dns")
        + record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", url, http, "WARC-Refers-To: <urn:uuid:33>")
    )
    one, two, again = read_records(io.BytesIO(archive))
    assert one[:4] == ("urn:uuid:11-22", "http://a.example/b%20c", "response", None) and one[5] == two[5] == payload
    assert again[2:] == ("revisit", "urn:uuid:33", 0, b"", None, None, True)
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(archive.replace(b"hello", b"jello"))))
