"""WARC archives: what is read back must be what was written."""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile
from glob import glob

import pytest
from pyspark.sql import functions as F

from storeledger.llm import warc

SCHEMA = "page_id long, url string, html string, record string, digest string, size int, last string"


def made_up_pages() -> list[tuple]:
    """Invented pages: copies, odd ids and urls, and text that looks like a record."""
    copy = "<p>the same page</p>\r\n\r\n" * 9
    forged = "é" * 60 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = [None, "", "short", "short", copy, copy, forged, forged, "a" * 99, "a" * 99, "b" * 100, "b" * 100]
    texts += ["long ü \r\n" * 9000, "\r\n" * 300, "\x00 odd \x1f" * 50]
    rows = [(100 - i, f"http://example.org/{i}", text) for i, text in enumerate(texts)]
    rows += [(7, None, copy), (7, "http://a b\r\nX: y/", copy), (None, "http://c/", copy), (-3, "x", "é" * 700)]
    return [(*row, "r", "d", 1, "l") for row in rows]


def expected(pages: list[tuple], min_bytes: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for page_id, _, html, *_ in pages:
        if page_id is not None:
            data = (html or "").encode()
            first[data] = min(first.get(data, page_id), page_id)
    out, written = [], set()
    for page_id, _, html, *_ in pages:
        data = (html or "").encode()
        again = len(data) >= min_bytes and (page_id != first[data] or data in written)
        if page_id == first.get(data):
            written.add(data)
        kind = ("revisit", first[data]) if again else ("response", None)
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), *kind))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk_bytes", [7, 1000, warc.CHUNK_BYTES])
def test_archives_hold_every_page(spark, chunk_bytes):
    made_up = [row for row in made_up_pages() if chunk_bytes > 7 or len(row[2] or "") < 2000]
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "files")
    warc.write_archives(spark.createDataFrame(made_up, SCHEMA).repartition(3), path, chunk_bytes=chunk_bytes)
    got = warc.archive_index(spark, path).collect()
    assert sorted(map(tuple, got), key=str) == expected(made_up, 100)
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("segment", F.lit(1)), "data")))
    texts = warc.read_archives(spark, path).filter("kind <> 'revisit'").groupBy("record").agg(order.alias("parts"))
    texts = {b"".join(part.data or b"" for part in row.parts) for row in texts.collect()}
    assert texts == {(row[2] or "").encode() for row in made_up}


def test_files_are_records_one_after_the_other(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "files")
    warc.write_archives(spark.createDataFrame(made_up_pages(), SCHEMA), path, chunk_bytes=5000)
    kinds = []
    for name in glob(os.path.join(path, "*.gz")):
        with gzip.open(name) as file:
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                fields = dict(iter(lambda: tuple(file.readline().rstrip(b"\r\n").split(b": ", 1)), (b"",)))
                file.read(int(fields[b"Content-Length"]))
                assert file.read(4) == b"\r\n\r\n"
                kinds.append(fields[b"WARC-Type"])
    assert kinds.count(b"continuation") > 10 and kinds.count(b"revisit") == 6


def test_no_pages(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="warc-"), "files")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.archive_index(spark, path).collect() == []
