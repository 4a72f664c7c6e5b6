"""Web pages as WARC archives, and archives back as payloads.

A payload is a table of chunks: rows of record number, chunk number and bytes,
each with the length and SHA-256 of the payload up to its end. No step after
that needs a whole payload in memory, and the last chunk knows the digest of
all. Every chunk becomes a WARC record of its own, the later ones as
continuation segments, so a payload of any size may lie in several files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.streams import map_stream
from storeledger.llm.tables import stored
from storeledger.llm.words import utf8

CHUNK_BYTES = 1 << 20
# Shorter payloads are always written out, never as a reference to another record.
MIN_REVISIT_BYTES = 100
END = b"\r\n\r\n"
_CHUNKS = (
    "record long, page_id long, url string, chunk int, data binary, upto long, digest string, "
    "last boolean"
)
_PARTS = (
    "page_id long, record string, kind string, refers_to long, segment int, data binary, "
    "payload_bytes long, payload_digest string"
)
_INDEX = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The ``html`` of all pages in UTF-8 as rows of at most ``chunk_bytes``.

    ``upto`` and ``digest`` are the length and SHA-256 of the payload up to the
    chunk's end. A null or empty page is one chunk without bytes. Records are
    numbered anew on every run, so store the result before using it twice.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record, page_id, url, html in zip(*batch.columns, strict=True):
                payload = memoryview(html.as_buffer()) if html.is_valid else memoryview(b"")
                page = record.as_py(), page_id.as_py(), url.as_py()
                digest = hashlib.sha256()
                for chunk, start in enumerate(range(0, max(1, len(payload)), chunk_bytes)):
                    data = payload[start : start + chunk_bytes]
                    digest.update(data)
                    upto = start + len(data)
                    yield *page, chunk, data, upto, digest.hexdigest(), upto == len(payload)

    record = F.monotonically_increasing_id().alias("record")
    rows = pages.select(record, F.col("page_id").cast("long"), "url", utf8("html"))
    return map_stream(rows, _CHUNKS, rows_of)


def plan_records(chunks: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """For each record ``size`` and ``payload_digest``, and the record it repeats.

    Of records with equal payloads of ``min_bytes`` or more the one with the
    smallest page id comes first, null ids last; the others have its number and
    page id in ``original`` and ``refers_to``.
    """
    records = stored(
        chunks.filter("last").select("record", "page_id", F.col("upto").alias("size"), "digest"),
        "warc-records",
    )
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record"))
    groups = records.filter(F.col("size") >= min_bytes).groupBy("digest")
    groups = groups.agg(first.alias("first"), F.count("*").alias("n")).filter("n > 1")
    groups = groups.select(
        "digest", F.col("first.record").alias("original"), F.col("first.page_id").alias("refers_to")
    )
    # Stored, so that Spark can split the join where many pages are alike.
    repeated = records.join(stored(groups, "warc-originals"), "digest")
    repeated = repeated.filter("record <> original").select("record", "original", "refers_to")
    records = records.select("record", "size", F.col("digest").alias("payload_digest"))
    return records.join(repeated, "record", "left")


def _record_id(page_id: F.Column, record: F.Column) -> F.Column:
    number = F.coalesce(page_id.cast("string"), F.lit(""))
    return F.concat(F.lit("<urn:page:"), number, F.lit(":"), record.cast("string"), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    captured: dt.datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a record for every page (``page_id``, ``url``, ``html``) to ``path``.

    The files are gzipped WARC 1.1. Pages that repeat another's payload become
    ``revisit`` records without it. ``captured`` (now, if left out) is the date of
    all records. White space and control characters in a url become ``%20``; a null
    url is left out. Rows that repeat a page id are records of their own.
    """
    captured = captured or dt.datetime.now(dt.timezone.utc)
    chunks = stored(payload_chunks(pages, chunk_bytes), "warc-chunks", "zstd")
    rows = chunks.join(plan_records(chunks, min_revisit_bytes), "record", "left")
    revisit = F.col("original").isNotNull()
    rows = rows.filter(~revisit | (F.col("chunk") == 0))
    first = F.col("chunk") == 0
    whole = revisit | (first & F.col("last"))
    own_id = _record_id(F.col("page_id"), F.col("record"))
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit(END.decode()),
    )
    block = F.when(revisit, head).when(first, F.concat(head, F.col("data").cast("string")))
    block = block.otherwise(F.col("data").cast("string"))

    def field(name: str, value: F.Column, when: F.Column | None = None) -> F.Column:
        line = F.concat(F.lit(f"{name}: "), value)
        return line if when is None else F.when(when, line)

    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    part = F.concat(F.substring(own_id, 1, F.length(own_id) - 1), F.lit("/"), F.col("chunk"), F.lit(">"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.when(first, own_id).otherwise(part)),
        field("WARC-Date", F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest")), first),
        field("WARC-Refers-To", _record_id(F.col("refers_to"), F.col("original")), revisit),
        field("WARC-Profile", F.lit(_PROFILE), revisit),
        field("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"), ~whole),
        field("WARC-Segment-Origin-ID", own_id, ~first),
        field(
            "WARC-Segment-Total-Length",
            (F.octet_length(head) + F.col("size")).cast("string"),
            ~whole & F.col("last"),
        ),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        field("Content-Length", F.octet_length("block").cast("string")),
    )
    rows = rows.withColumn("block", block)
    text = F.concat(header, F.lit(END.decode()), F.col("block")).alias("value")
    (
        rows.select(text)
        .write.option("lineSep", END.decode())
        .option("compression", "gzip")
        .text(path)
    )


class _Parser:
    """Reads a stream of WARC records piece by piece, holding back less than a header.

    ``keep_all`` returns the payload of every record; otherwise only that of
    records in several segments, whose digest needs them together.
    """

    def __init__(self, keep_all: bool) -> None:
        self._keep_all = keep_all
        self._rest = b""
        self._fields: dict[str, str] | None = None
        self._left = 0
        self._http: dict[str, str] | None = None

    def feed(self, piece: bytes) -> Iterator[tuple]:
        data, at = self._rest + piece, 0
        while True:
            if self._fields is None:
                while data[at : at + 1] in (b"\r", b"\n"):
                    at += 1
                end = data.find(END, at)
                if end < 0:
                    break
                if not data.startswith(b"WARC/", at):
                    raise ValueError(f"not a WARC record: {data[at : at + 40]!r}")
                self._fields, at = _fields(data[at:end]), end + len(END)
                self._left = int(self._fields["content-length"])
                is_http = self._fields.get("content-type", "").startswith("application/http")
                self._http = None if is_http else {}
                self._size, self._digest = 0, hashlib.sha256()
            if self._http is None:
                end = data.find(END, at, at + self._left)
                if end < 0:
                    if len(data) - at < self._left:
                        break
                    end = at + self._left
                self._http = _fields(data[at:end])
                passed = min(end + len(END) - at, self._left)
                at, self._left = at + passed, self._left - passed
            part = data[at : at + self._left]
            at, self._left = at + len(part), self._left - len(part)
            self._size += len(part)
            self._digest.update(part)
            segmented = "warc-segment-number" in self._fields
            if self._left:
                if part and (self._keep_all or segmented):
                    yield self._row(part, False)
                break
            yield self._row(part if self._keep_all or segmented else None, True)
            self._fields = None
        self._rest = data[at:]

    def _row(self, part: bytes | None, last: bool) -> tuple:
        fields = self._fields
        kind, size, digest = fields["warc-type"], None, None
        if kind == "revisit":
            size = int(self._http.get("content-length", 0))
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
        elif last:
            size, digest = self._size, self._digest.hexdigest()
        own = fields.get("warc-segment-origin-id", fields["warc-record-id"])
        segment = fields.get("warc-segment-number")
        refers = _page_id(fields.get("warc-refers-to", ""))
        return _page_id(own), own, kind, refers, segment and int(segment), part, size, digest


def _fields(head: bytes) -> dict[str, str]:
    """Named fields of a header, without its first line."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").partition(":")[0]
    return int(number) if number.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, path: str, keep_all: bool = True) -> DataFrame:
    """Rows of the records in the gzipped archives at ``path``, payloads in pieces.

    Pieces of one record follow each other, ordered by ``segment`` where it has
    several. ``payload_bytes`` and ``payload_digest`` stand on the last piece of a
    segment and cover that segment; on revisits they are those of the full payload.
    """

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parser = _Parser(keep_all)
        for batch in batches:
            yield from parser.feed(b"\n".join([*batch.column(0).to_pylist(), b""]))

    # Gzipped files are never split, so a task sees whole files, line after line.
    lines = spark.read.option("lineSep", "\n").text(path).select(utf8("value"))
    return map_stream(lines, _PARTS, rows_of)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """What the archives at ``path`` hold: one row per page.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` (response or revisit) and ``refers_to``, the page whose
    payload a revisit repeats. Lengths and digests of responses are computed from the
    bytes read; payloads in segments are hashed segment by segment.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for record, pieces in groupby(rows, key=lambda row: row[0].as_py()):
            size, digest = 0, hashlib.sha256()
            for _, data in pieces:
                size += len(data.as_buffer())
                digest.update(data.as_buffer())
            yield _page_id(record), size, digest.hexdigest(), "response", None

    parts = stored(
        read_archives(spark, path, keep_all=False).withColumn("at", F.monotonically_increasing_id()),
        "warc-parts",
    )
    in_order = parts.filter("segment is not null").repartition("record")
    in_order = in_order.sortWithinPartitions("record", "segment", "at")
    joined = map_stream(in_order.select("record", "data"), _INDEX, whole)
    kind = F.col("kind").alias("record_type")
    return (
        parts.filter("segment is null and payload_digest is not null")
        .select("page_id", "payload_bytes", "payload_digest", kind, "refers_to")
        .unionByName(joined)
    )
