"""Dropping lines that many documents share (menus, footers, notices).

Line hashes are range-partitioned and sorted by hash, document and position,
then read as one stream. Ranges split inside a hash as well, so a line found
in a third of all documents is spread over many tasks; what a task can't know
about its first and last hash is settled afterwards from a few rows per task.
The result is a compressed bitmap per document, not its text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tables import stored
from storeledger.llm.words import map_rows, utf8

MIN_DOCUMENTS = 10
MIN_CHARS = 1
SPACE = b" \t\n\v\f\r"
_KEYS = "line string, doc_id long, version long, positions array<int>"
_FOUND = f"{_KEYS}, shared boolean, edge boolean"


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and its hash ``version``: rows that share all of them have
    the same lines, so together they tell rows apart that only repeat an id."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), utf8("text"))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line: its hash, places and line count.

    Lines are compared without white space at their ends and with A-Z in lower
    case; those under ``min_chars`` code points are left out.
    """

    def rows_of(doc_id: int | None, version: int, text: bytes | None) -> Iterator[tuple]:
        places: dict[bytes, list[int]] = {}
        for i, line in enumerate((text or b"").split(b"\n")):
            key = line.strip(SPACE).lower()
            if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                places.setdefault(key, []).append(i)
        for key, positions in places.items():
            yield xxhash.xxh3_128_hexdigest(key), doc_id, version, positions

    return map_rows(_texts(docs), _KEYS, rows_of)


def shared_lines(keys: DataFrame, min_documents: int) -> DataFrame:
    """Rows of ``keys`` whose line occurs in ``min_documents`` documents or more."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold back the first occurrences of a line until enough are seen."""
        rows = (row for batch in batches for row in zip(*map(pa.Array.to_pylist, batch.columns)))
        first = True
        out: list[tuple] = []
        runs = groupby(rows, key=lambda row: row[0])
        current = next(runs, None)
        while current is not None:
            members = current[1]
            held = list(islice(members, min_documents))
            shared = len(held) == min_documents
            if not shared:
                current = next(runs, None)
                if first or current is None:
                    out.extend((*row, False, True) for row in held)
            else:
                out.extend((*row, True, True) for row in held)
                for row in members:
                    out.append((*row, True, False))
                    if len(out) >= 50_000:
                        yield _batch(out)
                        out = []
                current = next(runs, None)
            first = False
            if len(out) >= 50_000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    found = stored(
        keys.repartitionByRange("line", "doc_id")
        .sortWithinPartitions("line", "doc_id")
        .mapInArrow(stream, _FOUND),
        "lines",
    )
    # A line cut by a range border: the held rows of its pieces add up to the
    # limit if and only if the whole line reaches it.
    cut = found.filter("edge").groupBy("line").agg(F.count("*").alias("n"))
    cut = cut.filter(F.col("n") >= min_documents).select("line")
    open_rows = found.filter("not shared").join(cut, "line", "left_semi")
    return found.filter("shared").unionByName(open_rows).select("doc_id", "version", "positions")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.bool_(), pa.bool_()]
    names = ["line", "doc_id", "version", "positions", "shared", "edge"]
    columns = zip(zip(*rows, strict=True), types, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns], names=names)


def dropped_line_bitmaps(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``(doc_id, version, dropped)`` for every document that loses lines.

    ``dropped`` is a deflated bitmap with one bit per line, 1 for lines found
    in ``min_documents`` documents or more. Documents that keep everything,
    null and empty texts among them, have no row. Rows that repeat an id count as one
    document each and keep their own lines; ``version`` is their text's hash.
    """
    lines = shared_lines(stored(line_keys(docs, min_chars), "line-keys"), min_documents)
    per_document = lines.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("positions")))

    def rows_of(doc_id: int | None, version: int, positions: list[int]) -> Iterator[tuple]:
        bits = np.zeros(max(positions) + 1, bool)
        bits[positions] = True
        yield doc_id, version, zlib.compress(np.packbits(bits).tobytes())

    return map_rows(per_document, "doc_id long, version long, dropped binary", rows_of)


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply bitmaps: per document ``text`` without its dropped lines.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped``, the kept ``text``
    as UTF-8 bytes and its ``kept_sha256``. A null text is one empty line.
    """

    def rows_of(doc_id: int | None, text: bytes | None, dropped: bytes | None) -> Iterator[tuple]:
        lines = (text or b"").split(b"\n")
        kept = lines
        if dropped is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8))
            gone = set(np.flatnonzero(bits).tolist())
            kept = [line for i, line in enumerate(lines) if i not in gone]
        left = b"\n".join(kept)
        yield doc_id, len(lines), len(lines) - len(kept), left, hashlib.sha256(left).hexdigest()

    texts = _texts(docs)
    same = texts["doc_id"].eqNullSafe(bitmaps["doc_id"]) & (texts["version"] == bitmaps["version"])
    # One kind of join at every size: costs measured on a sample hold for the corpus.
    joined = texts.join(bitmaps.hint("merge"), same, "left").select(texts["doc_id"], "text", "dropped")
    schema = "doc_id long, n_lines long, n_dropped long, text binary, kept_sha256 string"
    return map_rows(joined.select("doc_id", "text", "dropped"), schema, rows_of)
