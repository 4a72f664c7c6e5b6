"""Words of a text, as bytes and as 64-bit hashes.

Texts travel as UTF-8 bytes: ``bytes.split`` separates words at exactly the
six ASCII white-space characters and ``bytes.lower`` changes only A-Z, so
neither depends on Unicode tables and invalid text can't raise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)
# Rows of one Arrow batch that a task sends back at a time.
_OUT_ROWS = 200_000
_CHUNK_BYTES = 2_000_000


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the sequences ``left[i]`` followed by ``right[i]``."""
    return mixed(left * _ODD + right)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, by doubling."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    done, whole, power, size = 0, None, words, 1
    while True:
        if length & size:
            piece = power[done : done + count]
            whole = piece if whole is None else joined(whole, piece)
            done += size
        if done == length:
            return whole
        power = joined(power[:-size], power[size:])
        size *= 2


def words_in_a_row(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts in one array, and where its separators are.

    A separator stands before every text and after the last; no two are equal.
    One pass over many short texts is far faster than one pass for each.
    """
    split = [(text or b"").split() for text in texts]
    edges = np.cumsum([0, *(len(words) + 1 for words in split)])
    hashes = np.empty(edges[-1] + 1, np.uint64)
    inside = np.ones(len(hashes), bool)
    inside[edges] = False
    hashes[inside] = word_hashes(list(chain.from_iterable(split)))
    hashes[edges] = mixed(np.arange(len(edges), dtype=np.uint64) * _ODD + _MIX)
    return hashes, edges


def in_chunks(
    batches: Iterator[pa.RecordBatch], column: int, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut so that ``column`` holds about ``chunk_bytes`` in each; a
    longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes, dtype=np.int64) // chunk_bytes
        starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])) if len(chunk) else []
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: visible ones
    stand for their own byte, those from U+0100 on for the remaining bytes in order."""
    visible = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, keeping the column's name."""
    return F.col(column).cast("binary").alias(column)


def map_rows(df: DataFrame, schema: str, rows_of: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Call ``rows_of(*columns)`` for every row and gather the tuples it yields.

    Results leave in batches of bounded size, however many rows one row gives.
    """
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(fields)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), target, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in columns], schema=target
            )

        for part in batches:
            ready: list[tuple] = []
            for i in range(part.num_rows):
                ready.extend(rows_of(*(column[i].as_py() for column in part.columns)))
                if len(ready) >= _OUT_ROWS:
                    yield batch(ready)
                    ready = []
            if ready:
                yield batch(ready)

    return df.mapInArrow(run, fields)


def map_to_arrays(
    df: DataFrame, schema: str, arrays_of: Callable[..., tuple[np.ndarray, ...] | None]
) -> DataFrame:
    """Call ``arrays_of(*columns)`` for every row; each array it returns holds a
    column of the rows that come of it."""
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(fields)

        def batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            columns = map(np.concatenate, zip(*parts, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=target)

        for part in batches:
            ready, rows = [], 0
            for i in range(part.num_rows):
                found = arrays_of(*(column[i].as_py() for column in part.columns))
                if found is not None and len(found[0]):
                    ready.append(found)
                    rows += len(found[0])
                if rows >= _OUT_ROWS:
                    yield batch(ready)
                    ready, rows = [], 0
            if ready:
                yield batch(ready)

    return df.mapInArrow(run, fields)
