"""Tasks that read their rows as one stream and remember what came before."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUT_ROWS = 50_000
_OUT_BYTES = 16_000_000


def map_stream(
    df: DataFrame, schema: str, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    """Call ``rows_of`` once per task with all its batches and gather the tuples it yields.

    Results leave in batches of bounded size, whatever their bytes add up to.
    """
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(fields)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), target, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in columns], schema=target
            )

        ready, size = [], 0
        for row in rows_of(batches):
            ready.append(row)
            size += sum(len(value) for value in row if isinstance(value, (bytes, memoryview)))
            if len(ready) >= _OUT_ROWS or size >= _OUT_BYTES:
                yield batch(ready)
                ready, size = [], 0
        if ready:
            yield batch(ready)

    return df.mapInArrow(run, fields)


def map_cells(
    heads: DataFrame,
    rows: DataFrame,
    schema: str,
    rows_of: Callable[[bytes, Iterator[tuple[int, bytes]]], Iterator[tuple]],
) -> DataFrame:
    """Bring each cell's one head together with its rows, which pass one by one.

    Both tables have ``cell`` (long), ``number`` (long) and ``data`` (binary).
    ``rows_of(head, rows)`` gets the head's data and then ``(number, data)`` of the
    cell's rows. Cells with a head but no rows, or the reverse, give nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        stream = (
            (cell.as_py(), body.as_py(), number.as_py(), data.as_py())
            for batch in batches
            for cell, body, number, data in zip(*batch.columns, strict=True)
        )
        for _, members in groupby(stream, key=itemgetter(0)):
            _, body, _, head = next(members)
            if not body:
                yield from rows_of(head, ((number, data) for _, _, number, data in members))

    both = heads.select("cell", F.lit(False).alias("body"), "number", "data").union(
        rows.select("cell", F.lit(True).alias("body"), "number", "data")
    )
    in_order = both.repartition("cell").sortWithinPartitions("cell", "body", "number")
    return map_stream(in_order, schema, run)
