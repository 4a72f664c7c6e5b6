"""Hard negatives: vectors of another label that score nearly as high as a positive.

Every vector is rotated and reduced to one sign bit per dimension, stored with its
length and its alignment, the cosine between it and its code. Counting equal bits
of a code and an anchor estimates their score; by the Cauchy-Schwarz inequality the
alignment bounds how far off that is. Only vectors whose interval reaches the wanted
range are scored exactly, in whole numbers. Anchors meet vectors in blocks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.streams import map_cells
from storeledger.llm.tables import stored

SCALE = 256
# Larger components take no part: scores of up to 8,192 of them fit 64 bits.
MAX_COMPONENT = 2**25 // SCALE
# Components of a block of anchors and of a block of vectors, and how many blocks of
# vectors meet a block of anchors in one task.
ANCHOR_VALUES, VECTOR_VALUES, BLOCKS_PER_CELL = 1 << 20, 1 << 17, 4
_ANCHORS_AT_ONCE = 512
_QUERY_BITS = 6


def _dump(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _load(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


@lru_cache(maxsize=1)
def _rotation(dims: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(1).standard_normal((dims, dims)))[0]


def _whole(vectors: pd.Series, dims: int) -> np.ndarray:
    """Scaled vectors in whole numbers; short ones end in zeros."""
    out = np.zeros((len(vectors), dims))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = np.floor(np.asarray(vector, np.float64) * SCALE)
    return out.astype(np.int32)


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)])
    return np.packbits(padded, axis=-1).view(np.uint64)


def encode_vectors(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Sign codes of the rotated vectors with their lengths and alignments."""
    rotated = vectors @ _rotation(vectors.shape[1])
    length = np.linalg.norm(rotated, axis=1)
    reach = np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1])
    alignment = np.divide(reach, length, out=np.ones_like(length), where=length > 0)
    return {"code": _words(rotated > 0), "length": length, "alignment": np.minimum(alignment, 1)}


def encode_anchors(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Rotated anchors in a few bits per component, one bit plane after the other,
    with the length of what that leaves out."""
    rotated = vectors @ _rotation(vectors.shape[1])
    low = rotated.min(axis=1)
    step = (rotated.max(axis=1) - low) / (2**_QUERY_BITS - 1)
    level = (rotated - low[:, None]) / np.where(step > 0, step, 1)[:, None]
    level = np.rint(level).astype(np.uint8)
    rest = rotated - low[:, None] - step[:, None] * level
    planes = _words((level[:, None, :] >> np.arange(_QUERY_BITS)[:, None]) & 1)
    return {
        "planes": planes,
        "low": low,
        "step": step,
        "total": low * vectors.shape[1] + step * level.sum(axis=1, dtype=np.int64),
        "error": np.linalg.norm(rest, axis=1),
        "length": np.linalg.norm(rotated, axis=1),
    }


def score_bounds(
    anchors: dict[str, np.ndarray], vectors: dict[str, np.ndarray], dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of every anchor with every vector."""
    shared = np.zeros((len(anchors["low"]), len(vectors["length"])))
    for bit in range(_QUERY_BITS):
        for word in range(vectors["code"].shape[1]):
            both = anchors["planes"][:, bit, word, None] & vectors["code"][:, word]
            shared += np.bitwise_count(both) * float(1 << bit)
    ones = np.bitwise_count(vectors["code"]).sum(axis=1)
    inside = anchors["low"][:, None] * ones + anchors["step"][:, None] * shared
    # The anchor's component along the code, a unit vector, is within ``error`` of this.
    along = (2 * inside - anchors["total"][:, None]) / np.sqrt(dims)
    error, full = anchors["error"][:, None], anchors["length"][:, None]
    across = np.sqrt(np.maximum(full**2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
    aligned, length = vectors["alignment"], vectors["length"]
    spread = aligned * error + np.sqrt(1 - aligned**2) * across + 1e-6 * full
    return length * (aligned * along - spread) - 1, length * (aligned * along + spread) + 1


class _First:
    """The first ``count`` candidates of every slot: highest score, then smallest id."""

    def __init__(self, slots: int, count: int) -> None:
        self._count = count
        self.found = np.empty((4, 0), np.int64)  # slot, score, vec_id, row
        self.floor = np.full(slots, -np.inf)  # a score that no candidate may be below

    def add(self, *candidates: np.ndarray) -> None:
        every = np.concatenate([self.found, np.stack(candidates)], axis=1)
        every = every[:, np.lexsort((every[3], every[2], -every[1], every[0]))]
        rank = np.arange(every.shape[1]) - np.searchsorted(every[0], every[0])
        last = every[:, rank == self._count - 1]
        self.floor[last[0]] = last[1]
        self.found = every[:, rank < self._count]


def _exact(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers, by floating point where that is exact."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if most * anchors.shape[1] < 2**53:
        return (anchors.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.T.astype(np.int64)


def _some_anchors(head: bytes) -> Iterator[dict[str, np.ndarray]]:
    arrays = _load(head)
    for low in range(0, len(arrays["row"]), _ANCHORS_AT_ONCE):
        yield {name: values[low : low + _ANCHORS_AT_ONCE] for name, values in arrays.items()}


def _positives(count: int, head: bytes, blocks: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
    """The first vectors of the same label for each anchor."""
    parts = [(anchors, _First(len(anchors["row"]), count)) for anchors in _some_anchors(head)]
    for _, data in blocks:
        vectors = _load(data)
        for anchors, first in parts:
            _, upper = score_bounds(anchors, vectors, vectors["vector"].shape[1])
            wanted = anchors["label"][:, None] == vectors["label"]
            wanted &= (anchors["row"][:, None] != vectors["row"]) & (upper >= first.floor[:, None])
            kept = np.flatnonzero(wanted.any(axis=0))
            slot, at = np.nonzero(wanted[:, kept])
            score = _exact(anchors["vector"], vectors["vector"][kept])[slot, at]
            first.add(slot, score, vectors["vec_id"][kept][at], vectors["row"][kept][at])
    for anchors, first in parts:
        slot, *rest = first.found
        yield from zip(anchors["row"][slot].tolist(), *(column.tolist() for column in rest), strict=True)


def _negatives(
    count: int, low: int, high: int, head: bytes, blocks: Iterator[tuple[int, bytes]]
) -> Iterator[tuple]:
    """The first vectors of other labels in the range below each positive's score."""
    parts = []
    for anchors in _some_anchors(head):
        n_positives = anchors["positive_score"].shape[1]
        parts.append((anchors, [_First(len(anchors["row"]), count) for _ in range(n_positives)]))
    for _, data in blocks:
        vectors = _load(data)
        for anchors, firsts in parts:
            lower, upper = score_bounds(anchors, vectors, vectors["vector"].shape[1])
            other = anchors["label"][:, None] != vectors["label"]
            wanted = []
            for n, first in enumerate(firsts):
                positive = anchors["positive_score"][:, n]
                reaches = upper >= np.maximum(low * positive / 100, first.floor)[:, None]
                within = reaches & (lower <= (high * positive / 100)[:, None])
                wanted.append(other & within & (anchors["n_positives"] > n)[:, None])
            kept = np.flatnonzero(np.any(wanted, axis=(0, 1)))
            scores = _exact(anchors["vector"], vectors["vector"][kept])
            for n, first in enumerate(firsts):
                limit = anchors["positive_score"][:, n, None]
                fits = (low * limit <= 100 * scores) & (100 * scores <= high * limit)
                slot, at = np.nonzero(wanted[n][:, kept] & fits)
                found = vectors["vec_id"][kept][at], vectors["row"][kept][at]
                first.add(slot, scores[slot, at], *found)
    for anchors, firsts in parts:
        for n, first in enumerate(firsts):
            slot, *rest = first.found
            own = (anchors[name][slot] for name in ("row", "vec_id"))
            positive = (anchors[name][slot, n] for name in ("positive_id", "positive_score"))
            order = np.full(len(slot), n)
            yield from zip(*(column.tolist() for column in (*own, order, *positive, *rest)), strict=True)


def _vector_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """``(number, data)``: packed blocks of vectors with their codes."""
    size = max(1, VECTOR_VALUES // dims)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for frame in frames:
            for low in range(0, len(frame), size):
                part = frame.iloc[low : low + size]
                whole = _whole(part["embedding"], dims)
                own = {name: part[name].to_numpy() for name in ("row", "vec_id", "label")}
                data = _dump(vector=whole, **own, **encode_vectors(whole))
                yield pd.DataFrame({"number": [number], "data": [data]})
                number += 1

    return vectors.mapInPandas(pack, "number long, data binary")


def _anchor_blocks(anchors: DataFrame, dims: int, n_blocks: int) -> DataFrame:
    """``(number, data)``: packed blocks of anchors, numbered from 0, with their positives."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        whole = _whole(frame["embedding"], dims)
        own = {name: frame[name].to_numpy() for name in ("row", "vec_id", "label")}
        n_positives = np.array([len(p) for p in frame["positives"]])
        known = np.zeros((2, len(frame), n_positives.max()), np.int64)
        for i, positives in enumerate(frame["positives"]):
            for n, positive in enumerate(positives):
                known[:, i, n] = positive["positive_score"], positive["positive_id"]
        data = _dump(
            vector=whole,
            n_positives=n_positives,
            positive_score=known[0],
            positive_id=known[1],
            **own,
            **encode_anchors(whole),
        )
        return pd.DataFrame({"number": [frame["block"].iloc[0]], "data": [data]})

    block = F.pmod(F.xxhash64("row"), F.lit(n_blocks)).alias("block")
    return anchors.select("*", block).groupBy("block").applyInPandas(pack, "number long, data binary")


def _meet(anchors: DataFrame, n_anchor_blocks: int, vectors: DataFrame, n_blocks: int) -> tuple:
    """Cells in which every block of anchors meets every block of vectors once."""
    shares = n_blocks // BLOCKS_PER_CELL + 1
    cell = (F.col("anchors") * F.lit(shares) + F.col("share")).cast("long").alias("cell")
    heads = anchors.select(
        F.col("number").alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        "number", "data",
    )
    rows = vectors.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_anchor_blocks - 1))).alias("anchors"),
        F.pmod(F.xxhash64("number"), F.lit(shares)).alias("share"), "number", "data",
    )
    return heads.select(cell, "number", "data"), rows.select(cell, "number", "data")


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_every: int = 50,
    n_positives: int = 5,
    n_negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """Hard negatives for every anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Anchors are the rows whose
    id is divisible by ``anchor_every``. A score is the inner product of two vectors in
    whole 256ths, rounded down; higher scores come first, ties go to the smaller id. An
    anchor's positives are the first ``n_positives`` other rows of its label. Negatives of
    a positive are the first ``n_negatives`` rows of other labels that score from
    ``low_percent`` to ``high_percent`` of it. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector, or with a component that is null, not finite or
    beyond ``MAX_COMPONENT``, take no part. Short vectors count as 0 where they end. Rows
    that repeat an id stay apart: each can be an anchor and the other's positive.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= MAX_COMPONENT, F.lit(False)))
    label = F.col("label").cast("long").alias("label")
    numbered = stored(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), label, "embedding"
        ),
        "vectors",
    )
    is_anchor = F.col("vec_id") % anchor_every == 0
    dims, n_anchors = numbered.agg(F.max(F.size("embedding")), F.count_if(is_anchor)).first()
    result = (
        "row long, anchor_id long, positive int, positive_id long, positive_score long, "
        "negative_score long, negative_id long, negative_row long"
    )
    if not n_anchors:
        found = spark.createDataFrame([], result)
    else:
        dims = max(1, dims)
        n_anchor_blocks = -(-n_anchors * dims // ANCHOR_VALUES)
        blocks = stored(_vector_blocks(numbered, dims), "vector-blocks")
        n_blocks = blocks.count()
        none = F.array().cast("array<struct<positive_score:long,positive_id:long>>")
        anchors = numbered.filter(is_anchor)
        heads = _anchor_blocks(anchors.withColumn("positives", none), dims, n_anchor_blocks)
        positives = map_cells(
            *_meet(stored(heads, "anchors"), n_anchor_blocks, blocks, n_blocks),
            "row long, positive_score long, positive_id long, positive_row long",
            partial(_positives, n_positives),
        )
        order = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id", "positive_row")
        positives = positives.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= n_positives)
        known = F.sort_array(F.collect_list(F.struct("n", "positive_score", "positive_id")))
        positives = positives.groupBy("row").agg(known.alias("positives"))
        heads = _anchor_blocks(anchors.join(positives, "row"), dims, n_anchor_blocks)
        found = map_cells(
            *_meet(stored(heads, "anchors"), n_anchor_blocks, blocks, n_blocks),
            result,
            partial(_negatives, n_negatives, low_percent, high_percent),
        )
    order = Window.partitionBy("row", "positive").orderBy(
        F.desc("negative_score"), "negative_id", "negative_row"
    )
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
