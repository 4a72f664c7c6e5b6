"""Hard negatives against plain loops over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from storeledger.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, number int"


def made_up_vectors(count: int, dims: int) -> list[tuple]:
    """Invented vectors around three centres, with many equal ones and odd rows."""
    rnd = np.random.default_rng(4)
    centres = rnd.standard_normal((3, dims))
    rows = []
    for i in range(count):
        vector = centres[i % 3] + rnd.standard_normal(dims) * (0 if i % 4 == 0 else 0.6)
        rows.append((i - 20, vector.astype(np.float32).tolist(), int(rnd.integers(0, 4))))
    rows += [(150, rows[3][1], 1), (150, rows[4][1], 1), (200, rows[5][1], None), (250, None, 1)]
    rows += [(300, [None] * dims, 1), (350, [math.nan] * dims, 2), (400, [math.inf] * dims, 2)]
    rows += [(450, [0.0] * dims, 1), (500, rows[1][1][:-1], 2), (550, [], 3), (600, [3e4] * dims, 1)]
    return [(*row, "r", 1) for row in rows]


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    used = []
    for vec_id, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            used.append((vec_id, [math.floor(256 * x) for x in vector], label))
    out = []
    for anchor in used:
        if anchor[0] % 50:
            continue
        scored = [(-sum(map(int.__mul__, anchor[1], v)), i, label) for i, v, label in used if v is not anchor[1]]
        scored.sort()
        for best, positive, _ in [row for row in scored if row[2] == anchor[2]][:5]:
            fits = [r for r in scored if r[2] != anchor[2] and -50 * best <= -100 * r[0] <= -95 * best]
            for rank, (score, negative, _) in enumerate(fits[:3], 1):
                out.append((anchor[0], positive, rank, negative, -best, -score))
    return sorted(out)


@pytest.mark.parametrize(("count", "dims"), [(900, 70), (400, 3)])
def test_equal_to_all_pairs(spark, monkeypatch, count, dims):
    monkeypatch.setattr(negatives, "ANCHOR_VALUES", 8 * dims)
    monkeypatch.setattr(negatives, "VECTOR_VALUES", 50 * dims)
    rows = made_up_vectors(count, dims)
    got = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = sorted(map(tuple, got.collect()))
    assert got and got == plain_negatives(rows)


def test_bounds_hold_and_leave_out_most_of_what_is_far():
    rnd = np.random.default_rng(1)
    near = 300 + rnd.integers(-40, 40, (50, 128))
    far = -near[:, ::-1]
    vectors = np.concatenate([near, far, np.zeros((1, 128), int)])
    lower, upper = negatives.score_bounds(
        negatives.encode_anchors(near), negatives.encode_vectors(vectors), 128
    )
    exact = near @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper[:, 50:100] < exact[:, :50].min()).all()


def test_no_vectors(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
