"""Exact rounding against rational arithmetic, and results independent of the session zone."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storeledger.functions import rounded_ratio
from storeledger.plans import jobs


def half_away(value: Fraction, places: int) -> float:
    scaled = value * 10**places
    magnitude = (abs(scaled) * 2 + 1) // 2
    signed = magnitude if scaled >= 0 else -magnitude
    return float(Fraction(signed, 10**places))


def test_rounded_ratio_equals_rational_rounding(spark):
    rng = random.Random(20250101)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-10**6, 10**6) or 1) for _ in range(3000)]
    # Exact ties: numerators and denominators whose quotient ends in 5 at the cut.
    pairs += [(k * 2 + 1, 200) for k in range(-300, 300)] + [(1, 8), (-1, 8), (3, 8), (0, 5)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    for places, factor in [(2, 100), (1, 1), (3, 1), (0, 1)]:
        got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), places, factor).alias("x"))
        for r in got.collect():
            assert r.x == half_away(Fraction(factor * r.n, r.d), places), (r.n, r.d, places)


@pytest.mark.parametrize("job", ["monthly_margin", "sell_through", "rfm_segments", "stock_on_hand_month_end"])
def test_reports_do_not_depend_on_session_time_zone(spark, sf001, job):
    run = getattr(jobs, job)
    in_utc = sorted(map(tuple, run(spark, sf001).collect()), key=repr)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        elsewhere = sorted(map(tuple, run(spark, sf001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert elsewhere == in_utc
