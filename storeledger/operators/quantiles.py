"""Distributed order statistics: exact percentiles and rank counts.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's buffer. These operators instead work on a value histogram and
a two-level prefix sum, so no task ever holds more than one *bucket* of
distinct values:

1. ``histogram``: count rows per distinct value (a partial-aggregated
   shuffle; a value shared by a third of all rows costs one row here).
2. Values fall into at most a few thousand logarithmic buckets; bucket
   totals and their running offsets are a small table per group.
3. A rank is located first in its bucket, then inside that bucket by a
   running sum over its distinct values.

Continuous percentiles interpolate between the values at ranks
``floor(h)`` and ``floor(h) + 1`` where ``h = q * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per doubling of |value|: bucket widths grow with magnitude, so
# any value range maps to a bounded number of buckets (about 2 * 16 * 64).
_BUCKETS_PER_OCTAVE = 16


def _bucket(value: Column) -> Column:
    magnitude = F.floor(F.log2(F.abs(value).cast("double") + 1.0) * _BUCKETS_PER_OCTAVE)
    return F.when(value < 0, -magnitude - 1).otherwise(magnitude).cast("long")


def histogram(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-NULL ``value`` within each group: ``cnt``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("_b", _bucket(F.col(value)))
    )


def _bucket_offsets(hist: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and bucket: rows before the bucket (``_off``), in it, and ``n``."""
    totals = hist.groupBy(*by, "_b").agg(F.sum("cnt").alias("_bcnt"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select(
        *by,
        "_b",
        "_bcnt",
        (F.sum("_bcnt").over(running) - F.col("_bcnt")).alias("_off"),
        F.sum("_bcnt").over(group).alias("n"),
    )


def _within_bucket(hist: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Adds ``_below``: rows of the same bucket with a smaller value."""
    w = (
        Window.partitionBy(*by, "_b")
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return hist.withColumn("_below", F.sum("cnt").over(w) - F.col("cnt"))


def exact_percentiles(
    df: DataFrame, value: str, quantiles: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Exact continuous percentiles of ``value`` per group of ``by``.

    Returns ``by`` columns, ``n`` (non-NULL values) and ``p0 .. pK`` as
    ``DOUBLE`` in the order of ``quantiles``. Groups with no values are absent.
    """
    by = list(by)
    hist = histogram(df, value, by)
    offsets = _bucket_offsets(hist, by)

    # Ranks wanted per group: for each quantile the lower and upper neighbour.
    wanted = []
    for i, q in enumerate(quantiles):
        # Whole ten-thousandths, so that no rank is off by a rounding error.
        h = F.lit(round(q * 10_000)) * (F.col("n") - 1)
        lo = F.floor(h / 10_000).cast("long")
        hi = F.least(lo + 1, F.col("n") - 1)
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit(0).alias("side"), lo.alias("r"), h.alias("h")))
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit(1).alias("side"), hi.alias("r"), h.alias("h")))
    targets = (
        offsets.select(*by, "_b", "_off", "_bcnt", "n", F.explode(F.array(*wanted)).alias("t"))
        .select(*by, "_b", "_off", "_bcnt", "n", "t.*")
        .where((F.col("r") >= F.col("_off")) & (F.col("r") < F.col("_off") + F.col("_bcnt")))
    )

    ranked = _within_bucket(hist, value, by)

    t = targets.withColumnsRenamed({k: f"_t_{k}" for k in by}).withColumnRenamed("_b", "_tb")
    cond = F.col("_tb") == F.col("_b")
    for k in by:
        cond = cond & F.col(f"_t_{k}").eqNullSafe(F.col(k))
    hit = ranked.join(t, cond, "inner").where(
        (F.col("r") >= F.col("_off") + F.col("_below"))
        & (F.col("r") < F.col("_off") + F.col("_below") + F.col("cnt"))
    )
    picked = hit.select(*by, "n", "qi", "side", "h", F.col(value).cast("double").alias("_v"))

    aggs = []
    for i in range(len(quantiles)):
        lo_v = F.max(F.when((F.col("qi") == i) & (F.col("side") == 0), F.col("_v")))
        hi_v = F.max(F.when((F.col("qi") == i) & (F.col("side") == 1), F.col("_v")))
        h = F.max(F.when(F.col("qi") == i, F.col("h")))
        aggs.append(((lo_v * 10_000 + (h % 10_000) * (hi_v - lo_v)) / 10_000).alias(f"p{i}"))
    return picked.groupBy(*by).agg(F.max("n").alias("n"), *aggs)


def rank_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct value: ``n``, rows strictly below (``below``) and above (``above``)."""
    by = list(by)
    hist = histogram(df, value, by)
    offsets = _bucket_offsets(hist, by).withColumnsRenamed({k: f"_o_{k}" for k in by}).withColumnRenamed("_b", "_ob")
    ranked = _within_bucket(hist, value, by)
    cond = ranked["_b"] == offsets["_ob"]
    for k in by:
        cond = cond & ranked[k].eqNullSafe(offsets[f"_o_{k}"])
    joined = ranked.join(offsets, cond, "inner")
    below = F.col("_off") + F.col("_below")
    return joined.select(
        *by,
        value,
        "cnt",
        "n",
        below.alias("below"),
        (F.col("n") - below - F.col("cnt")).alias("above"),
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketches merged across tasks).

    Each result is an observed value whose rank is within ``n / accuracy`` of
    the requested one. Returns ``by``, ``n`` and ``p0 .. pK``.
    """
    v = F.col(value)
    sketch = F.percentile_approx(v, [float(q) for q in quantiles], accuracy)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(F.count(v).alias("n"), sketch.alias("_ps"))
    return agg.select(*by, "n", *[F.col("_ps")[i].alias(f"p{i}") for i in range(len(quantiles))])
