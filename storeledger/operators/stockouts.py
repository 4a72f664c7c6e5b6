"""When products were out of stock, and the sales that probably cost.

A product's units run through its history in order of time. A best seller may hold a
large part of all units, so each history is cut into days: the days' totals are carried
forward on a small table, and rows are ordered only within their day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import Period
from storeledger.functions import sqltext as sq

DAY_MICROS = 86_400_000_000


def in_days(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Adds the ``_day`` of ``time``, in microseconds; rows without a key or time drop.

    They drop here, not in a later join, so that all that is derived from the rows can
    share one scan and shuffle of them.
    """
    sliced = rows.withColumn("_day", F.floor(F.col(time) / DAY_MICROS))
    return sliced.where(F.col(key).isNotNull() & F.col("_day").isNotNull())


def fold_earlier(
    sliced: DataFrame, key: str, time: str, value: str, fold: Callable[[str], Column], tie: str | None = None
) -> DataFrame:
    """Adds ``_earlier``: ``fold`` (sum or max) of ``value`` over the rows of ``key`` before this one.

    Rows come from ``in_days``, in order of ``time``, then of ``tie``. ``_earlier`` is null
    for the first row of each key.
    """
    days = sliced.groupBy(key, "_day").agg(fold(value).alias("_part"))
    preceding = (Window.unboundedPreceding, -1)
    carried = fold("_part").over(Window.partitionBy(key).orderBy("_day").rowsBetween(*preceding))
    days = days.select(key, "_day", carried.alias("_carried"))
    in_day = Window.partitionBy(key, "_day").orderBy(time, *([tie] if tie else [])).rowsBetween(*preceding)
    both = sliced.withColumn("_own", fold(value).over(in_day)).join(days, [key, "_day"])
    either = F.filter(F.array("_carried", "_own"), lambda part: part.isNotNull())
    if fold is F.max:
        earlier = F.array_max(either)
    else:
        earlier = F.when(F.size(either) > 0, F.coalesce("_carried", F.lit(0)) + F.coalesce("_own", F.lit(0)))
    return both.withColumn("_earlier", earlier).drop("_day", "_own", "_carried")


def stock_gaps(stock: DataFrame, end: int) -> DataFrame:
    """Spans without a unit in stock before ``end``, as ``_from`` and ``_to`` (null if still out)."""
    start, sold = F.unix_micros("created_at"), F.unix_micros("sold_at")
    spans = stock.select("product_id", start.alias("_start"), F.least(sold, F.lit(end)).alias("_end"))
    # Of units that arrive together only the last to go matters; copies fall away as well.
    spans = spans.where("_end > _start").groupBy("product_id", "_start").agg(F.max("_end").alias("_end"))
    spans = in_days(spans, "product_id", "_start")
    reopened = fold_earlier(spans, "product_id", "_start", "_end", F.max).where("_start > _earlier")
    reopened = reopened.select("product_id", F.col("_earlier").alias("_from"), F.col("_start").alias("_to"))
    last = spans.groupBy("product_id").agg(F.max("_end").alias("_from")).where(F.col("_from") < end)
    return reopened.unionByName(last.withColumn("_to", F.lit(None).cast("long")))


def stockout_periods(stock: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Every span before ``as_of`` in which a product had run out, with the sales it missed.

    ``missed_units`` assumes the rate of sale of the ``days`` up to the span. A unit is in
    stock from its receipt until its sale, never if it was sold first, and counts once per id.
    """
    end = int(Period(as_of - dt.timedelta(days=1), as_of).end_instant.timestamp()) * 1_000_000
    gaps = stock_gaps(stock, end)
    # Units sold up to the start of the span, less those sold up to ``days`` before it.
    bounds = F.array(
        F.struct(F.col("_from").alias("_time"), F.lit(1).alias("_sign")),
        F.struct((F.col("_from") - days * DAY_MICROS).alias("_time"), F.lit(-1).alias("_sign")),
    )
    bounds = gaps.select("*", F.inline(bounds)).withColumn("_unit", F.lit(0))
    sold = stock.where("sold_at IS NOT NULL").select("id", "product_id", F.unix_micros("sold_at").alias("_time"))
    sold = sold.distinct().select("product_id", "_time", F.lit(1).alias("_unit"), F.lit(0).alias("_sign"))
    points = bounds.unionByName(sold, allowMissingColumns=True)
    # At the same instant, sales (sign 0) come before both kinds of bounds.
    points = in_days(points.withColumn("_bound", F.abs("_sign")), "product_id", "_time")
    counted = fold_earlier(points, "product_id", "_time", "_unit", F.sum, "_bound").where("_sign <> 0")
    before = F.sum(F.col("_sign") * F.coalesce("_earlier", F.lit(0))).alias("units_sold_before")
    out = counted.groupBy("product_id", "_from", "_to").agg(before)
    days_out = (F.coalesce("_to", F.lit(end)) - F.col("_from")) / DAY_MICROS
    return out.select(
        "product_id",
        F.timestamp_micros("_from").alias("out_from"),
        F.timestamp_micros("_to").alias("out_to"),
        days_out.alias("days_out"),
        "units_sold_before",
        (days_out * F.col("units_sold_before") / days).alias("missed_units"),
    )


_END = sq.instant(dt.date(2026, 1, 1))

STOCKOUT_PERIODS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (id) id, product_id, created_at, sold_at FROM inventory_items),
s AS (SELECT product_id, created_at AS a, least(coalesce(sold_at, {_END}), {_END}) AS b FROM u),
w AS (SELECT *, max(b) OVER (PARTITION BY product_id ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM s WHERE b > a),
g AS (SELECT product_id, m AS out_from, a AS out_to FROM w WHERE a > m
      UNION ALL SELECT product_id, max(b), NULL FROM w GROUP BY 1 HAVING max(b) < {_END}),
n AS (SELECT g.product_id, out_from, out_to, count(u.id) AS units_sold_before,
             (epoch_us(coalesce(out_to, {_END})) - epoch_us(out_from)) / {DAY_MICROS} AS days_out
      FROM g LEFT JOIN u ON u.product_id = g.product_id AND u.sold_at <= out_from
                        AND epoch_us(u.sold_at) > epoch_us(out_from) - {90 * DAY_MICROS} GROUP BY ALL)
SELECT product_id, out_from, out_to, days_out, units_sold_before, days_out * units_sold_before / 90 AS missed_units
FROM n
"""
