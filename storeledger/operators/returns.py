"""How much revenue of recent orders is still likely to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions import Period, before, cents, dollars
from storeledger.functions import sqltext as sq
from storeledger.operators.sales import kept_sales_lines

DAY_MICROS = 86_400_000_000


def _full_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS)).cast("int")


def return_chances(settled: DataFrame, days: int) -> DataFrame:
    """``chance`` that a line not returned after ``_age`` days comes back later.

    ``settled`` holds one row per line with ``_returned_after``, null for those kept. The
    lines shrink to one row per number of days before they are dealt out to the ages.
    """
    # ``least`` skips nulls, and null stands for kept lines here.
    after = F.when(F.col("_returned_after").isNotNull(), F.least("_returned_after", F.lit(days)))
    counts = settled.groupBy(after.alias("_after"))
    counts = counts.agg(F.count("*").alias("_n")).where("_after IS NULL OR _after >= 0")
    reached = F.sequence(F.lit(0), F.coalesce("_after", F.lit(days)))
    ages = counts.withColumn("_age", F.explode(reached)).groupBy("_age")
    came_back = F.coalesce(F.sum(F.when(F.col("_after").isNotNull(), F.col("_n"))), F.lit(0))
    return ages.agg((came_back / F.sum("_n")).alias("chance"))


def expected_returns(
    sales: DataFrame, stock: DataFrame, as_of: dt.date, settled_from: dt.date, days: int = 90
) -> DataFrame:
    """Per category, the recent lines not returned by ``as_of`` and what may still come back.

    Lines are open for ``days`` days. How many of those older, from ``settled_from`` on,
    came back at the same age or later gives each open line its chance. Lines and units
    count once per id; null prices count as nothing.
    """
    opened = as_of - dt.timedelta(days=days)
    back = before(sales, "returned_at", as_of)
    after = F.when(back, _full_days(F.col("created_at"), F.col("returned_at")))
    settled = kept_sales_lines(sales, Period(settled_from, opened))
    settled = settled.select("id", after.alias("_returned_after")).distinct()

    end = F.lit(Period(opened, as_of).end_instant)
    lines = kept_sales_lines(sales, Period(opened, as_of)).where(~F.coalesce(back, F.lit(False)))
    price = F.coalesce(cents("sale_price"), F.lit(0))
    age = _full_days(F.col("created_at"), end)
    lines = lines.select("id", "inventory_item_id", age.alias("_age"), price.alias("_cents")).distinct()
    # Lines without a unit become one row per age before the join.
    lines = lines.groupBy("inventory_item_id", "_age").agg(F.count("*").alias("_n"), F.sum("_cents").alias("_cents"))
    units = stock.select(F.col("id").alias("inventory_item_id"), "product_category").distinct()
    groups = lines.join(units, "inventory_item_id", "left").groupBy("product_category", "_age")
    groups = groups.agg(F.sum("_n").alias("_n"), F.sum("_cents").alias("_cents"))
    # One row per age, at most ``days`` + 1.
    groups = groups.join(F.broadcast(return_chances(settled, days)), "_age", "left")
    chance = F.coalesce("chance", F.lit(0.0))
    return groups.groupBy("product_category").agg(
        F.sum("_n").alias("open_lines"),
        dollars(F.sum("_cents")).alias("open_revenue"),
        F.sum(F.col("_n") * chance).alias("expected_lines"),
        (F.sum(F.col("_cents") * chance) / 100).alias("expected_revenue"),
    )


_END, _OPENED = sq.instant(dt.date(2026, 1, 1)), sq.instant(dt.date(2025, 10, 3))

EXPECTED_RETURNS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id) *, coalesce(returned_at < {_END}, false) AS back FROM order_items
           WHERE {sq.KEPT} AND created_at >= {sq.instant(dt.date(2025, 1, 1))} AND created_at < {_END}),
s AS (SELECT back, floor((epoch_us(returned_at) - epoch_us(created_at)) / {DAY_MICROS}) AS after
      FROM l WHERE created_at < {_OPENED}),
o AS (SELECT *, floor((epoch_us({_END}) - epoch_us(created_at)) / {DAY_MICROS}) AS age
      FROM l WHERE created_at >= {_OPENED} AND NOT back),
c AS (SELECT age, count(*) FILTER (back AND after >= age) AS r, count(*) FILTER (NOT back) AS n
      FROM (SELECT DISTINCT age FROM o), s GROUP BY age),
u AS (SELECT DISTINCT ON (id) id, product_category FROM inventory_items),
p AS (SELECT product_category, coalesce({sq.cents('sale_price')}, 0) / 100 AS price,
             CASE WHEN r + n > 0 THEN r / (r + n) ELSE 0 END AS chance
      FROM o LEFT JOIN c USING (age) LEFT JOIN u ON u.id = o.inventory_item_id)
SELECT product_category, count(*) AS open_lines, round(sum(price), 2) AS open_revenue,
       sum(coalesce(chance, 0)) AS expected_lines, sum(price * coalesce(chance, 0)) AS expected_revenue
FROM p GROUP BY 1
"""
