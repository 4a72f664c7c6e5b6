"""Stock on hand over time, dead stock ageing and turnover on average stock.

A unit is on hand at instant E when it was received before E and is unsold
or sold at or after E. Copies of a stock row are the same unit, so these
measures first keep one row per unit id.

Month-end positions are computed without expanding units into months: each
unit adds +1 (and its cost) in the month it arrives and -1 in the month it is
sold, and a running sum over the months of each category turns those deltas
into positions. The work is one pass over the units plus a running sum over
a categories x months table, however long units stay in stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import Period, before, cents, dollars, rounded_ratio, utc_date
from storeledger.functions import sqltext as sq
from storeledger.functions.calendar import add_months
from storeledger.operators.margin import costed_net

AGE_BANDS: tuple[tuple[int, str], ...] = (
    (30, "0-30"),
    (90, "31-90"),
    (180, "91-180"),
    (365, "181-365"),
)
OLDEST_BAND = "365+"


def distinct_units(stock: DataFrame) -> DataFrame:
    """One row per unit id (copies of a stock row are identical)."""
    return stock.dropDuplicates(["id"])


def _month_index(col):
    return (F.year(col) * 12 + F.month(col) - 1).cast("long")


def month_end_positions(stock: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units and cost on hand per category at the end of each month.

    Months run from the month of ``first`` to the month of ``last``. Returns
    ``product_category``, ``month_index`` (year * 12 + month - 1),
    ``units_on_hand``, ``cost_c_on_hand`` (cents) and ``costed_units``
    (units with a known cost) for every category and month of the range.
    """
    # Copies of a unit are identical, so filtering first keeps or drops them all.
    following = add_months(last.replace(day=1), 1)
    units = stock.where(
        (F.col("created_at").isNull() | before(stock, "created_at", following))
        & (F.col("sold_at").isNull() | ~before(stock, "sold_at", first.replace(day=1)))
    )
    units = distinct_units(units).select("product_category", "created_at", "sold_at", "cost")
    lo = first.year * 12 + first.month - 1
    hi = last.year * 12 + last.month - 1
    # A unit is on hand at the end of month M when M >= its receipt month
    # and M < its sale month.
    start = F.greatest(_month_index(utc_date(units, "created_at")), F.lit(lo))
    stop = _month_index(utc_date(units, "sold_at"))
    c = cents("cost")
    known = F.when(c.isNotNull(), 1).otherwise(0)
    enter = F.struct(start.alias("m"), F.lit(1).alias("du"), c.alias("dc"), known.alias("dk"))
    leave = F.struct(stop.alias("m"), F.lit(-1).alias("du"), (-c).alias("dc"), (-known).alias("dk"))
    # Units sold no later than the month they enter the range are never
    # on hand in it; the others enter once and, when sold, leave once.
    held = units.where(F.col("sold_at").isNull() | (stop > start))
    events = held.select(
        "product_category",
        F.explode(F.array(enter, F.when(F.col("sold_at").isNotNull(), leave))).alias("e"),
    ).where(F.col("e").isNotNull() & (F.col("e.m") <= hi))
    deltas = events.groupBy("product_category", F.col("e.m").alias("month_index")).agg(
        F.sum("e.du").alias("_du"), F.sum("e.dc").alias("_dc"), F.sum("e.dk").alias("_dk")
    )
    # Every category gets every month of the range so running sums carry
    # positions through months without events (a generator, not a join).
    grid = (
        deltas.select("product_category")
        .distinct()
        .select("product_category", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("month_index"))
        .withColumn("month_index", F.col("month_index").cast("long"))
    )
    filled = grid.join(
        deltas,
        grid["product_category"].eqNullSafe(deltas["product_category"])
        & (grid["month_index"] == deltas["month_index"]),
        "left",
    ).select(grid["product_category"], grid["month_index"], "_du", "_dc", "_dk")
    w = (
        Window.partitionBy("product_category")
        .orderBy("month_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filled.select(
        "product_category",
        "month_index",
        F.sum(F.coalesce("_du", F.lit(0))).over(w).alias("units_on_hand"),
        F.sum(F.coalesce("_dc", F.lit(0))).over(w).alias("cost_c_on_hand"),
        F.sum(F.coalesce("_dk", F.lit(0))).over(w).alias("costed_units"),
    )


def _month_end_date(month_index):
    first_of_month = F.make_date(
        F.floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), F.lit(1)
    )
    return F.last_day(first_of_month)


def stock_on_hand_month_end(stock: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units and cost on hand per category at each month end from ``first`` to ``last``."""
    pos = month_end_positions(stock, first, last).where(F.col("units_on_hand") > 0)
    return pos.select(
        _month_end_date(F.col("month_index")).alias("month_end"),
        "product_category",
        F.col("units_on_hand").cast("long").alias("units_on_hand"),
        F.when(F.col("costed_units") > 0, dollars(F.col("cost_c_on_hand"))).alias("cost_on_hand"),
    ).orderBy("month_end", "product_category")


def dead_stock_aging(stock: DataFrame, as_of: dt.date) -> DataFrame:
    """Unsold units received before ``as_of`` by category and age band."""
    units = stock.where(F.col("sold_at").isNull() & before(stock, "created_at", as_of))
    units = distinct_units(units)
    age = F.datediff(F.lit(as_of), utc_date(units, "created_at"))
    band = None
    for limit, label in AGE_BANDS:
        band = F.when(age <= limit, label) if band is None else band.when(age <= limit, label)
    band = band.otherwise(OLDEST_BAND)
    agg = units.groupBy("product_category", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("units"), F.sum(cents("cost")).alias("_cost")
    )
    return agg.select(
        "product_category", "age_band", "units", dollars(F.col("_cost")).alias("stock_cost")
    ).orderBy("product_category", "age_band")


def turnover_on_average_stock(sales: DataFrame, stock: DataFrame, year: int) -> DataFrame:
    """Annual turnover: COGS of the year over mean month-end stock cost.

    The mean runs over the year's 12 month ends, a month with nothing on
    hand counting as 0.
    """
    period = Period.calendar_year(year)
    cogs = costed_net(sales, stock, period).groupBy("product_category").agg(
        F.sum("cost_c").alias("_cogs"), F.count(F.lit(1)).alias("_lines")
    )
    pos = month_end_positions(stock, dt.date(year, 1, 1), dt.date(year, 12, 1))
    held = pos.groupBy("product_category").agg(
        F.sum("cost_c_on_hand").alias("_held"), F.max("units_on_hand").alias("_max_units")
    ).withColumnRenamed("product_category", "_hc")
    joined = cogs.join(held, cogs["product_category"].eqNullSafe(held["_hc"]), "full_outer")
    category = F.coalesce(cogs["product_category"], held["_hc"])
    exists = F.col("_lines").isNotNull() | (F.col("_max_units") > 0)
    held_c = F.coalesce(F.col("_held"), F.lit(0))
    return joined.where(exists).select(
        category.alias("product_category"),
        dollars(F.col("_cogs")).alias("cogs"),
        rounded_ratio(held_c, F.lit(12 * 100), 2).alias("avg_stock_cost"),
        rounded_ratio(F.col("_cogs") * 12, held_c, 3).alias("turnover"),
    ).orderBy("product_category")


# SQL statements (DuckDB): positions at each month end by direct comparison.

STOCK_ON_HAND_MONTH_END_SQL = f"""
WITH u AS (SELECT DISTINCT ON (id) * FROM inventory_items),
e AS (SELECT CAST(m AS DATE) AS month_start, CAST(m + INTERVAL 1 MONTH AS DATE) AS next_start
      FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m))
SELECT CAST(e.next_start - INTERVAL 1 DAY AS DATE) AS month_end, u.product_category,
       count(*) AS units_on_hand, {sq.dollars('sum(' + sq.cents('u.cost') + ')')} AS cost_on_hand
FROM e JOIN u ON {sq.utc('u.created_at')} < e.next_start
 AND (u.sold_at IS NULL OR {sq.utc('u.sold_at')} >= e.next_start)
GROUP BY 1, 2
"""

DEAD_STOCK_AGING_SQL = f"""
WITH u AS (SELECT DISTINCT ON (id) * FROM inventory_items),
a AS (SELECT product_category, cost,
             date_diff('day', {sq.utc_date('created_at')}, DATE '2026-01-01') AS age
      FROM u WHERE sold_at IS NULL AND created_at < {sq.instant(dt.date(2026, 1, 1))})
SELECT product_category,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE '365+' END AS age_band,
       count(*) AS units, {sq.dollars('sum(' + sq.cents('cost') + ')')} AS stock_cost
FROM a GROUP BY 1, 2
"""

TURNOVER_ON_AVERAGE_STOCK_SQL = f"""
WITH u AS (SELECT DISTINCT ON (id) * FROM inventory_items),
e AS (SELECT CAST(m + INTERVAL 1 MONTH AS DATE) AS next_start
      FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
h AS (SELECT u.product_category, sum({sq.cents('u.cost')}) AS held, count(*) AS units
      FROM e JOIN u ON {sq.utc('u.created_at')} < e.next_start
       AND (u.sold_at IS NULL OR {sq.utc('u.sold_at')} >= e.next_start)
      GROUP BY 1),
c AS (SELECT ii.product_category, sum({sq.cents('ii.cost')}) AS cogs
      FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
      WHERE {sq.NET.replace('status', 'oi.status')} AND {sq.in_year('oi.created_at', 2025)}
      GROUP BY 1)
SELECT coalesce(c.product_category, h.product_category) AS product_category,
       {sq.dollars('c.cogs')} AS cogs,
       {sq.ratio('coalesce(h.held, 0)', '1200', 2)} AS avg_stock_cost,
       {sq.ratio('c.cogs * 12', 'coalesce(h.held, 0)', 3)} AS turnover
FROM c FULL OUTER JOIN h ON c.product_category IS NOT DISTINCT FROM h.product_category
"""
