"""Products ranked by their part in revenue, and how much of each to reorder."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import Period, before, cents, dollars, rounded_ratio
from storeledger.functions import sqltext as sq
from storeledger.operators.sales import net_sales_lines

# Classes by the part of the total that the products ranked before make up, in percent.
ABC_BORDERS: tuple[tuple[int, str], ...] = ((80, "A"), (95, "B"))
LAST_CLASS = "C"


def ranked_with_totals(values: DataFrame, key: str, value: str, slices: int = 1000) -> DataFrame:
    """Adds ``rank``, ``_before`` and ``_all`` to ``values``, one row per ``key``.

    Rows rank by ``value`` from the largest, ties by the smaller ``key``; ``_before``
    sums the values of all ranked earlier and ``_all`` those of all rows. Rows are cut
    into slices of neighbouring values; only one row per slice passes through a single
    task, the ranking itself runs slice by slice. ``value`` must be whole and not null.
    """
    # At most ``slices`` borders, exact or not: they only decide who sorts what.
    shares = [i / slices for i in range(slices)]
    borders = values.agg(F.array_sort(F.array_distinct(F.percentile_approx(value, shares, slices))))
    passed = F.size(F.filter("_borders", lambda border: border < F.col(value)))
    cut = values.withColumn("_borders", borders.scalar()).withColumn("_slice", -passed).drop("_borders")
    sums = cut.groupBy("_slice").agg(F.count("*").alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy(F.lit(0))).alias("_all"),
    )
    own = Window.partitionBy("_slice").orderBy(F.desc(value), key)
    running = F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, 0))
    ranked = cut.withColumns({"_in_slice": F.row_number().over(own), "_running": running})
    return (
        ranked.join(offsets, F.col("_slice") == F.col("_s"))
        .withColumn("rank", (F.col("_rows") + F.col("_in_slice")).cast("long"))
        .withColumn("_before", F.col("_offset") + F.col("_running") - F.col(value))
        .drop("_slice", "_s", "_rows", "_offset", "_in_slice", "_running")
    )


def product_abc_classes(sales: DataFrame, period: Period) -> DataFrame:
    """All products with a net line in ``period``, ranked by revenue and classed.

    ``A`` products follow others that make up less than 80 % of the total, ``B``
    products less than 95 %, the rest are ``C``, as are all if nothing was earned.
    """
    lines = net_sales_lines(sales, period)
    revenue = lines.groupBy("product_id").agg(
        F.coalesce(F.sum(cents("sale_price")), F.lit(0)).alias("_cents")
    )
    ranked = ranked_with_totals(revenue, "product_id", "_cents")
    # Whole cents on both sides: no border depends on rounding.
    part = F.col("_before").cast("decimal(38,0)") * 100
    label: Column = F.lit(LAST_CLASS)
    for percent, name in reversed(ABC_BORDERS):
        below = part < F.col("_all").cast("decimal(38,0)") * percent
        label = F.when((F.col("_all") > 0) & below, name).otherwise(label)
    return ranked.select(
        "product_id",
        dollars(F.col("_cents")).alias("revenue"),
        "rank",
        rounded_ratio(F.col("_before") + F.col("_cents"), F.col("_all"), 2, 100).alias("cumulative_pct"),
        label.alias("abc_class"),
    )


def replenishment_plan(
    sales: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    as_of: dt.date,
    days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """How long each selling product's stock lasts and how many units to order.

    The rate of sale is that of the ``days`` before ``as_of``. ``units_to_order`` tops
    the stock up to ``cover_days`` at that rate. Lines and units count once per id.
    """
    sold = net_sales_lines(sales, Period(as_of - dt.timedelta(days=days), as_of))
    sold = sold.select("id", "product_id").distinct().groupBy("product_id")
    sold = sold.agg(F.count("*").alias("units_sold"))
    unsold = F.col("sold_at").isNull() | ~before(stock, "sold_at", as_of)
    on_hand = stock.where(before(stock, "created_at", as_of) & unsold)
    on_hand = on_hand.select("id", "product_id").distinct().groupBy("product_id")
    on_hand = on_hand.agg(F.count("*").alias("_on_hand"))
    catalogue = products.select(F.col("id").alias("product_id"), "sku", "distribution_center_id")
    both = reduce(lambda a, b: a.join(b, "product_id", "left"), [sold, on_hand, catalogue])
    both = both.withColumn("units_on_hand", F.coalesce("_on_hand", F.lit(0)))
    # ceil(units_sold * cover_days / days) in whole numbers.
    needed = F.call_function("div", F.col("units_sold") * cover_days + (days - 1), F.lit(days))
    return both.select(
        "product_id",
        "sku",
        "distribution_center_id",
        "units_sold",
        "units_on_hand",
        rounded_ratio(F.col("units_on_hand"), F.col("units_sold"), 1, days).alias("days_of_cover"),
        F.greatest(needed - F.col("units_on_hand"), F.lit(0)).cast("long").alias("units_to_order"),
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH r AS (SELECT product_id, coalesce(sum({sq.cents('sale_price')}), 0) AS c FROM order_items
           WHERE {sq.NET} AND {sq.in_year('created_at', 2025)} GROUP BY 1),
o AS (SELECT *, row_number() OVER w AS rank, sum(c) OVER w AS upto, sum(c) OVER () AS total
      FROM r WINDOW w AS (ORDER BY c DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, {sq.dollars('c')} AS revenue, rank, {sq.ratio('upto', 'total', 2, 100)} AS cumulative_pct,
       CASE WHEN total = 0 THEN 'C' WHEN (upto - c) * 100 < total * 80 THEN 'A'
            WHEN (upto - c) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM o
"""

REPLENISHMENT_PLAN_SQL = f"""
WITH e AS (SELECT {sq.instant(dt.date(2026, 1, 1))} AS ends),
s AS (SELECT product_id, count(DISTINCT id) AS n FROM order_items, e
      WHERE {sq.NET} AND created_at < ends AND created_at >= {sq.instant(dt.date(2025, 10, 3))} GROUP BY 1),
h AS (SELECT product_id, count(DISTINCT id) AS n FROM inventory_items, e
      WHERE created_at < ends AND (sold_at IS NULL OR sold_at >= ends) GROUP BY 1)
SELECT s.product_id, p.sku, p.distribution_center_id, s.n AS units_sold, coalesce(h.n, 0) AS units_on_hand,
       {sq.ratio('coalesce(h.n, 0)', 's.n', 1, 90)} AS days_of_cover,
       CAST(greatest(ceil(s.n / 3.0) - coalesce(h.n, 0), 0) AS BIGINT) AS units_to_order
FROM s LEFT JOIN h USING (product_id) LEFT JOIN products p ON p.id = s.product_id
"""
