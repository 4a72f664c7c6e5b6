"""Inventory efficiency: sell-through, turnover, GMROI and slow movers.

A stock row is one physical unit. Its receipt month comes from
``created_at`` and it counts as sold when ``sold_at`` is set, however late:
``sold_at`` has no cut-off, so later sales change earlier months, and units
sold before they were received keep their negative days to sell.

Turnover and GMROI divide by stock *received* in the period, not stock on
hand (see ``operators.stock`` for the on-hand measures). ``inventory_turnover``
requires shipment yet groups by order month, so its COGS need not equal the
margin reports'. A NULL category forms a group but never matches the other
side of a join: NULL receipts in turnover, no row in GMROI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import (
    Period,
    cents,
    dollars,
    in_period,
    month_fields,
    month_start,
    rounded_double,
    rounded_ratio,
    utc_date,
)
from storeledger.functions import sqltext as sq
from storeledger.operators.margin import category_profit_cents, costed_lines, count_ids
from storeledger.operators.quantiles import approx_percentiles, exact_percentiles

DAYS_PER_MONTH = 30


def days_to_sell(stock: DataFrame) -> Column:
    """UTC calendar days from receipt to sale; NULL while unsold."""
    return F.datediff(utc_date(stock, "sold_at"), utc_date(stock, "created_at")).cast("long")


def unit_days_to_sell(stock: DataFrame) -> DataFrame:
    """Every stock unit with ``days_to_sell`` (negative when sold before receipt)."""
    return stock.select(
        "id", "product_category", "created_at", "sold_at", days_to_sell(stock).alias("days_to_sell")
    )


def received_in(stock: DataFrame, period: Period | None) -> DataFrame:
    return stock.where(in_period(stock, "created_at", period))


def sample_stddev(n: Column, s1: Column, s2: Column) -> Column:
    """Sample standard deviation from exact integer moments.

    ``n``, ``s1 = sum(x)`` and ``s2 = sum(x*x)`` are exact, so the variance
    numerator ``n*s2 - s1*s1`` is exact too and the result does not depend
    on how rows were split between tasks. NULL below two values.
    """
    wide = "decimal(38,0)"
    num = n.cast(wide) * s2.cast(wide) - s1.cast(wide) * s1.cast(wide)
    den = n.cast(wide) * (n.cast(wide) - 1)
    return F.when(n > 1, F.sqrt(num.cast("double") / den.cast("double")))


def sell_through_sums(units: DataFrame, *more: Column) -> DataFrame:
    """Counts, dead stock cents and day moments per category and receipt month.

    ``more`` aggregates are added to the same pass.
    """
    units = units.withColumns({"_days": days_to_sell(units), "_cost_c": cents("cost")})
    sold = F.col("sold_at").isNotNull()
    return units.groupBy(
        "product_category", month_start(units, "created_at").alias("month_start")
    ).agg(
        F.count("id").alias("total_stocked"),
        F.count_if(sold).alias("units_sold"),
        F.count_if(~sold).alias("dead_stock_units"),
        F.sum(F.when(~sold, F.col("_cost_c")).otherwise(F.lit(0))).alias("_dead_c"),
        F.count("_days").alias("_n"),
        F.sum("_days").alias("_s1"),
        F.sum(F.col("_days") * F.col("_days")).alias("_s2"),
        F.min("_days").alias("min_days_to_sell"),
        F.max("_days").alias("max_days_to_sell"),
        *more,
    )


def stock_months(stock: DataFrame) -> DataFrame:
    """All that the reports need of the stock, per category and receipt month.

    ``sell_through`` and the receipts take it as ``months``, for periods of whole months.
    """
    return sell_through_sums(stock, F.sum(cents("cost")).alias("received_c"))


def _months_in(months: DataFrame, period: Period | None) -> DataFrame:
    if period is None:
        return months
    return months.where((F.col("month_start") >= F.lit(period.start)) & (F.col("month_start") < F.lit(period.end)))


def sell_through_columns(sums: DataFrame, with_days: bool = True) -> DataFrame:
    """The sell-through report's columns from ``sell_through_sums``."""
    days = [
        rounded_ratio(F.col("_s1"), F.col("_n"), 1).alias("avg_days_to_sell"),
        "min_days_to_sell",
        "max_days_to_sell",
        rounded_double(sample_stddev(F.col("_n"), F.col("_s1"), F.col("_s2")), 1).alias(
            "stddev_days_to_sell"
        ),
    ]
    return sums.select(
        "product_category",
        *month_fields(),
        "total_stocked",
        "units_sold",
        "dead_stock_units",
        rounded_ratio(F.col("units_sold"), F.col("total_stocked"), 2, 100).alias(
            "sell_through_rate_pct"
        ),
        dollars(F.col("_dead_c")).alias("dead_stock_value"),
        *(days if with_days else []),
    )


def sell_through(
    stock: DataFrame, period: Period | None, months: DataFrame | None = None
) -> DataFrame:
    """Stocked, sold and unsold units, dead stock value and days to sell.

    One row per category and receipt month. Sorted by dead stock value,
    largest first.
    """
    if months is not None:
        sums = _months_in(months, period)
    else:
        sums = sell_through_sums(received_in(stock, period))
    return sell_through_columns(sums).orderBy(
        F.desc("dead_stock_value"), "product_category", "year", "month"
    )


def shipped_cogs_cents(
    sales: DataFrame, stock: DataFrame, period: Period | None, costed: DataFrame | None = None
) -> DataFrame:
    """Per category and order month: ``units_sold`` and ``cogs_c`` (cents)."""
    lines = costed_lines(sales, stock, period, shipped_only=True, costed=costed)
    return lines.groupBy(
        "product_category", month_start(lines, "created_at").alias("month_start")
    ).agg(count_ids(lines).alias("units_sold"), F.sum("cost_c").alias("cogs_c"))


def monthly_shipped_cogs(sales: DataFrame, stock: DataFrame, period: Period | None) -> DataFrame:
    """Units and unrounded COGS of shipped net lines per category and order month."""
    return shipped_cogs_cents(sales, stock, period).select(
        "product_category",
        "month_start",
        *month_fields(),
        "units_sold",
        dollars(F.col("cogs_c")).alias("cogs"),
    )


def receipts_cents(
    stock: DataFrame, period: Period | None, months: DataFrame | None = None
) -> DataFrame:
    """Per category and receipt month: ``received_c`` (cents) and ``units_received``."""
    if months is not None:
        return _months_in(months, period).select(
            "product_category", "month_start", "received_c", F.col("total_stocked").alias("units_received")
        )
    units = received_in(stock, period)
    return units.groupBy(
        "product_category", month_start(units, "created_at").alias("month_start")
    ).agg(F.sum(cents("cost")).alias("received_c"), F.count("id").alias("units_received"))


def monthly_receipts(stock: DataFrame, period: Period | None) -> DataFrame:
    """Unrounded stock cost and units received per category and receipt month."""
    return receipts_cents(stock, period).select(
        "product_category",
        "month_start",
        dollars(F.col("received_c")).alias("inventory_cost_received"),
        "units_received",
    )


def inventory_turnover(
    sales: DataFrame,
    stock: DataFrame,
    period: Period | None,
    days_per_month: int = DAYS_PER_MONTH,
    costed: DataFrame | None = None,
    months: DataFrame | None = None,
) -> DataFrame:
    """Monthly turnover (shipped COGS / receipts) and days on hand per category.

    Both sides are aggregated before they meet, so the left join matches a
    few rows per category and month; adaptive execution broadcasts it.
    Months with receipts but no sales do not appear; sales months without
    receipts get NULL ratios. Every month counts as ``days_per_month`` days.
    """
    sold = shipped_cogs_cents(sales, stock, period, costed)
    received = receipts_cents(stock, period, months).select(
        F.col("product_category").alias("_rc"), F.col("month_start").alias("_rm"), "received_c"
    )
    joined = sold.join(
        received,
        (sold["product_category"] == received["_rc"]) & (sold["month_start"] == received["_rm"]),
        "left",
    )
    cogs, recv = F.col("cogs_c"), F.col("received_c")
    return joined.select(
        "product_category",
        *month_fields(),
        "units_sold",
        dollars(cogs).alias("cogs"),
        dollars(recv).alias("inventory_cost_received"),
        rounded_ratio(cogs, recv, 3).alias("turnover_approx"),
        F.when(recv != 0, rounded_ratio(recv * days_per_month, cogs, 1)).alias(
            "days_on_hand_approx"
        ),
    ).orderBy("product_category", "year", "month")


def average_receipts_cents(
    stock: DataFrame, period: Period | None, months: DataFrame | None = None
) -> DataFrame:
    """Per category: ``months`` with a receipt sum and ``received_c``, their total."""
    monthly = receipts_cents(stock, period, months)
    return monthly.groupBy("product_category").agg(
        F.count("received_c").alias("months"), F.sum("received_c").alias("received_c")
    )


def average_monthly_receipts(stock: DataFrame, period: Period | None) -> DataFrame:
    """Mean monthly stock cost received per category, over months with receipts."""
    avg = average_receipts_cents(stock, period)
    return avg.select(
        "product_category",
        (F.col("received_c").cast("double") / (F.col("months") * 100).cast("double")).alias(
            "inventory_cost"
        ),
    )


def gmroi(
    sales: DataFrame,
    stock: DataFrame,
    period: Period | None,
    costed: DataFrame | None = None,
    months: DataFrame | None = None,
) -> DataFrame:
    """Gross margin return on inventory per category.

    ``gmroi = gross profit / mean monthly receipt cost``, computed exactly as
    ``profit * months / total receipts``. Categories missing from either side,
    and the NULL category, have no row. Sorted by GMROI, largest first.
    """
    profit = category_profit_cents(sales, stock, period, costed)
    avg = average_receipts_cents(stock, period, months).withColumnRenamed("product_category", "_ac")
    joined = profit.join(avg, profit["product_category"] == avg["_ac"], "inner")
    months, recv, gp = F.col("months"), F.col("received_c"), F.col("profit_c")
    return joined.select(
        "product_category",
        dollars(F.col("revenue_c")).alias("total_revenue"),
        dollars(F.col("cogs_c")).alias("total_cogs"),
        dollars(gp).alias("gross_profit"),
        rounded_ratio(recv, months * 100, 2).alias("inventory_cost"),
        rounded_ratio(gp * months, recv, 3).alias("gmroi"),
        rounded_ratio(gp, F.col("revenue_c"), 2, 100).alias("gross_margin_pct"),
    ).orderBy(F.desc("gmroi"), "product_category")


def center_sell_through(
    stock: DataFrame, centers: DataFrame, period: Period | None
) -> DataFrame:
    """Sell-through and dead stock value per distribution centre.

    Units whose centre is NULL or unknown form one row with NULL id and name.
    Units are counted per centre id before the centre table is joined, so
    a centre holding most of the stock is one partial aggregate per task,
    and the join (broadcast or shuffled, as Spark measures it) sees one row
    per centre id. A centre id listed twice counts its units under each of
    its rows, as a join of the units themselves would.
    """
    units = received_in(stock, period)
    sold = F.col("sold_at").isNotNull()
    per_id = units.groupBy(F.col("product_distribution_center_id").alias("_cid")).agg(
        F.count(F.lit(1)).alias("_stocked"),
        F.count_if(sold).alias("_sold"),
        F.sum(F.when(~sold, cents("cost")).otherwise(F.lit(0))).alias("_dead"),
    )
    dims = centers.select(F.col("id").alias("center_id"), F.col("name").alias("center_name"))
    joined = per_id.join(dims, per_id["_cid"] == dims["center_id"], "left")
    agg = joined.groupBy("center_id", "center_name").agg(
        F.sum("_stocked").alias("total_stocked"),
        F.sum("_sold").alias("units_sold"),
        F.sum("_dead").alias("_dead_c"),
    )
    return agg.select(
        "center_id",
        "center_name",
        "total_stocked",
        "units_sold",
        rounded_ratio(F.col("units_sold"), F.col("total_stocked"), 2, 100).alias(
            "sell_through_rate_pct"
        ),
        dollars(F.coalesce(F.col("_dead_c"), F.lit(0))).alias("dead_stock_value"),
    ).orderBy("center_id")


def slow_moving_products(stock: DataFrame, period: Period | None, top: int = 100) -> DataFrame:
    """The ``top`` products with the most cost tied up in unsold units.

    A top-k: Spark keeps the best ``top`` rows of each partition and merges
    them, so no task sees more than ``top`` rows per partition. Ties go to
    the smaller product id.
    """
    units = received_in(stock, period)
    unsold = F.col("sold_at").isNull()
    agg = units.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_stocked"),
        F.count_if(unsold).alias("units_unsold"),
        F.coalesce(F.sum(F.when(unsold, cents("cost"))), F.lit(0)).alias("_dead_c"),
    )
    best = agg.orderBy(F.desc("_dead_c"), "product_id").limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("_dead_c"), "product_id")).cast("long")
    )
    return ranked.select(
        "rank",
        "product_id",
        "units_stocked",
        "units_unsold",
        dollars(F.col("_dead_c")).alias("dead_stock_value"),
    ).orderBy("rank")


def _sold_days(stock: DataFrame, period: Period | None) -> DataFrame:
    units = received_in(stock, period).where(F.col("sold_at").isNotNull())
    return units.select("product_category", days_to_sell(units).alias("days"))


def days_to_sell_percentiles(stock: DataFrame, period: Period | None) -> DataFrame:
    """Exact interpolated median and 90th percentile days to sell per category."""
    days = _sold_days(stock, period)
    pct = exact_percentiles(days, "days", [0.5, 0.9], by=["product_category"])
    return pct.select(
        "product_category",
        F.col("n").alias("sold_units"),
        rounded_double(F.col("p0"), 1).alias("p50_days"),
        rounded_double(F.col("p1"), 1).alias("p90_days"),
    ).orderBy("product_category")


def days_to_sell_percentiles_approx(
    stock: DataFrame, period: Period | None, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile days to sell per category.

    Each value is an observed day count; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    days = _sold_days(stock, period)
    pct = approx_percentiles(days, "days", [0.5, 0.9], by=["product_category"], accuracy=accuracy)
    return pct.select(
        "product_category",
        F.col("n").alias("sold_units"),
        F.col("p0").cast("long").alias("p50_days"),
        F.col("p1").cast("long").alias("p90_days"),
    ).orderBy("product_category")


# SQL statements (DuckDB) of the inventory reports for calendar 2025.

_DAYS = "date_diff('day', " + sq.utc_date("created_at") + ", " + sq.utc_date("sold_at") + ")"
_RECEIVED_2025 = f"SELECT * FROM inventory_items WHERE {sq.in_year('created_at', 2025)}"

UNIT_DAYS_TO_SELL_SQL = f"""
SELECT id, product_category, created_at, sold_at, CAST({_DAYS} AS BIGINT) AS days_to_sell
FROM inventory_items
"""

SELL_THROUGH_SQL = f"""
WITH t AS (
  SELECT product_category, {sq.month_start('created_at')} AS month_start, id, sold_at,
         {sq.cents('cost')} AS c, CAST({_DAYS} AS HUGEINT) AS d
  FROM ({_RECEIVED_2025})),
g AS (
  SELECT product_category, month_start, count(id) AS total_stocked,
         CAST(count(*) FILTER (WHERE sold_at IS NOT NULL) AS BIGINT) AS units_sold,
         CAST(count(*) FILTER (WHERE sold_at IS NULL) AS BIGINT) AS dead_stock_units,
         sum(CASE WHEN sold_at IS NULL THEN c ELSE 0 END) AS dead,
         count(d) AS n, sum(d) AS s1, sum(d * d) AS s2,
         CAST(min(d) AS BIGINT) AS min_days_to_sell, CAST(max(d) AS BIGINT) AS max_days_to_sell
  FROM t GROUP BY 1, 2)
SELECT product_category, {sq.month_fields('month_start')}, total_stocked, units_sold,
       dead_stock_units, {sq.ratio('units_sold', 'total_stocked', 2, 100)} AS sell_through_rate_pct,
       {sq.dollars('dead')} AS dead_stock_value, {sq.ratio('s1', 'n', 1)} AS avg_days_to_sell,
       min_days_to_sell, max_days_to_sell,
       CASE WHEN n > 1 THEN {sq.rounded(
           'sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE))', 1)} END
         AS stddev_days_to_sell
FROM g ORDER BY dead_stock_value DESC NULLS LAST
"""

_SHIPPED_2025 = f"""
  SELECT ii.product_category, {sq.month_start('oi.created_at')} AS month_start,
         count(oi.id) AS units_sold, sum({sq.cents('ii.cost')}) AS cogs
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
    AND oi.shipped_at IS NOT NULL AND {sq.in_year('oi.created_at', 2025)}
  GROUP BY 1, 2
"""

_RECEIPTS_2025 = f"""
  SELECT product_category, {sq.month_start('created_at')} AS month_start,
         sum({sq.cents('cost')}) AS recv, count(id) AS units_received
  FROM ({_RECEIVED_2025}) GROUP BY 1, 2
"""

MONTHLY_SHIPPED_COGS_SQL = f"""
SELECT product_category, month_start, {sq.month_fields('month_start')}, units_sold,
       {sq.dollars('cogs')} AS cogs
FROM ({_SHIPPED_2025})
"""

MONTHLY_RECEIPTS_SQL = f"""
SELECT product_category, month_start, {sq.dollars('recv')} AS inventory_cost_received,
       units_received
FROM ({_RECEIPTS_2025})
"""

INVENTORY_TURNOVER_SQL = f"""
SELECT s.product_category, {sq.month_fields('s.month_start')}, s.units_sold,
       {sq.dollars('s.cogs')} AS cogs, {sq.dollars('r.recv')} AS inventory_cost_received,
       {sq.ratio('s.cogs', 'r.recv', 3)} AS turnover_approx,
       CASE WHEN r.recv <> 0 THEN {sq.ratio('r.recv * 30', 's.cogs', 1)} END AS days_on_hand_approx
FROM ({_SHIPPED_2025}) s LEFT JOIN ({_RECEIPTS_2025}) r
  ON s.product_category = r.product_category AND s.month_start = r.month_start
ORDER BY s.product_category NULLS FIRST, year, month
"""

AVERAGE_MONTHLY_RECEIPTS_SQL = f"""
SELECT product_category, CAST(sum(recv) AS DOUBLE) / CAST(count(recv) * 100 AS DOUBLE)
         AS inventory_cost
FROM ({_RECEIPTS_2025}) GROUP BY 1
"""

GMROI_SQL = f"""
WITH p AS (
  SELECT ii.product_category, sum({sq.cents('oi.sale_price')}) AS rev,
         sum({sq.cents('ii.cost')}) AS cogs,
         sum({sq.cents('oi.sale_price')} - {sq.cents('ii.cost')}) AS gp
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
    AND {sq.in_year('oi.created_at', 2025)}
  GROUP BY 1),
a AS (SELECT product_category, count(recv) AS months, sum(recv) AS recv
      FROM ({_RECEIPTS_2025}) GROUP BY 1)
SELECT p.product_category, {sq.dollars('p.rev')} AS total_revenue,
       {sq.dollars('p.cogs')} AS total_cogs, {sq.dollars('p.gp')} AS gross_profit,
       {sq.ratio('a.recv', 'a.months * 100', 2)} AS inventory_cost,
       {sq.ratio('p.gp * a.months', 'a.recv', 3)} AS gmroi,
       {sq.ratio('p.gp', 'p.rev', 2, 100)} AS gross_margin_pct
FROM p JOIN a ON p.product_category = a.product_category
ORDER BY gmroi DESC NULLS LAST
"""

CENTER_SELL_THROUGH_SQL = f"""
WITH g AS (
  SELECT dc.id AS center_id, dc.name AS center_name, count(*) AS total_stocked,
         count(*) FILTER (WHERE ii.sold_at IS NOT NULL) AS units_sold,
         sum(CASE WHEN ii.sold_at IS NULL THEN {sq.cents('ii.cost')} ELSE 0 END) AS dead
  FROM ({_RECEIVED_2025}) ii
  LEFT JOIN distribution_centers dc ON ii.product_distribution_center_id = dc.id
  GROUP BY 1, 2)
SELECT center_id, center_name, total_stocked, CAST(units_sold AS BIGINT) AS units_sold,
       {sq.ratio('units_sold', 'total_stocked', 2, 100)} AS sell_through_rate_pct,
       {sq.dollars('coalesce(dead, 0)')} AS dead_stock_value
FROM g
"""

SLOW_MOVING_PRODUCTS_SQL = f"""
WITH g AS (
  SELECT product_id, count(*) AS units_stocked,
         CAST(count(*) FILTER (WHERE sold_at IS NULL) AS BIGINT) AS units_unsold,
         coalesce(sum(CASE WHEN sold_at IS NULL THEN {sq.cents('cost')} END), 0) AS dead
  FROM ({_RECEIVED_2025}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY dead DESC, product_id) AS BIGINT) AS rank,
       product_id, units_stocked, units_unsold, {sq.dollars('dead')} AS dead_stock_value
FROM g ORDER BY dead DESC, product_id LIMIT 100
"""

DAYS_TO_SELL_PERCENTILES_SQL = f"""
SELECT product_category, count(*) AS sold_units,
       {sq.rounded('quantile_cont(d, 0.5)', 1)} AS p50_days,
       {sq.rounded('quantile_cont(d, 0.9)', 1)} AS p90_days
FROM (SELECT product_category, {_DAYS} AS d FROM ({_RECEIVED_2025}) WHERE sold_at IS NOT NULL)
GROUP BY 1
"""
