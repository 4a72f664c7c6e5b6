"""Profitability reports over costed order lines.

All money is summed exactly in cents (``functions.money``) and every ratio is
rounded half away from zero on the exact value. Reports group on
``(product_category, month_start)`` and derive ``year``, ``month`` and
``month_name`` from the date afterwards. A NULL category is a group of its
own.

Formula quirks kept on purpose, because they define the reports:

* ``monthly_margin.total_order`` counts lines, while ``markup.order_count``
  counts distinct orders and so cannot be summed across categories.
* ``monthly_margin`` takes ``sum(price) - sum(cost)``; the others take
  ``sum(price - cost)``. They differ when one side of a line is NULL.
* A zero-revenue group gets a NULL margin instead of failing the job.
* ``return_adjusted_margin`` subtracts returned revenue from a total that
  already excludes it, so a month with only returns divides two negatives
  and shows a positive margin; its "delivered" lines include unshipped ones.
* ``markup`` alone has no period filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import (
    Period,
    cents,
    dollars,
    month_fields,
    month_start,
    rounded_ratio,
    utc_clock,
)
from storeledger.functions import sqltext as sq
from storeledger.operators.sales import (
    KEPT_EXCLUDED,
    LUXURY_TIER,
    NET_EXCLUDED,
    PRICE_TIERS,
    RETURNED,
    costed_sales_lines,
    kept_sales_lines,
    net_sales_lines,
    price_tier,
)

MONTH_KEY = ["product_category", "year", "month", "month_name"]
# Stands in summed lines for every status that counts as a sale.
SOLD = "Sold"


def priced(lines: DataFrame) -> DataFrame:
    """Adds ``price_c`` and ``cost_c``: sale price and unit cost in cents."""
    return lines.withColumns({"price_c": cents("sale_price"), "cost_c": cents("cost")})


def costed_lines(
    sales: DataFrame,
    stock: DataFrame | None,
    period: Period | None,
    excluded=NET_EXCLUDED,
    unit_columns=("product_category", "cost"),
    shipped_only: bool = False,
    costed: DataFrame | None = None,
) -> DataFrame:
    """Sales lines of ``period`` joined to their units and priced in cents.

    ``costed`` may hold lines already joined to their units (for example a
    table written once by a workload run and shared by all its reports), or
    such lines added up by ``summed_lines``; the status and period filters
    then apply to it and no join is planned.
    """
    if costed is not None:
        lines = net_sales_lines(costed, period, excluded, shipped_only)
        return lines if "price_c" in lines.columns else priced(lines)
    lines = net_sales_lines(sales, period, excluded, shipped_only)
    return priced(costed_sales_lines(lines, stock, unit_columns))


def costed_net(
    sales: DataFrame,
    stock: DataFrame | None,
    period: Period | None,
    unit_columns=("product_category", "cost"),
    costed: DataFrame | None = None,
) -> DataFrame:
    """Net lines of ``period``, costed and priced in cents."""
    return costed_lines(sales, stock, period, NET_EXCLUDED, unit_columns, costed=costed)


def costed_kept_lines(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """All non-cancelled lines of all time with their unit's category and cost.

    Every margin and inventory report filters this further, so a run can
    join order lines to stock once, write the result, and pass it to each
    report as ``costed``.
    """
    lines = kept_sales_lines(sales, None).select(
        "id", "order_id", "user_id", "product_id", "status", "created_at", "shipped_at",
        "sale_price", "inventory_item_id",
    )
    return costed_sales_lines(lines, stock).drop("inventory_item_id")


def _by_category_month(lines: DataFrame, *extra: str | Column):
    return lines.groupBy(
        "product_category", month_start(lines, "created_at").alias("month_start"), *extra
    )


def summed_lines(costed: DataFrame, period: Period | None = None) -> DataFrame:
    """``costed_kept_lines`` of ``period`` added up to few rows, for reports to take as ``costed``.

    A row stands for all lines of a category and order month that the reports
    treat alike: returned or not, shipped or not, in one price tier, with or
    without a price, below cost or not. Its ``price_c`` and ``cost_c`` are the
    lines' sums, so their difference and comparison hold for the lines too.
    Reports over it must cover whole months and use the default price tiers.
    It can't tell distinct orders, so ``markup`` needs the lines themselves.
    """
    lines = priced(kept_sales_lines(costed, period))
    price, cost = F.col("price_c"), F.col("cost_c")
    groups = _by_category_month(
        lines,
        F.when(F.col("status") == RETURNED, RETURNED).otherwise(SOLD).alias("status"),
        F.col("shipped_at").isNull().alias("_unshipped"),
        price_tier(price).alias("_tier"),
        price.isNull().alias("_unpriced"),
        (price < cost).alias("_below_cost"),
    )
    return groups.agg(
        F.min("created_at").alias("created_at"),
        F.min("shipped_at").alias("shipped_at"),
        F.sum(price).alias("price_c"),
        F.sum(cost).alias("cost_c"),
        F.count("id").alias("_ids"),
        F.count(F.lit(1)).alias("_lines"),
    ).drop("month_start", "_unshipped", "_unpriced", "_below_cost")


def count_ids(lines: DataFrame) -> Column:
    """Counts line ids; rows of ``summed_lines`` bring their own numbers."""
    return F.sum("_ids") if "_ids" in lines.columns else F.count("id")


def _sum_when(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def monthly_margin_sums(lines: DataFrame) -> DataFrame:
    """Line count and cents sums per category and month of costed lines."""
    return _by_category_month(lines).agg(
        count_ids(lines).alias("total_order"),
        F.sum("price_c").alias("_rev"),
        F.sum("cost_c").alias("_cogs"),
    )


def monthly_margin_columns(sums: DataFrame) -> DataFrame:
    """The monthly margin report's columns from ``monthly_margin_sums``."""
    profit = F.col("_rev") - F.col("_cogs")
    return sums.select(
        "product_category",
        *month_fields(),
        "total_order",
        dollars(F.col("_rev")).alias("revenue"),
        dollars(F.col("_cogs")).alias("COGS"),
        dollars(profit).alias("profit"),
        rounded_ratio(profit, F.col("_rev"), 2, 100).alias("profit_margin"),
    )


def monthly_margin(
    sales: DataFrame, stock: DataFrame, period: Period | None, costed: DataFrame | None = None
) -> DataFrame:
    """Revenue, COGS, profit and margin per category and order month.

    ``total_order`` counts line ids. Sorted by year, month, category.
    """
    sums = monthly_margin_sums(costed_net(sales, stock, period, costed=costed))
    return monthly_margin_columns(sums).orderBy("year", "month", "product_category")


def return_adjusted_margin(
    sales: DataFrame, stock: DataFrame, period: Period | None, costed: DataFrame | None = None
) -> DataFrame:
    """Delivered against returned revenue and cost, and a return-charged margin.

    Lines are all costed lines except ``Cancelled``. The margin is
    ``100 * (delivered profit - returned cost) / (delivered revenue -
    returned revenue)``. Sorted by year, month, category.
    """
    lines = costed_lines(sales, stock, period, KEPT_EXCLUDED, costed=costed)
    lines = lines.withColumn("_line_profit", F.col("price_c") - F.col("cost_c"))
    returned = F.col("status") == RETURNED
    kept = F.col("status") != RETURNED
    agg = _by_category_month(lines).agg(
        _sum_when(kept, "price_c").alias("_dr"),
        _sum_when(kept, "cost_c").alias("_dc"),
        _sum_when(returned, "price_c").alias("_rr"),
        _sum_when(returned, "cost_c").alias("_rc"),
        _sum_when(kept, "_line_profit").alias("_dp"),
    )
    return agg.select(
        "product_category",
        *month_fields(),
        dollars(F.col("_dr")).alias("delivered_revenue"),
        dollars(F.col("_dc")).alias("delivered_cogs"),
        dollars(F.col("_rr")).alias("returned_revenue"),
        dollars(F.col("_rc")).alias("returned_cogs"),
        rounded_ratio(
            F.col("_dp") - F.col("_rc"), F.col("_dr") - F.col("_rr"), 2, 100
        ).alias("return_adjusted_gross_margin_pct"),
    ).orderBy("year", "month", "product_category")


def price_tier_margin(
    sales: DataFrame,
    stock: DataFrame,
    period: Period | None,
    costed: DataFrame | None = None,
    tiers: Sequence[tuple[float, str]] = PRICE_TIERS,
    top: str = LUXURY_TIER,
) -> DataFrame:
    """Units, revenue, gross profit and margin per price tier, category, month.

    Sorted by margin, largest first; ties by category, month and tier.
    """
    lines = costed_net(sales, stock, period, costed=costed)
    tier = F.col("_tier") if "_tier" in lines.columns else price_tier(F.col("price_c"), tiers, top)
    lines = lines.withColumn("price_tier", tier)
    agg = _by_category_month(lines, "price_tier").agg(
        count_ids(lines).alias("units_sold"),
        F.sum("price_c").alias("_rev"),
        F.sum(F.col("price_c") - F.col("cost_c")).alias("_gp"),
    )
    return agg.select(
        "product_category",
        *month_fields(),
        "price_tier",
        "units_sold",
        dollars(F.col("_rev")).alias("total_revenue"),
        dollars(F.col("_gp")).alias("gross_profit"),
        rounded_ratio(F.col("_gp"), F.col("_rev"), 2, 100).alias("gross_margin_pct"),
    ).orderBy(
        F.desc("gross_margin_pct"), "product_category", "year", "month", "price_tier"
    )


def markup(
    sales: DataFrame,
    stock: DataFrame,
    period: Period | None = None,
    costed: DataFrame | None = None,
) -> DataFrame:
    """Orders, lines, revenue, cost, profit, margin and markup on cost.

    Runs over all time unless a period is given. ``order_count`` is an exact
    distinct count of orders. Sorted by gross profit, largest first.
    """
    lines = costed_net(sales, stock, period, costed=costed)
    agg = _by_category_month(lines).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("id").alias("line_items"),
        F.sum("price_c").alias("_rev"),
        F.sum("cost_c").alias("_cogs"),
        F.sum(F.col("price_c") - F.col("cost_c")).alias("_gp"),
    )
    gp = F.col("_gp")
    return agg.select(
        "product_category",
        *month_fields(),
        "order_count",
        "line_items",
        dollars(F.col("_rev")).alias("total_revenue"),
        dollars(F.col("_cogs")).alias("total_cogs"),
        dollars(gp).alias("gross_profit"),
        rounded_ratio(gp, F.col("_rev"), 2, 100).alias("gross_margin_pct"),
        rounded_ratio(gp, F.col("_cogs"), 2, 100).alias("markup_pct"),
    ).orderBy(F.desc("gross_profit"), "product_category", "year", "month")


def below_cost_sales(
    sales: DataFrame, stock: DataFrame, period: Period | None, costed: DataFrame | None = None
) -> DataFrame:
    """Count and total loss of lines sold strictly below unit cost.

    Sorted by total loss, worst (most negative) first.
    """
    lines = costed_net(sales, stock, period, costed=costed).where(F.col("price_c") < F.col("cost_c"))
    count = F.sum("_lines") if "_lines" in lines.columns else F.count(F.lit(1))
    agg = _by_category_month(lines).agg(
        count.alias("units_sold_below_cost"),
        F.sum(F.col("price_c") - F.col("cost_c")).alias("_loss"),
    )
    return agg.select(
        "product_category",
        *month_fields(),
        "units_sold_below_cost",
        dollars(F.col("_loss")).alias("total_loss"),
    ).orderBy("total_loss", "product_category", "year", "month")


def category_profit_cents(
    sales: DataFrame, stock: DataFrame, period: Period | None, costed: DataFrame | None = None
) -> DataFrame:
    """Per category: ``revenue_c``, ``cogs_c`` and ``profit_c`` in cents."""
    lines = costed_net(sales, stock, period, costed=costed)
    return lines.groupBy("product_category").agg(
        F.sum("price_c").alias("revenue_c"),
        F.sum("cost_c").alias("cogs_c"),
        F.sum(F.col("price_c") - F.col("cost_c")).alias("profit_c"),
    )


def category_profit(sales: DataFrame, stock: DataFrame, period: Period | None) -> DataFrame:
    """Unrounded revenue, COGS and gross profit of costed net lines per category."""
    return category_profit_cents(sales, stock, period).select(
        "product_category",
        dollars(F.col("revenue_c")).alias("total_revenue"),
        dollars(F.col("cogs_c")).alias("total_cogs"),
        dollars(F.col("profit_c")).alias("gross_profit"),
    )


def brand_margin(sales: DataFrame, stock: DataFrame, period: Period | None = None) -> DataFrame:
    """Units, revenue, cost, profit and margin per product brand and order year."""
    lines = costed_net(sales, stock, period, ("product_brand", "cost"))
    year = F.year(utc_clock(lines, "created_at")).cast("long").alias("year")
    agg = lines.groupBy("product_brand", year).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price_c").alias("_rev"),
        F.sum("cost_c").alias("_cogs"),
        F.sum(F.col("price_c") - F.col("cost_c")).alias("_gp"),
    )
    return agg.select(
        "product_brand",
        "year",
        "units",
        dollars(F.col("_rev")).alias("total_revenue"),
        dollars(F.col("_cogs")).alias("total_cogs"),
        dollars(F.col("_gp")).alias("gross_profit"),
        rounded_ratio(F.col("_gp"), F.col("_rev"), 2, 100).alias("gross_margin_pct"),
    ).orderBy(F.desc("gross_profit"), "product_brand", "year")


def department_monthly_margin(
    sales: DataFrame, stock: DataFrame, period: Period | None
) -> DataFrame:
    """Monthly margin per product department (from the stock unit) and category.

    The monthly margin report one level finer: the stock table always
    names a department (``Women`` or ``Men``), so the split is complete.
    Sorted by year, month, department and category.
    """
    lines = costed_net(sales, stock, period, ("product_department", "product_category", "cost"))
    agg = _by_category_month(lines, "product_department").agg(
        F.count("id").alias("total_order"),
        F.sum("price_c").alias("_rev"),
        F.sum("cost_c").alias("_cogs"),
    )
    profit = F.col("_rev") - F.col("_cogs")
    return agg.select(
        "product_department",
        "product_category",
        *month_fields(),
        "total_order",
        dollars(F.col("_rev")).alias("revenue"),
        dollars(F.col("_cogs")).alias("COGS"),
        dollars(profit).alias("profit"),
        rounded_ratio(profit, F.col("_rev"), 2, 100).alias("profit_margin"),
    ).orderBy("year", "month", "product_department", "product_category")


def below_cost_products(sales: DataFrame, stock: DataFrame, period: Period | None) -> DataFrame:
    """Per product of the order line: units sold below cost and total loss."""
    lines = costed_net(sales, stock, period).where(F.col("price_c") < F.col("cost_c"))
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units_below_cost"),
        F.sum(F.col("price_c") - F.col("cost_c")).alias("_loss"),
    )
    return agg.select(
        "product_id", "units_below_cost", dollars(F.col("_loss")).alias("total_loss")
    ).orderBy("total_loss", "product_id")


def return_rate_sums(lines: DataFrame) -> DataFrame:
    """Kept and returned line counts and cents per category and month."""
    returned = F.col("status") == RETURNED
    return _by_category_month(lines).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(returned).alias("returned_lines"),
        _sum_when(returned, "price_c").alias("_rr"),
        F.sum("price_c").alias("_rev"),
    )


def return_rate_columns(sums: DataFrame) -> DataFrame:
    return sums.select(
        "product_category",
        F.year("month_start").cast("long").alias("year"),
        F.month("month_start").cast("long").alias("month"),
        "lines",
        "returned_lines",
        rounded_ratio(F.col("returned_lines"), F.col("lines"), 2, 100).alias("return_rate_pct"),
        rounded_ratio(F.col("_rr"), F.col("_rev"), 2, 100).alias("returned_revenue_pct"),
    )


def return_rate_by_category_month(
    sales: DataFrame, stock: DataFrame, period: Period | None
) -> DataFrame:
    """Share of kept lines, and of their revenue, that came back as returns."""
    lines = costed_lines(sales, stock, period, KEPT_EXCLUDED)
    return return_rate_columns(return_rate_sums(lines)).orderBy("year", "month", "product_category")


def category_revenue_growth(
    sales: DataFrame, stock: DataFrame, period: Period | None = None
) -> DataFrame:
    """Monthly net revenue per category against the previous calendar month.

    ``prev_revenue`` is NULL when the category had no row for the month just
    before (a gap is not bridged). The window runs over the aggregated rows,
    one per category and month.
    """
    lines = costed_net(sales, stock, period)
    monthly = _by_category_month(lines).agg(F.sum("price_c").alias("_rev"))
    in_order = Window.partitionBy("product_category").orderBy("month_start")
    adjacent = F.add_months(F.lag("month_start").over(in_order), 1) == F.col("month_start")
    joined = monthly.withColumn("_prev", F.when(adjacent, F.lag("_rev").over(in_order)))
    return joined.select(
        "product_category",
        "month_start",
        dollars(F.col("_rev")).alias("revenue"),
        dollars(F.col("_prev")).alias("prev_revenue"),
        rounded_ratio(F.col("_rev") - F.col("_prev"), F.col("_prev"), 2, 100).alias("growth_pct"),
    ).orderBy("product_category", "month_start")


def order_count_approx(
    sales: DataFrame, stock: DataFrame, period: Period | None = None, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct orders per category and month (HyperLogLog++).

    The sketch keeps a fixed-size buffer per group, so it needs no shuffle
    of order ids; the estimate is capped at the exact line count.
    """
    lines = costed_net(sales, stock, period)
    agg = _by_category_month(lines).agg(
        F.count("id").alias("line_items"),
        F.approx_count_distinct("order_id", rsd).alias("_approx"),
    )
    return agg.select(
        "product_category",
        F.year("month_start").cast("long").alias("year"),
        F.month("month_start").cast("long").alias("month"),
        "line_items",
        F.least(F.col("_approx"), F.col("line_items")).alias("order_count_approx"),
    ).orderBy("year", "month", "product_category")


# SQL statements (DuckDB) of the margin reports for calendar 2025.

def costed_sql(year: int = 2025, lines: str = "order_items") -> str:
    """Costed net lines of a calendar year with cents and month start."""
    return f"""
  SELECT oi.*, ii.product_category, ii.product_brand, ii.cost,
         {sq.cents('oi.sale_price')} AS p, {sq.cents('ii.cost')} AS c,
         {sq.month_start('oi.created_at')} AS month_start
  FROM {lines} oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
    AND {sq.in_year('oi.created_at', year)}
"""


_COSTED_2025 = costed_sql(2025)


def monthly_margin_sql(year: int = 2025, lines: str = "order_items") -> str:
    return f"""
WITH g AS (
  SELECT product_category, month_start, count(id) AS total_order,
         sum(p) AS rev, sum(c) AS cogs
  FROM ({costed_sql(year, lines)}) GROUP BY 1, 2)
SELECT product_category, {sq.month_fields('month_start')}, total_order,
       {sq.dollars('rev')} AS revenue, {sq.dollars('cogs')} AS "COGS",
       {sq.dollars('rev - cogs')} AS profit,
       {sq.ratio('rev - cogs', 'rev', 2, 100)} AS profit_margin
FROM g ORDER BY year, month, product_category NULLS FIRST
"""


MONTHLY_MARGIN_SQL = monthly_margin_sql(2025)

RETURN_ADJUSTED_MARGIN_SQL = f"""
WITH t AS (
  SELECT ii.product_category, oi.status, {sq.month_start('oi.created_at')} AS month_start,
         {sq.cents('oi.sale_price')} AS p, {sq.cents('ii.cost')} AS c
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status <> 'Cancelled'
    AND {sq.in_year('oi.created_at', 2025)}),
g AS (
  SELECT product_category, month_start,
         sum(CASE WHEN status <> 'Returned' THEN p ELSE 0 END) AS dr,
         sum(CASE WHEN status <> 'Returned' THEN c ELSE 0 END) AS dc,
         sum(CASE WHEN status = 'Returned' THEN p ELSE 0 END) AS rr,
         sum(CASE WHEN status = 'Returned' THEN c ELSE 0 END) AS rc,
         sum(CASE WHEN status <> 'Returned' THEN p - c ELSE 0 END) AS dp
  FROM t GROUP BY 1, 2)
SELECT product_category, {sq.month_fields('month_start')},
       {sq.dollars('dr')} AS delivered_revenue, {sq.dollars('dc')} AS delivered_cogs,
       {sq.dollars('rr')} AS returned_revenue, {sq.dollars('rc')} AS returned_cogs,
       {sq.ratio('dp - rc', 'dr - rr', 2, 100)} AS return_adjusted_gross_margin_pct
FROM g ORDER BY year, month, product_category NULLS FIRST
"""

PRICE_TIER_MARGIN_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN p < 2000 THEN 'Budget (<$20)' WHEN p < 5000 THEN 'Mid ($20-$49)'
                 WHEN p < 10000 THEN 'Premium ($50-$99)' ELSE 'Luxury ($100+)' END AS price_tier
  FROM ({_COSTED_2025})),
g AS (
  SELECT product_category, month_start, price_tier, count(id) AS units_sold,
         sum(p) AS rev, sum(p - c) AS gp
  FROM t GROUP BY 1, 2, 3)
SELECT product_category, {sq.month_fields('month_start')}, price_tier, units_sold,
       {sq.dollars('rev')} AS total_revenue, {sq.dollars('gp')} AS gross_profit,
       {sq.ratio('gp', 'rev', 2, 100)} AS gross_margin_pct
FROM g ORDER BY gross_margin_pct DESC NULLS LAST
"""

MARKUP_SQL = f"""
WITH t AS (
  SELECT oi.id, oi.order_id, ii.product_category,
         {sq.month_start('oi.created_at')} AS month_start,
         {sq.cents('oi.sale_price')} AS p, {sq.cents('ii.cost')} AS c
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')),
g AS (
  SELECT product_category, month_start, count(DISTINCT order_id) AS order_count,
         count(id) AS line_items, sum(p) AS rev, sum(c) AS cogs, sum(p - c) AS gp
  FROM t GROUP BY 1, 2)
SELECT product_category, {sq.month_fields('month_start')}, order_count, line_items,
       {sq.dollars('rev')} AS total_revenue, {sq.dollars('cogs')} AS total_cogs,
       {sq.dollars('gp')} AS gross_profit,
       {sq.ratio('gp', 'rev', 2, 100)} AS gross_margin_pct,
       {sq.ratio('gp', 'cogs', 2, 100)} AS markup_pct
FROM g ORDER BY gross_profit DESC NULLS LAST
"""

BELOW_COST_SALES_SQL = f"""
WITH g AS (
  SELECT product_category, month_start, count(*) AS units_sold_below_cost,
         sum(p - c) AS loss
  FROM ({_COSTED_2025}) WHERE p < c GROUP BY 1, 2)
SELECT product_category, {sq.month_fields('month_start')}, units_sold_below_cost,
       {sq.dollars('loss')} AS total_loss
FROM g ORDER BY total_loss
"""

CATEGORY_PROFIT_SQL = f"""
SELECT product_category, {sq.dollars('sum(p)')} AS total_revenue,
       {sq.dollars('sum(c)')} AS total_cogs, {sq.dollars('sum(p - c)')} AS gross_profit
FROM ({_COSTED_2025}) GROUP BY 1
"""

BRAND_MARGIN_SQL = f"""
WITH g AS (
  SELECT ii.product_brand, CAST(year({sq.utc('oi.created_at')}) AS BIGINT) AS year,
         count(*) AS units, sum({sq.cents('oi.sale_price')}) AS rev,
         sum({sq.cents('ii.cost')}) AS cogs,
         sum({sq.cents('oi.sale_price')} - {sq.cents('ii.cost')}) AS gp
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
  GROUP BY 1, 2)
SELECT product_brand, year, units, {sq.dollars('rev')} AS total_revenue,
       {sq.dollars('cogs')} AS total_cogs, {sq.dollars('gp')} AS gross_profit,
       {sq.ratio('gp', 'rev', 2, 100)} AS gross_margin_pct
FROM g
"""

BELOW_COST_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS units_below_cost, {sq.dollars('sum(p - c)')} AS total_loss
FROM ({_COSTED_2025}) WHERE p < c GROUP BY 1
"""

RETURN_RATE_BY_CATEGORY_MONTH_SQL = f"""
WITH g AS (
  SELECT ii.product_category, {sq.month_start('oi.created_at')} AS month_start,
         count(*) AS lines, count(*) FILTER (WHERE oi.status = 'Returned') AS returned_lines,
         sum(CASE WHEN oi.status = 'Returned' THEN {sq.cents('oi.sale_price')} ELSE 0 END) AS rr,
         sum({sq.cents('oi.sale_price')}) AS rev
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status <> 'Cancelled'
    AND {sq.in_year('oi.created_at', 2025)}
  GROUP BY 1, 2)
SELECT product_category, CAST(year(month_start) AS BIGINT) AS year,
       CAST(month(month_start) AS BIGINT) AS month, lines, returned_lines,
       {sq.ratio('returned_lines', 'lines', 2, 100)} AS return_rate_pct,
       {sq.ratio('rr', 'rev', 2, 100)} AS returned_revenue_pct
FROM g
"""

CATEGORY_REVENUE_GROWTH_SQL = f"""
WITH m AS (
  SELECT ii.product_category, {sq.month_start('oi.created_at')} AS month_start,
         sum({sq.cents('oi.sale_price')}) AS rev
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
  GROUP BY 1, 2)
SELECT a.product_category, a.month_start, {sq.dollars('a.rev')} AS revenue,
       {sq.dollars('b.rev')} AS prev_revenue,
       {sq.ratio('a.rev - b.rev', 'b.rev', 2, 100)} AS growth_pct
FROM m a LEFT JOIN m b
  ON a.product_category IS NOT DISTINCT FROM b.product_category
 AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
"""

DEPARTMENT_MONTHLY_MARGIN_SQL = f"""
WITH g AS (
  SELECT ii.product_department, ii.product_category,
         {sq.month_start('oi.created_at')} AS month_start, count(oi.id) AS total_order,
         sum({sq.cents('oi.sale_price')}) AS rev, sum({sq.cents('ii.cost')}) AS cogs
  FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
  WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
    AND {sq.in_year('oi.created_at', 2025)}
  GROUP BY 1, 2, 3)
SELECT product_department, product_category, {sq.month_fields('month_start')}, total_order,
       {sq.dollars('rev')} AS revenue, {sq.dollars('cogs')} AS "COGS",
       {sq.dollars('rev - cogs')} AS profit,
       {sq.ratio('rev - cogs', 'rev', 2, 100)} AS profit_margin
FROM g
"""
