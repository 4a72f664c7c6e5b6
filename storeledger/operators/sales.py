"""Which order lines count as sales, and their stock cost.

A *net* line has a status other than exactly ``Cancelled`` or ``Returned``.
Status text is compared as stored: ``cancelled`` or ``Returned `` (with a
space) counts as a sale and a NULL status never does. A *kept* line excludes
only ``Cancelled``; the return-adjusted margin needs the returns.

A line is *costed* by pairing it with every stock unit whose ``id`` equals its
``inventory_item_id``. Lines without a unit drop out of every costed report,
and a stock row stored twice pairs twice, exactly as an SQL inner join does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import Period, cents, in_period
from storeledger.functions import sqltext as sq

NET_EXCLUDED: tuple[str, ...] = ("Cancelled", "Returned")
KEPT_EXCLUDED: tuple[str, ...] = ("Cancelled",)
RETURNED = "Returned"

# Price tiers: (upper bound in dollars, exclusive; label). A price at a bound
# starts the next tier; prices at or above the last bound, and NULL prices,
# get LUXURY_TIER.
PRICE_TIERS: tuple[tuple[float, str], ...] = (
    (20.0, "Budget (<$20)"),
    (50.0, "Mid ($20-$49)"),
    (100.0, "Premium ($50-$99)"),
)
LUXURY_TIER = "Luxury ($100+)"


def sale_status_filter(excluded: Sequence[str] = NET_EXCLUDED):
    """Status present and not exactly one of ``excluded``."""
    status = F.col("status")
    return status.isNotNull() & ~status.isin(*excluded)


def net_sales_lines(
    sales: DataFrame,
    period: Period | None,
    excluded_statuses: Sequence[str] = NET_EXCLUDED,
    shipped_only: bool = False,
) -> DataFrame:
    """Order lines that count as sales in ``period`` (all time for None).

    Every column is kept and copies stay separate rows. With a period, a
    NULL ``created_at`` never passes; with ``shipped_only`` the line must
    have a ``shipped_at``.
    """
    cond = sale_status_filter(excluded_statuses) & in_period(sales, "created_at", period)
    if shipped_only:
        cond = cond & F.col("shipped_at").isNotNull()
    return sales.where(cond)


def kept_sales_lines(sales: DataFrame, period: Period | None) -> DataFrame:
    """Lines that were not cancelled, returns included."""
    return net_sales_lines(sales, period, KEPT_EXCLUDED)


def costed_sales_lines(
    lines: DataFrame,
    stock: DataFrame,
    unit_columns: Sequence[str] = ("product_category", "cost"),
) -> DataFrame:
    """``lines`` inner-joined to their stock units, adding ``unit_columns``.

    Both sides grow with the business, so no side is broadcast by force:
    Spark shuffles both on the unit id, or broadcasts at run time when
    adaptive execution measures one side as small. The join key is a unit id,
    never a product, so the best-selling product does not skew it. Only the
    key and ``unit_columns`` are read from the stock table.
    """
    units = stock.select(F.col("id").alias("_unit_id"), *unit_columns)
    joined = lines.join(units, lines["inventory_item_id"] == units["_unit_id"], "inner")
    return joined.drop("_unit_id")


def price_tier(price_cents, tiers: Sequence[tuple[float, str]] = PRICE_TIERS, top: str = LUXURY_TIER):
    """Tier label of a price in cents; NULL falls through to the ``top`` tier.

    ``tiers`` are upper bounds in dollars with their labels, the lowest first.
    """
    expr = None
    for bound, label in tiers:
        cond = price_cents < int(round(bound * 100))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(top) if expr is None else expr.otherwise(top)


def assign_price_tier(
    lines: DataFrame, tiers: Sequence[tuple[float, str]] = PRICE_TIERS, top: str = LUXURY_TIER
) -> DataFrame:
    """Every line with its ``price_tier``."""
    return lines.withColumn("price_tier", price_tier(cents("sale_price"), tiers, top))


COSTED_COLUMNS = [
    "id", "order_id", "user_id", "status", "created_at", "shipped_at",
    "sale_price", "product_category", "cost",
]

NET_SALES_LINES_SQL = f"""
SELECT * FROM order_items
WHERE {sq.NET} AND {sq.in_year('created_at', 2025)}
"""

COSTED_SALES_LINES_SQL = f"""
SELECT oi.id, oi.order_id, oi.user_id, oi.status, oi.created_at, oi.shipped_at,
       oi.sale_price, ii.product_category, ii.cost
FROM order_items oi JOIN inventory_items ii ON oi.inventory_item_id = ii.id
WHERE {sq.NET.replace('status', 'oi.status')} AND {sq.in_year('oi.created_at', 2025)}
"""

ASSIGN_PRICE_TIER_SQL = """
SELECT id, sale_price,
       CASE WHEN round(sale_price * 100) < 2000 THEN 'Budget (<$20)'
            WHEN round(sale_price * 100) < 5000 THEN 'Mid ($20-$49)'
            WHEN round(sale_price * 100) < 10000 THEN 'Premium ($50-$99)'
            ELSE 'Luxury ($100+)' END AS price_tier
FROM order_items
"""
