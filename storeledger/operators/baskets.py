"""Which products customers buy in the same order, and how strongly they go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import Period
from storeledger.functions import sqltext as sq
from storeledger.operators.sales import net_sales_lines


def order_products(sales: DataFrame, period: Period | None = None) -> DataFrame:
    """One row per order and product with at least one net line; lines without an
    ``order_id`` drop."""
    lines = net_sales_lines(sales, period).where(F.col("order_id").isNotNull())
    return lines.select("order_id", "product_id").distinct()


def products_bought_together(sales: DataFrame, period: Period | None = None) -> DataFrame:
    """Every pair of products that an order contains together.

    ``orders_together``, ``orders_a`` and ``orders_b`` count orders; ``lift`` is how
    many times more often the pair occurs than if both sold independently, over all
    orders with a net line. Pairs are formed inside each order, so the work grows
    with the orders, and are counted before they are shuffled: a best seller costs
    one row per task and partner, not one per order.
    """
    baskets = order_products(sales, period)
    other = baskets.select(F.col("order_id").alias("_order"), F.col("product_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, (F.col("order_id") == F.col("_order")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("_n"))
    orders_a = orders.select(F.col("product_id").alias("product_a"), F.col("_n").alias("orders_a"))
    orders_b = orders.select(F.col("product_id").alias("product_b"), F.col("_n").alias("orders_b"))
    # All orders are one number: a scalar subquery, not a join.
    everything = baskets.select("order_id").distinct().agg(F.count("*")).scalar()
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_together").cast("double") * everything / expected
    return (
        pairs.join(orders_a, "product_a")
        .join(orders_b, "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE {sq.NET} AND order_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together * (SELECT count(DISTINCT order_id) FROM b) AS DOUBLE)
       / CAST(a.n * b.n AS DOUBLE) AS lift
FROM t JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b
"""
