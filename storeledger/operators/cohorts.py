"""Customers grouped by the month of their first purchase, and who comes back when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import cents, dollars, month_start, rounded_ratio
from storeledger.functions import sqltext as sq
from storeledger.operators.sales import net_sales_lines


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per cohort and month since its first: how many customers bought, and for how much.

    Lines shrink to one row per customer and month first; a customer's cohort is then
    the smallest of those months, so nobody holds more rows than there are months.
    """
    lines = net_sales_lines(sales, None).where("user_id IS NOT NULL AND created_at IS NOT NULL")
    months = lines.groupBy("user_id", month_start(lines, "created_at").alias("_month")).agg(
        F.sum(cents("sale_price")).alias("_cents")
    )
    first = F.min("_month").over(Window.partitionBy("user_id"))
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    groups = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("long").alias("months_since_first"))
        .agg(F.count("*").alias("active_customers"), F.sum("_cents").alias("_cents"))
    )
    # All of a cohort bought in its first month: that row holds the cohort's size.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers")))
    return groups.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        "active_customers",
        rounded_ratio(F.col("active_customers"), F.col("cohort_size"), 2, 100).alias("retention_pct"),
        dollars(F.col("_cents")).alias("revenue"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT user_id, {sq.month_start('created_at')} AS m, {sq.cents('sale_price')} AS c
           FROM order_items WHERE {sq.NET} AND user_id IS NOT NULL AND created_at IS NOT NULL),
f AS (SELECT user_id, min(m) AS cohort_month FROM l GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS BIGINT) AS months_since_first,
             count(DISTINCT user_id) AS active_customers, sum(c) AS c
      FROM l JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, months_since_first, cohort_size, active_customers,
       {sq.ratio('active_customers', 'cohort_size', 2, 100)} AS retention_pct, {sq.dollars('c')} AS revenue
FROM g JOIN s USING (cohort_month)
"""
