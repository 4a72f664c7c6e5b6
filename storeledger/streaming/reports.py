"""Reports kept current as order lines and stock rows arrive.

No stream sets a watermark: these reports must keep every late
row, and their state is bounded by calendar and category (or, for customers,
by the customer base), not by the number of rows. Streams of order lines
join the static stock table per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import Period, cents, dollars, month_start, utc_date
from storeledger.functions import sqltext as sq
from storeledger.operators.inventory import received_in, sell_through_columns, sell_through_sums
from storeledger.operators.margin import (
    costed_lines,
    costed_net,
    monthly_margin_columns,
    monthly_margin_sums,
    return_rate_columns,
    return_rate_sums,
)
from storeledger.operators.sales import KEPT_EXCLUDED
from storeledger.operators.rfm import metrics_columns
from storeledger.operators.sales import net_sales_lines
from storeledger.plans import writes
from storeledger.plans.jobs import AS_OF, REPORT_PERIOD
from storeledger.sources import read_table, stream_table
from storeledger.streaming.runner import StreamPaths, complete_to_table, run_available


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inventory_items")


def monthly_margin_stream(
    spark: SparkSession, landing: str, stock: DataFrame, period: Period, paths: StreamPaths
) -> DataFrame:
    lines = stream_table(spark, landing, "order_items")
    sums = monthly_margin_sums(costed_net(lines, stock, period))
    table = paths.table("monthly_margin")
    complete_to_table(sums, monthly_margin_columns, paths.checkpoint(), table)
    return spark.read.parquet(table).orderBy("year", "month", "product_category")


def stream_monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly margin report for 2025, maintained from the order-line stream."""
    paths = StreamPaths(spark, "stream_monthly_margin", folder)
    return monthly_margin_stream(spark, folder, _stock(spark, folder), REPORT_PERIOD, paths)


def return_rate_stream(
    spark: SparkSession, landing: str, stock: DataFrame, period: Period, paths: StreamPaths
) -> DataFrame:
    """Return rates per category and month, kept current from the line stream.

    The state is four counters per category and month; each micro-batch
    rewrites the small result table with every group.
    """
    lines = stream_table(spark, landing, "order_items")
    sums = return_rate_sums(costed_lines(lines, stock, period, KEPT_EXCLUDED))
    table = paths.table("return_rate_by_category_month")
    complete_to_table(sums, return_rate_columns, paths.checkpoint(), table)
    return spark.read.parquet(table).orderBy("year", "month", "product_category")


def stream_return_rate_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """The 2025 return-rate report per category and month, from the line stream."""
    paths = StreamPaths(spark, "stream_return_rate_by_category_month", folder)
    return return_rate_stream(spark, folder, _stock(spark, folder), REPORT_PERIOD, paths)


def daily_net_revenue_stream(
    spark: SparkSession, landing: str, stock: DataFrame, paths: StreamPaths
) -> DataFrame:
    lines = stream_table(spark, landing, "order_items")
    costed = costed_net(lines, stock, None).where(F.col("created_at").isNotNull())
    sums = costed.groupBy(F.window("created_at", "1 day").alias("w"), "product_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price_c").alias("_rev")
    )

    def finish(batch: DataFrame) -> DataFrame:
        day = batch.select("*", F.col("w.start").alias("_start"))
        return day.select(
            utc_date(day, "_start").alias("day"),
            "product_category",
            "lines",
            dollars(F.col("_rev")).alias("revenue"),
        )

    table = paths.table("daily_net_revenue")
    complete_to_table(sums, finish, paths.checkpoint(), table)
    return spark.read.parquet(table).orderBy("day", "product_category")


def stream_daily_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net lines and revenue per category in one-day event-time windows."""
    paths = StreamPaths(spark, "stream_daily_net_revenue", folder)
    return daily_net_revenue_stream(spark, folder, _stock(spark, folder), paths)


def rfm_metrics_stream(
    spark: SparkSession, landing: str, period: Period, as_of, paths: StreamPaths
) -> DataFrame:
    """Per-customer state across micro-batches, upserted by user id.

    Distinct orders are counted by a deduplicating branch that emits one
    marker per (user, order) pair ever seen; the raw branch carries every
    line's spend and date. One aggregation per user over the union keeps
    last date, order count and spend in the state store, and update mode
    emits only the customers a batch changed.
    """
    lines = net_sales_lines(stream_table(spark, landing, "order_items"), period)
    base = lines.select(
        "user_id",
        utc_date(lines, "created_at").alias("_day"),
        cents("sale_price").alias("_spend"),
        F.lit(0).alias("_order"),
    )
    markers = (
        lines.where(F.col("order_id").isNotNull())
        .dropDuplicates(["user_id", "order_id"])
        .select(
            "user_id",
            F.lit(None).cast("date").alias("_day"),
            F.lit(None).cast("long").alias("_spend"),
            F.lit(1).alias("_order"),
        )
    )
    per_user = base.unionByName(markers).groupBy("user_id").agg(
        F.max("_day").alias("_last"),
        F.sum("_order").cast("long").alias("frequency"),
        F.sum("_spend").alias("spend_c"),
    )
    table = paths.table("rfm_metrics")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))

        def newest(df: DataFrame) -> DataFrame:
            payload = [c for c in df.columns if c != "user_id"]
            best = df.groupBy("user_id").agg(
                F.max_by(F.struct(*payload), F.col("_batch")).alias("_r")
            )
            return best.select("user_id", "_r.*")

        writes.upsert(spark, table, rows, "user_id", newest)

    run_available(per_user.writeStream.outputMode("update").foreachBatch(upsert), paths.checkpoint())
    state = writes.read_keyed(spark, table)
    recency = (F.datediff(F.lit(as_of), F.col("_last")) + 1).cast("long").alias("recency")
    return state.select("user_id", recency, "frequency", "spend_c").select(*metrics_columns())


def stream_rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer recency, frequency and spend for 2025 from the line stream."""
    paths = StreamPaths(spark, "stream_rfm_metrics", folder)
    return rfm_metrics_stream(spark, folder, REPORT_PERIOD, AS_OF, paths)


def sell_through_stream(
    spark: SparkSession, landing: str, period: Period, paths: StreamPaths
) -> DataFrame:
    units = received_in(stream_table(spark, landing, "inventory_items"), period)
    table = paths.table("sell_through")
    complete_to_table(
        sell_through_sums(units),
        lambda batch: sell_through_columns(batch, with_days=False),
        paths.checkpoint(),
        table,
    )
    return spark.read.parquet(table).orderBy(F.desc("dead_stock_value"), "product_category", "month")


def stream_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    """Stocked, sold and unsold units per category and 2025 receipt month."""
    paths = StreamPaths(spark, "stream_sell_through", folder)
    return sell_through_stream(spark, folder, REPORT_PERIOD, paths)


def inventory_receipts_stream(spark: SparkSession, landing: str, paths: StreamPaths) -> DataFrame:
    units = stream_table(spark, landing, "inventory_items")
    sums = units.groupBy(
        "product_category", month_start(units, "created_at").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("units_received"), F.sum(cents("cost")).alias("_cost"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "product_category",
            "month_start",
            "units_received",
            dollars(F.col("_cost")).alias("inventory_cost_received"),
        )

    table = paths.table("inventory_receipts")
    complete_to_table(sums, finish, paths.checkpoint(), table)
    return spark.read.parquet(table).orderBy("product_category", "month_start")


def stream_inventory_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units and cost received per category, all years, from the stock stream."""
    paths = StreamPaths(spark, "stream_inventory_receipts", folder)
    return inventory_receipts_stream(spark, folder, paths)


ALERT_SCHEMA = (
    "id bigint, created_at timestamp, product_category string, sale_price double, "
    "cost double, loss double"
)


def below_cost_alerts_stream(
    spark: SparkSession, landing: str, stock: DataFrame, paths: StreamPaths
) -> DataFrame:
    """Appends each below-cost net line once to an alert table (a file sink)."""
    lines = stream_table(spark, landing, "order_items")
    costed = costed_net(lines, stock, None).where(F.col("price_c") < F.col("cost_c"))
    alerts = costed.dropDuplicates(["id"]).select(
        "id",
        "created_at",
        "product_category",
        "sale_price",
        "cost",
        dollars(F.col("price_c") - F.col("cost_c")).alias("loss"),
    )
    table = paths.table("below_cost_alerts")
    run_available(alerts.writeStream.format("parquet").outputMode("append"), paths.checkpoint(), table)
    return spark.read.schema(ALERT_SCHEMA).parquet(table).orderBy("id")


def stream_below_cost_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each net order line sold below its unit cost, emitted once."""
    paths = StreamPaths(spark, "stream_below_cost_alerts", folder)
    return below_cost_alerts_stream(spark, folder, _stock(spark, folder), paths)


# SQL statements (DuckDB): what each stream's table holds once all rows arrived.

STREAM_DAILY_NET_REVENUE_SQL = f"""
SELECT {sq.utc_date('oi.created_at')} AS day, ii.product_category, count(*) AS lines,
       {sq.dollars('sum(' + sq.cents('oi.sale_price') + ')')} AS revenue
FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
  AND oi.created_at IS NOT NULL
GROUP BY 1, 2
"""

STREAM_SELL_THROUGH_SQL = f"""
WITH g AS (
  SELECT product_category, {sq.month_start('created_at')} AS month_start, count(*) AS total_stocked,
         CAST(count(*) FILTER (WHERE sold_at IS NOT NULL) AS BIGINT) AS units_sold,
         CAST(count(*) FILTER (WHERE sold_at IS NULL) AS BIGINT) AS dead_stock_units,
         sum(CASE WHEN sold_at IS NULL THEN {sq.cents('cost')} ELSE 0 END) AS dead
  FROM inventory_items WHERE {sq.in_year('created_at', 2025)} GROUP BY 1, 2)
SELECT product_category, {sq.month_fields('month_start')}, total_stocked, units_sold,
       dead_stock_units, {sq.ratio('units_sold', 'total_stocked', 2, 100)} AS sell_through_rate_pct,
       {sq.dollars('dead')} AS dead_stock_value
FROM g
"""

STREAM_INVENTORY_RECEIPTS_SQL = f"""
SELECT product_category, {sq.month_start('created_at')} AS month_start, count(*) AS units_received,
       {sq.dollars('sum(' + sq.cents('cost') + ')')} AS inventory_cost_received
FROM inventory_items GROUP BY 1, 2
"""

STREAM_BELOW_COST_ALERTS_SQL = f"""
SELECT DISTINCT ON (oi.id) oi.id, oi.created_at, ii.product_category, oi.sale_price, ii.cost,
       {sq.dollars(sq.cents('oi.sale_price') + ' - ' + sq.cents('ii.cost'))} AS loss
FROM order_items oi JOIN inventory_items ii ON ii.id = oi.inventory_item_id
WHERE oi.status IS NOT NULL AND oi.status NOT IN ('Cancelled', 'Returned')
  AND {sq.cents('oi.sale_price')} < {sq.cents('ii.cost')}
"""
