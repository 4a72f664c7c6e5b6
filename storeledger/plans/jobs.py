"""One job per report over a folder of the shop's tables.

Each job takes a ``SparkSession`` and the folder holding ``order_items``,
``inventory_items`` and the other tables as ``<name>.parquet``, reads them
with their declared schemas and returns the report as a lazy DataFrame.
Reporting periods are the shop's standard ones: calendar 2025, customer
recency measured to 2026-01-01, markup and trend reports over all time.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from storeledger.functions import Period
from storeledger.operators import (
    baskets,
    bridge,
    cohorts,
    inventory,
    margin,
    products,
    quality,
    returns,
    rfm,
    sales,
    stock,
    stockouts,
)
from storeledger.plans import writes
from storeledger.sources import read_table
from storeledger.sources.schema import ORDER_LINE_COLUMNS
from storeledger.sources.storage import job_dir
from storeledger.sources.tables import read_raw

REPORT_YEAR = 2025
REPORT_PERIOD = Period.calendar_year(REPORT_YEAR)
AS_OF = dt.date(2026, 1, 1)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_items")


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inventory_items")


# Margin ---------------------------------------------------------------------


def monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    return margin.monthly_margin(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def return_adjusted_margin(spark: SparkSession, folder: str) -> DataFrame:
    return margin.return_adjusted_margin(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def price_tier_margin(spark: SparkSession, folder: str) -> DataFrame:
    return margin.price_tier_margin(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def markup(spark: SparkSession, folder: str) -> DataFrame:
    return margin.markup(_sales(spark, folder), _stock(spark, folder), None)


def below_cost_sales(spark: SparkSession, folder: str) -> DataFrame:
    return margin.below_cost_sales(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def gross_profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return bridge.gross_profit_bridge(_sales(spark, folder), _stock(spark, folder), REPORT_YEAR)


def expected_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.expected_returns(_sales(spark, folder), _stock(spark, folder), AS_OF, REPORT_PERIOD.start)


def net_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales.net_sales_lines(_sales(spark, folder), REPORT_PERIOD).select(*ORDER_LINE_COLUMNS)


def costed_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = sales.net_sales_lines(_sales(spark, folder), REPORT_PERIOD)
    return sales.costed_sales_lines(lines, _stock(spark, folder)).select(*sales.COSTED_COLUMNS)


def assign_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    return sales.assign_price_tier(_sales(spark, folder)).select("id", "sale_price", "price_tier")


def category_profit(spark: SparkSession, folder: str) -> DataFrame:
    return margin.category_profit(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def brand_margin(spark: SparkSession, folder: str) -> DataFrame:
    return margin.brand_margin(_sales(spark, folder), _stock(spark, folder), None)


def department_monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    return margin.department_monthly_margin(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def below_cost_products(spark: SparkSession, folder: str) -> DataFrame:
    return margin.below_cost_products(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def return_rate_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return margin.return_rate_by_category_month(
        _sales(spark, folder), _stock(spark, folder), REPORT_PERIOD
    )


def category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return margin.category_revenue_growth(_sales(spark, folder), _stock(spark, folder), None)


def order_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    return margin.order_count_approx(_sales(spark, folder), _stock(spark, folder), None)


# Inventory ------------------------------------------------------------------


def sell_through(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.sell_through(_stock(spark, folder), REPORT_PERIOD)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_turnover(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def gmroi(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.gmroi(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def unit_days_to_sell(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.unit_days_to_sell(_stock(spark, folder))


def monthly_shipped_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.monthly_shipped_cogs(_sales(spark, folder), _stock(spark, folder), REPORT_PERIOD)


def monthly_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.monthly_receipts(_stock(spark, folder), REPORT_PERIOD)


def average_monthly_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.average_monthly_receipts(_stock(spark, folder), REPORT_PERIOD)


def center_sell_through(spark: SparkSession, folder: str) -> DataFrame:
    centers = read_table(spark, folder, "distribution_centers")
    return inventory.center_sell_through(_stock(spark, folder), centers, REPORT_PERIOD)


def slow_moving_products(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.slow_moving_products(_stock(spark, folder), REPORT_PERIOD)


def days_to_sell_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.days_to_sell_percentiles(_stock(spark, folder), REPORT_PERIOD)


def days_to_sell_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.days_to_sell_percentiles_approx(_stock(spark, folder), REPORT_PERIOD)


def stock_on_hand_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return stock.stock_on_hand_month_end(_stock(spark, folder), dt.date(2023, 1, 1), dt.date(2025, 12, 1))


def dead_stock_aging(spark: SparkSession, folder: str) -> DataFrame:
    return stock.dead_stock_aging(_stock(spark, folder), AS_OF)


def turnover_on_average_stock(spark: SparkSession, folder: str) -> DataFrame:
    return stock.turnover_on_average_stock(_sales(spark, folder), _stock(spark, folder), REPORT_YEAR)


# Customers ------------------------------------------------------------------


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_metrics(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_scores(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_labels(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segments(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segment_summary(rfm_segments(spark, folder))


def rfm_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_score_distribution(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def order_frequency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.order_frequency_distribution(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_percentiles(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_percentiles_approx(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_rank_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_rank_scores(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def top_customers_by_clv(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.top_customers_by_clv(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_segment_migration(_sales(spark, folder), REPORT_YEAR - 1, REPORT_YEAR)


def rfm_monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_monthly_snapshots(_sales(spark, folder), dt.date(2024, 1, 1), AS_OF)


def active_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.active_customers_monthly(_sales(spark, folder))


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.active_customers_approx(_sales(spark, folder), _stock(spark, folder))


def rfm_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    from storeledger.operators import clusters

    return clusters.rfm_kmeans_segments(_sales(spark, folder), REPORT_PERIOD, AS_OF)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_cohort_retention(_sales(spark, folder))


# Products -------------------------------------------------------------------


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.products_bought_together(_sales(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_abc_classes(_sales(spark, folder), REPORT_PERIOD)


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    catalogue = read_table(spark, folder, "products")
    return products.replenishment_plan(_sales(spark, folder), _stock(spark, folder), catalogue, AS_OF)


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    return stockouts.stockout_periods(_stock(spark, folder), AS_OF)


# Data quality ---------------------------------------------------------------


def stock_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stock_sales_reconciliation(_sales(spark, folder), _stock(spark, folder))


def orphan_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_sales_lines(_sales(spark, folder), _stock(spark, folder))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    updates = read_table(spark, folder, "order_item_updates")
    return quality.duplicate_keys_report(_sales(spark, folder), _stock(spark, folder), updates)


def status_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_text_profile(_sales(spark, folder))


def input_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Schema and NULL report of the two inputs.

    The report is written first; then the run fails if a column is missing.
    """
    tables = {name: read_raw(spark, folder, name) for name in ("order_items", "inventory_items")}
    path = os.path.join(job_dir(spark, "input_schema_check", folder), "report")
    writes.write_report(quality.input_schema_report(tables), path)
    quality.check_input_schema(tables)
    return writes.read_back(spark, path)
