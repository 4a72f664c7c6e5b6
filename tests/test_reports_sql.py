"""Every report against its plain-SQL statement, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from storeledger.operators import (
    baskets,
    changes,
    cohorts,
    inventory,
    margin,
    products,
    quality,
    rfm,
    sales,
    stock,
)
from storeledger.plans import jobs, loaders, runs
from tests.compare import assert_same_rows

CASES = {
    "monthly_margin": (jobs.monthly_margin, margin.MONTHLY_MARGIN_SQL),
    "return_adjusted_margin": (jobs.return_adjusted_margin, margin.RETURN_ADJUSTED_MARGIN_SQL),
    "price_tier_margin": (jobs.price_tier_margin, margin.PRICE_TIER_MARGIN_SQL),
    "markup": (jobs.markup, margin.MARKUP_SQL),
    "below_cost_sales": (jobs.below_cost_sales, margin.BELOW_COST_SALES_SQL),
    "net_sales_lines": (jobs.net_sales_lines, sales.NET_SALES_LINES_SQL),
    "costed_sales_lines": (jobs.costed_sales_lines, sales.COSTED_SALES_LINES_SQL),
    "assign_price_tier": (jobs.assign_price_tier, sales.ASSIGN_PRICE_TIER_SQL),
    "category_profit": (jobs.category_profit, margin.CATEGORY_PROFIT_SQL),
    "brand_margin": (jobs.brand_margin, margin.BRAND_MARGIN_SQL),
    "department_monthly_margin": (
        jobs.department_monthly_margin, margin.DEPARTMENT_MONTHLY_MARGIN_SQL),
    "below_cost_products": (jobs.below_cost_products, margin.BELOW_COST_PRODUCTS_SQL),
    "return_rate_by_category_month": (
        jobs.return_rate_by_category_month, margin.RETURN_RATE_BY_CATEGORY_MONTH_SQL),
    "category_revenue_growth": (jobs.category_revenue_growth, margin.CATEGORY_REVENUE_GROWTH_SQL),
    "sell_through": (jobs.sell_through, inventory.SELL_THROUGH_SQL),
    "inventory_turnover": (jobs.inventory_turnover, inventory.INVENTORY_TURNOVER_SQL),
    "gmroi": (jobs.gmroi, inventory.GMROI_SQL),
    "unit_days_to_sell": (jobs.unit_days_to_sell, inventory.UNIT_DAYS_TO_SELL_SQL),
    "monthly_shipped_cogs": (jobs.monthly_shipped_cogs, inventory.MONTHLY_SHIPPED_COGS_SQL),
    "monthly_receipts": (jobs.monthly_receipts, inventory.MONTHLY_RECEIPTS_SQL),
    "average_monthly_receipts": (
        jobs.average_monthly_receipts, inventory.AVERAGE_MONTHLY_RECEIPTS_SQL),
    "center_sell_through": (jobs.center_sell_through, inventory.CENTER_SELL_THROUGH_SQL),
    "slow_moving_products": (jobs.slow_moving_products, inventory.SLOW_MOVING_PRODUCTS_SQL),
    "days_to_sell_percentiles": (
        jobs.days_to_sell_percentiles, inventory.DAYS_TO_SELL_PERCENTILES_SQL),
    "stock_on_hand_month_end": (jobs.stock_on_hand_month_end, stock.STOCK_ON_HAND_MONTH_END_SQL),
    "dead_stock_aging": (jobs.dead_stock_aging, stock.DEAD_STOCK_AGING_SQL),
    "turnover_on_average_stock": (
        jobs.turnover_on_average_stock, stock.TURNOVER_ON_AVERAGE_STOCK_SQL),
    "rfm_metrics": (jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    "rfm_scores": (jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    "rfm_labels": (jobs.rfm_labels, rfm.RFM_LABELS_SQL),
    "rfm_segments": (jobs.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    "rfm_segment_summary": (jobs.rfm_segment_summary, rfm.RFM_SEGMENT_SUMMARY_SQL),
    "rfm_score_distribution": (jobs.rfm_score_distribution, rfm.RFM_SCORE_DISTRIBUTION_SQL),
    "order_frequency_distribution": (
        jobs.order_frequency_distribution, rfm.ORDER_FREQUENCY_DISTRIBUTION_SQL),
    "rfm_percentiles": (jobs.rfm_percentiles, rfm.RFM_PERCENTILES_SQL),
    "rfm_rank_scores": (jobs.rfm_rank_scores, rfm.RFM_RANK_SCORES_SQL),
    "top_customers_by_clv": (jobs.top_customers_by_clv, rfm.TOP_CUSTOMERS_BY_CLV_SQL),
    "active_customers_monthly": (jobs.active_customers_monthly, rfm.ACTIVE_CUSTOMERS_MONTHLY_SQL),
    "orphan_sales_lines": (jobs.orphan_sales_lines, quality.ORPHAN_SALES_LINES_SQL),
    "duplicate_keys_report": (jobs.duplicate_keys_report, quality.DUPLICATE_KEYS_REPORT_SQL),
    "status_text_profile": (jobs.status_text_profile, quality.STATUS_TEXT_PROFILE_SQL),
    "apply_order_item_updates": (runs.apply_order_item_updates, changes.APPLY_ORDER_ITEM_UPDATES_SQL),
    "rfm_segment_migration": (jobs.rfm_segment_migration, rfm.RFM_SEGMENT_MIGRATION_SQL),
    "rfm_monthly_snapshots": (jobs.rfm_monthly_snapshots, rfm.RFM_MONTHLY_SNAPSHOTS_SQL),
    "monthly_margin_current_state": (
        runs.monthly_margin_current_state, runs.MONTHLY_MARGIN_CURRENT_STATE_SQL),
    "category_month_scorecard": (runs.category_month_scorecard, runs.CATEGORY_MONTH_SCORECARD_SQL),
    "input_schema_check": (jobs.input_schema_check, quality.INPUT_SCHEMA_CHECK_SQL),
    "margin_consistency_checks": (runs.margin_consistency_checks, runs.MARGIN_CONSISTENCY_CHECKS_SQL),
    "load_order_items": (loaders.load_order_items, loaders.LOAD_ORDER_ITEMS_SQL),
    "load_inventory_items": (loaders.load_inventory_items, loaders.LOAD_INVENTORY_ITEMS_SQL),
    "products_bought_together": (
        jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_abc_classes": (jobs.product_abc_classes, products.PRODUCT_ABC_CLASSES_SQL),
    "replenishment_plan": (jobs.replenishment_plan, products.REPLENISHMENT_PLAN_SQL),
    "customer_cohort_retention": (
        jobs.customer_cohort_retention, cohorts.CUSTOMER_COHORT_RETENTION_SQL),
    "stock_sales_reconciliation": (
        jobs.stock_sales_reconciliation, quality.STOCK_SALES_RECONCILIATION_SQL),
    "order_line_history": (runs.order_line_history, changes.ORDER_LINE_HISTORY_SQL),
    "reports_backfill_by_year": (runs.reports_backfill_by_year, runs.REPORTS_BACKFILL_BY_YEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize(
    "name",
    ["monthly_margin", "sell_through", "rfm_segments", "gmroi", "stock_on_hand_month_end",
     "rfm_rank_scores", "apply_order_item_updates", "duplicate_keys_report", "orphan_sales_lines",
     "products_bought_together", "product_abc_classes", "replenishment_plan",
     "customer_cohort_retention", "stock_sales_reconciliation", "order_line_history"],
)
def test_report_matches_sql_on_odd_rows(spark, name):
    from tests.conftest import data_root
    import os

    folder = os.path.join(data_root(), "odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), sql, folder)
