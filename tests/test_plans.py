"""Physical plans: pushed-down periods, no Python on report paths, no products."""

from __future__ import annotations

import pytest

from storeledger.plans import jobs, runs

BATCH_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in ("rfm_kmeans_segments",)
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS) + ["monthly_margin_current_state",
                                                      "category_month_scorecard",
                                                      "margin_consistency_checks"])
def test_no_products_or_python(spark, sf001, name):
    job = getattr(jobs, name, None) or getattr(runs, name)
    text = plan_text(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["monthly_margin", "sell_through", "rfm_segments", "gmroi"])
def test_period_bounds_reach_the_scan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "GreaterThanOrEqual(created_at,2025-01-01" in text
    assert "LessThan(created_at,2026-01-01" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.monthly_margin(spark, sf001))
    assert "product_name" not in text and "product_sku" not in text
    assert "delivered_at" not in text
