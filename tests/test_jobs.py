"""Runs, loaders, approximate counts, percentiles and clusters."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from storeledger.functions import Period
from storeledger.operators import margin, quality, rfm
from storeledger.operators.quantiles import exact_percentiles
from storeledger.plans import jobs, loaders, runs
from storeledger.sources import read_table


def test_loader_quarantines_and_reruns_identically(spark, sf001):
    first = sorted(map(tuple, loaders.load_order_items(spark, sf001).collect()), key=repr)
    again = sorted(map(tuple, loaders.load_order_items(spark, sf001).collect()), key=repr)
    assert first == again
    raw = read_table(spark, sf001, "order_items")
    valid = raw.where(F.col("status").isNotNull() & F.col("created_at").isNotNull())
    assert len(first) == valid.select("id").distinct().count()
    stock = loaders.load_inventory_items(spark, sf001)
    assert stock.count() == read_table(spark, sf001, "inventory_items").select("id").distinct().count()


def test_workload_runs_write_every_report(spark, sf001):
    got = {r.report: r.rows_written for r in runs.margin_analysis_run(spark, sf001).collect()}
    assert got["monthly_margin"] == jobs.monthly_margin(spark, sf001).count()
    assert got["markup"] == jobs.markup(spark, sf001).count()
    assert set(got) == {
        "monthly_margin", "return_adjusted_margin", "price_tier_margin", "markup", "below_cost_sales",
    }
    again = {r.report: r.rows_written for r in runs.margin_analysis_run(spark, sf001).collect()}
    assert again == got
    inv = {r.report: r.rows_written for r in runs.inventory_analysis_run(spark, sf001).collect()}
    assert inv["gmroi"] == jobs.gmroi(spark, sf001).count()
    cust = {r.report: r.rows_written for r in runs.rfm_analysis_run(spark, sf001).collect()}
    assert cust["rfm_segments"] == jobs.rfm_segments(spark, sf001).count()


def test_backfill_resumes_to_the_same_result(spark, sf001):
    sales = read_table(spark, sf001, "order_items")
    stock = read_table(spark, sf001, "inventory_items")
    out = tempfile.mkdtemp(prefix="backfill-")
    years = runs.years_present(sales)
    assert years == [2023, 2024, 2025]
    partial = runs.backfill(sales, stock, out, years[:1])
    resumed = runs.backfill(sales, stock, out, years)
    fresh = runs.backfill(sales, stock, tempfile.mkdtemp(prefix="backfill-"), years)
    assert sorted(resumed, key=repr) == sorted(fresh, key=repr)
    assert set(partial) <= set(resumed)
    year_2024 = {r for r in resumed if r[1] == 2024}
    direct = margin.monthly_margin(sales, stock, Period.calendar_year(2024)).count()
    assert ("monthly_margin", 2024, direct) in year_2024


def test_consistency_checks_hold(spark, sf001):
    got = {r.check_name: (r.groups_compared, r.groups_failed)
           for r in runs.margin_consistency_checks(spark, sf001).collect()}
    assert set(got) == {"tier_units", "delivered_revenue", "markup_2025", "stock_balance", "segment_count"}
    assert got["tier_units"][1] == 0 and got["markup_2025"][1] == 0
    assert got["stock_balance"][1] == 0 and got["segment_count"] == (1, 0)


def test_schema_check_fails_without_a_column(spark, sf001):
    sales = read_table(spark, sf001, "order_items").drop("shipped_at")
    stock = read_table(spark, sf001, "inventory_items")
    with pytest.raises(quality.MissingColumnsError):
        quality.check_input_schema({"order_items": sales, "inventory_items": stock})
    report = quality.input_schema_report({"order_items": sales, "inventory_items": stock})
    row = report.where(F.col("column_name") == "shipped_at").first()
    assert row.present is False and row.null_rows is None
    full = jobs.input_schema_check(spark, sf001).collect()
    assert len(full) == 13 and all(r.present for r in full)


def test_approximate_distinct_counts_within_bounds(spark, sf001):
    sales = read_table(spark, sf001, "order_items")
    stock = read_table(spark, sf001, "inventory_items")
    approx = margin.order_count_approx(sales, stock)
    exact = margin.markup(sales, stock).select("product_category", "year", "month", "order_count")
    joined = approx.join(exact, ["product_category", "year", "month"]).collect()
    assert joined
    close = [abs(r.order_count_approx - r.order_count) <= 0.05 * r.order_count for r in joined]
    assert sum(close) >= 0.95 * len(joined)
    assert all(r.order_count_approx <= r.line_items for r in joined)

    customers = jobs.active_customers_approx(spark, sf001)
    lines = margin.costed_net(sales, stock, None)
    lines = lines.withColumn("month_start", F.trunc(F.to_date("created_at"), "month"))
    truth = lines.groupBy("month_start", "product_category").agg(F.count_distinct("user_id").alias("n"))
    both = customers.join(truth, ["month_start", "product_category"]).collect()
    assert all(r.customers_approx == r.n for r in both if r.n <= 100)


def _rank_ok(values, got, q):
    n = len(values)
    below = sum(v < got for v in values) / n
    at_or_below = sum(v <= got for v in values) / n
    return got in values and below <= q + 0.01 and at_or_below >= q - 0.01


def test_approximate_percentiles_are_observed_values_with_small_rank_error(spark, sf001):
    out = {r.metric: r for r in jobs.rfm_percentiles_approx(spark, sf001).collect()}
    metrics = jobs.rfm_metrics(spark, sf001).collect()
    rec = [float(r.recency) for r in metrics]
    mon = [r.monetary for r in metrics if r.monetary is not None]
    for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
        assert _rank_ok(rec, getattr(out["recency"], col), q)
        assert _rank_ok(mon, getattr(out["monetary"], col), q)


def test_exact_percentiles_match_brute_force_on_skewed_values(spark):
    # Made-up values: a third of all rows share one value, plus negatives and a wide tail.
    values = [7] * 300 + list(range(-50, 250)) + [10**9, 10**9 + 1] + list(range(0, 400, 3))
    groups = [("a", v) for v in values] + [("b", v) for v in values[::5]] + [(None, 1), (None, 3)]
    df = spark.createDataFrame(groups, "g string, v long")
    qs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_percentiles(df, "v", qs, by=["g"]).collect()}

    def brute(xs, q):
        xs = sorted(xs)
        h = q * (len(xs) - 1)
        lo = int(h // 1)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (h - lo) * (xs[hi] - xs[lo])

    for key in ("a", "b", None):
        xs = [v for g, v in groups if g == key]
        assert got[key].n == len(xs)
        for i, q in enumerate(qs):
            assert got[key][f"p{i}"] == pytest.approx(brute(xs, q), rel=1e-12, abs=1e-9)
