"""Streams end equal to the batch reports, across restarts and split arrivals.

The sample tables are cut into files that land one after another in a fresh
folder; each stream is run (to the end of what has arrived) after every
landing, which is a stop and a restart from its checkpoint. Copies and late
rows fall into different files, as they do in production.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from storeledger.plans import jobs
from storeledger.sources import read_table
from storeledger.streaming import ingest, reports
from storeledger.streaming.runner import StreamPaths
from tests.compare import rows_of


def _slices(n: int, parts: int):
    step = (n + parts - 1) // parts
    return [(i, min(i + step, n)) for i in range(0, n, step)]


def land(src: str, table: str, landing: str, parts: int = 3):
    """Yields after each piece of ``table`` lands in ``landing``."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    for k, (lo, hi) in enumerate(_slices(data.num_rows, parts)):
        pq.write_table(data.slice(lo, hi - lo), os.path.join(landing, f"{table}_{k:03d}.parquet"))
        yield k


def same(a, b):
    assert sorted(rows_of(a.toPandas()), key=repr) == sorted(rows_of(b.toPandas()), key=repr)


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


def test_ingest_matches_clean_load(spark, sf001, landing):
    paths = StreamPaths(spark, "test_ingest", landing)
    for _ in land(sf001, "order_items", landing):
        out = ingest.ingest_order_items(spark, landing, paths)
    from storeledger.plans.loaders import load_order_items

    same(out, load_order_items(spark, sf001))
    assert out.count() == out.select("id").distinct().count()


def test_merge_matches_batch_apply(spark, sf001, landing):
    paths = StreamPaths(spark, "test_merge", landing)
    lines = read_table(spark, sf001, "order_items")
    for _ in land(sf001, "order_item_updates", landing, parts=4):
        out = ingest.merge_feed(spark, lines, landing, paths)
    from storeledger.operators.changes import apply_order_item_updates

    feed = read_table(spark, sf001, "order_item_updates")
    same(out, apply_order_item_updates(lines, feed))


def test_monthly_margin_stream(spark, sf001, landing):
    paths = StreamPaths(spark, "test_margin", landing)
    stock = read_table(spark, sf001, "inventory_items")
    for _ in land(sf001, "order_items", landing):
        out = reports.monthly_margin_stream(spark, landing, stock, jobs.REPORT_PERIOD, paths)
    same(out, jobs.monthly_margin(spark, sf001))


def test_rfm_metrics_stream(spark, sf001, landing):
    paths = StreamPaths(spark, "test_rfm", landing)
    for _ in land(sf001, "order_items", landing):
        out = reports.rfm_metrics_stream(spark, landing, jobs.REPORT_PERIOD, jobs.AS_OF, paths)
    same(out, jobs.rfm_metrics(spark, sf001))


def test_return_rate_stream(spark, sf001, landing):
    paths = StreamPaths(spark, "test_return_rate", landing)
    stock = read_table(spark, sf001, "inventory_items")
    for _ in land(sf001, "order_items", landing, parts=4):
        out = reports.return_rate_stream(spark, landing, stock, jobs.REPORT_PERIOD, paths)
    same(out, jobs.return_rate_by_category_month(spark, sf001))


def test_return_rate_stream_odd_rows(spark, landing):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    paths = StreamPaths(spark, "test_return_rate_odd", landing)
    stock = read_table(spark, odd, "inventory_items")
    for _ in land(odd, "order_items", landing, parts=2):
        out = reports.return_rate_stream(spark, landing, stock, jobs.REPORT_PERIOD, paths)
    same(out, jobs.return_rate_by_category_month(spark, odd))


def test_sell_through_stream(spark, sf001, landing):
    paths = StreamPaths(spark, "test_sell_through", landing)
    for _ in land(sf001, "inventory_items", landing):
        out = reports.sell_through_stream(spark, landing, jobs.REPORT_PERIOD, paths)
    batch = jobs.sell_through(spark, sf001).select(*out.columns)
    same(out, batch)


def test_receipts_daily_revenue_and_alerts(spark, sf001, landing):
    from storeledger.operators import margin
    from pyspark.sql import functions as F

    stock = read_table(spark, sf001, "inventory_items")
    sales = read_table(spark, sf001, "order_items")
    p1 = StreamPaths(spark, "test_daily", landing)
    p2 = StreamPaths(spark, "test_alerts", landing)
    for _ in land(sf001, "order_items", landing):
        daily = reports.daily_net_revenue_stream(spark, landing, stock, p1)
        alerts = reports.below_cost_alerts_stream(spark, landing, stock, p2)
    lines = margin.costed_net(sales, stock, None)
    want_alerts = lines.where(F.col("price_c") < F.col("cost_c")).select("id").distinct()
    assert sorted(r.id for r in alerts.collect()) == sorted(r.id for r in want_alerts.collect())
    assert daily.agg(F.sum("lines")).first()[0] == lines.where(F.col("created_at").isNotNull()).count()

    p3 = StreamPaths(spark, "test_receipts", landing)
    for _ in land(sf001, "inventory_items", landing):
        receipts = reports.inventory_receipts_stream(spark, landing, p3)
    assert receipts.agg(F.sum("units_received")).first()[0] == stock.count()
