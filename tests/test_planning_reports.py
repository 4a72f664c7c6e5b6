"""Profit bridge, expected returns, stockouts, text repairs and forecasts, against plain loops.

All order lines and stock units here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storeledger.operators import forecast, margin, repairs, returns, sales, stockouts
from storeledger.plans import jobs, runs
from storeledger.sources import schema
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
END = dt.date(2026, 1, 1)
END_TIME = dt.datetime(2026, 1, 1, tzinfo=UTC)
DAY = dt.timedelta(days=1)


def lines(spark, rows):
    """Order lines from ``(id, product, unit, status, created_at, returned_at, price)``."""
    full = [(i, i, 1, p, unit, status, made, None, None, back, price) for i, p, unit, status, made, back, price in rows]
    return spark.createDataFrame(full, schema.ORDER_ITEMS)


def units(spark, rows):
    """Stock units from ``(id, product, created_at, sold_at, cost, category)``."""
    return spark.createDataFrame([(*row, *[None] * 6) for row in rows], schema.INVENTORY_ITEMS)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.expected_returns, returns.EXPECTED_RETURNS_SQL),
        (jobs.stockout_periods, stockouts.STOCKOUT_PERIODS_SQL),
        (runs.repair_report_texts, repairs.REPAIR_REPORT_TEXTS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_as_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0


def half_up(cents: Fraction) -> float:
    whole = (Decimal(cents.numerator) / Decimal(cents.denominator)).quantize(Decimal(1), ROUND_HALF_UP)
    return float(whole) / 100 + 0.0


def test_chances_at_the_borders(spark):
    opened = END_TIME - 90 * DAY
    old = dt.datetime(2025, 2, 1, tzinfo=UTC)
    sales = [
        (1, 1, 1, "Complete", old, None, 1.0),
        (2, 1, 1, "Returned", old, old + 10 * DAY, 1.0),
        (3, 1, 1, "Returned", old, old + 30 * DAY - dt.timedelta(microseconds=1), 1.0),
        (4, 1, 1, "Complete", old, END_TIME, 1.0),  # comes back too late to count
        (5, 1, 1, "Cancelled", old, old + 80 * DAY, 1.0),
        (6, 1, 1, "Returned", old, old + 200 * DAY, 1.0),
        (7, 1, 1, "Complete", END_TIME - 10 * DAY, None, 10.0),
        (8, 1, 1, "Complete", END_TIME - 11 * DAY, None, None),
        (9, 1, 99, "Complete", END_TIME - 30 * DAY, None, 4.0),
        (10, 1, None, "Complete", opened, None, 6.0),
        (11, 1, 1, "Returned", END_TIME - 5 * DAY, END_TIME - DAY, 6.0),
    ]
    got = returns.expected_returns(
        lines(spark, [*sales, sales[0], sales[6]]), units(spark, [(1, 1, old, None, 1.0, "x")] * 2), END, dt.date(2025, 1, 1)
    )
    found = {r.product_category: r[1:] for r in got.collect()}
    # Two lines were kept. After 10 days three of the others came back, after 11 two, after 30 one.
    assert found["x"] == pytest.approx((2, 10.0, 3 / 5 + 2 / 4, 10 * 3 / 5))
    assert found[None] == pytest.approx((2, 10.0, 2 / 3, 10 / 3))
    none_back = returns.expected_returns(
        lines(spark, sales[6:8]), units(spark, [(1, 1, old, None, 1.0, "x")]), END, dt.date(2025, 1, 1)
    )
    assert [tuple(r) for r in none_back.collect()] == [("x", 2, 10.0, 0.0, 0.0)]


def test_stockouts_equal_a_plain_walk(spark):
    rnd = random.Random(3)
    start = dt.datetime(2025, 6, 1, tzinfo=UTC)
    stock = []
    for i in range(400):
        came = start + dt.timedelta(hours=6 * rnd.randrange(900))
        sold = rnd.choice([None, *[came + dt.timedelta(hours=6 * rnd.randrange(-4, 60))] * 30])
        stock.append((i, rnd.randrange(30), came, sold, 1.0, "x"))
    expected = set()
    for product in {row[1] for row in stock}:
        own = [row for row in stock if row[1] == product]
        spans = sorted((c, min(s or END_TIME, END_TIME)) for _, _, c, s, _, _ in own)
        spans = [(a, b) for a, b in spans if b > a]
        if not spans:
            continue
        until = spans[0][1]
        gaps = []
        for a, b in spans[1:]:
            if a > until:
                gaps.append((until, a))
            until = max(until, b)
        if until < END_TIME:
            gaps.append((until, None))
        for a, b in gaps:
            sold = sum(1 for row in own if row[3] and a - 90 * DAY < row[3] <= a)
            out = ((b or END_TIME) - a) / DAY
            expected.add((product, a.timestamp(), b and b.timestamp(), out, sold, round(out * sold / 90, 9)))
    found = stockouts.stockout_periods(units(spark, [*stock, *stock[:50]]), END).select(
        "product_id", F.unix_timestamp("out_from").cast("double"), F.unix_timestamp("out_to").cast("double"),
        "days_out", "units_sold_before", F.round("missed_units", 9),
    )
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 30


def test_stockouts_scan_the_stock_once_for_spans_and_once_for_sales(spark, tmp_path):
    came, sold = END_TIME - 9 * DAY, END_TIME - 5 * DAY
    rows = [(1, 7, came, sold, 1.0, "x"), (2, None, came, sold, 1.0, "x"), (3, 8, came, None, 1.0, "x")]
    units(spark, [*rows, rows[0]]).write.parquet(str(tmp_path / "inventory_items.parquet"))
    found = jobs.stockout_periods(spark, str(tmp_path))
    assert [(r.product_id, r.days_out, r.units_sold_before) for r in found.collect()] == [(7, 5.0, 1)]
    # Only the plan that ran shows which shuffles were shared.
    ran = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert ran.count("FileScan") == 2


def test_statuses_within_two_edits(spark):
    texts = {
        " COMPLETE ": "Complete", "Retruned": "Returned", "canceled": "Cancelled", "Shiped": "Shipped",
        "": None, "Unknown": None, "Cmplt": None, "Completed!": "Complete", "Completed!!": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(df.select("t", repairs.repaired_status(F.col("t"))).collect()) == texts
    # As near to one as to the other.
    doubtful = df.limit(1).select(repairs.repaired_status(F.lit("ac"), ("ab", "ad")))
    assert doubtful.first()[0] is None


def test_repairs_keep_every_row_and_settle(spark, tmp_path):
    stock = [(i, 1, END_TIME, None, 1.0, text) for i, text in enumerate(["Tops", "tops ", "tops", " Tops", "b", "B", None])]
    sales = [(i, 1, 1, text, END_TIME, None, 1.0) for i, text in enumerate(["complete", None, "zzz", "complete"])]
    first = runs.repair_tables(lines(spark, sales), units(spark, [*stock, stock[0]]), str(tmp_path / "one"))
    assert {tuple(r) for r in first.collect()} == {
        ("order_items", "complete", "Complete", 2), ("order_items", "zzz", None, 1),
        ("inventory_items", "Tops", "Tops", 2), ("inventory_items", " Tops", "Tops", 1),
        ("inventory_items", "tops ", "Tops", 1), ("inventory_items", "tops", "Tops", 1),
        ("inventory_items", "b", "B", 1), ("inventory_items", "B", "B", 1),
    }
    mended = [spark.read.parquet(str(tmp_path / "one" / f"{name}.parquet")) for name in ("order_items", "inventory_items")]
    assert sorted(str(r.status) for r in mended[0].collect()) == ["Complete", "Complete", "None", "zzz"]
    assert sorted(str(r.product_category) for r in mended[1].collect()) == ["B", "B", "None", *["Tops"] * 5]
    again = runs.repair_tables(*mended, str(tmp_path / "two"))
    assert again.where("clean_text <> raw_text").count() == 0


def test_forecasts_know_nothing_of_what_comes_after(spark, sf001):
    first = dt.date(2025, 10, 1)
    sales = jobs.read_table(spark, sf001, "order_items")
    full = forecast.demand_forecast(sales, [first, END], END)
    assert full.where("units_forecast IS NULL OR units_forecast < 0 OR isnan(units_forecast)").count() == 0
    assert full.where("(units_actual IS NULL) <> (as_of = '2026-01-01')").count() == 0

    def of_first(df):
        return {(r.product_id, r.month_start): r.units_forecast for r in df.where(F.col("as_of") == first).collect()}

    earlier = forecast.demand_forecast(sales.where("created_at < '2025-10-01'"), [first, END], END)
    assert of_first(full) == of_first(earlier)

    net = sales.where("status NOT IN ('Cancelled', 'Returned')").dropDuplicates(["id"])
    september = net.where("created_at >= '2025-09-01' AND created_at < '2025-10-01'").groupBy("product_id").count()
    known = full.where(F.col("as_of") == first).join(september, "product_id", "left")
    same_again = known.agg(F.sum(F.abs(F.coalesce("count", F.lit(0)) - F.col("units_actual")))).first()[0]
    assert forecast.forecast_error(full).first().absolute_error < same_again


def test_a_season_moves_the_forecast(spark):
    # Ten units a month, thirty each July: the July after is forecast from the one before.
    rows = []
    for n in range(30):
        month = dt.datetime(2023 + n // 12, n % 12 + 1, 3, tzinfo=UTC)
        rows += [(len(rows) + k, 1, 1, "Complete", month, None, 1.0) for k in range(30 if month.month in (1, 4, 7) else 10)]
    got = forecast.demand_forecast(lines(spark, rows), [dt.date(2025, 7, 1)], dt.date(2025, 7, 1)).collect()
    by_month = {r.month_start.month: r.units_forecast for r in got}
    assert by_month == pytest.approx({7: 30.0, 8: 10.0, 9: 10.0})


def test_tiers_can_be_chosen(spark):
    prices = [9.99, 10.0, None]
    rows = lines(spark, [(i, 1, 1, "Complete", END_TIME - DAY, None, price) for i, price in enumerate(prices)])
    tiers = [(10.0, "low")]
    got = sales.assign_price_tier(rows, tiers, "high").select("id", "price_tier").collect()
    assert dict(map(tuple, got)) == {0: "low", 1: "high", 2: "high"}
    stock = units(spark, [(1, 1, END_TIME, None, 1.0, "x")])
    report = margin.price_tier_margin(rows, stock, None, tiers=tiers, top="high").collect()
    assert {(r.price_tier, r.units_sold, r.total_revenue) for r in report} == {("low", 1, 9.99), ("high", 2, 10.0)}
