"""The ten reports on a hand-worked pair of tables.

The rows and expected values are made up for this test and worked out by
hand from the report definitions, so a misreading shared by the Spark code
and the plain-SQL statements still show up here.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storeledger.functions import Period
from storeledger.operators import inventory, margin, rfm

YEAR = Period.calendar_year(2025)
AS_OF = dt.date(2026, 1, 1)


def ts(text: str) -> dt.datetime:
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


STOCK = [
    (1, "Jeans", "2025-01-01", "2025-01-11", 10.00),
    (2, "Jeans", "2025-01-05", "2025-01-25", 30.00),
    (3, "Jeans", "2025-01-10", "2025-01-13", 20.00),
    (4, "Jeans", "2025-01-20", None, 40.00),
    (5, "Jeans", "2025-01-31 23:00:00", "2025-02-01 01:00:00", 60.00),
    (6, "Jeans", "2025-03-01", None, 40.00),
    (7, "Socks", "2024-12-01", "2024-12-31 23:59:59", 2.00),
    (8, "Socks", "2025-12-01", "2025-12-31 23:59:59", 5.00),
    (9, "Socks", "2025-06-01", "2025-06-03", 4.00),
    (10, "Hats", "2024-11-01", "2025-12-03", 8.00),
    (11, "Hats", "2024-11-01", "2025-12-03", 2.00),
]

LINES = [
    (1, 100, 1, 1, "Complete", "2025-01-11", "2025-01-12", 20.00),
    (2, 101, 1, 2, "Complete", "2025-01-25", "2025-01-26", 100.00),
    (3, 102, 2, 3, "Returned", "2025-01-13", "2025-01-14", 45.00),
    (4, 103, 2, 4, "Cancelled", "2025-01-21", None, 80.00),
    (5, 104, 1, 5, "Shipped", "2025-02-01 01:00:00", "2025-02-02", 50.00),
    (6, 105, 3, 7, "Complete", "2024-12-31 23:59:59", "2025-01-02", 6.00),
    (7, 106, 3, 8, "Processing", "2025-12-31 23:59:59", None, 150.00),
    (8, 107, 4, 9, "Returned", "2025-06-03", "2025-06-04", 10.00),
    (9, 108, 5, 10, "Complete", "2025-12-03", "2025-12-04", 19.99),
    (10, 108, 5, 11, "Complete", "2025-12-03", "2025-12-04", 5.01),
    (11, 108, 5, 99, "Complete", "2025-12-03", "2025-12-04", 9.00),
]


@pytest.fixture(scope="module")
def tables(spark):
    stock = spark.createDataFrame(
        [(i, c, ts(a), ts(s) if s else None, cost) for i, c, a, s, cost in STOCK],
        "id bigint, product_category string, created_at timestamp, sold_at timestamp, cost double",
    )
    sales = spark.createDataFrame(
        [
            (i, o, u, ii, st, ts(c), ts(sh) if sh else None, p)
            for i, o, u, ii, st, c, sh, p in LINES
        ],
        "id bigint, order_id bigint, user_id bigint, inventory_item_id bigint, status string, "
        "created_at timestamp, shipped_at timestamp, sale_price double",
    )
    return sales, stock


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_margin(tables):
    sales, stock = tables
    assert rows(margin.monthly_margin(sales, stock, YEAR)) == [
        ("Jeans", 2025, 1, "January", 2, 120.0, 40.0, 80.0, 66.67),
        ("Jeans", 2025, 2, "February", 1, 50.0, 60.0, -10.0, -20.0),
        ("Hats", 2025, 12, "December", 2, 25.0, 10.0, 15.0, 60.0),
        ("Socks", 2025, 12, "December", 1, 150.0, 5.0, 145.0, 96.67),
    ]


def test_return_adjusted_margin(tables):
    sales, stock = tables
    assert rows(margin.return_adjusted_margin(sales, stock, YEAR)) == [
        ("Jeans", 2025, 1, "January", 120.0, 40.0, 45.0, 20.0, 80.0),
        ("Jeans", 2025, 2, "February", 50.0, 60.0, 0.0, 0.0, -20.0),
        ("Socks", 2025, 6, "June", 0.0, 0.0, 10.0, 4.0, 40.0),
        ("Hats", 2025, 12, "December", 25.0, 10.0, 0.0, 0.0, 60.0),
        ("Socks", 2025, 12, "December", 150.0, 5.0, 0.0, 0.0, 96.67),
    ]


def test_price_tier_margin(tables):
    sales, stock = tables
    assert rows(margin.price_tier_margin(sales, stock, YEAR)) == [
        ("Socks", 2025, 12, "December", "Luxury ($100+)", 1, 150.0, 145.0, 96.67),
        ("Jeans", 2025, 1, "January", "Luxury ($100+)", 1, 100.0, 70.0, 70.0),
        ("Hats", 2025, 12, "December", "Budget (<$20)", 2, 25.0, 15.0, 60.0),
        ("Jeans", 2025, 1, "January", "Mid ($20-$49)", 1, 20.0, 10.0, 50.0),
        ("Jeans", 2025, 2, "February", "Premium ($50-$99)", 1, 50.0, -10.0, -20.0),
    ]


def test_markup_covers_all_years(tables):
    sales, stock = tables
    assert rows(margin.markup(sales, stock)) == [
        ("Socks", 2025, 12, "December", 1, 1, 150.0, 5.0, 145.0, 96.67, 2900.0),
        ("Jeans", 2025, 1, "January", 2, 2, 120.0, 40.0, 80.0, 66.67, 200.0),
        ("Hats", 2025, 12, "December", 1, 2, 25.0, 10.0, 15.0, 60.0, 150.0),
        ("Socks", 2024, 12, "December", 1, 1, 6.0, 2.0, 4.0, 66.67, 200.0),
        ("Jeans", 2025, 2, "February", 1, 1, 50.0, 60.0, -10.0, -20.0, -16.67),
    ]


def test_below_cost_sales(tables):
    sales, stock = tables
    assert rows(margin.below_cost_sales(sales, stock, YEAR)) == [
        ("Jeans", 2025, 2, "February", 1, -10.0)
    ]


def test_sell_through(tables):
    _, stock = tables
    assert rows(inventory.sell_through(stock, YEAR)) == [
        ("Jeans", 2025, 1, "January", 5, 4, 1, 80.0, 40.0, 8.5, 1, 20, 8.6),
        ("Jeans", 2025, 3, "March", 1, 0, 1, 0.0, 40.0, None, None, None, None),
        ("Socks", 2025, 6, "June", 1, 1, 0, 100.0, 0.0, 2.0, 2, 2, None),
        ("Socks", 2025, 12, "December", 1, 1, 0, 100.0, 0.0, 30.0, 30, 30, None),
    ]


def test_inventory_turnover(tables):
    sales, stock = tables
    assert rows(inventory.inventory_turnover(sales, stock, YEAR)) == [
        ("Hats", 2025, 12, "December", 2, 10.0, None, None, None),
        ("Jeans", 2025, 1, "January", 2, 40.0, 160.0, 0.25, 120.0),
        ("Jeans", 2025, 2, "February", 1, 60.0, None, None, None),
    ]


def test_gmroi(tables):
    sales, stock = tables
    assert rows(inventory.gmroi(sales, stock, YEAR)) == [
        ("Socks", 150.0, 5.0, 145.0, 4.5, 32.222, 96.67),
        ("Jeans", 170.0, 100.0, 70.0, 100.0, 0.7, 41.18),
    ]


def test_rfm_segments(tables):
    sales, _ = tables
    assert rows(rfm.rfm_segments(sales, YEAR, AS_OF)) == [
        (3, 2, 1, 150.0, 150.0, 5, 1, 4, "514", "Lost"),
        (5, 30, 1, 34.0, 34.0, 5, 1, 2, "512", "New Customer"),
        (1, 335, 3, 170.0, 56.67, 1, 4, 4, "144", "Cannot Lose"),
    ]


def test_rfm_segment_summary(tables):
    sales, _ = tables
    summary = rfm.rfm_segment_summary(rfm.rfm_segments(sales, YEAR, AS_OF))
    assert rows(summary) == [
        ("Cannot Lose", 1, 170.0, 170.0, 3.0, 335.0, 1.52),
        ("Lost", 1, 150.0, 150.0, 1.0, 2.0, 75.0),
        ("New Customer", 1, 34.0, 34.0, 1.0, 30.0, 1.13),
    ]
