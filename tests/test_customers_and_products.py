"""Baskets, rankings, cohorts, reorders and purchase scores, with results worked out by hand.

All order lines and stock units here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from storeledger.functions import Period
from storeledger.operators import baskets, cohorts, products, propensity, quality
from storeledger.sources import schema

UTC = dt.timezone.utc


def at(month: int, day: int, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, day, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def lines(spark):
    """Order lines from ``(id, order, user, product, unit, status, created_at, price)``."""

    def make(rows):
        full = [(*row[:7], None, None, None, row[7]) for row in rows]
        return spark.createDataFrame(full, schema.ORDER_ITEMS)

    return make


@pytest.fixture(scope="module")
def units(spark):
    """Stock units from ``(id, product, created_at, sold_at, cost, category)``."""

    def make(rows):
        return spark.createDataFrame([(*row, *[None] * 6) for row in rows], schema.INVENTORY_ITEMS)

    return make


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_pairs_count_orders_not_lines(lines):
    day = at(1, 1)
    sales = lines(
        [
            (1, 1, 1, 10, 1, "Complete", day, 1.0),
            (2, 1, 1, 10, 2, "Complete", day, 1.0),
            (3, 1, 1, 20, 3, "Shipped", day, None),
            (4, 1, 1, 30, 4, "Cancelled", day, 1.0),
            (5, 2, 2, 20, 5, "cancelled", None, 1.0),
            (6, 2, 2, 10, 6, "Complete", day, 1.0),
            (7, 2, 2, 30, 6, "Complete", day, 1.0),
            (8, 3, 3, 10, 7, "Complete", day, 1.0),
            (9, 4, 3, 40, 7, "Complete", day, 1.0),
            (10, None, 3, 10, 7, "Complete", day, 1.0),
            (11, None, 3, 20, 7, "Complete", day, 1.0),
            (12, 5, 3, 50, 7, None, day, 1.0),
        ]
    )
    # Four orders have a net line: 10 is in three of them, 20 in two, 30 in one.
    assert rows(baskets.products_bought_together(sales)) == [
        (10, 20, 2, 3, 2, 2 * 4 / 6),
        (10, 30, 1, 3, 1, 4 / 3),
        (20, 30, 1, 2, 1, 4 / 2),
    ]


def test_a_best_seller_is_counted_before_it_is_shuffled(lines):
    sales = lines([(1, 1, 1, 10, 1, "Complete", at(1, 1), 1.0)])
    plan = baskets.products_bought_together(sales)._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan
    plan = baskets.products_bought_together(sales)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "CartesianProduct" not in plan


def test_classes_follow_what_was_ranked_before(lines):
    day = at(6, 1)
    prices = {1: 40.0, 2: 40.0, 3: 15.0, 4: 5.0, 5: None, 6: 0.0}
    sales = lines([(p, p, 1, p, p, "Complete", day, price) for p, price in prices.items()])
    got = rows(products.product_abc_classes(sales, Period.calendar_year(2025)))
    # Exactly 80 % stand before product 3 and exactly 95 % before product 4.
    assert got == [
        (1, 40.0, 1, 40.0, "A"),
        (2, 40.0, 2, 80.0, "A"),
        (3, 15.0, 3, 95.0, "B"),
        (4, 5.0, 4, 100.0, "C"),
        (5, 0.0, 5, 100.0, "C"),
        (6, 0.0, 6, 100.0, "C"),
    ]
    free = products.product_abc_classes(sales.where("product_id > 4"), Period.calendar_year(2025))
    assert rows(free) == [(5, 0.0, 1, None, "C"), (6, 0.0, 2, None, "C")]


@pytest.mark.parametrize("slices", [1, 2, 7, 1000])
def test_ranks_and_sums_run_on_across_slices(spark, slices):
    rnd = random.Random(slices)
    values = [(key, rnd.choice([0, 0, 5, rnd.randrange(10_000)])) for key in range(500)]
    df = spark.createDataFrame(values, "key long, v long").repartition(6)
    got = products.ranked_with_totals(df, "key", "v", slices).collect()
    order = sorted(values, key=lambda row: (-row[1], row[0]))
    before = 0
    expected = {}
    for rank, (key, v) in enumerate(order, 1):
        expected[key] = (v, rank, before, sum(v for _, v in values))
        before += v
    assert {r.key: (r.v, r["rank"], r._before, r._all) for r in got} == expected


def test_reorders_at_the_border(spark, lines, units):
    # Product 1 sells 3 units in 90 days: one unit lasts exactly 30 days. Product 2
    # sells 4, so that one unit is too few. Product 3 has no stock, nor a catalogue row.
    sold = [(1, 3), (2, 4), (3, 1)]
    sales = [(10 * p + i, i, 1, p, 0, "Complete", at(12, 1 + i), 1.0) for p, n in sold for i in range(n)]
    sales += [sales[0], (90, 1, 1, 3, 0, "Returned", at(12, 1), 1.0), (91, 1, 1, 4, 0, "Complete", at(9, 1), 1.0)]
    sales += [(92, 1, 1, 3, 0, "Complete", dt.datetime(2025, 10, 2, 23, 59, tzinfo=UTC), 1.0)]
    stock = [(1, 1, at(1, 1), None, 1.0, "x"), (2, 2, at(1, 1), at(1, 5, 2026), 1.0, "x")]
    stock += [stock[0], (3, 3, at(1, 1), at(3, 1), 1.0, "x"), (4, 3, at(1, 2, 2026), None, 1.0, "x")]
    catalogue = [(p, 1.0, "x", "n", "b", 1.0, "Men", f"sku{p}", 7) for p in (1, 2)]
    got = products.replenishment_plan(
        lines(sales), units(stock), spark.createDataFrame(catalogue, schema.PRODUCTS), dt.date(2026, 1, 1)
    )
    assert rows(got) == [
        (1, "sku1", 7, 3, 1, 30.0, 0),
        (2, "sku2", 7, 4, 1, 22.5, 1),
        (3, None, None, 1, 0, 0.0, 1),
    ]


def test_cohorts_start_whole(lines):
    sales = lines(
        [
            (1, 1, 1, 1, 1, "Complete", at(11, 30, 2024), 10.0),
            (2, 2, 1, 1, 1, "Complete", at(1, 1), 5.0),
            (3, 3, 2, 1, 1, "Complete", at(11, 1, 2024), None),
            (4, 4, 3, 1, 1, "Returned", at(11, 1, 2024), 1.0),
            (5, 5, 3, 1, 1, "Complete", at(1, 31), 2.5),
            (6, 6, None, 1, 1, "Complete", at(1, 31), 2.5),
            (7, 7, 4, 1, 1, "Complete", None, 2.5),
            (8, 8, 5, 1, 1, "Complete", at(11, 2, 2024), 1.0),
        ]
    )
    november, january = dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    assert rows(cohorts.customer_cohort_retention(sales)) == [
        (november, 0, 3, 3, 100.0, 11.0),
        (november, 2, 3, 1, 33.33, 5.0),
        (january, 0, 1, 1, 100.0, 2.5),
    ]


def test_each_issue_alone_and_together(lines, units):
    early, late = at(1, 1), at(2, 1)
    stock = [
        (1, 1, early, late, 1.0, "fine"),
        (2, 1, early, late, 1.0, "no line"),
        (3, 1, early, None, 1.0, "no sale"),
        (4, 1, early, late, 1.0, "twice"),
        (5, 1, late, early, 1.0, "before"),
        (6, 1, late, early, None, None),
        (7, 1, early, None, 1.0, "returned"),
        (8, 1, early, None, 1.0, "no sale, twice"),
        (9, 1, early, late, 1.0, "returned sale"),
    ]
    of_unit = [1, 3, 4, 4, 5, 8, 8]
    sales = [(i, i, 1, 1, unit, "Complete", late, 1.0) for i, unit in enumerate(of_unit)]
    sales += [(20, 1, 1, 1, 7, "Returned", late, 1.0), (21, 1, 1, 1, 2, "Cancelled", late, 1.0)]
    sales += [(22, 1, 1, 1, 9, "Returned", late, 1.0), (23, 1, 1, 1, 99, "Complete", late, 1.0), sales[0]]
    got = quality.stock_sales_reconciliation(lines(sales), units([*stock, stock[2]]))
    found = {(r.inventory_item_id, r.issue, r.net_lines) for r in got.collect()}
    assert got.count() == len(found)
    assert found == {
        (2, "sold_without_line", 0),
        (3, "line_without_sale", 1),
        (4, "sold_twice", 2),
        (5, "sold_before_received", 1),
        (6, "sold_without_line", 0),
        (6, "sold_before_received", 0),
        (8, "line_without_sale", 2),
        (8, "sold_twice", 2),
    }


FIRST, SECOND = dt.date(2025, 10, 1), dt.date(2026, 1, 1)


def made_up_customers(lines):
    """Two thousand customers: every third buys monthly, the others once or twice."""
    rnd = random.Random(1)
    sales = []
    for user in range(2000):
        months = range(24) if user % 3 == 0 else rnd.sample(range(24), rnd.randint(1, 2))
        for month in months:
            day = dt.datetime(2024 + month // 12, month % 12 + 1, rnd.randint(1, 28), tzinfo=UTC)
            sales.append((len(sales), len(sales), user, 1, 1, "Complete", day, 1.0))
    return lines(sales)


def test_scores_know_nothing_of_what_comes_after(lines):
    sales = made_up_customers(lines)
    scores = propensity.repeat_purchase_scores(sales, [FIRST, SECOND], SECOND)
    quality_row = propensity.ranking_quality(scores).collect()
    assert [row.as_of for row in quality_row] == [FIRST]
    assert quality_row[0].auc > 0.8 and quality_row[0].mean_of_buyers > quality_row[0].mean_of_others + 0.3
    assert scores.where("probability IS NULL OR probability < 0 OR probability > 1").count() == 0
    assert scores.where("(bought IS NULL) <> (as_of = '2026-01-01')").count() == 0

    def of_first(df):
        found = propensity.repeat_purchase_scores(df, [FIRST, SECOND], SECOND).where(F.col("as_of") == FIRST)
        return {r.user_id: r.probability for r in found.collect()}

    earlier = sales.where(F.col("created_at") < "2025-10-01")
    assert of_first(sales) == of_first(earlier.repartition(3))
    recent = sales.where("created_at >= '2024-10-01' AND created_at < '2025-10-01'").select("user_id").distinct()
    assert len(of_first(sales)) == recent.count()


def test_ranking_quality_of_a_small_table(spark):
    table = [(FIRST, 1, 0.9, True), (FIRST, 2, 0.5, True), (FIRST, 3, 0.5, False), (FIRST, 4, 0.1, False)]
    scores = spark.createDataFrame(table, "as_of date, user_id long, probability double, bought boolean")
    row = propensity.ranking_quality(scores).first()
    assert (row.customers, row.buyers, row.auc) == (4, 2, 3.5 / 4)
    assert row.mean_of_buyers == pytest.approx(0.7) and row.mean_of_others == pytest.approx(0.3)
