"""Boundaries, quirks and odd rows, on small tables built here (made up)."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.functions import Period, rounded_ratio
from storeledger.operators import inventory, margin, rfm, sales as sales_ops
from storeledger.operators.rfm import SEGMENT_RULES, segment

YEAR = Period.calendar_year(2025)
AS_OF = dt.date(2026, 1, 1)
UTC = dt.timezone.utc
SALES_DDL = (
    "id bigint, order_id bigint, user_id bigint, inventory_item_id bigint, status string, "
    "created_at timestamp, shipped_at timestamp, sale_price double"
)
STOCK_DDL = (
    "id bigint, product_category string, created_at timestamp, sold_at timestamp, cost double"
)


def at(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def test_price_tier_bounds(spark):
    prices = [19.99, 20.0, 49.99, 50.0, 99.99, 100.0, None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "id bigint, sale_price double")
    got = [r.price_tier for r in sales_ops.assign_price_tier(df).orderBy("id").collect()]
    assert got == [
        "Budget (<$20)", "Mid ($20-$49)", "Mid ($20-$49)", "Premium ($50-$99)",
        "Premium ($50-$99)", "Luxury ($100+)", "Luxury ($100+)",
    ]


def test_status_text_is_exact(spark):
    rows = [
        (1, 1, 1, 1, "Complete", at(2025, 3, 1), None, 10.0),
        (2, 2, 1, 1, "cancelled", at(2025, 3, 1), None, 10.0),
        (3, 3, 1, 1, None, at(2025, 3, 1), None, 10.0),
        (4, 4, 1, 1, "Returned ", at(2025, 3, 1), None, 10.0),
        (5, 5, 1, 1, "Cancelled", at(2025, 3, 1), None, 10.0),
        (6, 6, 1, 1, "Complete", None, None, 10.0),
        (7, 7, 1, 1, "Complete", at(2024, 12, 31, 23, 59, 59), None, 10.0),
    ]
    df = spark.createDataFrame(rows, SALES_DDL)
    kept = sorted(r.id for r in sales_ops.net_sales_lines(df, YEAR).collect())
    assert kept == [1, 2, 4]


def test_recency_and_monetary_bounds(spark):
    # One customer per boundary: last order date, spend in dollars.
    cases = [
        (dt.date(2025, 12, 3), 5), (dt.date(2025, 12, 2), 4),
        (dt.date(2025, 10, 4), 4), (dt.date(2025, 10, 3), 3),
        (dt.date(2025, 7, 6), 3), (dt.date(2025, 7, 5), 2),
        (dt.date(2025, 4, 7), 2), (dt.date(2025, 4, 6), 1),
    ]
    spends = [(34.00, 2), (33.99, 1), (67.90, 3), (67.89, 2), (132.40, 4), (132.39, 3),
              (227.90, 5), (227.89, 4)]
    rows = []
    for i, ((day, _), (spend, _)) in enumerate(zip(cases, spends)):
        when = dt.datetime.combine(day, dt.time(12), tzinfo=UTC)
        rows.append((i, 1000 + i, i, 1, "Complete", when, None, spend))
    df = spark.createDataFrame(rows, SALES_DDL)
    got = {r.user_id: (r.recency, r.r_score, r.m_score) for r in rfm.rfm_scores(df, YEAR, AS_OF).collect()}
    for i, ((day, r_expected), (_, m_expected)) in enumerate(zip(cases, spends)):
        assert got[i][0] == (AS_OF - day).days + 1
        assert got[i][1] == r_expected, (day, got[i])
        assert got[i][2] == m_expected, (i, got[i])


def test_frequency_scores_and_null_orders(spark):
    rows = []
    line = 0
    for user, orders in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 9)]:
        for o in range(orders):
            line += 1
            rows.append((line, user * 100 + o, user, 1, "Complete", at(2025, 6, 1), None, 10.0))
    rows.append((999, None, 6, 1, "Complete", at(2025, 6, 1), None, 10.0))
    df = spark.createDataFrame(rows, SALES_DDL)
    got = {r.user_id: (r.frequency, r.f_score, r.rfm_score, r.segment)
           for r in rfm.rfm_segments(df, YEAR, AS_OF).collect()}
    assert [got[u][1] for u in (1, 2, 3, 4, 5)] == [1, 3, 4, 5, 5]
    assert got[6][0] == 0 and got[6][1] is None and got[6][2] is None and got[6][3] == "Lost"


def test_rounded_spend_scores_and_null_spend(spark):
    # Decimal money is accepted too; a spend of 33.995 rounds to 34.00 first.
    from decimal import Decimal

    rows = [
        (1, 1, 1, 1, "Complete", at(2025, 6, 1), None, Decimal("33.995")),
        (2, 2, 2, 1, "Complete", at(2025, 6, 1), None, None),
    ]
    df = spark.createDataFrame(rows, SALES_DDL.replace("sale_price double", "sale_price decimal(18,6)"))
    got = {r.user_id: r.m_score for r in rfm.rfm_scores(df, YEAR, AS_OF).collect()}
    assert got == {1: 2, 2: 5}


def test_all_score_triples_follow_first_match_rules(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in (1, 3, 4, 5) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = {(r.r_score, r.f_score, r.m_score): r.seg
           for r in df.select("*", segment().alias("seg")).collect()}

    def by_hand(r, f, m):
        for rule in SEGMENT_RULES:
            ok = all(
                (lo is None or v >= lo) and (hi is None or v <= hi)
                for v, (lo, hi) in ((r, rule.r), (f, rule.f), (m, rule.m))
            )
            if ok:
                return rule.name
        return "Lost"

    assert all(got[t] == by_hand(*t) for t in triples)
    counts = {}
    for t in triples:
        counts[got[t]] = counts.get(got[t], 0) + 1
    assert counts == {
        "Champion": 8, "Loyal": 19, "Potentially Loyal": 18, "New Customer": 4, "Promising": 4,
        "Need Attention": 2, "At Risk": 4, "Cannot Lose": 4, "Hibernating": 2, "Lost": 35,
    }


def test_null_cost_profit_quirk_and_zero_revenue(spark):
    stock = spark.createDataFrame(
        [(1, "A", at(2025, 1, 1), None, 4.0), (2, "A", at(2025, 1, 1), None, None),
         (3, "B", at(2025, 1, 1), None, 5.0)],
        STOCK_DDL,
    )
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, "Complete", at(2025, 2, 1), None, 10.0),
         (2, 2, 1, 2, "Complete", at(2025, 2, 1), None, 20.0),
         (3, 3, 1, 3, "Complete", at(2025, 2, 1), None, 0.0)],
        SALES_DDL,
    )
    m1 = {r.product_category: r for r in margin.monthly_margin(lines, stock, YEAR).collect()}
    m4 = {r.product_category: r for r in margin.markup(lines, stock).collect()}
    assert m1["A"].profit == 26.0 and m4["A"].gross_profit == 6.0
    assert m1["B"].profit_margin is None and m4["B"].gross_margin_pct is None


def test_null_category_never_joins(spark):
    stock = spark.createDataFrame(
        [(1, None, at(2025, 1, 1), at(2025, 1, 5), 4.0), (2, None, at(2025, 1, 2), None, 6.0)],
        STOCK_DDL,
    )
    lines = spark.createDataFrame(
        [(1, 1, 1, 1, "Complete", at(2025, 1, 5), at(2025, 1, 6), 10.0)], SALES_DDL
    )
    turnover = inventory.inventory_turnover(lines, stock, YEAR).collect()
    assert len(turnover) == 1 and turnover[0].inventory_cost_received is None
    assert inventory.gmroi(lines, stock, YEAR).count() == 0


def test_empty_inputs_keep_schema(spark):
    lines = spark.createDataFrame([], SALES_DDL)
    stock = spark.createDataFrame([], STOCK_DDL)
    out = margin.monthly_margin(lines, stock, YEAR)
    assert out.count() == 0
    assert out.columns == [
        "product_category", "year", "month", "month_name", "total_order", "revenue", "COGS",
        "profit", "profit_margin",
    ]
    assert rfm.rfm_segment_summary(rfm.rfm_segments(lines, YEAR, AS_OF)).count() == 0


@pytest.mark.parametrize(
    "num, den, places, factor, expected",
    [(1, 8, 2, 100, 12.5), (1, 800, 2, 100, 0.13), (-1, 800, 2, 100, -0.13), (1, 3, 2, 100, 33.33),
     (2, 3, 2, 100, 66.67), (5, 0, 2, 100, None), (0, 7, 1, 1, 0.0), (-7, -2, 0, 1, 4.0)],
)
def test_rounded_ratio_half_away_from_zero(spark, num, den, places, factor, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    got = df.select(rounded_ratio(F.col("n"), F.col("d"), places, factor).alias("x")).first().x
    assert got == expected


def test_sale_before_receipt_and_midnight_crossing(spark):
    stock = spark.createDataFrame(
        [(1, "A", at(2025, 3, 10), at(2025, 3, 8), 1.0),
         (2, "A", at(2025, 3, 10, 23), at(2025, 3, 11, 1), 1.0)],
        STOCK_DDL,
    )
    days = {r.id: r.days_to_sell for r in inventory.unit_days_to_sell(stock).collect()}
    assert days == {1: -2, 2: 1}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from storeledger.plans import jobs
    from storeledger.sources import read_table

    sales = read_table(spark, sf001, "order_items")
    stock = read_table(spark, sf001, "inventory_items")
    a = margin.markup(sales, stock).collect()
    b = margin.markup(sales.repartition(13), stock.repartition(3)).collect()
    assert a == b
    c = jobs.rfm_segment_summary(spark, sf001).collect()
    d = rfm.rfm_segment_summary(
        rfm.rfm_segments(sales.repartition(11), YEAR, AS_OF)
    ).collect()
    assert c == d


def test_monthly_snapshots_match_one_segmentation_per_month(spark):
    # Made-up lines: orders whose lines fall in months 1, 11, 12, 13 and 20
    # apart, lines without an order id or user, and one customer with many
    # orders in the same months.
    rows = []
    spans = [(at(2024, 3, 5), at(2024, 4, 2)), (at(2024, 2, 1), at(2025, 1, 31)),
             (at(2024, 5, 9), at(2025, 5, 9)), (at(2024, 6, 30, 23, 59, 59), at(2025, 7, 1)),
             (at(2023, 11, 15), at(2025, 7, 20))]
    for k, (a, b) in enumerate(spans):
        rows.append((len(rows), 100 + k, 1 + k % 2, 1, "Complete", a, None, 25.0 + k))
        rows.append((len(rows), 100 + k, 1 + k % 2, 1, "Shipped", b, None, 40.0))
    for k in range(40):
        when = at(2025, 1 + k % 12, 1 + k % 28, k % 24)
        rows.append((len(rows), 500 + k % 30, 7, 1, "Complete", when, None, 10.0 + k))
    rows.append((len(rows), None, 3, 1, "Complete", at(2025, 2, 2), None, 99.0))
    rows.append((len(rows), None, 3, 1, "Complete", at(2025, 9, 2), None, 1.0))
    rows.append((len(rows), 900, None, 1, "Complete", at(2025, 2, 2), None, 5.0))
    rows.append((len(rows), 901, 4, 1, "Cancelled", at(2025, 2, 2), None, 5.0))
    rows.append((len(rows), 902, 5, 1, "Complete", at(2025, 12, 31, 23, 59, 59), None, 300.0))
    df = spark.createDataFrame(rows, SALES_DDL)

    from storeledger.functions.calendar import add_months

    first, last = dt.date(2024, 1, 1), dt.date(2026, 1, 1)
    got = {
        (r.as_of, r.segment): r.customers
        for r in rfm.rfm_monthly_snapshots(df, first, last).collect()
    }
    want = {}
    month = first
    while month <= last:
        window = Period(add_months(month, -12), month)
        seg = rfm.rfm_segments(df.where(F.col("user_id").isNotNull()), window, month)
        for r in seg.groupBy("segment").count().collect():
            want[(month, r.segment)] = r["count"]
        month = add_months(month, 1)
    assert got == want


def test_center_sell_through_matches_unit_level_join(spark):
    # Made-up centres: id 2 is listed twice under different names, id 9 is
    # unknown, and one unit has no centre.
    centers = spark.createDataFrame(
        [(1, "North"), (2, "East"), (2, "East annex"), (3, "Empty")], "id bigint, name string"
    )
    units = []
    for k in range(30):
        centre = [1, 1, 1, 2, 9, None][k % 6]
        sold = at(2025, 6, 1) if k % 3 == 0 else None
        cost = None if k == 7 else 1.005 + k
        units.append((k, centre, at(2025, 1 + k % 12, 3), sold, cost))
    units.append((99, 1, at(2024, 12, 31, 23, 59, 59), None, 50.0))
    stock = spark.createDataFrame(
        units,
        "id bigint, product_distribution_center_id bigint, created_at timestamp, "
        "sold_at timestamp, cost double",
    )
    got = sorted((tuple(r) for r in inventory.center_sell_through(stock, centers, YEAR).collect()), key=repr)

    in_year = stock.where((F.col("created_at") >= at(2025, 1, 1)) & (F.col("created_at") < at(2026, 1, 1)))
    dims = centers.select(F.col("id").alias("center_id"), F.col("name").alias("center_name"))
    flat = in_year.join(dims, in_year["product_distribution_center_id"] == dims["center_id"], "left")
    want = []
    for r in flat.groupBy("center_id", "center_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("sold_at").isNotNull()).alias("s"),
        F.sum(F.when(F.col("sold_at").isNull(), F.round(F.col("cost") * 100).cast("long")).otherwise(0)).alias("d"),
    ).collect():
        pct = float(Decimal(100 * r.s / r.n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        want.append((r.center_id, r.center_name, r.n, r.s, pct, (r.d or 0) / 100))
    assert got == sorted(want, key=repr)
    assert {(r[0], r[1]) for r in got} == {(1, "North"), (2, "East"), (2, "East annex"), (None, None)}
