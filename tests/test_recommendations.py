"""Recommendations and refreshed reports, against sets and plain SQL.

The order lines of the first test are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from storeledger.operators import changes, checks, recommendations
from storeledger.plans import runs
from storeledger.sources import read_table, schema
from storeledger.sources.storage import job_dir
from tests.compare import duckdb_rows

FIRST, SECOND = dt.date(2025, 10, 1), dt.date(2026, 1, 1)


def test_lists_follow_own_purchases(spark):
    # Products 1 and 2 go together, as do 3 and 4; 5 sells most, on its own.
    day = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    baskets = [(user, pair) for user in range(40) for pair in ((1, 2) if user % 2 else (3, 4),)]
    baskets += [(100 + user, (5,)) for user in range(60)] + [(200, (1,)), (201, (3,)), (None, (6,))]
    rows = [(order, user, product) for order, (user, pair) in enumerate(baskets) for product in pair]
    sales = [(n, o, u, p, n, "Complete", day, None, None, None, 1.0) for n, (o, u, p) in enumerate(rows)]
    got = recommendations.product_recommendations(spark.createDataFrame(sales, schema.ORDER_ITEMS), [FIRST], FIRST)
    lists = {}
    for row in got.orderBy("rank").collect():
        lists.setdefault(row.user_id, []).append(row.product_id)
        assert row["rank"] == len(lists[row.user_id]) and row.bought is None
    assert lists[200][0] == 2 and lists[201][0] == 4
    assert sorted(lists[200]) == [2, 3, 4, 5, 6] and None not in lists


def test_every_list_is_full_and_permitted(spark, sf001):
    sales = read_table(spark, sf001, "order_items")
    got = runs.product_recommendations(spark, sf001).toPandas()
    net = duckdb_rows(sf001, """
        SELECT DISTINCT user_id, product_id, CAST(timezone('UTC', created_at) AS DATE) AS day FROM order_items
        WHERE status NOT IN ('Cancelled', 'Returned') AND created_at IS NOT NULL""")
    net["day"] = net["day"].dt.date
    for as_of, since, until in ((FIRST, dt.date(2024, 10, 1), SECOND), (SECOND, dt.date(2025, 1, 1), None)):
        recent = net[(net.day >= since) & (net.day < as_of)]
        offered = set(recent.product_id.dropna())
        owned = net[net.day < as_of].groupby("user_id").product_id.agg(set).to_dict()
        lists = got[got.as_of == as_of].sort_values("rank").groupby("user_id").agg(list)
        assert set(lists.index) == set(recent.user_id.dropna())
        for user, row in lists.iterrows():
            permitted = offered - owned[user]
            assert set(row.product_id) <= permitted and len(set(row.product_id)) == len(row.product_id)
            assert row["rank"] == list(range(1, min(10, len(permitted)) + 1))
        if until:
            later = net[(net.day >= as_of) & (net.day < until)].groupby("user_id").product_id.agg(set).to_dict()
            hits = pairs = 0
            for user, row in lists.iterrows():
                taken = later.get(user, set())
                assert row.bought == [p in taken for p in row.product_id]
                pairs += len(offered - owned[user])
                hits += len((offered - owned[user]) & taken)
            assert got[got.as_of == as_of].bought.astype(bool).mean() > hits / pairs
    earlier = sales.where("created_at < '2025-10-01'")
    again = recommendations.product_recommendations(earlier, [FIRST], FIRST).drop("bought").collect()
    first = got[got.as_of == FIRST]
    assert {tuple(r) for r in again} == set(zip(first.as_of, first.user_id, first["rank"], first.product_id))


def test_offers_meet_in_one_shuffle_whatever_the_slices(spark, sf001, monkeypatch):
    sales = read_table(spark, sf001, "order_items")
    lists = recommendations.recommendations_as_of(sales, FIRST, FIRST)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, _offer", plan)
    expected = sorted(map(tuple, lists.collect()), key=str)
    monkeypatch.setattr(recommendations, "TOP_PRODUCTS", 11)
    monkeypatch.setattr(recommendations, "OWNED_PER_SLICE", 1)
    sliced = recommendations.recommendations_as_of(sales, FIRST, FIRST)
    assert sorted(map(tuple, sliced.collect()), key=str) == expected


def test_changed_rows_tell_every_kind(spark):
    old = spark.createDataFrame([(None, 1, 1.0), ("a", 1, None), ("b", 1, 2.0), ("c", 1, None)], "k string, m int, v double")
    new = spark.createDataFrame([(None, 1, 1.0), ("a", 1, None), ("b", 1, 3.0), ("d", 1, None), ("d", 2, None)], old.schema)
    assert tuple(checks.changed_rows(old, new, ["k", "m"]).first()) == (2, 1, 1, 5)
    assert tuple(checks.changed_rows(new, new, ["k", "m"]).first()) == (0, 0, 0, 5)
    assert tuple(checks.changed_rows(old.limit(0), new.limit(0), ["k", "m"]).first()) == (0, 0, 0, 0)


def test_refresh_counts_and_settles(spark, sf001, tmp_path):
    got = {r.report: r for r in runs.refresh_reports_from_changes(spark, sf001).collect()}
    assert list(got) == list(runs.REPORT_KEYS)
    # Stock isn't in the feed, so the report that reads only stock can't change.
    assert got["sell_through"][1:4] == (0, 0, 0)

    # Customers with net lines in 2025, by plain SQL over both versions of the lines. Lines
    # without a customer form one segment row of their own.
    users = """SELECT DISTINCT coalesce(user_id, -1) AS user_id FROM ({})
               WHERE status NOT IN ('Cancelled', 'Returned') AND year(timezone('UTC', created_at)) = 2025"""
    old, new = [
        set(duckdb_rows(sf001, users.format(lines)).user_id)
        for lines in ("SELECT * FROM order_items", changes.APPLY_ORDER_ITEM_UPDATES_SQL)
    ]
    segments = got["rfm_segments"]
    assert (segments.rows_added, segments.rows_removed, segments.rows_total) == (len(new - old), len(old - new), len(new))
    assert segments.rows_changed > 0 and got["monthly_margin"].rows_changed > 0

    current = os.path.join(job_dir(spark, "refresh_reports_from_changes", sf001), "current")
    lines = spark.read.parquet(os.path.join(current, "order_lines"))
    feed = read_table(spark, sf001, "order_item_updates")
    units = read_table(spark, sf001, "inventory_items").dropDuplicates(["id"])
    again = runs.refresh_reports(current, str(tmp_path / "again"), lines, feed, units)
    assert again.where(F.expr("rows_added + rows_removed + rows_changed > 0")).count() == 0
