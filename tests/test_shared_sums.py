"""Reports over sums that several of them share, against the same reports over single rows.

All order lines and stock units here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from storeledger.functions import Period
from storeledger.operators import inventory, margin
from storeledger.plans import runs, writes
from storeledger.sources import read_table, schema
from tests.conftest import sample_dir

YEAR = Period.calendar_year(2025)
MOMENTS = [
    None,
    dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 1, 31, 23, 59, 59, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 2, 10, tzinfo=dt.timezone.utc),
    dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
]


def odd_tables(spark):
    """Lines and units with nulls anywhere, repeated ids and prices on the bounds of tiers."""
    rnd = random.Random(5)
    statuses = ["Complete", "Shipped", "Returned", "returned", "Cancelled", "", None]
    prices = [None, 0.0, 5.0, 19.99, 20.0, 60.0, 150.0]
    lines = [
        (rnd.choice([None, i, 1]), rnd.randrange(90), rnd.choice([None, 1, 2]), 1, rnd.randrange(60),
         rnd.choice(statuses), rnd.choice(MOMENTS), rnd.choice(MOMENTS), None, None, rnd.choice(prices))
        for i in range(1500)
    ]
    stock = [
        (rnd.choice([i, 1]), 1, rnd.choice(MOMENTS), rnd.choice(MOMENTS), rnd.choice([None, 5.0, 20.0, 80.0]),
         rnd.choice([None, "a", "b"]), *[None] * 6)
        for i in range(60)
    ]
    return spark.createDataFrame(lines, schema.ORDER_ITEMS), spark.createDataFrame(stock, schema.INVENTORY_ITEMS)


def test_summed_rows_give_the_same_reports(spark):
    sales, stock = odd_tables(spark)
    costed = margin.costed_kept_lines(sales, stock)
    summed, months = margin.summed_lines(costed), inventory.stock_months(stock)
    single = runs.margin_reports(sales, stock, YEAR, costed) | runs.inventory_reports(sales, stock, YEAR, costed)
    shared = runs.margin_reports(sales, stock, YEAR, costed, summed)
    shared |= runs.inventory_reports(sales, stock, YEAR, summed, months)
    for name, report in single.items():
        rows = report.collect()
        assert rows and shared[name].collect() == rows, name
    assert summed.count() < costed.count() / 2


@pytest.fixture
def files_read(monkeypatch):
    """By the last two folders of each written report: the files that it is computed from, and its plan."""
    read, write = {}, writes.write_report

    def watched(df, path):
        read["/".join(path.split("/")[-2:])] = " ".join([*df.inputFiles(), df._jdf.queryExecution().executedPlan().toString()])
        return write(df, path)

    monkeypatch.setattr(writes, "write_report", watched)
    return read


def test_published_reports_share_their_scans(spark, tmp_path, files_read):
    sales, stock = [read_table(spark, sample_dir("sf0.001"), name) for name in ("order_items", "inventory_items")]
    runs.publish_reports(sales, stock, str(tmp_path))
    read = {os.path.basename(path): files for path, files in files_read.items()}
    assert set(read) == set(runs.REPORT_KEYS)
    assert [name for name, files in read.items() if "costed_lines" in files] == ["markup"]
    assert [name for name, files in read.items() if "order_items" in files] == ["rfm_segments"]
    assert not any("inventory_items" in files for files in read.values())


def test_backfill_reads_single_lines_once_for_all_years(spark, tmp_path, files_read):
    sales, stock = odd_tables(spark)
    got = runs.backfill(sales, stock, str(tmp_path / "both"), [2024, 2025])
    assert [name for name, files in files_read.items() if "costed_lines" in files] == ["markup/all_years"]
    for year in (2024, 2025):
        filters = files_read[f"rfm_segments/report_year={year}"].partition("PartitionFilters: [")[2].partition("]")[0]
        assert "order_year" in filters and f"= {year})" in filters
    # One year at a time, customers are read from the lines themselves.
    runs.backfill(sales, stock, str(tmp_path / "single"), [2024])
    assert runs.backfill(sales, stock, str(tmp_path / "single"), [2024, 2025]) == got
    for name in ("rfm_segments", "gmroi"):
        both, single = [
            spark.read.parquet(str(tmp_path / out / name / "report_year=2025")).collect() for out in ("both", "single")
        ]
        assert both and sorted(map(repr, both)) == sorted(map(repr, single))
