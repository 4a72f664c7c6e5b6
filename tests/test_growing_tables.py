"""Tables stored as directories, and tables that grow between two runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storeledger.functions import Period
from storeledger.operators import quality, rfm
from storeledger.plans import jobs, runs, writes
from storeledger.sources import read_table
from storeledger.sources.storage import job_dir
from storeledger.streaming import ingest, reports
from tests.conftest import sample_dir

TABLES = ("order_items", "inventory_items", "order_item_updates", "products")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def as_directories(spark) -> str:
    """The smallest sample, each table a directory of several part files."""
    folder = tempfile.mkdtemp(prefix="directories-")
    for name in TABLES:
        table = read_table(spark, sample_dir("sf0.001"), name)
        table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (reports.stream_monthly_margin, jobs.monthly_margin),
        (reports.stream_rfm_metrics, jobs.rfm_metrics),
        (reports.stream_return_rate_by_category_month, jobs.return_rate_by_category_month),
        (ingest.stream_order_item_updates_merge, runs.apply_order_item_updates),
    ],
)
def test_streams_read_directory_tables(spark, as_directories, stream, batch):
    expected = rows(batch(spark, as_directories))
    assert expected
    assert rows(stream(spark, as_directories)) == expected


def test_new_order_lines_reach_the_change_table(spark):
    folder = tempfile.mkdtemp(prefix="growing-")
    lines = read_table(spark, sample_dir("sf0.001"), "order_items")
    feed = read_table(spark, sample_dir("sf0.001"), "order_item_updates")
    lines.write.parquet(os.path.join(folder, "order_items.parquet"))
    feed.write.parquet(os.path.join(folder, "order_item_updates.parquet"))
    before = rows(runs.apply_order_item_updates(spark, folder))
    # Five made-up lines that arrive after the first run.
    added = lines.dropDuplicates(["id"]).limit(5).withColumn("id", F.col("id") + 10_000_000)
    added = spark.createDataFrame(added.collect(), lines.schema)
    added.write.mode("append").parquet(os.path.join(folder, "order_items.parquet"))
    after = rows(runs.apply_order_item_updates(spark, folder))
    assert len(after) == len(before) + 5
    assert set(map(repr, before)) < set(map(repr, after))
    assert rows(runs.apply_order_item_updates(spark, folder)) == after


def test_an_upsert_reads_only_touched_buckets(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="buckets-"), "table")
    first = spark.range(200).withColumn("v", F.lit(1))
    writes.upsert(spark, path, first, "id", lambda df: df.groupBy("id").agg(F.max("v").alias("v")))
    plans = []

    def resolve(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.groupBy("id").agg(F.max("v").alias("v"))

    writes.upsert(spark, path, spark.createDataFrame([(7, 2)], "id long, v int"), "id", resolve)
    assert "PartitionFilters: [isnotnull(_bucket" in plans[0]
    assert rows(writes.read_keyed(spark, path)) == rows(first.withColumn("v", F.expr("if(id = 7, 2, 1)")))


def test_backfill_adds_a_year_and_reruns_one(spark):
    sales = read_table(spark, sample_dir("sf0.001"), "order_items")
    stock = read_table(spark, sample_dir("sf0.001"), "inventory_items")
    out, whole = tempfile.mkdtemp(prefix="backfill-"), tempfile.mkdtemp(prefix="backfill-")
    early = sales.where("created_at < '2025-01-01'")
    runs.backfill(early, stock, out, [2024])
    got = runs.backfill(sales, stock, out, [2024, 2025])
    assert got == runs.backfill(sales, stock, whole, [2024, 2025])
    markup = os.path.join("markup", "all_years")
    both = [rows(spark.read.parquet(os.path.join(base, markup))) for base in (out, whole)]
    assert both[0] == both[1]
    assert runs.backfill(sales, stock, out, [2024, 2025], rerun_years=[2024]) == got


def exact_percentile(values: list[int], q: Fraction) -> float:
    """Interpolated percentile of whole cents, rounded half up, in dollars."""
    values = sorted(values)
    rank = q * (len(values) - 1)
    low = int(rank)
    high = min(low + 1, len(values) - 1)
    found = values[low] + (rank - low) * (values[high] - values[low])
    return int(found + Fraction(1, 2)) / 100


@pytest.mark.parametrize("spends", [[15, 18], [15, 18, 20, 31], [1, 2, 4, 7, 11, 16, 22, 29, 37, 46, 57]])
def test_percentiles_round_half_cents_up(spark, spends):
    at = dt.datetime(2025, 5, 1, 12)
    lines = [(i, i, i, 1, i, "Complete", at, None, None, None, c / 100) for i, c in enumerate(spends)]
    schema = read_table(spark, sample_dir("sf0.001"), "order_items").schema
    got = rfm.rfm_percentiles(spark.createDataFrame(lines, schema), Period.calendar_year(2025))
    got = {row.metric: row for row in got.collect()}["monetary"]
    assert list(got)[1:] == [exact_percentile(spends, Fraction(p, 100)) for p in (25, 50, 75, 90)]


def test_customer_sketch_is_exact_when_small(spark):
    at = dt.datetime(2025, 5, 1, 12)
    sales = spark.range(60_000).select(
        "id",
        F.col("id").alias("order_id"),
        F.when(F.col("id") < 3000, F.col("id") % 1000).otherwise(F.col("id")).alias("user_id"),
        F.lit(1).cast("long").alias("product_id"),
        (F.col("id") >= 3000).cast("long").alias("inventory_item_id"),
        F.lit("Complete").alias("status"),
        F.lit(at).alias("created_at"),
        *[F.lit(None).cast("timestamp").alias(f"{x}_at") for x in ("shipped", "delivered", "returned")],
        F.lit(1.0).alias("sale_price"),
    )
    stock = spark.createDataFrame(
        [(0, 1, at, 1.0, "few"), (1, 1, at, 1.0, "many")],
        "id long, product_id long, created_at timestamp, cost double, product_category string",
    )
    got = rfm.active_customers_approx(sales, stock, Period.calendar_year(2025)).collect()
    got = {row.product_category: row.customers_approx for row in got}
    assert got["few"] == 1000
    assert abs(got["many"] - 57_000) < 0.03 * 57_000


def test_a_stop_before_markup_leaves_it_to_the_next_run(spark, monkeypatch):
    sales = read_table(spark, sample_dir("sf0.001"), "order_items")
    stock = read_table(spark, sample_dir("sf0.001"), "inventory_items")
    out, whole = tempfile.mkdtemp(prefix="backfill-"), tempfile.mkdtemp(prefix="backfill-")
    runs.backfill(sales.where("created_at >= '2025-01-01'"), stock, out, [2025])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        written = writes.write_report
        # Stop once the year is complete, right before markup.
        patch.setattr(writes, "write_report", lambda df, path: stop() if "markup" in path else written(df, path))
        with pytest.raises(RuntimeError):
            runs.backfill(sales, stock, out, [2024, 2025])
    assert runs.backfill(sales, stock, out, [2024, 2025]) == runs.backfill(sales, stock, whole, [2024, 2025])
    markup = os.path.join("markup", "all_years")
    assert rows(spark.read.parquet(os.path.join(out, markup))) == rows(spark.read.parquet(os.path.join(whole, markup)))


def test_schema_report_is_written_before_the_run_fails(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    for name in ("order_items", "inventory_items"):
        table = read_table(spark, sample_dir("sf0.001"), name).drop("shipped_at")
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(quality.MissingColumnsError):
        jobs.input_schema_check(spark, folder)
    report = spark.read.parquet(os.path.join(job_dir(spark, "input_schema_check", folder), "report"))
    absent = [(r.table_name, r.column_name, r.null_rows) for r in report.where("not present").collect()]
    assert absent == [("order_items", "shipped_at", None)] and report.count() == 13


def test_groups_without_prices_agree(spark):
    folder = tempfile.mkdtemp(prefix="prices-")
    sales = read_table(spark, sample_dir("sf0.001"), "order_items")
    sales = sales.withColumn("sale_price", F.lit(None).cast("double"))
    sales.write.parquet(os.path.join(folder, "order_items.parquet"))
    stock = read_table(spark, sample_dir("sf0.001"), "inventory_items")
    stock.write.parquet(os.path.join(folder, "inventory_items.parquet"))
    got = runs.margin_consistency_checks(spark, folder).collect()
    assert [(r.check_name, r.groups_failed) for r in got if r.groups_failed] == []
    assert all(r.groups_compared for r in got)
