"""Workload runs: write the reports as tables, backfill years, apply changes.

Every run writes under ``job_dir`` (the shared checkpoint folder of the
session, keyed by job and source folder), so a rerun finds and replaces its
own tables and a restarted backfill finds the years already complete.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions import Period, utc_clock
from storeledger.functions import sqltext as sq
from storeledger.operators import (
    changes,
    checks,
    forecast,
    inventory,
    margin,
    propensity,
    recommendations,
    repairs,
    rfm,
)
from storeledger.operators.sales import net_sales_lines
from storeledger.plans import writes
from storeledger.plans.jobs import AS_OF, REPORT_PERIOD, REPORT_YEAR
from storeledger.sources import files, read_table
from storeledger.sources.schema import ORDER_LINE_COLUMNS
from storeledger.sources.storage import job_dir

_log = logging.getLogger(__name__)
RUN_SCHEMA = "report string, rows_written bigint"
REFRESH_SCHEMA = "report string, rows_added bigint, rows_removed bigint, rows_changed bigint, rows_total bigint"
BACKFILL_SCHEMA = "report string, year bigint, rows_written bigint"

Report = Callable[[DataFrame, DataFrame, Period], DataFrame]


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "order_items"), read_table(spark, folder, "inventory_items")


def _summary(spark: SparkSession, rows: list[tuple], schema: str = RUN_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def margin_reports(
    sales: DataFrame,
    stock: DataFrame,
    period: Period,
    costed: DataFrame | None = None,
    summed: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """``summed`` holds the ``costed`` lines added up, for all reports that don't count orders."""
    few = costed if summed is None else summed
    return {
        "monthly_margin": margin.monthly_margin(sales, stock, period, few),
        "return_adjusted_margin": margin.return_adjusted_margin(sales, stock, period, few),
        "price_tier_margin": margin.price_tier_margin(sales, stock, period, few),
        "markup": margin.markup(sales, stock, None, costed),
        "below_cost_sales": margin.below_cost_sales(sales, stock, period, few),
    }


def inventory_reports(
    sales: DataFrame,
    stock: DataFrame,
    period: Period,
    costed: DataFrame | None = None,
    months: DataFrame | None = None,
) -> dict[str, DataFrame]:
    return {
        "sell_through": inventory.sell_through(stock, period, months),
        "inventory_turnover": inventory.inventory_turnover(sales, stock, period, costed=costed, months=months),
        "gmroi": inventory.gmroi(sales, stock, period, costed, months),
    }


def _stored(df: DataFrame, out: str, name: str) -> DataFrame:
    """Writes a table that several reports read, so that it is computed once."""
    path = os.path.join(out, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_costed_lines(sales: DataFrame, stock: DataFrame, out: str) -> DataFrame:
    """Joins lines to stock once and writes the result for all reports of a run.

    The written table also cuts the lineage: each report reads it back with
    its own period and status filters pushed into the scan, instead of
    repeating the order-line x stock shuffle join.
    """
    return _stored(margin.costed_kept_lines(sales, stock), out, "costed_lines")


def write_reports(reports: dict[str, DataFrame], out: str) -> list[tuple[str, int]]:
    return [(name, writes.write_report(df, os.path.join(out, name))) for name, df in reports.items()]


def margin_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the five margin reports (markup over all years) as tables."""
    sales, stock = _inputs(spark, folder)
    out = job_dir(spark, "margin_analysis_run", folder)
    costed = shared_costed_lines(sales, stock, out)
    return _summary(spark, write_reports(margin_reports(sales, stock, REPORT_PERIOD, costed), out))


def inventory_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Writes sell-through, turnover and GMROI as tables."""
    sales, stock = _inputs(spark, folder)
    out = job_dir(spark, "inventory_analysis_run", folder)
    costed = shared_costed_lines(sales, stock, out)
    return _summary(spark, write_reports(inventory_reports(sales, stock, REPORT_PERIOD, costed), out))


def write_customer_reports(
    sales: DataFrame, period: Period, as_of: dt.date, out: str
) -> list[tuple[str, int]]:
    """Writes segments, then the summary computed from the written segments."""
    spark = sales.sparkSession
    seg_path = os.path.join(out, "rfm_segments")
    n_seg = writes.write_report(rfm.rfm_segments(sales, period, as_of), seg_path)
    summary = rfm.rfm_segment_summary(writes.read_back(spark, seg_path))
    n_sum = writes.write_report(summary, os.path.join(out, "rfm_segment_summary"))
    return [("rfm_segments", n_seg), ("rfm_segment_summary", n_sum)]


def rfm_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the per-customer segments and the segment summary."""
    sales, _ = _inputs(spark, folder)
    out = job_dir(spark, "rfm_analysis_run", folder)
    return _summary(spark, write_customer_reports(sales, REPORT_PERIOD, AS_OF, out))


def years_present(sales: DataFrame) -> list[int]:
    """Calendar years (UTC) of the order lines; a one-row-per-year aggregate."""
    year = F.year(utc_clock(sales, "created_at")).alias("y")
    rows = sales.select(year).where(F.col("y").isNotNull()).distinct().collect()
    return sorted(int(r["y"]) for r in rows)


def customer_lines(sales: DataFrame, years: list[int], out: str) -> DataFrame:
    """What the customer reports read of the net lines of ``years``, written by ``order_year``.

    Each year's customers are then read from that year's files alone.
    """
    year = F.year(utc_clock(sales, "created_at")).alias("order_year")
    lines = net_sales_lines(sales, None).select("user_id", "order_id", "status", "created_at", "sale_price", year)
    lines = lines.where(F.col("order_year").isin(years))
    path = os.path.join(out, "customer_lines")
    lines.write.mode("overwrite").partitionBy("order_year").parquet(path)
    return sales.sparkSession.read.schema(lines.schema).parquet(path)


YEAR_BOUND = (
    "monthly_margin", "return_adjusted_margin", "price_tier_margin", "below_cost_sales",
    "sell_through", "inventory_turnover", "gmroi", "rfm_segments", "rfm_segment_summary",
)


def backfill(
    sales: DataFrame,
    stock: DataFrame,
    out: str,
    years: Iterable[int],
    rerun_years: Iterable[int] = (),
) -> list[tuple[str, int | None, int]]:
    """Writes every year-bound report for each year, plus markup over all years.

    Each (report, year) is its own partition folder ``report_year=Y``. A
    partition that committed earlier is skipped unless its year is in
    ``rerun_years``, so a stopped backfill resumes where it stopped and ends
    equal to one uninterrupted run. Markup is written anew whenever a year was:
    a mark that it is outdated is stored before the first year is written, so a
    run that stops in between leaves it to the next. The reports share tables that
    are written once for all years.
    """
    spark = sales.sparkSession
    years, redo = list(years), set(rerun_years)
    segments = os.path.join(out, "rfm_segments")
    due = [y for y in years if y in redo or not files.is_complete(spark, f"{segments}/report_year={y}")]
    by_year: DataFrame | None = None
    results: list[tuple[str, int | None, int]] = []
    costed: DataFrame | None = None
    marks = os.path.join(out, "markup", "marks")
    outdated = _outdated(spark, marks)
    for year in years:
        period = Period.calendar_year(year)
        reports: dict[str, DataFrame] = {}
        for name in YEAR_BOUND:
            path = os.path.join(out, name, f"report_year={year}")
            if files.is_complete(spark, path) and year not in redo:
                results.append((name, year, writes.read_back(spark, path).count()))
                continue
            if outdated is None:
                outdated = len(files.names(spark, marks)) + 1
                files.publish_text(spark, os.path.join(marks, f"{outdated}.outdated"), "")
            if costed is None:
                costed = shared_costed_lines(sales, stock, out)
                summed = _stored(margin.summed_lines(costed), out, "summed_lines")
                months = _stored(inventory.stock_months(stock), out, "stock_months")
            if name == "rfm_segments":
                customers = sales
                if len(due) > 1:
                    if by_year is None:
                        by_year = customer_lines(sales, due, out)
                    customers = by_year.where(F.col("order_year") == year)
                df = rfm.rfm_segments(customers, period, period.end)
            elif name == "rfm_segment_summary":
                seg = writes.read_back(spark, os.path.join(segments, f"report_year={year}"))
                df = rfm.rfm_segment_summary(seg)
            else:
                reports = reports or {
                    **margin_reports(sales, stock, period, costed, summed),
                    **inventory_reports(sales, stock, period, summed, months),
                }
                df = reports[name]
            results.append((name, year, writes.write_report(df, path)))
    markup_path = os.path.join(out, "markup", "all_years")
    if files.is_complete(spark, markup_path) and outdated is None:
        results.append(("markup", None, writes.read_back(spark, markup_path).count()))
    else:
        if costed is None:
            costed = shared_costed_lines(sales, stock, out)
        markup = margin.markup(sales, stock, None, costed)
        results.append(("markup", None, writes.write_report(markup, markup_path)))
        if outdated is not None:
            files.publish_text(spark, os.path.join(marks, f"{outdated}.renewed"), "")
    return results


def _outdated(spark: SparkSession, marks: str) -> int | None:
    """The number of a mark in the folder ``marks`` that no later run has answered."""
    found = {name.partition(".")[::2] for name in files.names(spark, marks)}
    pending = [int(n) for n, kind in found if kind == "outdated" and (n, "renewed") not in found]
    return max(pending, default=None)


def reports_backfill_by_year(
    spark: SparkSession, folder: str, rerun_years: Iterable[int] = ()
) -> DataFrame:
    """All ten reports for every calendar year present, resumable.

    Years in ``rerun_years`` are computed again and overwritten.
    """
    sales, stock = _inputs(spark, folder)
    out = job_dir(spark, "reports_backfill_by_year", folder)
    rows = backfill(sales, stock, out, years_present(sales), rerun_years)
    return _summary(spark, rows, BACKFILL_SCHEMA)


# Change feed ----------------------------------------------------------------


def apply_changes_to_table(
    spark: SparkSession, target: str, lines: DataFrame | None, feed: DataFrame, quarantine: str | None
) -> None:
    """Upserts the valid changes of ``feed`` into the line table ``target``.

    ``lines`` go in as the oldest version of each line: new ones appear and none
    replaces a change. Only rows newer than what the table holds are written, so a run
    without news rewrites nothing. Invalid changes go to ``quarantine``, once each.
    """
    versioned = changes.versioned_changes(feed)
    if lines is not None:
        versioned = changes.versioned_lines(lines).unionByName(versioned)
    if writes.keyed_table_ready(spark, target):
        versioned = changes.newer_rows(versioned, writes.read_keyed(spark, target))
    writes.upsert(spark, target, versioned, "id", changes.latest_versions)
    if quarantine is not None:
        set_aside(spark, quarantine, feed)


def set_aside(spark: SparkSession, quarantine: str, feed: DataFrame) -> None:
    """Adds the invalid changes of ``feed`` that aren't there yet to ``quarantine``."""
    bad = changes.invalid_changes(feed)
    if writes.keyed_table_ready(spark, quarantine):
        known = writes.read_keyed(spark, quarantine).select("change_id")
        bad = bad.join(known, "change_id", "left_anti")
    writes.upsert(spark, quarantine, bad, "change_id", lambda df: df.dropDuplicates(["change_id"]))


def apply_order_item_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the change feed into a stored order-line table; returns its state."""
    base = job_dir(spark, "apply_order_item_updates", folder)
    target = os.path.join(base, "order_lines")
    lines = read_table(spark, folder, "order_items")
    feed = read_table(spark, folder, "order_item_updates")
    apply_changes_to_table(spark, target, lines, feed, os.path.join(base, "quarantine"))
    return writes.read_keyed(spark, target).select(*ORDER_LINE_COLUMNS)


def extend_history(
    spark: SparkSession, target: str, lines: DataFrame, feed: DataFrame, quarantine: str | None
) -> None:
    """Adds what ``lines`` and ``feed`` tell anew to the history table ``target``.

    The versions of a line share a bucket, so a late change is put between them there;
    lines without news aren't touched.
    """
    rows = changes.versioned_lines(lines).unionByName(changes.versioned_changes(feed))
    if writes.keyed_table_ready(spark, target):
        rows = changes.unseen_versions(rows, writes.read_keyed(spark, target))
    writes.upsert(spark, target, changes.unnumbered_versions(rows), "id", changes.numbered_versions)
    if quarantine is not None:
        set_aside(spark, quarantine, feed)


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps every version of every order line in a stored table; returns them all."""
    base = job_dir(spark, "order_line_history", folder)
    target = os.path.join(base, "versions")
    lines = read_table(spark, folder, "order_items")
    feed = read_table(spark, folder, "order_item_updates")
    extend_history(spark, target, lines, feed, os.path.join(base, "quarantine"))
    first, *rest = ORDER_LINE_COLUMNS
    kept = ["valid_from", "valid_to", "is_current"]
    return writes.read_keyed(spark, target).select(first, "version", *rest, *kept)


_BY_MONTH = ["product_category", "year", "month"]
REPORT_KEYS = {
    "monthly_margin": _BY_MONTH,
    "return_adjusted_margin": _BY_MONTH,
    "price_tier_margin": [*_BY_MONTH, "price_tier"],
    "markup": _BY_MONTH,
    "below_cost_sales": _BY_MONTH,
    "sell_through": _BY_MONTH,
    "inventory_turnover": _BY_MONTH,
    "gmroi": ["product_category"],
    "rfm_segments": ["user_id"],
    "rfm_segment_summary": ["segment"],
}


# What the reports read of a stock unit.
UNIT_COLUMNS = ["id", "product_category", "cost", "created_at", "sold_at"]


def publish_reports(
    sales: DataFrame, stock: DataFrame, out: str, months: DataFrame | None = None
) -> None:
    """Writes all ten reports below ``out``; ``months`` are the ``stock_months`` of ``stock``, if known."""
    costed = shared_costed_lines(sales, stock, out)
    summed = _stored(margin.summed_lines(costed, REPORT_PERIOD), out, "summed_lines")
    if months is None:
        months = _stored(inventory.stock_months(stock), out, "stock_months")
    write_reports(margin_reports(sales, stock, REPORT_PERIOD, costed, summed), out)
    write_reports(inventory_reports(sales, stock, REPORT_PERIOD, summed, months), out)
    write_customer_reports(sales, REPORT_PERIOD, AS_OF, out)


def refresh_reports(
    published: str,
    current: str,
    lines: DataFrame,
    feed: DataFrame,
    stock: DataFrame,
    months: DataFrame | None = None,
) -> DataFrame:
    """Applies ``feed`` to ``lines`` and writes the reports anew below ``current``.

    Returns per report how its rows differ from those below ``published``, which stay for
    their readers. ``current`` also keeps the changed lines, as ``order_lines``.
    """
    spark = lines.sparkSession
    changed = _stored(changes.apply_order_item_updates(lines, feed), current, "order_lines")
    publish_reports(changed, stock, current, months)
    counts = []
    for name, keys in REPORT_KEYS.items():
        old, new = [writes.read_back(spark, os.path.join(out, name)) for out in (published, current)]
        counts.append((name, *checks.changed_rows(old, new, keys).first()))
    return _summary(spark, counts, REFRESH_SCHEMA)


def refresh_reports_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the reports over the stored lines, then brings them up to date."""
    sales, stock = _inputs(spark, folder)
    out = job_dir(spark, "refresh_reports_from_changes", folder)
    sales = _stored(sales.dropDuplicates(["id"]), out, "lines_once")
    stock = _stored(stock.select(*UNIT_COLUMNS).dropDuplicates(["id"]), out, "units_once")
    months = _stored(inventory.stock_months(stock), out, "stock_months")
    published, current = os.path.join(out, "published"), os.path.join(out, "current")
    publish_reports(sales, stock, published, months)
    feed = read_table(spark, folder, "order_item_updates")
    return refresh_reports(published, current, sales, feed, stock, months)


def monthly_margin_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly margin report over order lines after the change feed."""
    sales, stock = _inputs(spark, folder)
    feed = read_table(spark, folder, "order_item_updates")
    current = changes.apply_order_item_updates(sales, feed)
    return margin.monthly_margin(current, stock, REPORT_PERIOD)


# Scores ---------------------------------------------------------------------

SCORE_DATES = (dt.date(2025, 10, 1), AS_OF)


def repeat_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores customers as of both dates; writes scores and their ranking quality.

    The quality, known for the first date only, is logged as well.
    """
    out = job_dir(spark, "repeat_purchase_scores", folder)
    scores = propensity.repeat_purchase_scores(read_table(spark, folder, "order_items"), SCORE_DATES, AS_OF)
    writes.write_report(scores, os.path.join(out, "scores"))
    scores = spark.read.schema(scores.schema).parquet(os.path.join(out, "scores"))
    writes.write_report(propensity.ranking_quality(scores), os.path.join(out, "ranking_quality"))
    for row in writes.read_back(spark, os.path.join(out, "ranking_quality")).collect():
        _log.info("repeat purchase scores: %s", row.asDict())
    return scores


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts the units of both dates; writes the forecasts and how far off they were."""
    out = job_dir(spark, "demand_forecast", folder)
    forecasts = forecast.demand_forecast(read_table(spark, folder, "order_items"), SCORE_DATES, AS_OF)
    writes.write_report(forecasts, os.path.join(out, "forecasts"))
    forecasts = spark.read.schema(forecasts.schema).parquet(os.path.join(out, "forecasts"))
    writes.write_report(forecast.forecast_error(forecasts), os.path.join(out, "error"))
    for row in writes.read_back(spark, os.path.join(out, "error")).collect():
        _log.info("demand forecast: %s", row.asDict())
    return forecasts


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Lists for both dates; writes them and how many of the offers were bought."""
    out = job_dir(spark, "product_recommendations", folder)
    lists = recommendations.product_recommendations(read_table(spark, folder, "order_items"), SCORE_DATES, AS_OF)
    writes.write_report(lists, os.path.join(out, "lists"))
    lists = spark.read.schema(lists.schema).parquet(os.path.join(out, "lists"))
    writes.write_report(recommendations.share_bought(lists), os.path.join(out, "share_bought"))
    for row in writes.read_back(spark, os.path.join(out, "share_bought")).orderBy("rank").collect():
        _log.info("product recommendations: %s", row.asDict())
    return lists


# Repairs --------------------------------------------------------------------


def repair_tables(sales: DataFrame, stock: DataFrame, out: str) -> DataFrame:
    """Writes both tables with mended texts below ``out``; returns what became of each text."""
    spark = sales.sparkSession
    found = {"order_items": repairs.status_repairs(sales), "inventory_items": repairs.category_repairs(stock)}
    report = [df.select(F.lit(name).alias("table_name"), "*") for name, df in found.items()]
    path = os.path.join(out, "repairs")
    writes.write_report(report[0].unionByName(report[1]), path)
    written = writes.read_back(spark, path)
    repairs.with_repaired_status(sales).write.mode("overwrite").parquet(os.path.join(out, "order_items.parquet"))
    categories = written.where("table_name = 'inventory_items'")
    mended = repairs.with_repaired_categories(stock, categories)
    mended.write.mode("overwrite").parquet(os.path.join(out, "inventory_items.parquet"))
    return written


def repair_report_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Writes repaired copies of the raw tables, which stay as they are."""
    return repair_tables(*_inputs(spark, folder), job_dir(spark, "repair_report_texts", folder))


# Cross-report views ---------------------------------------------------------


def category_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, returns, sell-through and turnover side by side per category-month.

    The three sales reports share one costed-lines frame, so Spark can plan
    the order-line x stock join once and reuse its exchange.
    """
    sales, stock = _inputs(spark, folder)
    costed = margin.costed_kept_lines(sales, stock)
    return checks.category_month_scorecard(
        margin.monthly_margin(sales, stock, REPORT_PERIOD, costed),
        margin.return_adjusted_margin(sales, stock, REPORT_PERIOD, costed),
        inventory.sell_through(stock, REPORT_PERIOD),
        inventory.inventory_turnover(sales, stock, REPORT_PERIOD, costed=costed),
    )


def margin_consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Group-by-group agreement of totals shared by the reports."""
    sales, stock = _inputs(spark, folder)
    costed = margin.costed_kept_lines(sales, stock)
    segments = rfm.rfm_segments(sales, REPORT_PERIOD, AS_OF)
    return checks.margin_consistency_checks(
        margin.monthly_margin(sales, stock, REPORT_PERIOD, costed),
        margin.price_tier_margin(sales, stock, REPORT_PERIOD, costed),
        margin.return_adjusted_margin(sales, stock, REPORT_PERIOD, costed),
        margin.markup(sales, stock, None, costed),
        inventory.sell_through(stock, REPORT_PERIOD),
        segments,
        rfm.rfm_segment_summary(segments),
        REPORT_YEAR,
    )


# SQL statements (DuckDB): the rows each run writes, and the current-state margin.


def _counts_sql(reports: dict[str, str], year_column: bool = False) -> str:
    parts = []
    for name, (sql, year) in reports.items():
        y = f", CAST({'NULL' if year is None else year} AS BIGINT) AS year" if year_column else ""
        parts.append(f"SELECT '{name.split('@')[0]}' AS report{y}, count(*) AS rows_written FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


def _margin_sqls(year: int) -> dict[str, str]:
    return {
        "monthly_margin": sq.for_year(margin.MONTHLY_MARGIN_SQL, year),
        "return_adjusted_margin": sq.for_year(margin.RETURN_ADJUSTED_MARGIN_SQL, year),
        "price_tier_margin": sq.for_year(margin.PRICE_TIER_MARGIN_SQL, year),
        "below_cost_sales": sq.for_year(margin.BELOW_COST_SALES_SQL, year),
    }


def _inventory_sqls(year: int) -> dict[str, str]:
    return {
        "sell_through": sq.for_year(inventory.SELL_THROUGH_SQL, year),
        "inventory_turnover": sq.for_year(inventory.INVENTORY_TURNOVER_SQL, year),
        "gmroi": sq.for_year(inventory.GMROI_SQL, year),
    }


MARGIN_ANALYSIS_RUN_SQL = _counts_sql(
    {**{k: (v, 2025) for k, v in _margin_sqls(2025).items()}, "markup": (margin.MARKUP_SQL, None)}
)

INVENTORY_ANALYSIS_RUN_SQL = _counts_sql({k: (v, 2025) for k, v in _inventory_sqls(2025).items()})

RFM_ANALYSIS_RUN_SQL = _counts_sql(
    {"rfm_segments": (rfm.RFM_SEGMENTS_SQL, 2025),
     "rfm_segment_summary": (rfm.RFM_SEGMENT_SUMMARY_SQL, 2025)}
)

REPORTS_BACKFILL_BY_YEAR_SQL = _counts_sql(
    {
        **{
            f"{name}@{year}": (sql, year)
            for year in (2023, 2024, 2025)
            for name, sql in {
                **_margin_sqls(year),
                **_inventory_sqls(year),
                "rfm_segments": sq.for_year(rfm.RFM_SEGMENTS_SQL, year),
                "rfm_segment_summary": sq.for_year(rfm.RFM_SEGMENT_SUMMARY_SQL, year),
            }.items()
        },
        "markup": (margin.MARKUP_SQL, None),
    },
    year_column=True,
)

MONTHLY_MARGIN_CURRENT_STATE_SQL = margin.monthly_margin_sql(
    2025, f"({changes.APPLY_ORDER_ITEM_UPDATES_SQL})"
)

CATEGORY_MONTH_SCORECARD_SQL = f"""
WITH m AS ({margin.MONTHLY_MARGIN_SQL}),
r AS ({margin.RETURN_ADJUSTED_MARGIN_SQL}),
s AS ({inventory.SELL_THROUGH_SQL}),
t AS ({inventory.INVENTORY_TURNOVER_SQL}),
k AS (SELECT product_category, year, month FROM m UNION SELECT product_category, year, month FROM r
      UNION SELECT product_category, year, month FROM s
      UNION SELECT product_category, year, month FROM t)
SELECT k.product_category, k.year, k.month, m.revenue, m.profit_margin, r.returned_revenue,
       s.sell_through_rate_pct, t.turnover_approx
FROM k
LEFT JOIN m ON m.product_category IS NOT DISTINCT FROM k.product_category
           AND m.year = k.year AND m.month = k.month
LEFT JOIN r ON r.product_category IS NOT DISTINCT FROM k.product_category
           AND r.year = k.year AND r.month = k.month
LEFT JOIN s ON s.product_category IS NOT DISTINCT FROM k.product_category
           AND s.year = k.year AND s.month = k.month
LEFT JOIN t ON t.product_category IS NOT DISTINCT FROM k.product_category
           AND t.year = k.year AND t.month = k.month
"""


def _key_join(a: str, b: str) -> str:
    return (
        f"{a}.product_category IS NOT DISTINCT FROM {b}.product_category "
        f"AND {a}.year = {b}.year AND {a}.month = {b}.month"
    )


MARGIN_CONSISTENCY_CHECKS_SQL = f"""
WITH m AS ({margin.MONTHLY_MARGIN_SQL}),
t AS (SELECT product_category, year, month, sum(units_sold) AS u
      FROM ({margin.PRICE_TIER_MARGIN_SQL}) GROUP BY 1, 2, 3),
r AS ({margin.RETURN_ADJUSTED_MARGIN_SQL}),
k AS (SELECT * FROM ({margin.MARKUP_SQL}) WHERE year = 2025),
s AS ({inventory.SELL_THROUGH_SQL}),
seg AS ({rfm.RFM_SEGMENTS_SQL}),
sm AS ({rfm.RFM_SEGMENT_SUMMARY_SQL})
SELECT 'tier_units' AS check_name, count(*) AS groups_compared,
       count(*) FILTER (WHERE t.u IS NULL OR t.u <> m.total_order) AS groups_failed
FROM m LEFT JOIN t ON {_key_join('m', 't')}
UNION ALL
SELECT 'delivered_revenue', count(*),
       count(*) FILTER (WHERE r.month IS NULL OR coalesce(r.delivered_revenue, 0) <> coalesce(m.revenue, 0))
FROM m LEFT JOIN r ON {_key_join('m', 'r')}
UNION ALL
SELECT 'markup_2025', count(*),
       count(*) FILTER (WHERE k.month IS NULL OR coalesce(k.total_revenue, 0) <> coalesce(m.revenue, 0))
FROM m LEFT JOIN k ON {_key_join('m', 'k')}
UNION ALL
SELECT 'stock_balance', count(*),
       count(*) FILTER (WHERE NOT coalesce(units_sold + dead_stock_units = total_stocked, false))
FROM s
UNION ALL
SELECT 'segment_count', 1,
       CASE WHEN (SELECT count(user_id) FROM seg) = (SELECT coalesce(sum(customer_count), 0) FROM sm)
            THEN 0 ELSE 1 END
"""
