"""How many units of each product will sell in the coming months.

A forecast is the product's mean over its last months, as it is or moved with the season:
by how much the whole shop sold in the same month a year before, against its mean then.
How many months to look at, and whether the season counts, is decided for each date by
what would have served best at earlier dates whose outcome was known by then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions import Period, month_start
from storeledger.functions.calendar import add_months
from storeledger.operators.sales import net_sales_lines

LOOKBACK_MONTHS, FORECAST_MONTHS = 12, 3
# Months over which a product's mean may be taken, the safest first.
SPANS = (12, 6, 3, 1)
# Earlier dates that decide: three and six months before.
TRAINING_DATES = 2


def monthly_units(sales: DataFrame, period: Period) -> DataFrame:
    """Net lines per product and month, each line id once."""
    lines = net_sales_lines(sales, period).where("product_id IS NOT NULL")
    lines = lines.select("id", "product_id", month_start(lines, "created_at").alias("_month")).distinct()
    return lines.groupBy("product_id", "_month").agg(F.count("*").alias("_n"))


def _mean(month_units: Column, months: int) -> Column:
    return reduce(lambda a, b: a + b, [month_units[n] for n in range(months)]) / months


def candidate_forecasts(units: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per date, product and coming month, what each way of forecasting says, and ``_actual``."""
    served = [
        F.when(
            (F.col("_month") >= add_months(d, -LOOKBACK_MONTHS)) & (F.col("_month") < add_months(d, FORECAST_MONTHS)),
            F.lit(d),
        )
        for d in dates
    ]
    dealt = units.withColumn("as_of", F.explode(F.array_compact(F.array(*served))))
    distance = F.months_between("as_of", "_month").cast("int")
    # Last month first, then further back; after these the coming months in order.
    back = [F.sum(F.when(distance == n, F.col("_n")).otherwise(0)) for n in range(1, LOOKBACK_MONTHS + 1)]
    ahead = [F.sum(F.when(distance == -n, F.col("_n")).otherwise(0)) for n in range(FORECAST_MONTHS)]
    rows = dealt.groupBy("product_id", "as_of").agg(F.array(*back).alias("_back"), F.array(*ahead).alias("_ahead"))
    rows = rows.where(F.exists("_back", lambda n: n > 0))

    # One entry per month of the shop's history.
    totals = units.groupBy("_month").agg(F.sum("_n").alias("_n"))
    totals = totals.agg(F.map_from_entries(F.collect_list(F.struct("_month", "_n")))).scalar()
    rows = rows.select("*", F.posexplode("_ahead").alias("_ahead_by", "_actual")).withColumn("_totals", totals)

    def year_before(months: Column | int) -> Column:
        day = F.add_months("as_of", months - 12)
        return F.coalesce(F.try_element_at("_totals", day), F.lit(0))

    ways = []
    for span in SPANS:
        then = reduce(lambda a, b: a + b, [year_before(-n) for n in range(1, span + 1)]) / span
        season = F.coalesce(F.try_divide(year_before(F.col("_ahead_by")), then), F.lit(1.0))
        # A year without sales tells nothing of the season.
        season = F.when(season > 0, season).otherwise(1.0)
        ways += [_mean(F.col("_back"), span), _mean(F.col("_back"), span) * season]
    month = F.add_months("as_of", F.col("_ahead_by")).alias("month_start")
    return rows.select("as_of", "product_id", month, F.array(*ways).alias("_ways"), "_actual")


def best_ways(candidates: DataFrame, as_of: Sequence[dt.date]) -> DataFrame:
    """For each date, which way had the least absolute error at its earlier dates."""
    teaches = [(d, add_months(d, -FORECAST_MONTHS * n)) for d in as_of for n in range(1, TRAINING_DATES + 1)]
    taught = F.array_compact(F.array(*[F.when(F.col("as_of") == past, F.lit(d)) for d, past in teaches]))
    errors = [F.sum(F.abs(F.col("_ways")[n] - F.col("_actual"))) for n in range(2 * len(SPANS))]
    past = candidates.where(F.size(taught) > 0).groupBy("as_of").agg(F.array(*errors).alias("_errors"))
    past = past.withColumn("as_of", F.explode(taught)).groupBy("as_of")
    sums = past.agg(F.array(*[F.round(F.sum(F.col("_errors")[n]), 6) for n in range(2 * len(SPANS))]).alias("_errors"))
    return sums.select("as_of", F.array_position("_errors", F.array_min("_errors")).cast("int").alias("_way"))


def demand_forecast(sales: DataFrame, as_of: Sequence[dt.date], last: dt.date) -> DataFrame:
    """Expected units of each recently sold product in the three months from each date on.

    ``units_actual`` is what was sold, null where that isn't known by ``last``. Nothing
    sold on or after a date has a part in its forecasts.
    """
    dates = sorted({add_months(d, -FORECAST_MONTHS * n) for d in as_of for n in range(TRAINING_DATES + 1)})
    history = Period(add_months(dates[0], -2 * LOOKBACK_MONTHS), add_months(dates[-1], FORECAST_MONTHS))
    candidates = candidate_forecasts(monthly_units(sales, history), dates)
    # One row per date.
    best = F.broadcast(best_ways(candidates, as_of))
    chosen = candidates.where(F.col("as_of").isin(list(as_of))).join(best, "as_of", "left")
    over = F.add_months("as_of", FORECAST_MONTHS) <= F.lit(last)
    return chosen.select(
        "as_of",
        "product_id",
        "month_start",
        F.element_at("_ways", F.coalesce("_way", F.lit(1))).alias("units_forecast"),
        F.when(over, F.col("_actual")).alias("units_actual"),
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Per date with known outcomes: units sold, summed absolute error and its part of them."""
    error = F.sum(F.abs(F.col("units_forecast") - F.col("units_actual")))
    sold = F.sum("units_actual")
    return forecasts.where("units_actual IS NOT NULL").groupBy("as_of").agg(
        F.count_distinct("product_id").alias("products"),
        sold.alias("units_sold"),
        error.alias("absolute_error"),
        F.try_divide(error, sold).alias("error_per_unit"),
    )
