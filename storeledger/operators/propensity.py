"""How likely customers are to buy again within three months.

The estimate is the share of customers who did so in the past, among those who
looked alike at the time: as many purchase days, as recent a last one, as active of
late. Rare combinations lean on the wider group they belong to. Shares come from
whole counts, so a score depends on the lines alone, not on how Spark deals them out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import Period, utc_date
from storeledger.functions.calendar import add_months
from storeledger.operators.sales import net_sales_lines

LOOKBACK_MONTHS, OUTCOME_MONTHS = 12, 3
# How many past dates teach each score: one year, every season once.
TRAINING_DATES = 4
# Lower ends of the groups: purchase days, days since the last one, purchase days in
# the last three months.
GROUPS = {"_often": (1, 2, 3, 5, 9, 17, 33), "_since": (1, 15, 31, 61, 92, 183, 275), "_lately": (0, 1, 2, 4)}
# A group's own share weighs as much as this many customers of the wider group.
SMOOTHING = 50


def _group(value: Column, starts: Sequence[int]) -> Column:
    return reduce(lambda a, b: a + b, [(value >= start).cast("int") for start in starts])


def customer_snapshots(sales: DataFrame, dates: Sequence[dt.date], last: dt.date) -> DataFrame:
    """Every recent customer as they stood on each of ``dates``, and whether they bought since.

    ``_bought`` is null where ``last``, the end of what is known, comes before the end of
    the three months. Lines shrink to one row per customer and day before they are dealt
    out to the dates they count for.
    """
    span = Period(add_months(min(dates), -LOOKBACK_MONTHS), add_months(max(dates), OUTCOME_MONTHS))
    lines = net_sales_lines(sales, span).where(F.col("user_id").isNotNull())
    days = lines.select("user_id", utc_date(lines, "created_at").alias("_day")).distinct()
    known = [
        F.when(
            (F.col("_day") >= add_months(d, -LOOKBACK_MONTHS)) & (F.col("_day") < add_months(d, OUTCOME_MONTHS)),
            F.lit(d),
        )
        for d in dates
    ]
    days = days.withColumn("as_of", F.explode(F.array_compact(F.array(*known))))
    earlier = F.col("_day") < F.col("as_of")
    lately = earlier & (F.col("_day") >= F.add_months("as_of", -OUTCOME_MONTHS))
    since = F.datediff("as_of", F.max(F.when(earlier, F.col("_day"))))
    over = F.add_months("as_of", OUTCOME_MONTHS) <= F.lit(last)
    return (
        days.groupBy("user_id", "as_of")
        .agg(
            _group(F.count_if(earlier), GROUPS["_often"]).alias("_often"),
            _group(since, GROUPS["_since"]).alias("_since"),
            _group(F.count_if(lately), GROUPS["_lately"]).alias("_lately"),
            F.max(~earlier).alias("_bought"),
        )
        .where("_since IS NOT NULL")
        .withColumn("_bought", F.when(over, F.col("_bought")))
    )


def learned_shares(snapshots: DataFrame, as_of: Sequence[dt.date]) -> DataFrame:
    """``probability`` for each date and every possible combination of groups.

    A date learns only from snapshots whose three months were over by then.
    """
    spark = snapshots.sparkSession
    teaches = [
        (d, add_months(d, -OUTCOME_MONTHS * n)) for d in as_of for n in range(1, TRAINING_DATES + 1)
    ]
    # A few dates: a map, not a join.
    taught = F.array_compact(F.array(*[F.when(F.col("as_of") == past, F.lit(d)) for d, past in teaches]))
    keys = list(GROUPS)
    counts = snapshots.where(F.size(taught) > 0).groupBy("as_of", *keys)
    counts = counts.agg(F.count("*").alias("_n"), F.count_if("_bought").alias("_k"))
    counts = counts.withColumn("as_of", F.explode(taught))
    # Every combination once with nobody in it, so that none lacks a share.
    every = spark.createDataFrame([(d,) for d in as_of], "as_of date")
    for key, starts in GROUPS.items():
        every = every.withColumn(key, F.explode(F.sequence(F.lit(0), F.lit(len(starts)))))
    every = every.withColumns({"_n": F.lit(0).cast("long"), "_k": F.lit(0).cast("long")})
    cells = counts.unionByName(every).groupBy("as_of", *keys).agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    share = (F.sum("_k").over(Window.partitionBy("as_of")) + 1) / (F.sum("_n").over(Window.partitionBy("as_of")) + 2)
    for depth in range(1, len(keys) + 1):
        group = Window.partitionBy("as_of", *keys[:depth])
        share = (F.sum("_k").over(group) + SMOOTHING * share) / (F.sum("_n").over(group) + SMOOTHING)
    return cells.select("as_of", *keys, share.alias("probability"))


def repeat_purchase_scores(sales: DataFrame, as_of: Sequence[dt.date], last: dt.date) -> DataFrame:
    """Chance that each recent customer buys within three months from each date on.

    One row per date and customer with a net line in the twelve months before it.
    ``bought`` tells what happened, null where that isn't known by ``last``.
    """
    dates = {add_months(d, -OUTCOME_MONTHS * n) for d in as_of for n in range(TRAINING_DATES + 1)}
    snapshots = customer_snapshots(sales, sorted(dates), last)
    shares = learned_shares(snapshots, as_of)
    # Some 450 rows a date, whatever the number of customers.
    return (
        snapshots.where(F.col("as_of").isin(list(as_of)))
        .join(F.broadcast(shares), ["as_of", *GROUPS])
        .select("as_of", "user_id", "probability", F.col("_bought").alias("bought"))
    )


def ranking_quality(scores: DataFrame) -> DataFrame:
    """How well ``probability`` ranks those who bought above those who didn't.

    Per date with known outcomes: ``customers``, ``buyers``, the mean probability of both
    groups, and ``auc``, the chance that a buyer scores higher than another customer
    (ties count half).
    """
    levels = scores.where("bought IS NOT NULL").groupBy("as_of", "probability")
    levels = levels.agg(F.count_if("bought").alias("_yes"), F.count_if(~F.col("bought")).alias("_no"))
    upto = Window.partitionBy("as_of").orderBy("probability")
    below = F.sum("_no").over(upto) - F.col("_no")
    levels = levels.withColumn("_won", F.col("_yes") * (below + F.col("_no") / 2))
    yes, no = F.sum("_yes"), F.sum("_no")
    return levels.groupBy("as_of").agg(
        (yes + no).alias("customers"),
        yes.alias("buyers"),
        F.try_divide(F.sum(F.col("_yes") * F.col("probability")), yes).alias("mean_of_buyers"),
        F.try_divide(F.sum(F.col("_no") * F.col("probability")), no).alias("mean_of_others"),
        F.try_divide(F.sum("_won"), yes * no).alias("auc"),
    )
