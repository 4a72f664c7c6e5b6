"""Products to offer customers who haven't bought them yet.

A product scores by how often orders held it together with each product the customer
has, plus its part in all purchases. The second part settles what orders don't tell, so
every customer gets a full list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import Period, before
from storeledger.functions.calendar import add_months
from storeledger.operators.baskets import products_bought_together
from storeledger.operators.products import ranked_with_totals
from storeledger.operators.sales import net_sales_lines

RECENT_MONTHS, OUTCOME_MONTHS = 12, 3
LIST_LENGTH = 10
# Each product speaks for this many others, those it was ordered with most.
PARTNERS = 20
# Products in few orders say little: their partners count as if in this many orders more.
SMOOTHING = 20
# The products that sell most go to every task; only customers who own many need others.
TOP_PRODUCTS = 100
OWNED_PER_SLICE = 1000


def _owned(lines: DataFrame) -> DataFrame:
    return lines.where("user_id IS NOT NULL AND product_id IS NOT NULL").select("user_id", "product_id").distinct()


def product_partners(sales: DataFrame, period: Period) -> DataFrame:
    """Up to ``PARTNERS`` products ordered with each one, with the strength of the ``_link``."""
    pairs = products_bought_together(sales, period)
    sides = [("product_a", "product_b", "orders_a"), ("product_b", "product_a", "orders_b")]
    link = "orders_together / ({} + " + str(SMOOTHING) + ") AS _link"
    both = [pairs.selectExpr(f"{a} AS product_id", f"{b} AS _offer", link.format(n)) for a, b, n in sides]
    strongest = Window.partitionBy("product_id").orderBy(F.desc("_link"), "_offer")
    ranked = both[0].unionByName(both[1]).withColumn("_n", F.row_number().over(strongest))
    return ranked.where(F.col("_n") <= PARTNERS).drop("_n")


def _most_popular(counts: DataFrame, popular: DataFrame) -> DataFrame:
    """For each customer the most popular products, ten more than they own.

    Whoever owns n products lacks ten of the n + 10 most popular ones, if there are as many.
    """
    top = F.array_sort(F.collect_list(F.struct("rank", "_offer", "_part")))
    top = popular.where(F.col("rank") <= TOP_PRODUCTS).agg(top).scalar()
    reach = F.col("_owned") + LIST_LENGTH
    near = counts.withColumn("_top", top).withColumn("_top", F.slice("_top", 1, F.least(reach, F.lit(TOP_PRODUCTS)).cast("int")))
    near = near.select("user_id", "_owned", F.inline("_top")).drop("rank")
    far = counts.where(reach > TOP_PRODUCTS)
    far = far.withColumn("rank", F.explode(F.sequence(F.lit(TOP_PRODUCTS + 1).cast("long"), reach)))
    return near.unionByName(far.join(popular, "rank").drop("rank"))


def recommendations_as_of(sales: DataFrame, as_of: dt.date, last: dt.date) -> DataFrame:
    """The lists of one date; see ``product_recommendations``."""
    recent = Period(add_months(as_of, -RECENT_MONTHS), as_of)
    lines = net_sales_lines(sales, recent)
    customers = lines.where("user_id IS NOT NULL").select("user_id").distinct()
    owned = _owned(net_sales_lines(sales, None).where(before(sales, "created_at", as_of)))
    counts = customers.join(owned.groupBy("user_id").agg(F.count("*").alias("_owned")), "user_id", "left")
    counts = counts.select("user_id", F.coalesce("_owned", F.lit(0)).alias("_owned"))
    owned = owned.join(counts, "user_id")

    buyers = lines.where("product_id IS NOT NULL").select("user_id", "product_id").distinct()
    popular = ranked_with_totals(buyers.groupBy("product_id").agg(F.count("*").alias("_n")), "product_id", "_n")
    popular = popular.select(F.col("product_id").alias("_offer"), "rank", (F.col("_n") / F.col("_all")).alias("_part"))

    partners = product_partners(sales, recent).join(popular.drop("rank"), "_offer")
    linked = owned.join(partners, "product_id").select("user_id", "_owned", "_offer", "_link", "_part")
    filled = _most_popular(counts, popular).withColumn("_link", F.lit(0.0))
    # Own products have no part: they only take themselves off the list.
    held = owned.select("user_id", "_owned", F.col("product_id").alias("_offer"))
    offers = linked.unionByName(filled).unionByName(held, allowMissingColumns=True)
    # One shuffle brings a customer's offers together; those of large customers come in slices,
    # of which only the best go on.
    piece = F.expr(f"pmod(xxhash64(_offer), 1 + _owned div {OWNED_PER_SLICE})").alias("_slice")
    offers = offers.select("user_id", piece, "_offer", "_link", "_part").repartition("user_id", "_slice")
    offers = offers.groupBy("user_id", "_slice", "_offer").agg(
        F.sum("_link").alias("_link"), F.max("_part").alias("_part"), F.bool_or(F.col("_part").isNull()).alias("_held")
    )

    score = F.round(F.col("_link") + F.col("_part"), 12)
    best = Window.partitionBy("user_id").orderBy(score.desc(), "_offer")
    offers = offers.where("NOT _held").withColumn("rank", F.row_number().over(best).cast("long"))
    offers = offers.where(F.col("rank") <= LIST_LENGTH)
    listed = offers.select(F.lit(as_of).alias("as_of"), "user_id", "rank", F.col("_offer").alias("product_id"))
    end = add_months(as_of, OUTCOME_MONTHS)
    if end > last:
        return listed.withColumn("bought", F.lit(None).cast("boolean"))
    later = _owned(net_sales_lines(sales, Period(as_of, end))).withColumn("_later", F.lit(True))
    listed = listed.join(later, ["user_id", "product_id"], "left")
    return listed.select("as_of", "user_id", "rank", "product_id", F.coalesce("_later", F.lit(False)).alias("bought"))


def product_recommendations(sales: DataFrame, as_of: Sequence[dt.date], last: dt.date) -> DataFrame:
    """Ten products for every customer of the twelve months before each date, best first.

    Only products that somebody bought in those months and the customer never did are
    offered. ``bought`` tells whether the customer took one within three months, null
    where that isn't known by ``last``.
    """
    return reduce(DataFrame.unionByName, [recommendations_as_of(sales, day, last) for day in as_of])


def share_bought(lists: DataFrame) -> DataFrame:
    """Per date with known outcomes and rank: offers made, and the part that was bought."""
    known = lists.where("bought IS NOT NULL").groupBy("as_of", "rank")
    return known.agg(F.count("*").alias("offers"), F.avg(F.col("bought").cast("int")).alias("share_bought"))
