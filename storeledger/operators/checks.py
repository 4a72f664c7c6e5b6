"""Cross-report views: the category-month scorecard and reconciliation checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["product_category", "year", "month"]


def _same_key(base: DataFrame, side: DataFrame, tag: str) -> Column:
    """Null-safe equality of ``KEY`` with the ``tag``-prefixed key of ``side``."""
    cond = None
    for k in KEY:
        term = base[k].eqNullSafe(side[f"{tag}{k}"])
        cond = term if cond is None else cond & term
    return cond


def _tagged(report: DataFrame, columns: Sequence[Column | str], tag: str) -> DataFrame:
    return report.select(*[F.col(k).alias(f"{tag}{k}") for k in KEY], *columns)


def _attach(base: DataFrame, report: DataFrame, columns: Sequence[str], tag: str) -> DataFrame:
    side = _tagged(report, columns, tag)
    return base.join(side, _same_key(base, side, tag), "left").drop(*[f"{tag}{k}" for k in KEY])


def category_month_scorecard(
    margin: DataFrame, returns: DataFrame, sell_through: DataFrame, turnover: DataFrame
) -> DataFrame:
    """One row per (category, year, month) present in any of four reports.

    The inputs are already aggregated (categories x months), so the key
    union and the four left joins handle a few thousand rows.
    """
    keys = (
        margin.select(*KEY)
        .unionByName(returns.select(*KEY))
        .unionByName(sell_through.select(*KEY))
        .unionByName(turnover.select(*KEY))
        .distinct()
    )
    out = _attach(keys, margin, ["revenue", "profit_margin"], "_m")
    out = _attach(out, returns, ["returned_revenue"], "_r")
    out = _attach(out, sell_through, ["sell_through_rate_pct"], "_s")
    out = _attach(out, turnover, ["turnover_approx"], "_t")
    return out.select(
        *KEY, "revenue", "profit_margin", "returned_revenue", "sell_through_rate_pct",
        "turnover_approx",
    ).orderBy("year", "month", "product_category")


def _check(name: str, compared: DataFrame, ok: Column) -> DataFrame:
    return compared.agg(
        F.count(F.lit(1)).alias("groups_compared"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("groups_failed"),
    ).select(F.lit(name).alias("check_name"), "groups_compared", "groups_failed")


def margin_consistency_checks(
    monthly: DataFrame,
    tiers: DataFrame,
    returns: DataFrame,
    markup: DataFrame,
    sell_through: DataFrame,
    segments: DataFrame,
    summary: DataFrame,
    year: int,
) -> DataFrame:
    """Group-by-group agreement of totals that several reports share.

    A missing total counts as 0: where no net line of a group has a price, one
    report shows 0 and another NULL. A group that a report lacks fails.
    """

    def agree(found: str) -> Column:
        return F.col("_found") & (F.coalesce(found, F.lit(0.0)) == F.coalesce("revenue", F.lit(0.0)))

    m = monthly.select(*KEY, "total_order", "revenue")

    t = _tagged(tiers.groupBy(*KEY).agg(F.sum("units_sold").alias("_units")), ["_units"], "_t")
    c1 = _check("tier_units", m.join(t, _same_key(m, t, "_t"), "left"),
                F.col("_units") == F.col("total_order"))

    found = F.lit(True).alias("_found")
    r = _tagged(returns, ["delivered_revenue", found], "_r")
    c2 = _check(
        "delivered_revenue",
        m.join(r, _same_key(m, r, "_r"), "left"),
        agree("delivered_revenue"),
    )

    k_ = _tagged(markup.where(F.col("year") == year), [F.col("total_revenue").alias("_mr"), found], "_k")
    c3 = _check(
        f"markup_{year}",
        m.join(k_, _same_key(m, k_, "_k"), "left"),
        agree("_mr"),
    )

    c4 = _check(
        "stock_balance",
        sell_through,
        (F.col("units_sold") + F.col("dead_stock_units")) == F.col("total_stocked"),
    )

    # Both totals as rows of one tiny union, so no single-row join is planned.
    totals = segments.select(
        F.col("user_id").isNotNull().cast("long").alias("_customers"),
        F.lit(None).cast("long").alias("_counted"),
    ).unionByName(
        summary.select(F.lit(None).cast("long").alias("_customers"), F.col("customer_count").alias("_counted"))
    )
    both = totals.agg(
        F.coalesce(F.sum("_customers"), F.lit(0)).alias("_customers"),
        F.coalesce(F.sum("_counted"), F.lit(0)).alias("_counted"),
    )
    c5 = _check("segment_count", both, F.col("_customers") == F.col("_counted"))
    return c1.unionByName(c2).unionByName(c3).unionByName(c4).unionByName(c5)


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row that counts how ``new`` differs from ``old``, two versions of a table.

    ``keys`` identify a row; nulls are equal to each other.
    """
    rest = [c for c in new.columns if c not in keys]
    sides = [df.select(*keys, F.struct(*rest).alias(name)) for name, df in (("_old", old), ("_new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*keys)
    both = both.agg(*[F.any_value(name, F.lit(True)).alias(name) for name in ("_old", "_new")])
    gone, added = F.col("_new").isNull(), F.col("_old").isNull()
    return both.agg(
        F.count_if(added).alias("rows_added"),
        F.count_if(gone).alias("rows_removed"),
        F.count_if(~gone & ~added & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("rows_changed"),
        F.count_if(~gone).alias("rows_total"),
    )
