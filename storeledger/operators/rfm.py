"""Customer segmentation by recency, frequency and monetary value (RFM).

Per customer (``user_id``; NULL user ids form one customer) over net lines
of a period, without the stock join:

* ``recency``: days from the last order date to ``as_of``, **plus one**, so
  a year ending the day before ``as_of`` gives 2 to 366.
* ``frequency``: distinct non-NULL order ids (exact; scores turn on 1-4).
* ``monetary``: spend, exact in cents; ``avg_order_value``: spend per order.

Scores use fixed thresholds and ten first-match segment rules. Quirks kept on
purpose: ``f_score`` is never 2; a NULL ``monetary`` scores 5; a customer
whose order ids are all NULL has a NULL ``f_score`` and ``rfm_score`` and is
``Lost``; recent big one-time buyers (513-515, 414-415, 314-315) are ``Lost``;
the summary's ``avg_order_value`` is mean spend per customer and its
lifetime-value proxy counts frequency twice (``frequency * monetary``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import (
    Period,
    cents,
    dollars,
    month_start,
    rounded_ratio,
    utc_date,
)
from storeledger.functions import sqltext as sq
from storeledger.functions.money import scaled_quotient
from storeledger.operators.margin import costed_net
from storeledger.operators.quantiles import approx_percentiles, exact_percentiles, rank_counts
from storeledger.operators.sales import net_sales_lines


@dataclass(frozen=True)
class RfmThresholds:
    """Score cut-offs; defaults are the shop's calibrated values.

    ``recency_max_days``: largest recency for scores 5, 4, 3, 2 (else 1).
    ``frequency_scores``: score per exact order count; counts at or above
    ``frequency_top`` score ``frequency_top_score``; 0 orders gives NULL.
    ``monetary_min``: smallest rounded spend for scores 2, 3, 4, 5 (below
    the first is 1; NULL spend is 5).
    """

    recency_max_days: tuple[int, ...] = (30, 90, 180, 270)
    frequency_scores: tuple[tuple[int, int], ...] = ((1, 1), (2, 3), (3, 4))
    frequency_top: int = 4
    frequency_top_score: int = 5
    monetary_min: tuple[float, ...] = (34.0, 67.9, 132.4, 227.9)


@dataclass(frozen=True)
class SegmentRule:
    """A segment and inclusive score ranges; None leaves a bound open."""

    name: str
    r: tuple[int | None, int | None] = (None, None)
    f: tuple[int | None, int | None] = (None, None)
    m: tuple[int | None, int | None] = (None, None)


# The ten segment rules in priority order; the first match wins and
# customers matching none are DEFAULT_SEGMENT.
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule("Champion", r=(4, None), f=(4, None), m=(4, None)),
    SegmentRule("Loyal", r=(3, None), f=(3, None), m=(3, None)),
    SegmentRule("Potentially Loyal", r=(3, None), f=(3, None), m=(None, 2)),
    SegmentRule("New Customer", r=(4, None), f=(1, 1), m=(None, 2)),
    SegmentRule("Promising", r=(3, 4), f=(None, 2), m=(None, 3)),
    SegmentRule("Need Attention", r=(2, 3), f=(2, 3), m=(2, 3)),
    SegmentRule("At Risk", r=(2, 3), f=(4, None), m=(4, None)),
    SegmentRule("Cannot Lose", r=(None, 2), f=(4, None), m=(4, None)),
    SegmentRule("Hibernating", r=(None, 2), f=(2, 3), m=(2, 3)),
)
DEFAULT_SEGMENT = "Lost"


@dataclass(frozen=True)
class RfmConfig:
    thresholds: RfmThresholds = field(default_factory=RfmThresholds)
    rules: tuple[SegmentRule, ...] = SEGMENT_RULES
    default_segment: str = DEFAULT_SEGMENT


def _as_of(period: Period | None, as_of: dt.date | None) -> dt.date:
    if as_of is not None:
        return as_of
    if period is None:
        raise ValueError("as_of is required when there is no period")
    return period.end


def rfm_metrics_cents(
    sales: DataFrame,
    period: Period | None,
    as_of: dt.date | None = None,
    keep_null_user: bool = True,
) -> DataFrame:
    """Per customer: ``recency``, ``frequency``, ``spend_c`` (cents).

    The exact distinct count is planned by Spark as two partial-aggregated
    shuffles, by (user, order) and then by user, so a wholesale customer
    with a tenth of all lines is pre-aggregated on every map task.
    """
    lines = net_sales_lines(sales, period)
    if not keep_null_user:
        lines = lines.where(F.col("user_id").isNotNull())
    agg = lines.groupBy("user_id").agg(
        F.max(utc_date(lines, "created_at")).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum(cents("sale_price")).alias("spend_c"),
    )
    recency = F.datediff(F.lit(_as_of(period, as_of)), F.col("_last")) + 1
    return agg.select(
        "user_id", recency.cast("long").alias("recency"), "frequency", "spend_c"
    )


def metrics_columns() -> list[Column]:
    return [
        "user_id",
        "recency",
        "frequency",
        dollars(F.col("spend_c")).alias("monetary"),
        rounded_ratio(F.col("spend_c"), F.col("frequency") * 100, 2).alias("avg_order_value"),
    ]


def rfm_metrics(sales: DataFrame, period: Period | None, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency, monetary and average order value per customer."""
    return rfm_metrics_cents(sales, period, as_of).select(*metrics_columns())


def r_score(recency: Column, t: RfmThresholds) -> Column:
    expr = None
    for score, bound in zip(range(5, 1, -1), t.recency_max_days):
        cond = recency <= bound
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(1).cast("long")


def f_score(frequency: Column, t: RfmThresholds) -> Column:
    expr = None
    for count, score in t.frequency_scores:
        cond = frequency == count
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.when(frequency >= t.frequency_top, t.frequency_top_score).cast("long")


def m_score(spend_cents: Column, t: RfmThresholds) -> Column:
    """Score of the spend rounded to cents; NULL spend falls through to 5."""
    expr = None
    for score, bound in enumerate(t.monetary_min, start=1):
        cond = spend_cents < int(round(bound * 100))
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(len(t.monetary_min) + 1).cast("long")


def with_scores(metrics: DataFrame, thresholds: RfmThresholds | None = None) -> DataFrame:
    """Adds ``r_score``, ``f_score``, ``m_score`` to per-customer cents metrics."""
    t = thresholds or RfmThresholds()
    return metrics.withColumns(
        {
            "r_score": r_score(F.col("recency"), t),
            "f_score": f_score(F.col("frequency"), t),
            "m_score": m_score(F.col("spend_c"), t),
        }
    )


def _in_range(score: Column, bounds: tuple[int | None, int | None]) -> Column:
    lo, hi = bounds
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (score >= lo)
    if hi is not None:
        cond = cond & (score <= hi)
    return cond


def segment(rules: Sequence[SegmentRule] = SEGMENT_RULES, default: str = DEFAULT_SEGMENT) -> Column:
    """First-match segment of ``r_score``, ``f_score``, ``m_score``."""
    expr = None
    for rule in rules:
        cond = (
            _in_range(F.col("r_score"), rule.r)
            & _in_range(F.col("f_score"), rule.f)
            & _in_range(F.col("m_score"), rule.m)
        )
        expr = F.when(cond, rule.name) if expr is None else expr.when(cond, rule.name)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def with_labels(scored: DataFrame, config: RfmConfig | None = None) -> DataFrame:
    """Adds the three-digit ``rfm_score`` (NULL if a score is) and ``segment``."""
    c = config or RfmConfig()
    code = F.concat(*[F.col(s).cast("string") for s in ("r_score", "f_score", "m_score")])
    return scored.withColumns(
        {"rfm_score": code, "segment": segment(c.rules, c.default_segment)}
    )


def labelled_customers(
    sales: DataFrame,
    period: Period | None,
    as_of: dt.date | None = None,
    config: RfmConfig | None = None,
    keep_null_user: bool = True,
) -> DataFrame:
    """Cents metrics, scores and labels per customer (unsorted)."""
    c = config or RfmConfig()
    metrics = rfm_metrics_cents(sales, period, as_of, keep_null_user)
    return with_labels(with_scores(metrics, c.thresholds), c)


def rfm_scores(
    sales: DataFrame,
    period: Period | None,
    as_of: dt.date | None = None,
    thresholds: RfmThresholds | None = None,
) -> DataFrame:
    """Per-customer metrics plus recency, frequency and monetary scores."""
    scored = with_scores(rfm_metrics_cents(sales, period, as_of), thresholds)
    return scored.select(*metrics_columns(), "r_score", "f_score", "m_score")


def rfm_labels(
    sales: DataFrame,
    period: Period | None,
    as_of: dt.date | None = None,
    config: RfmConfig | None = None,
) -> DataFrame:
    """Per-customer scores, their three-digit code and the segment."""
    labelled = labelled_customers(sales, period, as_of, config)
    return labelled.select("user_id", "r_score", "f_score", "m_score", "rfm_score", "segment")


SEGMENT_COLUMNS = [
    "user_id", "recency", "frequency", "monetary", "avg_order_value",
    "r_score", "f_score", "m_score", "rfm_score", "segment",
]


def rfm_segments(
    sales: DataFrame,
    period: Period | None,
    as_of: dt.date | None = None,
    config: RfmConfig | None = None,
) -> DataFrame:
    """Metrics, scores and segment of every customer; sorted by code, descending."""
    labelled = labelled_customers(sales, period, as_of, config)
    return labelled.select(
        *metrics_columns(), "r_score", "f_score", "m_score", "rfm_score", "segment"
    ).orderBy(F.desc("rfm_score"), "user_id")


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Size, revenue and averages per segment, from ``rfm_segments`` rows.

    Spend is taken back to exact cents, so sums and means are exact; the
    lifetime-value proxy ``frequency * monetary / recency`` is summed per
    customer with a fixed 10^-8 dollar precision. The NULL customer enters
    sums and means but not ``customer_count``. Sorted by revenue, largest first.
    """
    spend = cents("monetary")
    term = scaled_quotient(F.col("frequency") * spend, F.col("recency") * 100, 8)
    agg = segments.groupBy("segment").agg(
        F.count("user_id").alias("customer_count"),
        F.sum(spend).alias("_spend"),
        F.count(spend).alias("_n_spend"),
        F.sum("frequency").alias("_freq"),
        F.count("frequency").alias("_n_freq"),
        F.sum("recency").alias("_rec"),
        F.count("recency").alias("_n_rec"),
        F.sum(term).alias("_clv"),
        F.count(term).alias("_n_clv"),
    )
    return agg.select(
        "segment",
        "customer_count",
        dollars(F.col("_spend")).alias("total_revenue"),
        rounded_ratio(F.col("_spend"), F.col("_n_spend") * 100, 2).alias("avg_order_value"),
        rounded_ratio(F.col("_freq"), F.col("_n_freq"), 2).alias("avg_frequency"),
        rounded_ratio(F.col("_rec"), F.col("_n_rec"), 0).alias("avg_recency_days"),
        rounded_ratio(F.col("_clv"), F.col("_n_clv") * 10**8, 2).alias("avg_clv_proxy"),
    ).orderBy(F.desc("total_revenue"), "segment")


def rfm_score_distribution(
    sales: DataFrame, period: Period | None, as_of: dt.date | None = None,
    thresholds: RfmThresholds | None = None,
) -> DataFrame:
    """Customers per (r, f, m) score triple, a NULL f score being its own value."""
    scored = with_scores(rfm_metrics_cents(sales, period, as_of), thresholds)
    return (
        scored.groupBy("r_score", "f_score", "m_score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("r_score", "f_score", "m_score")
    )


def order_frequency_distribution(
    sales: DataFrame, period: Period | None, as_of: dt.date | None = None
) -> DataFrame:
    """Customers per order count and each count's share (1 decimal).

    The share divides by all customers through a window over the few
    distinct frequencies, so no one-row total is cross-joined.
    """
    metrics = rfm_metrics_cents(sales, period, as_of)
    counts = metrics.groupBy("frequency").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "frequency",
        "customer_count",
        rounded_ratio(F.col("customer_count"), total, 1, 100).alias("customer_pct"),
    ).orderBy("frequency")


def _metric_values(metrics: DataFrame) -> DataFrame:
    """Recency and monetary stacked as (metric, value) rows."""
    return metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit("recency").alias("metric"), F.col("recency").cast("double").alias("value")),
                F.struct(F.lit("monetary").alias("metric"), dollars(F.col("spend_c")).alias("value")),
            )
        ).alias("mv")
    ).select("mv.*")


PERCENTILES = (0.25, 0.5, 0.75, 0.9)


def rfm_percentiles(
    sales: DataFrame, period: Period | None, as_of: dt.date | None = None,
    quantiles: Sequence[float] = PERCENTILES,
) -> DataFrame:
    """Exact interpolated percentiles of recency and monetary, for thresholds.

    Values are interpolated as whole hundredths: a result that lies half-way
    between two cents is then exact, and rounds away from zero.
    """
    values = _metric_values(rfm_metrics_cents(sales, period, as_of))
    values = values.withColumn("value", F.round(F.col("value") * 100))
    pct = exact_percentiles(values, "value", quantiles, by=["metric"])
    return pct.select(
        "metric",
        *[(F.round(f"p{i}") / 100).alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)],
    ).orderBy(F.desc("metric"))


def rfm_percentiles_approx(
    sales: DataFrame, period: Period | None, as_of: dt.date | None = None,
    quantiles: Sequence[float] = PERCENTILES, accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of recency and monetary (observed values)."""
    values = _metric_values(rfm_metrics_cents(sales, period, as_of))
    pct = approx_percentiles(values, "value", quantiles, by=["metric"], accuracy=accuracy)
    return pct.select(
        "metric",
        *[F.col(f"p{i}").alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)],
    ).orderBy(F.desc("metric"))


def rfm_rank_scores(
    sales: DataFrame, period: Period | None, as_of: dt.date | None = None, levels: int = 5
) -> DataFrame:
    """Quintile scores from ranks, ties sharing a score.

    ``r_score = 1 + floor(5 * customers with greater recency / n)`` and
    ``m_score = 1 + floor(5 * customers with smaller spend / n)``. Rank
    counts come from distributed prefix sums over each metric's value
    histogram; customers then meet their value's counts in an equi-join.
    """
    metrics = rfm_metrics_cents(sales, period, as_of)
    # Both metrics share one histogram pass: (metric, value) rows, ranked per metric.
    stacked = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("metric"), F.col("recency").alias("value")),
                F.struct(F.lit("m").alias("metric"), F.col("spend_c").alias("value")),
            )
        ).alias("mv")
    ).select("mv.*")
    ranks = rank_counts(stacked, "value", by=["metric"])
    # n: customers with a recency, which is every customer once a period is set.
    rec = ranks.where(F.col("metric") == "r").select(
        F.col("value").alias("_rv"), F.col("above").alias("_above"), F.col("n").alias("_n")
    )
    mon = ranks.where(F.col("metric") == "m").select(
        F.col("value").alias("_mv"), F.col("below").alias("_below")
    )
    joined = (
        metrics.join(rec, metrics["recency"] == rec["_rv"], "left")
        .join(mon, metrics["spend_c"] == mon["_mv"], "left")
    )
    total = F.col("_n")
    return joined.select(
        "user_id",
        "recency",
        dollars(F.col("spend_c")).alias("monetary"),
        (1 + F.call_function("div", F.col("_above") * levels, total)).cast("long").alias("r_score"),
        (1 + F.call_function("div", F.col("_below") * levels, total)).cast("long").alias("m_score"),
    ).orderBy("user_id")


def top_customers_by_clv(
    sales: DataFrame, period: Period | None, as_of: dt.date | None = None, top: int = 100
) -> DataFrame:
    """The ``top`` customers by ``frequency * monetary / recency``.

    A top-k over customers with a user id; NULL proxies sort last and ties
    go to the smaller user id.
    """
    metrics = rfm_metrics_cents(sales, period, as_of, keep_null_user=False)
    clv_key = (F.col("frequency") * F.col("spend_c")).cast("double") / F.col("recency").cast("double")
    keyed = metrics.withColumn("_key", clv_key)
    order = [F.desc_nulls_last("_key"), F.asc("user_id")]
    best = keyed.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(
        "rank",
        "user_id",
        "recency",
        "frequency",
        dollars(F.col("spend_c")).alias("monetary"),
        rounded_ratio(F.col("frequency") * F.col("spend_c"), F.col("recency") * 100, 2).alias(
            "clv_proxy"
        ),
    ).orderBy("rank")


def rfm_segment_migration(
    sales: DataFrame, from_year: int, to_year: int, config: RfmConfig | None = None
) -> DataFrame:
    """Customers per (segment in ``from_year``, segment in ``to_year``).

    Each year is segmented on its own, with recency measured to 1 January of
    the following year; 'None' marks a year without net lines.
    """
    def year_segments(year: int, name: str) -> DataFrame:
        seg = labelled_customers(sales, Period.calendar_year(year), None, config, keep_null_user=False)
        return seg.select("user_id", F.col("segment").alias(name))

    a = year_segments(from_year, "from_segment")
    b = year_segments(to_year, "to_segment")
    pairs = a.join(b, "user_id", "full_outer")
    return (
        pairs.groupBy(
            F.coalesce("from_segment", F.lit("None")).alias("from_segment"),
            F.coalesce("to_segment", F.lit("None")).alias("to_segment"),
        )
        .agg(F.count_distinct("user_id").alias("customers"))
        .orderBy("from_segment", "to_segment")
    )


def rfm_monthly_snapshots(
    sales: DataFrame, first: dt.date, last: dt.date, window_months: int = 12,
    config: RfmConfig | None = None,
) -> DataFrame:
    """Segment sizes at every month start from ``first`` to ``last``.

    Each snapshot A segments customers over net lines in the trailing
    ``window_months`` before A. Lines are reduced to one row per (user,
    order, month). A distinct order must count once per snapshot even when
    its lines span months, so each (order, month) row owns the snapshots
    from the month after it up to its order's next month (or the end of its
    window): those ranges never overlap. Rows then collapse to (user,
    month, end of ownership), which keeps a customer with a huge number of
    orders at a few rows per month, and only those rows fan out to the at
    most ``window_months`` snapshots that see them. One aggregation then
    computes every snapshot at once.
    """
    from storeledger.functions.calendar import add_months

    c = config or RfmConfig()
    span = Period(add_months(first.replace(day=1), -window_months), add_months(last.replace(day=1), 1))
    lines = net_sales_lines(sales, span).where(F.col("user_id").isNotNull())
    per_order = lines.groupBy(
        "user_id", "order_id", month_start(lines, "created_at").alias("_m")
    ).agg(
        F.max(utc_date(lines, "created_at")).alias("_last"),
        F.sum(cents("sale_price")).alias("_spend"),
    )
    horizon = F.add_months("_m", window_months)
    following = Window.partitionBy("user_id", "order_id").orderBy("_m")
    owned = per_order.select(
        "user_id",
        "_m",
        "_last",
        "_spend",
        F.least(F.lead("_m").over(following), horizon).alias("_end"),
        F.col("order_id").isNotNull().cast("long").alias("_n"),
    )
    per_month = owned.groupBy("user_id", "_m", "_end").agg(
        F.max("_last").alias("_last"),
        F.sum("_spend").alias("_spend"),
        F.sum("_n").alias("_n"),
    )
    snapshots = F.sequence(F.add_months("_m", 1), horizon, F.expr("INTERVAL 1 MONTH"))
    fanned = per_month.select("*", F.explode(snapshots).alias("as_of")).where(
        (F.col("as_of") >= F.lit(first)) & (F.col("as_of") <= F.lit(last))
    )
    per_user = fanned.groupBy("as_of", "user_id").agg(
        F.max("_last").alias("_last"),
        F.sum(F.when(F.col("as_of") <= F.col("_end"), F.col("_n")).otherwise(F.lit(0))).alias(
            "frequency"
        ),
        F.sum("_spend").alias("spend_c"),
    )
    metrics = per_user.withColumn(
        "recency", (F.datediff("as_of", "_last") + 1).cast("long")
    )
    labelled = with_labels(with_scores(metrics, c.thresholds), c)
    return (
        labelled.groupBy("as_of", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("as_of", "segment")
    )


def active_customers_monthly(sales: DataFrame, period: Period | None = None) -> DataFrame:
    """Distinct customers, distinct orders and lines with net sales per month."""
    lines = net_sales_lines(sales, period).where(F.col("created_at").isNotNull())
    return (
        lines.groupBy(month_start(lines, "created_at").alias("month_start"))
        .agg(
            F.count_distinct("user_id").alias("active_customers"),
            F.count_distinct("order_id").alias("net_orders"),
            F.count(F.lit(1)).alias("net_lines"),
        )
        .orderBy("month_start")
    )


def active_customers_approx(
    sales: DataFrame, stock: DataFrame, period: Period | None = None, log_entries: int = 13
) -> DataFrame:
    """Approximate distinct customers per month and category.

    A theta sketch per group holds up to ``2**log_entries`` hashed customers, so
    counts below that are exact and larger ones within about 2 %. The shuffle
    carries one bounded sketch per group and task.
    """
    lines = costed_net(sales, stock, period)
    customers = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries))
    return (
        lines.groupBy(month_start(lines, "created_at").alias("month_start"), "product_category")
        .agg(F.coalesce(customers, F.lit(0)).cast("long").alias("customers_approx"))
        .orderBy("month_start", "product_category")
    )


# SQL statements (DuckDB) of the customer reports for calendar 2025.

def metrics_sql(year: int = 2025, lines: str = "order_items", null_user: bool = True) -> str:
    """Per-customer recency (to 1 January of year + 1), frequency and spend in cents."""
    as_of = f"DATE '{year + 1}-01-01'"
    user = "" if null_user else "AND user_id IS NOT NULL"
    return f"""
  SELECT user_id,
         CAST(date_diff('day', max({sq.utc_date('created_at')}), {as_of}) + 1 AS BIGINT)
           AS recency,
         count(DISTINCT order_id) AS frequency, sum({sq.cents('sale_price')}) AS spend
  FROM {lines}
  WHERE {sq.NET} AND {sq.in_year('created_at', year)} {user}
  GROUP BY user_id
"""


def scored_sql(metrics: str) -> str:
    """Adds the fixed-threshold scores to a metrics statement (recency, frequency, spend)."""
    return f"""
  SELECT *,
    CAST(CASE WHEN recency <= 30 THEN 5 WHEN recency <= 90 THEN 4 WHEN recency <= 180 THEN 3
              WHEN recency <= 270 THEN 2 ELSE 1 END AS BIGINT) AS r_score,
    CAST(CASE WHEN frequency = 1 THEN 1 WHEN frequency = 2 THEN 3 WHEN frequency = 3 THEN 4
              WHEN frequency >= 4 THEN 5 END AS BIGINT) AS f_score,
    CAST(CASE WHEN spend < 3400 THEN 1 WHEN spend < 6790 THEN 2 WHEN spend < 13240 THEN 3
              WHEN spend < 22790 THEN 4 ELSE 5 END AS BIGINT) AS m_score
  FROM ({metrics})
"""


def labelled_sql(metrics: str) -> str:
    """Adds the three-digit code and the first-match segment."""
    return f"""
  SELECT *,
    CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion'
      WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
      WHEN r_score >= 3 AND f_score >= 3 AND m_score <= 2 THEN 'Potentially Loyal'
      WHEN r_score >= 4 AND f_score = 1 AND m_score <= 2 THEN 'New Customer'
      WHEN r_score BETWEEN 3 AND 4 AND f_score <= 2 AND m_score <= 3 THEN 'Promising'
      WHEN r_score BETWEEN 2 AND 3 AND f_score BETWEEN 2 AND 3 AND m_score BETWEEN 2 AND 3
        THEN 'Need Attention'
      WHEN r_score BETWEEN 2 AND 3 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
      WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose'
      WHEN r_score <= 2 AND f_score BETWEEN 2 AND 3 AND m_score BETWEEN 2 AND 3 THEN 'Hibernating'
      ELSE 'Lost'
    END AS segment
  FROM ({scored_sql(metrics)})
"""


_METRICS_2025 = metrics_sql(2025)
_SCORED_2025 = scored_sql(_METRICS_2025)
_LABELLED_2025 = labelled_sql(_METRICS_2025)

_METRIC_COLUMNS = (
    f"user_id, recency, frequency, {sq.dollars('spend')} AS monetary, "
    f"{sq.ratio('spend', 'frequency * 100', 2)} AS avg_order_value"
)

RFM_METRICS_SQL = f"SELECT {_METRIC_COLUMNS} FROM ({_METRICS_2025})"

RFM_SCORES_SQL = f"SELECT {_METRIC_COLUMNS}, r_score, f_score, m_score FROM ({_SCORED_2025})"

RFM_LABELS_SQL = f"""
SELECT user_id, r_score, f_score, m_score, rfm_score, segment FROM ({_LABELLED_2025})
"""

def segments_sql(year: int = 2025, lines: str = "order_items") -> str:
    return f"""
SELECT {_METRIC_COLUMNS}, r_score, f_score, m_score, rfm_score, segment
FROM ({labelled_sql(metrics_sql(year, lines))}) ORDER BY rfm_score DESC NULLS LAST
"""


def segment_summary_sql(year: int = 2025, lines: str = "order_items") -> str:
    return f"""
SELECT segment, count(user_id) AS customer_count, {sq.dollars('sum(spend)')} AS total_revenue,
       {sq.ratio('sum(spend)', 'count(spend) * 100', 2)} AS avg_order_value,
       {sq.ratio('sum(frequency)', 'count(frequency)', 2)} AS avg_frequency,
       {sq.ratio('sum(recency)', 'count(recency)', 0)} AS avg_recency_days,
       {sq.ratio('sum(CAST(frequency * spend AS HUGEINT) * 100000000 // (recency * 100))',
                 'count(spend) * 100000000', 2)} AS avg_clv_proxy
FROM ({labelled_sql(metrics_sql(year, lines))}) GROUP BY segment
ORDER BY total_revenue DESC NULLS LAST
"""


RFM_SEGMENTS_SQL = segments_sql(2025)

RFM_SEGMENT_SUMMARY_SQL = segment_summary_sql(2025)

RFM_SCORE_DISTRIBUTION_SQL = f"""
SELECT r_score, f_score, m_score, count(*) AS customers FROM ({_SCORED_2025}) GROUP BY 1, 2, 3
"""

ORDER_FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT frequency, count(*) AS customer_count,
       {sq.ratio('count(*)', 'sum(count(*)) OVER ()', 1, 100)} AS customer_pct
FROM ({_METRICS_2025}) GROUP BY frequency
"""

RFM_PERCENTILES_SQL = f"""
WITH m AS ({_METRICS_2025}),
v AS (SELECT 'recency' AS metric, CAST(recency * 100 AS DOUBLE) AS hundredths FROM m
      UNION ALL SELECT 'monetary', CAST(spend AS DOUBLE) FROM m)
SELECT metric,
       round(quantile_cont(hundredths, 0.25)) / 100 AS p25,
       round(quantile_cont(hundredths, 0.5)) / 100 AS p50,
       round(quantile_cont(hundredths, 0.75)) / 100 AS p75,
       round(quantile_cont(hundredths, 0.9)) / 100 AS p90
FROM v GROUP BY metric
"""

RFM_RANK_SCORES_SQL = f"""
WITH m AS ({_METRICS_2025}), n AS (SELECT count(*) AS n FROM m)
SELECT user_id, recency, {sq.dollars('spend')} AS monetary,
       CAST(1 + (5 * (SELECT count(*) FROM m m2 WHERE m2.recency > m.recency)) // n.n AS BIGINT)
         AS r_score,
       CAST(CASE WHEN spend IS NOT NULL THEN
         1 + (5 * (SELECT count(*) FROM m m2 WHERE m2.spend < m.spend)) // n.n END AS BIGINT)
         AS m_score
FROM m, n
"""

TOP_CUSTOMERS_BY_CLV_SQL = f"""
WITH m AS ({_METRICS_2025})
SELECT CAST(row_number() OVER (ORDER BY CAST(frequency * spend AS DOUBLE) / recency DESC NULLS LAST,
                               user_id) AS BIGINT) AS rank,
       user_id, recency, frequency, {sq.dollars('spend')} AS monetary,
       {sq.ratio('frequency * spend', 'recency * 100', 2)} AS clv_proxy
FROM m WHERE user_id IS NOT NULL
ORDER BY rank LIMIT 100
"""

ACTIVE_CUSTOMERS_MONTHLY_SQL = f"""
SELECT {sq.month_start('created_at')} AS month_start, count(DISTINCT user_id) AS active_customers,
       count(DISTINCT order_id) AS net_orders, count(*) AS net_lines
FROM order_items WHERE {sq.NET} AND created_at IS NOT NULL GROUP BY 1
"""

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH a AS (SELECT user_id, segment FROM ({labelled_sql(metrics_sql(2024, null_user=False))})),
b AS (SELECT user_id, segment FROM ({labelled_sql(metrics_sql(2025, null_user=False))}))
SELECT coalesce(a.segment, 'None') AS from_segment, coalesce(b.segment, 'None') AS to_segment,
       count(DISTINCT coalesce(a.user_id, b.user_id)) AS customers
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
GROUP BY 1, 2
"""

RFM_MONTHLY_SNAPSHOTS_SQL = f"""
WITH a AS (SELECT CAST(m AS DATE) AS as_of
           FROM range(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) t(m)),
l AS (SELECT user_id, order_id, {sq.utc('created_at')} AS t, {sq.cents('sale_price')} AS c
      FROM order_items WHERE {sq.NET} AND user_id IS NOT NULL AND created_at IS NOT NULL),
m AS (SELECT a.as_of, l.user_id,
             CAST(date_diff('day', max(CAST(l.t AS DATE)), a.as_of) + 1 AS BIGINT) AS recency,
             count(DISTINCT l.order_id) AS frequency, sum(l.c) AS spend
      FROM a JOIN l ON l.t >= a.as_of - INTERVAL 12 MONTH AND l.t < a.as_of
      GROUP BY 1, 2)
SELECT as_of, segment, count(*) AS customers FROM ({labelled_sql('SELECT * FROM m')})
GROUP BY 1, 2
"""
