"""SQL text for the plain-SQL statements that test the Spark reports.

Each report module keeps a plain-SQL statement of what it computes, written
for DuckDB over tables registered under their own names. These helpers spell
the shared conventions once: UTC calendar fields, cents, and exact
half-away-from-zero rounding of ratios on integers.
"""

from __future__ import annotations

import datetime as dt


def utc(col: str) -> str:
    """UTC wall-clock ``TIMESTAMP`` of a ``TIMESTAMPTZ`` column."""
    return f"timezone('UTC', {col})"


def utc_date(col: str) -> str:
    return f"CAST({utc(col)} AS DATE)"


def month_start(col: str) -> str:
    return f"CAST(date_trunc('month', {utc(col)}) AS DATE)"


def month_fields(month_start_col: str) -> str:
    """year, month and month_name of a first-of-month ``DATE`` column."""
    return (
        f"CAST(year({month_start_col}) AS BIGINT) AS year, "
        f"CAST(month({month_start_col}) AS BIGINT) AS month, "
        f"strftime({month_start_col}, '%B') AS month_name"
    )


def instant(day: dt.date) -> str:
    return f"TIMESTAMPTZ '{day.isoformat()} 00:00:00+00'"


def in_year(col: str, year: int) -> str:
    return (
        f"({col} >= {instant(dt.date(year, 1, 1))} AND "
        f"{col} < {instant(dt.date(year + 1, 1, 1))})"
    )


def cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def dollars(cents_expr: str) -> str:
    return f"(CAST({cents_expr} AS DOUBLE) / 100.0)"


def ratio(num: str, den: str, places: int, factor: int = 1) -> str:
    """``factor * num / den`` rounded half away from zero, on integers."""
    scale = factor * 10**places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    magnitude = f"((abs({n}) * {2 * scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} <> 0 THEN "
        f"CAST(sign({n}) * sign({d}) * {magnitude} AS DOUBLE) / {float(10**places)} END)"
    )


def rounded(expr: str, places: int) -> str:
    """A floating-point value rounded half away from zero (scale, round)."""
    scale = float(10**places)
    return f"(round(({expr}) * {scale}) / {scale})"


NET = "(status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned'))"
KEPT = "(status IS NOT NULL AND status <> 'Cancelled')"


def for_year(sql: str, year: int, written_for: int = 2025) -> str:
    """A statement written for calendar ``written_for`` restated for ``year``.

    Every period bound and reference date in these statements is 1 January of
    the report year or of the year after, so the restatement replaces those
    two dates.
    """
    this, nxt = f"{written_for}-01-01", f"{written_for + 1}-01-01"
    marker = "\x00NEXT\x00"
    out = sql.replace(nxt, marker).replace(this, f"{year}-01-01")
    return out.replace(marker, f"{year + 1}-01-01")
