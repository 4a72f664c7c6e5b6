"""Periods, UTC calendar fields and month keys.

All calendar logic is defined in UTC. Order and stock times are instants
(Spark ``TIMESTAMP``); their date, month and year are taken on the UTC clock
whatever the session time zone is. ``TIMESTAMP_NTZ`` columns are read as UTC
wall-clock times already.

Periods are half-open ranges compared against the raw column, so the bounds
reach the Parquet reader as pushed filters; ``year(t) = 2025`` would push only
``IsNotNull``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


@dataclass(frozen=True)
class Period:
    """A half-open range of UTC days, ``[start, end)``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty period {self.start} .. {self.end}")

    @classmethod
    def calendar_year(cls, year: int) -> Period:
        return cls(dt.date(year, 1, 1), dt.date(year + 1, 1, 1))

    @classmethod
    def months(cls, first: dt.date, count: int) -> Period:
        """``count`` whole months from the month of ``first``."""
        start = first.replace(day=1)
        return cls(start, add_months(start, count))

    @property
    def start_instant(self) -> dt.datetime:
        return dt.datetime.combine(self.start, dt.time(), tzinfo=dt.timezone.utc)

    @property
    def end_instant(self) -> dt.datetime:
        return dt.datetime.combine(self.end, dt.time(), tzinfo=dt.timezone.utc)


def add_months(day: dt.date, count: int) -> dt.date:
    """First-of-month arithmetic on Python dates (``day`` must be a 1st)."""
    index = day.year * 12 + (day.month - 1) + count
    return dt.date(index // 12, index % 12 + 1, 1)


def _column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _session_is_utc(df: DataFrame) -> bool:
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return zone in _UTC_NAMES


def utc_clock(df: DataFrame, name: str) -> Column:
    """The UTC wall-clock time of column ``name`` of ``df``.

    In a UTC session this is the column itself; otherwise the instant is
    shifted so that calendar functions evaluated in the session zone see the
    UTC date and time.
    """
    col = F.col(name)
    if isinstance(_column_type(df, name), T.TimestampNTZType) or _session_is_utc(df):
        return col
    return F.to_utc_timestamp(col, F.current_timezone())


def utc_date(df: DataFrame, name: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    return F.to_date(utc_clock(df, name))


def month_start(df: DataFrame, name: str) -> Column:
    """First day of the UTC month of a timestamp column, as a ``DATE``."""
    return F.trunc(utc_date(df, name), "month")


def month_key(df: DataFrame, name: str) -> list[Column]:
    """``year``, ``month`` (both ``BIGINT``) and English ``month_name``."""
    clock = utc_clock(df, name)
    return [
        F.year(clock).cast("long").alias("year"),
        F.month(clock).cast("long").alias("month"),
        F.date_format(clock, "MMMM").alias("month_name"),
    ]


def in_period(df: DataFrame, name: str, period: Period | None) -> Column:
    """True when the timestamp column lies in ``period`` (always, for None).

    NULL times never pass a period filter.
    """
    col = F.col(name)
    if period is None:
        return F.lit(True)
    if isinstance(_column_type(df, name), T.TimestampNTZType):
        lo = dt.datetime.combine(period.start, dt.time())
        hi = dt.datetime.combine(period.end, dt.time())
        return (col >= F.lit(lo).cast("timestamp_ntz")) & (col < F.lit(hi).cast("timestamp_ntz"))
    return (col >= F.lit(period.start_instant)) & (col < F.lit(period.end_instant))


def before(df: DataFrame, name: str, day: dt.date) -> Column:
    """True when the timestamp column is earlier than midnight UTC of ``day``."""
    col = F.col(name)
    if isinstance(_column_type(df, name), T.TimestampNTZType):
        return col < F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    return col < F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def month_fields(start: Column | str = "month_start") -> list[Column]:
    """``year``, ``month`` and English ``month_name`` of a first-of-month date.

    Reports group on the single ``DATE`` key and derive these afterwards, so
    the aggregation hashes one fixed-width column instead of three.
    """
    d = F.col(start) if isinstance(start, str) else start
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
    ]
