"""Column expressions shared by the reports."""

from storeledger.functions.calendar import (
    before,
    month_fields,
    Period,
    in_period,
    month_key,
    month_start,
    utc_clock,
    utc_date,
)
from storeledger.functions.money import cents, dollars, rounded_double, rounded_ratio

__all__ = [
    "before",
    "month_fields",
    "Period",
    "cents",
    "dollars",
    "in_period",
    "month_key",
    "month_start",
    "rounded_double",
    "rounded_ratio",
    "utc_clock",
    "utc_date",
]
