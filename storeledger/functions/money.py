"""Exact money and ratio arithmetic.

Money arrives as dollars (``DOUBLE`` or ``DECIMAL``) in whole cents. Inside a
report it is carried as ``BIGINT`` cents: sums are exact and independent of
partitioning, and long arithmetic stays inside whole-stage code generation,
unlike wide decimals. Only the final, per-group projection switches to
``DECIMAL(38, 0)`` to divide without overflow.

Rounding is half away from zero on the exact value. ``rounded_ratio`` works
on integers, so ``100 * 1 / 8`` gives exactly ``12.5`` and rounds to ``13``
where a floating-point quotient could land on either side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def cents(col: Column | str) -> Column:
    """Dollars to whole cents as ``BIGINT`` (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100, 0).cast("long")


def dollars(cents_col: Column) -> Column:
    """Cents to dollars as ``DOUBLE``: the double nearest the exact amount."""
    return cents_col.cast("double") / 100.0


def _idiv(num: Column, den: Column) -> Column:
    """Exact integral quotient of two integral decimals, truncated to zero."""
    return F.call_function("div", num, den)


def rounded_ratio(num: Column, den: Column, places: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``.

    ``num`` and ``den`` must be integral (cents, counts, days). The result is
    a ``DOUBLE``, NULL when ``den`` is 0 or NULL or ``num`` is NULL.
    """
    scale = factor * 10**places
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = _idiv(F.abs(n) * F.lit(2 * scale).cast(_WIDE) + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / float(10**places))


def rounded_double(x: Column, places: int) -> Column:
    """A floating-point statistic rounded half away from zero to ``places``.

    The value is scaled first and rounded to a whole number, so ``2.675`` is
    handled the same way on every engine that follows IEEE arithmetic.
    """
    scale = float(10**places)
    return F.round(x * scale, 0) / scale


def scaled_quotient(num: Column, den: Column, digits: int) -> Column:
    """``num * 10**digits / den`` truncated toward zero, as ``DECIMAL(38, 0)``.

    Used to sum per-row ratios with a fixed, engine-independent precision.
    """
    n = num.cast(_WIDE) * F.lit(10**digits).cast(_WIDE)
    return F.when(den != 0, _idiv(n, den.cast(_WIDE)).cast(_WIDE))
