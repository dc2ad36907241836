"""Exact rounding of ratios and means.

Spark's decimal ``avg`` rounds to a few extra places before a final cast, which
can round twice (2.249996 would become 2.3), and a double ``avg`` is inexact.
These helpers round once, in integer arithmetic, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a, b) -> Column:
    """Integer division truncated toward zero (SQL ``a div b``)."""
    return F.call_function("div", _col(a), _col(b))


def rounded_ratio_units(num, den, scale: int) -> Column:
    """``num / den`` rounded half away from zero, as an integer count of 10**-scale units.

    NULL when ``den`` is 0 or NULL.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    q = 10 ** scale
    units = F.signum(n).cast("long") * idiv(F.abs(n) * (2 * q) + d, d * 2)
    return F.when(d > 0, units)


def rounded_ratio(num, den, scale: int, precision: int = 10) -> Column:
    """``num / den`` rounded once, half away from zero, as ``decimal(precision, scale)``."""
    units = rounded_ratio_units(num, den, scale)
    return (units.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def rounded_mean_tenths(total, count, precision: int = 10) -> Column:
    """Mean ``total / count`` rounded to one decimal; NULL without values."""
    return rounded_ratio(total, count, 1, precision)


def tenths_decimal(units, precision: int = 10) -> Column:
    """Integer tenths as ``decimal(precision, 1)``."""
    return (_col(units).cast("decimal(38,0)") / F.lit(10)).cast(f"decimal({precision},1)")
