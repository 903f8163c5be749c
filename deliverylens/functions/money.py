"""Exact decimal arithmetic for money and percentages.

Every rounded figure in the reports rounds half away from zero to two places,
which is what Spark's ``round`` does on decimals.  Ratios are computed on
``DECIMAL(20,2)`` operands so the quotient keeps 14 fractional digits before
the final rounding; dividing wide sums directly leaves only six and can round
twice.  Divisions by zero give NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
PRICE = DecimalType(12, 2)
_OPERAND = DecimalType(20, 2)


def money(c: Column | str) -> Column:
    """Cast to the reports' money type, DECIMAL(38,2)."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2_ratio(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """``round(scale * num / den, 2)``, exact, NULL when ``den`` is 0 or NULL."""
    n = _col(num).cast(_OPERAND)
    if scale != 1:
        n = n * F.lit(scale)
    return F.round(F.try_divide(n, _col(den).cast(_OPERAND)), 2).cast(MONEY)


def pct(num: Column | str, den: Column | str) -> Column:
    """Percentage ``round(100 * num / den, 2)``; NULL when ``den`` is 0."""
    return r2_ratio(num, den, scale=100)


def r2(c: Column | str) -> Column:
    """Round a decimal to cents, halves away from zero."""
    return F.round(_col(c), 2).cast(MONEY)


def percent_change(x: Column | str, prev: Column | str) -> Column:
    """Unrounded ``(x - prev) / prev * 100`` as a double; NULL when ``prev`` is 0 or NULL."""
    xd = _col(x).cast("double")
    pd_ = _col(prev).cast("double")
    return F.try_divide(xd - pd_, pd_) * F.lit(100.0)
