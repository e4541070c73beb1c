"""Exact money arithmetic and rounded ratios.

Money is summed as decimal and divided as decimal, so every reported mean or
percentage is rounded half away from zero from the exact quotient (carried to
at least twelve places) and only then turned into a double.  Averages over
doubles would misround values that fall on half a cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sums of money are narrowed to 20 integer digits before dividing; that keeps
# Spark's decimal division at twelve or more fractional digits.
_MONEY_SUM = T.DecimalType(22, 2)
_INTEGER = T.DecimalType(20, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact(c, kind: str) -> Column:
    c = _col(c)
    if kind == "money":
        return c.cast(_MONEY_SUM)
    if kind == "int":
        return c.cast(_INTEGER)
    raise ValueError(f"unknown kind {kind!r}")


def money(c, digits: int = 2) -> Column:
    """Round a decimal amount half away from zero and report it as double."""
    return F.round(_col(c), digits).cast("double")


def ratio(numerator, denominator, scale: int = 1, digits: int = 2,
          num: str = "money", den: str = "money") -> Column:
    """``round(numerator * scale / denominator, digits)`` in decimal, as double.

    ``num`` and ``den`` say whether each side is an amount of money
    (``"money"``) or an integer such as a count (``"int"``).  NULL when the
    denominator is zero or NULL.
    """
    top = _exact(numerator, num)
    if scale != 1:
        top = top * F.lit(scale).cast(T.DecimalType(3, 0))
    return F.round(F.try_divide(top, _exact(denominator, den)), digits).cast("double")


def mean(total, count, digits: int = 2, total_kind: str = "money") -> Column:
    """Exact mean ``total / count`` rounded half away from zero, as double."""
    return ratio(total, count, digits=digits, num=total_kind, den="int")
