"""Exact money arithmetic.

Amounts arrive as doubles with cent precision.  Summing or averaging doubles
and then rounding to cents gives answers that depend on summation order, so
money aggregates here cast to a decimal first, aggregate exactly, round half
away from zero (Spark's ``round`` on decimals) and only then return a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Six decimal places hold any cent or basis-point value exactly; 18 integer
# digits leave room for sums over very large tables.
MONEY = DecimalType(24, 6)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """The value as an exact decimal."""
    return _col(c).cast(MONEY)


def rounded(c: str | Column, places: int = 2) -> Column:
    """Round a decimal expression half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def sum_money(c: str | Column, places: int = 2) -> Column:
    """``round(sum(c), places)`` computed exactly."""
    return rounded(F.sum(money(c)), places)


def avg_money(c: str | Column, places: int = 2) -> Column:
    """``round(avg(c), places)`` computed exactly (decimal average)."""
    return rounded(F.avg(money(c)), places)


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``round(numerator / denominator, places)`` on decimals; NULL when the
    denominator is zero or NULL.

    Both sides are cast so that the quotient keeps 12 decimal places; with
    fewer it would be rounded twice."""
    exact = DecimalType(26, 6)
    return rounded(F.try_divide(numerator.cast(exact), denominator.cast(exact)), places)
