"""Money arithmetic: exact decimal sums and exactly rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sums of money are reported as decimal(38,2); Spark sums a decimal(p,2)
# into decimal(p+10,2), so the cast only widens.
MONEY_SUM = T.DecimalType(38, 2)
_WHOLE = T.DecimalType(38, 0)


def _whole(value: int) -> Column:
    """An integer literal of any size as decimal(38,0)."""
    return F.lit(str(value)).cast(_WHOLE)


def money(col: Column) -> Column:
    """Widen a money value to the reported decimal(38,2)."""
    return col.cast(MONEY_SUM)


def line_amount(unit_price: str = "unit_price", quantity: str = "quantity") -> Column:
    """Line revenue, ``unit_price * quantity``; null when the price is null."""
    return F.col(unit_price) * F.col(quantity)


def rounded_ratio(num: Column, den: Column, *, num_scale: int = 2, den_scale: int = 0,
                  places: int = 2, times: int = 1) -> Column:
    """``times * num / den`` rounded half away from zero to ``places`` decimals.

    The division is done in whole numbers, so the rounding is exact: both sides
    are scaled to integers (``num_scale`` and ``den_scale`` are their decimal
    places), and the rounded quotient in units of 10^-places is
    ``sign * (2*|N| + |D|) div (2*|D|)``.  Null when ``den`` is 0 or null.
    Returns decimal(38, places).
    """
    shift = max(num_scale, den_scale)
    n = (num * _whole(10 ** shift)).cast(_WHOLE) * _whole(times * 10 ** places)
    d = (den * _whole(10 ** shift)).cast(_WHOLE)
    units = (F.abs(n) * 2 + F.abs(d)).cast(_WHOLE)
    twice_d = F.when(d != 0, (F.abs(d) * 2).cast(_WHOLE))
    # Exact floor division of non-negative whole numbers: subtract the remainder first.
    quotient = ((units - F.pmod(units, twice_d)) / twice_d).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    scaled = (signed / _whole(10 ** places)).cast(T.DecimalType(38, places))
    return scaled
