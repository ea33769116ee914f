"""Exact half-up rounding of ratios.

Averaging a decimal in Spark rounds the quotient to a fixed scale first, so
rounding that again to two places can be off by one unit when the exact mean
lies just below a half. These helpers divide with integer arithmetic on the
unscaled value and round once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def half_up_div(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``round(num / den, scale)`` half away from zero, exactly, as decimal(precision, scale).

    ``num`` is an integer or a decimal whose scale is at most ``scale``; ``den``
    is a positive integer count. The result is NULL when ``den`` is 0 or either
    side is NULL.
    """
    units = (F.abs(num).cast(DecimalType(38, scale)) * F.lit(10 ** scale)).cast(DecimalType(38, 0))
    d = den.cast(DecimalType(38, 0))
    rem = F.pmod(units, d)
    quotient = ((units - rem) / d).cast(DecimalType(38, 0))
    rounded = quotient + F.when(rem * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(num < 0, -rounded).otherwise(rounded)
    value = signed * F.lit(Decimal(1).scaleb(-scale))
    return F.when(den > 0, value.cast(DecimalType(precision, scale)))


def mean_half_up(total: Column, count: Column, scale: int, precision: int) -> Column:
    """Mean from a sum and a count of non-null values, rounded half up; NULL on no values."""
    return half_up_div(total, count, scale, precision)


def percent_half_up(part: Column, total: Column, scale: int = 2) -> Column:
    """``100 * part / total`` rounded half up, as a double; NULL when total is 0."""
    return half_up_div(part.cast("long") * 100, total, scale).cast("double")
