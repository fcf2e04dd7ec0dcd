"""Exact decimal results.

Ratios are rounded half up in integer arithmetic, so a result never depends
on binary floating point or on an intermediate decimal scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _floor_div(a: Column, b: Column) -> Column:
    # (a - a mod b) is an exact multiple of b, so the quotient is exact.
    return ((a - F.pmod(a, b)).cast(DecimalType(38, 0)) / b.cast(DecimalType(38, 0))).cast("long")


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """num / den rounded half up (away from zero) to ``scale`` places.

    ``num`` and ``den`` are integral; the result is NULL when den is 0 or NULL.
    """
    m = 10 ** scale
    n = num.cast("long")
    d = den.cast("long")
    pos = _floor_div(F.abs(n) * F.lit(2 * m) + d, d * F.lit(2))
    signed = F.when(n < 0, -pos).otherwise(pos)
    value = signed.cast(DecimalType(38, 0)) / F.lit(m).cast(DecimalType(38, 0))
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(value).cast(DecimalType(precision, scale))
