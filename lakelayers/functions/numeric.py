"""Exact decimal rounding for means and percentages.

Spark's decimal division rounds its quotient to a fixed scale; rounding that
result again can be off by one unit in the last place once groups hold
millions of rows. These helpers round half up (half away from zero) with
exact integer arithmetic instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_units(c, scale: int = 2) -> Column:
    """decimal(p, scale) -> its unscaled integer, as decimal(38, 0)."""
    return (_col(c) * F.lit(10 ** scale)).cast("decimal(38,0)")


def div_half_up(num, den, out_scale: int, precision: int = 38) -> Column:
    """round_half_up(num / den, out_scale) for integer-valued num and den.

    Null when den is 0 or either input is null.
    """
    kind = f"decimal({precision},{out_scale})"
    small = (F.abs(_col(num)) < F.lit(10 ** (17 - out_scale))) & _col(den).between(1, 10 ** 17)
    value = F.when(small, _div_small(_col(num).cast("long"), _col(den).cast("long"), out_scale).cast(kind))
    return F.when(_col(den) != 0, value.otherwise(_div_large(_col(num), _col(den), out_scale).cast(kind)))


def _div_small(n: Column, d: Column, out_scale: int) -> Column:
    """div_half_up for numbers that fit a long, which is many times as fast as decimals; d is positive."""
    half = F.when(n < 0, -d).otherwise(d)
    units = F.call_function("div", n * F.lit(2 * 10 ** out_scale).cast("long") + half, d * F.lit(2).cast("long"))
    return units.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-out_scale))


def _div_large(num: Column, den: Column, out_scale: int) -> Column:
    n = F.abs(num.cast("decimal(38,0)"))
    d = F.abs(den.cast("decimal(38,0)"))
    two = F.lit(2).cast("decimal(38,0)")
    factor = F.lit(10 ** out_scale).cast("decimal(38,0)")
    a = two * n * factor + d
    b = two * d
    # (a - a % b) / b is an exact integer, so the decimal quotient is exact.
    units = ((a - a % b) / b).cast("decimal(38,0)")
    sign = (F.signum(num) * F.signum(den)).cast("decimal(38,0)")
    return (units * sign) / factor


def mean_half_up(sum_col, count_col, in_scale: int = 2, out_scale: int = 2,
                 precision: int = 22) -> Column:
    """Mean from a decimal sum and a count, rounded half up; null when the count is 0."""
    den = _col(count_col).cast("long") * F.lit(10 ** in_scale).cast("long")
    return div_half_up(to_units(sum_col, in_scale), den, out_scale, precision)


def percentage_half_up(num, den, out_scale: int = 2, precision: int = 5) -> Column:
    """100 * num / den for counts, rounded half up; null when den is 0."""
    return div_half_up(_col(num).cast("long") * F.lit(100).cast("long"), den, out_scale, precision)


def ratio_pct_half_up(num, den, scale_in: int = 2, out_scale: int = 4,
                      precision: int = 38) -> Column:
    """100 * num / den for two decimals of the same scale, rounded half up."""
    return div_half_up(to_units(num, scale_in) * F.lit(100), to_units(den, scale_in),
                       out_scale, precision)
