"""Exact decimal arithmetic for money and shares.

Money is kept in decimals so that sums never depend on the order in which
partitions are merged.  Shares and means are ratios of whole numbers (cents,
counts) and are rounded with integer arithmetic, which is exact in every engine:
Spark's own decimal division may round to six places before the final rounding,
so 12.3499996 could become 12.4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def cents(amount: Column) -> Column:
    """Whole cents of a two-decimal amount, as decimal(38,0)."""
    return (amount * F.lit(100)).cast(WHOLE)


def money(amount: Column) -> Column:
    """Exact two-decimal money from a double holding a two-decimal value.

    A double to decimal cast goes through the shortest decimal text of the
    double, so 0.1 + 0.2 stored as 0.30000000000000004 still reads as 0.30.
    """
    return amount.cast("decimal(18,2)")


def _as_decimal(q: Column, scale: int, precision: int) -> Column:
    """Turn an integer count of 10**-scale units into decimal(precision, scale)."""
    whole = q.cast(WHOLE)
    if scale == 0:
        return whole.cast(f"decimal({precision},0)")
    return (whole / F.lit(10**scale).cast(WHOLE)).cast(f"decimal({precision},{scale})")


def ratio_half_up(
    num: Column, den: Column, scale: int, precision: int = 20, factor: int = 1
) -> Column:
    """factor * num / den rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` must be whole numbers (counts or cents) and ``den``
    positive.  The division runs on decimal(38,0) so nothing is lost before the
    rounding.  A zero denominator raises, as division by zero does in SQL.
    """
    a = num.cast(WHOLE) * F.lit(factor * 10**scale).cast(WHOLE)
    b = den.cast(WHOLE)
    b = F.when(b == 0, F.raise_error(F.lit("division by zero: the total is 0"))).otherwise(b)
    q = F.signum(a).cast(WHOLE) * _floor_div(F.abs(a) * 2 + b, b * 2)
    return _as_decimal(q, scale, precision)


def ratio_half_even(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half to even to ``scale`` decimals, as a double.

    This is how Python's ``round`` treats an exact mean: 12.25 gives 12.2 and
    12.35 gives 12.4.  ``den`` must be positive.
    """
    a = num.cast(WHOLE) * F.lit(10**scale).cast(WHOLE)
    b = den.cast(WHOLE)
    q = _floor_div(a, b)
    r = a - q * b
    up = (r * 2 > b) | ((r * 2 == b) & (F.pmod(q, F.lit(2)) == 1))
    q = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return q.cast("double") / F.lit(float(10**scale))


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for whole decimals, b > 0, staying in decimal(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def round_money(amount: Column, scale: int = 0, precision: int = 20) -> Column:
    """Round a decimal amount half away from zero; decimal rounding is exact."""
    return F.round(amount, scale).cast(f"decimal({precision},{scale})")
