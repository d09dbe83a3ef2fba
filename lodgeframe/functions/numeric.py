"""Rounding and ratio expressions shared by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals.

    Scales, rounds to a whole number and scales back, all in double, so a
    value such as 1.005 (stored as 1.00499...) rounds down as the arithmetic
    of the stored double says, rather than up as its decimal text would.
    """
    scale = float(10**digits)
    return F.round(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def round_float(col: Column, digits: int) -> Column:
    """A 32-bit float result: round the double half away from zero, then narrow."""
    return round_half_away(col, digits).cast("float")


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``part × 100 / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    return round_half_away(F.when(whole != 0, part.cast("double") * F.lit(100.0) / whole.cast("double")), digits)


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double with IEEE results for a zero divisor (±inf, NaN for 0/0)."""
    num = numerator.cast("double")
    return (
        F.when(denominator != 0, num / denominator.cast("double"))
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .when(num == 0, F.lit(float("nan")))
    )
