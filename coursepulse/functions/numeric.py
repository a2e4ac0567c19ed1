"""Exact arithmetic helpers that keep means and ratios free of float drift.

Several scores compare a rounded mean against a threshold (a completion mean of
0.545 must round to 0.55, not 0.54), so means of decimals are computed from the
exact decimal sum and the row count and only then rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough integer digits for any row count; keeps decimal division within 38 digits.
_COUNT_TYPE = "decimal(20,0)"


def exact_mean(total: Column, count: Column, scale: int, out_type: str) -> Column:
    """``total / count`` for a decimal sum, rounded half up to ``scale`` places.

    The quotient of a decimal sum by a whole-number decimal keeps at least 20
    fractional digits, far more than needed to decide the rounding of a mean of
    values with two decimals, so the result is the exact mean rounded once.
    NULL when ``count`` is 0 or ``total`` is NULL.
    """
    quotient = total / F.nullif(count, F.lit(0)).cast(_COUNT_TYPE)
    return F.round(quotient, scale).cast(out_type)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round2_half_up(x: Column) -> Column:
    """Round a double to 2 places, half up, also lifting means 1e-9 below a half."""
    return F.floor(x * 100 + 0.5 + 1e-9) / 100


def as_wide_decimal(x: Column) -> Column:
    """Widen an integer or money value so products of sums cannot overflow."""
    return x.cast("decimal(38,2)")
