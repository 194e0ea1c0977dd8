"""Rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_even(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves to even; null when ``den`` is 0.

    Both are whole numbers. The quotient and remainder decide the last digit, so
    no intermediate value is rounded, however large the denominator.
    """
    scaled = num.cast("bigint") * 10**scale
    whole = F.call_function("div", scaled, F.nullif(den.cast("bigint"), F.lit(0)))
    rest = (scaled - whole * den) * 2
    up = (rest > den) | ((rest == den) & (whole % 2 == 1))
    return (whole + up.cast("bigint")) / F.lit(10.0**scale)
