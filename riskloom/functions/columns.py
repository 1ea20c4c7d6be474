"""Small column helpers: NaN handling, clipping, display names, exact fractions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN; other values unchanged (works for any numeric type)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def clip(c: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (unlike bare greatest/least)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def display_name(c: Column | str) -> Column:
    """``random_forest`` -> ``Random Forest``: underscores to spaces, words capitalised."""
    col = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.regexp_replace(col, "_", " "))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0 (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def fraction_parts(fraction: float) -> tuple[int, int]:
    """Numerator and denominator of a decimal fraction such as 0.2 -> (1, 5)."""
    q = Fraction(str(fraction)).limit_denominator(10**9)
    return q.numerator, q.denominator
