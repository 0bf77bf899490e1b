"""Exact decimal rounding for report figures.

Spark's wide decimal division keeps only six fractional digits, which would
round twice; these helpers round the exact quotient of two integers half up
(away from zero) in whole numbers of 38 digits and only then set the point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half up to ``scale`` digits as decimal(precision, scale).

    NULL when ``den`` is 0 or either side is NULL.
    """
    whole = "decimal(38,0)"
    n = (num.cast("decimal(21,0)") * F.lit(10**scale)).cast(whole)
    d = den.cast("decimal(21,0)")
    twice = (F.abs(n) * 2 + F.abs(d)).cast(whole)
    by = F.when(d != 0, (F.abs(d) * 2).cast(whole))
    q = ((twice - twice % by).cast(whole) / by).cast(whole)
    return (F.when((n < 0) != (d < 0), -q).otherwise(q) / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def half_up_avg(total: Column, count: Column, scale: int, precision: int = 38) -> Column:
    """Mean rounded half up, NULL for an empty group."""
    return ratio_half_up(total, count, scale, precision)
