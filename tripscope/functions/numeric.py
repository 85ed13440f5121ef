"""Ratios and rounding of aggregated values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``scale * num / den``; null when the denominator is 0 or null."""
    return F.try_divide(_col(num), F.nullif(_col(den), F.lit(0))) * F.lit(scale)


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    The value is first fixed to nine decimals, so a double such as 1.005
    rounds the way its decimal text reads (to 1.01) in any engine.  NaN,
    infinities and values from about 1e29, which have no such decimals, stay
    as they are.
    """
    fixed = _col(value).try_cast("decimal(38,9)")
    return F.coalesce(F.round(fixed, places).cast("double"), _col(value).cast("double"))
