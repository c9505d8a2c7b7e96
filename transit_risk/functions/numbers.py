"""Numeric column expressions: rounding and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round a double half away from zero to ``scale`` places.

    For ``scale > 0`` the value is scaled, rounded to a whole number and scaled back. Rounding
    the decimal form of the double directly would round ``1.005`` up, although the stored
    double is slightly below it; scaling first gives the answer of the usual float rounding.
    """
    c = _col(c).cast("double")
    if scale == 0:
        return F.round(c, 0)
    factor = float(10**scale)
    return F.round(c * F.lit(factor), 0) / F.lit(factor)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def per_million(count: str | Column, exposure: str | Column, per: int = 1_000_000) -> Column:
    """``count * per / exposure`` in that order of operations, NULL for zero or NULL exposure."""
    c, e = _col(count), _col(exposure)
    return F.when(e != 0, (c.cast("double") * F.lit(per)) / e.cast("double"))
