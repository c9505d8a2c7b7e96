"""Turning rates into counts and counts into rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_risk.functions.numbers import per_million, round_half_away


def rate_to_count(
    rates: DataFrame,
    exposure: DataFrame,
    keys: Sequence[str],
    value: str,
    categories: Sequence[str],
    category: str = "mode",
    exposure_col: str = "trips",
    per: int = 1_000_000,
) -> DataFrame:
    """Convert per-``per`` rates into counts for the chosen categories: ``(rate / per) * exposure``.

    ``exposure`` is joined on ``keys`` (a left join, so a rate without exposure gives NULL);
    only rows of the chosen categories are converted, and rows of other categories pass
    through unchanged. The rate rows are not aggregated, so repeated rows stay repeated.
    ``exposure`` is joined as given (no filter of its own), so a plan that also uses the same
    exposure elsewhere can share its scan and shuffle.

    The exposure side is an aggregate with one row per key and is normally small; Spark
    broadcasts it when its measured size is under the broadcast threshold and falls back to
    a sort-merge join otherwise.
    """
    exp = exposure.select(*keys, F.col(exposure_col).alias("_exposure"))
    joined = rates.join(exp, list(keys), "left")
    converted = F.when(
        F.col(category).isin(*categories),
        (F.col(value).cast("double") / F.lit(per)) * F.col("_exposure"),
    ).otherwise(F.col(value).cast("double"))
    out_cols = [converted.alias(value) if c == value else F.col(c) for c in rates.columns]
    return joined.select(*out_cols)


def incident_rate(
    df: DataFrame,
    measures: Sequence[str],
    exposure: str = "trips",
    total: str = "safety_incidents",
    rate: str = "safety_incidents_per_million_trips",
    per: int = 1_000_000,
    scale: int = 2,
) -> DataFrame:
    """Add incident totals and a rounded rate per ``per`` units of exposure.

    Each measure is taken with NULL as zero. The total is the sum of the unrounded measures,
    rounded to a whole number; the rate divides the rounded total by the rounded exposure and
    is rounded half away from zero to ``scale`` places. A zero or NULL exposure gives a NULL
    rate instead of an error or infinity.
    """
    filled = [F.coalesce(F.col(m), F.lit(0)) for m in measures]
    summed = filled[0]
    for m in filled[1:]:
        summed = summed + m
    with_total = df.withColumn(total, round_half_away(summed, 0))
    return with_total.withColumn(rate, round_half_away(per_million(total, exposure, per), scale))
