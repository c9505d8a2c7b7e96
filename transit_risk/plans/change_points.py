"""Lasting changes in the level of each counting point's daily entries.

A closed entrance or a replaced counter moves a point's entries to another level for good, while
weekends and single odd days do not. Entries are therefore compared on a logarithmic scale, less what the
weekday explains, and each point's days are cut where that describes them best: every cut has to
lower the squared deviations by more than the point's usual day-to-day noise would.

The days of one point are bounded by the calendar, so each point is one small group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_risk.plans.ridership import ridership_latest_counts

PLAUSIBLE_MAX = 1_000_000
PENALTY = 3.0
_SEGMENTS = "point_id long, first_day date, last_day date, days long, mean_trips double"


def daily_point_trips(ridership: DataFrame) -> DataFrame:
    """Entries per counting point and day from the latest published rows, without implausible counts: ``point_id, Date, trips``."""
    latest = ridership_latest_counts(ridership)
    usable = latest.where(F.col("point_id").isNotNull() & F.col("Count").between(0, PLAUSIBLE_MAX))
    return usable.groupBy("point_id", "Date").agg(F.sum("Count").alias("trips"))


def best_cuts(x: np.ndarray, per_cut: float) -> list[int]:
    """Where to cut ``x`` so that the squared deviations from each segment's mean plus ``per_cut`` for each cut are least.

    Of equally good ways, one with the fewest cuts is taken. Returns the first positions of all segments but the first.
    """
    n = len(x)
    x = x - x.mean()
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    equal = 1e-12 * (1 + squares[-1])
    cost, cuts, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -per_cut, -1
    for end in range(1, n + 1):
        deviations = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
        total = cost[:end] + np.maximum(deviations, 0) + per_cut
        good = np.flatnonzero(total <= total.min() + equal)
        start[end] = good[cuts[good].argmin()]
        cost[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    found, end = [], n
    while start[end]:
        end = start[end]
        found.append(int(end))
    return found[::-1]


def level_segments(series: pd.DataFrame) -> pd.DataFrame:
    """The segments of one point's ``Date`` and ``trips`` above 0."""
    series = series.sort_values("Date", ignore_index=True)
    log = np.log(series["trips"].astype(float))
    x = (log - log.groupby(pd.to_datetime(series["Date"]).dt.weekday).transform("mean")).to_numpy()
    noise = (np.diff(x) ** 2).mean() / 2 if len(x) > 1 else 0.0
    segment = np.zeros(len(x), int)
    segment[best_cuts(x, PENALTY * noise * np.log(len(x)))] = 1
    parts = series.groupby(np.cumsum(segment))
    out = parts.agg(point_id=("point_id", "first"), first_day=("Date", "first"), last_day=("Date", "last"), days=("Date", "size"), mean_trips=("trips", "mean"))
    return out.reset_index(drop=True)


def ridership_change_points(daily: DataFrame) -> DataFrame:
    """One row per point and stretch of days at one level: ``point_id, first_day, last_day, days, mean_trips``.

    ``daily`` holds one row per ``point_id`` and ``Date``; days without entries are left out.
    """
    used = daily.where("trips > 0").select("point_id", "Date", "trips")
    return used.groupBy("point_id").applyInPandas(level_segments, _SEGMENTS)
