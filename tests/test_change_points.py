"""Cuts of daily series against every possible way to cut them, and planted level changes."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from transit_risk.plans.change_points import best_cuts, daily_point_trips, level_segments, ridership_change_points
from transit_risk.sources.schemas import RIDERSHIP_COUNTS


def cost(x: np.ndarray, cuts: tuple[int, ...], per_cut: float) -> float:
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(x, cuts)) + per_cut * len(cuts)


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(60):
        x = rng.normal(0, 1, rng.integers(1, 10))
        x[len(x) // 2 :] += rng.choice([0, 3])
        per_cut = rng.uniform(0.1, 3)
        ways = [c for n in range(len(x)) for c in combinations(range(1, len(x)), n)]
        assert cost(x, tuple(best_cuts(x, per_cut)), per_cut) == pytest.approx(min(cost(x, c, per_cut) for c in ways))
    assert best_cuts(np.full(50, 0.3), 0.0) == [] == best_cuts(np.array([1.0]), 0.0)
    assert best_cuts(np.repeat([0.0, 1.0, 0.0], 20), 0.0) == [20, 40]


def test_planted_changes_are_found(spark):
    """Made-up points whose entries halve on a known day, or stay at their level."""
    rng = np.random.default_rng(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(200)]
    rows = []
    for point in range(8):
        for i, day in enumerate(days):
            usual = 10_000 * (0.6 if day.weekday() > 4 else 1) * (0.5 if point % 2 and i >= 90 else 1)
            rows.append((point, day, int(usual * rng.normal(1, 0.03))))
    found = ridership_change_points(spark.createDataFrame([*rows, (9, days[0], 5), (10, days[0], 0)], "point_id long, Date date, trips long"))
    segments = {p: [(r.first_day, r.last_day, r.days) for r in sorted(found.where(f"point_id = {p}").collect())] for p in (0, 1, 9, 10)}
    whole = (days[0], days[-1], 200)
    assert segments == {0: [whole], 1: [(days[0], days[89], 90), (days[90], days[-1], 110)], 9: [(days[0], days[0], 1)], 10: []}


def test_segments_of_one_series():
    days = pd.date_range("2024-01-01", periods=140).date
    series = pd.DataFrame({"point_id": 7, "Date": days[::-1], "trips": np.repeat([100, 400], 70)})
    found = level_segments(series)
    assert found["days"].tolist() == [70, 70] and found["mean_trips"].tolist() == [400, 100]


def test_implausible_and_superseded_counts(spark):
    day, early, late = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [(1, 1, 5, early), (1, 1, 7, late), (1, 2, -1, early), (1, 3, 2_000_000, early), (1, 4, None, early), (None, 5, 9, early), (1, 6, 1, early)]
    rides = spark.createDataFrame([(day, "Bus", point, unit, "Full Fare", count, at) for point, unit, count, at in rows], RIDERSHIP_COUNTS)
    assert [tuple(r) for r in daily_point_trips(rides).collect()] == [(1, day, 8)]
