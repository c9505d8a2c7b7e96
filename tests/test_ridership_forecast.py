"""Forecasts of daily entries against later counts, and against a calculation by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from transit_risk.plans.change_points import daily_point_trips
from transit_risk.plans.ridership_forecast import FIRST_DAY, forecast_daily_trips, point_ridership_forecast
from transit_risk.sources.tables import read_table


def test_equals_plain_calculation(spark):
    days = [FIRST_DAY - dt.timedelta(i) for i in range(1, 300)]
    rows = [(1, d, 50 + i * 7 % 40 + 30 * (d.weekday() < 5)) for i, d in enumerate(days)]
    rows += [(2, days[0], 9), (3, days[5], 0)]
    found = forecast_daily_trips(spark.createDataFrame(rows, "point_id long, Date date, trips long")).collect()
    assert len(found) == 3 * 28
    of_day = defaultdict(list)
    for _, d, trips in rows[:299]:
        of_day[d.weekday()].append(trips)
    mean = fmean(t for _, _, t in rows[:299])
    shape = {w: fmean(t) / mean for w, t in of_day.items()}
    level = median(t / shape[d.weekday()] for _, d, t in rows[:182])
    for r in found:
        expected = {1: level * shape[r.Date.weekday()], 2: 9, 3: 0}[r.point_id]
        assert r.expected_trips == pytest.approx(expected)


def test_better_than_the_same_weekday_of_the_last_week(spark, sf001):
    rides = read_table(spark, sf001, "ridership_counts")
    known = rides.where((F.col("Date") < "2024-12-01") & (F.col("as_of") < "2024-12-01"))
    forecast = point_ridership_forecast(rides)
    assert sorted(forecast.collect()) == sorted(point_ridership_forecast(known).collect())
    last = {}
    for r in daily_point_trips(known).orderBy("Date").collect():
        last[r.point_id, r.Date.weekday()] = r.trips
    expected = {(r.point_id, r.Date): r.expected_trips for r in forecast.collect()}
    ours = naive = 0.0
    for r in daily_point_trips(rides).where("Date between '2024-12-01' and '2024-12-28'").collect():
        before = last.get((r.point_id, r.Date.weekday()))
        if before is not None:
            ours += abs(expected[r.point_id, r.Date] - r.trips)
            naive += abs(before - r.trips)
    assert ours < 0.8 * naive
