"""A hand-worked example of the four models, and edge cases that each change it in one way.

All rows are made up for the test; the expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from transit_risk.plans import explore, models
from transit_risk.sources.schemas import COLLISION_PERSONS, FELONY_COUNTS, RIDERSHIP_COUNTS, TRANSIT_SAFETY

D = dt.date
AS_OF = dt.datetime(2025, 2, 10)

RIDES = [
    (D(2022, 12, 31), "Subway", 999),
    (D(2023, 1, 1), "Subway", 1_000_000),
    (D(2023, 1, 31), "Subway", 200_000),
    (D(2023, 1, 15), "Bus", 500_000),
    (D(2023, 1, 15), "LIRR", 777),
    (D(2024, 11, 5), "Subway", 2_000_000),
    (D(2024, 11, 5), "Bus", 1_400_000),
    (D(2024, 12, 31), "Subway", 1_000_000),
    (D(2024, 12, 31), "Bus", 1_000_000),
    (D(2025, 1, 1), "Subway", 999),
]
FELONIES = [
    ("12/01/2022", "NYCT", 8),
    ("01/01/2023", "NYCT", 3),
    ("01/01/2023", "NYCT", 2),
    ("01/01/2023", "LIRR", 9),
    ("06/01/2023", "NYCT", 7),
    ("11/01/2024", "NYCT", 4),
]
SAFETY = [
    ("01/01/2023", "Subway Customer Accidents", 2.0),
    ("01/01/2023", "Bus Customer Accidents per million customers", 5.0),
    ("01/01/2023", "Some Other Metric", 99.0),
    ("06/01/2023", "Subway Customer Accidents", 4.0),
    ("11/01/2024", "Subway Customer Accidents", 3.0),
    ("11/01/2024", "Bus Customer Accidents per million customers", 2.0),
]
PERSONS = [
    (1, D(2023, 1, 2), "Occupant", "Injured"),
    (1, D(2023, 1, 3), "Occupant", "Killed"),
    (None, D(2023, 1, 4), "Occupant", "Injured"),
    (2, D(2023, 1, 5), "Bicyclist", "Injured"),
    (3, D(2023, 1, 6), "Pedestrian", "Unspecified"),
    (4, D(2023, 1, 7), "Other Motorized", "Injured"),
    (5, D(2024, 12, 31), "Pedestrian", "Killed"),
    (6, D(2025, 1, 1), "Pedestrian", "Injured"),
]

FLAGSHIP = [
    (D(2023, 1, 1), "Bike", 300000, 1, 0, 1, 3.33),
    (D(2023, 1, 1), "Bus", 500000, 3, 0, 3, 6.00),
    (D(2023, 1, 1), "Car", 3400000, 2, 0, 2, 0.59),
    (D(2023, 1, 1), "Pedestrian", 4500000, 0, 0, 0, 0.00),
    (D(2023, 1, 1), "Subway", 1200000, 2, 5, 7, 5.83),
    (D(2024, 11, 1), "Bike", 600000, 0, 0, 0, 0.00),
    (D(2024, 11, 1), "Bus", 1400000, 3, 0, 3, 2.14),
    (D(2024, 11, 1), "Car", 6800000, 0, 0, 0, 0.00),
    (D(2024, 11, 1), "Pedestrian", 9000000, 0, 0, 0, 0.00),
    (D(2024, 11, 1), "Subway", 2000000, 6, 4, 10, 5.00),
    (D(2024, 12, 1), "Bike", 352941, 0, 0, 0, 0.00),
    (D(2024, 12, 1), "Bus", 1000000, 3, 0, 3, 3.00),
    (D(2024, 12, 1), "Car", 4000000, 0, 0, 0, 0.00),
    (D(2024, 12, 1), "Pedestrian", 5294118, 1, 0, 1, 0.19),
    (D(2024, 12, 1), "Subway", 1000000, 6, 0, 6, 6.00),
]


def _frames(spark, rides=RIDES, felonies=FELONIES, safety=SAFETY, persons=PERSONS):
    r = spark.createDataFrame(
        [(d, m, 1001, i, "Full Fare", c, AS_OF) for i, (d, m, c) in enumerate(rides)], RIDERSHIP_COUNTS
    )
    f = spark.createDataFrame([(m, a, "MTA Police", "Robbery", c) for m, a, c in felonies], FELONY_COUNTS)
    s = spark.createDataFrame([(m, "NYCT", k, v, "per million customers", AS_OF) for m, k, v in safety], TRANSIT_SAFETY)
    p = spark.createDataFrame(
        [
            (u, 100 + i, d, "12:00", f"id-{i}", t, inj, None, 30, "F", None, None, "Unspecified", None, AS_OF)
            for i, (u, d, t, inj) in enumerate(persons)
        ],
        COLLISION_PERSONS,
    )
    return r, f, s, p


def _flagship(spark, **kw):
    r, f, s, p = _frames(spark, **kw)
    rides = models.fct_ridership(r)
    return models.fct_safety_incidents(rides, models.fct_collisions(s, p, rides), models.fct_felonies(f))


def test_felonies(spark):
    _, f, _, _ = _frames(spark)
    got = [tuple(r) for r in models.fct_felonies(f).collect()]
    assert got == [(D(2023, 1, 1), "Subway", 5), (D(2023, 6, 1), "Subway", 7), (D(2024, 11, 1), "Subway", 4)]


def test_ridership(spark):
    r, _, _, _ = _frames(spark)
    got = {(row[0], row[1]): row[2] for row in models.fct_ridership(r).collect()}
    assert len(got) == 15
    assert math.isclose(got[(D(2024, 12, 1), "Bike")], 6_000_000 / 17, rel_tol=1e-12)
    assert math.isclose(got[(D(2024, 12, 1), "Pedestrian")], 90_000_000 / 17, rel_tol=1e-12)
    assert got[(D(2023, 1, 1), "Car")] == 3_400_000


def test_collisions(spark):
    r, _, s, p = _frames(spark)
    got = sorted((row[0], row[1], row[2]) for row in models.fct_collisions(s, p, models.fct_ridership(r)).collect())
    expected = [
        (D(2023, 1, 1), "Bike", 1.0), (D(2023, 1, 1), "Bus", 2.5), (D(2023, 1, 1), "Car", 2.0),
        (D(2023, 1, 1), "Subway", 2.4), (D(2023, 6, 1), "Subway", None),
        (D(2024, 11, 1), "Bus", 2.8), (D(2024, 11, 1), "Subway", 6.0),
        (D(2024, 12, 1), "Bus", 2.8), (D(2024, 12, 1), "Pedestrian", 1.0), (D(2024, 12, 1), "Subway", 6.0),
    ]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:2] == e[:2]
        assert (g[2] is None and e[2] is None) or math.isclose(g[2], e[2], rel_tol=1e-12)


def test_flagship(spark):
    got = [tuple(r) for r in _flagship(spark).collect()]
    assert got == [tuple(float(v) if i in (2, 3, 5, 6) else v for i, v in enumerate(row)) for row in FLAGSHIP]


def test_real_december_row_is_doubled_unless_guarded(spark):
    safety = SAFETY + [("12/01/2024", "Subway Customer Accidents", 1.0)]
    rows = _flagship(spark, safety=safety).where((F.col("date_month") == D(2024, 12, 1)) & (F.col("mode") == "Subway"))
    assert sorted(r["injuries"] for r in rows.collect()) == [1.0, 6.0]
    r, _, s, p = _frames(spark, safety=safety)
    guarded = models.fct_collisions(s, p, models.fct_ridership(r), only_if_missing=True)
    dec = guarded.where((F.col("date_month") == D(2024, 12, 1)) & (F.col("mode") == "Subway")).collect()
    assert [round(x["injuries"], 9) for x in dec] == [1.0]


def test_repeated_safety_row_repeats_the_flagship_row(spark):
    rows = _flagship(spark, safety=SAFETY + [SAFETY[0]])
    jan_subway = rows.where((F.col("date_month") == D(2023, 1, 1)) & (F.col("mode") == "Subway")).collect()
    assert len(jan_subway) == 2 and jan_subway[0] == jan_subway[1]


def test_zero_trips_gives_null_rate(spark):
    rides = [r if not (r[0] == D(2024, 12, 31) and r[1] == "Bus") else (r[0], r[1], 0) for r in RIDES]
    row = _flagship(spark, rides=rides).where((F.col("date_month") == D(2024, 12, 1)) & (F.col("mode") == "Bus")).first()
    assert row["trips"] == 0 and row["safety_incidents"] == 3 and row["safety_incidents_per_million_trips"] is None


def test_null_bus_count(spark):
    rides = [r if not (r[0] == D(2024, 11, 5) and r[1] == "Bus") else (r[0], r[1], None) for r in RIDES]
    out = {(r["date_month"], r["mode"]): r for r in _flagship(spark, rides=rides).collect()}
    nov_bus = out[(D(2024, 11, 1), "Bus")]
    assert nov_bus["trips"] is None and nov_bus["injuries"] == 0 and nov_bus["safety_incidents_per_million_trips"] is None
    assert out[(D(2024, 12, 1), "Bus")]["injuries"] == 0
    assert out[(D(2024, 11, 1), "Car")]["trips"] == 4_000_000


@pytest.mark.parametrize("start,rows", [(D(2024, 11, 1), 10), (D(2024, 11, 2), 5)])
def test_month_filter_includes_both_ends(spark, start, rows):
    assert explore.filter_month_range(_flagship(spark), start, D(2024, 12, 1)).count() == rows


def test_month_filter_defaults_to_bounds_and_keeps_all_without_dates(spark):
    flagship = _flagship(spark)
    assert explore.filter_month_range(flagship).count() == 15
    bounds = explore.month_bounds(flagship).first()
    assert (bounds["min_month"], bounds["max_month"]) == (D(2023, 1, 1), D(2024, 12, 1))
    no_dates = flagship.withColumn("date_month", F.lit(None).cast("date"))
    assert explore.filter_month_range(no_dates).count() == 15
    assert explore.filter_month_range(flagship.drop("date_month")).count() == 15


def test_line_series_order_and_refusal(spark):
    rows = explore.line_series(_flagship(spark)).collect()
    assert [r["variable"] for r in rows[:4]] == ["trips", "injuries", "trips", "injuries"]
    assert [r["mode"] for r in rows[:4]] == ["Bike", "Bike", "Bus", "Bus"]
    with pytest.raises(ValueError):
        explore.line_series(_flagship(spark).select("date_month", "mode"))
