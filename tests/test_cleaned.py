"""The risk table from cleaned feeds against its statement, and labels in other spellings."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import compare
from transit_risk.plans.cleaned import CLEAN_SAFETY_INCIDENTS_SQL, cleaned_feeds, run_clean_safety_incidents
from transit_risk.sources.schemas import COLLISION_PERSONS, FELONY_COUNTS, RIDERSHIP_COUNTS, TRANSIT_SAFETY


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_statement(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    compare(run_clean_safety_incidents(spark, source), source, CLEAN_SAFETY_INCIDENTS_SQL)


def test_each_feed_is_cleaned(spark):
    day, early, late = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rides = [(day, " SUBWAY", 1, 1, "Full", 5, early), (day, "Bus", 1, 2, "Full", 7, early), (day, "Bus", 1, 2, "Full", -7, late), (day, "Ferry ", 1, 3, "Full", None, late)]
    felonies = [("01/01/2024", "NYCT", "NYPD", "Robbery", 3), ("2024-01-01 ", " nyct", "nypd", "ROBBERY", 3), ("2024-01-01", "NYCT", "NYPD", "Robbery", 4)]
    safety = [("2024-01-01", "x", "subway customer accidents ", 1.5, "u", early), ("01/01/2024", "X", "Subway Customer Accidents", 1.5, "u", early)]
    raw = {
        "ridership_counts": spark.createDataFrame(rides, RIDERSHIP_COUNTS),
        "felony_counts": spark.createDataFrame(felonies, FELONY_COUNTS),
        "transit_safety": spark.createDataFrame(safety, TRANSIT_SAFETY),
        "collision_persons": spark.createDataFrame([(1, 1, day, "1:00", "p", "occupant", "INJURED ", *[None] * 7, early)], COLLISION_PERSONS),
    }
    got = cleaned_feeds(raw)
    assert sorted((r.Mode, r.Count) for r in got["ridership_counts"].collect()) == [("Ferry", None), ("Subway", 5)]
    assert sorted((r.Month, r.Agency, r.Felony_Count) for r in got["felony_counts"].collect()) == [("2024-01-01", "NYCT", 3), ("2024-01-01", "NYCT", 4)]
    assert [(r.Metric, r.Value) for r in got["transit_safety"].collect()] == [("Subway Customer Accidents", 1.5)]
    assert [(r.PERSON_TYPE, r.PERSON_INJURY) for r in got["collision_persons"].collect()] == [("Occupant", "Injured")]
