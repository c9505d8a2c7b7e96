"""The four monthly models against their SQL statement, on the test tables and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tests.compare import compare
from transit_risk.plans import models
from transit_risk.plans.model_sql import (
    MONTHLY_FELONIES_SQL,
    MONTHLY_INJURIES_SQL,
    MONTHLY_TRIPS_SQL,
    SAFETY_INCIDENTS_SQL,
)
from transit_risk.sources.tables import read_model_inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_fct_felonies(spark, source):
    raw = read_model_inputs(spark, source)
    df = models.fct_felonies(raw["felony_counts"])
    assert [f.dataType for f in df.schema.fields] == [T.DateType(), T.StringType(), T.LongType()]
    compare(df, source, MONTHLY_FELONIES_SQL)


def test_fct_ridership(spark, source):
    raw = read_model_inputs(spark, source)
    df = models.fct_ridership(raw["ridership_counts"])
    assert df.columns == ["date_month", "mode", "trips"]
    compare(df, source, MONTHLY_TRIPS_SQL, rel_tol=1e-12)


def test_fct_collisions(spark, source):
    raw = read_model_inputs(spark, source)
    rides = models.fct_ridership(raw["ridership_counts"])
    df = models.fct_collisions(raw["transit_safety"], raw["collision_persons"], rides)
    compare(df, source, MONTHLY_INJURIES_SQL, rel_tol=1e-12)


def test_fct_safety_incidents(spark, source):
    df = models.safety_incidents_frame(spark, source)
    assert df.columns == [
        "date_month", "mode", "trips", "injuries", "felonies",
        "safety_incidents", "safety_incidents_per_million_trips",
    ]
    compare(df, source, SAFETY_INCIDENTS_SQL, rel_tol=0, abs_tol=0)


def test_flagship_sorted_by_month_then_mode(spark, sf001):
    rows = models.safety_incidents_frame(spark, sf001).select("date_month", "mode").collect()
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))
