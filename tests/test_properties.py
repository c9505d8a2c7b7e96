"""Properties the models must keep whatever the rows: checked on generated and delivered data."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transit_risk.functions.dates import swap_day_month
from transit_risk.plans import models
from transit_risk.sources.tables import read_model_inputs

dates = st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)).filter(lambda d: d.day <= 12)


@settings(max_examples=25, deadline=None)
@given(st.lists(dates, min_size=1, max_size=20))
def test_swapping_twice_is_the_identity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d date")
    back = df.select(swap_day_month(swap_day_month("d")).alias("d")).collect()
    assert [r["d"] for r in back] == values


def test_car_trips_are_twice_the_measured_total(spark, sf001):
    rides = models.fct_ridership(read_model_inputs(spark, sf001)["ridership_counts"])
    wide = rides.groupBy("date_month").pivot("mode", ["Bus", "Subway", "Car"]).agg(F.first("trips"))
    for r in wide.collect():
        total = (r["Bus"] or 0.0) + (r["Subway"] or 0.0)
        assert abs(r["Car"] - total * 2.0) <= 1e-9 * total


def test_flagship_keeps_the_ridership_keys(spark, sf001):
    raw = read_model_inputs(spark, sf001)
    rides = models.fct_ridership(raw["ridership_counts"])
    flagship = models.safety_incidents_frame(spark, sf001)
    keys = ["date_month", "mode"]
    assert sorted(map(tuple, flagship.select(*keys).distinct().collect())) == sorted(
        map(tuple, rides.select(*keys).collect())
    )


def test_repartitioned_inputs_give_the_same_tables(spark, data_root):
    source = os.path.join(data_root, "odd")
    raw = read_model_inputs(spark, source)
    shuffled = {name: df.repartition(13) for name, df in raw.items()}
    for build in (
        lambda r: models.fct_felonies(r["felony_counts"]),
        lambda r: models.fct_ridership(r["ridership_counts"]),
        lambda r: models.fct_collisions(r["transit_safety"], r["collision_persons"], models.fct_ridership(r["ridership_counts"])),
    ):
        a, b = build(raw), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
