"""Physical plans: filters reach the scans, aggregates combine on the map side, no Python rows."""

from __future__ import annotations

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from transit_risk.operators.latest import RIDERSHIP_KEY, RIDERSHIP_ORDER, latest_by_key
from transit_risk.plans import models, ridership
from transit_risk.sources.tables import read_model_inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_model_scans_carry_date_and_label_filters(spark, sf001):
    raw = read_model_inputs(spark, sf001)
    plan = _plan(models.fct_ridership(raw["ridership_counts"]))
    assert "GreaterThanOrEqual(Date,2023-01-01)" in plan and "LessThan(Date,2025-01-01)" in plan
    assert "In(Mode, [Bus,Subway])" in plan
    assert "ReadSchema: struct<Date:date,Mode:string,Count:bigint>" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    plan = _plan(models.street_casualties(raw["collision_persons"]))
    assert "GreaterThanOrEqual(CRASH_DATE,2023-01-01)" in plan
    assert "partial_count" in plan


def test_flagship_has_no_python_evaluation(spark, sf001):
    plan = _plan(models.safety_incidents_frame(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_latest_row_is_combined_on_the_map_side(spark, sf001):
    rides = spark.read.parquet(os.path.join(sf001, "ridership_counts.parquet"))
    plan = _plan(ridership.ridership_latest_counts(rides))
    assert "partial_min" in plan or "partial_max" in plan
    assert "Window" not in plan


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up rows: one device repeats its count for one day thousands of times, with revisions.
    hot = spark.range(30_000).select(
        F.lit("2024-01-02").cast("date").alias("Date"),
        F.lit("Subway").alias("Mode"),
        F.lit(1001).cast("long").alias("point_id"),
        F.lit(7).cast("long").alias("unit_id"),
        F.lit("Full Fare").alias("Fare_Class"),
        (F.col("id") % 5).alias("Count"),
        F.expr("timestamp_ntz'2024-01-03 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 97)").alias("as_of"),
    )
    cold = spark.range(60_000).select(
        F.lit("2024-01-02").cast("date").alias("Date"),
        F.lit("Bus").alias("Mode"),
        F.lit(1500).cast("long").alias("point_id"),
        (F.col("id") + 100).alias("unit_id"),
        F.lit("Full Fare").alias("Fare_Class"),
        F.col("id").alias("Count"),
        F.lit("2024-01-03 00:00:00").cast("timestamp_ntz").alias("as_of"),
    )
    rows = hot.unionByName(cold).repartition(16)
    out = latest_by_key(rows, list(RIDERSHIP_KEY), RIDERSHIP_ORDER)
    assert out.count() == 60_001
    winner = out.where(F.col("unit_id") == 7).collect()[0]
    # The latest publication is second 96; among its rows the largest count wins.
    assert winner["as_of"].second == 36 and winner["as_of"].minute == 1
    assert winner["Count"] == max(i % 5 for i in range(30_000) if i % 97 == 96)
