"""Stored tables read by name, repeated refreshes, exports and exact CSV text, on small rows built here."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.plans import model_steps, risk
from transit_risk.plans.collisions import injuries_by_hour_of_day
from transit_risk.plans.explore import export_series
from transit_risk.plans.models import build_models
from transit_risk.plans.refresh import refresh_models, store_raw
from transit_risk.sources.csv import csv_scan
from transit_risk.sources.tables import read_model_inputs, read_table
from transit_risk.sources.warehouse import Warehouse, shared_folder


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse(spark, f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}")


def test_appended_rows_are_found_by_name_and_once(spark, warehouse):
    warehouse.replace(spark.range(3), "raw", "numbers")
    for _ in range(2):
        warehouse.append(spark.range(3, 5), "raw", "numbers", batch_id="later")
    assert sorted(r.id for r in warehouse.sql("SELECT * FROM raw.numbers").collect()) == [0, 1, 2, 3, 4]
    warehouse.replace(spark.range(1), "raw", "numbers")
    assert warehouse.sql("SELECT * FROM raw.numbers").count() == 1


def test_refresh_run_twice_equals_a_rebuild(spark, sf0001, warehouse):
    raw = read_model_inputs(spark, sf0001)
    late = F.col("as_of") >= F.lit("2024-10-01").cast("timestamp_ntz")
    rides = raw["ridership_counts"]
    build_models(warehouse, store_raw(warehouse, raw | {"ridership_counts": rides.where(~late)}))
    refresh_models(warehouse, {"ridership_counts": rides.where(late)})
    found = refresh_models(warehouse, {"ridership_counts": rides.where(late)}).collect()
    whole = Warehouse(spark, f"{warehouse.root}-whole")
    build_models(whole, raw)
    expected = whole.read("analytics", "fct_safety_incidents").collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_export_replaces_the_folder(spark, warehouse):
    rows = [("Bus", 1.0), ("Subway", 2.0)]
    table = spark.createDataFrame(rows, "mode string, trips double").withColumn("date_month", F.lit("2024-01-01").cast("date"))
    folder = f"{warehouse.root}/export"
    export_series(table, folder)
    again = export_series(table.where("mode = 'Bus'"), folder)
    assert [(r.mode, r.value) for r in again.collect()] == [("Bus", 1.0)]
    assert [r.mode for r in spark.read.parquet(folder).collect()] == ["Bus"]


def test_declared_text_stays_as_written(spark, warehouse):
    lines = spark.createDataFrame([("code,price,extra",), ("007,1.50,3",)], "value string").coalesce(1)
    lines.write.text(f"{warehouse.root}/snapshot")
    found = csv_scan(spark, f"{warehouse.root}/snapshot", {"code": T.StringType(), "price": T.StringType()})
    assert [tuple(r) for r in found.collect()] == [("007", "1.50", 3)]


def test_projected_rows_can_be_stored(spark, sf0001, warehouse):
    rows = model_steps.project_columns(read_table(spark, sf0001, "ridership_counts"))
    assert warehouse.replace(rows, "raw", "projected").columns == rows.columns


def test_quantiles_of_large_counts():
    """The expansion continues the exact quantiles where it takes over, and rises evenly from there."""
    below = np.array([risk.LARGE_SHAPE - 1.0])
    for p in (0.025, 0.975):
        z = risk._normal_quantile(p)
        assert abs(risk.gamma_quantile(p, below) - risk._large_gamma_quantile(z, below)) < 1e-6
    known = risk.gamma_quantile(0.025, np.array([150_000.0, 500_000.0, 1_000_000.0]))
    assert np.allclose(known, [149_241.857, 498_615.0, 998_041.0], atol=0.1)


def test_time_with_a_line_break_does_not_read(spark, sf0001):
    persons = read_table(spark, sf0001, "collision_persons")
    broken = persons.withColumn("CRASH_TIME", F.lit("7:05\n"))
    assert injuries_by_hour_of_day(broken).count() == 0


def test_batch_counts_again_after_its_table_was_replaced(spark, sf0001, warehouse):
    raw = read_model_inputs(spark, sf0001)
    late = F.col("as_of") >= F.lit("2024-10-01").cast("timestamp_ntz")
    old, new = raw["ridership_counts"].where(~late), raw["ridership_counts"].where(late)
    build_models(warehouse, store_raw(warehouse, raw | {"ridership_counts": old}))
    first = refresh_models(warehouse, {"ridership_counts": new}).collect()
    build_models(warehouse, store_raw(warehouse, raw | {"ridership_counts": old}))
    assert sorted(map(str, refresh_models(warehouse, {"ridership_counts": new}).collect())) == sorted(map(str, first))


def test_named_batches_with_equal_rows_count_twice(spark, sf0001, warehouse):
    raw = read_model_inputs(spark, sf0001)
    build_models(warehouse, store_raw(warehouse, raw))
    felonies = spark.createDataFrame([("03/01/2024", "NYCT", "MTA Police", "Robbery", 7)], raw["felony_counts"].schema)
    march = "date_month = '2024-03-01' and mode = 'Subway'"
    counts = [warehouse.read("analytics", "fct_safety_incidents").where(march).first().felonies]
    for batch in ("monday", "tuesday", "tuesday"):
        counts.append(refresh_models(warehouse, {"felony_counts": felonies}, batch_id=batch).where(march).first().felonies)
    assert [c - counts[0] for c in counts] == [0, 7, 14, 14]
