"""CSV scans, raw landing and the versioned warehouse, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.sources.csv import csv_scan
from transit_risk.sources.raw_load import landed_inputs, raw_load, table_name_for
from transit_risk.sources.warehouse import Warehouse, shared_folder, validate_table_name


@pytest.fixture
def folder(spark):
    return f"{shared_folder(spark)}/tests-{uuid.uuid4().hex}"


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_quotes_commas_nulls_and_types(spark, folder):
    # Made-up rows: a quoted field with doubled quotes and a comma, non-ASCII text and an empty field.
    path = f"{folder}/people.csv"
    _write_text(
        path,
        'id,name,when,at,note\n'
        '1,"say ""hi"", ok",2023-03-01,2023-03-01 10:00:00.250000,Zoë\n'
        '2,plain,2024-12-31,2024-12-31 23:59:59,\n',
    )
    types = {"id": T.LongType(), "name": T.StringType(), "when": T.DateType(),
             "at": T.TimestampNTZType(), "note": T.StringType()}
    rows = csv_scan(spark, path, types=types).orderBy("id").collect()
    assert rows[0]["name"] == 'say "hi", ok'
    assert rows[0]["when"] == dt.date(2023, 3, 1)
    assert rows[0]["at"] == dt.datetime(2023, 3, 1, 10, 0, 0, 250000)
    assert rows[0]["note"] == "Zoë"
    assert rows[1]["note"] is None


def test_csv_infers_unknown_columns_and_keeps_header_case(spark, folder):
    path = f"{folder}/mixed.csv"
    _write_text(path, "Count,Label,Day\n3,a,2024-01-02\n4,b,2024-01-03\n")
    df = csv_scan(spark, path)
    assert df.columns == ["Count", "Label", "Day"]
    assert isinstance(df.schema["Count"].dataType, T.LongType)
    assert isinstance(df.schema["Day"].dataType, T.DateType)


def test_csv_malformed_line_fails(spark, folder):
    path = f"{folder}/bad.csv"
    _write_text(path, "id,value\n1,2\nx,3\n")
    with pytest.raises(Exception):
        csv_scan(spark, path, types={"id": T.LongType(), "value": T.LongType()}).collect()


def test_raw_load_reports_failure_and_keeps_old_table(spark, folder):
    good = f"{folder}/felony_counts_20250210.csv"
    _write_text(good, "Month,Agency,Police_Force,Felony_Type,Felony_Count\n11/01/2024,NYCT ,MTA Police,Robbery,3\n")
    wh = Warehouse(spark, f"{folder}/wh")
    first = {r["table_name"]: r for r in raw_load(wh, [good]).collect()}
    assert first["felony_counts_20250210"]["status"] == "loaded"
    assert first["felony_counts_20250210"]["rows"] == 1
    report = {r["table_name"]: r for r in raw_load(wh, [f"{folder}/felony_counts_20250210_x.csv", good]).collect()}
    assert report["felony_counts_20250210_x"]["status"] == "failed"
    assert report["felony_counts_20250210_x"]["rows"] is None
    stored = wh.read("raw", "felony_counts_20250210").collect()
    assert stored[0]["Month"] == "11/01/2024" and stored[0]["Agency"] == "NYCT "


def test_table_names_are_validated():
    assert table_name_for("/a/b/Collisions_20250205.csv") == "Collisions_20250205"
    assert validate_table_name("Collisions_20250205") == "collisions_20250205"
    with pytest.raises(ValueError):
        validate_table_name("bad-name")


def test_replace_survives_failed_write_and_self_overwrite(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    base = spark.createDataFrame([(i, "Bus" if i % 2 else "Subway") for i in range(10)], "k int, mode string")
    wh.replace(base, "analytics", "t")
    broken = base.withColumn("k", F.when(F.col("k") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("k")))
    with pytest.raises(Exception):
        wh.replace(broken, "analytics", "t")
    assert wh.read("analytics", "t").count() == 10
    wh.replace(wh.read("analytics", "t").where(F.col("mode") == "Bus"), "analytics", "t")
    fresh = Warehouse(spark.newSession(), wh.root)
    assert sorted(r["k"] for r in fresh.read("analytics", "t").collect()) == [1, 3, 5, 7, 9]
    assert spark.table("analytics.t").count() == 5
    assert len(wh.complete_versions("analytics", "t")) == 2


def test_list_tables_ignores_other_layers_and_views(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    df = spark.range(2)
    wh.replace(df, "analytics", "b_table")
    wh.replace(df, "analytics", "a_table")
    wh.replace(df, "raw", "raw_only")
    df.createOrReplaceTempView("a_view")
    assert [r[0] for r in wh.list_tables("analytics").collect()] == ["a_table", "b_table"]


def test_csv_numbers_with_grouped_digits(spark, folder):
    path = f"{folder}/counts.csv"
    _write_text(path, 'Date,Count\n2024-01-02,"1,234"\n2024-01-03,17\n2024-01-04,\n')
    df = csv_scan(spark, path, types={"Date": T.DateType(), "Count": T.LongType()}, grouped_digits=["Count"])
    assert isinstance(df.schema["Count"].dataType, T.LongType)
    assert [r["Count"] for r in df.orderBy("Date").collect()] == [1234, 17, None]


def test_csv_separator_and_column_names_of_a_file(spark, folder):
    path = f"{folder}/felonies.csv"
    _write_text(path, "Month;Felony Count;Code\n11/01/2024;3;007\n")
    types = {"Felony_Count": T.LongType(), "Code": T.StringType()}
    df = csv_scan(spark, path, types=types, options={"sep": ";"}, names={"Felony Count": "Felony_Count"})
    assert df.columns == ["Month", "Felony_Count", "Code"]
    assert df.collect()[0][1:] == (3, "007")


def test_models_need_a_snapshot_of_every_feed(spark, folder):
    wh = Warehouse(spark, f"{folder}/wh")
    for name, n in (("ridership_counts_20250110", 1), ("ridership_counts_20250210", 2)):
        wh.replace(spark.range(n), "raw", name)
    with pytest.raises(FileNotFoundError, match="felony_counts"):
        landed_inputs(wh)
    for name in ("felony_counts", "transit_safety", "collision_persons"):
        wh.replace(spark.range(1), "raw", name)
    assert landed_inputs(wh)["ridership_counts"].count() == 2
