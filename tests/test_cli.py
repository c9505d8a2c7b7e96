"""The command line lists the reports and writes one."""

from __future__ import annotations

import json
import os
import uuid

from transit_risk.cli import main, reports
from transit_risk.sources.tables import read_model_inputs
from transit_risk.sources.warehouse import Warehouse, shared_folder


def test_reports_cover_the_jobs():
    names = reports()
    for name in ("fct_safety_incidents", "mode_risk_rank", "column_profile", "incident_rate", "build_models"):
        assert name in names


def test_report_writes_its_result(spark, sf0001):
    out = f"{shared_folder(spark)}/cli-{uuid.uuid4().hex}"
    assert main(["report", "monthly_total_trips", "--source", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24
    assert os.path.basename(out).startswith("cli-")


def test_load_lands_snapshots_and_builds_the_models(spark, sf0001):
    folder = f"{shared_folder(spark)}/cli-{uuid.uuid4().hex}"
    files = []
    for name, feed in read_model_inputs(spark, sf0001).items():
        files.append(f"{folder}/{name}_20250210.csv")
        stamps = "yyyy-MM-dd HH:mm:ss.SSSSSS"
        feed.write.options(header="true", escape='"', timestampNTZFormat=stamps).csv(files[-1])
    sep = {files[1]: {"options": {"sep": ","}}}
    assert main(["load", *files, "--warehouse", f"{folder}/wh", "--options", json.dumps(sep)]) == 0
    assert main(["load", f"{folder}/absent.csv", "--warehouse", f"{folder}/wh"]) == 1
    assert Warehouse(spark, f"{folder}/wh").read("analytics", "fct_safety_incidents").count() > 0
