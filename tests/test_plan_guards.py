"""Every job's plan is free of cross joins and row-at-a-time Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from transit_risk.cli import reports
from transit_risk.plans import explore
from transit_risk.plans.models import build_models
from transit_risk.sources.tables import read_model_inputs
from transit_risk.sources.warehouse import Warehouse

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(reports()))
def test_no_cross_join_or_row_python(spark, sf0001, name):
    df = reports()[name](spark, sf0001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def _tables(spark) -> dict[str, str]:
    names = [t.name for t in spark.catalog.listTables("analytics") if not t.isTemporary]
    return {n: spark.sql(f"DESCRIBE FORMATTED analytics.{n}").where("col_name = 'Location'").first().data_type for n in names}


def test_explorer_reports_leave_the_catalog_alone(spark, sf0001, odd_dir, tmp_path):
    """All but ``sql_query``, whose purpose is to make stored tables known by name."""
    build_models(Warehouse(spark, str(tmp_path)), read_model_inputs(spark, odd_dir))
    before = _tables(spark)
    for name, run in reports().items():
        if run.__module__ == explore.__name__ and name != "sql_query":
            run(spark, sf0001).collect()
    assert _tables(spark) == before


@pytest.mark.parametrize("name", ["left_join_month", "join_facts", "fill_missing", "round_measures", "incident_rate"])
def test_ridership_is_scanned_once(spark, sf0001, name):
    """The only scan happens when the monthly trips are settled, so the remaining plan holds none."""
    assert not [f for f in reports()[name](spark, sf0001).inputFiles() if "ridership_counts" in f]
