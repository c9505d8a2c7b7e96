"""Restated figures against their statement in SQL, and against two separate full builds."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import compare
from transit_risk.plans import restatements
from transit_risk.plans.models import build_models
from transit_risk.plans.risk import combined_rows
from transit_risk.sources.tables import read_model_inputs
from transit_risk.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_equal_statement(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    compare(restatements.run_model_restatements(spark, source), source, restatements.RESTATED_FIGURES_SQL)


def test_changes_equal_two_full_builds(spark, sf0001, tmp_path):
    raw, moment = read_model_inputs(spark, sf0001), dt.datetime(2024, 3, 1)
    figures = []
    for name, feeds in (("old", restatements.published_before(raw, moment)), ("new", raw)):
        wh = Warehouse(spark, str(tmp_path / name))
        build_models(wh, feeds)
        figures.append({(r.date_month, r.mode): r for r in combined_rows(wh.read("analytics", "fct_safety_incidents")).collect()})
    old, new = figures
    assert set(old) < set(new)
    expected = {k: "changed" if k in old else "added" for k, row in new.items() if old.get(k) != row}
    found = restatements.model_restatements(raw, moment).collect()
    assert {(r.date_month, r.mode): r.change for r in found} == expected and len(found) == len(expected)


def test_nothing_published_since(spark, sf0001):
    assert restatements.model_restatements(read_model_inputs(spark, sf0001), dt.datetime(2030, 1, 1)).collect() == []
