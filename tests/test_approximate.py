"""Approximate collision summaries against exact answers computed in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

from tests.compare import sql_rows
from transit_risk.plans import collisions

STREET = (
    "CRASH_DATE >= DATE '2023-01-01' AND CRASH_DATE < DATE '2025-01-01' "
    "AND PERSON_INJURY IN ('Injured', 'Killed') AND PERSON_TYPE IN ('Occupant', 'Bicyclist', 'Pedestrian')"
)
MODE = "CASE PERSON_TYPE WHEN 'Occupant' THEN 'Car' WHEN 'Bicyclist' THEN 'Bike' ELSE PERSON_TYPE END"


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_crashes_within_five_percent(spark, source):
    got = {r[0]: r[1] for r in collisions.run_approx_distinct_crashes_monthly(spark, source).collect()}
    _, exact = sql_rows(
        source,
        "SELECT CAST(date_trunc('month', CRASH_DATE) AS DATE), count(DISTINCT collision_id) "
        "FROM collision_persons WHERE CRASH_DATE IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_age_quartiles_within_five_percent(spark, source):
    got = {r[0]: r[1:] for r in collisions.run_approx_age_quantiles(spark, source).collect()}
    _, ages = sql_rows(
        source,
        f"SELECT {MODE}, PERSON_AGE FROM collision_persons WHERE {STREET} AND PERSON_AGE BETWEEN 0 AND 120",
    )
    by_mode: dict[str, list[int]] = {}
    for mode, age in ages:
        by_mode.setdefault(mode, []).append(age)
    assert set(got) == set(by_mode)
    for mode, values in by_mode.items():
        values.sort()
        n = len(values)
        for p, est in zip((0.25, 0.5, 0.75), got[mode]):
            exact = values[max(0, math.ceil(p * n) - 1)]
            assert abs(est - exact) <= 0.05 * exact


def test_top_factors_cover_the_large_shares(spark, source):
    got = {r[0]: r[1] for r in collisions.run_approx_top_factors(spark, source).collect()}
    _, shares = sql_rows(
        source,
        f"SELECT CONTRIBUTING_FACTOR_1, count(*) / sum(count(*)) OVER () FROM collision_persons "
        f"WHERE {STREET} GROUP BY 1",
    )
    for factor, share in shares:
        if share >= 0.055:
            assert factor in got
        if share < 0.045:
            assert factor not in got
        if factor in got:
            assert abs(got[factor] - share) <= 0.1 * share
