"""Counting points near each other, against every pair compared."""

from __future__ import annotations

import math
import os
import random

import pytest

from tests.compare import compare
from transit_risk.plans.places import EARTH_RADIUS_M, NEARBY_POINTS_SQL, near_pairs, run_nearby_points


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearby_points_equal_statement(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    compare(run_nearby_points(spark, source), source, NEARBY_POINTS_SQL, abs_tol=1e-5)


def distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Metres between two places, from the chord between them."""
    unit = [(math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)) for p, q in (map(math.radians, x) for x in (a, b))]
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.dist(*unit) / 2))


def test_poles_meridian_and_invalid_places(spark):
    rng = random.Random(6)
    places = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (0.0, 0.0)]
    for latitude, longitude in ((89.999, 0), (0, 179.9999), (0, -179.9999), (40.7, -74), (-89.998, 77)):
        for _ in range(40):
            wide = 0.01 / max(0.01, math.cos(math.radians(latitude)))
            turned = longitude + rng.uniform(-wide, wide)
            places.append((max(-90.0, min(90.0, latitude + rng.uniform(-0.01, 0.01))), (turned + 180) % 360 - 180))
    invalid = [(None, 1.0), (1.0, None), (float("nan"), 0.0), (91.0, 0.0), (0.0, 181.0)]
    rows = [(i, *place) for i, place in enumerate(places + invalid)]
    found = {(r.point_id, r.near_id): r.distance_m for r in near_pairs(spark.createDataFrame(rows, "point_id long, latitude double, longitude double")).collect()}
    expected = {(i, j): d for i, a in enumerate(places) for j, b in enumerate(places) if i != j and (d := distance(a, b)) <= 500}
    assert set(found) == set(expected) and len(found) > 500
    assert all(found[pair] == pytest.approx(d, abs=0.01) for pair, d in expected.items())
