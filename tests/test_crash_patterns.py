"""Common combinations in crashes against counts of every subset."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import combinations

import pytest

from transit_risk.plans.collisions import collision_persons_latest
from transit_risk.plans.crash_patterns import LABELS, crash_baskets, crash_patterns, run_crash_patterns
from transit_risk.sources.tables import read_table


def counted_subsets(persons: list, percent: int) -> dict[str, tuple[int, int, int, float | None]]:
    items, hurt = defaultdict(set), defaultdict(bool)
    for p in persons:
        items[p.collision_id] |= {f"{c}={p[c]}" for c in LABELS if p[c] is not None}
        hurt[p.collision_id] |= p.PERSON_INJURY in ("Injured", "Killed")
    single = defaultdict(int)
    for basket in items.values():
        for item in basket:
            single[item] += 1
    common = {i for i, n in single.items() if n * 100 >= percent * len(items)}
    counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    for crash, basket in items.items():
        basket = sorted(basket & common)
        for size in range(1, len(basket) + 1):
            for subset in combinations(basket, size):
                counts[subset][0] += 1
                counts[subset][1] += hurt[crash]
    share = sum(hurt.values()) / len(items)
    return {
        " | ".join(s): (len(s), n, h, h / n / share if share else None) for s, (n, h) in counts.items() if n * 100 >= percent * len(items)
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_equal_counted_subsets(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    latest = collision_persons_latest(read_table(spark, source, "collision_persons"))
    expected = counted_subsets(latest.where("CRASH_DATE >= '2023-01-01' and CRASH_DATE < '2025-01-01'").collect(), 2)
    found = {r.pattern: tuple(r)[1:] for r in run_crash_patterns(spark, source).collect()}
    assert set(found) == set(expected) and len(found) > 20
    for pattern, (items, crashes, hurt, lift) in expected.items():
        assert found[pattern] == (items, crashes, hurt, pytest.approx(lift))


def test_crashes_without_items_or_injuries(spark):
    schema = "collision_id long, PERSON_TYPE string, CONTRIBUTING_FACTOR_1 string, SAFETY_EQUIPMENT string, PERSON_INJURY string"
    rows = [(i, "Occupant" if i < 2 else None, None, None, None) for i in range(100)]
    found = crash_patterns(crash_baskets(spark.createDataFrame(rows, schema))).collect()
    assert [tuple(r) for r in found] == [("PERSON_TYPE=Occupant", 1, 2, 0, None)]
    assert crash_patterns(crash_baskets(spark.createDataFrame([], schema))).collect() == []
