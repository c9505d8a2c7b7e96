"""The nowcast against the same triangle computed row by row."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from transit_risk.functions.labels import CASUALTY_INJURIES, STREET_PERSON_MODES
from transit_risk.plans.nowcast import injury_nowcast, run_injury_nowcast
from transit_risk.sources.tables import read_table

MONTHS = [dt.date(2022 + (6 + i) // 12, (6 + i) % 12 + 1, 1) for i in range(31)]


def month_number(day: dt.date) -> int:
    return day.year * 12 + day.month


def plain_nowcast(persons: list) -> dict[tuple[dt.date, str], tuple[int, float]]:
    seen: dict[tuple[str, int], dict[int, int]] = {}
    for p in persons:
        if p.unique_id is None or p.PERSON_INJURY not in CASUALTY_INJURIES or p.PERSON_TYPE not in STREET_PERSON_MODES or p.CRASH_DATE is None:
            continue
        month = month_number(p.CRASH_DATE)
        ids = seen.setdefault((STREET_PERSON_MODES[p.PERSON_TYPE], month), {})
        ids[p.unique_id] = min(ids.get(p.unique_id, 10**9), max(0, month_number(p.reported_at) - month))

    def known(mode: str, month: int, delay: int) -> int:
        return sum(d <= delay for d in seen.get((mode, month), {}).values())

    first, last = month_number(MONTHS[0]), month_number(MONTHS[-1])
    out = {}
    for mode in STREET_PERSON_MODES.values():
        growth = []
        for delay in range(30):
            old_enough = range(first, last - delay)
            now, later = (sum(known(mode, m, d) for m in old_enough) for d in (delay, delay + 1))
            growth.append(later / now if now else 1.0)
        for month in MONTHS:
            age, factor = last - month_number(month), 1.0
            for g in growth[age:]:
                factor *= g
            out[month, mode] = known(mode, month_number(month), age), factor
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nowcast_equals_plain_computation(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    found = run_injury_nowcast(spark, source).collect()
    expected = plain_nowcast(read_table(spark, source, "collision_persons").collect())
    assert len(found) == len(expected) == 93
    for r in found:
        reported, factor = expected[r.date_month, r.mode]
        assert r.reported == reported and r.factor >= 1
        assert r.factor == pytest.approx(factor, rel=1e-12) and r.expected == pytest.approx(reported * factor, rel=1e-12)


def test_repeats_and_empty_feeds(spark, sf0001):
    persons = read_table(spark, sf0001, "collision_persons")
    assert injury_nowcast(persons.unionAll(persons)).collect() == injury_nowcast(persons).collect()
    assert {(r.reported, r.factor, r.expected) for r in injury_nowcast(persons.where("false")).collect()} == {(0, 1.0, 0.0)}
