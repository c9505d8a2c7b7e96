"""Versions of counting points over several snapshots, and ridership by the version of the day."""

from __future__ import annotations

import datetime as dt

import pytest

from transit_risk.plans.point_history import merge_points, ridership_by_past_borough
from transit_risk.sources.warehouse import Warehouse

SCHEMA = "point_id long, Mode string, name string, borough string, lines array<string>"
JANUARY, MARCH, JUNE = dt.date(2023, 1, 1), dt.date(2023, 3, 1), dt.date(2023, 6, 1)


def point(number: int, borough: str | None, lines=("A",)) -> tuple:
    return number, "Subway", f"Station {number}", borough, list(lines)


@pytest.fixture()
def merged(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    deliveries = {
        JANUARY: [point(1, "Queens"), point(2, None), point(3, "Bronx")],
        MARCH: [point(1, "Bronx"), point(2, None), point(3, "Bronx", ["A", "B"])],
        JUNE: [point(2, None), point(3, "Bronx", ["A", "B"]), point(1, "Queens"), point(4, "Queens")],
    }
    snapshots = {day: spark.createDataFrame(rows, SCHEMA) for day, rows in deliveries.items()}
    for day, snapshot in snapshots.items():
        merge_points(wh, snapshot, day)
    return wh, snapshots


def versions(history) -> set[tuple]:
    return {(r.point_id, r.borough, tuple(r.lines), r.valid_from, r.valid_to) for r in history.collect()}


EXPECTED = {
    (1, "Queens", ("A",), JANUARY, dt.date(2023, 2, 28)),
    (1, "Bronx", ("A",), MARCH, dt.date(2023, 5, 31)),
    (1, "Queens", ("A",), JUNE, None),
    (2, None, ("A",), JANUARY, None),
    (3, "Bronx", ("A",), JANUARY, dt.date(2023, 2, 28)),
    (3, "Bronx", ("A", "B"), MARCH, None),
    (4, "Queens", ("A",), JUNE, None),
}


def test_versions_and_repeated_merges(spark, merged):
    wh, snapshots = merged
    for day in (JUNE, JANUARY, MARCH):
        assert versions(merge_points(wh, snapshots[day], day)) == EXPECTED
    with pytest.raises(ValueError):
        merge_points(wh, snapshots[JUNE], dt.date(2023, 5, 1))
    gone = merge_points(wh, snapshots[JUNE].where("point_id != 2"), dt.date(2023, 7, 1))
    assert versions(gone) == EXPECTED - {(2, None, ("A",), JANUARY, None)} | {(2, None, ("A",), JANUARY, dt.date(2023, 6, 30))}


def test_merge_after_a_stop_between_its_writes(spark, merged):
    wh, snapshots = merged
    day = dt.date(2023, 9, 1)
    changed = snapshots[JUNE].where("point_id < 4")
    from transit_risk.plans.point_history import HISTORY, next_history

    wh.replace(next_history(wh.read("analytics", HISTORY), changed, day), "analytics", HISTORY)
    before = versions(wh.read("analytics", HISTORY))
    assert versions(merge_points(wh, changed, day)) == before


def test_entries_follow_the_version_of_the_day(spark, merged):
    wh, snapshots = merged
    rows = [
        (dt.date(2023, 2, 28), 1, 10), (dt.date(2023, 3, 1), 1, 5), (dt.date(2023, 3, 1), 1, None), (dt.date(2023, 5, 31), 1, 7),
        (dt.date(2023, 6, 1), 1, 1), (dt.date(2023, 5, 31), 4, 100), (dt.date(2023, 6, 2), 2, None), (dt.date(2023, 6, 2), None, 3),
    ]
    rides = spark.createDataFrame(rows, "Date date, point_id long, Count long")
    found = ridership_by_past_borough(rides, merge_points(wh, snapshots[JUNE], JUNE)).collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2023, 2, 1), "Queens", "Subway", 10, 1),
        (dt.date(2023, 3, 1), "Bronx", "Subway", 5, 2),
        (dt.date(2023, 5, 1), "Bronx", "Subway", 7, 1),
        (dt.date(2023, 6, 1), "Queens", "Subway", 1, 1),
        (dt.date(2023, 6, 1), None, "Subway", None, 1),
    ]
