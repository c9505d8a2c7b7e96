"""Refreshing the stored fact tables when new raw rows arrive, month by month.

New rows are appended to the stored raw tables. Only the months they touch are recomputed:
the raw scans carry a date range that Parquet can prune on, and each fact table is
rewritten as its untouched months plus the recomputed ones. The dependency chain decides
what a month touches downstream: new ridership changes that month's trips, so also its
transit injuries (rates times trips) and its flagship rows; November's transit injuries
are copied to December, so touching November touches December.

The list of touched months is collected to the driver on purpose: it is bounded by the
calendar (24 months in the window), and as literals it lets the filters reach the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window, month_start, parse_month_text
from transit_risk.plans.models import (
    CARRY_SOURCE_MONTH,
    CARRY_TARGET_MONTH,
    build_models,
    fct_collisions,
    fct_felonies,
    fct_ridership,
    fct_safety_incidents,
)
from transit_risk.sources.schemas import MODEL_INPUTS
from transit_risk.sources.warehouse import Warehouse


# The date each raw feed is filtered by; stored files are sorted on it so that the month
# filters of a refresh skip row groups outside the touched months.
RAW_DATE_COLUMNS = {"ridership_counts": ["Date"], "collision_persons": ["CRASH_DATE"]}


def store_raw(warehouse: Warehouse, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store the raw feeds in layer ``raw`` and return them as stored."""
    return {
        name: warehouse.replace(df, "raw", name, cluster_by=RAW_DATE_COLUMNS.get(name)) for name, df in raw.items()
    }


def stored_raw(warehouse: Warehouse, names=MODEL_INPUTS) -> dict[str, DataFrame]:
    return {name: warehouse.read("raw", name) for name in names}


def _months(df: DataFrame, month: F.Column, start: dt.date, end: dt.date) -> list[dt.date]:
    rows = df.select(month.alias("m")).where(in_window("m", start, end)).distinct().collect()
    return sorted(r["m"] for r in rows)


def _range_filter(col: str, months: list[dt.date]) -> F.Column:
    """A date range covering the months (pushed to the scan) and the exact month list."""
    lo, hi = months[0], months[-1]
    hi_end = dt.date(hi.year + (hi.month == 12), hi.month % 12 + 1, 1)
    return (F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi_end)) & month_start(col).isin(*months)


def _rewrite_months(warehouse: Warehouse, name: str, fresh: DataFrame, months: list[dt.date]) -> DataFrame:
    """Replace the stored rows of ``months`` in ``analytics.name`` with ``fresh`` rows."""
    stored = warehouse.read("analytics", name)
    kept = stored.where(~F.col("date_month").isin(*months))
    merged = kept.unionByName(fresh.where(F.col("date_month").isin(*months)).select(*stored.columns))
    return warehouse.replace(merged.orderBy(F.asc_nulls_last("date_month"), F.asc_nulls_last("mode")), "analytics", name)


def touched_months(
    new_rows: dict[str, DataFrame], start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> dict[str, list[dt.date]]:
    """The months each fact table must recompute for the given new raw rows."""
    empty: list[dt.date] = []
    rides = _months(new_rows["ridership_counts"], month_start("Date"), start, end) if "ridership_counts" in new_rows else empty
    persons = (
        _months(new_rows["collision_persons"], month_start("CRASH_DATE"), start, end)
        if "collision_persons" in new_rows
        else empty
    )
    felonies = _months(new_rows["felony_counts"], parse_month_text("Month"), start, end) if "felony_counts" in new_rows else empty
    transit = (
        _months(new_rows["transit_safety"], month_start(parse_month_text("Month")), start, end)
        if "transit_safety" in new_rows
        else empty
    )
    collisions = set(rides) | set(persons) | set(transit)
    if CARRY_SOURCE_MONTH in collisions:
        collisions.add(CARRY_TARGET_MONTH)
    incidents = set(rides) | collisions | {month_start_py(m) for m in felonies}
    return {
        "fct_felonies": sorted(set(felonies)),
        "fct_ridership": sorted(set(rides)),
        "fct_collisions": sorted(collisions),
        "fct_safety_incidents": sorted(incidents),
    }


def month_start_py(d: dt.date) -> dt.date:
    return d.replace(day=1)


def content_id(rows: DataFrame) -> str:
    """An identity of a batch that follows from its rows, in whatever order they come."""
    h = F.xxhash64(*rows.columns)
    return str(tuple(rows.agg(F.count("*"), F.bit_xor(h), F.sum(F.pmod(h, F.lit(2**31 - 1)))).first()))


def refresh_models(
    warehouse: Warehouse,
    new_rows: dict[str, DataFrame],
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    batch_id: str | None = None,
) -> DataFrame:
    """Append new raw rows and rewrite only the touched months of the four fact tables.

    A refresh that stopped can be run again with the same rows: those already appended are not
    added twice, and the models are rewritten. A batch is known by its ``batch_id``, or else by its
    content, which takes a pass over its rows and takes a second delivery of equal rows for the first.
    Returns the stored flagship table afterwards, which equals a full rebuild over all rows.
    """
    months = touched_months(new_rows, start, end)
    for name, rows in new_rows.items():
        warehouse.append(rows, "raw", name, cluster_by=RAW_DATE_COLUMNS.get(name), batch_id=batch_id or content_id(rows))
    raw = stored_raw(warehouse)
    if months["fct_felonies"]:
        felonies = raw["felony_counts"].where(parse_month_text("Month").isin(*months["fct_felonies"]))
        _rewrite_months(warehouse, "fct_felonies", fct_felonies(felonies, start, end), months["fct_felonies"])
    if months["fct_ridership"]:
        rides = raw["ridership_counts"].where(_range_filter("Date", months["fct_ridership"]))
        _rewrite_months(warehouse, "fct_ridership", fct_ridership(rides, start, end), months["fct_ridership"])
    if months["fct_collisions"]:
        persons = raw["collision_persons"].where(_range_filter("CRASH_DATE", months["fct_collisions"]))
        fresh = fct_collisions(raw["transit_safety"], persons, warehouse.read("analytics", "fct_ridership"), start, end)
        _rewrite_months(warehouse, "fct_collisions", fresh, months["fct_collisions"])
    if months["fct_safety_incidents"]:
        keep = months["fct_safety_incidents"]

        def part(name: str) -> DataFrame:
            return warehouse.read("analytics", name).where(F.col("date_month").isin(*keep))

        fresh = fct_safety_incidents(part("fct_ridership"), part("fct_collisions"), part("fct_felonies"))
        _rewrite_months(warehouse, "fct_safety_incidents", fresh, keep)
    return warehouse.read("analytics", "fct_safety_incidents")


def build_from_stored_raw(warehouse: Warehouse, raw: dict[str, DataFrame], **kwargs) -> DataFrame:
    """Store the raw feeds, then build the four models from the stored copies."""
    return build_models(warehouse, store_raw(warehouse, raw), **kwargs)
