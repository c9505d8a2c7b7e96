"""The history of counting points, and ridership by what each point was on the service day.

Counting points are delivered as snapshots that only tell the present. Merged one after another, they give
a table of versions: each holds a point's attributes from the day of the snapshot that brought or
changed them (``valid_from``) to the day before the one that changed or dropped them
(``valid_to``, NULL while it holds). Ridership joined by point and day then counts where a
point lay at the time, not where it lies today.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window, month_start
from transit_risk.plans.refresh import content_id
from transit_risk.sources.warehouse import Warehouse

HISTORY = "counting_point_versions"
MERGED = "counting_point_snapshots"
_VALIDITY = ("valid_from", "valid_to")


def next_history(history: DataFrame | None, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """The versions after a snapshot of ``day``: changed and dropped points end the day before, new and changed ones begin.

    ``snapshot`` holds one row per ``point_id``. Values are compared with NULL equal to NULL.
    """
    values = F.struct(*[c for c in snapshot.columns])
    begun = snapshot.select(*snapshot.columns, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if history is None:
        return begun
    present = snapshot.select("point_id", values.alias("_now"))
    compared = history.join(present, "point_id", "left").withColumn("_was", values)
    ends = F.col("valid_to").isNull() & ~F.col("_was").eqNullSafe(F.col("_now"))
    closed = compared.withColumn("valid_to", F.when(ends, F.lit(day - dt.timedelta(1))).otherwise(F.col("valid_to")))
    unchanged = compared.where(F.col("valid_to").isNull() & ~ends).select("point_id")
    return closed.select(*begun.columns).unionByName(begun.join(unchanged, "point_id", "left_anti"))


def merge_points(warehouse: Warehouse, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Merge a snapshot of the counting points into the stored history and return the history.

    Merging a snapshot again changes nothing, whichever came after it; so does merging one after a run that stopped half
    way. A snapshot older than the latest merged one, or another one for the same day, is refused, as the days
    between are already told.
    """
    columns = "day date, content string"
    merged = warehouse.read("analytics", MERGED).collect() if warehouse.exists("analytics", MERGED) else []
    content = content_id(snapshot)
    if (day, content) in [(m.day, m.content) for m in merged]:
        return warehouse.read("analytics", HISTORY)
    if merged and day <= max(m.day for m in merged):
        raise ValueError(f"a snapshot of {max(m.day for m in merged)} is already merged; {day} comes too late")
    history = warehouse.read("analytics", HISTORY) if warehouse.exists("analytics", HISTORY) else None
    stored = warehouse.replace(next_history(history, snapshot, day), "analytics", HISTORY)
    warehouse.append(warehouse.spark.createDataFrame([(day, content)], columns), "analytics", MERGED)
    return stored


def valid_on(day: str | Column) -> Column:
    """True for the versions that hold on ``day``."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))


def ridership_by_past_borough(
    ridership: DataFrame, history: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly entries and rows per borough and mode that each point had on the service day.

    Rows on days without a version of their point are left out. Ridership is first summed per point and day, so the
    busiest point reaches the join as one row per day.
    """
    daily = (
        ridership.where(in_window("Date", start, end) & F.col("point_id").isNotNull())
        .groupBy("point_id", "Date")
        .agg(F.sum("Count").alias("trips"), F.count("*").alias("rows"))
    )
    versions = history.select("point_id", "borough", F.col("Mode").alias("mode"), *_VALIDITY)
    return (
        daily.join(versions, "point_id")
        .where(valid_on("Date"))
        .groupBy(month_start("Date").alias("date_month"), "borough", "mode")
        .agg(F.sum("trips").alias("trips"), F.sum("rows").alias("rows"))
        .orderBy("date_month", F.asc_nulls_last("borough"), "mode")
    )
