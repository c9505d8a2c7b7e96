"""Expected daily entries of each counting point, from its own history.

A point's week has a shape of its own: a weekday's mean against the mean of all days. The level
is the median of the point's last half year with that shape taken out, so single odd days and a
holiday in the last week don't move the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.plans.change_points import daily_point_trips
from transit_risk.sources.tables import read_table

FIRST_DAY = dt.date(2024, 12, 1)
N_DAYS = 28
LEVEL_DAYS = 26 * 7


def forecast_daily_trips(daily: DataFrame, first_day: dt.date = FIRST_DAY, n_days: int = N_DAYS) -> DataFrame:
    """``point_id, Date, expected_trips`` for ``n_days`` days from ``first_day`` on.

    ``daily`` holds the history, one row per ``point_id`` and ``Date``. The level counts back from
    the point's own last day. A weekday that the history lacks counts as an average day.
    """
    point, weekday = Window.partitionBy("point_id"), Window.partitionBy("point_id", "weekday")
    days = daily.withColumn("weekday", F.weekday("Date"))
    shaped = days.withColumn("of_weekday", F.avg("trips").over(weekday)).withColumns({"of_point": F.avg("trips").over(point), "last_day": F.max("Date").over(point)})
    shape = F.try_divide("of_weekday", "of_point")
    recent = F.when(F.col("Date") > F.date_sub("last_day", LEVEL_DAYS), F.try_divide("trips", shape))
    shapes = F.map_from_entries(F.collect_set(F.struct("weekday", shape.alias("shape"))))
    points = shaped.groupBy("point_id").agg(F.coalesce(F.median(recent), F.lit(0.0)).alias("level"), shapes.alias("shapes"))
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(n_days - 1)))).alias("Date")
    expected = F.col("level") * F.coalesce(F.try_element_at("shapes", F.weekday("Date")), F.lit(1.0))
    return points.select("*", ahead).select("point_id", "Date", expected.alias("expected_trips"))


def point_ridership_forecast(ridership: DataFrame, first_day: dt.date = FIRST_DAY, n_days: int = N_DAYS) -> DataFrame:
    """The forecast from what was counted and published before ``first_day``; later rows never change it."""
    known = ridership.where((F.col("Date") < F.lit(first_day)) & (F.col("as_of") < F.lit(first_day).cast("timestamp_ntz")))
    return forecast_daily_trips(daily_point_trips(known), first_day, n_days)


def run_point_ridership_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return point_ridership_forecast(read_table(spark, source_dir, "ridership_counts"))
