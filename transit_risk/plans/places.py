"""Counting points near each other, for riders when one closes.

Points are placed in a grid of cubes as wide as the search distance, by their position in space
rather than by latitude and longitude. Two points within the distance of each other then lie in the same
cube or in touching ones everywhere, also at the poles and across the 180th meridian. Each point is
joined to the points of its own and the 26 surrounding cubes; only those pairs are measured.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window
from transit_risk.sources.tables import read_table

EARTH_RADIUS_M = 6_371_000
NEAR_M = 500


def great_circle_m(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Distance in metres along the surface between two places given in degrees."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(longitude_b - longitude_a) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(width_m: float) -> list[Column]:
    """Numbers of the cube that a place with ``latitude`` and ``longitude`` lies in."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis * EARTH_RADIUS_M / width_m).alias(name) for axis, name in zip(place, "xyz")]


def near_pairs(points: DataFrame, within_m: float = NEAR_M) -> DataFrame:
    """Each point with every other point at most ``within_m`` metres away: ``point_id, near_id, distance_m``.

    Points without a valid latitude and longitude are left out.
    """
    placed = points.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    cubes = placed.select("point_id", "latitude", "longitude", *_cube(within_m * 1.001))
    around = reduce(lambda df, axis: df.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)]))), "xyz", cubes)
    near = cubes.select(F.col("point_id").alias("near_id"), F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), *"xyz")
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    pairs = around.join(near, ["x", "y", "z"]).where("point_id != near_id")
    return pairs.select("point_id", "near_id", distance.alias("distance_m")).where(F.col("distance_m") <= within_m)


def nearby_points(
    points: DataFrame, ridership: DataFrame, within_m: float = NEAR_M, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """The alternatives to each counting point: points near it, their distance and their entries in the window (``near_trips``)."""
    entries = ridership.where(in_window("Date", start, end) & F.col("point_id").isNotNull())
    entries = entries.groupBy(F.col("point_id").alias("near_id")).agg(F.sum("Count").alias("near_trips"))
    return near_pairs(points, within_m).join(entries, "near_id", "left").select("point_id", "near_id", "distance_m", "near_trips").orderBy("point_id", "near_id")


def run_nearby_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counting points within 500 metres of each other, with the other's entries in 2023 and 2024."""
    return nearby_points(read_table(spark, source_dir, "counting_points"), read_table(spark, source_dir, "ridership_counts"))


# Every pair of points compared, by the spherical law of haversines.
NEARBY_POINTS_SQL = f"""
WITH p AS (SELECT * FROM counting_points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (
    SELECT a.point_id, b.point_id AS near_id,
           {2 * EARTH_RADIUS_M} * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
             + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM p a JOIN p b ON a.point_id <> b.point_id
), t AS (
    SELECT point_id, CAST(sum("Count") AS BIGINT) AS trips FROM ridership_counts
    WHERE "Date" >= DATE '2023-01-01' AND "Date" < DATE '2025-01-01' GROUP BY 1
)
SELECT d.point_id, near_id, distance_m, trips AS near_trips
FROM d LEFT JOIN t ON t.point_id = near_id WHERE distance_m <= {NEAR_M} ORDER BY 1, 2
"""
