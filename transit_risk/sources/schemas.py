"""Declared schemas of the five raw feeds, as the source snapshots deliver them."""

from __future__ import annotations

from pyspark.sql import types as T

RIDERSHIP_COUNTS = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Mode", T.StringType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("Fare_Class", T.StringType()),
        T.StructField("Count", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
    ]
)

COLLISION_PERSONS = T.StructType(
    [
        T.StructField("unique_id", T.LongType()),
        T.StructField("collision_id", T.LongType()),
        T.StructField("CRASH_DATE", T.DateType()),
        T.StructField("CRASH_TIME", T.StringType()),
        T.StructField("PERSON_ID", T.StringType()),
        T.StructField("PERSON_TYPE", T.StringType()),
        T.StructField("PERSON_INJURY", T.StringType()),
        T.StructField("VEHICLE_ID", T.LongType()),
        T.StructField("PERSON_AGE", T.IntegerType()),
        T.StructField("PERSON_SEX", T.StringType()),
        T.StructField("BODILY_INJURY", T.StringType()),
        T.StructField("SAFETY_EQUIPMENT", T.StringType()),
        T.StructField("CONTRIBUTING_FACTOR_1", T.StringType()),
        T.StructField("COMPLAINT", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

COUNTING_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("Mode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("lines", T.ArrayType(T.StringType())),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opened", T.DateType()),
    ]
)

FELONY_COUNTS = T.StructType(
    [
        T.StructField("Month", T.StringType()),
        T.StructField("Agency", T.StringType()),
        T.StructField("Police_Force", T.StringType()),
        T.StructField("Felony_Type", T.StringType()),
        T.StructField("Felony_Count", T.LongType()),
    ]
)

TRANSIT_SAFETY = T.StructType(
    [
        T.StructField("Month", T.StringType()),
        T.StructField("Agency", T.StringType()),
        T.StructField("Metric", T.StringType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("Unit", T.StringType()),
        T.StructField("Published", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "ridership_counts": RIDERSHIP_COUNTS,
    "collision_persons": COLLISION_PERSONS,
    "counting_points": COUNTING_POINTS,
    "felony_counts": FELONY_COUNTS,
    "transit_safety": TRANSIT_SAFETY,
}

# The four feeds the monthly models are built from.
MODEL_INPUTS = ("ridership_counts", "felony_counts", "transit_safety", "collision_persons")
