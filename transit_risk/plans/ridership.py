"""Ridership reports: entries by mode, day, fare class, counting point and borough.

All of them aggregate ``ridership_counts``, the largest feed. Filters on ``Date`` and
``Mode`` reach the Parquet scan, and every grouping is partial on the map side first. Where
a report needs the counting points (a fixed table of about a thousand rows), ridership is
first reduced to one row per month and point, so the join sees a bounded number of rows
whatever the volume of the feed, and the busiest point (about a tenth of all rows) never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window, month_start
from transit_risk.functions.labels import (
    ESTIMATED_MODE_SHARES,
    MEASURED_BASE_SHARE,
    MEASURED_MODES,
)
from transit_risk.functions.numbers import safe_divide
from transit_risk.operators.latest import RIDERSHIP_KEY, RIDERSHIP_ORDER, latest_by_key
from transit_risk.operators.shares import estimate_by_share, total_across
from transit_risk.plans.models import measured_monthly_trips
from transit_risk.sources.tables import read_table
from transit_risk.sources.warehouse import Warehouse


def _sorted(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) if isinstance(c, str) else c for c in cols])


def _windowed(ridership: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return ridership.where(in_window("Date", start, end))


def monthly_ridership_by_mode(
    ridership: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly entries and row counts per mode label exactly as delivered (other spellings too)."""
    out = (
        _windowed(ridership, start, end)
        .groupBy(month_start("Date").alias("date_month"), F.col("Mode").alias("mode"))
        .agg(F.sum("Count").cast("long").alias("trips"), F.count(F.lit(1)).cast("long").alias("rows"))
    )
    return _sorted(out, "date_month", "mode")


def daily_ridership_by_mode(ridership: DataFrame, counting_points: DataFrame) -> DataFrame:
    """Daily entries per mode over the whole record, for the modes the counting points know.

    The known modes are a handful of labels; the semi join against them is broadcast by
    Spark's size check.
    """
    modes = counting_points.select(F.col("Mode")).distinct()
    kept = ridership.join(modes, "Mode", "left_semi")
    out = kept.groupBy("Date", F.col("Mode").alias("mode")).agg(F.sum("Count").cast("long").alias("trips"))
    return _sorted(out, "Date", "mode")


def ridership_by_fare_class(
    ridership: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly Subway and Bus entries per fare class, with each class's share of its month and mode."""
    agg = (
        _windowed(ridership, start, end)
        .where(F.col("Mode").isin(*MEASURED_MODES))
        .groupBy(
            month_start("Date").alias("date_month"),
            F.col("Mode").alias("mode"),
            F.col("Fare_Class").alias("fare_class"),
        )
        .agg(F.sum("Count").cast("long").alias("trips"))
    )
    total = F.sum("trips").over(Window.partitionBy("date_month", "mode"))
    out = agg.withColumn("share", safe_divide(F.col("trips"), total))
    return _sorted(out, "date_month", "mode", "fare_class")


def point_row_share(ridership: DataFrame) -> DataFrame:
    """Rows and entries per counting point and each point's share of all rows (load skew)."""
    total_rows = ridership.select(F.count(F.lit(1))).scalar()
    out = ridership.groupBy("point_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("Count").cast("long").alias("trips")
    )
    out = out.select("point_id", "rows", (F.col("rows") / total_rows).alias("row_share"), "trips")
    return out.orderBy(F.desc("rows"), F.asc_nulls_last("point_id"))


def _point_months(ridership: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Entries and rows per month and counting point, reduced before any join."""
    return (
        _windowed(ridership, start, end)
        .where(F.col("point_id").isNotNull())
        .groupBy(month_start("Date").alias("date_month"), "point_id")
        .agg(F.sum("Count").alias("trips"), F.count(F.lit(1)).alias("rows"))
    )


def ridership_by_point_month(
    ridership: DataFrame,
    counting_points: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Monthly entries per counting point with the point's name and mode from the point table."""
    points = counting_points.select("point_id", "name", F.col("Mode").alias("mode"))
    out = _point_months(ridership, start, end).join(points, "point_id", "inner")
    out = out.select(
        "date_month",
        "point_id",
        "name",
        "mode",
        F.col("trips").cast("long").alias("trips"),
        F.col("rows").cast("long").alias("rows"),
    )
    return _sorted(out, "date_month", "point_id")


def top_points_by_ridership(point_months: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest points of each mode in each month; NULL trips never rank."""
    w = Window.partitionBy("date_month", "mode").orderBy(F.desc("trips"), F.asc("point_id"))
    ranked = point_months.where(F.col("trips").isNotNull()).withColumn("rank", F.row_number().over(w))
    out = ranked.where(F.col("rank") <= k).select(
        "date_month", "mode", F.col("rank").cast("int").alias("rank"), "point_id", "name", "trips"
    )
    return _sorted(out, "date_month", "mode", "rank")


def borough_ridership_month(
    ridership: DataFrame,
    counting_points: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Monthly entries per borough and mode of the counting point each row was counted at."""
    points = counting_points.select("point_id", "borough", F.col("Mode").alias("mode"))
    joined = _point_months(ridership, start, end).join(points, "point_id", "inner")
    out = joined.groupBy("date_month", "borough", "mode").agg(F.sum("trips").cast("long").alias("trips"))
    return _sorted(out, "date_month", "borough", "mode")


def subway_trips_by_line(
    ridership: DataFrame,
    counting_points: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Monthly entries per service line: a complex's entries are shared equally among its lines.

    Entries are summed per point and month before they are spread over the lines, so a busy
    complex adds one row per month to the join. ``points`` counts the complexes on the line
    that reported in the month.
    """
    served = (
        counting_points.select("point_id", F.explode("lines").alias("line"))
        .groupBy("point_id")
        .agg(F.collect_set("line").alias("lines"))
        .where(F.size("lines") > 0)
    )
    spread = (
        _point_months(ridership, start, end)
        .join(served, "point_id")
        .select("date_month", (F.col("trips") / F.size("lines")).alias("part"), F.explode("lines").alias("line"))
    )
    out = spread.groupBy("date_month", "line").agg(F.sum("part").alias("trips"), F.count(F.lit(1)).alias("points"))
    return _sorted(out, "date_month", "line")


def ridership_on_time_gap(daily: DataFrame, on_time: DataFrame) -> DataFrame:
    """What late publication costs each day's figure: all entries against those published on time.

    ``daily`` is the result of ``daily_ridership_by_mode``, ``on_time`` the table that the daily
    stream keeps (``Date, Mode, trips``). A day that the stream lacks has NULL ``stream_trips``.
    """
    streamed = on_time.select("Date", F.col("Mode").alias("mode"), F.col("trips").alias("stream_trips"))
    gap = F.coalesce("batch_trips", F.lit(0)) - F.coalesce("stream_trips", F.lit(0))
    out = (
        daily.withColumnRenamed("trips", "batch_trips")
        .join(streamed, ["Date", "mode"], "left")
        .select("Date", "mode", "batch_trips", "stream_trips", gap.alias("gap"))
        .withColumn("gap_share", F.when(F.col("batch_trips") != 0, F.col("gap") / F.col("batch_trips")))
    )
    return _sorted(out, "Date", "mode")


def monthly_total_trips(
    ridership: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """The labelled Bus-plus-Subway total of measured trips per month (the share-estimate base)."""
    measured = measured_monthly_trips(ridership, start, end)
    out = total_across(measured, ["date_month"], "trips", "mode", "Bus + Subway total")
    return _sorted(out.select("date_month", "mode", "trips"), "date_month")


def daily_estimate_by_share(
    ridership: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Daily measured Subway and Bus trips plus Pedestrian, Car and Bike estimated from shares."""
    measured = (
        _windowed(ridership, start, end)
        .where(F.col("Mode").isin(*MEASURED_MODES))
        .groupBy("Date", F.col("Mode").alias("mode"))
        .agg(F.sum("Count").cast("double").alias("trips"))
    )
    out = estimate_by_share(measured, ["Date"], "mode", "trips", ESTIMATED_MODE_SHARES, MEASURED_BASE_SHARE)
    return _sorted(out, "Date", "mode")


def ridership_latest_counts(ridership: DataFrame) -> DataFrame:
    """The current ridership table: per day, device and fare class only the latest published row.

    Among rows published at the same time the largest count wins, then the smallest mode
    label, then the smallest point; exact repeats collapse.
    """
    return latest_by_key(ridership, list(RIDERSHIP_KEY), RIDERSHIP_ORDER).select(*ridership.columns)


def ridership_revisions_summary(
    ridership: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Per month: natural keys, keys revised later, and the net count change of the revisions.

    Per key, ``first`` is the largest count at the earliest publication and ``last`` the
    largest at the latest. Both are found in one aggregate (a ``min`` and a ``max`` over
    structs), which is combined on the map side like a sum.
    """
    rows = _windowed(ridership, start, end)
    per_key = rows.groupBy(*RIDERSHIP_KEY).agg(
        F.min(F.struct(F.col("as_of"), F.col("Count").isNull(), F.bitwise_not("Count").alias("nc"))).alias("_first"),
        F.max(F.struct(F.col("as_of"), F.col("Count"))).alias("_last"),
    )
    revised = F.col("_first.as_of") != F.col("_last.as_of")
    first = F.bitwise_not(F.col("_first.nc"))
    last = F.col("_last.Count")
    change = F.when(revised & first.isNotNull() & last.isNotNull(), last - first)
    out = per_key.groupBy(month_start("Date").alias("date_month")).agg(
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count(F.when(revised, 1)).cast("long").alias("revised_keys"),
        F.coalesce(F.sum(change), F.lit(0)).cast("long").alias("count_change"),
    )
    return _sorted(out, "date_month")


def ridership_publication_lag(
    ridership: DataFrame, on_time_days: int = 8, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """How late ridership rows are published, per service month and mode label as delivered.

    ``lag_days`` of a row is the number of calendar days from its service day to the day it
    was published; a row is late when published on or after its day plus ``on_time_days``
    (the rule the daily stream uses). Sizes how much the streaming figures undercount.
    """
    lag = F.datediff(F.to_date("as_of"), F.col("Date"))
    late = F.col("as_of") >= F.date_add(F.col("Date"), on_time_days).cast("timestamp_ntz")
    out = (
        _windowed(ridership, start, end)
        .groupBy(month_start("Date").alias("date_month"), F.col("Mode").alias("mode"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count(F.when(late, 1)).cast("long").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )
    return _sorted(out, "date_month", "mode")


# -- jobs over a source folder ---------------------------------------------------------------


def _ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ridership_counts")


def _points(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "counting_points")


def run_monthly_ridership_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_ridership_by_mode(_ridership(spark, source_dir))


def run_daily_ridership_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_ridership_by_mode(_ridership(spark, source_dir), _points(spark, source_dir))


def run_ridership_by_fare_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership_by_fare_class(_ridership(spark, source_dir))


def run_point_row_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return point_row_share(_ridership(spark, source_dir))


def run_ridership_by_point_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership_by_point_month(_ridership(spark, source_dir), _points(spark, source_dir))


def run_top_points_by_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    point_months = ridership_by_point_month(_ridership(spark, source_dir), _points(spark, source_dir))
    return top_points_by_ridership(point_months)


def run_borough_ridership_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return borough_ridership_month(_ridership(spark, source_dir), _points(spark, source_dir))


def run_subway_trips_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return subway_trips_by_line(_ridership(spark, source_dir), _points(spark, source_dir))


def run_monthly_total_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_total_trips(_ridership(spark, source_dir))


def run_estimate_by_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_estimate_by_share(_ridership(spark, source_dir))


def run_ridership_latest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current ridership table as ``analytics.ridership_current`` and return it."""
    wh = Warehouse.for_job(spark, "ridership_latest_counts", source_dir)
    return wh.replace(ridership_latest_counts(_ridership(spark, source_dir)), "analytics", "ridership_current")


def run_ridership_publication_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership_publication_lag(_ridership(spark, source_dir))


def run_ridership_revisions_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ridership_revisions_summary(_ridership(spark, source_dir))


# -- statements of the results, in DuckDB SQL over the raw tables -----------------------------

_RIDES_WINDOW = "\"Date\" >= DATE '2023-01-01' AND \"Date\" < DATE '2025-01-01'"

MONTHLY_ENTRIES_BY_MODE_SQL = f"""
SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, Mode AS mode,
       CAST(sum("Count") AS BIGINT) AS trips, count(*) AS rows
FROM ridership_counts WHERE {_RIDES_WINDOW}
GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_ENTRIES_BY_MODE_SQL = """
SELECT "Date", Mode AS mode, CAST(sum("Count") AS BIGINT) AS trips
FROM ridership_counts
WHERE Mode IN (SELECT DISTINCT Mode FROM counting_points)
GROUP BY 1, 2 ORDER BY 1, 2
"""

FARE_CLASS_ENTRIES_SQL = f"""
WITH a AS (
    SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, Mode AS mode,
           Fare_Class AS fare_class, CAST(sum("Count") AS BIGINT) AS trips
    FROM ridership_counts WHERE {_RIDES_WINDOW} AND Mode IN ('Subway', 'Bus')
    GROUP BY 1, 2, 3
)
SELECT date_month, mode, fare_class, trips,
       trips / NULLIF(sum(trips) OVER (PARTITION BY date_month, mode), 0) AS share
FROM a ORDER BY 1, 2, 3
"""

POINT_ROW_SHARE_SQL = """
SELECT point_id, count(*) AS rows,
       count(*) / (SELECT count(*) FROM ridership_counts) AS row_share,
       CAST(sum("Count") AS BIGINT) AS trips
FROM ridership_counts GROUP BY point_id ORDER BY rows DESC, point_id
"""

POINT_MONTH_ENTRIES_SQL = f"""
SELECT CAST(date_trunc('month', r."Date") AS DATE) AS date_month, r.point_id, p.name, p.Mode AS mode,
       CAST(sum(r."Count") AS BIGINT) AS trips, count(*) AS rows
FROM ridership_counts r JOIN counting_points p ON r.point_id = p.point_id
WHERE r.{_RIDES_WINDOW}
GROUP BY 1, 2, 3, 4 ORDER BY 1, 2
"""

TOP_POINTS_SQL = f"""
WITH pm AS ({POINT_MONTH_ENTRIES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date_month, mode ORDER BY trips DESC, point_id) AS rnk
    FROM pm WHERE trips IS NOT NULL
)
SELECT date_month, mode, CAST(rnk AS INTEGER) AS rank, point_id, name, trips
FROM ranked WHERE rnk <= 5 ORDER BY 1, 2, 3
"""

BOROUGH_ENTRIES_SQL = f"""
SELECT CAST(date_trunc('month', r."Date") AS DATE) AS date_month, p.borough, p.Mode AS mode,
       CAST(sum(r."Count") AS BIGINT) AS trips
FROM ridership_counts r JOIN counting_points p ON r.point_id = p.point_id
WHERE r.{_RIDES_WINDOW}
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

LINE_ENTRIES_SQL = f"""
WITH served AS (SELECT DISTINCT point_id, unnest(lines) AS line FROM counting_points),
     shares AS (SELECT point_id, line, count(*) OVER (PARTITION BY point_id) AS n FROM served WHERE line IS NOT NULL)
SELECT CAST(date_trunc('month', r."Date") AS DATE) AS date_month, s.line,
       sum(r."Count" / s.n) AS trips, count(DISTINCT r.point_id) AS points
FROM ridership_counts r JOIN shares s ON r.point_id = s.point_id
WHERE r.{_RIDES_WINDOW}
GROUP BY 1, 2 ORDER BY 1, 2
"""

_MEASURED_SQL = f"""
SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, Mode AS mode, CAST(sum("Count") AS DOUBLE) AS trips
FROM ridership_counts WHERE {_RIDES_WINDOW} AND Mode IN ('Subway', 'Bus') GROUP BY 1, 2
"""

MEASURED_TOTAL_SQL = f"""
WITH base AS ({_MEASURED_SQL})
SELECT date_month, 'Bus + Subway total' AS mode, sum(trips) AS trips FROM base GROUP BY 1 ORDER BY 1
"""

DAILY_SHARE_ESTIMATE_SQL = f"""
WITH base AS (
    SELECT "Date", Mode AS mode, CAST(sum("Count") AS DOUBLE) AS trips
    FROM ridership_counts WHERE {_RIDES_WINDOW} AND Mode IN ('Subway', 'Bus') GROUP BY 1, 2
),
total AS (SELECT "Date", sum(trips) AS t FROM base GROUP BY 1)
SELECT "Date", mode, trips FROM base
UNION ALL SELECT "Date", 'Pedestrian', t * (45 / 17) FROM total
UNION ALL SELECT "Date", 'Car', t * (34 / 17) FROM total
UNION ALL SELECT "Date", 'Bike', t * (3 / 17) FROM total
ORDER BY 1, 2
"""

LATEST_RIDERSHIP_SQL = """
SELECT "Date", Mode, point_id, unit_id, Fare_Class, "Count", as_of FROM (
    SELECT *, row_number() OVER (
        PARTITION BY "Date", unit_id, Fare_Class
        ORDER BY as_of DESC, "Count" DESC NULLS LAST, Mode ASC NULLS LAST, point_id ASC NULLS LAST) AS rn
    FROM ridership_counts
) WHERE rn = 1
"""

REVISIONS_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM ridership_counts WHERE {_RIDES_WINDOW}),
k AS (SELECT "Date", unit_id, Fare_Class, min(as_of) AS first_at, max(as_of) AS last_at FROM r GROUP BY 1, 2, 3),
f AS (
    SELECT k."Date", k.unit_id, k.Fare_Class, k.first_at <> k.last_at AS revised,
           max(CASE WHEN r.as_of = k.first_at THEN r."Count" END) AS first_count,
           max(CASE WHEN r.as_of = k.last_at THEN r."Count" END) AS last_count
    FROM k JOIN r ON r."Date" = k."Date" AND r.unit_id = k.unit_id
                 AND r.Fare_Class IS NOT DISTINCT FROM k.Fare_Class
    GROUP BY 1, 2, 3, 4
)
SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, count(*) AS keys,
       count(*) FILTER (WHERE revised) AS revised_keys,
       CAST(coalesce(sum(CASE WHEN revised AND first_count IS NOT NULL AND last_count IS NOT NULL
                              THEN last_count - first_count END), 0) AS BIGINT) AS count_change
FROM f GROUP BY 1 ORDER BY 1
"""

PUBLICATION_LAG_SQL = f"""
SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, Mode AS mode, count(*) AS rows,
       count(*) FILTER (WHERE as_of >= CAST("Date" + INTERVAL 8 DAY AS TIMESTAMP)) AS late_rows,
       CAST(max(date_diff('day', "Date", CAST(as_of AS DATE))) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE as_of >= CAST("Date" + INTERVAL 8 DAY AS TIMESTAMP)) / count(*) AS late_share
FROM ridership_counts WHERE {_RIDES_WINDOW}
GROUP BY 1, 2 ORDER BY 1, 2
"""
