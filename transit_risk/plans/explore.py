"""The data behind the explorer: choosing a stored table, a month range and a chart.

Each function returns a ``DataFrame``; nothing is fetched to the driver. A chart's data is
reshaped by Spark (long format for lines, totals for bars), so a chart over a large table
costs one aggregation instead of a download.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.plans.models import build_models, fct_collisions, fct_felonies, fct_ridership
from transit_risk.plans.models import fct_safety_incidents, safety_incidents_frame
from transit_risk.sources.tables import read_model_inputs
from transit_risk.sources.warehouse import Warehouse, path_exists, rename

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def column_kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """``(column, 1-based position, kind)`` for numeric, categorical and datetime columns."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, _NUMERIC):
            out.append((f.name, i, "numeric"))
        elif isinstance(f.dataType, T.StringType):
            out.append((f.name, i, "categorical"))
        elif isinstance(f.dataType, _DATETIME):
            out.append((f.name, i, "datetime"))
    return out


def select_by_type(df: DataFrame) -> DataFrame:
    """The chart-axis candidates of a table: ``column_name, position, kind`` in table order."""
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("kind", T.StringType()),
        ]
    )
    return df.sparkSession.createDataFrame(column_kinds(df), schema)


def numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, _, kind in column_kinds(df) if kind == "numeric"]


def line_series(
    df: DataFrame, x: str = "date_month", ys: Sequence[str] | None = None, color: str | None = "mode"
) -> DataFrame:
    """Long-format line data: one row per input row and measure, ``x, color, variable, value``.

    The measures default to the first two numeric columns. Values become doubles; NULLs and
    repeated rows are kept. A table without numeric columns is refused.
    """
    nums = numeric_columns(df)
    if not nums:
        raise ValueError("the table has no numeric column to chart")
    ys = list(ys) if ys else nums[:2]
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("_pos"), F.lit(y).alias("variable"), F.col(y).cast("double").alias("value"))
            for i, y in enumerate(ys)
        ]
    )
    keys = [x] + ([color] if color else [])
    long = df.select(*keys, F.inline(entries))
    return long.orderBy(*[F.asc_nulls_last(k) for k in keys], "_pos").drop("_pos")


def bar_totals(df: DataFrame, x: str = "date_month", y: str = "safety_incidents") -> DataFrame:
    """Bar heights: the sum of ``y`` per ``x`` (NULL ``x`` is a bar of its own)."""
    out = df.groupBy(x).agg(F.sum(F.col(y).cast("double")).alias("value"))
    return out.orderBy(F.asc_nulls_last(x))


def stacked_bar_totals(
    df: DataFrame, x: str = "date_month", y: str = "injuries", color: str = "mode"
) -> DataFrame:
    """Stacked-bar segments: the sum of ``y`` per ``x`` and category."""
    out = df.groupBy(x, color).agg(F.sum(F.col(y).cast("double")).alias("value"))
    return out.orderBy(F.asc_nulls_last(x), F.asc_nulls_last(color))


def _as_date(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.DateType):
        return F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(F.col(col))
    return F.col(col).cast("string").try_cast("date")


def month_bounds(df: DataFrame, col: str = "date_month") -> DataFrame:
    """One row: the first days of the earliest and latest months of ``col`` (NULL when none)."""
    d = _as_date(df, col)
    return df.agg(F.trunc(F.min(d), "month").alias("min_month"), F.trunc(F.max(d), "month").alias("max_month"))


def filter_month_range(
    df: DataFrame, start: dt.date | None = None, end: dt.date | None = None, col: str = "date_month"
) -> DataFrame:
    """Rows with ``start <= col <= end``, both ends included and not moved to month starts.

    Missing bounds default to :func:`month_bounds` of the same rows, evaluated as scalar
    subqueries. ``col`` is read as a date (unreadable values become NULL and drop). Without
    such a column, or when it holds no date at all, every row is kept.
    """
    if col not in df.columns:
        return df
    bounds = month_bounds(df, col)
    lo = F.lit(start) if start is not None else bounds.select("min_month").scalar()
    hi = F.lit(end) if end is not None else bounds.select("max_month").scalar()
    any_date = bounds.select(F.col("min_month").isNotNull()).scalar()
    d = _as_date(df, col)
    keep = F.when(~any_date, F.lit(True)).otherwise(F.coalesce((d >= lo) & (d <= hi), F.lit(False)))
    return df.withColumn(col, d).where(keep)


def export_series(df: DataFrame, folder: str, ys: Sequence[str] | None = None) -> DataFrame:
    """Write the long series of ``df`` to ``folder``, one subfolder per mode, and read it back.

    The series is written beside the folder first and then takes its name, so readers see a
    complete export. An earlier one is kept beside it under the name ``<folder>.until-<time>``.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    series = line_series(df, ys=ys or numeric_columns(df))
    fresh, stamp = f"{folder}.new-{uuid.uuid4().hex}", f"{time.time_ns():020d}"
    series.write.partitionBy("mode").parquet(fresh)
    if path_exists(spark, folder):
        rename(spark, folder, f"{folder}.until-{stamp}")
    rename(spark, fresh, folder)
    return spark.read.parquet(folder).select("date_month", "mode", "variable", "value")


# A caller's query over the stored tables; common table expressions are welcome.
INCIDENTS_BY_MODE_SQL = """
WITH monthly AS (
    SELECT date_month, mode, trips, safety_incidents
    FROM analytics.fct_safety_incidents
)
SELECT mode,
       count(*) AS months,
       sum(trips) AS trips,
       sum(safety_incidents) AS safety_incidents,
       round(sum(safety_incidents) * 1000000 / nullif(sum(trips), 0), 2) AS safety_incidents_per_million_trips
FROM monthly
GROUP BY mode
ORDER BY mode
"""


# -- jobs over a source folder ---------------------------------------------------------------


def _built_warehouse(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    """The models stored in a warehouse of the job's own; names in the session catalog keep their meaning."""
    wh = Warehouse.for_job(spark, job, source_dir)
    build_models(wh, read_model_inputs(spark, source_dir), register=False)
    return wh


def run_line_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_series(safety_incidents_frame(spark, source_dir))


def run_bar_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return bar_totals(safety_incidents_frame(spark, source_dir))


def run_stacked_bar_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return stacked_bar_totals(safety_incidents_frame(spark, source_dir))


def run_select_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart axes of the flagship table, from its columns alone; no model is computed."""
    raw = read_model_inputs(spark, source_dir)
    rides = fct_ridership(raw["ridership_counts"])
    injuries = fct_collisions(raw["transit_safety"], raw["collision_persons"], rides)
    return select_by_type(fct_safety_incidents(rides, injuries, fct_felonies(raw["felony_counts"])))


def run_month_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_bounds(safety_incidents_frame(spark, source_dir))


def run_explore_month_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship rows from March to August 2024, as the explorer shows them."""
    flagship = safety_incidents_frame(spark, source_dir)
    return filter_month_range(flagship, dt.date(2024, 3, 1), dt.date(2024, 8, 1)).orderBy("date_month", "mode")


def run_list_analytics_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built_warehouse(spark, source_dir, "list_analytics_tables").list_tables("analytics")


def run_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the models, then read ``analytics.fct_ridership`` by name from a fresh session."""
    wh = _built_warehouse(spark, source_dir, "table_scan")
    fresh = Warehouse(spark.newSession(), wh.root)
    return fresh.read("analytics", "fct_ridership")


def run_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A caller's SQL, for which the session's ``analytics`` tables become those of the job's warehouse."""
    wh = _built_warehouse(spark, source_dir, "sql_query")
    return wh.sql(INCIDENTS_BY_MODE_SQL)


def run_export_safety_series(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _built_warehouse(spark, source_dir, "export_safety_series")
    flagship = wh.read("analytics", "fct_safety_incidents")
    return export_series(flagship, f"{wh.root}/exports/safety_series")


# -- statements of the results, in DuckDB SQL over the flagship table -------------------------

LINE_SERIES_SQL = """
SELECT date_month, mode, variable, value FROM (
    SELECT date_month, mode, 0 AS pos, 'trips' AS variable, CAST(trips AS DOUBLE) AS value FROM fct_safety_incidents
    UNION ALL
    SELECT date_month, mode, 1, 'injuries', CAST(injuries AS DOUBLE) FROM fct_safety_incidents
) ORDER BY date_month, mode, pos
"""

EXPORTED_SERIES_SQL = """
SELECT date_month, mode, variable, value FROM (
    SELECT date_month, mode, 'trips' AS variable, CAST(trips AS DOUBLE) AS value FROM fct_safety_incidents
    UNION ALL SELECT date_month, mode, 'injuries', CAST(injuries AS DOUBLE) FROM fct_safety_incidents
    UNION ALL SELECT date_month, mode, 'felonies', CAST(felonies AS DOUBLE) FROM fct_safety_incidents
    UNION ALL SELECT date_month, mode, 'safety_incidents', CAST(safety_incidents AS DOUBLE) FROM fct_safety_incidents
    UNION ALL SELECT date_month, mode, 'safety_incidents_per_million_trips',
                     CAST(safety_incidents_per_million_trips AS DOUBLE) FROM fct_safety_incidents
)
"""

BAR_TOTALS_SQL = """
SELECT date_month, CAST(sum(safety_incidents) AS DOUBLE) AS value FROM fct_safety_incidents GROUP BY 1 ORDER BY 1
"""

STACKED_BAR_TOTALS_SQL = """
SELECT date_month, mode, CAST(sum(injuries) AS DOUBLE) AS value FROM fct_safety_incidents GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTH_BOUNDS_SQL = """
SELECT CAST(date_trunc('month', min(date_month)) AS DATE) AS min_month,
       CAST(date_trunc('month', max(date_month)) AS DATE) AS max_month
FROM fct_safety_incidents
"""

MONTH_FILTER_SQL = """
SELECT * FROM fct_safety_incidents
WHERE date_month >= DATE '2024-03-01' AND date_month <= DATE '2024-08-01'
ORDER BY date_month, mode
"""

STORED_ROW_COUNTS_SQL = """
SELECT 'fct_collisions' AS table_name, count(*) AS rows FROM fct_collisions
UNION ALL SELECT 'fct_felonies', count(*) FROM fct_felonies
UNION ALL SELECT 'fct_ridership', count(*) FROM fct_ridership
UNION ALL SELECT 'fct_safety_incidents', count(*) FROM fct_safety_incidents
"""

COLUMN_KINDS_SQL = """
SELECT * FROM (VALUES
    ('date_month', 1, 'datetime'), ('mode', 2, 'categorical'), ('trips', 3, 'numeric'),
    ('injuries', 4, 'numeric'), ('felonies', 5, 'numeric'), ('safety_incidents', 6, 'numeric'),
    ('safety_incidents_per_million_trips', 7, 'numeric')
) AS t(column_name, position, kind)
"""

ANALYTICS_TABLES_SQL = """
SELECT * FROM (VALUES ('fct_collisions'), ('fct_felonies'), ('fct_ridership'), ('fct_safety_incidents'))
AS t(table_name) ORDER BY 1
"""

INCIDENTS_BY_MODE_DUCKDB_SQL = INCIDENTS_BY_MODE_SQL.replace("analytics.fct_safety_incidents", "fct_safety_incidents")
