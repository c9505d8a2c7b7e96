"""Reports over the two monthly feeds: major felonies and city-transit safety metrics.

Both feeds deliver the month as text. ``parse_month_text`` reads it month-first (or ISO);
``swap_day_month`` shows what a day-first loader made of it and how the swap repairs it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    month_start,
    parse_day_first_text,
    parse_month_text,
    swap_day_month,
)
from transit_risk.functions.labels import CITY_TRANSIT_AGENCY, recode
from transit_risk.functions.numbers import per_million
from transit_risk.operators.periods import carry_forward_period, forward_fill_months
from transit_risk.operators.rates import rate_to_count
from transit_risk.plans.models import CARRY_SOURCE_MONTH, CARRY_TARGET_MONTH, fct_ridership
from transit_risk.sources.tables import read_table


def _sorted(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def felonies_by_type(
    felony_counts: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly felonies per agency (as given) and felony type, over both police forces."""
    out = (
        felony_counts.select(
            parse_month_text("Month").alias("date_month"),
            F.col("Agency").alias("agency"),
            F.col("Felony_Type").alias("felony_type"),
            "Felony_Count",
        )
        .where(in_window("date_month", start, end))
        .groupBy("date_month", "agency", "felony_type")
        .agg(F.sum("Felony_Count").cast("long").alias("felonies"))
    )
    return _sorted(out, "date_month", "agency", "felony_type")


def felony_rate_by_type(by_type: DataFrame, ridership_table: DataFrame) -> DataFrame:
    """City-transit felonies of each type per million subway trips of the month (unrounded)."""
    subway = ridership_table.where(F.col("mode") == "Subway").select(
        "date_month", F.col("trips").alias("subway_trips")
    )
    nyct = by_type.where(F.col("agency") == CITY_TRANSIT_AGENCY)
    out = nyct.join(subway, "date_month", "left").select(
        "date_month",
        "felony_type",
        "felonies",
        "subway_trips",
        per_million("felonies", "subway_trips").alias("felonies_per_million_trips"),
    )
    return _sorted(out, "date_month", "felony_type")


def monthly_metric_values(transit_safety: DataFrame) -> DataFrame:
    """One value per metric and month: the largest non-NULL value among the month's rows."""
    return (
        transit_safety.select(
            month_start(parse_month_text("Month")).alias("date_month"), "Metric", "Value"
        )
        .where(F.col("date_month").isNotNull())
        .groupBy("Metric", "date_month")
        .agg(F.max("Value").alias("Value"))
    )


def forward_fill_missing_months(
    transit_safety: DataFrame, first_month: dt.date = DEFAULT_START, last_month: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """Every metric for every month of the range, a missing month taking the latest earlier value."""
    out = forward_fill_months(
        monthly_metric_values(transit_safety), "Metric", "date_month", "Value", first_month, last_month
    )
    return _sorted(out, "date_month", "Metric")


def carry_forward_metrics(
    transit_safety: DataFrame,
    source: dt.date = CARRY_SOURCE_MONTH,
    target: dt.date = CARRY_TARGET_MONTH,
) -> DataFrame:
    """Safety rows with November 2024's values copied to December 2024 for metrics lacking December.

    A metric that has its own December row gets no copy; copies are flagged ``copied``.
    """
    rows = transit_safety.select(
        parse_month_text("Month").alias("date_month"), "Metric", F.col("Value").cast("double").alias("Value")
    ).where(F.col("date_month").isNotNull())
    out = carry_forward_period(
        rows,
        "date_month",
        source,
        target,
        only_if_missing=True,
        group_cols=["Metric"],
        flag_col="copied",
    )
    return _sorted(out, "date_month", "Metric")


def coerce_month_dates(transit_safety: DataFrame) -> DataFrame:
    """Month text converted leniently to ``month_date``; unreadable text gives NULL, not an error."""
    return transit_safety.select("Month", "Metric", "Value", parse_month_text("Month").alias("month_date"))


def swap_day_month_report(felony_counts: DataFrame) -> DataFrame:
    """Month text, the date a day-first loader read from it, and the date the swap repairs it to."""
    loaded = parse_day_first_text("Month")
    return felony_counts.select(
        "Month", loaded.alias("loaded_date"), swap_day_month(loaded).alias("repaired_date")
    )


# Customer injury and accident rates per million customers, and the ridership mode of each.
RAIL_INJURY_METRICS = {
    "Subway Customer Injuries": "Subway",
    "Staten Island Railway Customer Accidents": "Staten Island Railway",
}


def injury_counts_from_rates(
    transit_safety: DataFrame,
    ridership: DataFrame,
    metrics: dict[str, str] = RAIL_INJURY_METRICS,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Monthly per-million-customer rates turned into counts with the month's trips of the mode.

    Exposure is the month's entries of each mode (exact label); one output row per rate row,
    repeats kept, NULL when the rate or the exposure is missing.
    """
    modes = sorted(set(metrics.values()))
    exposure = (
        ridership.where(in_window("Date", start, end) & F.col("Mode").isin(*modes))
        .groupBy(month_start("Date").alias("date_month"), F.col("Mode").alias("mode"))
        .agg(F.sum("Count").cast("double").alias("trips"))
    )
    rates = (
        transit_safety.where(F.col("Metric").isin(*metrics))
        .select(
            parse_month_text("Month").alias("date_month"),
            recode("Metric", metrics).alias("mode"),
            F.col("Value").cast("double").alias("injuries"),
        )
        .where(in_window("date_month", start, end))
    )
    out = rate_to_count(rates, exposure, ["date_month", "mode"], "injuries", modes)
    return _sorted(out, "date_month", "mode")


# -- jobs over a source folder ---------------------------------------------------------------


def run_felonies_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return felonies_by_type(read_table(spark, source_dir, "felony_counts"))


def run_felony_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return felony_rate_by_type(
        felonies_by_type(read_table(spark, source_dir, "felony_counts")),
        fct_ridership(read_table(spark, source_dir, "ridership_counts")),
    )


def run_forward_fill_missing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return forward_fill_missing_months(read_table(spark, source_dir, "transit_safety"))


def run_carry_forward_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return carry_forward_metrics(read_table(spark, source_dir, "transit_safety"))


def run_coerce_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return coerce_month_dates(read_table(spark, source_dir, "transit_safety"))


def run_swap_day_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return swap_day_month_report(read_table(spark, source_dir, "felony_counts"))


def run_rate_to_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return injury_counts_from_rates(
        read_table(spark, source_dir, "transit_safety"), read_table(spark, source_dir, "ridership_counts")
    )


# -- statements of the results, in DuckDB SQL over the raw tables -----------------------------


def _month_text_sql(col: str = "Month", day_first: bool = False) -> str:
    first = "%d/%m/%Y" if day_first else "%m/%d/%Y"
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({col}, '{first}') AS DATE) "
        f"WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


_IN_WINDOW = "date_month >= DATE '2023-01-01' AND date_month < DATE '2025-01-01'"

FELONIES_BY_TYPE_SQL = f"""
WITH f AS (
    SELECT {_month_text_sql()} AS date_month, Agency AS agency, Felony_Type AS felony_type, Felony_Count
    FROM felony_counts
)
SELECT date_month, agency, felony_type, CAST(sum(Felony_Count) AS BIGINT) AS felonies
FROM f WHERE {_IN_WINDOW} GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def felony_rate_sql(monthly_trips_sql: str) -> str:
    """City-transit felonies per million subway trips, over the monthly trips statement given."""
    return f"""
WITH t AS ({FELONIES_BY_TYPE_SQL}), r AS ({monthly_trips_sql})
SELECT t.date_month, t.felony_type, t.felonies, r.trips AS subway_trips,
       t.felonies * 1000000 / NULLIF(r.trips, 0) AS felonies_per_million_trips
FROM t LEFT JOIN r ON r.date_month = t.date_month AND r.mode = 'Subway'
WHERE t.agency = 'NYCT' ORDER BY 1, 2
"""


FORWARD_FILLED_METRICS_SQL = f"""
WITH v AS (
    SELECT Metric, CAST(date_trunc('month', {_month_text_sql()}) AS DATE) AS date_month, max(Value) AS value
    FROM transit_safety WHERE ({_month_text_sql()}) IS NOT NULL GROUP BY 1, 2
),
cal AS (
    SELECT m.Metric, CAST(t.d AS DATE) AS date_month
    FROM (SELECT DISTINCT Metric FROM v) m,
         range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)
),
src AS (
    SELECT c.date_month, c.Metric,
           (SELECT max(v.date_month) FROM v
            WHERE v.Metric = c.Metric AND v.date_month <= c.date_month AND v.value IS NOT NULL) AS source_month
    FROM cal c
)
SELECT s.date_month, s.Metric, v.value, s.source_month IS DISTINCT FROM s.date_month AS filled, s.source_month
FROM src s LEFT JOIN v ON v.Metric = s.Metric AND v.date_month = s.source_month
ORDER BY 1, 2
"""

CARRIED_METRICS_SQL = f"""
WITH r AS (SELECT {_month_text_sql()} AS date_month, Metric, CAST(Value AS DOUBLE) AS Value FROM transit_safety),
k AS (SELECT * FROM r WHERE date_month IS NOT NULL)
SELECT date_month, Metric, Value, false AS copied FROM k
UNION ALL
SELECT DATE '2024-12-01', Metric, Value, true FROM k
WHERE date_month = DATE '2024-11-01'
  AND Metric NOT IN (SELECT Metric FROM k WHERE date_month = DATE '2024-12-01')
ORDER BY 1, 2
"""

COERCED_MONTHS_SQL = f"""
SELECT Month, Metric, Value, {_month_text_sql()} AS month_date FROM transit_safety
"""

SWAPPED_MONTHS_SQL = f"""
WITH l AS (SELECT Month, {_month_text_sql(day_first=True)} AS loaded_date FROM felony_counts)
SELECT Month, loaded_date, make_date(year(loaded_date), day(loaded_date), month(loaded_date)) AS repaired_date
FROM l
"""

RAIL_INJURY_COUNTS_SQL = f"""
WITH e AS (
    SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, Mode AS mode, CAST(sum("Count") AS DOUBLE) AS trips
    FROM ridership_counts
    WHERE "Date" >= DATE '2023-01-01' AND "Date" < DATE '2025-01-01'
      AND Mode IN ('Subway', 'Staten Island Railway')
    GROUP BY 1, 2
),
r AS (
    SELECT {_month_text_sql()} AS date_month,
           CASE Metric WHEN 'Subway Customer Injuries' THEN 'Subway'
                       WHEN 'Staten Island Railway Customer Accidents' THEN 'Staten Island Railway' END AS mode,
           CAST(Value AS DOUBLE) AS value
    FROM transit_safety
    WHERE Metric IN ('Subway Customer Injuries', 'Staten Island Railway Customer Accidents')
)
SELECT r.date_month, r.mode, (r.value / 1000000) * e.trips AS injuries
FROM r LEFT JOIN e ON r.date_month = e.date_month AND r.mode = e.mode
WHERE r.{_IN_WINDOW.replace(" AND date_month", " AND r.date_month")}
ORDER BY 1, 2
"""
