"""Each step of the monthly models as a job of its own, to inspect intermediate results.

The models chain these steps; running one alone shows what it contributes: the projection
and filters of the raw scans, the label recodes, the monthly sums and counts, the share
estimates, the joins between fact tables, the NULL filling, the rounding and the rates.
Every step reads the whole feeds it needs and runs the same Spark expressions as the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.dates import in_window, month_start
from transit_risk.functions.labels import (
    ESTIMATED_MODE_SHARES,
    MEASURED_BASE_SHARE,
    MEASURED_MODES,
    STREET_PERSON_MODES,
    TRANSIT_ACCIDENT_METRICS,
    recode,
)
from transit_risk.functions.numbers import round_half_away
from transit_risk.operators.rates import incident_rate
from transit_risk.operators.shares import total_across
from transit_risk.plans import models
from transit_risk.sources.tables import read_model_inputs, read_table


def _sorted(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def project_columns(ridership: DataFrame) -> DataFrame:
    """Ridership rows with renamed columns, a constant source label and every column appended."""
    return ridership.select(
        F.col("Date").alias("service_day"),
        F.col("Mode").alias("mode_label"),
        F.lit("ridership_counts").alias("source"),
        *[F.col(c) for c in ridership.columns],
    )


def filter_date_window(ridership: DataFrame) -> DataFrame:
    """Ridership rows of the half-open window 2023-01-01 <= Date < 2025-01-01."""
    return ridership.where(in_window("Date"))


def filter_values(ridership: DataFrame) -> DataFrame:
    """Ridership rows whose mode label is exactly a measured mode (case and spaces count)."""
    return ridership.where(F.col("Mode").isin(*MEASURED_MODES))


def recode_category(persons: DataFrame, transit_safety: DataFrame) -> DataFrame:
    """Labels mapped to travel modes: person types (unmapped labels kept) and safety metrics
    (unmapped labels NULL), with the number of rows of each label."""
    people = persons.groupBy(F.col("PERSON_TYPE").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    people = people.select(
        F.lit("PERSON_TYPE").alias("field"), "label", recode("label", STREET_PERSON_MODES, F.col("label")).alias("mode"), "rows"
    )
    metrics = transit_safety.groupBy(F.col("Metric").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    metrics = metrics.select(F.lit("Metric").alias("field"), "label", recode("label", TRANSIT_ACCIDENT_METRICS).alias("mode"), "rows")
    out = people.unionByName(metrics).withColumn("rows", F.col("rows").cast("long"))
    return _sorted(out, "field", "label")


def monthly_sum(ridership: DataFrame) -> DataFrame:
    """Measured Subway and Bus entries per month (NULL counts skipped, all-NULL gives NULL)."""
    return _sorted(models.measured_monthly_trips(ridership), "date_month", "mode")


def total_across_modes(ridership: DataFrame) -> DataFrame:
    """The month's measured trips of all measured modes, under one label."""
    out = total_across(models.measured_monthly_trips(ridership), ["date_month"], "trips", "mode", "Bus + Subway total")
    return _sorted(out.select("date_month", "mode", "trips"), "date_month")


def left_join_month(ridership: DataFrame) -> DataFrame:
    """Every measured monthly row with its month's total attached."""
    measured = models.settled(models.measured_monthly_trips(ridership))
    totals = total_across(measured, ["date_month"], "trips", "mode", "total").select(
        "date_month", F.col("trips").alias("month_total")
    )
    return _sorted(measured.join(totals, "date_month", "left"), "date_month", "mode")


def explode_modes(ridership: DataFrame) -> DataFrame:
    """One row per month with measured trips and each estimated mode, before any estimate."""
    months = models.measured_monthly_trips(ridership).select("date_month").distinct()
    out = months.select("date_month", F.explode(F.array(*[F.lit(m) for m in ESTIMATED_MODE_SHARES])).alias("mode"))
    return _sorted(out, "date_month", "mode")


def conditional_arithmetic(ridership: DataFrame) -> DataFrame:
    """Estimated trips per month and mode: the month's total times the mode's ratio (a double)."""
    totals = total_across(models.measured_monthly_trips(ridership), ["date_month"], "trips", "mode", "total")
    modes = F.explode(F.array(*[F.lit(m) for m in ESTIMATED_MODE_SHARES])).alias("mode")
    rows = totals.select("date_month", F.col("trips").alias("total"), modes)
    formula = None
    for mode, share in ESTIMATED_MODE_SHARES.items():
        value = F.col("total") * F.lit(float(share) / float(MEASURED_BASE_SHARE))
        formula = F.when(F.col("mode") == mode, value) if formula is None else formula.when(F.col("mode") == mode, value)
    return _sorted(rows.select("date_month", "mode", formula.alias("trips")), "date_month", "mode")


def monthly_count(persons: DataFrame) -> DataFrame:
    """Street casualties per crash month and mode: person rows with an id, not distinct."""
    return _sorted(models.street_casualties(persons), "date_month", "mode")


def union_all(transit_safety: DataFrame, persons: DataFrame) -> DataFrame:
    """Transit accident rates and street casualty counts in one table, duplicates kept."""
    out = models.transit_accident_rates(transit_safety).unionByName(models.street_casualties(persons))
    return _sorted(out, "date_month", "mode")


def left_join_month_mode(transit_safety: DataFrame, ridership: DataFrame) -> DataFrame:
    """Transit rates with the measured trips of their month and mode attached (NULL if none)."""
    rides = models.measured_monthly_trips(ridership)
    out = models.transit_accident_rates(transit_safety).join(rides, ["date_month", "mode"], "left")
    return _sorted(out, "date_month", "mode")


def truncate_month(persons: DataFrame) -> DataFrame:
    """Each crash date with the first day of its month, and its person rows."""
    out = (
        persons.where(F.col("CRASH_DATE").isNotNull())
        .groupBy("CRASH_DATE")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select("CRASH_DATE", month_start("CRASH_DATE").alias("date_month"), "rows")
    )
    return _sorted(out, "CRASH_DATE")


def join_facts(rides: DataFrame, injuries: DataFrame, felonies: DataFrame) -> DataFrame:
    """The ridership rows with injuries and felonies attached, unrounded and unfilled."""
    out = rides.join(injuries, ["date_month", "mode"], "left").join(felonies, ["date_month", "mode"], "left")
    return _sorted(out.select("date_month", "mode", "trips", "injuries", "felonies"), "date_month", "mode")


def fill_missing(joined: DataFrame) -> DataFrame:
    """Joined facts with missing injuries and felonies taken as zero."""
    return joined.select(
        "date_month",
        "mode",
        "trips",
        F.coalesce(F.col("injuries"), F.lit(0.0)).alias("injuries"),
        F.coalesce(F.col("felonies"), F.lit(0)).cast("long").alias("felonies"),
    )


def round_measures(injuries: DataFrame) -> DataFrame:
    """Monthly injuries rounded half away from zero to whole persons and to two places."""
    return injuries.select(
        "date_month",
        "mode",
        "injuries",
        round_half_away(F.col("injuries"), 0).alias("injuries_whole"),
        round_half_away(F.col("injuries"), 2).alias("injuries_2dp"),
    )


def incident_rates(filled: DataFrame) -> DataFrame:
    """Incidents (injuries plus felonies, rounded) per million rounded trips, to two places."""
    rounded = filled.withColumn("_inj", F.col("injuries")).withColumn("_fel", F.col("felonies")).withColumn(
        "trips", round_half_away(F.col("trips"), 0)
    )
    out = incident_rate(rounded, ["_inj", "_fel"], exposure="trips")
    return out.drop("_inj", "_fel")


def sort_month_mode(flagship: DataFrame) -> DataFrame:
    """The flagship rows ordered by month, then mode, NULLs last."""
    return _sorted(flagship, "date_month", "mode")


# -- jobs over a source folder ---------------------------------------------------------------


def _rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ridership_counts")


def run_project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return project_columns(_rides(spark, source_dir))


def run_filter_date_window(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_date_window(_rides(spark, source_dir))


def run_filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_values(_rides(spark, source_dir))


def run_recode_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return recode_category(read_table(spark, source_dir, "collision_persons"), read_table(spark, source_dir, "transit_safety"))


def run_monthly_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sum(_rides(spark, source_dir))


def run_total_across_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_across_modes(_rides(spark, source_dir))


def run_left_join_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return left_join_month(_rides(spark, source_dir))


def run_explode_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    return explode_modes(_rides(spark, source_dir))


def run_conditional_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    return conditional_arithmetic(_rides(spark, source_dir))


def run_monthly_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_count(read_table(spark, source_dir, "collision_persons"))


def run_union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_all(read_table(spark, source_dir, "transit_safety"), read_table(spark, source_dir, "collision_persons"))


def run_left_join_month_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return left_join_month_mode(read_table(spark, source_dir, "transit_safety"), _rides(spark, source_dir))


def run_truncate_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return truncate_month(read_table(spark, source_dir, "collision_persons"))


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_model_inputs(spark, source_dir)
    rides = models.settled(models.fct_ridership(raw["ridership_counts"]))
    injuries = models.fct_collisions(raw["transit_safety"], raw["collision_persons"], rides)
    return join_facts(rides, injuries, models.fct_felonies(raw["felony_counts"]))


def run_join_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _joined(spark, source_dir)


def run_fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_missing(_joined(spark, source_dir))


def run_round_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_model_inputs(spark, source_dir)
    rides = models.settled(models.fct_ridership(raw["ridership_counts"]))
    return round_measures(models.fct_collisions(raw["transit_safety"], raw["collision_persons"], rides))


def run_incident_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sorted(incident_rates(fill_missing(_joined(spark, source_dir))), "date_month", "mode")


def run_sort_month_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return sort_month_mode(models.safety_incidents_frame(spark, source_dir))


def run_filter_month_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship rows inside the default month range (the table's own month bounds)."""
    from transit_risk.plans.explore import filter_month_range

    return filter_month_range(models.safety_incidents_frame(spark, source_dir))


# -- statements of the results, in DuckDB SQL over the raw tables -----------------------------

_WINDOW = "\"Date\" >= DATE '2023-01-01' AND \"Date\" < DATE '2025-01-01'"
_MEASURED = f"""
SELECT CAST(date_trunc('month', "Date") AS DATE) AS date_month, Mode AS mode, CAST(sum("Count") AS DOUBLE) AS trips
FROM ridership_counts WHERE {_WINDOW} AND Mode IN ('Subway', 'Bus') GROUP BY 1, 2
"""

PROJECTED_RIDERSHIP_SQL = """
SELECT "Date" AS service_day, Mode AS mode_label, 'ridership_counts' AS source, * FROM ridership_counts
"""
WINDOWED_RIDERSHIP_SQL = f"SELECT * FROM ridership_counts WHERE {_WINDOW}"
MEASURED_MODE_ROWS_SQL = "SELECT * FROM ridership_counts WHERE Mode IN ('Subway', 'Bus')"
RECODED_LABELS_SQL = """
SELECT 'PERSON_TYPE' AS field, PERSON_TYPE AS label,
       CASE WHEN PERSON_TYPE = 'Occupant' THEN 'Car' WHEN PERSON_TYPE = 'Bicyclist' THEN 'Bike'
            WHEN PERSON_TYPE = 'Pedestrian' THEN 'Pedestrian' ELSE PERSON_TYPE END AS mode, count(*) AS rows
FROM collision_persons GROUP BY 2
UNION ALL
SELECT 'Metric', Metric,
       CASE WHEN Metric = 'Bus Customer Accidents per million customers' THEN 'Bus'
            WHEN Metric = 'Subway Customer Accidents' THEN 'Subway' END, count(*)
FROM transit_safety GROUP BY 2
"""
MEASURED_MONTHLY_SQL = _MEASURED
MEASURED_MONTH_TOTAL_SQL = f"""
WITH m AS ({_MEASURED}) SELECT date_month, 'Bus + Subway total' AS mode, sum(trips) AS trips FROM m GROUP BY 1
"""
MEASURED_WITH_TOTAL_SQL = f"""
WITH m AS ({_MEASURED}), t AS (SELECT date_month, sum(trips) AS month_total FROM m GROUP BY 1)
SELECT m.date_month, m.mode, m.trips, t.month_total FROM m LEFT JOIN t ON m.date_month = t.date_month
"""
EXPLODED_MODES_SQL = f"""
WITH m AS ({_MEASURED}) SELECT date_month, unnest(['Pedestrian', 'Car', 'Bike']) AS mode FROM (SELECT DISTINCT date_month FROM m)
"""
ESTIMATED_TRIPS_SQL = f"""
WITH m AS ({_MEASURED}), t AS (SELECT date_month, sum(trips) AS total FROM m GROUP BY 1),
e AS (SELECT date_month, total, unnest(['Pedestrian', 'Car', 'Bike']) AS mode FROM t)
SELECT date_month, mode,
       CASE WHEN mode = 'Pedestrian' THEN total * (45 / 17) WHEN mode = 'Car' THEN total * (34 / 17)
            WHEN mode = 'Bike' THEN total * (3 / 17) END AS trips
FROM e
"""
_STREET = """
SELECT CAST(date_trunc('month', CRASH_DATE) AS DATE) AS date_month,
       CASE PERSON_TYPE WHEN 'Occupant' THEN 'Car' WHEN 'Bicyclist' THEN 'Bike' ELSE PERSON_TYPE END AS mode,
       CAST(count(unique_id) AS DOUBLE) AS injuries
FROM collision_persons
WHERE CRASH_DATE >= DATE '2023-01-01' AND CRASH_DATE < DATE '2025-01-01'
  AND PERSON_INJURY IN ('Injured', 'Killed') AND PERSON_TYPE IN ('Occupant', 'Bicyclist', 'Pedestrian')
GROUP BY 1, 2
"""
_TRANSIT = """
SELECT * FROM (
    SELECT CASE
               WHEN regexp_matches(Month, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(Month, '%m/%d/%Y') AS DATE)
               WHEN regexp_matches(Month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(Month, '%Y-%m-%d') AS DATE)
           END AS date_month,
           CASE WHEN Metric = 'Bus Customer Accidents per million customers' THEN 'Bus'
                WHEN Metric = 'Subway Customer Accidents' THEN 'Subway' END AS mode,
           CAST(Value AS DOUBLE) AS injuries
    FROM transit_safety
    WHERE Metric IN ('Bus Customer Accidents per million customers', 'Subway Customer Accidents')
) WHERE date_month >= DATE '2023-01-01' AND date_month < DATE '2025-01-01'
"""
STREET_COUNTS_SQL = _STREET
RATES_AND_COUNTS_SQL = f"{_TRANSIT} UNION ALL {_STREET}"
RATES_WITH_TRIPS_SQL = f"""
WITH t AS ({_TRANSIT}), m AS ({_MEASURED})
SELECT t.date_month, t.mode, t.injuries, m.trips FROM t LEFT JOIN m ON t.date_month = m.date_month AND t.mode = m.mode
"""
CRASH_DAY_MONTHS_SQL = """
SELECT CRASH_DATE, CAST(date_trunc('month', CRASH_DATE) AS DATE) AS date_month, count(*) AS rows
FROM collision_persons WHERE CRASH_DATE IS NOT NULL GROUP BY 1
"""
JOINED_FACTS_SQL = """
SELECT r.date_month, r.mode, r.trips, c.injuries, f.felonies
FROM fct_ridership r
LEFT JOIN fct_collisions c ON r.date_month = c.date_month AND r.mode = c.mode
LEFT JOIN fct_felonies f ON r.date_month = f.date_month AND r.mode = f.mode
"""
FILLED_FACTS_SQL = f"""
SELECT date_month, mode, trips, coalesce(injuries, 0) AS injuries, CAST(coalesce(felonies, 0) AS BIGINT) AS felonies
FROM ({JOINED_FACTS_SQL})
"""
ROUNDED_INJURIES_SQL = """
SELECT date_month, mode, injuries, round(injuries, 0) AS injuries_whole, round(injuries, 2) AS injuries_2dp
FROM fct_collisions
"""
INCIDENT_RATES_SQL = f"""
SELECT date_month, mode, round(trips, 0) AS trips, injuries, felonies,
       round(injuries + felonies, 0) AS safety_incidents,
       round(round(injuries + felonies, 0) * 1000000 / NULLIF(round(trips, 0), 0), 2) AS safety_incidents_per_million_trips
FROM ({FILLED_FACTS_SQL})
"""
SORTED_FLAGSHIP_SQL = "SELECT * FROM fct_safety_incidents ORDER BY date_month, mode"
DEFAULT_RANGE_FLAGSHIP_SQL = "SELECT * FROM fct_safety_incidents WHERE date_month IS NOT NULL"
