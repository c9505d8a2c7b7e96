"""Collision reports: crashes, persons and street casualties by month, hour, weekday, age and cause.

"Street rows" are the casualties the monthly model counts: injured or killed occupants
(Car), bicyclists (Bike) and pedestrians with a crash date in the window. Counts are of
person rows with an id, so repeats and corrections count again, as in the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.dates import DEFAULT_END, DEFAULT_START, in_window, month_start
from transit_risk.functions.labels import is_street_casualty, street_mode
from transit_risk.functions.numbers import per_million, round_half_away
from transit_risk.operators.latest import COLLISION_KEY, COLLISION_ORDER, latest_by_key
from transit_risk.plans.models import fct_ridership
from transit_risk.sources.tables import read_table
from transit_risk.sources.warehouse import Warehouse

# Age bands of the casualty report, as (label, lowest age, highest age); other ages are unknown.
AGE_BANDS = (("0-17", 0, 17), ("18-29", 18, 29), ("30-44", 30, 44), ("45-64", 45, 64), ("65+", 65, 120))

_TIME = r"^([0-9]{1,2}):([0-9]{2})\z"


def _sorted(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def street_rows(
    persons: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Street casualties in the window, with their travel ``mode``."""
    return persons.where(in_window("CRASH_DATE", start, end) & is_street_casualty()).withColumn(
        "mode", street_mode()
    )


def _persons(c: Column | None = None) -> Column:
    """Person rows with an id, optionally only those meeting ``c``."""
    cond = F.col("unique_id").isNotNull() if c is None else (F.col("unique_id").isNotNull() & c)
    return F.count(F.when(cond, 1)).cast("long")


def crashes_per_month(persons: DataFrame) -> DataFrame:
    """Per crash month: distinct crashes, distinct persons and all person rows.

    The two distinct counts run as separate aggregates over scans that read only their
    columns, joined on the month (a few dozen rows), rather than one aggregate that copies
    every row once per distinct column.
    """
    dated = persons.where(F.col("CRASH_DATE").isNotNull())
    month = month_start("CRASH_DATE").alias("date_month")
    crashes = dated.groupBy(month).agg(F.countDistinct("collision_id").cast("long").alias("crashes"))
    people = dated.groupBy(month).agg(
        F.countDistinct("unique_id").cast("long").alias("persons"), F.count(F.lit(1)).cast("long").alias("rows")
    )
    out = crashes.join(people, "date_month", "inner").select("date_month", "crashes", "persons", "rows")
    return _sorted(out, "date_month")


def crash_party_injuries(
    persons: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Who is hurt when which road users collide.

    ``persons`` holds one row per person. The ``parties`` of a crash are the modes of its
    persons, such as ``Bike+Car``. Persons are counted per crash and mode first, so a crash is
    put together from at most one row per mode.
    """
    mode = F.coalesce(street_mode(), F.lit("Other"))
    counts = (
        persons.where(in_window("CRASH_DATE", start, end))
        .groupBy("collision_id", mode.alias("mode"))
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count_if(F.col("PERSON_INJURY") == "Injured").alias("injured"),
            F.count_if(F.col("PERSON_INJURY") == "Killed").alias("killed"),
        )
    )
    crashes = counts.groupBy("collision_id").agg(
        F.sort_array(F.collect_list(F.struct("mode", "persons", "injured", "killed"))).alias("modes")
    )
    out = (
        crashes.select(F.array_join("modes.mode", "+").alias("parties"), F.inline("modes"))
        .groupBy("parties", "mode")
        .agg(F.count(F.lit(1)).alias("crashes"), *[F.sum(c).alias(c) for c in ("persons", "injured", "killed")])
    )
    return _sorted(out, "parties", "mode")


def persons_per_crash_distribution(persons: DataFrame) -> DataFrame:
    """How many crashes have 0, 1, 2, ... distinct persons with an id."""
    per_crash = persons.groupBy("collision_id").agg(F.countDistinct("unique_id").cast("long").alias("persons"))
    out = per_crash.groupBy("persons").agg(F.count(F.lit(1)).cast("long").alias("crashes"))
    return _sorted(out, "persons")


def crash_hour(c: str | Column = "CRASH_TIME") -> Column:
    """Hour of ``H:MM`` or ``HH:MM`` text with hours 0-23 and minutes 0-59; NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    h = F.regexp_extract(c, _TIME, 1)
    m = F.regexp_extract(c, _TIME, 2)
    ok = c.rlike(_TIME)
    hour = F.when(ok, h.cast("int"))
    return F.when(ok & (hour <= 23) & (m.cast("int") <= 59), hour)


def injuries_by_hour_of_day(persons: DataFrame) -> DataFrame:
    """Street casualties per hour of the day and mode."""
    rows = street_rows(persons).withColumn("hour", crash_hour())
    out = rows.where(F.col("hour").isNotNull()).groupBy("hour", "mode").agg(_persons().alias("injuries"))
    return _sorted(out.select(F.col("hour").cast("int"), "mode", "injuries"), "hour", "mode")


def iso_weekday(c: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    c = F.col(c) if isinstance(c, str) else c
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


def injuries_by_weekday(
    persons: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Street casualties per weekday and mode, in total and per calendar day of that weekday.

    The number of each weekday in the window is counted from a calendar that Spark generates
    with ``sequence``; it has one row per day of the window.
    """
    rows = street_rows(persons, start, end)
    agg = rows.groupBy(iso_weekday("CRASH_DATE").alias("weekday"), "mode").agg(_persons().alias("injuries"))
    days = (
        persons.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))).alias("d"))
        .groupBy(iso_weekday("d").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    out = agg.join(days, "weekday", "left").select(
        "weekday", "mode", "injuries", (F.col("injuries") / F.col("_days")).alias("per_day")
    )
    return _sorted(out, "weekday", "mode")


def age_band(c: str | Column = "PERSON_AGE") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def age_band_injuries(persons: DataFrame) -> DataFrame:
    """Street casualties and deaths by mode and age band."""
    out = (
        street_rows(persons)
        .groupBy("mode", age_band().alias("band"))
        .agg(_persons().alias("injuries"), _persons(F.col("PERSON_INJURY") == "Killed").alias("killed"))
    )
    return _sorted(out, "mode", "band")


def injuries_by_factor(persons: DataFrame) -> DataFrame:
    """Street casualties and deaths per main contributing factor and mode."""
    out = (
        street_rows(persons)
        .groupBy(F.col("CONTRIBUTING_FACTOR_1").alias("factor"), "mode")
        .agg(_persons().alias("injuries"), _persons(F.col("PERSON_INJURY") == "Killed").alias("killed"))
    )
    return _sorted(out, "factor", "mode")


def injuries_by_severity(persons: DataFrame) -> DataFrame:
    """Monthly street casualties per mode, split into injured and killed."""
    out = (
        street_rows(persons)
        .groupBy(month_start("CRASH_DATE").alias("date_month"), "mode")
        .agg(
            _persons(F.col("PERSON_INJURY") == "Injured").alias("injured"),
            _persons(F.col("PERSON_INJURY") == "Killed").alias("killed"),
        )
    )
    return _sorted(out, "date_month", "mode")


def fatality_rate_per_million(ridership_table: DataFrame, severity: DataFrame) -> DataFrame:
    """Persons killed per million trips by month for Car, Bike and Pedestrian travel."""
    street_trips = ridership_table.where(F.col("mode").isin("Car", "Bike", "Pedestrian"))
    joined = street_trips.join(severity.select("date_month", "mode", "killed"), ["date_month", "mode"], "left")
    trips = round_half_away(F.col("trips"), 0)
    out = joined.select(
        "date_month",
        "mode",
        trips.alias("trips"),
        F.coalesce(F.col("killed"), F.lit(0)).cast("long").alias("killed"),
    )
    out = out.withColumn("killed_per_million_trips", round_half_away(per_million("killed", "trips"), 2))
    return _sorted(out, "date_month", "mode")


def monthly_persons_by_type(
    persons: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly person rows with an id and all rows, per person type and injury label as given."""
    out = (
        persons.where(in_window("CRASH_DATE", start, end))
        .groupBy(
            month_start("CRASH_DATE").alias("date_month"),
            F.col("PERSON_TYPE").alias("person_type"),
            F.col("PERSON_INJURY").alias("person_injury"),
        )
        .agg(_persons().alias("persons"), F.count(F.lit(1)).cast("long").alias("rows"))
    )
    return _sorted(out, "date_month", "person_type", "person_injury")


def late_report_summary(persons: DataFrame, late_days: int = 30) -> DataFrame:
    """Per crash month: rows, rows reported ``late_days`` or more days late, and the longest lag."""
    lag = F.datediff(F.to_date("reported_at"), F.col("CRASH_DATE"))
    out = (
        persons.where(F.col("CRASH_DATE").isNotNull())
        .groupBy(month_start("CRASH_DATE").alias("date_month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count(F.when(lag >= late_days, 1)).cast("long").alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )
    return _sorted(out, "date_month")


def collision_persons_latest(persons: DataFrame) -> DataFrame:
    """The current person table: each person row with an id once, in its latest corrected version.

    The latest report wins; among reports at the same time the largest injury label, then
    the latest crash date, then the largest value of each remaining column in table order
    (NULL lowest), so the choice is the same on every run. Rows without an id cannot be
    placed and are left out (see :func:`quarantine_missing_ids`).
    """
    with_id = persons.where(F.col("unique_id").isNotNull())
    return latest_by_key(with_id, list(COLLISION_KEY), COLLISION_ORDER).select(*persons.columns)


def quarantine_missing_ids(persons: DataFrame) -> DataFrame:
    """The person rows that have no id, with the reason they were set aside."""
    return persons.where(F.col("unique_id").isNull()).withColumn("rule", F.lit("id_null"))


def approx_distinct_crashes_monthly(persons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct crashes per crash month with HyperLogLog++ (relative error ``rsd``).

    Each task keeps a fixed-size sketch per month, so the shuffle is one sketch per month and
    input partition, whatever the number of persons or crashes.
    """
    out = (
        persons.where(F.col("CRASH_DATE").isNotNull())
        .groupBy(month_start("CRASH_DATE").alias("date_month"))
        .agg(F.approx_count_distinct("collision_id", rsd).cast("double").alias("crashes_estimate"))
    )
    return _sorted(out, "date_month")


def approx_age_quantiles(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the age of street casualties per mode (ages 0 to 120 only).

    ``percentile_approx`` keeps a bounded quantile summary per mode; its rank error is at
    most ``1 / accuracy`` of the rows.
    """
    ages = street_rows(persons).where(F.col("PERSON_AGE").between(0, 120))
    q = F.percentile_approx(F.col("PERSON_AGE"), [0.25, 0.5, 0.75], accuracy)
    out = ages.groupBy("mode").agg(q.alias("_q")).select(
        "mode",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
    )
    return _sorted(out, "mode")


def top_factors(persons: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Main crash causes with at least ``min_share`` of all street casualties.

    Contributing factors are a short list of labels, so an exact grouped count (combined on
    the map side) costs no more than a sketch would, and the shares it reports are exact.
    """
    rows = street_rows(persons)
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(F.col("CONTRIBUTING_FACTOR_1").alias("factor")).agg(F.count(F.lit(1)).alias("_n"))
    out = counts.select("factor", (F.col("_n") / total).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share
    )
    return out.orderBy(F.desc("share_estimate"), F.asc_nulls_last("factor"))


# -- jobs over a source folder ---------------------------------------------------------------


def _persons_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "collision_persons")


def run_crashes_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_per_month(_persons_table(spark, source_dir))


def run_persons_per_crash_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return persons_per_crash_distribution(_persons_table(spark, source_dir))


def run_injuries_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return injuries_by_hour_of_day(_persons_table(spark, source_dir))


def run_injuries_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return injuries_by_weekday(_persons_table(spark, source_dir))


def run_age_band_injuries(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_band_injuries(_persons_table(spark, source_dir))


def run_injuries_by_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return injuries_by_factor(_persons_table(spark, source_dir))


def run_injuries_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return injuries_by_severity(_persons_table(spark, source_dir))


def run_fatality_rate_per_million(spark: SparkSession, source_dir: str) -> DataFrame:
    rides = fct_ridership(read_table(spark, source_dir, "ridership_counts"))
    return fatality_rate_per_million(rides, injuries_by_severity(_persons_table(spark, source_dir)))


def run_monthly_persons_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_persons_by_type(_persons_table(spark, source_dir))


def run_late_report_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_report_summary(_persons_table(spark, source_dir))


def run_approx_distinct_crashes_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_crashes_monthly(_persons_table(spark, source_dir))


def run_approx_age_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_age_quantiles(_persons_table(spark, source_dir))


def run_approx_top_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_factors(_persons_table(spark, source_dir))


def run_crash_party_injuries(spark: SparkSession, source_dir: str) -> DataFrame:
    return crash_party_injuries(collision_persons_latest(_persons_table(spark, source_dir)))


def run_collision_persons_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current person table (and the rows without id, set aside) and return it."""
    persons = _persons_table(spark, source_dir)
    wh = Warehouse.for_job(spark, "collision_persons_latest", source_dir)
    wh.replace(quarantine_missing_ids(persons), "raw", "collision_persons_quarantine")
    return wh.replace(collision_persons_latest(persons), "analytics", "collision_persons_current")


# -- statements of the results, in DuckDB SQL over the raw tables -----------------------------

_STREET = (
    "CRASH_DATE >= DATE '2023-01-01' AND CRASH_DATE < DATE '2025-01-01' "
    "AND PERSON_INJURY IN ('Injured', 'Killed') AND PERSON_TYPE IN ('Occupant', 'Bicyclist', 'Pedestrian')"
)
_MODE = "CASE PERSON_TYPE WHEN 'Occupant' THEN 'Car' WHEN 'Bicyclist' THEN 'Bike' ELSE PERSON_TYPE END"
_MONTH = "CAST(date_trunc('month', CRASH_DATE) AS DATE)"

CRASHES_PER_MONTH_SQL = f"""
SELECT {_MONTH} AS date_month, count(DISTINCT collision_id) AS crashes,
       count(DISTINCT unique_id) AS persons, count(*) AS rows
FROM collision_persons WHERE CRASH_DATE IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PERSONS_PER_CRASH_SQL = """
WITH c AS (SELECT collision_id, count(DISTINCT unique_id) AS persons FROM collision_persons GROUP BY 1)
SELECT persons, count(*) AS crashes FROM c GROUP BY 1 ORDER BY 1
"""

INJURIES_BY_HOUR_SQL = f"""
WITH s AS (
    SELECT {_MODE} AS mode, unique_id,
           TRY_CAST(regexp_extract(CRASH_TIME, '^([0-9]{{1,2}}):([0-9]{{2}})$', 1) AS INTEGER) AS h,
           TRY_CAST(regexp_extract(CRASH_TIME, '^([0-9]{{1,2}}):([0-9]{{2}})$', 2) AS INTEGER) AS m
    FROM collision_persons WHERE {_STREET}
)
SELECT h AS hour, mode, count(unique_id) AS injuries FROM s
WHERE h IS NOT NULL AND h <= 23 AND m <= 59 GROUP BY 1, 2 ORDER BY 1, 2
"""

INJURIES_BY_WEEKDAY_SQL = f"""
WITH s AS (SELECT isodow(CRASH_DATE) AS weekday, {_MODE} AS mode, unique_id FROM collision_persons WHERE {_STREET}),
d AS (SELECT isodow(d) AS weekday, count(*) AS days
      FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d) GROUP BY 1)
SELECT CAST(s.weekday AS INTEGER) AS weekday, mode, count(unique_id) AS injuries,
       count(unique_id) / max(d.days) AS per_day
FROM s JOIN d ON s.weekday = d.weekday GROUP BY 1, 2 ORDER BY 1, 2
"""

AGE_BAND_INJURIES_SQL = f"""
SELECT {_MODE} AS mode,
       CASE WHEN PERSON_AGE BETWEEN 0 AND 17 THEN '0-17' WHEN PERSON_AGE BETWEEN 18 AND 29 THEN '18-29'
            WHEN PERSON_AGE BETWEEN 30 AND 44 THEN '30-44' WHEN PERSON_AGE BETWEEN 45 AND 64 THEN '45-64'
            WHEN PERSON_AGE BETWEEN 65 AND 120 THEN '65+' ELSE 'unknown' END AS band,
       count(unique_id) AS injuries, count(unique_id) FILTER (WHERE PERSON_INJURY = 'Killed') AS killed
FROM collision_persons WHERE {_STREET} GROUP BY 1, 2 ORDER BY 1, 2
"""

INJURIES_BY_FACTOR_SQL = f"""
SELECT CONTRIBUTING_FACTOR_1 AS factor, {_MODE} AS mode, count(unique_id) AS injuries,
       count(unique_id) FILTER (WHERE PERSON_INJURY = 'Killed') AS killed
FROM collision_persons WHERE {_STREET} GROUP BY 1, 2 ORDER BY 1, 2
"""

INJURIES_BY_SEVERITY_SQL = f"""
SELECT {_MONTH} AS date_month, {_MODE} AS mode,
       count(unique_id) FILTER (WHERE PERSON_INJURY = 'Injured') AS injured,
       count(unique_id) FILTER (WHERE PERSON_INJURY = 'Killed') AS killed
FROM collision_persons WHERE {_STREET} GROUP BY 1, 2 ORDER BY 1, 2
"""

PERSONS_BY_TYPE_SQL = f"""
SELECT {_MONTH} AS date_month, PERSON_TYPE AS person_type, PERSON_INJURY AS person_injury,
       count(unique_id) AS persons, count(*) AS rows
FROM collision_persons WHERE CRASH_DATE >= DATE '2023-01-01' AND CRASH_DATE < DATE '2025-01-01'
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

LATE_REPORTS_SQL = f"""
SELECT {_MONTH} AS date_month, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', CRASH_DATE, CAST(reported_at AS DATE)) >= 30) AS late_rows,
       CAST(max(date_diff('day', CRASH_DATE, CAST(reported_at AS DATE))) AS INTEGER) AS max_lag_days
FROM collision_persons WHERE CRASH_DATE IS NOT NULL GROUP BY 1 ORDER BY 1
"""

LATEST_PERSONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unique_id
        ORDER BY reported_at DESC, PERSON_INJURY DESC NULLS LAST, CRASH_DATE DESC NULLS LAST,
                 collision_id DESC NULLS LAST, CRASH_TIME DESC NULLS LAST, PERSON_ID DESC NULLS LAST,
                 PERSON_TYPE DESC NULLS LAST, VEHICLE_ID DESC NULLS LAST, PERSON_AGE DESC NULLS LAST,
                 PERSON_SEX DESC NULLS LAST, BODILY_INJURY DESC NULLS LAST, SAFETY_EQUIPMENT DESC NULLS LAST,
                 CONTRIBUTING_FACTOR_1 DESC NULLS LAST, COMPLAINT DESC NULLS LAST) AS rn
    FROM collision_persons WHERE unique_id IS NOT NULL
) WHERE rn = 1
"""


CRASH_PARTY_INJURIES_SQL = f"""
WITH p AS (
    SELECT collision_id, PERSON_INJURY,
           CASE PERSON_TYPE WHEN 'Occupant' THEN 'Car' WHEN 'Bicyclist' THEN 'Bike'
                            WHEN 'Pedestrian' THEN 'Pedestrian' ELSE 'Other' END AS mode
    FROM ({LATEST_PERSONS_SQL}) WHERE CRASH_DATE >= DATE '2023-01-01' AND CRASH_DATE < DATE '2025-01-01'
), c AS (
    SELECT collision_id, string_agg(DISTINCT mode, '+' ORDER BY mode) AS parties FROM p GROUP BY 1
)
SELECT c.parties, p.mode, count(DISTINCT coalesce(p.collision_id, -1)) AS crashes, count(*) AS persons,
       count(*) FILTER (PERSON_INJURY = 'Injured') AS injured, count(*) FILTER (PERSON_INJURY = 'Killed') AS killed
FROM p JOIN c ON p.collision_id IS NOT DISTINCT FROM c.collision_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def fatality_rate_sql(monthly_trips_sql: str) -> str:
    """Killed per million trips, over the monthly trips statement given."""
    return f"""
WITH r AS ({monthly_trips_sql}), s AS ({INJURIES_BY_SEVERITY_SQL})
SELECT r.date_month, r.mode, round(r.trips, 0) AS trips, CAST(coalesce(s.killed, 0) AS BIGINT) AS killed,
       round(coalesce(s.killed, 0) * 1000000 / NULLIF(round(r.trips, 0), 0), 2) AS killed_per_million_trips
FROM r LEFT JOIN s ON r.date_month = s.date_month AND r.mode = s.mode
WHERE r.mode IN ('Car', 'Bike', 'Pedestrian') ORDER BY 1, 2
"""
