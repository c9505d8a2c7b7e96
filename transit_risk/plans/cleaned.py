"""The monthly risk table from cleaned feeds, next to the one from the feeds as delivered.

The models count rows as delivered: superseded versions and repeats count again, and a label in
another spelling is left out. Here each feed is cleaned first, so the difference between the two
rates shows what that costs in each month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.functions.dates import parse_month_text
from transit_risk.functions.labels import CASUALTY_INJURIES, CITY_TRANSIT_AGENCY, MEASURED_MODES, STREET_PERSON_MODES, TRANSIT_ACCIDENT_METRICS, recode
from transit_risk.plans.collisions import LATEST_PERSONS_SQL, collision_persons_latest
from transit_risk.plans.model_sql import over_models
from transit_risk.plans.models import safety_incidents_of
from transit_risk.plans.ridership import LATEST_RIDERSHIP_SQL, ridership_latest_counts
from transit_risk.plans.risk import COMBINED_ROWS_SQL, combined_rows
from transit_risk.sources.tables import read_model_inputs

PLAUSIBLE_MAX = 1_000_000


def known_label(column: str, labels: Iterable[str]) -> Column:
    """``column`` without outer spaces; one of ``labels`` in another case becomes that label."""
    text = F.trim(column)
    return recode(F.lower(text), {label.lower(): label for label in labels}, otherwise=text)


def _distinct_months(feed: DataFrame) -> DataFrame:
    """Each row of a monthly feed once; months compare by date, text without regard to case and outer spaces."""
    text = [f.name for f in feed.schema if isinstance(f.dataType, T.StringType) and f.name != "Month"]
    month = parse_month_text(F.trim("Month")).cast("string")
    return feed.withColumns({"Month": month, **{c: F.lower(F.trim(c)) for c in text}}).distinct()


def cleaned_feeds(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four feeds of the models, cleaned.

    Ridership and person rows are reduced to their latest versions, as the text is stored; then
    ridership rows with an implausible count are set aside, and no earlier version takes their place.
    """
    rides = ridership_latest_counts(raw["ridership_counts"])
    implausible = (F.col("Count") < 0) | (F.col("Count") > PLAUSIBLE_MAX)
    persons = collision_persons_latest(raw["collision_persons"])
    injury, person = known_label("PERSON_INJURY", CASUALTY_INJURIES), known_label("PERSON_TYPE", STREET_PERSON_MODES)
    return {
        "ridership_counts": rides.where(~F.coalesce(implausible, F.lit(False))).withColumn("Mode", known_label("Mode", MEASURED_MODES)),
        "collision_persons": persons.withColumns({"PERSON_INJURY": injury, "PERSON_TYPE": person}),
        "felony_counts": _distinct_months(raw["felony_counts"]).withColumn("Agency", known_label("Agency", [CITY_TRANSIT_AGENCY])),
        "transit_safety": _distinct_months(raw["transit_safety"]).withColumn("Metric", known_label("Metric", TRANSIT_ACCIDENT_METRICS)),
    }


def clean_safety_incidents(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per month and mode from the cleaned feeds, with the rate of the feeds as delivered as ``delivered_rate``."""
    delivered = combined_rows(safety_incidents_of(raw)).select("date_month", "mode", F.col("rate").alias("delivered_rate"))
    cleaned = combined_rows(safety_incidents_of(cleaned_feeds(raw)))
    return cleaned.join(delivered, ["date_month", "mode"], "left").orderBy("date_month", "mode")


def run_clean_safety_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_safety_incidents(read_model_inputs(spark, source_dir))


def _label_sql(column: str, labels: Iterable[str]) -> str:
    cases = " ".join(f"WHEN lower('{label}') THEN '{label}'" for label in labels)
    return f"CASE lower(trim({column})) {cases} ELSE trim({column}) END AS {column}"


_MONTH_SQL = """CAST(CASE WHEN regexp_full_match(trim(Month), '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(trim(Month), '%m/%d/%Y')
  WHEN regexp_full_match(trim(Month), '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(trim(Month), '%Y-%m-%d') END AS DATE)::VARCHAR AS Month"""

CLEAN_SAFETY_INCIDENTS_SQL = f"""
WITH latest_rides AS ({LATEST_RIDERSHIP_SQL}),
latest_persons AS ({LATEST_PERSONS_SQL}),
felony_rows AS (
  SELECT DISTINCT {_MONTH_SQL}, lower(trim(Agency)) AS Agency, lower(trim(Police_Force)) AS Police_Force,
         lower(trim(Felony_Type)) AS Felony_Type, Felony_Count FROM felony_counts),
safety_rows AS (
  SELECT DISTINCT {_MONTH_SQL}, lower(trim(Agency)) AS Agency, lower(trim(Metric)) AS Metric, Value,
         lower(trim(Unit)) AS Unit, Published FROM transit_safety),
delivered AS ({over_models(COMBINED_ROWS_SQL)}),
cleaned AS (
  WITH ridership_counts AS (
    SELECT * REPLACE ({_label_sql("Mode", MEASURED_MODES)}) FROM latest_rides
    WHERE Count IS NULL OR Count BETWEEN 0 AND {PLAUSIBLE_MAX}),
  collision_persons AS (
    SELECT * REPLACE ({_label_sql("PERSON_TYPE", STREET_PERSON_MODES)}, {_label_sql("PERSON_INJURY", CASUALTY_INJURIES)}) FROM latest_persons),
  felony_counts AS (SELECT * REPLACE ({_label_sql("Agency", [CITY_TRANSIT_AGENCY])}) FROM felony_rows),
  transit_safety AS (SELECT * REPLACE ({_label_sql("Metric", TRANSIT_ACCIDENT_METRICS)}) FROM safety_rows)
  SELECT * FROM ({over_models(COMBINED_ROWS_SQL)}))
SELECT date_month, mode, c.trips, c.injuries, c.felonies, c.safety_incidents, c.rate, d.rate AS delivered_rate
FROM cleaned c LEFT JOIN delivered d USING (date_month, mode) ORDER BY 1, 2
"""
