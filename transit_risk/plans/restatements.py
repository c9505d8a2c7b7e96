"""Which published monthly figures have changed since, through rows that arrived or were revised later.

The models are built twice: from the rows published before a given moment, and from all rows.
Comparing both shows readers of an earlier report what has moved under them, and by how much.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.plans.model_sql import over_models
from transit_risk.plans.models import safety_incidents_of
from transit_risk.plans.risk import COMBINED_ROWS_SQL, combined_rows
from transit_risk.sources.tables import read_model_inputs

#: When each feed's rows were published. Felony counts carry no such time and are taken as they are.
PUBLISHED = {"ridership_counts": "as_of", "collision_persons": "reported_at", "transit_safety": "Published"}
REPORTED_AT = dt.datetime(2024, 10, 1)

_COMPARED = ("trips", "injuries", "felonies", "safety_incidents", "rate")
_SHOWN = ("trips", "injuries", "felonies", "rate")


def published_before(raw: dict[str, DataFrame], moment: dt.datetime) -> dict[str, DataFrame]:
    """The feeds as they stood just before ``moment``; the filter reaches the scans."""
    until = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    return {name: df.where(F.col(PUBLISHED[name]) < until) if name in PUBLISHED else df for name, df in raw.items()}


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months and modes whose combined rows differ, ``added`` or ``changed``, with the figures of both times.

    NULL equals NULL. Both sides hold one row per month and mode. Rows are only ever added to the
    feeds, so none can disappear.
    """
    old = before.select("date_month", "mode", F.struct(*_COMPARED).alias("old"))
    new = after.select("date_month", "mode", F.struct(*_COMPARED).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    figures = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in _SHOWN for side, name in (("old", "before"), ("new", "after"))]
    joined = new.join(old, ["date_month", "mode"], "left").withColumn("change", change)
    return joined.where(F.col("change").isNotNull()).select("date_month", "mode", "change", *figures).orderBy("date_month", "mode")


def model_restatements(raw: dict[str, DataFrame], moment: dt.datetime = REPORTED_AT) -> DataFrame:
    """What has changed in the monthly risk figures since ``moment``."""
    before = combined_rows(safety_incidents_of(published_before(raw, moment)))
    return restated_figures(before, combined_rows(safety_incidents_of(raw)))


def run_model_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly risk figures that have changed since the start of October 2024."""
    return model_restatements(read_model_inputs(spark, source_dir))


def _as_of_sql(moment: str | None) -> str:
    feeds = ",\n".join(f"{t} AS (SELECT * FROM main.{t} WHERE {c} < TIMESTAMP '{moment}')" for t, c in PUBLISHED.items())
    return (f"WITH {feeds}\n" if moment else "") + f"SELECT * FROM ({over_models(COMBINED_ROWS_SQL)})"


# Months and modes whose figures differ between a build from earlier rows and one from all rows.
RESTATED_FIGURES_SQL = f"""
WITH o AS ({_as_of_sql("2024-10-01 00:00:00")}), n AS ({_as_of_sql(None)})
SELECT n.date_month, n.mode, CASE WHEN o.mode IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.trips AS trips_before, n.trips AS trips_after, o.injuries AS injuries_before, n.injuries AS injuries_after,
       o.felonies AS felonies_before, n.felonies AS felonies_after, o.rate AS rate_before, n.rate AS rate_after
FROM n LEFT JOIN o ON n.date_month = o.date_month AND n.mode = o.mode
WHERE o.mode IS NULL OR (n.trips, n.injuries, n.felonies, n.safety_incidents, n.rate)
      IS DISTINCT FROM (o.trips, o.injuries, o.felonies, o.safety_incidents, o.rate)
ORDER BY 1, 2
"""
