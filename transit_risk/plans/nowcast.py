"""Expected final street casualties of recent months, for which reports are still arriving.

Crashes reach the records weeks to months late. How much a month's count still grows can be read
from earlier months: the *development factor* of delay ``d`` is the growth from ``d`` to
``d + 1`` months after the crash, over all months old enough to know both. A recent month's
count times the factors of the delays it has yet to pass is its expected final count (the
chain-ladder method of loss reserving).

Person rows are reduced to one row per person, and then to one count per mode, month and
delay. All that follows works on that triangle, which the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_risk.functions.dates import month_start, months_between_starts
from transit_risk.functions.labels import STREET_PERSON_MODES, is_street_casualty, street_mode
from transit_risk.sources.tables import read_table

FIRST_MONTH, LAST_MONTH = dt.date(2022, 7, 1), dt.date(2025, 1, 1)


def report_triangle(persons: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Street casualties per mode and crash month that were known ``delay`` months after it.

    One row for each mode, month from ``first`` to ``last`` and delay up to ``last``: ``mode,
    date_month, delay, reported``. A person counts once, from the first report on; one reported before
    the crash month counts from delay 0.
    """
    street = persons.where(is_street_casualty() & F.col("unique_id").isNotNull() & F.col("reported_at").isNotNull())
    street = street.where((F.col("CRASH_DATE") >= F.lit(first)) & (F.col("CRASH_DATE") < F.add_months(F.lit(last), 1)))
    first_reports = street.groupBy(street_mode().alias("mode"), month_start("CRASH_DATE").alias("date_month"), "unique_id").agg(
        F.min("reported_at").alias("reported_at")
    )
    delay = F.greatest(months_between_starts(F.to_date("reported_at"), "date_month"), F.lit(0))
    counts = first_reports.groupBy("mode", "date_month", delay.alias("delay")).agg(F.count("*").alias("new"))

    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("date_month")
    grid = persons.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, STREET_PERSON_MODES.values()))).alias("mode"))
    grid = grid.select("mode", months)
    grid = grid.select("mode", "date_month", F.explode(F.sequence(F.lit(0), months_between_starts(F.lit(last), "date_month"))).alias("delay"))
    so_far = Window.partitionBy("mode", "date_month").orderBy("delay")
    known = F.sum(F.coalesce("new", F.lit(0))).over(so_far)
    return grid.join(counts, ["mode", "date_month", "delay"], "left").select("mode", "date_month", "delay", known.alias("reported"))


def development_factors(triangle: DataFrame) -> DataFrame:
    """Growth of the known casualties from each delay to the next: ``mode, delay, growth``; 1 where nothing was known."""
    month = Window.partitionBy("mode", "date_month").orderBy("delay")
    pairs = triangle.withColumn("later", F.lead("reported").over(month)).where(F.col("later").isNotNull())
    growth = F.when(F.sum("reported") > 0, F.sum("later") / F.sum("reported")).otherwise(1.0)
    return pairs.groupBy("mode", "delay").agg(growth.alias("growth"))


def injury_nowcast(persons: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Per month and mode: casualties ``reported`` by the end of ``last``, the ``factor`` they are still to grow by, and ``expected``."""
    triangle = report_triangle(persons, first, last).checkpoint()
    steps = development_factors(triangle).groupBy("mode").agg(F.array_sort(F.collect_list(F.struct("delay", "growth"))).alias("steps"))
    latest = triangle.where(F.col("delay") == months_between_starts(F.lit(last), "date_month"))
    ahead = F.filter(F.coalesce("steps", F.array()), lambda s: s.delay >= F.col("delay"))
    factor = F.aggregate(ahead, F.lit(1.0), lambda product, s: product * s.growth)
    return (
        latest.join(steps, "mode", "left")
        .select("date_month", "mode", "reported", factor.alias("factor"))
        .withColumn("expected", F.col("reported") * F.col("factor"))
        .orderBy("date_month", "mode")
    )


def run_injury_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected final street casualties per month and mode, from July 2022 to January 2025."""
    return injury_nowcast(read_table(spark, source_dir, "collision_persons"))
