"""The four monthly fact tables and the build that stores them.

``fct_felonies``, ``fct_ridership`` and ``fct_collisions`` reduce the raw feeds to one row
per month and travel mode; ``fct_safety_incidents`` joins them into trips, injuries,
felonies, total incidents and incidents per million trips. Each model is a pure
``DataFrame -> DataFrame`` function; ``build_models`` stores them in dependency order, each
later model reading the stored earlier ones.

Plan shape: every raw scan carries its filters (date window on the plain date column, mode,
agency and label lists) into the Parquet reader, and the first aggregation is partial on the
map side, so the only large shuffle moves one row per month and mode per input partition.
Everything after that works on at most a few hundred rows; the joins between fact tables
are broadcast by Spark's own size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.functions.dates import (
    DEFAULT_END,
    DEFAULT_START,
    in_window,
    month_start,
    parse_month_text,
)
from transit_risk.functions.labels import (
    CITY_TRANSIT_AGENCY,
    ESTIMATED_MODE_SHARES,
    FELONY_MODE,
    MEASURED_BASE_SHARE,
    MEASURED_MODES,
    TRANSIT_ACCIDENT_METRICS,
    is_street_casualty,
    recode,
    street_mode,
)
from transit_risk.functions.numbers import round_half_away
from transit_risk.operators.periods import carry_forward_period
from transit_risk.operators.rates import incident_rate, rate_to_count
from transit_risk.operators.shares import estimate_by_share
from transit_risk.sources.tables import read_model_inputs
from transit_risk.sources.warehouse import Warehouse, shared_folder

# The transit metrics are not published for December 2024; November's counts stand in.
CARRY_SOURCE_MONTH = dt.date(2024, 11, 1)
CARRY_TARGET_MONTH = dt.date(2024, 12, 1)

MODEL_ORDER = ("fct_felonies", "fct_ridership", "fct_collisions", "fct_safety_incidents")


def _sorted(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def fct_felonies(
    felony_counts: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly felonies of city transit, labelled Subway.

    Keeps rows of agency ``NYCT`` (exact text) whose month text reads as a date in the
    window, and sums ``Felony_Count`` per month over every police force and felony type.
    Every city-transit felony counts as Subway, although the feed covers buses too; other
    modes get no felony row, which the flagship reads as zero.
    """
    month = parse_month_text("Month")
    kept = felony_counts.where(F.col("Agency") == CITY_TRANSIT_AGENCY).select(
        month.alias("date_month"), "Felony_Count"
    )
    out = (
        kept.where(in_window("date_month", start, end))
        .groupBy("date_month")
        .agg(F.sum("Felony_Count").cast("long").alias("felonies"))
        .select("date_month", F.lit(FELONY_MODE).alias("mode"), "felonies")
    )
    return _sorted(out, "date_month", "mode")


def measured_monthly_trips(
    ridership_counts: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Measured Subway and Bus entries per month, as doubles (summed as integers first)."""
    return (
        ridership_counts.where(in_window("Date", start, end) & F.col("Mode").isin(*MEASURED_MODES))
        .groupBy(month_start("Date").alias("date_month"), F.col("Mode").alias("mode"))
        .agg(F.sum("Count").cast("double").alias("trips"))
    )


def fct_ridership(
    ridership_counts: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Monthly trips: measured Subway and Bus entries plus estimated Pedestrian, Car and Bike.

    The estimates are fixed multiples of the month's measured total (whichever of Bus and
    Subway exist that month), from the mode shares of city trips: 45, 34 and 3 percent
    against 17 for Bus plus Subway.
    """
    measured = measured_monthly_trips(ridership_counts, start, end)
    out = estimate_by_share(
        measured, ["date_month"], "mode", "trips", ESTIMATED_MODE_SHARES, MEASURED_BASE_SHARE
    )
    return _sorted(out, "date_month", "mode")


def transit_accident_rates(
    transit_safety: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Bus and Subway customer accident rates per month, one row per feed row (not aggregated)."""
    return (
        transit_safety.where(F.col("Metric").isin(*TRANSIT_ACCIDENT_METRICS))
        .select(
            parse_month_text("Month").alias("date_month"),
            recode("Metric", TRANSIT_ACCIDENT_METRICS).alias("mode"),
            F.col("Value").cast("double").alias("injuries"),
        )
        .where(in_window("date_month", start, end))
    )


def street_casualties(
    collision_persons: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Injured and killed occupants (Car), bicyclists (Bike) and pedestrians per crash month.

    Counts person rows with an id; repeats and corrections count again, deaths are included.
    """
    return (
        collision_persons.where(in_window("CRASH_DATE", start, end) & is_street_casualty())
        .groupBy(month_start("CRASH_DATE").alias("date_month"), street_mode().alias("mode"))
        .agg(F.count("unique_id").cast("double").alias("injuries"))
    )


def fct_collisions(
    transit_safety: DataFrame,
    collision_persons: DataFrame,
    fct_ridership_table: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    only_if_missing: bool = False,
) -> DataFrame:
    """Monthly injuries per mode.

    Bus and Subway accident rates (per million customers) become counts with the month's
    measured trips of that mode; a rate without trips gives NULL. Street casualties are
    counted per crash month. Then November 2024's transit counts are copied to December 2024,
    which the feed does not publish; the copy is unconditional unless ``only_if_missing``.
    """
    rates = transit_accident_rates(transit_safety, start, end)
    converted = rate_to_count(
        rates, fct_ridership_table, ["date_month", "mode"], "injuries", list(MEASURED_MODES)
    )
    combined = converted.unionByName(street_casualties(collision_persons, start, end))
    filled = carry_forward_period(
        combined,
        "date_month",
        CARRY_SOURCE_MONTH,
        CARRY_TARGET_MONTH,
        categories=list(MEASURED_MODES),
        category_col="mode",
        only_if_missing=only_if_missing,
    )
    return _sorted(filled, "date_month", "mode")


def fct_safety_incidents(
    fct_ridership_table: DataFrame, fct_collisions_table: DataFrame, fct_felonies_table: DataFrame
) -> DataFrame:
    """Flagship: trips, injuries, felonies and incidents per million trips by month and mode.

    Ridership decides the rows: incidents of months or modes without trips vanish, and
    missing incidents count as zero. Repeated injury rows multiply the ridership row, as a
    left join does. The rate divides the rounded incidents by the rounded trips.
    """
    joined = fct_ridership_table.alias("r").join(
        fct_collisions_table.alias("c"), ["date_month", "mode"], "left"
    ).join(fct_felonies_table.alias("f"), ["date_month", "mode"], "left")
    base = joined.select(
        "date_month",
        "mode",
        round_half_away(F.col("r.trips"), 0).alias("trips"),
        round_half_away(F.coalesce(F.col("c.injuries"), F.lit(0.0)), 0).alias("injuries"),
        F.coalesce(F.col("f.felonies"), F.lit(0)).cast("long").alias("felonies"),
        F.col("c.injuries").alias("_injuries"),
        F.col("f.felonies").alias("_felonies"),
    )
    out = incident_rate(base, measures=["_injuries", "_felonies"], exposure="trips").drop(
        "_injuries", "_felonies"
    )
    return _sorted(out, "date_month", "mode")


# -- storing ---------------------------------------------------------------------------------

BUILD_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]
)


def build_model(
    warehouse: Warehouse, name: str, raw: dict[str, DataFrame], build_id: str | None = None, register: bool = True, **window
) -> DataFrame:
    """Build one model from the raw feeds and the stored upstream models, and store it.

    ``register=False`` leaves the session catalog as it is.
    """
    if name == "fct_felonies":
        df = fct_felonies(raw["felony_counts"], **window)
    elif name == "fct_ridership":
        df = fct_ridership(raw["ridership_counts"], **window)
    elif name == "fct_collisions":
        df = fct_collisions(
            raw["transit_safety"],
            raw["collision_persons"],
            warehouse.read("analytics", "fct_ridership"),
            **window,
        )
    elif name == "fct_safety_incidents":
        df = fct_safety_incidents(
            warehouse.read("analytics", "fct_ridership"),
            warehouse.read("analytics", "fct_collisions"),
            warehouse.read("analytics", "fct_felonies"),
        )
    else:
        raise ValueError(f"unknown model {name!r}")
    return warehouse.replace(df, "analytics", name, build_id=build_id, register=register)


def stored_row_counts(warehouse: Warehouse, names=MODEL_ORDER) -> DataFrame:
    """``table_name, rows`` of stored tables, counted by Spark over the stored files."""
    parts = [
        warehouse.read("analytics", n).select(F.lit(n).alias("table_name"), F.lit(1).alias("_one"))
        for n in names
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count("_one").cast("long").alias("rows"))


def build_models(
    warehouse: Warehouse,
    raw: dict[str, DataFrame],
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    build_id: str | None = None,
    resume: bool = False,
    register: bool = True,
) -> DataFrame:
    """Rebuild and store all four fact tables in dependency order.

    Each table is written as a new version and becomes visible only once complete, so a
    failure leaves the earlier table readable and a rerun stores the same rows. With
    ``resume``, tables already stored under the same ``build_id`` are kept and the build
    carries on with the first one missing, so a build stopped at any point can be finished
    without redoing its work; later models always read complete upstream tables. With
    ``register=False`` the tables are found through the warehouse only, and names in the session
    catalog keep their meaning. Returns the stored row count of each table.
    """
    warehouse.setup()
    for name in MODEL_ORDER:
        if resume and build_id and build_id in warehouse.built_by("analytics", name):
            continue
        if name == "fct_safety_incidents":
            build_model(warehouse, name, raw, build_id=build_id, register=register)
        else:
            build_model(warehouse, name, raw, build_id=build_id, register=register, start=start, end=end)
    return _sorted(stored_row_counts(warehouse), "table_name")


# -- jobs over a source folder ---------------------------------------------------------------


def _built(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    wh = Warehouse.for_job(spark, job, source_dir)
    build_models(wh, read_model_inputs(spark, source_dir))
    return wh


def run_build_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four fact tables from the feeds in ``source_dir``; report their row counts."""
    wh = Warehouse.for_job(spark, "build_models", source_dir)
    return build_models(wh, read_model_inputs(spark, source_dir))


def run_fct_felonies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ``analytics.fct_felonies`` and return it as stored."""
    wh = Warehouse.for_job(spark, "fct_felonies", source_dir)
    stored = build_model(wh, "fct_felonies", read_model_inputs(spark, source_dir))
    return _sorted(stored, "date_month", "mode")


def run_fct_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ``analytics.fct_ridership`` and return it as stored."""
    wh = Warehouse.for_job(spark, "fct_ridership", source_dir)
    stored = build_model(wh, "fct_ridership", read_model_inputs(spark, source_dir))
    return _sorted(stored, "date_month", "mode")


def run_fct_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ``fct_ridership`` then ``fct_collisions`` (which reads the stored ridership)."""
    wh = Warehouse.for_job(spark, "fct_collisions", source_dir)
    raw = read_model_inputs(spark, source_dir)
    build_model(wh, "fct_ridership", raw)
    return _sorted(build_model(wh, "fct_collisions", raw), "date_month", "mode")


def run_fct_safety_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all four models and return the stored flagship table."""
    wh = _built(spark, source_dir, "fct_safety_incidents")
    return _sorted(wh.read("analytics", "fct_safety_incidents"), "date_month", "mode")


def settled(monthly: DataFrame) -> DataFrame:
    """A small monthly table computed now and cut from its lineage.

    It is kept by a reliable checkpoint in the shared folder, so the feed behind it is scanned once,
    however many uses of the table are planned.
    """
    shared_folder(monthly.sparkSession)
    return monthly.checkpoint(eager=True)


def safety_incidents_of(raw: dict[str, DataFrame]) -> DataFrame:
    """The flagship table computed from the four feeds without storing the models."""
    rides = settled(fct_ridership(raw["ridership_counts"]))
    return fct_safety_incidents(
        rides,
        fct_collisions(raw["transit_safety"], raw["collision_persons"], rides),
        fct_felonies(raw["felony_counts"]),
    )


def safety_incidents_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship table computed from the feeds in ``source_dir`` without storing the models."""
    return safety_incidents_of(read_model_inputs(spark, source_dir))
