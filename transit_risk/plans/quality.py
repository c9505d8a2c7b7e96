"""Data-quality jobs over the raw feeds: rule checks with quarantine, repeats and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_risk.functions.dates import parse_month_text
from transit_risk.functions.labels import FELONY_AGENCIES
from transit_risk.sources.tables import read_all_raw
from transit_risk.sources.warehouse import Warehouse

# The rules each raw table is checked against, in report order.
RULES: dict[str, tuple[str, ...]] = {
    "ridership_counts": ("count_null", "count_negative", "mode_unknown", "point_missing"),
    "felony_counts": ("month_unreadable", "count_null", "agency_unknown"),
    "transit_safety": ("month_unreadable", "value_null"),
    "collision_persons": ("id_null", "date_null", "age_invalid"),
}


def _fails(c: Column) -> Column:
    """A rule condition where NULL (unknown) counts as failing."""
    return F.coalesce(c, F.lit(True))


def rule_flags(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each checked table with one boolean column per rule, ``True`` when the row fails it.

    Ridership is checked against the counting points with two left joins on small,
    de-duplicated sides (the known modes and point ids), which Spark broadcasts by size.
    """
    points = raw["counting_points"]
    modes = points.select(F.col("Mode").alias("_mode"), F.lit(True).alias("_mode_known")).distinct()
    ids = points.select(F.col("point_id").alias("_point"), F.lit(True).alias("_point_known")).distinct()
    rides = raw["ridership_counts"]
    r = (
        rides.join(modes, rides["Mode"] == modes["_mode"], "left")
        .join(ids, rides["point_id"] == ids["_point"], "left")
        .select(
            *[rides[c] for c in rides.columns],
            F.col("Count").isNull().alias("count_null"),
            F.coalesce(F.col("Count") < 0, F.lit(False)).alias("count_negative"),
            F.col("_mode_known").isNull().alias("mode_unknown"),
            F.col("_point_known").isNull().alias("point_missing"),
        )
    )
    fel = raw["felony_counts"]
    f = fel.select(
        "*",
        parse_month_text("Month").isNull().alias("month_unreadable"),
        F.col("Felony_Count").isNull().alias("count_null"),
        _fails(~F.col("Agency").isin(*FELONY_AGENCIES)).alias("agency_unknown"),
    )
    ts = raw["transit_safety"]
    s = ts.select(
        "*",
        parse_month_text("Month").isNull().alias("month_unreadable"),
        F.col("Value").isNull().alias("value_null"),
    )
    cp = raw["collision_persons"]
    age = F.col("PERSON_AGE")
    c = cp.select(
        "*",
        F.col("unique_id").isNull().alias("id_null"),
        F.col("CRASH_DATE").isNull().alias("date_null"),
        F.coalesce((age < 0) | (age > 120), F.lit(False)).alias("age_invalid"),
    )
    return {"ridership_counts": r, "felony_counts": f, "transit_safety": s, "collision_persons": c}


def quarantine_rows(flagged: DataFrame, table: str) -> DataFrame:
    """One row per failing row and failed rule: the row's columns plus ``table_name`` and ``rule``."""
    rules = RULES[table]
    base = [c for c in flagged.columns if c not in rules]
    failed = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull()
    )
    return flagged.select(*base, F.lit(table).alias("table_name"), F.explode(failed).alias("rule"))


def validated_rows(flagged: DataFrame, table: str) -> DataFrame:
    rules = RULES[table]
    ok = None
    for r in rules:
        ok = ~F.col(r) if ok is None else ok & ~F.col(r)
    return flagged.where(ok).drop(*rules)


def raw_validation(warehouse: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Check the four feeds, store failing rows in quarantine tables and passing rows as validated.

    Stores ``raw.<table>_quarantine`` (failing rows with their rule) and
    ``raw.<table>_validated``; returns the failure count of every rule, counted over the
    stored quarantine tables.
    """
    flagged = rule_flags(raw)
    counts = []
    for table, rules in RULES.items():
        q = warehouse.replace(quarantine_rows(flagged[table], table), "raw", f"{table}_quarantine")
        warehouse.replace(validated_rows(flagged[table], table), "raw", f"{table}_validated")
        got = q.groupBy("rule").agg(F.count(F.lit(1)).cast("long").alias("bad_rows"))
        every = q.sparkSession.createDataFrame([(r,) for r in rules], "rule string")
        counts.append(
            every.join(got, "rule", "left").select(
                F.lit(table).alias("table_name"), "rule", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.orderBy("table_name", "rule")


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per table, comparing all columns with NULL equal NULL."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")).orderBy("table_name")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and distinct non-NULL value counts of every column of every table.

    Each column is profiled by its own aggregate over a scan that reads that column alone
    (Parquet column pruning), with its distinct values combined on the map side. Profiling
    all columns in one aggregate would make Spark copy every row once per column first.
    """
    parts = []
    for name, df in tables.items():
        for c in df.columns:
            parts.append(
                df.select(c).agg(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count(F.when(F.col(c).isNull(), 1)).cast("long").alias("null_count"),
                    F.countDistinct(F.col(c)).cast("long").alias("distinct_count"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name")


# -- jobs over a source folder ---------------------------------------------------------------


def run_raw_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.for_job(spark, "raw_validation", source_dir)
    return raw_validation(wh, read_all_raw(spark, source_dir))


def run_duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_rows_report(read_all_raw(spark, source_dir))


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(read_all_raw(spark, source_dir))


# -- statements of the results, in DuckDB SQL over the raw tables -----------------------------

_MONTH_READ = (
    "(CASE WHEN regexp_matches(Month, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(Month, '%m/%d/%Y') AS DATE) "
    "WHEN regexp_matches(Month, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(Month, '%Y-%m-%d') AS DATE) END)"
)
_RULE_SQL = {
    ("ridership_counts", "count_null"): '"Count" IS NULL',
    ("ridership_counts", "count_negative"): '"Count" < 0',
    ("ridership_counts", "mode_unknown"): "Mode IS NULL OR Mode NOT IN (SELECT Mode FROM counting_points)",
    ("ridership_counts", "point_missing"): "point_id IS NULL OR point_id NOT IN (SELECT point_id FROM counting_points)",
    ("felony_counts", "month_unreadable"): f"{_MONTH_READ} IS NULL",
    ("felony_counts", "count_null"): "Felony_Count IS NULL",
    ("felony_counts", "agency_unknown"): "Agency IS NULL OR Agency NOT IN ('NYCT', 'LIRR', 'MNR', 'SIR')",
    ("transit_safety", "month_unreadable"): f"{_MONTH_READ} IS NULL",
    ("transit_safety", "value_null"): "Value IS NULL",
    ("collision_persons", "id_null"): "unique_id IS NULL",
    ("collision_persons", "date_null"): "CRASH_DATE IS NULL",
    ("collision_persons", "age_invalid"): "PERSON_AGE < 0 OR PERSON_AGE > 120",
}

RULE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE {cond}) AS bad_rows FROM {t}"
    for (t, r), cond in _RULE_SQL.items()
)

_PROFILED = {
    "ridership_counts": ("Date", "Mode", "point_id", "unit_id", "Fare_Class", "Count", "as_of"),
    "collision_persons": (
        "unique_id", "collision_id", "CRASH_DATE", "CRASH_TIME", "PERSON_ID", "PERSON_TYPE", "PERSON_INJURY",
        "VEHICLE_ID", "PERSON_AGE", "PERSON_SEX", "BODILY_INJURY", "SAFETY_EQUIPMENT", "CONTRIBUTING_FACTOR_1",
        "COMPLAINT", "reported_at",
    ),
    "counting_points": ("point_id", "Mode", "name", "borough", "lines", "latitude", "longitude", "opened"),
    "felony_counts": ("Month", "Agency", "Police_Force", "Felony_Type", "Felony_Count"),
    "transit_safety": ("Month", "Agency", "Metric", "Value", "Unit", "Published"),
}

REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in _PROFILED
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"count(DISTINCT \"{c}\") AS distinct_count FROM {t}"
    for t, cols in _PROFILED.items()
    for c in cols
)
