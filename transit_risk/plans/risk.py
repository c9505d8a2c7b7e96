"""Risk analytics over the flagship table: ranks, trends, intervals and models of incident rates.

They all start from the *combined rows*: the flagship table reduced to one row per month
and mode, a repeated key counting its trips once and its injuries, felonies and incidents
summed. That table has at most one row per month and travel mode, so every window here is
partitioned by mode (or month) over a bounded handful of rows; the heavy lifting happens in
the models that feed it.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_risk.functions.dates import DEFAULT_START, months_between_starts
from transit_risk.functions.numbers import per_million, round_half_away
from transit_risk.plans.models import safety_incidents_frame


def _sorted(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])


def combined_rows(flagship: DataFrame) -> DataFrame:
    """One row per month and mode; ``rate`` is incidents per million trips rounded to 2 places."""
    out = flagship.groupBy("date_month", "mode").agg(
        F.max("trips").alias("trips"),
        F.sum("injuries").alias("injuries"),
        F.sum("felonies").cast("long").alias("felonies"),
        F.sum("safety_incidents").alias("safety_incidents"),
    )
    return out.withColumn("rate", round_half_away(per_million("safety_incidents", "trips"), 2))


def mode_risk_rank(combined: DataFrame) -> DataFrame:
    """Rank the modes of each month by rate, highest first; ties share a rank, NULL is unranked."""
    w = Window.partitionBy("date_month").orderBy(F.desc_nulls_last("rate"))
    rank = F.when(F.col("rate").isNotNull(), F.rank().over(w)).cast("int")
    return _sorted(combined.select("date_month", "mode", "rate", rank.alias("risk_rank")), "date_month", "mode")


def _month_index(col: str = "date_month"):
    return F.year(col) * 12 + F.month(col)


def rolling_12m_incident_rate(combined: DataFrame) -> DataFrame:
    """Trailing twelve-month trips, incidents and incident rate per mode; absent months stay absent."""
    w = Window.partitionBy("mode").orderBy(_month_index()).rangeBetween(-11, 0)
    trips = F.sum("trips").over(w)
    incidents = F.sum("safety_incidents").over(w)
    out = combined.select(
        "date_month",
        "mode",
        F.count(F.lit(1)).over(w).cast("int").alias("months_12m"),
        trips.alias("trips_12m"),
        incidents.alias("incidents_12m"),
    ).withColumn("rate_12m", per_million("incidents_12m", "trips_12m"))
    return _sorted(out, "date_month", "mode")


def yoy_incident_change(combined: DataFrame, year: int = 2024) -> DataFrame:
    """Each mode's unrounded rate in a month of ``year`` against the same month a year earlier."""
    u = per_million("safety_incidents", "trips")
    w = Window.partitionBy("mode").orderBy(_month_index()).rangeBetween(-12, -12)
    with_prev = combined.select(
        "date_month", "mode", u.alias("rate_2024"), F.max(u).over(w).alias("rate_2023")
    )
    out = with_prev.where(F.year("date_month") == year).select(
        "date_month",
        "mode",
        "rate_2024",
        "rate_2023",
        (F.col("rate_2024") - F.col("rate_2023")).alias("change"),
        F.when(F.col("rate_2023") != 0, F.col("rate_2024") / F.col("rate_2023")).alias("ratio"),
    )
    return _sorted(out, "date_month", "mode")


def annual_mode_risk(combined: DataFrame) -> DataFrame:
    """Yearly trips, injuries, felonies, incidents and incidents per million trips per mode."""
    out = combined.groupBy(F.year("date_month").cast("int").alias("year"), "mode").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("trips").alias("trips"),
        F.sum("injuries").alias("injuries"),
        F.sum("felonies").cast("long").alias("felonies"),
        F.sum("safety_incidents").alias("safety_incidents"),
    )
    out = out.withColumn(
        "safety_incidents_per_million_trips",
        round_half_away(per_million("safety_incidents", "trips"), 2),
    )
    return _sorted(out, "year", "mode")


def worst_months_per_mode(combined: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` months with the highest rate for each mode; earlier months win ties."""
    w = Window.partitionBy("mode").orderBy(F.desc("rate"), F.asc("date_month"))
    ranked = combined.where(F.col("rate").isNotNull()).withColumn("rank", F.row_number().over(w))
    out = ranked.where(F.col("rank") <= k).select("mode", F.col("rank").cast("int"), "date_month", "rate")
    return _sorted(out, "mode", "rank")


def incident_anomaly_months(combined: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Months whose rate lies more than ``threshold`` sample standard deviations from the mode's mean."""
    rated = combined.where(F.col("rate").isNotNull())
    w = Window.partitionBy("mode")
    stats = rated.select(
        "date_month",
        "mode",
        "rate",
        F.avg("rate").over(w).alias("mean_rate"),
        F.stddev_samp("rate").over(w).alias("sd_rate"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    usable = stats.where((F.col("_n") >= 3) & (F.col("sd_rate") != 0))
    z = (F.col("rate") - F.col("mean_rate")) / F.col("sd_rate")
    out = usable.select("date_month", "mode", "rate", "mean_rate", "sd_rate", z.alias("z")).where(
        F.abs(F.col("z")) > threshold
    )
    return _sorted(out, "date_month", "mode")


def injury_trend_regression(combined: DataFrame, origin: dt.date = DEFAULT_START) -> DataFrame:
    """Least-squares monthly trend of injuries per mode, with Spark's regression aggregates."""
    rows = combined.where(F.col("injuries").isNotNull()).select(
        "mode", months_between_starts("date_month", F.lit(origin)).cast("double").alias("t"), "injuries"
    )
    out = rows.groupBy("mode").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.regr_slope("injuries", "t").alias("slope"),
        F.regr_intercept("injuries", "t").alias("intercept"),
        F.var_pop("injuries").alias("_vy"),
        F.var_pop("t").alias("_vt"),
        F.corr("t", "injuries").alias("_r"),
    )
    r2 = F.when((F.col("_vt") > 0) & (F.col("_vy") > 0), F.col("_r") * F.col("_r"))
    return _sorted(out.select("mode", "n", "slope", "intercept", r2.alias("r2")), "mode")


def incident_share_by_mode(combined: DataFrame) -> DataFrame:
    """Each mode's share of the month's incidents next to its share of the month's trips.

    A mode whose incident share exceeds its trip share is riskier than the month's average.
    Shares are NULL when the month's total is 0 or NULL.
    """
    w = Window.partitionBy("date_month")
    out = combined.select(
        "date_month",
        "mode",
        "safety_incidents",
        "trips",
        F.when(F.sum("safety_incidents").over(w) != 0, F.col("safety_incidents") / F.sum("safety_incidents").over(w)).alias(
            "incident_share"
        ),
        F.when(F.sum("trips").over(w) != 0, F.col("trips") / F.sum("trips").over(w)).alias("trip_share"),
    )
    return _sorted(out, "date_month", "mode")


# -- Poisson interval ---------------------------------------------------------------------------


# Gamma shapes from which quantiles come from their expansion instead of the incomplete gamma.
LARGE_SHAPE = 10_000


def _gamma_p(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularized lower incomplete gamma P(a, x), by series below a + 1 and continued fraction above."""
    a = np.asarray(a, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.zeros(np.broadcast(a, x).shape)
    lg = np.vectorize(math.lgamma)(a)
    series = x < a + 1
    # Series expansion.
    if np.any(series):
        aa, xx = a[series], x[series]
        term = 1.0 / aa
        total = term.copy()
        ap = aa.copy()
        for _ in range(10_000):
            ap = ap + 1
            term = term * xx / ap
            total = total + term
            if np.all(np.abs(term) < np.abs(total) * 1e-15):
                break
        else:
            raise ArithmeticError("the incomplete gamma series did not converge")
        with np.errstate(divide="ignore"):
            out[series] = total * np.exp(-xx + aa * np.log(np.where(xx > 0, xx, 1.0)) - lg[series])
        out[series & (x <= 0)] = 0.0
    cf = ~series
    if np.any(cf):
        aa, xx = a[cf], x[cf]
        tiny = 1e-300
        b = xx + 1 - aa
        c = np.full_like(b, 1 / tiny)
        d = 1 / b
        h = d.copy()
        for i in range(1, 10_000):
            an = -i * (i - aa)
            b = b + 2
            d = an * d + b
            d = np.where(np.abs(d) < tiny, tiny, d)
            c = b + an / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            d = 1 / d
            delta = d * c
            h = h * delta
            if np.all(np.abs(delta - 1) < 1e-15):
                break
        else:
            raise ArithmeticError("the incomplete gamma fraction did not converge")
        out[cf] = 1.0 - np.exp(-xx + aa * np.log(xx) - lg[cf]) * h
    return out


def _gamma_log_pdf(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    lg = np.vectorize(math.lgamma)(a)
    return (a - 1) * np.log(x) - x - lg


def gamma_quantile(p: float, shape: np.ndarray) -> np.ndarray:
    """p-quantile of Gamma(shape, scale 1): Wilson-Hilferty start, then safeguarded Newton steps.

    Each step evaluates the regularized incomplete gamma once per value; a bracket kept
    from the signs of ``P(a, x) - p`` guarantees convergence where a Newton step would
    overshoot. From ``LARGE_SHAPE`` on the Cornish-Fisher expansion in the normal quantile is
    exact to far below a thousandth.
    """
    a = np.asarray(shape, dtype=float)
    z = _normal_quantile(p)
    large = a >= LARGE_SHAPE
    if large.all():
        return _large_gamma_quantile(z, a)
    if large.any():
        out = np.empty_like(a)
        out[large] = _large_gamma_quantile(z, a[large])
        out[~large] = gamma_quantile(p, a[~large])
        return out
    start = a * (1 - 1 / (9 * a) + z / (3 * np.sqrt(a))) ** 3
    x = np.where(start > 0, start, np.maximum(a, 1e-3) * 0.5)
    lo = np.zeros_like(a)
    hi = np.full_like(a, np.inf)
    for _ in range(100):
        f = _gamma_p(a, x) - p
        lo = np.where(f < 0, x, lo)
        hi = np.where(f >= 0, x, hi)
        step = f / np.exp(_gamma_log_pdf(a, x))
        nxt = x - step
        bad = ~np.isfinite(nxt) | (nxt <= lo) | (nxt >= hi)
        mid = np.where(np.isfinite(hi), (lo + hi) / 2, x * 2)
        nxt = np.where(bad, mid, nxt)
        if np.all(np.abs(nxt - x) <= 1e-12 * np.maximum(1.0, np.abs(x))):
            return nxt
        x = nxt
    raise ArithmeticError("the gamma quantile did not converge")


def _large_gamma_quantile(z: float, a: np.ndarray) -> np.ndarray:
    root = np.sqrt(a)
    tail = (z**3 - 7 * z) / (36 * root) - (3 * z**4 + 7 * z**2 - 16) / (810 * a)
    return a + z * root + (z**2 - 1) / 3 + tail + (9 * z**5 + 256 * z**3 - 433 * z) / (38880 * a * root)


def _normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on ``erf`` (used only for a starting point)."""
    lo, hi = -10.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


@F.pandas_udf(T.StructType([T.StructField("g_lo", T.DoubleType()), T.StructField("g_hi", T.DoubleType())]))
def _poisson_gamma_bounds(k: pd.Series) -> pd.DataFrame:
    """Gamma quantiles G(0.025; k) and G(0.975; k + 1) of each incident count (NULL stays NULL)."""
    kv = k.to_numpy(dtype=float, na_value=np.nan)
    lo = np.full(len(kv), np.nan)
    hi = np.full(len(kv), np.nan)
    ok = ~np.isnan(kv)
    pos = ok & (kv > 0)
    if np.any(pos):
        lo[pos] = gamma_quantile(0.025, kv[pos])
    lo[ok & (kv == 0)] = 0.0
    if np.any(ok):
        hi[ok] = gamma_quantile(0.975, kv[ok] + 1)
    return pd.DataFrame({"g_lo": lo, "g_hi": hi})


def rate_confidence_interval(combined: DataFrame, per: int = 1_000_000) -> DataFrame:
    """Exact 95 % Poisson interval of incidents per million trips by month and mode.

    The Gamma quantiles are computed per Arrow batch in a vectorized pandas function; all
    other arithmetic stays in Spark expressions.
    """
    valid = F.col("trips").isNotNull() & (F.col("trips") != 0) & F.col("safety_incidents").isNotNull()
    k = F.when(valid, F.col("safety_incidents"))
    with_bounds = combined.select("date_month", "mode", "trips", k.alias("_k")).withColumn(
        "_g", _poisson_gamma_bounds(F.col("_k"))
    )
    scale = F.lit(float(per)) / F.col("trips")
    out = with_bounds.select(
        "date_month",
        "mode",
        per_million("_k", "trips", per).alias("rate"),
        F.when(F.col("_k").isNotNull(), scale * F.col("_g.g_lo")).alias("lower"),
        F.when(F.col("_k").isNotNull(), scale * F.col("_g.g_hi")).alias("upper"),
    )
    return _sorted(out, "date_month", "mode")


# -- Poisson rate ratios ---------------------------------------------------------------------------

_POISSON_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("rate_ratio", T.DoubleType()),
        T.StructField("base_rate_per_million", T.DoubleType()),
        T.StructField("monthly_trend", T.DoubleType()),
    ]
)


def fit_poisson_mode_trend(stats: pd.DataFrame, baseline_mode: str = "Subway") -> pd.DataFrame:
    """Maximum-likelihood fit of ``k ~ Poisson(trips * exp(a_mode + b * t))``.

    ``stats`` holds sufficient statistics per mode and month index: summed incidents ``k``
    and summed trips ``e``. For a fixed ``b`` each ``a_mode`` has the closed form
    ``log(K_mode / sum_t e * exp(b t))``, so the fit is a one-dimensional Newton solve for
    ``b`` on the concave profile likelihood.
    """
    if baseline_mode not in set(stats["mode"]):
        raise ValueError(f"no {baseline_mode} rows to compare the other modes with")
    groups = {m: g for m, g in stats.groupby("mode")}
    b = 0.0
    for _ in range(100):
        score = 0.0
        info = 0.0
        for g in groups.values():
            kk = g["k"].to_numpy(float)
            total = kk.sum()
            if total <= 0:
                continue
            t = g["t"].to_numpy(float)
            w = g["e"].to_numpy(float) * np.exp(b * t)
            s0, s1, s2 = w.sum(), (t * w).sum(), (t * t * w).sum()
            score += (t * kk).sum() - total * s1 / s0
            info += total * (s2 * s0 - s1 * s1) / (s0 * s0)
        if info <= 0:
            break
        step = score / info
        b += step
        if abs(step) < 1e-12:
            break
    else:
        raise ArithmeticError("the Poisson fit did not converge")
    alphas = {}
    for m, g in groups.items():
        total = g["k"].to_numpy(float).sum()
        w = g["e"].to_numpy(float) * np.exp(b * g["t"].to_numpy(float))
        alphas[m] = math.log(total / w.sum()) if total > 0 else -math.inf
    a_ref = alphas[baseline_mode]
    rows = []
    for m, a in alphas.items():
        if a == -math.inf:
            ratio, base = 0.0, 0.0
        else:
            ratio = 1.0 if m == baseline_mode else math.exp(a - a_ref)
            base = 1_000_000 * math.exp(a)
        rows.append((m, ratio, base, math.exp(b)))
    return pd.DataFrame(rows, columns=["mode", "rate_ratio", "base_rate_per_million", "monthly_trend"])


def poisson_rate_ratios(combined: DataFrame, origin: dt.date = DEFAULT_START) -> DataFrame:
    """Risk of each mode relative to the subway under a shared monthly trend (Poisson model).

    Spark reduces the rows to sufficient statistics, one per mode and month index (bounded by
    modes x months, whatever the data volume); the Newton solve then runs in one pandas group.
    """
    stats = (
        combined.where(F.col("trips") > 0)
        .groupBy("mode", months_between_starts("date_month", F.lit(origin)).alias("t"))
        .agg(F.sum("safety_incidents").alias("k"), F.sum("trips").alias("e"))
        .withColumn("_fit", F.lit(1))
    )
    out = stats.groupBy("_fit").applyInPandas(
        lambda pdf: fit_poisson_mode_trend(pdf[["mode", "t", "k", "e"]]), schema=_POISSON_SCHEMA
    )
    return _sorted(out, "mode")


# -- Forecast -----------------------------------------------------------------------------------------


def incident_forecast(combined: DataFrame, horizon: int = 3, origin: dt.date = DEFAULT_START) -> DataFrame:
    """Forecast the next ``horizon`` months of incidents per million trips for each mode.

    A least-squares line through each mode's monthly unrounded rates, extended past its last
    month and floored at zero; ``lower`` and ``upper`` add two residual standard errors.
    """
    u = per_million("safety_incidents", "trips")
    rows = combined.select(
        "mode", "date_month", months_between_starts("date_month", F.lit(origin)).cast("double").alias("t"), u.alias("u")
    ).where(F.col("u").isNotNull())
    fit = rows.groupBy("mode").agg(
        F.regr_slope("u", "t").alias("slope"),
        F.regr_intercept("u", "t").alias("intercept"),
        F.regr_count("u", "t").alias("n"),
        F.max("t").alias("last_t"),
        F.max("date_month").alias("last_month"),
        F.regr_syy("u", "t").alias("syy"),
        F.regr_sxy("u", "t").alias("sxy"),
        F.regr_sxx("u", "t").alias("sxx"),
    )
    resid_se = F.when(
        F.col("n") > 2,
        F.sqrt(F.greatest(F.lit(0.0), (F.col("syy") - F.col("slope") * F.col("sxy")) / (F.col("n") - 2))),
    )
    steps = fit.where(F.col("slope").isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), resid_se.alias("se")
    )
    point = F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step"))
    out = steps.select(
        F.add_months("last_month", F.col("step")).alias("date_month"),
        "mode",
        F.col("step").cast("int").alias("horizon"),
        F.greatest(F.lit(0.0), point).alias("forecast_rate"),
        F.when(F.col("se").isNotNull(), F.greatest(F.lit(0.0), point - 2 * F.col("se"))).alias("lower"),
        (point + 2 * F.col("se")).alias("upper"),
    )
    return _sorted(out, "mode", "date_month")


# -- jobs over a source folder --------------------------------------------------------------------


def combined_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return combined_rows(safety_incidents_frame(spark, source_dir))


def run_mode_risk_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return mode_risk_rank(combined_frame(spark, source_dir))


def run_rolling_12m_incident_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_12m_incident_rate(combined_frame(spark, source_dir))


def run_yoy_incident_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return yoy_incident_change(combined_frame(spark, source_dir))


def run_annual_mode_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_mode_risk(combined_frame(spark, source_dir))


def run_worst_months_per_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return worst_months_per_mode(combined_frame(spark, source_dir))


def run_incident_anomaly_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_anomaly_months(combined_frame(spark, source_dir))


def run_injury_trend_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return injury_trend_regression(combined_frame(spark, source_dir))


def run_rate_confidence_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_confidence_interval(combined_frame(spark, source_dir))


def run_poisson_rate_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    return poisson_rate_ratios(combined_frame(spark, source_dir))


def run_incident_share_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_share_by_mode(combined_frame(spark, source_dir))


def run_incident_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_forecast(combined_frame(spark, source_dir))


# -- statements of the results, in DuckDB SQL over the four fact tables -----------------------

COMBINED_ROWS_SQL = """
SELECT date_month, mode, trips, injuries, felonies, safety_incidents,
       round(safety_incidents * 1000000 / NULLIF(trips, 0), 2) AS rate
FROM (
    SELECT date_month, mode, max(trips) AS trips, sum(injuries) AS injuries,
           CAST(sum(felonies) AS BIGINT) AS felonies, sum(safety_incidents) AS safety_incidents
    FROM fct_safety_incidents GROUP BY 1, 2
)
"""

MODE_RISK_RANK_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL})
SELECT date_month, mode, rate,
       CASE WHEN rate IS NOT NULL THEN CAST(rank() OVER (PARTITION BY date_month ORDER BY rate DESC NULLS LAST) AS INTEGER) END AS risk_rank
FROM c ORDER BY 1, 2
"""

ROLLING_12M_RATE_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL})
SELECT date_month, mode, CAST(count(*) OVER w AS INTEGER) AS months_12m,
       sum(trips) OVER w AS trips_12m, sum(safety_incidents) OVER w AS incidents_12m,
       (sum(safety_incidents) OVER w) * 1000000 / NULLIF(sum(trips) OVER w, 0) AS rate_12m
FROM c
WINDOW w AS (PARTITION BY mode ORDER BY year(date_month) * 12 + month(date_month)
             RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
ORDER BY 1, 2
"""

YOY_RATE_CHANGE_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL}),
u AS (SELECT date_month, mode, safety_incidents * 1000000 / NULLIF(trips, 0) AS u FROM c)
SELECT a.date_month, a.mode, a.u AS rate_2024, b.u AS rate_2023, a.u - b.u AS change,
       a.u / NULLIF(b.u, 0) AS ratio
FROM u a LEFT JOIN u b ON b.mode = a.mode AND b.date_month = CAST(a.date_month - INTERVAL 12 MONTH AS DATE)
WHERE year(a.date_month) = 2024 ORDER BY 1, 2
"""

ANNUAL_RISK_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL})
SELECT CAST(year(date_month) AS INTEGER) AS year, mode, CAST(count(*) AS INTEGER) AS months,
       sum(trips) AS trips, sum(injuries) AS injuries, CAST(sum(felonies) AS BIGINT) AS felonies,
       sum(safety_incidents) AS safety_incidents,
       round(sum(safety_incidents) * 1000000 / NULLIF(sum(trips), 0), 2) AS safety_incidents_per_million_trips
FROM c GROUP BY 1, 2 ORDER BY 1, 2
"""

WORST_MONTHS_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY mode ORDER BY rate DESC, date_month) AS rnk FROM c WHERE rate IS NOT NULL)
SELECT mode, CAST(rnk AS INTEGER) AS rank, date_month, rate FROM r WHERE rnk <= 3 ORDER BY 1, 2
"""

ANOMALY_MONTHS_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL}),
s AS (
    SELECT date_month, mode, rate, avg(rate) OVER (PARTITION BY mode) AS mean_rate,
           stddev_samp(rate) OVER (PARTITION BY mode) AS sd_rate, count(*) OVER (PARTITION BY mode) AS n
    FROM c WHERE rate IS NOT NULL
)
SELECT date_month, mode, rate, mean_rate, sd_rate, (rate - mean_rate) / sd_rate AS z
FROM s WHERE n >= 3 AND sd_rate <> 0 AND abs((rate - mean_rate) / sd_rate) > 2
ORDER BY 1, 2
"""

INJURY_TREND_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL}),
p AS (
    SELECT mode, CAST((year(date_month) - 2023) * 12 + month(date_month) - 1 AS DOUBLE) AS t, injuries
    FROM c WHERE injuries IS NOT NULL
),
f AS (
    SELECT mode, count(*) AS n, regr_slope(injuries, t) AS slope, regr_intercept(injuries, t) AS intercept,
           var_pop(t) AS vt, var_pop(injuries) AS vy, avg(injuries) AS my
    FROM p GROUP BY 1
)
SELECT f.mode, f.n, f.slope, f.intercept,
       CASE WHEN f.vt > 0 AND f.vy > 0 THEN
           1 - sum(power(p.injuries - (f.intercept + f.slope * p.t), 2)) / sum(power(p.injuries - f.my, 2))
       END AS r2
FROM f JOIN p ON p.mode = f.mode
GROUP BY f.mode, f.n, f.slope, f.intercept, f.vt, f.vy
ORDER BY 1
"""

INCIDENT_SHARE_SQL = f"""
WITH c AS ({COMBINED_ROWS_SQL})
SELECT date_month, mode, safety_incidents, trips,
       safety_incidents / NULLIF(sum(safety_incidents) OVER (PARTITION BY date_month), 0) AS incident_share,
       trips / NULLIF(sum(trips) OVER (PARTITION BY date_month), 0) AS trip_share
FROM c ORDER BY 1, 2
"""
