"""Statistical jobs against brute-force versions: intervals, the Poisson fit and the forecast."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from transit_risk.plans import risk


def _poisson_upper_tail(k: int, x: float) -> float:
    """P(Gamma(k, 1) <= x) = P(Poisson(x) >= k), summed term by term."""
    term = math.exp(-x)
    below = 0.0
    for i in range(k):
        below += term
        term *= x / (i + 1)
    return 1.0 - below


@pytest.mark.parametrize("k", [1, 2, 3, 7, 20, 60])
def test_gamma_quantile_inverts_the_poisson_tail(k):
    for p in (0.025, 0.975):
        x = float(risk.gamma_quantile(p, np.array([float(k)]))[0])
        assert abs(_poisson_upper_tail(k, x) - p) < 1e-9


def test_interval_brackets_the_rate(spark, sf001):
    rows = risk.run_rate_confidence_interval(spark, sf001).collect()
    assert len(rows) == 120
    for r in rows:
        if r["rate"] is None:
            assert r["lower"] is None and r["upper"] is None
        else:
            assert r["lower"] <= r["rate"] <= r["upper"]


def test_poisson_fit_solves_its_score_equations():
    # Made-up monthly counts: two modes with a shared trend and a mode without incidents.
    rng = np.random.default_rng(7)
    rows = []
    for mode, a in (("Subway", -13.0), ("Bus", -12.2), ("Bike", None)):
        for t in range(24):
            e = 1e6 * (1 + 0.1 * t)
            k = 0 if a is None else rng.poisson(e * math.exp(a + 0.02 * t))
            rows.append((mode, t, float(k), e))
    stats = pd.DataFrame(rows, columns=["mode", "t", "k", "e"])
    fit = risk.fit_poisson_mode_trend(stats).set_index("mode")
    b = math.log(fit.loc["Subway", "monthly_trend"])
    assert fit.loc["Bike", "rate_ratio"] == 0 and fit.loc["Bike", "base_rate_per_million"] == 0
    assert fit.loc["Subway", "rate_ratio"] == 1
    score_b = 0.0
    for mode in ("Subway", "Bus"):
        g = stats[stats["mode"] == mode]
        a = math.log(fit.loc[mode, "base_rate_per_million"] / 1e6)
        mu = g["e"] * np.exp(a + b * g["t"])
        assert abs((g["k"] - mu).sum()) < 1e-6 * g["k"].sum()
        score_b += (g["t"] * (g["k"] - mu)).sum()
    assert abs(score_b) < 1e-6 * stats["k"].sum() * 24


def test_poisson_fit_needs_a_subway_row():
    stats = pd.DataFrame([("Bus", 0, 1.0, 10.0)], columns=["mode", "t", "k", "e"])
    with pytest.raises(ValueError):
        risk.fit_poisson_mode_trend(stats)


def test_poisson_rate_ratios_job(spark, sf001):
    rows = {r["mode"]: r for r in risk.run_poisson_rate_ratios(spark, sf001).collect()}
    assert rows["Subway"]["rate_ratio"] == 1.0
    assert len({r["monthly_trend"] for r in rows.values()}) == 1


def test_forecast_extends_each_mode(spark, sf001):
    rows = risk.run_incident_forecast(spark, sf001).collect()
    modes = {r["mode"] for r in rows}
    assert len(rows) == 3 * len(modes)
    for r in rows:
        assert r["forecast_rate"] >= 0 and r["lower"] <= r["forecast_rate"] <= r["upper"]
