"""Curve models checked on synthetic series with known answers and on held-out days."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from epitrends.plans import models as M
from epitrends.schema import DELIVERY_SCHEMA


def series_rows(country: str, values, start=date(2020, 3, 1), province=None):
    rows = []
    for i, v in enumerate(values):
        d = start + timedelta(days=i)
        rows.append((i, d, province, country, "u", float(v), 0.0, 0.0, "f", datetime(d.year, d.month, d.day, 12)))
    return rows


def logistic(t, k, r, t0):
    return k / (1.0 + np.exp(-r * (t - t0)))


def test_fit_logistic_recovers_parameters():
    t = np.arange(0, 200, dtype=float)
    k, r, t0, rmse, _, ok = M.fit_logistic(t, logistic(t, 5000.0, 0.08, 90.0))
    assert ok and k == pytest.approx(5000.0, rel=1e-3) and r == pytest.approx(0.08, rel=1e-3)
    assert t0 == pytest.approx(90.0, abs=0.1) and rmse < 1.0


def test_country_logistic_fit_job(spark):
    t = np.arange(0, 160)
    rows = series_rows("Arland", np.floor(logistic(t, 20000.0, 0.1, 70.0)))
    rows += series_rows("Borea", np.floor(logistic(t, 800.0, 0.05, 100.0)))
    rows += series_rows("Cyra", [1, 2])
    got = {r.country: r for r in M.country_logistic_fit(spark.createDataFrame(rows, DELIVERY_SCHEMA)).collect()}
    assert got["Arland"].final_size == pytest.approx(20000.0, rel=0.01)
    assert got["Arland"].midpoint == date(2020, 3, 1) + timedelta(days=70)
    assert got["Borea"].growth_rate == pytest.approx(0.05, rel=0.05)
    assert got["Cyra"].final_size is None and got["Cyra"].points == 2


def test_trajectory_clusters_separate_early_and_late_waves(spark):
    t = np.arange(0, 140)
    rows = []
    for i in range(4):
        rows += series_rows(f"early{i}", np.floor(logistic(t, 1000.0 * (i + 1), 0.2, 20.0 + i)))
        rows += series_rows(f"late{i}", np.floor(logistic(t, 500.0 * (i + 1), 0.2, 110.0 - i)))
    got = {r.country: r.cluster for r in M.trajectory_clusters(spark.createDataFrame(rows, DELIVERY_SCHEMA), k=2).collect()}
    early = {got[f"early{i}"] for i in range(4)}
    late = {got[f"late{i}"] for i in range(4)}
    assert len(early) == 1 and len(late) == 1 and early != late


def test_forecast_on_held_out_days(spark):
    # Exponentially growing new cases: fit on the first 60 days, score the next 14.
    daily_new = [100.0 * math.exp(0.03 * i) for i in range(74)]
    cumulative = np.floor(np.cumsum(daily_new))
    rows = series_rows("Arland", cumulative[:60])
    got = M.forecast_country_new_cases(spark.createDataFrame(rows, DELIVERY_SCHEMA)).orderBy("horizon").collect()
    assert [r.horizon for r in got] == list(range(1, 15))
    actual = np.diff(cumulative)[59:73]
    predicted = np.array([r.new_cases_forecast for r in got])
    naive = np.full(14, cumulative[59] - cumulative[58])
    err = np.mean(np.abs(predicted - actual) / actual)
    assert err < 0.15
    assert err < np.mean(np.abs(naive - actual) / actual)
