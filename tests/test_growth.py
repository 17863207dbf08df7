"""Doubling times, waves, shares, histories and exported panels, on small tables with known answers."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from epitrends.operators.counters import series_peaks
from epitrends.plans import growth as G
from epitrends.plans import quality as Q
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.sources.tables import read_observations

from table_helpers import as_rows, data_dir

START = date(2020, 3, 1)


def observations(spark, rows):
    """Made-up rows (day number, country, province, confirmed), loaded on the evening of their day."""
    return spark.createDataFrame(
        [(i, START + timedelta(d), p, c, None, v, None, None, "f.csv", datetime(2020, 3, 1, 20) + timedelta(d))
         for i, (d, c, p, v) in enumerate(rows)], DELIVERY_SCHEMA)


def test_cases_that_double_daily_have_a_doubling_time_of_one(spark):
    rows = [(d, "Arland", None, float(2 ** d)) for d in range(20)] + [(d, "Borea", None, 7.0) for d in range(5)]
    got = {(r.country, r.observation_date): r.doubling_days
           for r in G.country_doubling_time_series(observations(spark, rows)).collect()}
    assert len(got) == 25
    assert got["Arland", START] is None
    assert all(got["Arland", START + timedelta(d)] == pytest.approx(1.0) for d in range(1, 20))
    assert {v for (country, _), v in got.items() if country == "Borea"} == {None}


def test_doubling_times_match_a_direct_fit(spark):
    obs = read_observations(spark, data_dir("odd"))
    peaks = series_peaks(obs.where("observation_date is not null"), by=["observation_date"]).collect()
    last, days = {}, {}
    for r in sorted(peaks, key=lambda r: r.observation_date):
        series = last.setdefault(r.country, {})
        if r.confirmed is not None:
            series[r.province] = math.floor(r.confirmed)
        days.setdefault(r.country, {})[r.observation_date] = sum(series.values())
    got = G.country_doubling_time_series(obs).collect()
    assert len(got) == sum(map(len, days.values()))
    for r in got:
        near = {(d - r.observation_date).days: v for d, v in days[r.country].items()
                if 0 <= (r.observation_date - d).days < 14 and v > 0}
        slope = np.polyfit(list(near), np.log(list(near.values())), 1)[0] if len(near) > 1 else 0
        if abs(slope - 1e-9) > 1e-10:
            assert r.doubling_days == (pytest.approx(math.log(2) / slope, rel=1e-5) if slope > 1e-9 else None)


def test_waves_of_a_country(spark):
    new = [0] * 10 + [50] * 5 + [0] * 40 + [80] * 3 + [0] * 10
    rows = [(d, "Arland", "North", float(sum(new[:d + 1]))) for d in range(len(new))]
    got = [tuple(r) for r in G.country_epidemic_waves(observations(spark, rows)).orderBy("wave").collect()]
    # Sums of seven days: 50 to 250 on days 10 to 20, 80 to 240 on days 55 to 63; their mean is 3430 / 68.
    day = [START + timedelta(d) for d in range(len(new))]
    assert got == [("Arland", 1, day[11], day[19], day[14], 200), ("Arland", 2, day[55], day[63], day[57], 240)]


def test_shares_and_ranks(spark):
    rows = [(0, "Arland", "North", 30.0), (0, "Arland", "South", 10.0), (0, "Arland", None, None),
            (31, "Arland", "North", 20.0), (31, "Arland", "South", 20.0)]
    got = as_rows(G.province_share_of_country(observations(spark, rows)).collect())
    assert got == as_rows([
        ("Arland", "2020-03", "North", 30, 0.75, 1), ("Arland", "2020-03", "South", 10, 0.25, 2),
        ("Arland", "2020-03", None, None, None, 3),
        ("Arland", "2020-04", "North", -10, None, 2), ("Arland", "2020-04", "South", 10, None, 1)])


def test_spellings_of_one_place(spark):
    rows = [(0, "Arland", None, 30.5), (1, " ARLAND", "", 40.0), (2, "Arland", None, 31.0), (0, "Borea", "x", 5.0)]
    got = [tuple(r) for r in Q.split_series_overcount(observations(spark, rows)).collect()]
    assert got == [("arland", "", 2, 31, None, None)]


def test_history_keeps_changes_only(spark):
    loads = [datetime(2020, 3, 2, h) for h in (8, 9, 10)]
    rows = [(1, START, None, "Arland", None, v, None, None, "f.csv", t) for v, t in zip((5.0, 5.0, 4.0), loads)]
    got = Q.series_day_history(spark.createDataFrame(rows + rows, DELIVERY_SCHEMA)).orderBy("version").collect()
    assert [(r.version, r.confirmed, r.valid_from, r.valid_to) for r in got] == [
        (1, 5.0, loads[0], loads[2]), (2, 4.0, loads[2], None)]
