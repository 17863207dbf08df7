"""Reproduction numbers, similar curves and stored summaries against plain recomputations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from epitrends.plans import curves, summaries
from epitrends.plans.growth import country_increases
from epitrends.plans.trends import series_daily_increments
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.sources.tables import read_observations

from table_helpers import data_dir

START = date(2020, 3, 1)


def observations(spark, rows):
    """Made-up rows (day number, country, confirmed)."""
    return spark.createDataFrame(
        [(i, None if d is None else START + timedelta(d), None, c, None, v, None, None, "f.csv", datetime(2020, 3, 1))
         for i, (d, c, v) in enumerate(rows)], DELIVERY_SCHEMA)


def share_below(shape: int, x: float) -> float:
    """Share of a gamma distribution of rate 1 below ``x``: that of at least ``shape`` events of a Poisson one."""
    return 1 - math.fsum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape))


def test_gamma_quantiles_have_their_share_below():
    shapes = np.array([1, 2, 3, 7, 40, 1000, 30_000])
    for share, start in ((0.025, -curves.NORMAL_97_5), (0.975, curves.NORMAL_97_5)):
        for shape, x in zip(shapes, curves.gamma_quantiles(shapes, share, start)):
            assert share_below(int(shape), x) == pytest.approx(share, abs=1e-8)


def test_gamma_quantiles_of_huge_shapes_are_nearly_normal():
    shape = np.array([1e7, 1e9])
    got = curves.gamma_quantiles(shape, 0.975, curves.NORMAL_97_5)
    assert (got - shape) / np.sqrt(shape) == pytest.approx([curves.NORMAL_97_5] * 2, abs=1e-3)


def test_reproduction_number_equals_a_day_by_day_sum(spark):
    obs = read_observations(spark, data_dir("odd"))
    daily = defaultdict(dict)
    for r in country_increases(obs).collect():
        daily[r.country][r.observation_date] = max(r.new_cases, 0)
    got = curves.country_reproduction_number(obs.unionByName(obs)).collect()
    assert len(got) == sum(map(len, daily.values())) and None in daily
    missing = 0
    for r in got:
        def cases(back):
            return daily[r.country].get(r.observation_date - timedelta(back), 0)

        a = sum(cases(t) for t in range(7))
        b = sum(w * cases(t + s) for t in range(7) for s, w in enumerate(curves.SERIAL_INTERVAL, 1))
        if b == 0:
            missing += 1
            assert (r.r, r.r_low, r.r_high) == (None, None, None)
            continue
        assert r.r == pytest.approx((1 + a) / (0.2 + b)) and r.r_low < r.r_high
        if a < 30:
            assert share_below(1 + a, r.r_low * (0.2 + b)) == pytest.approx(0.025, abs=1e-7)
            assert share_below(1 + a, r.r_high * (0.2 + b)) == pytest.approx(0.975, abs=1e-7)
    assert missing


def test_a_known_reproduction_number_is_recovered(spark):
    cases = [10_000.0] * 12
    for _ in range(40):  # each case infects 1.3 others
        cases.append(1.3 * sum(w * cases[-s] for s, w in enumerate(curves.SERIAL_INTERVAL, 1)))
    rows = [(d, "Arland", float(sum(map(round, cases[:d + 1])))) for d in range(len(cases))]
    got = curves.country_reproduction_number(observations(spark, rows)).orderBy("observation_date").collect()
    assert all(r.r == pytest.approx(1.3, rel=0.01) and r.r_low < 1.3 < r.r_high for r in got[20:])


def aligned(a, b, reach):
    """Warped distance, cell by cell."""
    best = {(-1, -1): 0.0}
    for i in range(len(a)):
        for j in range(max(0, i - reach), min(len(b), i + reach + 1)):
            before = min(best.get(c, math.inf) for c in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
            best[i, j] = before + (a[i] - b[j]) ** 2
    return best[len(a) - 1, len(b) - 1]


def test_warped_distances_and_their_bounds():
    rng = np.random.default_rng(4)
    for length, reach in ((1, 3), (2, 1), (5, 9), (30, 4), (31, 7), (40, 0)):
        a, b = rng.random((6, length)), rng.random((6, length))
        exact = np.array([[aligned(x, y, reach) for y in b] for x in a])
        assert curves.warped_distances(a.T, b.T, reach) == pytest.approx(exact.diagonal())
        assert (curves.least_distances(a, b, reach) <= exact + 1e-12).all()


def test_pruning_loses_no_near_curve():
    rng = np.random.default_rng(5)
    peaks = rng.integers(0, 200, 60)
    shapes = np.exp(-((np.arange(200) - peaks[:, None]) / rng.integers(5, 30, 60)[:, None]) ** 2)
    shapes[7] = shapes[8]
    names = [f"c{i:02}" for i in range(60)]
    found, compared = curves.nearest_curves(names, shapes, names, shapes, 5, 10)
    assert compared < 60 * 59 / 2
    for i, name in list(enumerate(names))[::7]:
        expected = sorted((aligned(shapes[i], shapes[j], 10), names[j]) for j in range(60) if j != i)[:5]
        own = sorted((d, other) for n, other, d in found if n == name)[:5]
        assert [d for d, _ in own] == pytest.approx([d for d, _ in expected])


def test_similar_curves_of_a_table(spark, monkeypatch):
    obs = read_observations(spark, data_dir("odd"))
    daily = defaultdict(dict)
    for r in country_increases(obs).collect():
        daily[r.country][r.observation_date] = r.new_cases
    days = sorted(d for own in daily.values() for d in own)
    shapes = {}
    for country, own in daily.items():
        sums = [max(0, sum(own.get(days[0] + timedelta(t - s), 0) for s in range(7))) for t in range((days[-1] - days[0]).days + 1)]
        if country is not None and max(sums) > 0:
            shapes[country] = np.array(sums) / max(sums)
    monkeypatch.setattr(curves, "CURVES_PER_BLOCK", 40)
    got = defaultdict(list)
    for r in curves.similar_country_curves(obs.unionByName(obs)).orderBy("country", "rank").collect():
        got[r.country].append(r)
    assert got.keys() == shapes.keys()
    for country in sorted(shapes)[::40]:
        others = [c for c in sorted(shapes) if c != country]
        a, b = np.stack([shapes[country]] * len(others)), np.stack([shapes[c] for c in others])
        expected = sorted(zip(curves.warped_distances(a.T, b.T, 28), others))[:5]
        assert [r.distance for r in got[country]] == pytest.approx([d for d, _ in expected])
        assert [r["rank"] for r in got[country]] == [1, 2, 3, 4, 5]


def test_few_and_flat_curves(spark):
    rows = [(0, "A", 5.0), (9, "A", 9.0), (0, "B", 10.0), (9, "B", 18.0), (3, "Flat", 0.0), (4, None, 7.0), (None, "A", 3.0)]
    got = curves.similar_country_curves(observations(spark, rows)).orderBy("country").collect()
    assert [tuple(r) for r in got] == [("A", 1, "B", 0.0), ("B", 1, "A", 0.0)]
    assert curves.similar_country_curves(observations(spark, [])).collect() == []
    assert curves.country_reproduction_number(observations(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_percentiles_from_stored_summaries(spark, scratch, name):
    obs = read_observations(spark, data_dir(name))
    stored = summaries.write_daily_summaries(obs, f"{scratch}/summaries-{name}")
    values = defaultdict(list)
    for r in series_daily_increments(obs).where("new_confirmed IS NOT NULL").collect():
        for period in (f"{r.observation_date:%Y-%m}", f"{r.observation_date:%Y}", "all"):
            values[period].append(r.new_confirmed)
    got = {r.period: r for r in summaries.period_increase_quantiles(stored).collect()}
    assert got.keys() == values.keys()
    for period, own in values.items():
        own, n = np.sort(own), len(own)
        assert got[period].n == n
        for column, share in summaries.QUANTILES.items():
            value, rank = got[period][column], math.ceil(share * n)
            first, last = np.searchsorted(own, value) + 1, np.searchsorted(own, value, "right")
            assert first <= last and first - max(1, 0.01 * n) <= rank <= last + max(1, 0.01 * n)
