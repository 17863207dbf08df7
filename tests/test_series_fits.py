"""Repaired counters and periods of steady growth against exhaustive answers, names against all pairs."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import lru_cache

import numpy as np
import pytest

from epitrends.plans import places, series_fits
from epitrends.plans.trends import series_daily_increments
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.sources.tables import read_observations

from table_helpers import data_dir

START = date(2020, 3, 1)


def observations(spark, rows):
    """Made-up rows (day number, country, province, confirmed)."""
    return spark.createDataFrame(
        [(i, None if d is None else START + timedelta(d), p, c, None, v, None, None, "f.csv", datetime(2020, 3, 1))
         for i, (d, c, p, v) in enumerate(rows)], DELIVERY_SCHEMA)


def test_the_nearest_sequence_that_never_falls():
    rng = random.Random(1)
    for _ in range(300):
        values = [rng.choice([None, 0.0, 1.0, 2.5, 7.0, 9.0]) for _ in range(rng.randrange(9))]
        known = [v for v in values if v is not None]
        # The fitted value of each day is the largest, over starts, of the smallest mean, over ends.
        expected = iter([max(min(np.mean(known[a:b + 1]) for b in range(i, len(known))) for a in range(i + 1))
                         for i in range(len(known))])
        assert series_fits.never_falling(values) == pytest.approx([None if v is None else next(expected) for v in values])


def test_repaired_counters_on_a_table(spark):
    obs = read_observations(spark, data_dir("odd"))
    rows = series_fits.repaired_series_counters(obs).collect()
    assert len(rows) == series_daily_increments(obs).count()
    series = {}
    for r in sorted(rows, key=lambda r: r.observation_date):
        series.setdefault((r.country, r.province), []).append(r)
    fell = 0
    for own in series.values():
        for measure in ("confirmed", "deaths"):
            raw = [r[measure] for r in own if r[measure] is not None]
            fixed = [r[f"repaired_{measure}"] for r in own if r[measure] is not None]
            assert fixed == sorted(fixed) and sum(fixed) == pytest.approx(sum(raw))
            assert raw != sorted(raw) or fixed == raw
            assert all(r[f"repaired_{measure}"] is None for r in own if r[measure] is None)
            fell += raw != sorted(raw)
    assert fell > 5


def test_periods_cost_no_more_than_any_other_split():
    rng = np.random.default_rng(2)
    for n in (1, 5, 9, 14, 30, 41):
        day = np.cumsum(rng.integers(1, 4, n)).astype(float) + 18_000
        y = np.abs(np.cumsum(rng.normal(0, 1.5, n)))

        def error(a, b):
            if b - a == 1:
                return 0.0
            line = np.polyfit(day[a:b] - day[a], y[a:b], 1)
            return float(((np.polyval(line, day[a:b] - day[a]) - y[a:b]) ** 2).sum())

        @lru_cache(None)
        def cheapest(end):
            return min([error(0, end) + 2] + [cheapest(s) + error(s, end) + 2 for s in range(5, end - 4)])

        found = series_fits.steady_periods(day, y, least=5, price=2.0)
        assert [a for a, _, _ in found] == [0, *(b + 1 for _, b, _ in found[:-1])] and found[-1][1] == n - 1
        assert n < 10 or all(b - a >= 4 for a, b, _ in found)
        assert sum(error(a, b + 1) + 2 for a, b, _ in found) == pytest.approx(cheapest(n), abs=1e-6)
        for a, b, slope in found:
            assert slope is None if a == b else slope == pytest.approx(np.polyfit(day[a:b + 1] - day[a], y[a:b + 1], 1)[0], abs=1e-6)


def test_a_change_of_trend_is_found(spark):
    new = [round(2.718281828 ** (0.1 * d)) for d in range(40)] + [round(2.718281828 ** (4 - 0.05 * d)) for d in range(40)]
    rows = [(d, "Arland", "North", float(sum(new[:d + 1]))) for d in range(80)] + [(3, None, None, 5.0)]
    got = series_fits.country_trend_changes(observations(spark, rows + rows[:9])).orderBy("country", "segment").collect()
    assert tuple(got[0]) == (None, 1, START + timedelta(3), START + timedelta(3), None)
    assert 1 < len(got) < 6 and got[1].daily_growth > 0.05 and got[-1].daily_growth == pytest.approx(-0.05, abs=0.01)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_alike_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    names = ["", "a", "ab", "Öst", "Ost", "North Arland", "Arland, Nort", "x" * 150]
    names += ["".join(rng.choice("abé ") for _ in range(rng.randrange(1, 7))) for _ in range(50)]
    rows = [(rng.choice([None, *range(6)]), rng.choice(names), rng.choice([None, *names[:9]]), 1.0) for _ in range(400)]
    rows += [(1, "x" * 150, "y", 1.0), (1, "x" * 148, "y", 1.0), (2, " X" + "x" * 147, "Y ", 1.0), (2, None, "y", 1.0)]
    days = {}
    for d, c, p, _ in rows:
        if c is not None:
            days.setdefault((c.strip(" ").lower(), (p or "").strip(" ").lower()), set()).update([] if d is None else [d])
    expected = []
    for a in days:
        for b in days:
            distance = edits(a[0], b[0]) + edits(a[1], b[1]) if a < b else 9
            if distance <= 2:
                expected.append((*a, *b, distance, len(days[a] & days[b])))
    got = [tuple(r) for r in places.misspelt_place_names(observations(spark, rows + rows[:50])).collect()]
    assert len(expected) > 50 and sorted(got) == sorted(expected)
