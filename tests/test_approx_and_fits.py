"""Approximate and fitted results checked against exact computations on the odd tables."""

from __future__ import annotations

import math
import os

import pytest

from epitrends.plans import trends as T

from table_helpers import data_dir, duck

NEW_CASES_SQL = """
WITH peaks AS (
  SELECT observation_date, country, province, CAST(FLOOR(MAX(confirmed)) AS BIGINT) AS c
  FROM observations WHERE observation_date IS NOT NULL GROUP BY 1, 2, 3
), daily AS (
  SELECT country, observation_date, CAST(SUM(c) AS BIGINT) AS cases FROM peaks GROUP BY 1, 2
)
SELECT country, observation_date,
       CASE WHEN ROW_NUMBER() OVER w = 1 THEN cases ELSE cases - LAG(cases) OVER w END AS new_cases
FROM daily
WINDOW w AS (PARTITION BY country ORDER BY observation_date)
"""


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "observations.parquet"))


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("odd"))


def test_distinct_provinces_within_tolerance(odd, con):
    exact = dict(con.sql("SELECT country, COUNT(DISTINCT province) FROM observations GROUP BY country").fetchall())
    got = dict((r[0], r[1]) for r in T.approx_distinct_provinces(odd).collect())
    assert set(got) == set(exact)
    for country, n in exact.items():
        tolerance = 1 if n < 10 else 0.1 * n
        assert abs(got[country] - n) <= tolerance, country


def test_quantiles_are_values_of_the_right_rank(odd, con):
    values = {}
    for country, _, v in con.sql(NEW_CASES_SQL).fetchall():
        if v is not None:
            values.setdefault(country, []).append(v)
    got = {r.country: (r.p50, r.p90) for r in T.approx_new_case_quantiles(odd).collect()}
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, 0.01 * n)
        for q, value in zip((0.5, 0.9), got[country]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (country, q)


def test_growth_rate_matches_least_squares(odd, con):
    sql = f"""
    WITH inc AS ({NEW_CASES_SQL}),
    avg AS (
      SELECT a.country, a.observation_date,
             COALESCE((SELECT SUM(b.new_cases) FROM inc b
                       WHERE b.country IS NOT DISTINCT FROM a.country
                         AND b.observation_date BETWEEN a.observation_date - INTERVAL 6 DAY AND a.observation_date), 0) / 7.0 AS a7
      FROM inc a
    ), last AS (SELECT country, MAX(observation_date) AS d FROM avg GROUP BY country)
    SELECT l.country,
           regr_slope(CASE WHEN v.observation_date > l.d - INTERVAL 28 DAY AND v.a7 > 0 THEN ln(v.a7) END,
                      CASE WHEN v.observation_date > l.d - INTERVAL 28 DAY AND v.a7 > 0
                           THEN date_diff('day', l.d, v.observation_date) END) AS rate
    FROM last l JOIN avg v ON v.country IS NOT DISTINCT FROM l.country
    GROUP BY l.country
    """
    exact = dict(con.sql(sql).fetchall())
    got = {r.country: (r.growth_rate, r.doubling_days) for r in T.country_growth_rate(odd).collect()}
    assert set(got) == set(exact)
    for country, rate in exact.items():
        if rate is None or math.isnan(rate):  # fewer than two points
            assert got[country][0] is None
            continue
        assert got[country][0] == pytest.approx(rate, rel=1e-6, abs=1e-12)
        if rate > 0:
            assert got[country][1] == pytest.approx(math.log(2) / rate, rel=1e-6)
        else:
            assert got[country][1] is None


def test_reporting_lag_against_exact(odd, con):
    from epitrends.plans.quality import country_reporting_lag

    lags = {}
    sql = """SELECT country, date_diff('day', observation_date, CAST(timezone('UTC', ingested_at) AS DATE))
             FROM observations WHERE observation_date IS NOT NULL"""
    for country, lag in con.sql(sql).fetchall():
        lags.setdefault(country, []).append(lag)
    got = {r.country: r for r in country_reporting_lag(odd).collect()}
    assert set(got) == set(lags)
    for country, vs in lags.items():
        vs.sort()
        n = len(vs)
        row = got[country]
        assert row.rows == n and row.max_lag_days == vs[-1]
        assert row.late_share == pytest.approx(sum(v > 7 for v in vs) / n)
        for q, value in ((0.5, row.p50_lag_days), (0.9, row.p90_lag_days)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
