"""The analyses on the hand-made table, against values worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from epitrends.plans import analyses as A
from epitrends.plans import trends as T

from golden import golden


@pytest.fixture(scope="module")
def obs(spark):
    return golden(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_whole_table_totals(obs):
    assert rows(A.confirmed_row_sum(obs)) == [(498,)]
    assert rows(A.deaths_recoveries_totals(obs)) == [(498, 18.0, 80)]
    assert rows(A.deaths_country_peak_sum(obs)) == [(18.0,)]
    assert rows(A.recovered_country_peak_sum(obs)) == [(80,)]
    assert rows(A.world_deaths(obs)) == [(27,)]
    assert rows(A.world_recovered(obs)) == [(97,)]


def test_cfr_by_country_uses_peaks_not_sums(obs):
    got = rows(A.cfr_by_country(obs))
    assert got[-1] == ("Cyra", None)
    assert got[0] == ("Dorn", pytest.approx(1 / 3.5))
    assert dict(got[1:3]) == {"Arland": pytest.approx(0.1), "Borea": pytest.approx(0.1)}


def test_deaths_by_country_and_top(obs):
    assert as_dict(A.deaths_by_country(obs)) == {"Arland": 16, "Borea": 10, "Dorn": 1, "Cyra": 0}
    assert rows(A.top_countries_by_deaths(obs, 2)) == [("Arland", 16), ("Borea", 10)]
    assert rows(A.top_series_by_cases(obs)) == [("Arland", 100)]


def test_cfr_by_country_month_sorted_as_text(obs):
    got = rows(A.cfr_by_country_month(obs))
    assert [(c, m) for c, m, _ in got] == [
        ("Arland", "1-2021"), ("Arland", "10-2020"), ("Arland", "9-2020"),
        ("Borea", "1-2021"), ("Borea", "10-2020"), ("Borea", "9-2020"),
        ("Cyra", "1-2021"), ("Cyra", "10-2020"), ("Dorn", "9-2020"),
    ]
    cfr = {(c, m): v for c, m, v in got}
    assert cfr[("Arland", "9-2020")] == pytest.approx(4 / 30)
    assert cfr[("Borea", "9-2020")] == pytest.approx(0.075)
    assert cfr[("Arland", "1-2021")] == pytest.approx(0.125)
    assert cfr[("Cyra", "10-2020")] is None


def test_country_daily_and_latest(obs):
    daily = {(r[0], r[1]): r[2] for r in A.country_daily_cases(obs).collect()}
    assert daily[(date(2020, 9, 29), "Arland")] == 14
    assert daily[(date(2020, 9, 29), "Dorn")] == 3
    assert daily[(date(2020, 9, 30), "Arland")] == 38
    assert daily[(date(2021, 1, 31), "Arland")] == 105
    assert rows(A.world_latest_cases(obs)) == [(175,)]
    assert rows(A.country_latest_cases(obs)) == [("Arland", 105), ("Borea", 70), ("Dorn", 3), ("Cyra", 0)]


def test_daily_increments_in_both_orders(obs):
    assert rows(A.world_daily_totals(obs)) == [
        (date(2020, 9, 29), 37), (date(2020, 9, 30), 78), (date(2020, 10, 31), 180), (date(2021, 1, 31), 175)
    ]
    assert rows(A.top_days(obs, k=None, order="value")) == [
        ("1-31-2021", 97), ("9-30-2020", 41), ("9-29-2020", 37), ("10-31-2020", 5)
    ]
    assert rows(A.top_days(obs, k=None, order="time")) == [
        ("10-31-2020", 102), ("9-30-2020", 41), ("9-29-2020", 37), ("1-31-2021", -5)
    ]
    assert rows(A.peak_day(obs)) == [("1-31-2021", 97)]
    assert rows(A.peak_day(obs, order="time")) == [("10-31-2020", 102)]


def test_monthly_totals_previous_and_cfr(obs):
    assert rows(A.world_monthly_totals(obs)) == [("2020-09", 81, 10), ("2020-10", 180, 19), ("2021-01", 175, 23)]
    assert rows(A.world_monthly_previous(obs)) == [
        ("2020-09", 81, 0, 10, 0), ("2020-10", 180, 175, 19, 10), ("2021-01", 175, 81, 23, 19)
    ]
    assert rows(A.world_monthly_cfr(obs)) == [
        ("2020-09", 81, 10, "0.12"), ("2020-10", 5, 9, "1.80"), ("2021-01", 94, 4, "0.04")
    ]
    assert rows(A.world_monthly_cfr(obs, order="time")) == [
        ("2020-09", 81, 10, "0.12"), ("2020-10", 99, 9, "0.09"), ("2021-01", -5, 4, "-0.80")
    ]


def test_monthly_labels_in_both_orders(obs):
    assert rows(A.monthly_cumulative_cases(obs)) == [("9-2020", 81), ("1-2021", 175), ("10-2020", 180)]
    assert rows(A.monthly_new_cases(obs)) == [("9-2020", 81), ("1-2021", 94), ("10-2020", 5)]
    assert rows(A.monthly_new_cases(obs, order="time")) == [("9-2020", 81), ("10-2020", 99), ("1-2021", -5)]


def test_header_row_adds_a_null_period_and_leaves_dated_rows(spark):
    obs = golden(spark, with_header=True)
    got = rows(A.monthly_new_cases(obs))
    assert got[0] == (None, None)
    assert got[1:] == [("9-2020", 81), ("1-2021", 94), ("10-2020", 5)]
    assert rows(A.world_monthly_cfr(obs))[0] == (None, None, None, None)


def test_series_increments_and_revisions(obs):
    inc = {(r[0], r[1], r[2]): r[3:] for r in T.series_daily_increments(obs).collect()}
    assert inc[("Arland", "North", date(2021, 1, 31))] == (-20.0, 1.0, -50.0)
    assert inc[("Dorn", None, date(2020, 9, 29))] == (3.5, 1.0, None)
    assert inc[("Borea", "East", date(2020, 10, 31))] == (60.0, 4.0, 20.0)
    from epitrends.plans.quality import downward_revisions

    drops = {(r.country, r.province, r.measure): r.drop for r in downward_revisions(obs).collect()}
    assert drops == {("Arland", "North", "confirmed"): 20.0, ("Arland", "North", "recovered"): 50.0}


def test_carry_forward_keeps_silent_series(obs):
    got = {r[0]: (r[1], r[2]) for r in T.world_daily_carry_forward_totals(obs).collect()}
    assert len(got) == (date(2021, 1, 31) - date(2020, 9, 29)).days + 1
    assert got[date(2020, 9, 29)] == (37, 5)
    # Dorn (3.5) and Borea's unnamed series (40) stay counted after they fall silent.
    assert got[date(2020, 10, 31)] == (100 + 20 + 40 + 3 + 60 + 0, 5 + 10 + 3 + 1 + 4 + 0)
    assert got[date(2020, 10, 15)] == got[date(2020, 9, 30)]


def test_latest_totals_rollup_levels(obs):
    got = {(r.level, r.country, r.province): r.confirmed for r in T.latest_totals_rollup(obs).collect()}
    assert got[("series", "Dorn", None)] == 3
    assert got[("country", "Borea", None)] == 40 + 70
    assert got[("world", None, None)] == 80 + 25 + 40 + 70 + 3 + 0


def test_revision_impact(obs):
    assert rows(T.series_revision_impact(obs)) == [
        ("2020-09", 81, 81, 0, 0), ("2020-10", 180, 180, 0, 0), ("2021-01", 175, 195, 20, 1)
    ]
