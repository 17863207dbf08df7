"""Properties that hold for any input: partitioning, duplicates and the two increment orders."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitrends.plans import analyses as A
from epitrends.plans import trends as T
from epitrends.schema import DELIVERY_SCHEMA

from table_helpers import as_rows, data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "observations.parquet"))


ANALYSES = [
    A.world_monthly_cfr,
    A.monthly_new_cases,
    A.top_days,
    A.deaths_by_country,
    A.country_latest_cases,
    T.world_daily_carry_forward_totals,
    T.country_daily_new_cases,
    T.latest_totals_rollup,
]


@pytest.mark.parametrize("analysis", ANALYSES, ids=lambda f: f.__name__)
def test_results_survive_repartitioning(odd, analysis):
    assert as_rows(analysis(odd).collect()) == as_rows(analysis(odd.repartition(13, "sno")).collect())


def test_duplicating_rows_changes_only_the_row_sum(odd):
    doubled = odd.unionByName(odd)
    assert doubled.select(F.sum("confirmed")).first()[0] > 0
    assert A.confirmed_row_sum(doubled).first()[0] == pytest.approx(2 * A.confirmed_row_sum(odd).first()[0], abs=1)
    for analysis in (A.world_monthly_cfr, A.top_days, A.deaths_by_country, T.series_daily_increments):
        assert as_rows(analysis(doubled).collect()) == as_rows(analysis(odd).collect())


def test_time_order_increments_add_up_to_the_last_total(odd):
    months = A.world_monthly(A.dated(odd), measures=["confirmed"]).orderBy("m").collect()
    new = [r.new_cases for r in A.monthly_new_cases(odd, order="time").collect()]
    assert sum(new) == months[-1].confirmed
    value_new = A.monthly_new_cases(A.dated(odd), order="value").collect()
    assert sum(r.new_cases for r in value_new) == max(r.confirmed for r in months)


counts = st.lists(st.integers(min_value=0, max_value=50), min_size=2, max_size=12)


@settings(max_examples=8, deadline=None)
@given(steps=counts)
def test_orders_agree_when_totals_never_fall(spark, steps):
    from datetime import date, datetime, timedelta

    total, rows = 0, []
    for i, step in enumerate(steps):
        total += step
        d = date(2020, 1, 1) + timedelta(days=i)
        rows.append((i, d, None, "Arland", "u", float(total), 0.0, 0.0, "f", datetime(2020, 6, 1)))
    obs = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    by_value = sorted(A.top_days(obs, k=None, order="value").collect())
    by_time = sorted(A.top_days(obs, k=None, order="time").collect())
    assert by_value == by_time


SHARED = [
    A.cfr_by_country,
    A.deaths_by_country,
    A.world_recovered,
    A.top_series_by_cases,
    A.cfr_by_country_month,
    A.world_monthly_cfr,
    A.monthly_new_cases,
    A.world_latest_cases,
    A.country_latest_cases,
    A.top_days,
    T.series_daily_increments,
    T.world_daily_carry_forward_totals,
    T.active_cases_by_country,
    T.latest_totals_rollup,
    T.country_weekly_growth,
]


@pytest.mark.parametrize("analysis", SHARED, ids=lambda f: f.__name__)
def test_peak_analyses_run_unchanged_on_the_series_day_table(odd, analysis):
    from epitrends.plans.storage import dedupe_series_days

    assert as_rows(analysis(dedupe_series_days(odd)).collect()) == as_rows(analysis(odd).collect())
