"""Physical plans: no Python in the hot path, filters and columns pushed to the scan, small windows."""

from __future__ import annotations

import os

import pytest

from epitrends.plans import analyses as A
from epitrends.plans import trends as T
from epitrends.sources import lines as L

from table_helpers import data_dir


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def obs(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "observations.parquet"))


@pytest.mark.parametrize(
    "analysis",
    [A.world_monthly_cfr, A.top_days, A.country_latest_cases, T.world_daily_carry_forward_totals, T.series_daily_increments],
    ids=lambda f: f.__name__,
)
def test_no_python_and_pruned_scans(obs, analysis):
    text = plan(analysis(obs))
    assert "Python" not in text and "ArrowEvalPython" not in text
    assert "source_file" not in text.split("ReadSchema")[1].split("\n")[0]


def test_latest_day_filter_reaches_the_scan(obs):
    text = plan(A.world_latest_cases(obs))
    assert "PushedFilters: [IsNotNull(observation_date), EqualTo(observation_date,ScalarSubquery" in text


def test_unpartitioned_windows_only_after_aggregation(obs):
    df = A.world_monthly_cfr(obs)
    df.collect()
    physical = df._jdf.queryExecution().executedPlan()
    text = physical.toString()
    window_at = text.find("Window [")
    assert window_at >= 0
    assert "HashAggregate" in text[window_at:]


def test_line_scan_is_one_narrow_stage(spark):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "observation_lines.parquet"))
    text = plan(L.scan_observation_lines(lines))
    assert "Exchange" not in text and "Python" not in text


def test_bucketed_series_days_need_no_shuffle(spark, obs):
    from epitrends.plans.storage import save_series_days_bucketed

    table = save_series_days_bucketed(obs, "epitrends_test.series_days_bucketed", buckets=4)
    df = T.series_daily_increments(table)
    text = plan(df)
    assert "Exchange" not in text
    assert sorted(df.collect(), key=repr) == sorted(T.series_daily_increments(obs).collect(), key=repr)
