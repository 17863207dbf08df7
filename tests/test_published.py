"""Reports of earlier days and estimates made from what was known then."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from epitrends.plans import analyses as A
from epitrends.plans import jobs
from epitrends.plans import published as R
from epitrends.plans.quality import utc_date
from epitrends.sources.tables import read_observations

from golden import golden
from table_helpers import as_rows, data_dir


def test_each_report_equals_the_report_over_the_rows_loaded_by_then(spark):
    obs = golden(spark, with_header=True)
    reports = R.monthly_cfr_as_published(obs)
    days = [r[0] for r in obs.select(utc_date("ingested_at")).distinct().collect()]
    assert reports.select("report_date").distinct().count() == len(days) > 3
    for day in days:
        then = A.world_monthly_cfr(obs.where(utc_date("ingested_at") <= F.lit(day)))
        assert as_rows(reports.where(F.col("report_date") == F.lit(day)).drop("report_date").collect()) == as_rows(then.collect())


def test_the_situation_report_leaves_its_parts_queryable(spark):
    report = jobs.country_situation_report(spark, data_dir("odd"), show=False, table="epitrends_test.situation")
    for name, column, own in (("country_latest_cases", "cases", "cases"), ("deaths_by_country", "deaths", "deaths"),
                              ("cfr_by_country", "cfr", "cfr"), ("active_cases_by_country", "active", "active"),
                              ("country_peak_day", "new_cases", "peak_new_cases")):
        named = as_rows(spark.sql(f"SELECT country, {column} FROM {name} WHERE {column} IS NOT NULL").collect())
        assert named and named == as_rows(report.where(F.col(own).isNotNull()).select("country", own).collect())


def errors(rows):
    known = [r for r in rows if r.reported is not None]
    return sum(abs(r.nowcast - r.final_total) for r in known), sum(abs(r.reported - r.final_total) for r in known)


def test_estimates_come_closer_than_first_reports(spark):
    estimated, reported = errors(R.nowcast_world_totals(read_observations(spark, data_dir("sf0.1"))).collect())
    assert estimated < 0.75 * reported


def test_estimates_use_nothing_loaded_later(spark):
    obs = read_observations(spark, data_dir("odd"))
    rows = {r.observation_date: r for r in R.nowcast_world_totals(obs).collect()}
    final = {r.observation_date: r.cum_cases for r in A.world_daily_totals(A.dated(obs)).collect()}
    assert {d: r.final_total for d, r in rows.items()} == final
    for day in (date(2020, 7, 1), date(2021, 2, 14)):
        known = obs.where(F.col("ingested_at") < F.lit(datetime.combine(day + timedelta(2), datetime.min.time())))
        then = {r.observation_date: r for r in R.nowcast_world_totals(known).collect()}[day]
        assert then.nowcast == pytest.approx(rows[day].nowcast, rel=1e-12) and then.reported == rows[day].reported
        assert then.reported == {r.observation_date: r.cum_cases for r in A.world_daily_totals(known).collect()}[day]
