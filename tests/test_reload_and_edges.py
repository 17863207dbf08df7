"""Loads that don't disturb each other, exact totals, and odd texts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import functions as F

from epitrends.functions.expressions import delivery_date, lenient_number
from epitrends.plans import analyses as A
from epitrends.plans import jobs
from epitrends.plans.models import country_logistic_fit
from epitrends.plans.trends import active_cases_by_country, world_daily_carry_forward_totals
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.sources.tables import create_observation_table, declare_and_load, drop_table
from epitrends.streaming import deliveries as S


def observation(day, confirmed, country="Testland", province=None):
    return (1, day, province, country, None, confirmed, 0.0, 0.0, "daily/x.csv", datetime(2020, 3, 1))


def table(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_each_load_keeps_its_own_rows(spark):
    one, two = (table(spark, [observation(date(2020, 3, 1), v)]) for v in (1.0, 2.0))
    first, second = declare_and_load(spark, one), declare_and_load(spark, two)
    assert [r.confirmed for r in second.collect() + first.collect()] == [2.0, 1.0]
    with ThreadPoolExecutor(2) as pool:
        loaded = list(pool.map(lambda df: declare_and_load(spark, df), (one, two)))
    assert [df.first().confirmed for df in loaded] == [1.0, 2.0]


def test_a_dropped_table_starts_empty(spark):
    name = "epitrends_test.dropped"
    declare_and_load(spark, table(spark, [observation(date(2020, 3, 1), 1.0)]), name)
    drop_table(spark, name)
    create_observation_table(spark, name)
    assert spark.table(name).count() == 0


def test_carried_totals_are_exact(spark):
    values = [5.7, 15.6, 17.2, 24.8, 35.1, 39.8, 55.0]
    obs = table(spark, [observation(date(2020, 3, i + 1), v) for i, v in enumerate(values)])
    assert [r.confirmed for r in world_daily_carry_forward_totals(obs).collect()] == [5, 15, 17, 24, 35, 39, 55]


def test_latest_date_reduces_rows_before_the_first_shuffle(spark):
    obs = table(spark, [observation(date(2020, 3, 1), 1.0)])
    for analysis in (A.country_latest_cases, active_cases_by_country):
        plan = analysis(obs)._jdf.queryExecution().sparkPlan().toString()
        scans = [part for part in plan.split("\n") if "Scan" in part or "partial_max" in part]
        assert scans and "partial_max" in scans[-2]


def test_a_whole_job_shows_its_tables_from_one_reduction(spark, capsys):
    obs = table(spark, [observation(date(2020, m, 1), 10.0 * m) for m in (3, 4)])
    shown = jobs.analyse_loaded(obs, A.world_monthly_cfr, [A.series_monthly_peaks, A.world_monthly_totals])
    assert sorted(map(tuple, shown.collect())) == sorted(map(tuple, A.world_monthly_cfr(obs).collect()))


def test_numbers_and_dates_match_whole_texts(spark):
    row = spark.range(1).select(
        lenient_number(F.lit("12\r")).alias("a"), lenient_number(F.lit("12\n")).alias("b"),
        delivery_date(F.lit("001/2/2020")).alias("c"), delivery_date(F.lit("1/02/2020")).alias("d")).first()
    assert (row.a, row.b, row.c, row.d) == (None, None, None, date(2020, 1, 2))


def test_a_country_without_counts_keeps_its_name(spark):
    fit = country_logistic_fit(table(spark, [observation(date(2020, 3, 1), None, "Silentia")])).first()
    assert (fit.country, fit.converged) == ("Silentia", False)


def test_a_file_with_an_old_time_is_still_read(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for day, age in ((1, 0), (2, 8 * 86400), (3, 0)):
        table(spark, [observation(date(2020, 3, day), float(day))]).coalesce(1).write.mode("append").parquet(landing)
        newest = max((os.path.join(landing, f) for f in os.listdir(landing) if f.startswith("part")), key=os.path.getctime)
        os.utime(newest, (time.time() - age,) * 2)
        S.run_until_caught_up(S.world_daily_totals_stream(S.read_delivery_stream(spark, landing), out))
    assert sorted(r.cum_cases for r in S.read_world_daily_totals(spark, out).collect()) == [1, 2, 3]


def test_from_a_delivered_text_file_to_the_dashboard(spark, tmp_path):
    (tmp_path / "observations.csv").write_text(
        "SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered\n"
        '1,2020-03-01,"North, upper",Testland,x,10,1,0\n'
        "2,2020-04-01,,Testland,x,30.0,3,\n"
        "3,2020-04-01,,Otherland,x,40,8,5\n")
    source, reports = str(tmp_path), str(tmp_path / "reports")
    loaded = jobs.monthly_cumulative_cases(spark, source, show=False)
    assert {tuple(r) for r in loaded.collect()} == {(None, None), ("3-2020", 10), ("4-2020", 70)}  # the header has no date
    jobs.export_reports(spark, source, folder=reports)
    deaths = jobs.dash_top_deaths(spark, reports, k=2)  # the header comes last
    assert [tuple(r) for r in deaths.collect()] == [("Otherland", "8"), ("Testland", "4")]
    assert jobs.observation_quality_report(spark, source).count() == 1


def test_a_job_resumes_in_its_folder(spark, tmp_path):
    table(spark, [observation(date(2020, 3, 1), 1.0)]).write.parquet(str(tmp_path / "a" / "observations.parquet"))
    table(spark, [observation(date(2020, 3, 2), 2.0)]).write.parquet(str(tmp_path / "b" / "observations.parquet"))
    for name in "ab":
        merged = jobs.merge_corrections(spark, str(tmp_path / name), folder=str(tmp_path / "merged"))
    assert merged.count() == 2
