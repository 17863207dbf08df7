"""Stored tables: overwrite loads, month partitions, export round trips, upserts and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from epitrends.plans import analyses as A
from epitrends.plans import publishing as P
from epitrends.plans import storage as S
from epitrends.plans.exports import export_reports
from epitrends.plans.quality import utc_date
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.sources.snapshots import read_version, unused_folders
from epitrends.sources.tables import declare_and_load, write_observations_by_month

from table_helpers import as_rows, data_dir
from golden import golden


def fresh(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"epitrends-{label}-")


def test_loading_twice_leaves_one_copy(spark):
    obs = golden(spark)
    table = "epitrends_test.observations"
    declare_and_load(spark, obs.limit(3), table, drop_first=True)
    declare_and_load(spark, obs, table)
    loaded = declare_and_load(spark, obs, table)
    assert loaded.count() == obs.count()
    assert loaded.columns == [
        "sno", "observation_date", "province", "country", "last_update", "confirmed", "deaths", "recovered"
    ]


def test_month_partitions_are_pruned(spark):
    path = os.path.join(fresh("by-month"), "t")
    stored = write_observations_by_month(golden(spark, with_header=True), path)
    assert stored.count() == 17
    assert stored.where(F.col("month").isNull()).count() == 1
    one_month = stored.where(F.col("month") == "2020-10")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2020-10" in plan
    assert one_month.count() == 4


def _deliveries(spark):
    # Made-up deliveries: a correction loaded later with a lower value, a tie on load time.
    t1, t2 = datetime(2020, 5, 2, 8), datetime(2020, 5, 9, 8)
    rows = [
        (1, date(2020, 5, 1), None, "Arland", "u", 10.0, 1.0, 0.0, "a", t1),
        (2, date(2020, 5, 1), None, "Arland", "u", 8.0, 1.0, 0.0, "b", t2),
        (3, date(2020, 5, 1), "N", "Arland", "u", 5.0, 0.0, 0.0, "a", t1),
        (None, date(2020, 5, 1), "N", "Arland", "u", 7.0, 0.0, 0.0, "a", t1),
        (4, date(2020, 6, 1), "N", "Arland", "u", 9.0, 0.0, 0.0, "b", t2),
        (5, None, "N", "Arland", "u", 9.0, 0.0, 0.0, "b", t2),
        (6, date(2020, 6, 1), "N", None, "u", 9.0, 0.0, 0.0, "b", t2),
    ]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_merge_corrections_latest_wins_and_is_idempotent(spark):
    d = _deliveries(spark)
    target = os.path.join(fresh("merge"), "t")
    once = as_rows(S.merge_corrections(d, target).collect())
    assert as_rows(S.merge_corrections(d, target).collect()) == once
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in once}
    assert got == {
        ("Arland", None, date(2020, 5, 1)): (2, 8.0),
        ("Arland", "N", date(2020, 5, 1)): (3, 5.0),
        ("Arland", "N", date(2020, 6, 1)): (4, 9.0),
    }
    stepwise = os.path.join(fresh("merge-steps"), "t")
    for day in sorted({r.ingested_at for r in d.collect()}):
        S.merge_corrections(d.where(F.col("ingested_at") == day), stepwise)
    assert as_rows(S.read_partitioned(spark, stepwise, S.MERGED_SCHEMA).collect()) == once


def test_a_merge_that_stops_at_any_step_loses_nothing(spark, monkeypatch):
    deliveries = _deliveries(spark)
    first, second = (deliveries.where(F.month("ingested_at") == 5).where(F.dayofmonth("ingested_at") == d) for d in (2, 9))
    target = os.path.join(fresh("merge-stops"), "t")
    before = as_rows(S.merge_corrections(first, target).collect())

    class Stopped(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stopped

    for step in ("publish", "latest_row_wins", "new_folder"):
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(S, step, stop)
            S.merge_corrections(second, target)
        assert as_rows(S.read_partitioned(spark, target, S.MERGED_SCHEMA).collect()) == before
    reader = S.read_partitioned(spark, target, S.MERGED_SCHEMA)
    merged = as_rows(S.merge_corrections(second, target).collect())
    whole = os.path.join(fresh("merge-whole"), "t")
    assert merged == as_rows(S.merge_corrections(deliveries, whole).collect())
    assert as_rows(reader.collect()) == before  # who began to read earlier isn't disturbed
    assert len(unused_folders(spark, target)) == 2  # the first merge's, and that of the merge stopped before its last step


def test_a_damaged_table_is_not_taken_for_a_new_one(spark):
    target = os.path.join(fresh("damaged"), "t")
    S.merge_corrections(_deliveries(spark), target)
    for name in os.listdir(f"{target}/_versions"):
        if name.isdigit():
            with open(f"{target}/_versions/{name}", "w") as f:
                f.write("{")
    with pytest.raises(Exception):
        S.merge_corrections(_deliveries(spark), target)


def test_incremental_load_resumes_after_a_stop(spark):
    obs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "observations.parquet"))
    expected = as_rows(A.world_daily_totals(obs).collect())
    state = fresh("incremental")
    partial = S.incremental_world_daily_totals(obs, state, stop_after=200)
    assert as_rows(partial.collect()) != expected
    days = sorted(r[0] for r in obs.select(utc_date("ingested_at")).distinct().collect())
    assert list(read_version(spark, state).values()) == [days[199].isoformat()]
    resumed = S.incremental_world_daily_totals(obs, state)
    assert as_rows(resumed.collect()) == expected
    assert max(read_version(spark, state).values()) == days[-1].isoformat()


def test_incremental_totals_are_right_after_every_batch(spark, monkeypatch):
    monkeypatch.setattr(S, "MOST_RUNS", 1)
    obs = golden(spark, with_header=True)
    state = fresh("incremental-steps")
    days = sorted(r[0] for r in obs.select(utc_date("ingested_at")).distinct().collect())
    assert len(days) > 3
    for day in days:
        got = as_rows(S.incremental_world_daily_totals(obs, state, stop_after=1).collect())
        assert got == as_rows(A.world_daily_totals(obs.where(utc_date("ingested_at") <= F.lit(day))).collect())
    assert len(read_version(spark, state)) <= 2
    assert as_rows(S.incremental_world_daily_totals(obs, state).collect()) == got


def test_a_batch_merged_again_does_not_double_count(spark):
    obs = golden(spark)
    state = fresh("replay")
    for rows in (obs, obs.where(F.col("sno") <= 8)):
        months = S.merge_series_day_peaks(rows, f"{state}/series_days")
        S.refresh_world_daily(spark, f"{state}/series_days", f"{state}/world_daily", months)
    got = as_rows(S.read_partitioned(spark, f"{state}/world_daily", S.TOTALS_SCHEMA).collect())
    assert got == as_rows(A.world_daily_totals(obs).collect())


def test_files_are_published_whole_and_replaced(spark, monkeypatch):
    good = [f"{i},2020-05-0{i},North,Arland,u,{i}0,1,0" for i in range(1, 6)]
    bad = good[:3] + ["<html>", "junk"]

    def lines(files):
        rows = [(n * 100 + i, name, i + 1, text) for n, (name, texts) in enumerate(files.items()) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")

    def published():
        return sorted((r.file_name, r.line_no, r.confirmed) for r in P.read_published(spark, folder).collect())

    folder = os.path.join(fresh("files"), "t")
    first = lines({"a.csv": good + good[:1], "b.csv": good[:2], "c.csv": bad})
    verdicts = P.publish_checked_files(first, folder, f"{folder}-run1").collect()
    assert {tuple(r) for r in verdicts} == {("a.csv", 6, 0, True, 6), ("b.csv", 2, 0, True, 2), ("c.csv", 5, 2, False, 0)}
    before = published()
    assert len(before) == 8 and spark.read.parquet(f"{folder}-run1/held_back").count() == 5

    second = lines({"b.csv": good[3:4], "c.csv": good, "a.csv": bad})  # "a.csv" keeps its earlier rows
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(P, "publish", lambda *_: 1 / 0)
        P.publish_checked_files(second, folder, f"{folder}-run2")
    assert published() == before
    for run in ("run3", "run4"):
        P.publish_checked_files(second, folder, f"{folder}-{run}")
        assert published() == [r for r in before if r[0] == "a.csv"] + [("b.csv", 1, 40.0)] + [
            ("c.csv", i, i * 10.0) for i in range(1, 6)]
