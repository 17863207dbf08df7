"""Streaming jobs on small delivery files written by the test, including a restart."""

from __future__ import annotations

import os
import random
import tempfile
import time
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from epitrends.plans import analyses as A
from epitrends.plans import storage as S
from epitrends.plans import trends as T
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.streaming import deliveries as D

from table_helpers import as_rows
from golden import golden


def land(spark, df, folder: str, name: str, order: int) -> None:
    """Write one delivery file and give it a modification time that sets its arrival order."""
    staging = tempfile.mkdtemp(prefix="epitrends-staging-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(staging, part), target)
    stamp = time.time() - 1000 + order
    os.utime(target, (stamp, stamp))


def deliveries_by_day(spark, obs, folder):
    days = sorted({r[0] for r in obs.select(F.to_date("ingested_at")).collect()})
    for i, day in enumerate(days):
        land(spark, obs.where(F.to_date("ingested_at") == day), folder, f"d{i:03d}", i)
    return days


@pytest.fixture()
def obs(spark):
    # The hand-made table plus a late correction and an undated row.
    late = spark.createDataFrame(
        [
            (17, "2020-09-29", "North", "Arland", "u", 12.0, 1.0, 0.0, "backfill/x.csv", "2020-11-15 09:00:00"),
            (18, None, None, "Dorn", "u", 1.0, 0.0, 0.0, "daily/x.csv", "2020-11-16 09:00:00"),
        ],
        "sno bigint, observation_date string, province string, country string, last_update string, "
        "confirmed double, deaths double, recovered double, source_file string, ingested_at string",
    ).select(*[F.col(f.name).cast(f.dataType) for f in DELIVERY_SCHEMA.fields])
    return golden(spark).unionByName(late)


def test_world_totals_stream_with_restart(spark, obs):
    base = tempfile.mkdtemp(prefix="epitrends-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    days = sorted({r[0] for r in obs.select(F.to_date("ingested_at")).collect()})
    half = len(days) // 2
    for i, day in enumerate(days[:half]):
        land(spark, obs.where(F.to_date("ingested_at") == day), landing, f"d{i:03d}", i)
    D.run_until_caught_up(D.world_daily_totals_stream(D.read_delivery_stream(spark, landing, 2), base))
    for i, day in enumerate(days[half:], start=half):
        land(spark, obs.where(F.to_date("ingested_at") == day), landing, f"d{i:03d}", i)
    D.run_until_caught_up(D.world_daily_totals_stream(D.read_delivery_stream(spark, landing, 2), base))
    got = as_rows(D.read_world_daily_totals(spark, base).collect())
    expected = as_rows(A.world_daily_totals(A.dated(obs)).collect())
    assert got == expected


def test_other_streams_equal_their_batch_definitions(spark, obs):
    base = tempfile.mkdtemp(prefix="epitrends-streams-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    deliveries_by_day(spark, obs, landing)

    out = os.path.join(base, "inc")
    D.run_until_caught_up(D.series_increments_stream(D.read_delivery_stream(spark, landing, 1), out))
    assert as_rows(D.read_series_increments(spark, out).collect()) == as_rows(T.series_daily_increments(obs).collect())

    out = os.path.join(base, "merge")
    D.run_until_caught_up(D.merge_corrections_stream(D.read_delivery_stream(spark, landing, 3), out))
    target = tempfile.mkdtemp(prefix="epitrends-merge-batch-")
    assert as_rows(D.read_merged(spark, out).collect()) == as_rows(S.merge_corrections(obs, target).collect())

    out = os.path.join(base, "latest")
    D.run_until_caught_up(D.country_latest_cases_stream(D.read_delivery_stream(spark, landing, 2), out))
    got = {r.country: (r.latest_date, r.cases) for r in D.read_country_latest_cases(spark, out).collect()}
    assert got["Arland"][1] == 105 and got["Dorn"][1] == 3 and got["Cyra"][1] == 0

    out = os.path.join(base, "late")
    D.run_until_caught_up(D.late_rows_stream(D.read_delivery_stream(spark, landing, 2), out))
    late = D.read_late_rows(spark, out).collect()
    assert [(r.sno, r.lateness_days) for r in late] == [(17, 47)]
    on_time = as_rows(S.read_partitioned(spark, f"{out}/on_time/world_daily", S.TOTALS_SCHEMA).collect())
    assert on_time == as_rows(A.world_daily_totals(golden(spark)).collect())


def test_increments_are_merged_without_sorting(spark):
    days = spark.range(3).selectExpr("'a' country", "'b' province", "date'2020-03-01' observation_date", "1D confirmed", "2D deaths",
                                     "3D recovered", "4D new_confirmed", "5D new_deaths", "6D new_recovered", "id _version")
    for merged in (D._month_ends(days), D._newest_wins(days)):
        assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()


def test_increments_stay_right_when_late_rows_reach_over_months(spark, monkeypatch):
    rng = random.Random(6)
    start, batches = date(2020, 1, 1), []
    for number in range(7):  # made-up deliveries: some series stay silent for months, late rows fill the gaps
        days = [rng.randrange(400) for _ in range(12)] if number else list(range(0, 400, 9))
        batches.append([(number, start + timedelta(d), rng.choice([None, "North"]), rng.choice(["Arland", "Borea"]), None,
                         *[rng.choice([None, float(rng.randrange(50))]) for _ in range(3)], "f.csv", datetime(2021, 3, 1 + number))
                        for d in days])
    batches[-1] = [(9, date(2020, 3, 5), None, "Arland", None, 99.0, None, None, "f.csv", datetime(2021, 3, 9))]
    base = tempfile.mkdtemp(prefix="epitrends-late-")
    landing, read = os.path.join(base, "landing"), []
    os.makedirs(landing)

    def spy(session, path, schema, months=None):
        if path.endswith("series_days"):
            read.append(months)
        return S.read_partitioned(session, path, schema, months)

    monkeypatch.setattr(D, "read_partitioned", spy)
    for i, rows in enumerate(batches):
        land(spark, spark.createDataFrame(rows, DELIVERY_SCHEMA), landing, f"d{i}", i)
    D.run_until_caught_up(D.series_increments_stream(D.read_delivery_stream(spark, landing, 1), base))
    everything = spark.createDataFrame([r for rows in batches for r in rows], DELIVERY_SCHEMA)
    assert as_rows(D.read_series_increments(spark, base).collect()) == as_rows(T.series_daily_increments(everything).collect())
    assert len(read) == 14 and None not in read and len(read[-1]) < 6
