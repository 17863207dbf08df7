"""Where and how fast an epidemic grows: doubling times, waves and province shares.

All three start from what each series adds on a day or in a month, measured
against its own last known value, so a series that stays silent for a while
causes no drop.  Windows run on one row per day of a country, or per province
and month of a country.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrends.functions import iso_month, month_start, safe_divide
from epitrends.operators.counters import floor_measures, nonnull_increments, series_peaks, trailing_sum_by_days
from epitrends.plans.analyses import DATE, dated

SERIES = ["country", "province"]


def country_increases(obs: DataFrame) -> DataFrame:
    """Per country and dated day: the sum of its series' increases of whole confirmed cases.

    A series' first known value counts whole; revisions count as negative
    increases; a day without any known value adds 0.
    """
    daily = floor_measures(series_peaks(dated(obs), by=[DATE]), ["confirmed"])
    added = nonnull_increments(daily, ["confirmed"], DATE, SERIES)
    return added.groupBy("country", DATE).agg(F.coalesce(F.sum("new_confirmed"), F.lit(0)).alias("new_cases"))


def country_doubling_time_series(obs: DataFrame, days: int = 14) -> DataFrame:
    """Doubling time of each country's cumulative cases on every dated day.

    The growth rate is the least-squares slope of ln(cases) against the day
    number over the trailing ``days`` calendar days, from the days with a row
    and cases above 0.  NULL with fewer than two such days or without growth.
    """
    so_far = Window.partitionBy("country").orderBy(DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cases = country_increases(obs).withColumn("cases", F.sum("new_cases").over(so_far))
    trailing = Window.partitionBy("country").orderBy(F.unix_date(DATE)).rangeBetween(1 - days, 0)
    known = F.col("cases") > 0
    slope = F.regr_slope(F.when(known, F.ln("cases")), F.when(known, F.unix_date(DATE).cast("double"))).over(trailing)
    doubling = F.when(F.col("slope") > 1e-9, F.lit(math.log(2.0)) / F.col("slope"))
    return cases.withColumn("slope", slope).select("country", DATE, doubling.alias("doubling_days"))


def country_epidemic_waves(obs: DataFrame, most_days_apart: int = 14) -> DataFrame:
    """Start, end, peak day and new cases of each country's periods of high incidence.

    A day is high when the new cases of the seven days up to it exceed the
    country's mean of that sum.  High days at most ``most_days_apart`` apart
    form one wave; its new cases include the quieter days in between.
    """
    country = Window.partitionBy("country")
    in_order = country.orderBy(DATE)
    daily = country_increases(obs)
    daily = daily.withColumns({
        "sum_7d": trailing_sum_by_days(daily, "new_cases", DATE, ["country"], 7),
        "total": F.sum("new_cases").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    # Compared in whole numbers, so that a country with even incidence has no high days.
    high = daily.withColumn("high", F.col("sum_7d") * F.count("sum_7d").over(country) > F.sum("sum_7d").over(country)) \
        .where("high")
    starts = F.coalesce(F.datediff(DATE, F.lag(DATE).over(in_order)) > most_days_apart, F.lit(True))
    waves = high.withColumn("starts", starts.cast("int")).withColumn("wave", F.sum("starts").over(in_order).cast("int"))
    return waves.groupBy("country", "wave").agg(
        F.min(DATE).alias("start_date"),
        F.max(DATE).alias("end_date"),
        F.max(F.struct("sum_7d", F.negative(F.unix_date(DATE)).alias("earliest"), DATE))[DATE].alias("peak_date"),
        (F.max_by("total", DATE) - F.min_by(F.col("total") - F.col("new_cases"), DATE)).alias("new_cases"),
    )


def province_share_of_country(obs: DataFrame) -> DataFrame:
    """Each province's new cases per month, their share of the country's, and its rank.

    New cases are the month's whole peak minus the province's latest earlier
    one.  The share is NULL where the country's sum isn't above 0.  Equal values
    share a rank; provinces without a value come last.
    """
    peaks = floor_measures(series_peaks(dated(obs), by=[month_start(DATE).alias("m")]), ["confirmed"])
    added = nonnull_increments(peaks, ["confirmed"], "m", SERIES).withColumnRenamed("new_confirmed", "new_cases")
    month = Window.partitionBy("country", "m")
    total = F.sum("new_cases").over(month)
    return added.withColumns({
        "share": F.when(total > 0, safe_divide("new_cases", total)),
        "rank": F.rank().over(month.orderBy(F.col("new_cases").desc_nulls_last())),
    }).select("country", iso_month("m").alias("month"), "province", "new_cases", "share", "rank")
