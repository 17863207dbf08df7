"""Country, series and world trend analyses in calendar order.

These complement the core analyses with the increments epidemiologists
actually read: per-series and per-country daily, weekly and monthly new
cases, trailing averages, growth rates, rankings and latest snapshots.
Unless stated otherwise a series is (country, province) compared exactly,
NULL being its own key value, and only dated rows are used.

Every window here runs on data already reduced to one row per day (or week,
or month) of a series or country, so a window partition is bounded by the
length of the calendar, not by the number of delivered rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrends.functions import iso_month, month_start, safe_divide, week_start
from epitrends.operators.counters import (
    calendar_days,
    floor_measures,
    increments,
    join_null_safe,
    latest_value_per_group,
    nonnull_increments,
    previous_nonnull,
    rollup_sum,
    peaks_on_latest_date,
    series_peaks,
    trailing_sum_by_days,
)
from epitrends.plans.analyses import DATE, dated, world_daily, world_monthly

SERIES = ["country", "province"]
MEASURES = ["confirmed", "deaths", "recovered"]


def series_daily_increments(obs: DataFrame) -> DataFrame:
    """Daily new confirmed, deaths and recovered per series.

    Each measure is the day's MAX minus the series' value on its latest
    earlier day where that measure is not NULL; the first non-NULL value is
    kept whole, a NULL day gives NULL.  Gaps are not filled, revisions give
    negative increments.
    """
    daily = series_peaks(dated(obs), by=[DATE], measures=MEASURES)
    inc = nonnull_increments(daily, MEASURES, DATE, SERIES)
    return inc.select("country", "province", DATE, "new_confirmed", "new_deaths", "new_recovered")


def country_daily(obs: DataFrame, measures=("confirmed",)) -> DataFrame:
    """Per country and dated day: sums over series of floor(MAX(measure))."""
    peaks = floor_measures(series_peaks(dated(obs), by=[DATE], measures=list(measures)), list(measures))
    return rollup_sum(peaks, ["country", DATE], list(measures), floor="before")


def country_daily_new_cases(obs: DataFrame) -> DataFrame:
    """Daily new cases per country: the day's cases minus the country's previous dated day.

    The first day keeps its whole value; NULL on either side gives NULL;
    negatives stay.  A series missing on a day lowers that day's sum.
    """
    daily = country_daily(obs).withColumnRenamed("confirmed", "cases")
    inc = increments(daily, "cases", DATE, "new_cases", partition_by=["country"], order="time")
    return inc.select("country", DATE, "new_cases")


def country_rolling_7day_new_cases(obs: DataFrame) -> DataFrame:
    """Seven-day trailing average of each country's daily new cases.

    avg_7d = sum of the non-NULL new cases on days d-6..d divided by 7; days
    without a row count as 0.
    """
    new = country_daily_new_cases(obs)
    total = trailing_sum_by_days(new, "new_cases", DATE, ["country"], 7)
    return new.select("country", DATE, (F.coalesce(total, F.lit(0)) / F.lit(7.0)).alias("avg_7d"))


def _country_monthly(obs: DataFrame, measures) -> DataFrame:
    peaks = series_peaks(dated(obs), by=[month_start(DATE).alias("m")], measures=list(measures))
    return rollup_sum(peaks, ["country", "m"], list(measures), floor="after")


def country_monthly_new_cases(obs: DataFrame) -> DataFrame:
    """Per country and yyyy-MM month: cumulative cases and new cases against its previous month present."""
    m = _country_monthly(obs, ["confirmed"]).withColumnRenamed("confirmed", "cum_cases")
    m = increments(m, "cum_cases", "m", "new_cases", partition_by=["country"], order="time")
    return m.select("country", iso_month("m").alias("month"), "cum_cases", "new_cases")


def country_monthly_new_cfr(obs: DataFrame) -> DataFrame:
    """Per country and month: new cases, new deaths and their ratio (may be negative)."""
    m = _country_monthly(obs, ["confirmed", "deaths"])
    m = increments(m, "confirmed", "m", "new_cases", partition_by=["country"], order="time")
    m = increments(m, "deaths", "m", "new_deaths", partition_by=["country"], order="time")
    return m.select(
        "country",
        iso_month("m").alias("month"),
        "new_cases",
        "new_deaths",
        safe_divide("new_deaths", "new_cases").alias("cfr"),
    )


def world_daily_carry_forward(obs: DataFrame, measures=("confirmed", "deaths")) -> DataFrame:
    """Per calendar day, the floored sum over series of each series' last known value of each measure.

    Rather than materialise every (series, day) pair, each series contributes
    its changes: the difference between a value and the series' previous
    non-NULL value of that measure.  Summing changes per day and taking the
    running sum over the calendar gives, on each day, the sum over series of
    their latest values.  The calendar and the daily changes both have one
    row per day, so the final window is small whatever the data size.
    Changes are added as exact decimals (eight places), so nothing is lost
    before the floor; a day on which some series stands at NaN is NaN's floor.  A
    measure is NULL on days before any series has reported it.
    """
    measures = list(measures)
    daily = series_peaks(dated(obs), by=[DATE], measures=measures)
    for m in measures:
        daily = previous_nonnull(daily, m, DATE, SERIES, f"_prev_{m}")

    def exact(c: str) -> Column:
        return F.coalesce(F.col(c).try_cast("decimal(28,8)"), F.lit(0))

    def undefined(c: str) -> Column:
        return F.coalesce(F.isnan(c).cast("int"), F.lit(0))

    changes = daily.groupBy(DATE).agg(
        *[F.sum(F.when(F.col(m).isNotNull(), exact(m) - exact(f"_prev_{m}"))).alias(f"_chg_{m}") for m in measures],
        *[
            F.sum(F.when(F.col(m).isNotNull(), undefined(m) - undefined(f"_prev_{m}"))).alias(f"_nan_{m}")
            for m in measures
        ],
        *[
            F.count(F.when(F.col(m).isNotNull() & F.col(f"_prev_{m}").isNull(), 1)).alias(f"_new_{m}")
            for m in measures
        ],
    )
    days = calendar_days(dated(obs))
    joined = days.join(changes, DATE, "left")
    w = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = []
    for m in measures:
        running = F.floor(F.sum(F.coalesce(F.col(f"_chg_{m}"), F.lit(0))).over(w)).cast("long")
        nans = F.sum(F.coalesce(F.col(f"_nan_{m}"), F.lit(0))).over(w)
        started = F.sum(F.coalesce(F.col(f"_new_{m}"), F.lit(0))).over(w) > 0
        out.append(F.when(started & (nans > 0), F.floor(F.lit(float("nan")))).when(started, running).alias(m))
    return joined.select(DATE, *out).orderBy(DATE)


def world_daily_carry_forward_totals(obs: DataFrame) -> DataFrame:
    """World confirmed and deaths per calendar day, each series at its last known value.

    Removes the drop that silent series cause in same-day totals.
    """
    return world_daily_carry_forward(obs, ("confirmed", "deaths"))


def world_daily_active_cases(obs: DataFrame) -> DataFrame:
    """World active cases per calendar day with every series at its last known values.

    active = confirmed - deaths - recovered over the carried-forward world
    totals; deaths or recoveries not yet reported count as 0, and the day
    is NULL until some series has reported confirmed cases.
    """
    w = world_daily_carry_forward(obs, MEASURES)
    active = F.col("confirmed") - F.coalesce(F.col("deaths"), F.lit(0)) - F.coalesce(F.col("recovered"), F.lit(0))
    return w.select(DATE, *MEASURES, active.alias("active"))


def series_reporting_gaps(obs: DataFrame) -> DataFrame:
    """Per series: first and last report day, days reported, days missing in between, longest gap.

    Silent days inside a series' span lower same-day sums; this measures how
    much each series is affected.  One window over at most one row per day
    of each series.
    """
    days = dated(obs).select(*SERIES, DATE).distinct()
    w = Window.partitionBy(*SERIES).orderBy(DATE)
    gaps = days.withColumn("_gap", F.datediff(F.col(DATE), F.lag(DATE).over(w)) - 1)
    per = gaps.groupBy(*SERIES).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
    )
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days_reported")
    return per.select(
        *SERIES,
        "first_date",
        "last_date",
        "days_reported",
        missing.cast("bigint").alias("days_missing"),
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
    )


def country_lagged_cfr(obs: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per country and dated day: cumulative deaths over the cumulative cases of ``lag_days`` earlier.

    Deaths trail cases, so the same-day ratio understates fatality while
    cases grow; dividing by the cases reported ``lag_days`` before is the
    usual delay-adjusted ratio.  Daily values are sums of floored series
    peaks; NULL when the country has no row on the earlier day or its cases
    were 0.  The join pairs one row per country and day with one row per
    country and day.
    """
    daily = country_daily(obs, ("confirmed", "deaths"))
    earlier = daily.select(
        "country", F.date_add(DATE, lag_days).alias(DATE), F.col("confirmed").alias("cases_lagged")
    )
    joined = join_null_safe(daily, earlier, ["country", DATE], "left")
    return joined.select(
        "country", DATE, "deaths", "cases_lagged", safe_divide("deaths", "cases_lagged").alias("lagged_cfr")
    )


def _array_median(arr: str) -> F.Column:
    """Median of a sorted numeric array column (mean of the two middle values when even)."""
    n = F.size(arr)
    upper = F.get(F.col(arr), (n / 2).cast("int"))
    lower = F.get(F.col(arr), ((n - 1) / 2).cast("int"))
    return F.when(n > 0, (lower + upper) / 2)


def series_spike_days(obs: DataFrame, factor: float = 5.0, lookback: int = 14) -> DataFrame:
    """Series days whose new cases exceed ``factor`` times the median of the previous ``lookback`` increments.

    Increments are those of ``series_daily_increments`` (calendar order,
    against the last non-NULL value).  The median runs over the series'
    previous ``lookback`` reported days with a non-NULL increment; a day is a
    spike when that median is positive and the day's increment is more than
    ``factor`` times it -- typically a data-entry error or a batch of
    catch-up reporting.  The window holds at most ``lookback`` rows of one
    series.
    """
    inc = series_daily_increments(obs).where(F.col("new_confirmed").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy(DATE).rowsBetween(-lookback, -1)
    previous = F.array_sort(F.collect_list("new_confirmed").over(w))
    with_median = inc.withColumn("_prev", previous).withColumn("trailing_median", _array_median("_prev"))
    spikes = with_median.where(
        (F.col("trailing_median") > 0) & (F.col("new_confirmed") > F.lit(factor) * F.col("trailing_median"))
    )
    return spikes.select(
        *SERIES,
        DATE,
        "new_confirmed",
        "trailing_median",
        (F.col("new_confirmed") / F.col("trailing_median")).alias("ratio"),
    )


def series_revision_impact(obs: DataFrame) -> DataFrame:
    """Per month: the world monthly total as reported and with downward revisions undone.

    For every series reporting in a month its monthly peak is compared with
    its running peak (the largest monthly peak so far); ``revised_total``
    floors the sum of running peaks and ``impact`` is how much the reported
    total (``monthly_total``) falls short of it because of revisions.  The
    window runs over one row per series and month.
    """
    peaks = series_peaks(dated(obs), by=[month_start(DATE).alias("m")], measures=["confirmed"])
    w = Window.partitionBy(*SERIES).orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = peaks.withColumn("_running", F.max("confirmed").over(w))
    totals = running.groupBy("m").agg(
        F.floor(F.sum("confirmed")).alias("monthly_total"),
        F.floor(F.sum("_running")).alias("revised_total"),
        F.count(F.when(F.col("_running") > F.col("confirmed"), 1)).alias("revised_series"),
    )
    return totals.select(
        iso_month("m").alias("month"),
        "monthly_total",
        "revised_total",
        (F.col("revised_total") - F.col("monthly_total")).alias("impact"),
        "revised_series",
    ).orderBy("month")


def country_weekly_cfr(obs: DataFrame) -> DataFrame:
    """Per country and Monday-start week: new cases, new deaths and new deaths / new cases.

    Daily country values are sums of floored series peaks; daily increments
    are against the country's previous dated day (first day whole, NULL on
    either side NULL); weekly sums skip NULLs (0 if none).  A steadier ratio
    than the monthly one for small countries; NULL when new cases are 0.
    """
    daily = country_daily(obs, ("confirmed", "deaths"))
    daily = increments(daily, "confirmed", DATE, "new_cases", partition_by=["country"], order="time")
    daily = increments(daily, "deaths", DATE, "new_deaths", partition_by=["country"], order="time")
    weekly = daily.groupBy("country", week_start(DATE).alias("week_start")).agg(
        F.coalesce(F.sum("new_cases"), F.lit(0)).cast("bigint").alias("new_cases"),
        F.coalesce(F.sum("new_deaths"), F.lit(0)).cast("bigint").alias("new_deaths"),
    )
    return weekly.withColumn("cfr", safe_divide("new_deaths", "new_cases"))


def country_peak_day(obs: DataFrame) -> DataFrame:
    """Each country's day with its largest daily new cases, ties to the earliest day."""
    new = country_daily_new_cases(obs).where(F.col("new_cases").isNotNull())
    best = new.groupBy("country").agg(
        F.max(F.struct("new_cases", F.negative(F.unix_date(DATE)).alias("neg_day"), DATE)).alias("b")
    )
    return best.select("country", F.col(f"b.{DATE}").alias(DATE), F.col("b.new_cases").alias("new_cases"))


def country_first_case_dates(obs: DataFrame) -> DataFrame:
    """First dates with positive confirmed and positive deaths per country (any province)."""
    return dated(obs).groupBy("country").agg(
        F.min(F.when(F.col("confirmed") > 0, F.col(DATE))).alias("first_case_date"),
        F.min(F.when(F.col("deaths") > 0, F.col(DATE))).alias("first_death_date"),
    )


def country_weekly_growth(obs: DataFrame) -> DataFrame:
    """Weekly (Monday-start) new cases per country and the ratio to the preceding calendar week."""
    new = country_daily_new_cases(obs)
    weekly = new.groupBy("country", week_start(DATE).alias("week_start")).agg(
        F.coalesce(F.sum("new_cases"), F.lit(0)).cast("bigint").alias("new_cases")
    )
    w = Window.partitionBy("country").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_cases = F.lag("new_cases").over(w)
    ratio = F.when(prev_week == F.date_sub("week_start", 7), safe_divide("new_cases", prev_cases))
    return weekly.select("country", "week_start", "new_cases", ratio.alias("growth_ratio"))


def country_rank_by_month(obs: DataFrame) -> DataFrame:
    """Rank of countries by new cases within each month (ties share a rank, NULLs last)."""
    monthly = country_monthly_new_cases(obs)
    w = Window.partitionBy("month").orderBy(F.col("new_cases").desc_nulls_last())
    return monthly.select("month", "country", "new_cases", F.rank().over(w).alias("rank"))


def active_cases_by_country(obs: DataFrame) -> DataFrame:
    """Active cases per country on its own latest day: confirmed - deaths - recovered.

    Sums over the series reporting on that day of each floored measure peak;
    a NULL deaths or recovered counts as 0, a NULL confirmed gives NULL.
    """
    peaks = floor_measures(peaks_on_latest_date(obs, ["country"], SERIES, MEASURES), MEASURES)
    per_country = rollup_sum(peaks, ["country", DATE], MEASURES, floor="before")
    active = F.col("confirmed") - F.coalesce(F.col("deaths"), F.lit(0)) - F.coalesce(F.col("recovered"), F.lit(0))
    return per_country.select("country", DATE, *MEASURES, active.alias("active"))


def world_daily_cfr(obs: DataFrame) -> DataFrame:
    """World cumulative cases and deaths per dated day and their ratio."""
    w = world_daily(dated(obs), measures=("confirmed", "deaths"))
    return w.select(
        DATE,
        F.col("confirmed").alias("cum_cases"),
        F.col("deaths").alias("cum_deaths"),
        safe_divide("deaths", "confirmed").alias("cfr"),
    ).orderBy(DATE)


def world_weekly_new_cases(obs: DataFrame) -> DataFrame:
    """World new cases per Monday-start week from calendar-order daily increments."""
    w = world_daily(dated(obs)).withColumnRenamed("confirmed", "cum_cases")
    w = increments(w, "cum_cases", DATE, "new_cases", order="time")
    return (
        w.groupBy(week_start(DATE).alias("week_start"))
        .agg(F.coalesce(F.sum("new_cases"), F.lit(0)).cast("bigint").alias("new_cases"))
        .orderBy("week_start")
    )


def latest_totals_rollup(obs: DataFrame) -> DataFrame:
    """Latest cumulative cases at series, country and world level in one result.

    Each series' value is floor(MAX(confirmed)) on its own latest date (one
    aggregate).  Country subtotals group those values; the world total is a
    global aggregate, so it is present (NULL) even when no series has a date.
    The three levels read the same per-series aggregate, whose shuffle Spark
    reuses.
    """
    latest = latest_value_per_group(obs, SERIES, "confirmed").withColumn("confirmed", F.floor("confirmed"))
    series = latest.select(F.lit("series").alias("level"), "country", "province", "confirmed")
    countries = latest.groupBy("country").agg(F.sum("confirmed").alias("confirmed")).select(
        F.lit("country").alias("level"), "country", F.lit(None).cast("string").alias("province"), "confirmed"
    )
    world = latest.agg(F.sum("confirmed").alias("confirmed")).select(
        F.lit("world").alias("level"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("province"),
        "confirmed",
    )
    return series.unionByName(countries).unionByName(world)


def increment_reconciliation(obs: DataFrame) -> DataFrame:
    """Per month: world monthly total vs the world daily total on the month's last dated day.

    The daily total on the last day equals the running sum of calendar-order
    daily increments; the gap exposes how the two definitions of "total"
    (sum of monthly series peaks vs sum of same-day series peaks) differ.
    """
    monthly = world_monthly(dated(obs), measures=["confirmed"]).withColumnRenamed("confirmed", "monthly_total")
    daily = world_daily(dated(obs))
    last_day = daily.groupBy(month_start(DATE).alias("m")).agg(
        F.max(F.struct(F.col(DATE).alias("d"), F.col("confirmed").alias("v"))).alias("_l")
    )
    joined = monthly.join(last_day, "m", "left")
    return joined.select(
        iso_month("m").alias("month"),
        "monthly_total",
        F.col("_l.v").alias("daily_total"),
        (F.col("monthly_total") - F.col("_l.v")).alias("gap"),
    ).orderBy("month")


def country_growth_rate(obs: DataFrame, span_days: int = 28) -> DataFrame:
    """Exponential growth rate and doubling time of each country's recent new cases.

    Least-squares slope of ln(avg_7d) against the day number over the
    ``span_days`` calendar days ending at the country's latest dated day,
    using the days with a positive trailing average.  NULL with fewer than
    two points; doubling_days = ln 2 / rate when the rate is positive.
    """
    avg = country_rolling_7day_new_cases(obs)
    last = F.max(DATE).over(Window.partitionBy("country"))
    with_last = avg.withColumn("_last", last)
    in_span = (F.col(DATE) > F.date_sub("_last", span_days)) & (F.col("avg_7d") > 0)
    rate = with_last.groupBy("country").agg(
        F.regr_slope(
            F.when(in_span, F.ln("avg_7d")),
            F.when(in_span, F.datediff(DATE, "_last").cast("double")),
        ).alias("growth_rate")
    )
    doubling = F.when(F.col("growth_rate") > 0, F.lit(math.log(2.0)) / F.col("growth_rate"))
    return rate.select("country", "growth_rate", doubling.alias("doubling_days"))


def approx_distinct_provinces(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL provinces per country (HyperLogLog++).

    Sketches merge across tasks, so a country with a huge number of rows is
    counted without shuffling its rows; small counts are effectively exact.
    """
    return obs.groupBy("country").agg(
        F.approx_count_distinct("province", rsd=rsd).cast("bigint").alias("provinces")
    )


def approx_new_case_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each country's daily new cases."""
    new = country_daily_new_cases(obs)
    q = new.groupBy("country").agg(
        F.percentile_approx("new_cases", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "country", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )
