"""The core analyses over the observation table.

Each function takes the observation DataFrame (columns of
``epitrends.schema.DELIVERY_SCHEMA`` or at least the eight observation
columns) and returns a DataFrame.  A series is (country, province) compared
exactly as stored, NULL being a key value of its own, distinct from ''.

Several statistics keep the definitions the published reports have always
used, even where the definition is questionable; the docstrings say so.  "Total" has five
meanings here and they are deliberately not merged:

* sum over all rows (``confirmed_row_sum``): counts a case again every day;
* sum of country peaks (``deaths_recoveries_totals``);
* sum of series peaks (``deaths_by_country``, ``world_recovered``);
* sum of series peaks within a period (monthly and daily totals);
* latest snapshot (``world_latest_cases``, ``country_latest_cases``).

Increments come in two orders.  ``order="value"`` takes as previous total the
next-lower total (rows sorted by the total, then by period), the reports'
definition that never yields a negative increment.  ``order="time"`` takes
the latest earlier period present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.functions import (
    day_label,
    format_ratio,
    iso_month,
    month_label,
    month_start,
    safe_divide,
)
from epitrends.operators.counters import (
    floor_measures,
    increments,
    join_null_safe,
    previous_in_value_order,
    ratio_of_peaks,
    rollup_sum,
    peaks_on_latest_date,
    series_peaks,
    top_k,
)

DATE = "observation_date"


def dated(obs: DataFrame) -> DataFrame:
    """Rows with a parsed observation date."""
    return obs.where(F.col(DATE).isNotNull())


# --------------------------------------------------------------------------
# Whole-table totals


def confirmed_row_sum(obs: DataFrame) -> DataFrame:
    """Floor of the sum of ``confirmed`` over every row: case-days, not cases.

    Repeated rows, second rows for a day, header rows and undated rows all
    count; nothing is de-duplicated.  Kept as the report has always defined it.
    """
    return obs.agg(F.floor(F.sum("confirmed")).alias("total_confirmed"))


def cfr_by_country(obs: DataFrame) -> DataFrame:
    """Case-fatality ratio per country: MAX(deaths) / MAX(confirmed).

    Provinces are not summed; the two maxima may come from different
    provinces and days.  NULL when either maximum is NULL or the cases peak
    is 0.  Highest ratio first, NULLs last, ties by country.
    """
    per_country = ratio_of_peaks(obs, ["country"])
    return per_country.orderBy(F.col("cfr").desc_nulls_last(), F.col("country").asc_nulls_first())


def deaths_recoveries_totals(obs: DataFrame) -> DataFrame:
    """One row: all-row confirmed sum, sum of country death peaks, sum of country recovery peaks.

    Only each country's single largest row counts, so provinces are not added
    up.  Deaths are not floored; recoveries are floored after the sum.  One
    scan: per-country partial results, then a global aggregate.
    """
    per_country = obs.groupBy("country").agg(
        F.sum("confirmed").alias("c"),
        F.max("deaths").alias("d"),
        F.max("recovered").alias("r"),
    )
    return per_country.agg(
        F.floor(F.sum("c")).alias("total_confirmed"),
        F.sum("d").alias("total_deaths"),
        F.floor(F.sum("r")).alias("total_recovered"),
    )


def deaths_country_peak_sum(obs: DataFrame) -> DataFrame:
    """One row: the sum over countries of each country's single largest deaths value (not floored).

    Only a country's largest row counts, so its provinces are not added up.
    """
    peaks = obs.groupBy("country").agg(F.max("deaths").alias("d"))
    return peaks.agg(F.sum("d").alias("total_deaths"))


def recovered_country_peak_sum(obs: DataFrame) -> DataFrame:
    """One row: floor of the sum over countries of each country's largest recovered value."""
    peaks = obs.groupBy("country").agg(F.max("recovered").alias("r"))
    return peaks.agg(F.floor(F.sum("r")).alias("total_recovered"))


def deaths_by_country(obs: DataFrame) -> DataFrame:
    """Deaths per country: sum over its series of floor(MAX(deaths)).

    A renamed or split series counts twice; downward revisions are ignored
    because the peak is used.
    """
    peaks = floor_measures(series_peaks(obs, measures=["deaths"]), ["deaths"])
    return rollup_sum(peaks, ["country"], ["deaths"], floor="before")


def world_deaths(obs: DataFrame) -> DataFrame:
    """World deaths: the sum over all series of floor(MAX(deaths))."""
    peaks = floor_measures(series_peaks(obs, measures=["deaths"]), ["deaths"])
    return peaks.agg(F.sum("deaths").alias("world_deaths"))


def top_countries_by_deaths(obs: DataFrame, k: int | None = 5) -> DataFrame:
    """The k countries with most deaths by summed floored series peaks.

    NULL deaths rank last; ties by country ascending, NULL first.
    """
    return top_k(
        deaths_by_country(obs),
        [F.col("deaths").desc_nulls_last(), F.col("country").asc_nulls_first()],
        k,
    )


def world_recovered(obs: DataFrame) -> DataFrame:
    """World recoveries: floor of the sum over series of MAX(recovered).

    A series that later drops its recoveries to 0 still counts its peak.
    """
    peaks = series_peaks(obs, measures=["recovered"])
    return peaks.agg(F.floor(F.sum("recovered")).alias("total_recovered"))


def top_series_by_cases(obs: DataFrame, k: int | None = 1) -> DataFrame:
    """The series with the largest floor(MAX(confirmed)), reported by country only.

    Labelled "top country" in the reports although provinces are not
    summed.  NULL values rank last; ties by country, then province (NULL
    first).
    """
    peaks = floor_measures(series_peaks(obs, measures=["confirmed"]), ["confirmed"])
    ranked = top_k(
        peaks,
        [
            F.col("confirmed").desc_nulls_last(),
            F.col("country").asc_nulls_first(),
            F.col("province").asc_nulls_first(),
        ],
        k,
    )
    return ranked.select("country", F.col("confirmed").alias("max_confirmed"))


def country_situation(obs: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row per country of ``obs``, NULL included, joined from five results given by name.

    A column is NULL where its result has no row or no value for the country.
    """
    columns = {
        "country_latest_cases": {"cases": "cases"},
        "deaths_by_country": {"deaths": "deaths"},
        "cfr_by_country": {"cfr": "cfr"},
        "active_cases_by_country": {"active": "active"},
        "country_peak_day": {DATE: "peak_day", "new_cases": "peak_new_cases"},
    }
    report = obs.select("country").distinct()
    for name, names in columns.items():
        part = parts[name].select("country", *[F.col(c).alias(alias) for c, alias in names.items()])
        report = join_null_safe(report, part, ["country"], "left")
    return report


# --------------------------------------------------------------------------
# Monthly


def cfr_by_country_month(obs: DataFrame) -> DataFrame:
    """CFR per country and month label (M-yyyy): MAX(deaths) / MAX(confirmed) in the month.

    Sorted by country, then by the label as text (10-2020 before 2-2020), the
    order the dashboard report has always had.
    """
    per = ratio_of_peaks(obs, ["country", month_start(DATE).alias("m")])
    out = per.select("country", month_label("m").alias("month"), "cfr")
    return out.orderBy(F.col("country").asc_nulls_first(), F.col("month").asc_nulls_first())


def series_monthly_peaks(obs: DataFrame) -> DataFrame:
    """MAX(confirmed) and MAX(deaths) per series and yyyy-MM month (NULL date: NULL month)."""
    peaks = series_peaks(obs, by=[month_start(DATE).alias("m")], measures=["confirmed", "deaths"])
    return peaks.select(
        iso_month("m").alias("month"),
        "country",
        "province",
        F.col("confirmed").alias("max_cases"),
        F.col("deaths").alias("max_deaths"),
    )


def world_monthly(obs: DataFrame, measures=("confirmed", "deaths")) -> DataFrame:
    """Per month start ``m``: floors of the sums of series monthly peaks.

    A series silent in a month adds nothing to it (no carry-forward).  Rows
    with a NULL date form one NULL month.
    """
    peaks = series_peaks(obs, by=[month_start(DATE).alias("m")], measures=list(measures))
    return rollup_sum(peaks, ["m"], list(measures), floor="after")


def world_monthly_totals(obs: DataFrame) -> DataFrame:
    """World cumulative cases and deaths per yyyy-MM month, ordered by month."""
    w = world_monthly(obs)
    return w.orderBy(F.col("m").asc_nulls_first()).select(
        iso_month("m").alias("month"),
        F.col("confirmed").alias("cum_cases"),
        F.col("deaths").alias("cum_deaths"),
    )


def _world_monthly_with_previous(obs: DataFrame) -> DataFrame:
    w = world_monthly(obs).withColumnsRenamed({"confirmed": "cum_cases", "deaths": "cum_deaths"})
    return w.withColumns(
        {
            "prev_cases": previous_in_value_order("cum_cases", "m"),
            "prev_deaths": previous_in_value_order("cum_deaths", "m"),
        }
    )


def world_monthly_previous(obs: DataFrame) -> DataFrame:
    """World monthly totals beside the previous totals in value order.

    The previous total is the next-lower total; cases and deaths are ordered
    independently and may pick different previous months.  NULL month kept.
    """
    w = _world_monthly_with_previous(obs)
    return w.orderBy(F.col("m").asc_nulls_first()).select(
        iso_month("m").alias("month"), "cum_cases", "prev_cases", "cum_deaths", "prev_deaths"
    )


def world_monthly_cfr(obs: DataFrame, order: str = "value") -> DataFrame:
    """World new cases, new deaths and CFR text per yyyy-MM month.

    order="value" (the reports' definition, NULL month included): previous
    totals in value order.  order="time": dated months only, increments
    against the latest earlier month, a NULL previous counting as 0.
    cfr = new_deaths / new_cases to two decimals with thousands separators,
    NULL when new_cases is 0.
    """
    if order == "value":
        w = _world_monthly_with_previous(obs).withColumns(
            {
                "new_cases": F.col("cum_cases") - F.col("prev_cases"),
                "new_deaths": F.col("cum_deaths") - F.col("prev_deaths"),
            }
        )
    else:
        w = world_monthly(dated(obs)).withColumnsRenamed(
            {"confirmed": "cum_cases", "deaths": "cum_deaths"}
        )
        w = increments(w, "cum_cases", "m", "new_cases", order="time", null_previous="zero")
        w = increments(w, "cum_deaths", "m", "new_deaths", order="time", null_previous="zero")
    return w.orderBy(F.col("m").asc_nulls_first()).select(
        iso_month("m").alias("month"),
        "new_cases",
        "new_deaths",
        format_ratio(safe_divide("new_deaths", "new_cases")).alias("cfr"),
    )


def monthly_cumulative_cases(obs: DataFrame) -> DataFrame:
    """World cumulative cases per month label (M-yyyy), ordered by the total (NULL first)."""
    w = world_monthly(obs, measures=["confirmed"])
    return w.orderBy(F.col("confirmed").asc_nulls_first(), F.col("m").asc_nulls_first()).select(
        month_label("m").alias("month"), F.col("confirmed").alias("cum_cases")
    )


def monthly_new_cases(obs: DataFrame, order: str = "value") -> DataFrame:
    """World new cases per month label (M-yyyy).

    order="value": the reports' increments, previous total in value
    order, NULL month included, rows in that order.  order="time": dated
    months only, against the latest earlier month; the first month keeps its
    whole total and a NULL on either side gives NULL, so the running sum of
    the increments equals each month's total.
    """
    w = world_monthly(obs if order == "value" else dated(obs), measures=["confirmed"])
    w = increments(w, "confirmed", "m", "new_cases", order=order)
    if order == "value":
        w = w.orderBy(F.col("confirmed").asc_nulls_first(), F.col("m").asc_nulls_first())
    else:
        w = w.orderBy("m")
    return w.select(month_label("m").alias("month"), "new_cases")


# --------------------------------------------------------------------------
# Daily


def country_daily_cases(obs: DataFrame) -> DataFrame:
    """Cases per country and day: sum over series of floor(MAX(confirmed)) that day."""
    peaks = floor_measures(series_peaks(obs, by=[DATE], measures=["confirmed"]), ["confirmed"])
    out = rollup_sum(peaks, [DATE, "country"], ["confirmed"], floor="before")
    return out.withColumnRenamed("confirmed", "cases")


def world_latest_cases(obs: DataFrame) -> DataFrame:
    """World cases on the newest observation date.

    The newest date is a scalar subquery; the equality filter on it reaches
    the Parquet scan, so only that day's rows are aggregated.  Series that
    stopped reporting earlier add nothing.
    """
    newest = obs.select(F.max(DATE)).scalar()
    day = obs.where(F.col(DATE) == newest)
    peaks = floor_measures(series_peaks(day, measures=["confirmed"]), ["confirmed"])
    return peaks.agg(F.sum("confirmed").alias("world_cases"))


def country_latest_cases(obs: DataFrame, k: int | None = 20) -> DataFrame:
    """Each country's cases on its own newest date; the k highest, NULLs last, ties by country."""
    latest = peaks_on_latest_date(obs, ["country"], ["country", "province"], ["confirmed"])
    peaks = floor_measures(latest, ["confirmed"])
    per_country = rollup_sum(peaks, ["country"], ["confirmed"], floor="before").withColumnRenamed(
        "confirmed", "cases"
    )
    return top_k(per_country, [F.col("cases").desc_nulls_last(), F.col("country").asc_nulls_first()], k)


def world_daily(obs: DataFrame, measures=("confirmed",)) -> DataFrame:
    """Per observation_date: floors of the sums of series daily peaks."""
    peaks = series_peaks(obs, by=[DATE], measures=list(measures))
    return rollup_sum(peaks, [DATE], list(measures), floor="after")


def world_daily_totals(obs: DataFrame) -> DataFrame:
    """World cumulative cases per day (NULL date one row), ordered by date."""
    return (
        world_daily(obs)
        .withColumnRenamed("confirmed", "cum_cases")
        .orderBy(F.col(DATE).asc_nulls_first())
    )


def top_days(obs: DataFrame, k: int | None = 10, order: str = "value") -> DataFrame:
    """The k days with the largest increases in world cumulative cases.

    order="value": the reports' definition (previous total in value order,
    NULL date included).  order="time": dated days only, against the latest
    earlier day present; the first keeps its total; NULL on either side gives
    NULL.  Largest first, NULLs last, ties to the earlier date.  ``day`` is
    month-day-year without leading zeros.
    """
    w = world_daily(obs if order == "value" else dated(obs)).withColumnRenamed("confirmed", "cum_cases")
    w = increments(w, "cum_cases", DATE, "new_cases", order=order)
    ranked = top_k(w, [F.col("new_cases").desc_nulls_last(), F.col(DATE).asc_nulls_first()], k)
    return ranked.select(day_label(DATE).alias("day"), "new_cases")


def peak_day(obs: DataFrame, order: str = "value") -> DataFrame:
    """The single day with the largest increase (``top_days`` with k=1)."""
    return top_days(obs, k=1, order=order)
