"""Runnable jobs: each takes (spark, data_dir) and returns the result DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` (``observations``,
``observation_lines`` and the report tables), or the observations and reports as
comma-separated text (``observations.csv``, exported reports).  "Whole jobs" reproduce a full
batch job: they declare the fixed eight-column observation table, replace its
contents with the delivered observations, optionally show their intermediate
tables and result, and return the result.  Pass ``show=False`` to skip the
console output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epitrends.functions import finite
from epitrends.operators.counters import series_peaks
from epitrends.plans import analyses as A
from epitrends.plans import curves as C
from epitrends.plans import dashboard as D
from epitrends.plans import exports as E
from epitrends.plans import growth as G
from epitrends.plans import models as M
from epitrends.plans import places as P
from epitrends.plans import published as R
from epitrends.plans import publishing as B
from epitrends.plans import series_fits as F
from epitrends.plans import storage as S
from epitrends.plans import summaries as U
from epitrends.plans import quality as Q
from epitrends.plans import trends as T
from epitrends.sources import lines as L
from epitrends.sources.reports import read_report
from epitrends.sources.tables import (
    OBSERVATION_TABLE,
    declare_and_load,
    read_observations,
    read_table,
    run_folder,
    temp_view,
    work_dir,
    write_table,
)
from epitrends.sources.tables import write_observations_by_month as write_observations_by_month_to

Analysis = Callable[[DataFrame], DataFrame]
NEED_ALL_ROWS = (A.confirmed_row_sum, A.deaths_recoveries_totals)


def whole_job(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis,
    also: Sequence[Analysis] = (),
    show: bool = True,
    table: str = OBSERVATION_TABLE,
) -> DataFrame:
    """Declare and load the observation table, then run ``analysis`` on it.

    ``also`` are companion analyses the job shows before its result.  With
    ``show`` the loaded rows are reduced to series-day peaks once and all
    analyses but the all-row sums work on those.
    """
    return analyse_loaded(declare_and_load(spark, read_observations(spark, data_dir), table), analysis, also, show)


def analyse_loaded(loaded: DataFrame, analysis: Analysis, also: Sequence[Analysis] = (), show: bool = True) -> DataFrame:
    """Run ``analysis`` on loaded observations, showing it and its companions if asked."""
    if not show:
        return analysis(loaded)
    peaks = None
    for step in (*also, analysis):
        if step in NEED_ALL_ROWS:
            result = step(loaded)
        else:
            if peaks is None:
                work_dir(loaded.sparkSession)
                peaks = series_peaks(loaded, by=[S.DATE], measures=S.MEASURES).checkpoint()
            result = step(peaks)
        result.show(truncate=False)
    return result


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


# --------------------------------------------------------------------------
# Whole jobs


def confirmed_row_sum(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Load the observations and report the all-row confirmed sum (case-days)."""
    return whole_job(spark, data_dir, A.confirmed_row_sum, show=show)


def cfr_by_country(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """CFR per country, highest first; also shows the all-row confirmed sum."""
    return whole_job(spark, data_dir, A.cfr_by_country, also=[A.confirmed_row_sum], show=show)


def deaths_recoveries_totals(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """One row of all-row cases, country-peak deaths and recoveries; also shows CFR per country."""
    return whole_job(spark, data_dir, A.deaths_recoveries_totals, also=[A.cfr_by_country], show=show)


def top_countries_by_deaths(spark: SparkSession, data_dir: str, show: bool = True, k: int = 5) -> DataFrame:
    """Top k countries by deaths; also shows deaths per country and the world total."""
    return whole_job(
        spark,
        data_dir,
        lambda o: A.top_countries_by_deaths(o, k),
        also=[A.deaths_by_country, A.world_deaths],
        show=show,
    )


def world_recovered(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """World recoveries from series peaks."""
    return whole_job(spark, data_dir, A.world_recovered, show=show)


def cfr_by_country_month(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """CFR per country and month label; also shows the top series by cases."""
    return whole_job(spark, data_dir, A.cfr_by_country_month, also=[A.top_series_by_cases], show=show)


def world_monthly_cfr(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The flagship job: world monthly new cases, new deaths and CFR (value order).

    Also shows the series monthly peaks, world monthly totals and the
    previous totals it is built from.
    """
    return whole_job(
        spark,
        data_dir,
        A.world_monthly_cfr,
        also=[A.series_monthly_peaks, A.world_monthly_totals, A.world_monthly_previous],
        show=show,
    )


def country_latest_cases(spark: SparkSession, data_dir: str, show: bool = True, k: int = 20) -> DataFrame:
    """Twenty countries with most cases on their own newest date; also shows daily and world latest cases."""
    return whole_job(
        spark,
        data_dir,
        lambda o: A.country_latest_cases(o, k),
        also=[A.country_daily_cases, A.world_latest_cases],
        show=show,
    )


def peak_day(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The day with the largest world increase (value order); also shows daily totals."""
    return whole_job(spark, data_dir, A.peak_day, also=[A.world_daily_totals], show=show)


def top_days(spark: SparkSession, data_dir: str, show: bool = True, k: int = 10) -> DataFrame:
    """The ten days with the largest world increases (value order)."""
    return whole_job(spark, data_dir, lambda o: A.top_days(o, k), show=show)


def monthly_cumulative_cases(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """World cumulative cases per month label, ordered by the total."""
    return whole_job(spark, data_dir, A.monthly_cumulative_cases, show=show)


def monthly_new_cases(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """World new cases per month label (value order); also shows the cumulative totals."""
    return whole_job(
        spark, data_dir, A.monthly_new_cases, also=[A.monthly_cumulative_cases], show=show
    )


def delivered_files_monthly_cfr(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """World monthly new cases, new deaths and CFR straight from delivered text files.

    Cleans the lines, loads them into the observation table, writes the bad
    ones to a quarantine table and reports.  A measure that is not a finite
    number counts as missing.
    """
    lines = _lines(spark, data_dir)
    write_table(L.reject_malformed_lines(lines), run_folder(spark, "rejected_lines"))
    loaded = declare_and_load(spark, L.clean_observations(lines))
    return analyse_loaded(loaded.withColumns({m: finite(m) for m in S.MEASURES}), A.world_monthly_cfr, show=show)


def dashboard_from_exports(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the eight report files and return every dashboard panel as read from them."""
    folder = folder or run_folder(spark, "reports")
    E.write_reports(_obs(spark, data_dir), folder)
    return D.all_panels(lambda name: read_report(spark, folder, name))


def monthly_cfr_as_published(spark: SparkSession, data_dir: str, folder: str | None = None, show: bool = True) -> DataFrame:
    """The monthly report as it stood after every load day, stored so that a filter on the report date reads little."""
    reports = R.monthly_cfr_as_published(_obs(spark, data_dir)).repartitionByRange("report_date").sortWithinPartitions("report_date", "month")
    stored = write_table(reports, folder or run_folder(spark, "published_reports"))
    if show:
        stored.show(truncate=False)
    return stored


SITUATION = {
    "country_latest_cases": lambda obs: A.country_latest_cases(obs, k=None),
    "deaths_by_country": A.deaths_by_country,
    "cfr_by_country": A.cfr_by_country,
    "active_cases_by_country": T.active_cases_by_country,
    "country_peak_day": T.country_peak_day,
}


def country_situation_report(spark: SparkSession, data_dir: str, show: bool = True, table: str = OBSERVATION_TABLE) -> DataFrame:
    """Cases, deaths, fatality ratio, active cases and worst day of every country.

    Loads the observation table first.  The five results that the report joins
    stay as temporary views under their own names, computed once.
    """
    loaded = declare_and_load(spark, read_observations(spark, data_dir), table)
    folder = run_folder(spark, "situation")
    parts = {name: temp_view(write_table(analysis(loaded), f"{folder}/{name}"), name) for name, analysis in SITUATION.items()}
    report = A.country_situation(loaded, parts)
    if show:
        report.show(truncate=False)
    return report


# --------------------------------------------------------------------------
# Analyses over the delivered observations


def deaths_country_peak_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each country's largest deaths value."""
    return A.deaths_country_peak_sum(_obs(spark, data_dir))


def recovered_country_peak_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored sum of each country's largest recovered value."""
    return A.recovered_country_peak_sum(_obs(spark, data_dir))


def deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per country from floored series peaks."""
    return A.deaths_by_country(_obs(spark, data_dir))


def world_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """World deaths from floored series peaks."""
    return A.world_deaths(_obs(spark, data_dir))


def top_series_by_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series with the largest confirmed peak, by country."""
    return A.top_series_by_cases(_obs(spark, data_dir))


def series_monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series peaks per yyyy-MM month."""
    return A.series_monthly_peaks(_obs(spark, data_dir))


def world_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World monthly cumulative cases and deaths."""
    return A.world_monthly_totals(_obs(spark, data_dir))


def world_monthly_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """World monthly totals with value-order previous totals."""
    return A.world_monthly_previous(_obs(spark, data_dir))


def world_monthly_cfr_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """World monthly CFR with calendar-order increments."""
    return A.world_monthly_cfr(_obs(spark, data_dir), order="time")


def monthly_new_cases_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """World monthly new cases with calendar-order increments."""
    return A.monthly_new_cases(_obs(spark, data_dir), order="time")


def country_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per country and day."""
    return A.country_daily_cases(_obs(spark, data_dir))


def world_latest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """World cases on the newest date."""
    return A.world_latest_cases(_obs(spark, data_dir))


def world_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World cumulative cases per day."""
    return A.world_daily_totals(_obs(spark, data_dir))


def top_days_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten days with the largest calendar-order world increases."""
    return A.top_days(_obs(spark, data_dir), k=10, order="time")


# --------------------------------------------------------------------------
# Trends


def series_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new confirmed, deaths and recovered per series."""
    return T.series_daily_increments(_obs(spark, data_dir))


def country_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases per country in calendar order."""
    return T.country_daily_new_cases(_obs(spark, data_dir))


def country_rolling_7day_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing average of daily new cases per country."""
    return T.country_rolling_7day_new_cases(_obs(spark, data_dir))


def country_monthly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cumulative and new cases per country."""
    return T.country_monthly_new_cases(_obs(spark, data_dir))


def country_monthly_new_cfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new deaths over new cases per country."""
    return T.country_monthly_new_cfr(_obs(spark, data_dir))


def world_daily_carry_forward_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World daily totals with silent series carried at their last value."""
    return T.world_daily_carry_forward_totals(_obs(spark, data_dir))


def world_daily_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """World active cases per calendar day with silent series carried forward."""
    return T.world_daily_active_cases(_obs(spark, data_dir))


def series_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting span, missing days and longest gap per series."""
    return T.series_reporting_gaps(_obs(spark, data_dir))


def country_lagged_cfr(spark: SparkSession, data_dir: str, lag_days: int = 14) -> DataFrame:
    """Deaths over the cases reported two weeks earlier, per country and day."""
    return T.country_lagged_cfr(_obs(spark, data_dir), lag_days)


def series_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series days with increments far above their trailing median."""
    return T.series_spike_days(_obs(spark, data_dir))


def series_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """World monthly totals as reported and with downward revisions undone."""
    return T.series_revision_impact(_obs(spark, data_dir))


def country_weekly_cfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new cases, new deaths and their ratio per country."""
    return T.country_weekly_cfr(_obs(spark, data_dir))


def country_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's day of largest daily new cases."""
    return T.country_peak_day(_obs(spark, data_dir))


def country_first_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First case and first death date per country."""
    return T.country_first_case_dates(_obs(spark, data_dir))


def country_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new cases per country and week-over-week ratio."""
    return T.country_weekly_growth(_obs(spark, data_dir))


def country_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of countries by monthly new cases."""
    return T.country_rank_by_month(_obs(spark, data_dir))


def active_cases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cases per country on its latest day."""
    return T.active_cases_by_country(_obs(spark, data_dir))


def world_daily_cfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """World daily cumulative cases, deaths and their ratio."""
    return T.world_daily_cfr(_obs(spark, data_dir))


def world_weekly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """World new cases per week."""
    return T.world_weekly_new_cases(_obs(spark, data_dir))


def latest_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cases by series, country and world."""
    return T.latest_totals_rollup(_obs(spark, data_dir))


def increment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly vs daily world totals per month."""
    return T.increment_reconciliation(_obs(spark, data_dir))


def country_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent exponential growth rate and doubling time per country."""
    return T.country_growth_rate(_obs(spark, data_dir))


def approx_distinct_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct provinces per country."""
    return T.approx_distinct_provinces(_obs(spark, data_dir))


def approx_new_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per country."""
    return T.approx_new_case_quantiles(_obs(spark, data_dir))


def country_doubling_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doubling time of cumulative cases per country and day."""
    return G.country_doubling_time_series(_obs(spark, data_dir))


def country_epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of high incidence per country."""
    return G.country_epidemic_waves(_obs(spark, data_dir))


def province_share_of_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and rank of provinces in their country's monthly new cases."""
    return G.province_share_of_country(_obs(spark, data_dir))


def nowcast_world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """World totals as first reported, as estimated then, and as they became."""
    return R.nowcast_world_totals(_obs(spark, data_dir))


def country_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady growth per country."""
    return F.country_trend_changes(_obs(spark, data_dir))


def repaired_series_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative cases and deaths beside the nearest ones that never fall."""
    return F.repaired_series_counters(_obs(spark, data_dir))


def country_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people each case infects, per country and day, with its credible interval."""
    return C.country_reproduction_number(_obs(spark, data_dir))


def similar_country_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five countries whose epidemic took the most similar course to each country's."""
    return C.similar_country_curves(_obs(spark, data_dir))


def period_increase_quantiles(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store daily summaries of all series' new cases; return percentiles of every month, year and all time from them."""
    return U.period_increase_quantiles(U.write_daily_summaries(_obs(spark, data_dir), folder or run_folder(spark, "daily_summaries")))


# --------------------------------------------------------------------------
# Data quality


def misspelt_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose names are one or two letters apart."""
    return P.misspelt_place_names(_obs(spark, data_dir))


def series_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published versions of every series' day with their validity."""
    return Q.series_day_history(_obs(spark, data_dir))


def split_series_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places under several spellings and what totals count twice."""
    return Q.split_series_overcount(_obs(spark, data_dir))


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of downward revisions of cumulative measures."""
    return Q.downward_revisions(_obs(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that stopped reporting."""
    return Q.stale_series(_obs(spark, data_dir))


def duplicate_series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-days delivered more than once."""
    return Q.duplicate_series_days(_obs(spark, data_dir))


def world_daily_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """World daily totals from on-time rows beside the final totals."""
    return Q.world_daily_late_revisions(_obs(spark, data_dir))


def country_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of load delays per country."""
    return Q.country_reporting_lag(_obs(spark, data_dir))


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per delivered file."""
    return Q.observation_quality_report(_obs(spark, data_dir))


# --------------------------------------------------------------------------
# Delivered lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_lines")


def scan_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positional read of the delivered comma-separated files."""
    return L.scan_observation_lines(_lines(spark, data_dir))


def scan_string_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional read of the comma-separated files, date kept as text."""
    return L.scan_string_dates(_lines(spark, data_dir))


def scan_tab_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional read of the tab-separated files, date kept as text."""
    return L.scan_tab_delimited(_lines(spark, data_dir))


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of malformed delivered lines and return it."""
    path = run_folder(spark, "rejected_lines")
    return write_table(L.reject_malformed_lines(_lines(spark, data_dir)), path)


def clean_observations(spark: SparkSession, data_dir: str, trim: bool = False) -> DataFrame:
    """Write the cleaned observation table (and the quarantine of bad lines); return the clean table."""
    lines = _lines(spark, data_dir)
    write_table(L.reject_malformed_lines(lines), run_folder(spark, "rejected_lines"))
    return write_table(L.clean_observations(lines, trim=trim), run_folder(spark, "clean_observations"))


def publish_checked_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish all good delivered files to the table in ``folder`` at once; return what happened to each file."""
    return B.publish_checked_files(
        _lines(spark, data_dir), folder or run_folder(spark, "published_files"), run_folder(spark, "checked_files"))


# --------------------------------------------------------------------------
# Dashboard


def dash_country_cfr_trend(spark: SparkSession, data_dir: str, country: str = "Varnholm") -> DataFrame:
    """One country's CFR by month from the monthly CFR report."""
    return D.dash_country_cfr_trend(read_report(spark, data_dir, "cfr_month_report"), country)


def dash_month_cfr_ranking(
    spark: SparkSession, data_dir: str, month: str = "5-2021", min_cfr: float = 0.01
) -> DataFrame:
    """Countries above a CFR threshold in one month."""
    return D.dash_month_cfr_ranking(read_report(spark, data_dir, "cfr_month_report"), month, min_cfr)


def dash_country_cfr_lookup(
    spark: SparkSession,
    data_dir: str,
    country: str = "Varnholm",
    month: str = "5-2021",
    min_cfr: float = 0.01,
) -> DataFrame:
    """One country's row of the month ranking."""
    return D.dash_country_cfr_lookup(
        read_report(spark, data_dir, "cfr_month_report"), country, month, min_cfr
    )


def dash_top_deaths(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten countries with most deaths from the deaths report."""
    return D.dash_top_deaths(read_report(spark, data_dir, "death_total_report"), k)


def dash_top_cases(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten countries with most cases from the cases report."""
    return D.dash_top_cases(read_report(spark, data_dir, "case_total_report"), k)


def dash_daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's new cases from the daily report."""
    return D.dash_daily_new_cases(read_report(spark, data_dir, "daily_new_report"))


def dash_positive_cfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with a CFR above zero."""
    return D.dash_positive_cfr(read_report(spark, data_dir, "cfr_country_report"))


def dash_world_cfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """World CFR per month from the world report."""
    return D.dash_world_cfr(read_report(spark, data_dir, "world_cfr_report"))


def dash_monthly_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """World new cases per month from the monthly report."""
    return D.dash_monthly_new_cases(read_report(spark, data_dir, "monthly_new_report"))


def dash_monthly_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """World cumulative cases per month from the monthly report."""
    return D.dash_monthly_cumulative(read_report(spark, data_dir, "monthly_cum_report"))


def dash_chart_series(
    spark: SparkSession,
    data_dir: str,
    report: str = "cfr_month_report",
    key: str = "_c1",
    value: str = "_c2",
) -> DataFrame:
    """Bar-chart data: the sum of one report column per key."""
    return D.dash_chart_series(read_report(spark, data_dir, report), key, value)


# --------------------------------------------------------------------------
# Storage
#
# ``folder`` names the job's tables from run to run: a job called again with it
# resumes, merges into or replaces what is there.  Without it every run has a
# new folder.


def load_overwrite(spark: SparkSession, data_dir: str, drop: bool = True, table: str = OBSERVATION_TABLE) -> DataFrame:
    """Drop (if asked) and declare the observation table, replace its contents, return its rows."""
    return declare_and_load(spark, read_observations(spark, data_dir), table, drop_first=drop)


def write_observations_by_month(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the observations partitioned by yyyy-MM month and return the stored table."""
    return write_observations_by_month_to(read_observations(spark, data_dir), folder or run_folder(spark, "observations_by_month"))


def dedupe_series_days(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the de-duplicated series-day table and return it."""
    return S.write_series_days(_obs(spark, data_dir), folder or run_folder(spark, "series_days"))


def export_reports(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the eight dashboard report files and return their row counts."""
    return E.export_reports(_obs(spark, data_dir), folder or run_folder(spark, "reports"))


def merge_corrections(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert the deliveries into a keyed table (latest load wins) and return the table."""
    return S.merge_corrections(_obs(spark, data_dir), folder or run_folder(spark, "merged_observations"))


def incremental_load_restart(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Maintain world daily totals from ingest-day batches, progress saved after each; return the totals."""
    return S.incremental_world_daily_totals(
        _obs(spark, data_dir), folder or run_folder(spark, "incremental_world_daily")
    )


# --------------------------------------------------------------------------
# Models


def country_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic growth curve per country (final size, rate, midpoint)."""
    return M.country_logistic_fit(_obs(spark, data_dir))


def trajectory_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Clusters of countries with similar epidemic curve shapes."""
    return M.trajectory_clusters(_obs(spark, data_dir), k=k)


def forecast_country_new_cases(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Fourteen-day forecast of each country's daily new cases."""
    return M.forecast_country_new_cases(_obs(spark, data_dir), horizon=horizon)
