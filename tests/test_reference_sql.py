"""Every job with reference SQL returns exactly the rows the SQL states, on two data sets."""

from __future__ import annotations

import pytest

from epitrends.plans.catalog import all_jobs, run
from epitrends.plans.reference_sql import reference_sql

from table_helpers import as_rows, data_dir, duck

SQL = reference_sql()
SLOW = {"incremental_load_restart", "clean_observations", "reject_malformed_lines", "export_reports"}


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(all_jobs())


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, dataset, name):
    if dataset == "sf0.001" and name in SLOW:
        pytest.skip("covered on the odd tables")
    folder = data_dir(dataset)
    got = as_rows(run(spark, name, folder).collect())
    expected = as_rows(duck(folder).sql(SQL[name]).fetchall())
    assert got == expected


# Jobs whose results SQL cannot state exactly; each has its own test against
# exact computations, synthetic data with known answers or held-out days.
CHECKED_OTHERWISE = {
    "approx_distinct_provinces",
    "approx_new_case_quantiles",
    "country_doubling_time_series",
    "country_growth_rate",
    "country_reporting_lag",
    "country_logistic_fit",
    "country_reproduction_number",
    "country_trend_changes",
    "dashboard_from_exports",
    "misspelt_place_names",
    "nowcast_world_totals",
    "period_increase_quantiles",
    "repaired_series_counters",
    "similar_country_curves",
    "trajectory_clusters",
    "forecast_country_new_cases",
}
