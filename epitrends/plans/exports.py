"""Write the eight headerless report files the dashboard reads.

Each report is produced by its analysis over the observations and written as
comma-separated text without a header (see ``epitrends.sources.reports``):

=====  ===========================================  ==========================
file   producer                                     columns
=====  ===========================================  ==========================
CFOT   cfr_by_country_month                         country, month, cfr
CTD    deaths_by_country (all countries)            country, deaths
CTCC   country_latest_cases without its limit       country, cases
TDoCC  top_days without its limit (value order)     day, new_cases
CFbC   cfr_by_country                               country, cfr
CFRW   world_monthly_cfr                            month, new_cases, new_deaths, cfr
MNC    monthly_new_cases                            month, new_cases
MCC    monthly_cumulative_cases                     month, cum_cases
=====  ===========================================  ==========================

Every producer depends on the observations only through the daily peak of
each series (MAX per series and day absorbs repeated and corrected rows, and
MAX of daily peaks is the peak over any longer period).  So the observations
are reduced once to series-day peaks -- the only wide shuffle of the raw
rows -- checkpointed to the shared checkpoint folder, and all eight reports
are computed from that much smaller table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.operators.counters import series_peaks
from epitrends.plans import analyses as A
from epitrends.sources.reports import read_report_csv, write_report_csv
from epitrends.sources.tables import work_dir

REPORT_PRODUCERS = {
    "CFOT": A.cfr_by_country_month,
    "CTD": lambda o: A.top_countries_by_deaths(o, k=None),
    "CTCC": lambda o: A.country_latest_cases(o, k=None),
    "TDoCC": lambda o: A.top_days(o, k=None),
    "CFbC": A.cfr_by_country,
    "CFRW": A.world_monthly_cfr,
    "MNC": A.monthly_new_cases,
    "MCC": A.monthly_cumulative_cases,
}


def write_reports(obs: DataFrame, folder: str) -> dict[str, int]:
    """Write every report under ``folder/<name>``; returns their numbers of columns."""
    work_dir(obs.sparkSession)
    peaks = series_peaks(obs, by=["observation_date"], measures=["confirmed", "deaths"]).checkpoint()
    widths = {}
    for name, producer in REPORT_PRODUCERS.items():
        result = producer(peaks)
        write_report_csv(result, f"{folder}/{name}")
        widths[name] = len(result.columns)
    return widths


def export_reports(obs: DataFrame, folder: str) -> DataFrame:
    """Write every report under ``folder/<name>`` and return (report, rows) per file.

    ``rows`` is counted on the written files read back as text, so it also
    checks that the exports are readable by the dashboard queries.
    """
    counts = [
        read_report_csv(obs.sparkSession, f"{folder}/{name}", width)
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, width in write_reports(obs, folder).items()
    ]
    return reduce(DataFrame.unionByName, counts)
