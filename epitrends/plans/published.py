"""Reports as they stood on earlier days, and estimates made from what was known then.

Both follow from one small table: for each period and load day, how much the
rows loaded that day raised the period's world total.  Sums of these rises up to
a day give the total that was known on it, so the observations are read once
however many days are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrends.functions import format_ratio, iso_month, month_start, safe_divide
from epitrends.operators.counters import peak_rises, previous_in_value_order, series_peaks
from epitrends.plans.analyses import DATE, dated
from epitrends.plans.quality import utc_date

SERIES = ["country", "province"]


def rises_by_load_day(obs: DataFrame, period: Column, measures: Sequence[str]) -> DataFrame:
    """``period, loaded`` and per measure the rise of the period's sum of series peaks by that UTC day's rows.

    Rows without a load time are left out.  The window holds the load days of one
    period of one series.
    """
    known = obs.where(F.col("ingested_at").isNotNull())
    peaks = series_peaks(known, by=[period.alias("period"), utc_date("ingested_at").alias("loaded")], measures=measures)
    return peak_rises(peaks, measures, "loaded", [*SERIES, "period"]) \
        .groupBy("period", "loaded").agg(*[F.sum(m).alias(m) for m in measures])


def monthly_cfr_as_published(obs: DataFrame) -> DataFrame:
    """``world_monthly_cfr`` over the rows loaded by the end of every UTC day on which any were.

    A month's totals stand from one load that touches it to the next; each is
    handed to the report days in between.  There are at most as many report days
    as calendar days, and windows run over the months of one report.
    """
    measures = ["confirmed", "deaths"]
    rises = rises_by_load_day(obs, month_start(DATE), measures)
    in_order = Window.partitionBy("period").orderBy("loaded")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rises.select("period", "loaded", F.lead("loaded").over(in_order).alias("until"),
                          *[F.floor(F.sum(m).over(so_far)).cast("long").alias(m) for m in measures])
    days = obs.where(F.col("ingested_at").isNotNull()).select(F.collect_set(utc_date("ingested_at"))).scalar()
    stands = F.filter("days", lambda day: (day >= F.col("loaded")) & (F.col("until").isNull() | (day < F.col("until"))))
    reports = totals.withColumn("days", days).withColumn("report_date", F.explode(stands))
    new = {f"new_{name}": F.col(m) - previous_in_value_order(m, "period", ["report_date"])
           for name, m in (("cases", "confirmed"), ("deaths", "deaths"))}
    return reports.withColumns(new).select(
        "report_date", iso_month("period").alias("month"), "new_cases", "new_deaths",
        format_ratio(safe_divide("new_deaths", "new_cases")).alias("cfr"))


def nowcast_world_totals(obs: DataFrame, delay: int = 1, lookback: int = 70) -> DataFrame:
    """Per dated day: the world total reported within ``delay`` days, an estimate made then, and the final total.

    The estimate is a chain-ladder factor: by how much the totals of the
    ``lookback`` days before had grown, by the same moment, beyond what each had
    first reported.  It uses nothing loaded later.  NULL without a first report.
    """
    rises = rises_by_load_day(dated(obs), F.col(DATE), ["confirmed"]).select(
        F.col("period").alias("day"), "loaded", F.col("confirmed").alias("rise"),
        (F.datediff("loaded", "period") <= delay).alias("first"))
    # Every rise counts for the later days whose estimate could know of it.
    known_from = F.greatest(F.date_add("day", 1), F.date_sub("loaded", delay))
    last = F.date_add("day", lookback)
    factors = rises.where(known_from <= last).withColumn("for_day", F.explode(F.sequence(known_from, last))) \
        .groupBy(F.col("for_day").alias("day")).agg(
            F.sum("rise").cast("double").alias("grown"), F.sum(F.when(F.col("first"), F.col("rise"))).cast("double").alias("reported"))
    totals = rises.groupBy("day").agg(
        F.sum(F.when(F.col("first"), F.col("rise"))).alias("known"), F.sum("rise").alias("final"))
    factor = F.when(F.col("reported") > 0, F.col("grown") / F.col("reported")).otherwise(1.0)
    return totals.join(factors, "day", "left").select(
        F.col("day").alias(DATE),
        F.floor("known").cast("long").alias("reported"),
        (F.floor("known").cast("double") * factor).alias("nowcast"),
        F.floor("final").cast("long").alias("final_total"))
