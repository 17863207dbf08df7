"""Data-quality analyses of the delivered observations.

Feeds revise counters downward, deliver a series twice on one day, stop
reporting, repeat rows and load rows late.  These jobs find and count such
rows so that the analyses' definitions can be judged against the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrends.operators.counters import previous_nonnull, series_peaks
from epitrends.plans.analyses import DATE, dated
from epitrends.schema import DELIVERY_SCHEMA

SERIES = ["country", "province"]
MEASURES = ["confirmed", "deaths", "recovered"]
ALL_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, F.current_timezone()))


def downward_revisions(obs: DataFrame) -> DataFrame:
    """Days on which a series' cumulative measure fell below its previous non-NULL value.

    One row per series, day and measure (confirmed, deaths, recovered) with
    the previous value, the day's value and the (positive) drop.
    """
    daily = series_peaks(dated(obs), by=[DATE], measures=MEASURES)
    for m in MEASURES:
        daily = previous_nonnull(daily, m, DATE, SERIES, f"_prev_{m}")
    stacked = daily.select(
        *SERIES,
        DATE,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"_prev_{m}").alias("previous_value"),
                        F.col(m).alias("value"),
                    )
                    for m in MEASURES
                ]
            )
        ).alias("r"),
    ).select(*SERIES, DATE, "r.*")
    return stacked.where(F.col("value") < F.col("previous_value")).withColumn(
        "drop", F.col("previous_value") - F.col("value")
    )


def stale_series(obs: DataFrame) -> DataFrame:
    """Series whose last dated row is before the latest date in the data, with days of silence."""
    d = dated(obs)
    latest = d.select(F.max(DATE)).scalar()
    last = d.groupBy(*SERIES).agg(F.max(DATE).alias("last_date"))
    return last.where(F.col("last_date") < latest).select(
        *SERIES, "last_date", F.datediff(latest, F.col("last_date")).alias("days_silent")
    )


def duplicate_series_days(obs: DataFrame) -> DataFrame:
    """Series-days delivered more than once: row count, distinct rows, confirmed spread.

    Distinct rows compare all ten columns with NULLs equal.  Exact copies are
    first collapsed with their multiplicity (map-side combined), then counted
    per series-day.
    """
    copies = dated(obs).groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_day = copies.groupBy(*SERIES, DATE).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("confirmed").alias("min_confirmed"),
        F.max("confirmed").alias("max_confirmed"),
    )
    return per_day.where(F.col("row_count") >= 2).select(
        *SERIES, DATE, "row_count", "distinct_rows", "min_confirmed", "max_confirmed"
    )


def observation_quality_report(obs: DataFrame) -> DataFrame:
    """Per delivered file: rows, header rows, missing dates and cases, exact repeats and late rows.

    header_rows have sno, date, country and all measures NULL; null_dates and
    null_confirmed count the other rows; repeated_rows count each extra copy
    of an identical row; late_rows are dated rows loaded on a UTC date more
    than one day after their observation date.
    """
    header = (
        F.col("sno").isNull()
        & F.col(DATE).isNull()
        & F.col("country").isNull()
        & F.col("confirmed").isNull()
        & F.col("deaths").isNull()
        & F.col("recovered").isNull()
    )
    late = F.col(DATE).isNotNull() & (F.datediff(utc_date("ingested_at"), F.col(DATE)) > 1)
    copies = obs.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    zero = F.lit(0)
    return copies.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(header, n).otherwise(zero)).alias("header_rows"),
        F.sum(F.when(~header & F.col(DATE).isNull(), n).otherwise(zero)).alias("null_dates"),
        F.sum(F.when(~header & F.col("confirmed").isNull(), n).otherwise(zero)).alias("null_confirmed"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(F.when(late, n).otherwise(zero)).alias("late_rows"),
    )


def country_reporting_lag(obs: DataFrame, late_after_days: int = 7, accuracy: int = 10000) -> DataFrame:
    """Per country: how many days after its observation date a row is loaded.

    lag = UTC date of ingested_at minus observation_date, over dated rows.
    Median and 90th percentile are approximate (mergeable sketches, so a
    country holding a large share of the rows is summarised without
    gathering its rows); the maximum and the share of rows later than
    ``late_after_days`` are exact.  Useful to choose the lateness threshold of
    the streaming late-row quarantine.
    """
    lag = F.datediff(utc_date("ingested_at"), F.col(DATE))
    d = dated(obs).withColumn("_lag", lag)
    q = d.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_lag", [0.5, 0.9], accuracy).alias("_q"),
        F.max("_lag").alias("max_lag_days"),
        F.avg(F.when(F.col("_lag") > late_after_days, 1.0).otherwise(0.0)).alias("late_share"),
    )
    return q.select(
        "country",
        "rows",
        F.col("_q")[0].alias("p50_lag_days"),
        F.col("_q")[1].alias("p90_lag_days"),
        "max_lag_days",
        "late_share",
    )


def world_daily_late_revisions(obs: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Per dated day: the world total from rows loaded on time, the final total, and the revision.

    ``first_total`` uses only rows whose UTC load date is at most
    ``on_time_days`` after their observation date (what the daily report
    showed); ``final_total`` uses every row; ``late_revision`` is the
    difference, showing how much late deliveries change recent days.  Both
    totals are floors of sums of series daily peaks; a day with no on-time
    row has a NULL first total.
    """
    d = dated(obs)
    on_time = d.where(F.datediff(utc_date("ingested_at"), F.col(DATE)) <= on_time_days)
    final = series_peaks(d, by=[DATE], measures=["confirmed"]).groupBy(DATE).agg(
        F.floor(F.sum("confirmed")).alias("final_total")
    )
    first = series_peaks(on_time, by=[DATE], measures=["confirmed"]).groupBy(DATE).agg(
        F.floor(F.sum("confirmed")).alias("first_total")
    )
    joined = final.join(first, DATE, "left")
    return joined.select(
        DATE, "first_total", "final_total", (F.col("final_total") - F.col("first_total")).alias("late_revision")
    ).orderBy(DATE)


def series_day_history(obs: DataFrame) -> DataFrame:
    """Every published state of each series' day, with its period of validity.

    A load's state is the row with the largest ``sno`` (then the largest
    measures) among the rows loaded at that moment.  A state that repeats the
    measures of the one before adds no version.  Rows without a date or country
    are left out.  Windows run over the loads of one day of one series.
    """
    key = [*SERIES, DATE]
    loads = dated(obs).where(F.col("country").isNotNull()).groupBy(*key, "ingested_at") \
        .agg(F.max(F.struct("sno", *MEASURES)).alias("row")).select(*key, "ingested_at", F.struct(
            *(F.col(f"row.{m}").alias(m) for m in MEASURES)).alias("state"))
    in_order = Window.partitionBy(*key).orderBy("ingested_at")
    versions = loads.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return versions.select(
        *key,
        F.row_number().over(in_order).alias("version"),
        "state.*",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_order).alias("valid_to"),
    )


def split_series_overcount(obs: DataFrame) -> DataFrame:
    """Places stored under several spellings, and what sums of series peaks count twice because of it.

    Spellings differ in letter case, outer spaces, or a missing against an
    empty province.  The overcount of a measure is the sum of the spellings'
    whole peaks minus the largest of them.
    """
    peaks = series_peaks(obs.where(F.col("country").isNotNull()), measures=MEASURES)
    place = [F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))).alias(c) for c in SERIES]
    found = peaks.groupBy(*place).agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        *(
            (F.sum(F.floor(m)) - F.floor(F.max(m))).alias(f"{name}_overcount")
            for name, m in zip(("cases", "deaths", "recovered"), MEASURES)
        ),
    )
    return found.where("spellings > 1")
