"""Small stored summaries per day from which any longer period is answered.

A summary is a quantile sketch: its size is bounded however many values the day
has, and summaries merge into one of a longer period with the same error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.functions import iso_month
from epitrends.plans.analyses import DATE
from epitrends.plans.trends import series_daily_increments
from epitrends.sources.tables import write_table

# Ranks are off by at most 0.25 percent in 99 of 100 cases; a sketch takes up to about 50 KB.
ACCURACY = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_daily_summaries(obs: DataFrame, path: str) -> DataFrame:
    """Store a summary of all series' new cases for every day that has any, and return the stored table."""
    values = series_daily_increments(obs).where(F.col("new_confirmed").isNotNull())
    return write_table(values.groupBy(DATE).agg(
        F.count("new_confirmed").alias("n"), F.kll_sketch_agg_double("new_confirmed", ACCURACY).alias("summary")), path)


def period_increase_quantiles(summaries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of all series' daily new cases per month (yyyy-MM), year (yyyy) and in all.

    Reads only the daily summaries.  ``n`` is exact; each percentile is one of the
    period's values, with a rank within one percent of ``n``.
    """
    month = iso_month(DATE)
    periods = summaries.select(F.explode(F.array(month, F.substring(month, 1, 4), F.lit("all"))).alias("period"), "n", "summary")
    merged = periods.groupBy("period").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("summary", ACCURACY).alias("summary"))
    return merged.select("period", "n", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in QUANTILES.items()])
