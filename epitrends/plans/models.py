"""Epidemic curve models per country: logistic fit, trajectory clusters and short forecasts.

All three start from the country daily series (one row per country and
dated day), so each country's history is bounded by the length of the
calendar, never by the number of delivered rows.

* ``country_logistic_fit`` fits C(t) = K / (1 + exp(-r (t - t0))) to each
  country's cumulative cases by Levenberg-Marquardt least squares, one
  country per ``applyInPandas`` group (numpy inside the task).
* ``trajectory_clusters`` builds a fixed-length vector of each country's
  weekly new cases scaled to its own peak (curve shape, not size) and runs
  Spark ML's distributed k-means.
* ``forecast_country_new_cases`` extends each country's recent 7-day average
  of new cases by its fitted exponential growth rate, 14 days ahead, with
  DataFrame operations only.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrends.functions import week_start
from epitrends.operators.counters import join_null_safe
from epitrends.plans.analyses import DATE
from epitrends.plans.trends import (
    country_daily,
    country_daily_new_cases,
    country_growth_rate,
    country_rolling_7day_new_cases,
)

LOGISTIC_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("final_size", T.DoubleType()),
        T.StructField("growth_rate", T.DoubleType()),
        T.StructField("midpoint", T.DateType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ]
)

_EPOCH = pd.Timestamp("1970-01-01")

# Ship this module's per-group fitting code to the Python workers by value,
# so tasks need only numpy and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _logistic(t: np.ndarray, k: float, r: float, t0: float) -> np.ndarray:
    return k / (1.0 + np.exp(-np.clip(r * (t - t0), -60.0, 60.0)))


def fit_logistic(t: np.ndarray, y: np.ndarray, max_iter: int = 200, tol: float = 1e-10):
    """Levenberg-Marquardt fit of K / (1 + exp(-r (t - t0))) to (t, y).

    Works on y scaled by its maximum so one damping schedule suits every
    country.  Returns (K, r, t0, rmse, iterations, converged).
    """
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    half = np.argmax(ys >= 0.5 * ys.max()) if ys.max() > 0 else len(ys) // 2
    params = np.array([max(ys.max(), 1e-9) * 1.2, 0.1, float(t[half])])
    lam = 1e-3
    resid = ys - _logistic(t, *params)
    cost = float(resid @ resid)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        k, r, t0 = params
        e = np.exp(-np.clip(r * (t - t0), -60.0, 60.0))
        d = 1.0 + e
        jac = np.column_stack([1.0 / d, k * (t - t0) * e / d**2, -k * r * e / d**2])
        a = jac.T @ jac
        g = jac.T @ resid
        step = np.linalg.solve(a + lam * np.diag(np.diag(a) + 1e-12), g)
        trial = params + step
        trial[0] = max(trial[0], 1e-9)
        t_resid = ys - _logistic(t, *trial)
        t_cost = float(t_resid @ t_resid)
        if t_cost < cost:
            done = cost - t_cost <= tol * max(cost, 1e-30)
            params, resid, cost, lam = trial, t_resid, t_cost, lam / 3.0
            if done:
                converged = True
                break
        else:
            lam *= 4.0
            if lam > 1e12:  # no step lowers the error any more
                converged = cost <= 1e-20
                break
    rmse = float(np.sqrt(cost / len(ys))) * scale
    return params[0] * scale, params[1], params[2], rmse, it, converged


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    country = pdf["country"].iloc[0]
    pdf = pdf.dropna(subset=["cases"]).sort_values(DATE)
    if len(pdf) < 4:
        return pd.DataFrame(
            [[country, None, None, None, None, len(pdf), 0, False]], columns=LOGISTIC_SCHEMA.fieldNames()
        )
    days = (pd.to_datetime(pdf[DATE]) - _EPOCH).dt.days.to_numpy(dtype=float)
    k, r, t0, rmse, it, ok = fit_logistic(days, pdf["cases"].to_numpy(dtype=float))
    midpoint = (_EPOCH + pd.Timedelta(days=float(np.clip(t0, -1e5, 1e5)))).date()
    return pd.DataFrame(
        [[country, float(k), float(r), midpoint, rmse, len(pdf), it, bool(ok)]],
        columns=LOGISTIC_SCHEMA.fieldNames(),
    )


def country_logistic_fit(obs: DataFrame) -> DataFrame:
    """Per country: logistic final size, growth rate per day, midpoint date, fit error."""
    daily = country_daily(obs).select("country", DATE, F.col("confirmed").cast("double").alias("cases"))
    return daily.groupBy("country").applyInPandas(_fit_group, LOGISTIC_SCHEMA)


def weekly_shape_vectors(obs: DataFrame) -> DataFrame:
    """Per country: weekly new cases (negatives as 0) scaled to the country's peak week.

    Every vector covers the same weeks, from the first to the last week in
    the data, so shapes are comparable; weeks without rows are 0.
    """
    new = country_daily_new_cases(obs)
    weekly = new.groupBy("country", week_start(DATE).alias("week")).agg(
        F.greatest(F.coalesce(F.sum("new_cases"), F.lit(0)), F.lit(0)).cast("double").alias("v")
    )
    first_week = weekly.select(F.min("week")).scalar()
    span = weekly.agg((F.datediff(F.max("week"), F.min("week")) / 7).cast("int")).first()[0]
    last_index = F.lit(span if span is not None else 0)
    indexed = weekly.withColumn("i", (F.datediff("week", first_week) / 7).cast("int"))
    peak = F.max("v").over(Window.partitionBy("country"))
    scaled = indexed.withColumn("v", F.when(peak > 0, F.col("v") / peak).otherwise(F.lit(0.0)))
    per_country = scaled.groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "v"))).alias("m"),
        F.max(F.struct("v", "week")).alias("_peak"),
        F.count(F.lit(1)).alias("weeks"),
    )
    shape = F.transform(F.sequence(F.lit(0), last_index), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    return per_country.select(
        "country", shape.alias("shape"), F.col("_peak.week").alias("peak_week"), "weeks"
    )


def trajectory_clusters(obs: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cluster countries by the shape of their weekly new-case curves (k-means on scaled vectors)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = weekly_shape_vectors(obs).withColumn("features", array_to_vector("shape"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select(
        "country", F.col("cluster").cast("int").alias("cluster"), "peak_week", "weeks"
    )


def forecast_country_new_cases(obs: DataFrame, horizon: int = 14, span_days: int = 28) -> DataFrame:
    """Forecast each country's daily new cases for the next ``horizon`` days.

    forecast(h) = max(avg_7d, 0) * exp(growth_rate * h), where avg_7d is the
    7-day average on the country's latest day and growth_rate the slope of
    ln(avg_7d) over the last ``span_days`` days; flat when no rate can be
    fitted.
    """
    avg = country_rolling_7day_new_cases(obs)
    last = avg.groupBy("country").agg(F.max(F.struct(DATE, "avg_7d")).alias("_l")).select(
        "country", F.col(f"_l.{DATE}").alias("last_date"), F.col("_l.avg_7d").alias("level")
    )
    rate = country_growth_rate(obs, span_days).select("country", "growth_rate")
    base = join_null_safe(last, rate, ["country"], "left").select(
        "country", "last_date", "level", F.coalesce("growth_rate", F.lit(0.0)).alias("growth_rate")
    )
    steps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    value = F.greatest(F.col("level"), F.lit(0.0)) * F.exp(F.col("growth_rate") * F.col("horizon"))
    return steps.select(
        "country",
        F.date_add("last_date", F.col("horizon")).alias("forecast_date"),
        "horizon",
        value.alias("new_cases_forecast"),
    )
