"""Countries compared by the course of their epidemics, and how many people each case infects.

Both start from a country's new cases per day.  A country has at most one row
per calendar day, so its whole curve fits an array.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitrends.operators.counters import trailing_sum_by_days
from epitrends.plans.analyses import DATE, dated
from epitrends.plans.growth import country_increases
from epitrends.sources.tables import work_dir

# Share of the infections that a case causes 1, 2, ... days after its own.
SERIAL_INTERVAL = (0.08, 0.15, 0.17, 0.15, 0.13, 0.10, 0.07, 0.05, 0.04, 0.03, 0.02, 0.01)
PRIOR_SHAPE, PRIOR_RATE = 1.0, 0.2
NORMAL_97_5 = 1.959963984540054

CURVES_PER_BLOCK = 500
ASKING_PER_BLOCK = 20
PAIRS_AT_ONCE = 1024

# Ship this module's numpy code to the Python workers by value, so tasks need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --------------------------------------------------------------------------
# Reproduction number


def gamma_quantiles(shape: np.ndarray, share: float, start: float) -> np.ndarray:
    """The value below which ``share`` of each gamma distribution of rate 1 lies, for shapes from 1 on.

    The cube root of a gamma variable is nearly normal, so its density is
    integrated by Gauss-Legendre quadrature and the quantile found by Newton's
    method from the normal one (``start`` standard deviations off the mean).
    """
    nodes, weights = np.polynomial.legendre.leggauss(80)
    a = np.asarray(shape, float)[:, None]
    mean, deviation = -1 / (9 * a), 1 / (3 * np.sqrt(a))  # of the root of value / shape, less 1

    def density(d: np.ndarray) -> np.ndarray:
        return np.exp((3 * a - 1) * np.log1p(d) - a * d * (3 + d * (3 + d)))

    def integral(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        half = (high - low) / 2
        return half * (density(low + half * (1 + nodes)) * weights).sum(1, keepdims=True)

    low, high = np.maximum(mean - 9 * deviation, -1), mean + 9 * deviation
    whole, d = integral(low, high), mean + start * deviation
    for _ in range(12):
        before, d = d, np.clip(d - (integral(low, d) - share * whole) / density(d), low + 1e-9, high)
        if (np.abs(d - before) < 1e-9 * deviation).all():
            break
    return (a * (1 + d) ** 3)[:, 0]


def country_reproduction_number(obs: DataFrame, days: int = 7) -> DataFrame:
    """People infected by each case, per country and dated day, with the 95 percent credible interval.

    The new cases of the last ``days`` days are set against the infection
    pressure on them: earlier cases weighted by the serial interval.  With a gamma
    prior of mean 5 the reproduction number is gamma distributed.  Days with
    fewer cases than the day before revised them to count as 0; all three
    figures are NULL where nobody could have infected anyone.
    """
    daily = country_increases(obs).withColumn("cases", F.greatest("new_cases", F.lit(0)))
    # A case presses on the whole period with the sum of its weights on the period's days.
    pressure = np.convolve((0.0, *SERIAL_INTERVAL), np.ones(days)).tolist()
    day = F.unix_date(DATE)
    before = Window.partitionBy("country").orderBy(day).rangeBetween(1 - len(pressure), -1)
    weights = F.array(*[F.lit(w) for w in pressure])
    spread = daily.withColumns({
        "infected": trailing_sum_by_days(daily, "cases", DATE, ["country"], days),
        "earlier": F.collect_list(F.struct(day.alias("day"), "cases")).over(before),
    })
    pressed = F.aggregate("earlier", F.lit(0.0), lambda total, e: total + e["cases"] * F.get(weights, day - e["day"]))

    @F.arrow_udf("struct<low:double,high:double>")
    def interval(shape: pa.Array) -> pa.Array:
        a, at = np.unique(shape.to_numpy(), return_inverse=True)
        ends = [gamma_quantiles(a, s, z)[at] for s, z in ((0.025, -NORMAL_97_5), (0.975, NORMAL_97_5))]
        return pa.StructArray.from_arrays([pa.array(e) for e in ends], ["low", "high"])

    rated = spread.select("country", DATE, (F.col("infected") + PRIOR_SHAPE).alias("shape"), pressed.alias("pressure")) \
        .withColumn("ends", interval("shape"))
    known, rate = F.col("pressure") > 0, F.col("pressure") + PRIOR_RATE
    return rated.select("country", DATE, *[
        F.when(known, F.col(c) / rate).alias(name) for c, name in (("shape", "r"), ("ends.low", "r_low"), ("ends.high", "r_high"))])


# --------------------------------------------------------------------------
# Similar curves


def case_curve(day: np.ndarray, cases: np.ndarray, length: int) -> np.ndarray | None:
    """New cases of the seven days up to each day, as shares of their maximum; None if they are never above 0."""
    daily = np.zeros(length + 7)
    daily[day + 7] = cases
    total = np.cumsum(daily)
    sums = np.maximum(total[7:] - total[:-7], 0)
    return sums / sums.max() if sums.max() > 0 else None


def warped_distances(a: np.ndarray, b: np.ndarray, reach: int) -> np.ndarray:
    """Smallest sum of squared differences over the alignments of column i of ``a`` with column i of ``b``.

    Paired days are at most ``reach`` apart.  The cells (i, j) are visited by
    i + j.  A cell's three predecessors lie one and two steps back, so one array
    by j - i holds all that is needed.
    """
    last, centre = len(a) - 1, reach + 1
    best = np.full((2 * reach + 3, a.shape[1]), np.inf)
    best[centre] = (a[0] - b[0]) ** 2
    for step in range(1, 2 * last + 1):
        apart = min(reach, step, 2 * last - step)
        apart -= (step - apart) % 2
        first, end = (step - apart) // 2, (step + apart) // 2 + 1
        cells = slice(centre - apart, centre + apart + 1, 2)
        beside = np.minimum(best[centre - apart - 1:centre + apart:2], best[centre - apart + 1:centre + apart + 2:2])
        best[cells] = np.minimum(best[cells], beside) + (a[first:end][::-1] - b[first:end]) ** 2
    return best[centre]


def least_distances(a: np.ndarray, b: np.ndarray, reach: int) -> np.ndarray:
    """For every row of ``a`` and of ``b``, a bound that their warped distance can't be below.

    Each day's value must be paired with one of the other curve's values around
    that day, so it costs at least its distance to their range.
    """
    def beyond(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        around = np.lib.stride_tricks.sliding_window_view(
            np.pad(y, ((0, 0), (reach, reach)), mode="edge"), 2 * reach + 1, axis=1)
        low, high = around.min(2), around.max(2)
        return np.array([(np.maximum(np.maximum(low - own, own - high), 0) ** 2).sum(1) for own in x])

    return np.maximum(beyond(a, b), beyond(b, a).T)


def nearest_curves(names: list[str], curves: np.ndarray, other_names: list[str], others: np.ndarray,
                   k: int, reach: int) -> tuple[list[tuple[str, str, float]], int]:
    """Each curve's ``k`` nearest others, ties included, and how many pairs had to be aligned.

    The ``k`` candidates of the least bound are aligned first.  Of the rest only
    those whose bound isn't above the largest distance found can be among the nearest.
    """
    distance = np.full((len(curves), len(others)), np.inf)
    bound = least_distances(curves, others, reach) * (1 - 1e-9)
    bound[np.array(names)[:, None] == np.array(other_names)] = np.inf

    def align(wanted: np.ndarray) -> int:
        rows, columns = np.nonzero(wanted & np.isfinite(bound) & np.isinf(distance))
        for at in range(0, len(rows), PAIRS_AT_ONCE):
            r, c = rows[at:at + PAIRS_AT_ONCE], columns[at:at + PAIRS_AT_ONCE]
            distance[r, c] = warped_distances(curves[r].T.copy(), others[c].T.copy(), reach)
        return len(rows)

    order = np.argsort(np.argsort(bound, axis=1, kind="stable"), axis=1)
    aligned = align(order < k)
    farthest = np.partition(distance, k - 1, 1)[:, k - 1:k] if len(others) > k else np.inf
    aligned += align(bound <= farthest)
    farthest = np.partition(distance, k - 1, 1)[:, k - 1:k] if len(others) > k else np.inf
    near = np.nonzero((distance <= farthest) & np.isfinite(distance))
    return [(names[r], other_names[c], float(distance[r, c])) for r, c in zip(*near)], aligned


def similar_country_curves(obs: DataFrame, k: int = 5, reach: int = 28) -> DataFrame:
    """For each country, the ``k`` countries whose epidemic took the most similar course, even if some weeks apart.

    A curve holds the new cases of the last seven days for every day of the
    table, scaled to a maximum of 1; countries without any are left out.  Curves
    are compared by time warping of at most ``reach`` days.  Every curve is needed
    beside every other, so they are dealt into blocks, and a task compares a block
    of asking countries with a block of all.
    """
    work_dir(obs.sparkSession)
    span = dated(obs).agg(F.min(F.unix_date(DATE)).alias("first"), F.max(F.unix_date(DATE)).alias("last"))
    country = country_increases(obs).where(F.col("country").isNotNull()) \
        .groupBy("country").agg(F.collect_list(F.struct(F.unix_date(DATE).alias("day"), "new_cases")).alias("d"))

    @F.arrow_udf("array<double>")
    def curve(day: pa.Array, cases: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        rows = zip(day, cases, first.to_pylist(), last.to_pylist())
        return pa.array([case_curve(d.values.to_numpy() - lo, c.values.to_numpy(), hi - lo + 1) for d, c, lo, hi in rows],
                        pa.list_(pa.float64()))

    curves = country.join(span).select("country", curve("d.day", "d.new_cases", "first", "last").alias("curve")) \
        .where(F.col("curve").isNotNull()).checkpoint()
    count = curves.count()
    blocks, asking = -(-count // CURVES_PER_BLOCK) or 1, -(-count // ASKING_PER_BLOCK) or 1

    def dealt(parts: int):
        return F.pmod(F.xxhash64("country"), F.lit(parts)).cast("int")

    def each(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    rows = curves.select("*", F.lit(True).alias("asks"), dealt(asking).alias("own"), each(blocks).alias("block")).unionByName(
        curves.select("*", F.lit(False).alias("asks"), each(asking).alias("own"), dealt(blocks).alias("block")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own, others = group[group["asks"]], group[~group["asks"]]
        found = []
        if len(own) and len(others):
            found, _ = nearest_curves(own["country"].tolist(), np.stack(own["curve"]),
                                      others["country"].tolist(), np.stack(others["curve"]), k, reach)
        return pd.DataFrame(found, columns=["country", "similar_country", "distance"])

    near = rows.groupBy("own", "block").applyInPandas(compare, "country string, similar_country string, distance double")
    order = Window.partitionBy("country").orderBy("distance", "similar_country")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("country", "rank", "similar_country", "distance")
