"""Least-squares fits to whole time series: counters that never fall, and periods of steady growth.

A series has at most one value per calendar day, so it travels as one array and
is fitted by a small numpy function inside the task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitrends.operators.counters import series_peaks, trailing_sum_by_days
from epitrends.plans.analyses import DATE, dated
from epitrends.plans.growth import country_increases

SERIES = ["country", "province"]

# Ship this module's fitting code to the Python workers by value, so tasks need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def never_falling(values: list[float | None]) -> list[float | None]:
    """The sequence without a fall that is nearest to ``values`` by least squares; missing values stay missing.

    Pool adjacent violators: where the mean of a block is below that of the
    block before, both become one.
    """
    blocks: list[tuple[float, int]] = []  # sum and number of values
    for value in values:
        if value is None:
            continue
        total, n = value, 1
        while blocks and blocks[-1][0] * n > total * blocks[-1][1]:
            before = blocks.pop()
            total, n = total + before[0], n + before[1]
        blocks.append((total, n))
    fitted = iter([total / n for total, n in blocks for _ in range(n)])
    return [None if v is None else next(fitted) for v in values]


def repaired_series_counters(obs: DataFrame) -> DataFrame:
    """Each series' cumulative cases and deaths per day, and the nearest sequences that never fall."""
    measures = ["confirmed", "deaths"]

    @F.arrow_udf("array<double>")
    def repaired(values: pa.Array) -> pa.Array:
        return pa.array([never_falling(v) for v in values.to_pylist()], pa.list_(pa.float64()))

    daily = series_peaks(dated(obs), by=[DATE], measures=measures)
    whole = daily.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct(DATE, *measures))).alias("d"))
    fitted = whole.select(*SERIES, F.col(f"d.{DATE}").alias(DATE), *[F.col(f"d.{m}").alias(m) for m in measures],
                          *[repaired(F.col(f"d.{m}")).alias(f"repaired_{m}") for m in measures])
    return fitted.select(*SERIES, F.inline(F.arrays_zip(DATE, *measures, *[f"repaired_{m}" for m in measures])))


def steady_periods(day: np.ndarray, y: np.ndarray, least: int = 14, price: float = 5.0) -> list[tuple[int, int, float | None]]:
    """First and last index and slope of the periods whose own straight lines fit ``y`` best.

    Each period costs ``price`` and its squared errors; the cheapest of all
    splits into periods of at least ``least`` days is found by dynamic
    programming, with the error of any period read off running sums.  Where a
    period up to some day is dearer than the best split up to that day, splitting
    there is cheaper for all later days too, so its start is dropped as soon as
    a new period from that day can be long enough.  Among equal splits, fewer
    periods win.
    """
    n = len(y)
    x = day - day.mean()
    y = y - y.mean()
    sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)

    def lines(start: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Slopes and squared errors of the periods from each start up to ``end``."""
        count = end - start
        sx, sy, sxx, sxy, syy = sums[:, [end]] - sums[:, start]
        spread, both = sxx - sx * sx / count, sxy - sx * sy / count
        slope = np.divide(both, spread, out=np.zeros(len(start)), where=spread > 1e-9)
        return slope, np.maximum(syy - sy * sy / count - slope * both, 0)

    best = np.full(n + 1, np.inf)  # of the first days, by their number
    periods, begin = np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0
    starts, tried_until = np.array([0]), np.full(n + 1, n + 1)
    for end in range(min(least, n), n + 1):
        if end >= 2 * least and np.isfinite(best[end - least]):
            starts = np.append(starts, end - least)
        starts = starts[tried_until[starts] > end]
        costs = best[starts] + lines(starts, end)[1]
        near = starts[costs <= costs.min() + 1e-9]
        start = min(near, key=lambda s: (periods[s], s))
        best[end], periods[end], begin[end] = costs.min() + price, periods[start] + 1, start
        dearer = starts[costs > best[end] + 1e-9]
        tried_until[dearer] = np.minimum(tried_until[dearer], end + least)
    found, end = [], n
    while end:
        start = int(begin[end])
        found.append((start, end - 1, float(lines(np.array([start]), end)[0][0]) if end - start > 1 else None))
        end = start
    return found[::-1]


def country_trend_changes(obs: DataFrame) -> DataFrame:
    """Per country, the periods of steady growth, numbered from 1, and the daily growth rate in each.

    The growth rate is the slope of ln(1 + new cases of the last seven days)
    against the day; negative sums count as 0.
    """
    daily = country_increases(obs)
    sums = F.greatest(trailing_sum_by_days(daily, "new_cases", DATE, ["country"], 7), F.lit(0))
    curves = daily.select("country", F.struct(DATE, F.log1p(sums.cast("double")).alias("y")).alias("d")) \
        .groupBy("country").agg(F.array_sort(F.collect_list("d")).alias("d"))

    @F.arrow_udf("array<struct<segment:int,start_date:int,end_date:int,daily_growth:double>>")
    def periods(days: pa.Array, y: pa.Array) -> pa.Array:
        found = []
        for own_days, own_y in zip(days.to_pylist(), y.to_pylist()):
            split = steady_periods(np.array(own_days, float), np.array(own_y))
            found.append([(i, own_days[a], own_days[b], slope) for i, (a, b, slope) in enumerate(split, 1)])
        kind = pa.struct([("segment", pa.int32()), ("start_date", pa.int32()), ("end_date", pa.int32()), ("daily_growth", pa.float64())])
        return pa.array([[dict(zip(("segment", "start_date", "end_date", "daily_growth"), p)) for p in f] for f in found], pa.list_(kind))

    split = curves.select("country", F.inline(periods(F.transform(f"d.{DATE}", F.unix_date), F.col("d.y"))))
    return split.withColumns({c: F.date_from_unix_date(c) for c in ("start_date", "end_date")})
