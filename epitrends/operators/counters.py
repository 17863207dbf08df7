"""General operators over cumulative counters.

A cumulative counter is a measure that only grows within a series unless the
feed revises it.  A few operators cover almost every analysis:

* ``series_peaks``  -- the largest value of each measure per series and period
  (MAX absorbs repeated and corrected rows of the same day);
* ``rollup_sum``    -- the sum of those peaks over the series of a coarser key;
* ``increments``    -- a running total turned into per-period increments, with
  the previous total taken in calendar order or in value order;
* ``ratio_of_peaks`` -- MAX of one measure over MAX of another per group;
* ``peaks_on_latest_date`` / ``latest_value_per_group`` -- the rows, or the
  value, on each group's own latest date.

They are plain DataFrame compositions: aggregations get Spark's partial
(map-side) aggregation, so a hot country or series is reduced inside each task
before the shuffle, and windows only ever run after the data was reduced to
one row per period of a series, country or the world.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrends.schema import SERIES

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_peaks(
    df: DataFrame,
    by: Sequence[ColumnLike] = (),
    measures: Sequence[str] = ("confirmed",),
    series: Sequence[str] = SERIES,
) -> DataFrame:
    """MAX of each measure per series and extra keys ``by`` (NULLs ignored).

    Each measure's maximum is taken independently, so two maxima may come
    from different rows.  NULL keys form groups of their own.
    """
    keys = [_col(b) for b in by] + [F.col(s) for s in series]
    return df.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def rollup_sum(
    df: DataFrame,
    by: Sequence[ColumnLike],
    measures: Sequence[str],
    floor: str = "after",
) -> DataFrame:
    """Sum peaks over a coarser key.

    ``floor="after"`` floors the sum (world and monthly totals),
    ``floor="before"`` expects floored inputs and sums BIGINTs,
    ``floor="none"`` keeps the double sum.
    """
    if floor == "after":
        aggs = [F.floor(F.sum(m)).alias(m) for m in measures]
    else:
        aggs = [F.sum(m).alias(m) for m in measures]
    return df.groupBy(*[_col(b) for b in by]).agg(*aggs)


def floor_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace double measures by their floors (BIGINT)."""
    return df.withColumns({m: F.floor(m) for m in measures})


def previous_in_time(
    value: ColumnLike,
    time: ColumnLike,
    partition_by: Sequence[ColumnLike] = (),
) -> tuple[Column, Column]:
    """(previous value, is-first-row) in calendar order within a partition."""
    w = Window.partitionBy(*[_col(p) for p in partition_by]).orderBy(_col(time).asc())
    return F.lag(_col(value)).over(w), F.lag(F.lit(1)).over(w).isNull()


def previous_in_value_order(
    value: ColumnLike,
    time: ColumnLike,
    partition_by: Sequence[ColumnLike] = (),
) -> Column:
    """Preceding row's value when rows are sorted by the value itself.

    Rows are ordered by value ascending (NULL first) and then by period
    ascending (NULL first); the result is 0 when there is no preceding row or
    its value is NULL.  This is the reports' definition of "previous total":
    it equals the calendar previous total only while totals never fall, and it
    can never produce a negative increment.
    """
    w = Window.partitionBy(*[_col(p) for p in partition_by]).orderBy(
        _col(value).asc_nulls_first(), _col(time).asc_nulls_first()
    )
    return F.coalesce(F.lag(_col(value)).over(w), F.lit(0))


def increments(
    df: DataFrame,
    value: str,
    time: str,
    out: str,
    partition_by: Sequence[str] = (),
    order: str = "time",
    null_previous: str = "null",
) -> DataFrame:
    """Add column ``out`` = total minus previous total.

    order="value": previous total in value order (see previous_in_value_order).
    order="time":  previous total is the latest earlier period present; the
    first period keeps its whole total.  ``null_previous`` decides what a
    NULL previous total means: "null" gives a NULL increment, "zero" counts
    it as 0.

    Windows are partitioned by ``partition_by``; call this only on data
    already reduced to one row per period and partition.
    """
    v = F.col(value)
    if order == "value":
        return df.withColumn(out, v - previous_in_value_order(value, time, partition_by))
    if order != "time":
        raise ValueError(f"order must be 'value' or 'time', not {order!r}")
    prev, first = previous_in_time(value, time, partition_by)
    if null_previous == "zero":
        return df.withColumn(out, v - F.coalesce(prev, F.lit(0)))
    return df.withColumn(out, F.when(first, v).otherwise(v - prev))


def nonnull_increments(
    df: DataFrame,
    measures: Sequence[str],
    time: str,
    partition_by: Sequence[str],
    prefix: str = "new_",
) -> DataFrame:
    """Per-measure increments against the latest earlier non-NULL value.

    new_X is X minus the partition's last non-NULL X before this row (the
    first non-NULL value is kept whole) and NULL where X is NULL.  All
    measures share one window, so Spark sorts each partition once.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(time).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            f"{prefix}{m}": F.col(m) - F.coalesce(F.last(m, ignorenulls=True).over(w), F.lit(0))
            for m in measures
        }
    )


def peak_rises(df: DataFrame, measures: Sequence[str], time: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace each measure by how much it raises the partition's peak so far.

    The rises up to any moment add up to the peak at that moment.  They are exact
    decimals (eight places); a value that raises nothing gives NULL, so a peak
    that nobody has reported yet stays NULL.
    """
    earlier = Window.partitionBy(*partition_by).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    exact = {m: F.col(m).cast("decimal(28,8)") for m in measures}
    peaks = df.withColumns(exact).withColumns({f"_top_{m}": F.max(m).over(earlier) for m in measures})
    rises = {m: F.col(m) - F.coalesce(f"_top_{m}", F.lit(0)) for m in measures}
    raised = {m: F.when(F.col(f"_top_{m}").isNull() | (rises[m] > 0), rises[m]).cast("decimal(28,8)") for m in measures}
    return peaks.withColumns(raised).drop(*[f"_top_{m}" for m in measures])


def previous_nonnull(df: DataFrame, measure: str, time: str, partition_by: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the partition's last non-NULL ``measure`` before this row."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(time).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(out, F.last(measure, ignorenulls=True).over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """Sorted rows, the first k only when k is given (planned as a top-k, no full sort)."""
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (NULL keys are real groups here).

    The right side's keys are renamed first, so the condition is explicit even
    when both sides derive from the same table.  Only the left side's key
    columns are kept.
    """
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def peaks_on_latest_date(
    df: DataFrame,
    group: Sequence[str],
    series: Sequence[str],
    measures: Sequence[str],
    date: str = "observation_date",
) -> DataFrame:
    """Peaks of the series that report on their group's latest date, on that date.

    MAX(struct(date, measure)) gives each series its latest date and the
    largest value on it, NULL if it has none there.  Rows are reduced to one
    per series inside each task, before the only shuffle of raw rows; the
    group's latest date is then taken over series.
    """
    newest = df.where(F.col(date).isNotNull()).groupBy(*series).agg(
        *[F.max(F.struct(F.col(date).alias("d"), F.col(m).alias("v"))).alias(m) for m in measures]
    )
    per_series = newest.select(
        *series, F.col(f"{measures[0]}.d").alias(date), *[F.col(f"{m}.v").alias(m) for m in measures]
    )
    latest = per_series.groupBy(*group).agg(F.max(date).alias("_latest"))
    joined = join_null_safe(per_series, latest, group)
    return joined.where(F.col(date) == F.col("_latest")).drop("_latest")


def latest_value_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    date: str = "observation_date",
) -> DataFrame:
    """Per group: its latest date and the largest ``value`` on that date.

    One aggregate of MAX(struct(date, value)): structs compare field by field
    and a NULL value sorts below any number, so the result is the latest date
    and the MAX (NULLs ignored) of the value on it.  Partial aggregation keeps
    hot groups cheap.
    """
    agg = df.where(F.col(date).isNotNull()).groupBy(*group).agg(
        F.max(F.struct(F.col(date).alias("d"), F.col(value).alias("v"))).alias("_m")
    )
    return agg.select(*group, F.col("_m.d").alias(date), F.col("_m.v").alias(value))


def calendar_days(df: DataFrame, date: str = "observation_date", out: str = "observation_date") -> DataFrame:
    """Every calendar day from the earliest to the latest date of ``df``."""
    bounds = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(out)
    )


def trailing_sum_by_days(
    df: DataFrame,
    value: str,
    date: str,
    partition_by: Sequence[str],
    days: int,
) -> Column:
    """Sum of non-NULL ``value`` over the ``days`` calendar days ending on each row's date.

    A RANGE frame over the date's day number, so days without a row simply
    add nothing.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date(F.col(date)))
        .rangeBetween(-(days - 1), 0)
    )
    return F.sum(value).over(w)


def ratio_of_peaks(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    numerator: str = "deaths",
    denominator: str = "confirmed",
    out: str = "cfr",
) -> DataFrame:
    """MAX(numerator) / MAX(denominator) per group; NULL for a zero or NULL peak.

    The two peaks may come from different rows; this is the case-fatality
    ratio as the published reports define it, not a ratio of summed series.
    """
    return df.groupBy(*[_col(k) for k in keys]).agg(
        F.try_divide(F.max(numerator), F.max(denominator)).alias(out)
    )
