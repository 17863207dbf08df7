"""Streaming jobs over delivered observation files.

Deliveries land as Parquet files (ten delivery columns) in a folder; the file
source picks them up in arrival order, a bounded number per micro-batch.
Each job applies a micro-batch with ``foreachBatch`` to snapshot tables in
monthly parts, using idempotent merges (MAX of measures, or latest load wins), so:

* late rows are never discarded -- they update their own day's partition;
* a restart re-reads from the stream checkpoint, and a micro-batch replayed
  after a failure changes nothing a second time;
* only the months a micro-batch touches are rewritten.

Every job returns the running ``StreamingQuery``.  By default it processes
the files available now and stops (``run_until_caught_up`` waits for that);
with ``every="10 minutes"`` it keeps running and picks up new files at that
interval.
"""

from __future__ import annotations

import zlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epitrends.functions import iso_month
from epitrends.operators.counters import join_null_safe, nonnull_increments
from epitrends.plans.quality import utc_date
from epitrends.plans.storage import (
    MERGED_SCHEMA,
    PEAK_SCHEMA,
    TOTALS_SCHEMA,
    latest_row_wins,
    merge_series_day_peaks,
    read_partitioned,
    refresh_world_daily,
    replace_months,
    touched_months,
    upsert_partitions,
)
from epitrends.schema import DELIVERY_SCHEMA
from epitrends.sources.snapshots import read_parts, replace_table
from epitrends.sources.tables import path_exists

DATE = "observation_date"
SERIES = ["country", "province"]
MEASURES = ["confirmed", "deaths", "recovered"]
NO_FILE_TOO_OLD = "100000d"


def read_delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int = 1,
    schema: T.StructType = DELIVERY_SCHEMA,
) -> DataFrame:
    """Stream of delivered rows from Parquet files arriving in ``landing_dir``, oldest first.

    A file is read however old its modification time is, as backfills are
    copied with their times.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("maxFileAge", NO_FILE_TOO_OLD)
        .parquet(landing_dir)
    )


def _start(stream: DataFrame, apply, checkpoint: str, name: str, every: str | None = None) -> StreamingQuery:
    """Start ``apply`` per micro-batch: until caught up, or every ``every`` (e.g. "10 minutes").

    The query name carries a digest of the checkpoint folder, so the same job
    can run for several output folders in one session.
    """
    name = f"{name}_{zlib.crc32(checkpoint.encode()):08x}"
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed every available file."""
    query.awaitTermination()


# --------------------------------------------------------------------------
# World daily totals


def world_daily_totals_stream(stream: DataFrame, out_dir: str, every: str | None = None) -> StreamingQuery:
    """Keep world cumulative cases per dated day current as deliveries arrive.

    Tables under ``out_dir``: ``series_days`` (series-day peaks),
    ``world_daily`` (the totals) and ``_checkpoint``.
    """
    state, output = f"{out_dir}/series_days", f"{out_dir}/world_daily"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(DATE).isNotNull())
        months = merge_series_day_peaks(rows, state)
        if months:
            refresh_world_daily(batch.sparkSession, state, output, months)

    return _start(stream, apply, f"{out_dir}/_checkpoint", "world_daily_totals", every)


def read_world_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The world daily totals maintained by ``world_daily_totals_stream``."""
    return read_partitioned(spark, f"{out_dir}/world_daily", TOTALS_SCHEMA)


# --------------------------------------------------------------------------
# Country latest cases

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("latest_date", T.DateType()),
        T.StructField("cases", T.LongType()),
    ]
)


LATEST_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("confirmed", T.DoubleType()),
    ]
)


def country_latest_cases_stream(stream: DataFrame, out_dir: str, every: str | None = None) -> StreamingQuery:
    """Each country's cases on its newest reported day, updated as rows arrive.

    The state is only each country's series peaks on that country's latest
    date (at most one row per series), not the history: a micro-batch is
    folded into it by MAX, rows older than the newest date are dropped, and
    the per-country table is rewritten from it.  A late row for an older
    date therefore cannot move the latest date back, and a second row for
    the latest date counts through the series MAX.
    """
    state, output = f"{out_dir}/latest_rows", f"{out_dir}/country_latest"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(DATE).isNotNull() & F.col("country").isNotNull()).select(
            *[f.name for f in LATEST_ROWS_SCHEMA.fields]
        )
        peaks = read_parts(spark, state, LATEST_ROWS_SCHEMA).unionByName(rows).groupBy(*SERIES, DATE).agg(F.max("confirmed").alias("confirmed"))
        newest = peaks.groupBy("country").agg(F.max(DATE).alias("_newest"))
        kept = (
            peaks.join(newest, "country")
            .where(F.col(DATE) == F.col("_newest"))
            .select(*[f.name for f in LATEST_ROWS_SCHEMA.fields])
        )
        replace_table(kept, state)
        per_country = read_parts(spark, state, LATEST_ROWS_SCHEMA).groupBy("country", F.col(DATE).alias("latest_date")).agg(
            F.sum(F.floor("confirmed")).alias("cases")
        )
        replace_table(per_country, output)

    return _start(stream, apply, f"{out_dir}/_checkpoint", "country_latest_cases", every)


def read_country_latest_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-country table maintained by ``country_latest_cases_stream``."""
    return read_parts(spark, f"{out_dir}/country_latest", LATEST_SCHEMA)


# --------------------------------------------------------------------------
# Late rows

LATE_SCHEMA = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("lateness_days", T.IntegerType()),
    ]
)


def late_rows_stream(
    stream: DataFrame, out_dir: str, max_lateness_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Set aside rows arriving more than ``max_lateness_days`` after their date.

    Late rows go to ``late_rows`` (one folder per micro-batch, rewritten on
    replay, so a restart never duplicates them); on-time rows maintain the
    world daily totals under ``on_time``.  Undated rows are neither.
    """
    late_path, on_time = f"{out_dir}/late_rows", f"{out_dir}/on_time"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lateness = F.datediff(utc_date("ingested_at"), F.col(DATE))
        dated = batch.where(F.col(DATE).isNotNull()).withColumn("lateness_days", lateness)
        late = dated.where(F.col("lateness_days") > max_lateness_days)
        late.select(*[f.name for f in LATE_SCHEMA.fields]).write.mode("overwrite").parquet(
            f"{late_path}/batch={batch_id}"
        )
        months = merge_series_day_peaks(dated.where(F.col("lateness_days") <= max_lateness_days), f"{on_time}/series_days")
        if months:
            refresh_world_daily(spark, f"{on_time}/series_days", f"{on_time}/world_daily", months)

    return _start(stream, apply, f"{out_dir}/_checkpoint", "late_rows", every)


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late rows set aside by ``late_rows_stream``."""
    full = T.StructType(LATE_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    if not path_exists(spark, f"{out_dir}/late_rows"):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(full).parquet(f"{out_dir}/late_rows").drop("batch")


# --------------------------------------------------------------------------
# Series increments

INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("new_confirmed", T.DoubleType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("new_recovered", T.DoubleType()),
    ]
)
_INC_VALUES = ["new_confirmed", "new_deaths", "new_recovered"]


def _newest_wins(rows: DataFrame) -> DataFrame:
    keys = SERIES + [DATE]
    return rows.groupBy(*keys).agg(*[F.max_by(v, "_version").alias(v) for v in _INC_VALUES], F.max("_version").alias("_version"))


def _month_ends(peaks: DataFrame) -> DataFrame:
    """Each series' last known values of every month, dated on the month's last day."""
    newest = [F.max_by(m, F.when(F.col(m).isNotNull(), F.col(DATE))).alias(m) for m in MEASURES]
    return peaks.groupBy(*SERIES, F.last_day(DATE).alias("_end")).agg(*newest).withColumnRenamed("_end", DATE)


def _touched_or_next(own: Column) -> Column:
    """Whether a row is touched itself or, for any measure, follows a touched row without another value in between."""
    earlier = Window.partitionBy(*SERIES).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    follows = [
        F.coalesce(F.last(F.when(F.col(m).isNotNull(), own), ignorenulls=True).over(earlier), F.lit(False)) for m in MEASURES
    ]
    return reduce(Column.__or__, follows, own)


def series_increments_stream(stream: DataFrame, out_dir: str, every: str | None = None) -> StreamingQuery:
    """Per-series daily increments kept correct when late or corrected rows arrive.

    A micro-batch folds its rows into the series-day peaks and replaces the
    increments that this can change: those of the touched days and, for each
    measure, of the next day that has a value.  Only the months that hold such
    days are read; of all others the series' last values are enough, which a
    table of their own keeps, with one row per series and month.
    """
    state, ends, output = (f"{out_dir}/{table}" for table in ("series_days", "month_ends", "increments"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col(DATE).isNotNull())
        months = merge_series_day_peaks(rows, state)
        if not months:
            return
        replace_months(_month_ends(read_partitioned(spark, state, PEAK_SCHEMA, months)), ends, months)
        touched = rows.groupBy(*SERIES).agg(F.collect_set(DATE).alias("_days"))
        # The lists of days become flags before the windows, so that they aren't shuffled with every row.
        own_month = F.exists("_days", lambda day: F.last_day(day) == F.col(DATE))
        last_values = join_null_safe(read_partitioned(spark, ends, PEAK_SCHEMA), touched, SERIES) \
            .withColumn("_own", own_month).drop("_days")
        needed = touched_months(last_values.withColumn("_changed", _touched_or_next(F.col("_own"))).where("_changed"))
        days = join_null_safe(read_partitioned(spark, state, PEAK_SCHEMA, needed), touched, SERIES) \
            .withColumn("_own", F.array_contains("_days", F.col(DATE))).drop("_days")
        known = days.withColumn("_day", F.lit(True)).unionByName(
            last_values.where(~iso_month(DATE).isin(needed)).withColumns({"_own": F.lit(False), "_day": F.lit(False)}))
        inc = nonnull_increments(known.withColumn("_changed", _touched_or_next(F.col("_own"))), MEASURES, DATE, SERIES)
        changed = inc.where(F.col("_changed") & F.col("_day")).select(
            *SERIES, DATE, *_INC_VALUES, F.lit(batch_id).cast("long").alias("_version")
        )
        upsert_partitions(changed, output, _newest_wins, needed)

    return _start(stream, apply, f"{out_dir}/_checkpoint", "series_increments", every)


def read_series_increments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The increments table maintained by ``series_increments_stream``."""
    schema = T.StructType(INCREMENT_SCHEMA.fields + [T.StructField("_version", T.LongType())])
    return read_partitioned(spark, f"{out_dir}/increments", schema).drop("_version")


# --------------------------------------------------------------------------
# Upsert of corrections


def merge_corrections_stream(stream: DataFrame, out_dir: str, every: str | None = None) -> StreamingQuery:
    """Streaming upsert keyed by series and day where the most recently loaded row wins."""
    target = f"{out_dir}/merged"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(DATE).isNotNull() & F.col("country").isNotNull()).select(
            *[f.name for f in MERGED_SCHEMA.fields]
        )
        upsert_partitions(latest_row_wins(rows), target, latest_row_wins, touched_months(rows))

    return _start(stream, apply, f"{out_dir}/_checkpoint", "merge_corrections", every)


def read_merged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed table maintained by ``merge_corrections_stream``."""
    return read_partitioned(spark, f"{out_dir}/merged", MERGED_SCHEMA)


# --------------------------------------------------------------------------
# Silent series

LAST_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("last_load", T.DateType()),
    ]
)
SILENCE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("silent_since", T.DateType()),
        T.StructField("alert_date", T.DateType()),
        T.StructField("resumed_on", T.DateType()),
    ]
)


def silent_series_stream(
    stream: DataFrame, out_dir: str, most_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Raise one alert when a series delivers nothing for more than ``most_days`` days; note when it resumes.

    The clock is the newest load day seen, of any series, so an alert needs no
    delivery of the series itself.  The state is each series' last load day.
    Deliveries must arrive in the order of their load days.  A silence is
    keyed by the series and the day before it, and is stored before the state
    moves on, so a replay after a restart raises nothing twice and misses
    nothing.  Tables under ``out_dir``: ``last_loads`` (one version
    per micro-batch), ``silences`` and ``_checkpoint``.
    """
    state, output = f"{out_dir}/last_loads", f"{out_dir}/silences"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        loads = batch.where(F.col("ingested_at").isNotNull()).select(*SERIES, utc_date("ingested_at").alias("last_load"))
        known = read_parts(spark, state, LAST_LOADS_SCHEMA)
        days = known.unionByName(loads.where(F.col("country").isNotNull())).distinct()
        newest = known.unionByName(loads).select(F.max("last_load")).first()[0]
        if newest is None:
            return
        after = F.lead("last_load").over(Window.partitionBy(*SERIES).orderBy("last_load"))
        silences = days.withColumn("resumed_on", after) \
            .where(F.datediff(F.coalesce("resumed_on", F.lit(newest)), "last_load") > most_days) \
            .select(*SERIES, F.col("last_load").alias("silent_since"),
                    F.date_add("last_load", most_days + 1).alias("alert_date"), "resumed_on")
        upsert_partitions(silences, output, _resumed, date="silent_since")
        replace_table(days.groupBy(*SERIES).agg(F.max("last_load").alias("last_load")), state)

    return _start(stream, apply, f"{out_dir}/_checkpoint", "silent_series", every)


def _resumed(silences: DataFrame) -> DataFrame:
    """One row per silence, with the day on which it ended once that is known."""
    return silences.groupBy(*SERIES, "silent_since", "alert_date").agg(F.min("resumed_on").alias("resumed_on"))


def read_silent_series(spark: SparkSession, out_dir: str) -> DataFrame:
    """The silences raised by ``silent_series_stream``; ``resumed_on`` is NULL while one lasts."""
    return read_partitioned(spark, f"{out_dir}/silences", SILENCE_SCHEMA)
