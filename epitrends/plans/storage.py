"""Stored tables: de-duplicated series-days, keyed upserts and restartable incremental loads.

Updates are applied per month: the rows of the affected months are merged with
the updates into new folders, which one write makes part of the table
(``epitrends.sources.snapshots``).  A run that stops at any point leaves the
table as it was.  Every merge used here is idempotent -- MAX of measures, or
"latest load wins" -- so re-applying a batch after a failure or a restart never
double counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrends.functions import iso_month
from epitrends.operators.counters import join_null_safe
from epitrends.plans.quality import utc_date
from epitrends.sources.snapshots import new_folder, publish, read_parts, read_version
from epitrends.sources.tables import ensure_database, table_location

DATE = "observation_date"
SERIES_DAY = ["country", "province", DATE]
MEASURES = ["confirmed", "deaths", "recovered"]
PARTITION = "month"


def dedupe_series_days(obs: DataFrame) -> DataFrame:
    """One row per (country, province, date), NULL date included: each measure's MAX and the row count.

    Header rows form the group with NULL country, province and date.  This
    is the table the peak-based analyses share: MAX over a day's rows and then
    over longer periods equals MAX over the rows themselves, so every
    analysis built on series peaks gives the same result on this table as on
    the raw deliveries, after a single shuffle of the raw rows (map-side
    combined, so many copies of one key are reduced before they move).
    Only the all-row sums and the data-quality reports need the raw rows.
    """
    return obs.groupBy(*SERIES_DAY).agg(
        *[F.max(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("rows")
    )


SERIES_DAY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)


def write_series_days(obs: DataFrame, path: str) -> DataFrame:
    """Store the de-duplicated series-day table partitioned by yyyy-MM month and return it.

    Month filters on the stored table read only their partitions.
    """
    _with_partition(dedupe_series_days(obs)).write.mode("overwrite").partitionBy(PARTITION).parquet(path)
    full = T.StructType(SERIES_DAY_SCHEMA.fields + [T.StructField(PARTITION, T.StringType())])
    return obs.sparkSession.read.schema(full).parquet(path).drop(PARTITION)


def latest_row_wins(rows: DataFrame, keys: Sequence[str] = SERIES_DAY) -> DataFrame:
    """Per key, the row with the latest ingested_at; ties to the larger sno, NULL sno losing.

    One aggregate of MAX(struct(...)), partially aggregated in each task, so a
    hot key is reduced before the shuffle.
    """
    values = ["sno", "confirmed", "deaths", "recovered", "ingested_at"]
    order = F.struct(
        F.col("ingested_at").alias("_t"),
        F.col("sno").isNotNull().alias("_has_sno"),
        F.col("sno").alias("_sno"),
        *[F.col(v) for v in values],
    )
    best = rows.groupBy(*keys).agg(F.max(order).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def max_merge(rows: DataFrame, keys: Sequence[str] = SERIES_DAY, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per key, each measure's MAX: the idempotent merge of series-day peaks."""
    return rows.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def _with_partition(df: DataFrame, date: str = DATE) -> DataFrame:
    return df.withColumn(PARTITION, iso_month(date))


def touched_months(rows: DataFrame, date: str = DATE) -> list:
    """The months of ``rows``, read from the dates alone (call it on rows before they are grouped)."""
    return [r[0] for r in rows.select(iso_month(date)).distinct().collect()]


def upsert_partitions(
    updates: DataFrame,
    path: str,
    merge: Callable[[DataFrame], DataFrame],
    months: list | None = None,
    date: str = DATE,
) -> list:
    """Merge ``updates`` into the table at ``path``, which has a part for each month of ``date``.

    Only the months present in ``updates`` are read and written anew (pass
    ``months`` when the caller already knows them).  ``merge`` turns the
    union of current and new rows into one row per key and must be
    idempotent.  Returns the affected month labels.
    """
    if months is None:
        months = touched_months(updates, date)
    if months:
        current = read_partitioned(updates.sparkSession, path, updates.schema, months)
        replace_months(merge(current.unionByName(updates)), path, months, date)
    return months


def replace_months(rows: DataFrame, path: str, months: list, date: str = DATE) -> None:
    """Make ``rows`` the contents of ``months``, each of which they must hold, in the table at ``path``."""
    spark, folder = rows.sparkSession, new_folder(path)
    _with_partition(rows, date).write.partitionBy(PARTITION).parquet(folder)
    publish(spark, path, read_version(spark, path) | {_part(m): f"{folder}/{_part(m)}" for m in months})


def _part(month: str | None) -> str:
    """Spark's folder name for the rows of a month."""
    return f"{PARTITION}={month or '__HIVE_DEFAULT_PARTITION__'}"


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, months: list | None = None
) -> DataFrame:
    """Read a table written by ``upsert_partitions``, empty before the first write.

    With ``months``, only those are listed and read.
    """
    return read_parts(spark, path, schema, None if months is None else [_part(m) for m in months])


def save_series_days_bucketed(obs: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Store the series-day table as a catalog table bucketed and sorted by series.

    Scans of a bucketed table are already hash-partitioned by (country,
    province), so series windows (increments, revisions, reporting gaps,
    carry-forward changes) and per-series-day aggregates over it run without
    any shuffle.  ``buckets`` defaults to the session's shuffle partitions.
    """
    spark = obs.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_database(spark, table)
    (
        dedupe_series_days(obs)
        .write.mode("overwrite")
        .bucketBy(buckets, "country", "province")
        .sortBy("country", "province", DATE)
        .option("path", table_location(spark, table))
        .saveAsTable(table)
    )
    return spark.table(table)


MERGED_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("sno", T.LongType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def merge_corrections(deliveries: DataFrame, target: str) -> DataFrame:
    """Upsert deliveries into the table at ``target`` keyed by series and day; latest load wins.

    Rows with a NULL date or NULL country are not merged.  The winner's
    values are kept even when lower than earlier ones.  Applying a delivery
    again changes nothing; applying deliveries one by one in load order
    gives the same table as applying them all at once.
    """
    rows = deliveries.where(F.col(DATE).isNotNull() & F.col("country").isNotNull()).select(
        *[f.name for f in MERGED_SCHEMA.fields]
    )
    upsert_partitions(latest_row_wins(rows), target, latest_row_wins, touched_months(rows))
    return read_partitioned(deliveries.sparkSession, target, MERGED_SCHEMA).select(
        *[f.name for f in MERGED_SCHEMA.fields]
    )


PEAK_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
    ]
)


def merge_series_day_peaks(rows: DataFrame, state: str, months: list | None = None) -> list:
    """Fold rows into the series-day peak table at ``state`` (idempotent MAX merge)."""
    peaks = max_merge(rows.select(*[f.name for f in PEAK_SCHEMA.fields]))
    return upsert_partitions(peaks, state, max_merge, touched_months(rows) if months is None else months)


def world_daily_from_peaks(peaks: DataFrame) -> DataFrame:
    """World cumulative cases per date from series-day peaks (floor after the sum)."""
    return peaks.groupBy(DATE).agg(F.floor(F.sum("confirmed")).alias("cum_cases"))


def refresh_world_daily(spark: SparkSession, state: str, output: str, months: list) -> None:
    """Recompute the world daily totals of ``months`` from the peak table and replace them in ``output``."""
    peaks = read_partitioned(spark, state, PEAK_SCHEMA, months)
    replace_months(world_daily_from_peaks(peaks), output, months)


TOTALS_SCHEMA = T.StructType([T.StructField(DATE, T.DateType()), T.StructField("cum_cases", T.LongType())])
EXACT = "decimal(28,8)"
MOST_RUNS = 30


def incremental_world_daily_totals(observations: DataFrame, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Maintain world daily totals from daily ingest batches, with progress saved after each.

    A batch is the rows loaded on one UTC date (of ``ingested_at``); batches
    are applied in date order.  A run works out for all waiting batches at once
    what each adds to the totals, and stores this beside the earlier results.
    Then it enters them one after the other as done, which is all it takes to
    make a batch count.  A run stopped at any point resumes after the last
    batch entered.  ``stop_after`` stops after so many batches, as an
    interrupted run would.  Rows without a load time belong to no batch.
    Returns the totals over all batches done.
    """
    spark = observations.sparkSession
    entered = read_version(spark, state_dir)
    if len(entered) > MOST_RUNS:
        entered = _one_run(spark, state_dir, entered)
    batch = utc_date("ingested_at")
    waiting = observations.where(F.col("ingested_at").isNotNull())
    if entered:
        last = date.fromisoformat(max(entered.values()))
        waiting = waiting.where(F.col("ingested_at") >= F.lit(datetime.combine(last + timedelta(1), time.min, timezone.utc)))
    new = waiting.groupBy(batch.alias("batch"), *SERIES_DAY).agg(F.max("confirmed").cast(EXACT).alias("peak"))
    run = new_folder(state_dir)
    _raised(_rows_of(spark, entered, "peaks"), new).write.parquet(f"{run}/peaks")
    peaks = spark.read.schema(PEAKS_BY_BATCH).parquet(f"{run}/peaks")
    _changes(peaks).write.parquet(f"{run}/changes")
    number = None
    for done, row in enumerate(peaks.select("batch").distinct().orderBy("batch").collect()):
        if stop_after is not None and done >= stop_after:
            break
        entered = entered | {run: row["batch"].isoformat()}
        number = publish(spark, state_dir, entered, None if number is None else number + 1)
    return read_incremental_totals(spark, state_dir)


PEAKS_BY_BATCH = f"batch date, country string, province string, {DATE} date, peak {EXACT}, added {EXACT}"
CHANGES_BY_BATCH = f"batch date, {DATE} date, added {EXACT}"


def read_incremental_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """World daily totals over the batches that ``incremental_world_daily_totals`` has entered as done."""
    changes = _rows_of(spark, read_version(spark, state_dir), "changes")
    return changes.groupBy(DATE).agg(F.floor(F.sum("added")).cast("long").alias("cum_cases"))


def _rows_of(spark: SparkSession, entered: dict[str, str], table: str) -> DataFrame:
    """Rows of the batches that each run has entered as done."""
    schema = PEAKS_BY_BATCH if table == "peaks" else CHANGES_BY_BATCH
    parts = [spark.read.schema(schema).parquet(f"{run}/{table}").where(F.col("batch") <= F.lit(last).cast("date"))
             for run, last in entered.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _raised(before: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``new`` that raise a series-day's peak or are its first, with the rise as ``added``.

    A window holds the batches that deliver one day of one series.
    """
    known = join_null_safe(before, new.select(*SERIES_DAY).distinct(), SERIES_DAY, "left_semi") \
        .groupBy(*SERIES_DAY).agg(F.max("peak").alias("peak")).withColumn("batch", F.lit(None).cast("date"))
    earlier = Window.partitionBy(*SERIES_DAY).orderBy(F.asc_nulls_first("batch")).rowsBetween(Window.unboundedPreceding, -1)
    top, first = F.max("peak").over(earlier), F.count(F.lit(1)).over(earlier) == 0
    rise = F.col("peak") - F.coalesce("top", F.lit(0))
    return known.unionByName(new).withColumns({"top": top, "first": first}) \
        .where(F.col("batch").isNotNull() & (F.col("first") | F.col("peak").isNotNull() & (F.col("top").isNull() | (rise > 0)))) \
        .select("batch", *SERIES_DAY, "peak", rise.cast(EXACT).alias("added"))


def _changes(peaks: DataFrame) -> DataFrame:
    return peaks.groupBy("batch", DATE).agg(F.sum("added").cast(EXACT).alias("added"))


def _one_run(spark: SparkSession, state_dir: str, entered: dict[str, str]) -> dict[str, str]:
    """Store what all runs have entered as one run, so that their number stays small."""
    run, last = new_folder(state_dir), max(entered.values())
    day = F.lit(last).cast("date").alias("batch")
    _rows_of(spark, entered, "peaks").groupBy(*SERIES_DAY).agg(F.max("peak").alias("peak"), F.sum("added").cast(EXACT).alias("added")) \
        .select(day, "*").write.parquet(f"{run}/peaks")
    _rows_of(spark, entered, "changes").groupBy(DATE).agg(F.sum("added").cast(EXACT).alias("added")) \
        .select(day, "*").write.parquet(f"{run}/changes")
    publish(spark, state_dir, {run: last})
    return {run: last}
