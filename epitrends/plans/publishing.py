"""Publishes delivered text files to the observation table, whole files at a time.

Every file is checked before any is published.  The good ones then enter the
table by one write, and a file that was delivered before replaces its earlier
rows; the others are held back with all their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrends.schema import OBSERVATION_SCHEMA
from epitrends.sources.lines import clean_observations, reject_malformed_lines
from epitrends.sources.snapshots import new_folder, publish, read_parts, read_version
from epitrends.sources.tables import write_table

PARTS = 64
FILE_ROWS = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *OBSERVATION_SCHEMA.fields])


def check_files(lines: DataFrame, rejected: DataFrame, most_bad_percent: int = 2) -> DataFrame:
    """``file_name, lines, bad_lines, published, rows`` per file.

    Blank lines and headers among the ``rejected`` ones aren't bad.  A file with
    more than ``most_bad_percent`` of bad lines is held back whole.
    """
    bad = ~F.col("reason").isin("blank", "header")
    per_file = rejected.groupBy("file_name").agg(F.count("reason").alias("rejected"), F.count_if(bad).alias("bad_lines"))
    counted = lines.groupBy("file_name").agg(F.count("line_id").alias("lines")).join(per_file, "file_name", "left") \
        .fillna(0, ["rejected", "bad_lines"])
    good = F.col("bad_lines") * 100 <= F.col("lines") * most_bad_percent
    return counted.select("file_name", "lines", "bad_lines", good.alias("published"),
                          F.when(good, F.col("lines") - F.col("rejected")).otherwise(0).alias("rows"))


def publish_checked_files(lines: DataFrame, folder: str, run: str, most_bad_percent: int = 2) -> DataFrame:
    """Check all files of ``lines``, publish the good ones to the table in ``folder``, return the verdicts.

    ``run`` is a new folder for what belongs to this delivery: the ``verdicts``,
    the ``rejected`` lines and the ``held_back`` files.  A run that stops at any
    point leaves the table as it was and can be repeated.
    """
    rejected = write_table(reject_malformed_lines(lines), f"{run}/rejected")
    verdicts = write_table(check_files(lines, rejected, most_bad_percent), f"{run}/verdicts")
    lines.join(verdicts.where("not published"), "file_name", "left_semi").write.parquet(f"{run}/held_back")
    published = verdicts.where("published")
    good = lines.join(published, "file_name", "left_semi").join(rejected, "line_id", "left_anti")
    replace_files(clean_observations(good), published, folder)
    return verdicts


def replace_files(rows: DataFrame, files: DataFrame, folder: str) -> None:
    """Make ``rows`` the contents of ``files`` in the table; its parts hold files by a hash of their names."""
    spark, target = rows.sparkSession, new_folder(folder)
    part = F.pmod(F.xxhash64("file_name"), F.lit(PARTS)).alias("part")
    touched = {f"part={r[0]}" for r in files.select(part).distinct().collect()}
    before = read_version(spark, folder)
    kept = read_parts(spark, folder, FILE_ROWS, touched).join(files, "file_name", "left_anti")
    names = FILE_ROWS.fieldNames()
    kept.select(names).unionByName(rows.select(names)).select("*", part).write.partitionBy("part").parquet(target)
    schema = T.StructType([*FILE_ROWS.fields, T.StructField("part", T.IntegerType())])
    filled = {f"part={r[0]}" for r in spark.read.schema(schema).parquet(target).select("part").distinct().collect()}
    publish(spark, folder, {p: f for p, f in before.items() if p not in touched} | {p: f"{target}/{p}" for p in filled})


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table that ``publish_checked_files`` keeps in ``folder``, with each row's file and line."""
    return read_parts(spark, folder, FILE_ROWS)
