"""Table lifecycle: read, declare, drop, load-with-overwrite, temp views, and storage layouts.

Tables are ordinary Spark catalog tables stored as Parquet in the session's
warehouse, so the same code runs against a local folder or a cluster's shared
file system.  Nothing here needs Hive support.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrends.functions import iso_month
from epitrends.schema import DELIVERY_SCHEMA, OBSERVATION_DDL, OBSERVATION_SCHEMA
from epitrends.sources.delimited import read_observation_csv

DEFAULT_DATABASE = "epitrends"
OBSERVATION_TABLE = f"{DEFAULT_DATABASE}.observations"


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_if_exists(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """``read_table``, or None where the folder has no such table."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any file system that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered observations (eight observation columns plus source_file, ingested_at).

    They are read from ``observations.parquet`` or, where that is missing, from
    the comma-separated file or folder of files ``observations.csv``.  Rows of
    text files carry their file's path and time as source and load time.
    """
    stored = read_table_if_exists(spark, data_dir, "observations")
    if stored is not None:
        return stored
    lines = read_observation_csv(spark, os.path.join(data_dir, "observations.csv"))
    return lines.select("*", F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("ingested_at"))


def conform(df: DataFrame, schema=OBSERVATION_SCHEMA) -> DataFrame:
    """Select and cast columns into ``schema``'s order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_deliveries(df: DataFrame) -> DataFrame:
    """Conform to the ten-column delivery schema."""
    return conform(df, DELIVERY_SCHEMA)


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database part of a qualified table name if needed."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")


def drop_table(spark: SparkSession, table: str) -> None:
    """DROP TABLE IF EXISTS.

    Each declaration has a folder of its own, so a table declared again under
    the name starts empty.  Files of the dropped one stay for results that
    still read them; they lie in the application's part of the shared folder.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def _sql_string(value: str) -> str:
    """A SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType | str,
    if_not_exists: bool = True,
    using: str = "parquet",
    comment: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Declare a table with a fixed schema at a location in the shared folder.

    ``schema`` is a StructType or a DDL column list.  The strict form
    (``if_not_exists=False``) fails when the table exists; the lenient form
    keeps an existing table.  ``using="csv"`` with ``options`` such as
    ``{"sep": "\\t"}`` declares a delimited text table.
    """
    ensure_database(spark, table)
    columns = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields
    )
    clause = "IF NOT EXISTS " if if_not_exists else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in options.items()) + ")"
    comment_sql = f" COMMENT {_sql_string(comment)}" if comment else ""
    location = _sql_string(f"{table_location(spark, table)}/{uuid.uuid4().hex[:12]}")
    spark.sql(f"CREATE TABLE {clause}{table} ({columns}) USING {using}{opts}{comment_sql} LOCATION {location}")


def create_observation_table(
    spark: SparkSession,
    table: str = OBSERVATION_TABLE,
    if_not_exists: bool = True,
    using: str = "parquet",
    comment: str | None = None,
) -> None:
    """Declare the fixed eight-column observation table (strict or IF NOT EXISTS)."""
    create_table(spark, table, OBSERVATION_DDL, if_not_exists, using, comment)


def load_overwrite(df: DataFrame, table: str = OBSERVATION_TABLE) -> None:
    """Replace the table's contents with ``df`` (bound by position); never appends.

    Loading twice, or after a load of other data, leaves exactly ``df`` once.
    """
    target_cols = df.sparkSession.table(table).columns
    conform(df).select(*target_cols).write.insertInto(table, overwrite=True)


def declare_and_load(
    spark: SparkSession,
    df: DataFrame,
    table: str = OBSERVATION_TABLE,
    drop_first: bool = False,
) -> DataFrame:
    """Declare the observation table, replace its contents with ``df``, return the loaded rows.

    Every load writes a folder of its own and points the table at it.  The
    result reads that folder, so a later or simultaneous load of other data
    doesn't change what it returns.
    """
    if drop_first:
        drop_table(spark, table)
    create_observation_table(spark, table, if_not_exists=True)
    snapshot = f"{table_location(spark, table)}/{uuid.uuid4().hex[:12]}"
    conform(df).write.parquet(snapshot)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_string(snapshot)}")
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(snapshot)


def temp_view(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Name a result for later SQL; ``replace=False`` fails if the name is taken."""
    if replace:
        df.createOrReplaceTempView(name)
    else:
        df.createTempView(name)
    return df


def write_observations_by_month(
    df: DataFrame,
    path: str,
    date_col: str = "observation_date",
) -> DataFrame:
    """Store observations as Parquet partitioned by yyyy-MM month; return the stored table.

    Rows with a NULL date go to the NULL-month partition.  Rewriting replaces
    the earlier contents.  Month filters on the result are answered by
    partition pruning: only the matching folders are listed and read.  Each
    task writes its own rows' months (rows are not gathered per month, which
    would put a whole month into one task).
    """
    with_month = df.withColumn("month", iso_month(date_col))
    (
        with_month.write.mode("overwrite")
        .partitionBy("month")
        .parquet(path)
    )
    schema = T.StructType(df.schema.fields + [T.StructField("month", T.StringType())])
    stored = df.sparkSession.read.schema(schema).parquet(path)
    return stored.select(*df.columns, "month")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and intermediate results.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder;
    it is read from the session.  Where it is unset, a folder under the SQL
    warehouse is used and also set as the checkpoint directory, so that
    ``checkpoint()`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    checkpoints = configured
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_epitrends"
        checkpoints = configured + "/checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoints)
    return configured.rstrip("/")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table declared by this library.

    Tables are declared with an explicit location in the shared folder,
    scoped by the Spark application, so two applications sharing the folder
    (a report run and a benchmark, say) never overwrite each other's table,
    and a new application never trips over a leftover folder.
    """
    app = spark.sparkContext.applicationId
    return f"{work_dir(spark)}/tables/{app}/{table.replace('.', '/')}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work directory for one run."""
    return f"{work_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
