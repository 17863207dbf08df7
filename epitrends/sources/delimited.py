"""Readers for delivered observation files on any Hadoop path (local, HDFS, S3).

Fields bind by position to the eight observation columns.  The CSV reader
honours double quotes (a quoted comma stays in its field), reads an empty
field and ``\\N`` as NULL, and turns a field that does not parse into NULL
(PERMISSIVE mode), so header and junk lines become rows of NULLs that the
cleaning step removes.  Blanks around values are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epitrends.functions import blank_to_null
from epitrends.schema import OBSERVATION_SCHEMA

_TEXT_DATE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType()) if f.name == "observation_date" else f
        for f in OBSERVATION_SCHEMA.fields
    ]
)


def _reader(spark: SparkSession, schema: T.StructType, sep: str, header: bool):
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", '"')
        .option("escape", '"')
    )


def read_observation_csv(
    spark: SparkSession, path: str, header: bool = False, sep: str = ","
) -> DataFrame:
    """Typed positional read of delivered comma-separated files (date as yyyy-MM-dd)."""
    df = _reader(spark, OBSERVATION_SCHEMA, sep, header).csv(path)
    return df.withColumns({c: blank_to_null(c) for c in ("province", "country", "last_update")})


def read_observation_text_dates(
    spark: SparkSession, path: str, header: bool = False, sep: str = ","
) -> DataFrame:
    """The same read with the observation date kept as text, for the cleaning step."""
    df = _reader(spark, _TEXT_DATE_SCHEMA, sep, header).csv(path)
    return df.withColumns(
        {c: blank_to_null(c) for c in ("observation_date", "province", "country", "last_update")}
    )


def read_observation_tsv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Tab-separated delivered files, one line per record, date kept as text; quotes are text."""
    df = _reader(spark, _TEXT_DATE_SCHEMA, "\t", header).option("quote", "\u0000").csv(path)
    return df.withColumns(
        {c: blank_to_null(c) for c in ("observation_date", "province", "country", "last_update")}
    )
