"""Schemas of the observation table, its delivery form and the report files."""

from pyspark.sql import types as T

# Measures are cumulative since the start of a series; a series is the pair
# (country, province) compared exactly as stored, NULL being its own value.
SERIES = ("country", "province")
MEASURES = ("confirmed", "deaths", "recovered")

# The fixed eight-column observation table, columns bound by position.
OBSERVATION_COLUMNS = (
    "sno",
    "observation_date",
    "province",
    "country",
    "last_update",
    "confirmed",
    "deaths",
    "recovered",
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("province", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
    ]
)

OBSERVATION_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString().upper()}" for f in OBSERVATION_SCHEMA.fields
)

# A delivered row also records where it came from and when it was loaded.
DELIVERY_SCHEMA = T.StructType(
    OBSERVATION_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Headerless report files read as text: _c0, _c1, ... in this order.
REPORT_COLUMNS = {
    "cfr_month_report": ("country", "month", "cfr"),
    "death_total_report": ("country", "deaths"),
    "case_total_report": ("country", "cases"),
    "daily_new_report": ("day", "new_cases"),
    "cfr_country_report": ("country", "cfr"),
    "world_cfr_report": ("month", "new_cases", "new_deaths", "cfr"),
    "monthly_new_report": ("month", "new_cases"),
    "monthly_cum_report": ("month", "cum_cases"),
}


def report_schema(n_columns: int) -> T.StructType:
    """All-text positional schema of a headerless report with n columns."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_columns)])
