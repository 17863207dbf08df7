"""Parse, validate and clean raw delivered lines into observation rows.

Feeds deliver text files whose lines are stored one per row with their file
name and line number (``line_id, file_name, line_no, line``).  Files named
``*.csv`` are comma-separated with optional double quotes around a field;
files named ``*.tsv`` are tab-separated and never quote.  Fields bind by
position to the eight observation columns.

Everything here is a per-row column expression (``from_csv`` for quoted
fields, ``split`` for tabs, regular expressions and ``try_*`` casts), so a
scan is a single narrow stage: no shuffle, no Python, and it scales with the
number of tasks reading the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitrends.functions import blank_to_null, delivery_date, iso_date, lenient_number, whole_number
from epitrends.functions.expressions import DELIVERY_DATE_FORMATS
from epitrends.schema import OBSERVATION_COLUMNS

FIELD_COUNT = len(OBSERVATION_COLUMNS)
_FIELD_SCHEMA = ", ".join(f"f{i} STRING" for i in range(FIELD_COUNT))
# RFC 4180 quoting: a quote inside a quoted field is written twice.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_BLANK_LINE = r"^\s*$"
_HEADER_TEXT = "sno"


def _is_csv(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def _is_tsv(file_name: Column) -> Column:
    return file_name.endswith(".tsv")


def raw_fields(lines: DataFrame) -> DataFrame:
    """Split each line into the eight positional text fields f0..f7.

    .csv lines split at commas outside double quotes and lose the enclosing
    quotes; .tsv lines split at tabs with quotes kept.  Missing fields are
    NULL, extra fields are dropped, empty fields and ``\\N`` are NULL.

    The line is parsed once into a struct (or an array for tabs) in its own
    projection; the fields then only read that value, so the parser does not
    run again for every field and every later reference to it.
    """
    line = F.col("line")
    tsv = _is_tsv(F.col("file_name"))
    parsed = lines.withColumns(
        {
            "_csv": F.when(~tsv, F.from_csv(line, _FIELD_SCHEMA, _CSV_OPTIONS)),
            "_tabs": F.when(tsv, F.split(line, "\t", -1)),
        }
    )
    raw = parsed.withColumns(
        {f"_r{i}": F.coalesce(F.get(F.col("_tabs"), i), F.col(f"_csv.f{i}")) for i in range(FIELD_COUNT)}
    ).drop("_csv", "_tabs")
    fields = raw.withColumns({f"f{i}": blank_to_null(F.col(f"_r{i}")) for i in range(FIELD_COUNT)})
    return fields.drop(*[f"_r{i}" for i in range(FIELD_COUNT)])


def field_count(line: Column, file_name: Column) -> Column:
    """Number of fields of a delivered line (commas outside quotes, or tabs, plus one)."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    commas = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    tabs = F.length(line) - F.length(F.regexp_replace(line, "\t", ""))
    return F.when(_is_tsv(file_name), tabs).otherwise(commas) + F.lit(1)


def _typed(fields: DataFrame, date: Column) -> DataFrame:
    return fields.select(
        "file_name",
        "line_no",
        whole_number("f0").alias("sno"),
        date.alias("observation_date"),
        F.col("f2").alias("province"),
        F.col("f3").alias("country"),
        F.col("f4").alias("last_update"),
        lenient_number("f5").alias("confirmed"),
        lenient_number("f6").alias("deaths"),
        lenient_number("f7").alias("recovered"),
    )


def _non_blank(lines: DataFrame, suffix: str | None) -> DataFrame:
    out = lines.where(~F.col("line").rlike(_BLANK_LINE))
    if suffix is not None:
        out = out.where(F.col("file_name").endswith(suffix))
    return out


def scan_observation_lines(lines: DataFrame, suffix: str | None = ".csv") -> DataFrame:
    """Typed positional read: a field that does not parse is NULL.

    The date parses only as yyyy-MM-dd; sno only as a whole number; measures
    as decimal numbers with optional exponent (or NaN).  Header and junk
    lines become rows of NULLs; nothing is de-duplicated.
    """
    fields = raw_fields(_non_blank(lines, suffix))
    return _typed(fields, iso_date("f1"))


def scan_string_dates(lines: DataFrame, suffix: str | None = ".csv") -> DataFrame:
    """The same positional read with the observation date kept as text."""
    fields = raw_fields(_non_blank(lines, suffix))
    return _typed(fields, F.col("f1"))


def scan_tab_delimited(lines: DataFrame) -> DataFrame:
    """Positional read of the tab-separated files, date kept as text."""
    return scan_string_dates(lines, suffix=".tsv")


def clean_observations(
    lines: DataFrame, trim: bool = False, date_formats: tuple[str, ...] = DELIVERY_DATE_FORMATS
) -> DataFrame:
    """Clean typed observations from the delivered lines of both formats.

    The date parses as yyyy-MM-dd, else as month/day/year with one- or
    two-digit month and day (or with ``date_formats`` in order); a line whose
    date parses in none is dropped (headers, junk and impossible dates).
    Commas in province and country become hyphens so the values survive a
    comma-separated export.  With ``trim=True`` blanks around text fields are
    removed.  Short rows and bad numbers are kept (NULL), lines delivered
    twice stay twice.
    """
    return clean_scanned(scan_string_dates(lines, suffix=None), trim, date_formats)


def clean_scanned(
    scanned: DataFrame, trim: bool = False, date_formats: tuple[str, ...] = DELIVERY_DATE_FORMATS
) -> DataFrame:
    """The cleaning step on any scan with a text ``observation_date``.

    Works on ``scan_string_dates`` / ``scan_tab_delimited`` output and on the
    delimited-file readers' ``read_observation_text_dates`` alike.
    """
    text = ["province", "country", "last_update"]
    raw = scanned.withColumns({c: F.trim(F.col(c)) for c in text}) if trim else scanned
    names = raw.withColumns(
        {"province": F.translate("province", ",", "-"), "country": F.translate("country", ",", "-")}
    )
    dated = _rows_where_present(names, "observation_date", delivery_date("observation_date", date_formats))
    return dated.select(*scanned.columns)


def _rows_where_present(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` = ``value`` and keep only rows where it is not NULL.

    Written as the explode of a zero-or-one element array rather than a
    filter: a filter on a computed column would be pushed below the
    projections with the line parser inlined into every branch of the
    condition, parsing each line many times over.
    """
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.explode(F.array_compact(F.array(value))).alias(name))


def _finite_number(c: Column) -> Column:
    value = lenient_number(c)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def reject_malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine table: every line breaking the delivery format, with its first reason.

    Reasons in order: ``blank``, ``field_count`` (not exactly eight fields),
    ``header`` (first field is SNo, ignoring case, a byte-order mark and
    blanks), ``bad_date`` (neither yyyy-MM-dd nor month/day/year),
    ``bad_number`` (sno not a whole number, or a non-empty measure that is
    not a finite decimal number).
    """
    fields = raw_fields(lines)
    first = F.lower(F.regexp_replace(F.coalesce(F.col("f0"), F.lit("")), "^[\\uFEFF\\s]+|\\s+$", ""))
    measure_bad = None
    for f in ("f5", "f6", "f7"):
        bad = F.col(f).isNotNull() & ~_finite_number(F.col(f))
        measure_bad = bad if measure_bad is None else measure_bad | bad
    reason = (
        F.when(F.col("line").rlike(_BLANK_LINE), F.lit("blank"))
        .when(field_count(F.col("line"), F.col("file_name")) != FIELD_COUNT, F.lit("field_count"))
        .when(first == F.lit(_HEADER_TEXT), F.lit("header"))
        .when(delivery_date("f1").isNull(), F.lit("bad_date"))
        .when(whole_number("f0").isNull() | measure_bad, F.lit("bad_number"))
    )
    flagged = _rows_where_present(fields, "reason", reason)
    return flagged.select("line_id", "file_name", "line_no", "reason")
