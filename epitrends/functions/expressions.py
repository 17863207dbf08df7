"""Column expressions shared by the analyses: labels, ratios and lenient casts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, or NaN.
# Thousands separators, infinities and surrounding blanks are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same pattern written as a Spark SQL string literal body.
DECIMAL_PATTERN_SQL = DECIMAL_PATTERN.replace("\\", "\\\\")
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
NAN_TEXT = "NaN"

# Period label patterns: month-year and month-day-year without leading zeros,
# and the ISO year-month.
MONTH_LABEL = "M-yyyy"
DAY_LABEL = "M-d-yyyy"
ISO_MONTH = "yyyy-MM"

# Accepted delivery date layouts: ISO first, then month/day/year with one- or
# two-digit month and day.
ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"
# What texts of these layouts look like; the date parser itself takes more digits.
DATE_SHAPES = {ISO_DATE: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", US_DATE: r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """True division; NULL for a zero divisor or a NULL side."""
    return F.try_divide(_col(num), _col(den))


def finite(c: Column | str) -> Column:
    """A double, NULL where it is infinite or not a number."""
    return F.when(F.abs(_col(c)) < float("inf"), _col(c))


def lenient_number(c: Column | str) -> Column:
    """Text read as a decimal number (sign, fraction, exponent, or NaN); else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN) | (c == F.lit(NAN_TEXT)), c.try_cast("double"))


def lenient_number_or_zero(c: Column | str) -> Column:
    """0 for a NULL text, otherwise the lenient number (junk stays NULL)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0.0)).otherwise(lenient_number(c))


def lenient_int(c: Column | str) -> Column:
    """Lenient number truncated toward zero into 32 bits; NULL out of range."""
    return lenient_number(c).try_cast("int")


def whole_number(c: Column | str) -> Column:
    """Text of a whole number as BIGINT; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("bigint"))


def iso_date(c: Column | str) -> Column:
    """Text parsed strictly as yyyy-MM-dd; impossible dates give NULL."""
    return delivery_date(c, (ISO_DATE,))


DELIVERY_DATE_FORMATS = (ISO_DATE, US_DATE)


def delivery_date(c: Column | str, formats: tuple[str, ...] = DELIVERY_DATE_FORMATS) -> Column:
    """Text parsed with the first of ``formats`` that fits (by default yyyy-MM-dd, then
    month/day/year); NULL when none does."""
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(DATE_SHAPES.get(f, "")), F.try_to_date(c, f)) for f in formats])


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month (a DATE, so it sorts in time)."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_label(c: Column | str) -> Column:
    """Month as month-year without a leading zero, e.g. 5-2021."""
    return F.date_format(_col(c), MONTH_LABEL)


def day_label(c: Column | str) -> Column:
    """Day as month-day-year without leading zeros, e.g. 1-7-2021."""
    return F.date_format(_col(c), DAY_LABEL)


def iso_month(c: Column | str) -> Column:
    """Month as yyyy-MM, e.g. 2020-07."""
    return F.date_format(_col(c), ISO_MONTH)


def format_ratio(c: Column | str) -> Column:
    """Two decimals with thousands separators, rounded half-even on the exact value."""
    return F.format_number(_col(c), 2)


def blank_to_null(c: Column | str) -> Column:
    """Empty text and the \\N marker both mean NULL in delivered files."""
    c = _col(c)
    return F.when((c == F.lit("")) | (c == F.lit("\\N")), F.lit(None).cast("string")).otherwise(c)
