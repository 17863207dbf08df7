"""Scalar expressions: period labels, lenient numbers, whole numbers and delivery dates."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from epitrends.functions import (
    day_label,
    delivery_date,
    iso_date,
    iso_month,
    lenient_int,
    lenient_number,
    lenient_number_or_zero,
    month_label,
    week_start,
    whole_number,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12", 12.0), ("+1", 1.0), ("-0.5", -0.5), (".5", 0.5), ("5.", 5.0), ("1e5", 1e5), ("6.2E-4", 6.2e-4),
        ("1,000", None), (" 1", None), ("Infinity", None), ("n/a", None), ("#DIV/0!", None), ("", None), (None, None),
    ],
)
def test_lenient_number(spark, text, expected):
    assert one(spark, lenient_number, text) == expected


def test_lenient_nan_and_defaults(spark):
    assert math.isnan(one(spark, lenient_number, "NaN"))
    assert one(spark, lenient_number_or_zero, None) == 0.0
    assert one(spark, lenient_number_or_zero, "junk") is None


@pytest.mark.parametrize(
    "text, expected", [("12.7", 12), ("-12.7", -12), ("2.1E7", 21000000), ("4100000000", None), ("NaN", None), ("x", None)]
)
def test_lenient_int(spark, text, expected):
    assert one(spark, lenient_int, text) == expected


@pytest.mark.parametrize("text, expected", [("42", 42), ("-7", -7), ("4.0", None), ("SNo", None), ("", None)])
def test_whole_number(spark, text, expected):
    assert one(spark, whole_number, text) == expected


@pytest.mark.parametrize(
    "text, iso, any_layout",
    [
        ("2020-01-22", date(2020, 1, 22), date(2020, 1, 22)),
        ("1/22/2020", None, date(2020, 1, 22)),
        ("01/02/2020", None, date(2020, 1, 2)),
        ("2020-02-30", None, None),
        ("2020-1-2", None, None),
        ("ObservationDate", None, None),
    ],
)
def test_dates(spark, text, iso, any_layout):
    assert one(spark, iso_date, text) == iso
    assert one(spark, delivery_date, text) == any_layout


def test_labels(spark):
    d = date(2021, 1, 7)
    assert one(spark, month_label, d, "v date") == "1-2021"
    assert one(spark, day_label, d, "v date") == "1-7-2021"
    assert one(spark, iso_month, d, "v date") == "2021-01"
    assert one(spark, week_start, d, "v date") == date(2021, 1, 4)
    assert one(spark, week_start, date(2021, 1, 4), "v date") == date(2021, 1, 4)
    assert one(spark, lambda c: month_label(F.col(c)), None, "v date") is None
