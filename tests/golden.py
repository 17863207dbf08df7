"""A small hand-made observation table whose analyses can be worked out by hand.

The rows are made up for the tests.  Row 4 is fractional, has a NULL
measure and never reports again; row 6 repeats a day with a lower value;
row 11 starts a renamed series; row 13 revises cases downward; Cyra has no
cases; Arland's peak deaths and peak cases are in different provinces.
"""

from __future__ import annotations

from datetime import date, datetime

from epitrends.schema import DELIVERY_SCHEMA

ROWS = [
    (1, "2020-09-29", "North", "Arland", 10, 1, 0),
    (2, "2020-09-29", "South", "Arland", 4, 2, 0),
    (3, "2020-09-29", None, "Borea", 20, 1, 5),
    (4, "2020-09-29", None, "Dorn", 3.5, 1, None),
    (5, "2020-09-30", "North", "Arland", 30, 2, 6),
    (6, "2020-09-30", "North", "Arland", 28, 2, 6),
    (7, "2020-09-30", "South", "Arland", 8, 4, 1),
    (8, "2020-09-30", None, "Borea", 40, 3, 9),
    (9, "2020-10-31", "North", "Arland", 100, 5, 50),
    (10, "2020-10-31", "South", "Arland", 20, 10, 4),
    (11, "2020-10-31", "East", "Borea", 60, 4, 20),
    (12, "2020-10-31", None, "Cyra", 0, 0, 0),
    (13, "2021-01-31", "North", "Arland", 80, 6, 0),
    (14, "2021-01-31", "South", "Arland", 25, 10, 8),
    (15, "2021-01-31", "East", "Borea", 70, 7, 30),
    (16, "2021-01-31", None, "Cyra", 0, 0, 0),
]


def golden_rows(with_header: bool = False) -> list[tuple]:
    out = []
    for sno, d, prov, country, c, de, r in ROWS:
        day = date.fromisoformat(d)
        loaded = datetime(day.year, day.month, day.day, 12, 0, 0)
        out.append(
            (
                sno,
                day,
                prov,
                country,
                "u",
                None if c is None else float(c),
                None if de is None else float(de),
                None if r is None else float(r),
                f"daily/{d}.csv",
                loaded,
            )
        )
    if with_header:
        out.append((None, None, None, None, None, None, None, None, "daily/header.csv", datetime(2020, 9, 29)))
    return out


def golden(spark, with_header: bool = False):
    return spark.createDataFrame(golden_rows(with_header), DELIVERY_SCHEMA)
