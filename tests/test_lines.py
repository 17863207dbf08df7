"""Scanning, cleaning and quarantining delivered lines, on lines made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from epitrends.sources import lines as L

HEADER = "SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
# Made-up delivered lines, including deliberately malformed ones.
CSV_LINES = [
    HEADER,
    "1,01/22/2020,North,Arland,u,1,0,0",
    '2,2020-01-22,"Isle, West",Borea,u,2,0,0',
    "3,2020-01-22,, Cyra,u,3,0,0",
    "4,2020-01-22,\\N,Dorn,u,4,0,0",
    "5,2020-01-22,,Dorn,u,n/a,0,0",
    "6,2020-01-22,,Dorn,u,6",
    "7,2020-01-22,,Dorn,u,1.2e3,NaN,-",
    "8,2020-02-30,,Dorn,u,1,1,1",
    "   ",
    "﻿SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered",
    "9,2020-01-23,,Dorn,u,1,1,1,extra",
    "x9,2020-01-23,,Dorn,u,1,1,1",
    "<html><body>not a delivery</body></html>",
]
TSV_LINES = ["10\t2020-01-24\tIsle, East\tBorea\tu\t5\t0\t0", '11\t1/24/2020\t"Q"\tBorea\tu\t6\t0\t0']


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i + 1, "feed0/2020-01-22.csv", i + 1, line) for i, line in enumerate(CSV_LINES)]
    rows += [(100 + i, "feed1/2020-01-24.tsv", i + 1, line) for i, line in enumerate(TSV_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def by_line(df):
    return {r.line_no: r for r in df.collect()}


def test_typed_scan(lines):
    got = by_line(L.scan_observation_lines(lines))
    assert 10 not in got  # blank line
    assert got[1].sno is None and got[1].observation_date is None and got[1].confirmed is None
    assert got[2].observation_date is None  # month/day/year does not parse in the typed scan
    assert got[3].province == "Isle, West"
    assert got[4].province is None and got[4].country == " Cyra"
    assert got[5].province is None
    assert got[6].confirmed is None and got[6].deaths == 0.0
    assert got[7].deaths is None and got[7].recovered is None
    assert got[8].confirmed == 1200.0 and got[8].recovered is None
    assert got[8].deaths != got[8].deaths  # NaN
    assert got[9].observation_date is None  # impossible date
    assert got[12].sno == 9 and got[12].recovered == 1.0  # extra field dropped
    assert set(got) == set(range(1, 15)) - {10}


def test_string_dates_and_tabs(lines):
    s = by_line(L.scan_string_dates(lines))
    assert s[2].observation_date == "01/22/2020"
    t = by_line(L.scan_tab_delimited(lines))
    assert t[1].province == "Isle, East" and t[2].province == '"Q"'
    assert t[2].observation_date == "1/24/2020"


def test_clean_keeps_dated_rows_only(lines):
    got = by_line(L.clean_observations(lines).where("file_name LIKE '%.csv'"))
    assert got[2].observation_date == date(2020, 1, 22)
    assert got[3].province == "Isle- West"
    assert got[4].country == " Cyra"
    assert {1, 9, 10, 11, 14}.isdisjoint(got)
    assert got[13].sno is None and got[12].recovered == 1.0
    trimmed = by_line(L.clean_observations(lines, trim=True).where("file_name LIKE '%.csv'"))
    assert trimmed[4].country == "Cyra"
    tsv = {r.line_no: r for r in L.clean_observations(lines).where("file_name LIKE '%.tsv'").collect()}
    assert tsv[1].province == "Isle- East" and tsv[2].observation_date == date(2020, 1, 24)


def test_reject_reasons(lines):
    got = {r.line_no: r.reason for r in L.reject_malformed_lines(lines).where("file_name LIKE '%.csv'").collect()}
    assert got == {
        1: "header",
        6: "bad_number",
        7: "field_count",
        8: "bad_number",
        9: "bad_date",
        10: "blank",
        11: "header",
        12: "field_count",
        13: "bad_number",
        14: "field_count",
    }
