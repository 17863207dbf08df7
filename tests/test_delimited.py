"""Reading delivered observation files written by the test."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from epitrends.sources.delimited import read_observation_csv, read_observation_text_dates, read_observation_tsv
from epitrends.sources.lines import clean_observations


def write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="epitrends-files-")
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# Made-up delivered file, with a header line loaded as data and malformed rows.
CSV = "\n".join(
    [
        "SNo,ObservationDate,Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered",
        "1,01/22/2020,North,Arland,u,1,0,0",
        '2,2020-01-22,"Isle, West",Borea,u,2,0,0',
        "3,2020-01-22,, Cyra,u,3,0,0",
        "4,2020-01-22,\\N,Dorn,u,4,0,0",
        "5,2020-01-22,,Dorn,u,n/a,0,0",
        "6,2020-01-22,,Dorn,u,6",
    ]
)


def test_typed_csv_read(spark):
    rows = {r.sno: r for r in read_observation_csv(spark, write(CSV, "d.csv")).collect()}
    assert rows[None].observation_date is None and rows[None].confirmed is None
    assert rows[1].observation_date is None
    assert rows[2].province == "Isle, West"
    assert rows[3].province is None and rows[3].country == " Cyra"
    assert rows[4].province is None
    assert rows[5].confirmed is None
    assert rows[6].deaths is None and rows[6].recovered is None
    assert rows[2].observation_date == date(2020, 1, 22)


def test_text_dates_and_tabs(spark):
    rows = {r.sno: r for r in read_observation_text_dates(spark, write(CSV, "d.csv")).collect()}
    assert rows[1].observation_date == "01/22/2020"
    tsv = write('7\t1/24/2020\t"Q, R"\tBorea\tu\t6\t0\t0\n', "d.tsv")
    (row,) = read_observation_tsv(spark, tsv).collect()
    assert row.province == '"Q, R"' and row.observation_date == "1/24/2020"


def test_file_lines_clean_like_stored_lines(spark):
    lines = spark.createDataFrame(
        [(i, "f.csv", i, line) for i, line in enumerate(CSV.split("\n"), start=1)],
        "line_id bigint, file_name string, line_no bigint, line string",
    )
    clean = {r.sno: r for r in clean_observations(lines).collect()}
    assert set(clean) == {1, 2, 3, 4, 5, 6}
    assert clean[1].observation_date == date(2020, 1, 22) and clean[2].province == "Isle- West"


def test_cleaning_delimited_files_and_custom_layouts(spark):
    from epitrends.sources.lines import clean_scanned

    rows = {r.sno: r for r in clean_scanned(read_observation_text_dates(spark, write(CSV, "d.csv"))).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6}
    assert rows[1].observation_date == date(2020, 1, 22) and rows[2].province == "Isle- West"
    # Made-up file whose dates use day.month.year, a layout outside the defaults.
    dotted = write("7,22.01.2020,,Dorn,u,1,0,0\n8,2020-01-23,,Dorn,u,2,0,0\n", "e.csv")
    only_dots = clean_scanned(read_observation_text_dates(spark, dotted), date_formats=("d.M.yyyy",)).collect()
    assert [(r.sno, r.observation_date) for r in only_dots] == [(7, date(2020, 1, 22))]
