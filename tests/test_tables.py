"""Table lifecycle: strict and lenient declarations, views, and the whole jobs' console output."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from epitrends.plans import jobs
from epitrends.sources.tables import create_observation_table, drop_table, temp_view

from table_helpers import data_dir
from golden import golden


def test_strict_declaration_fails_when_the_table_exists(spark):
    table = "epitrends_test.declared"
    drop_table(spark, table)
    create_observation_table(spark, table, if_not_exists=False, comment="delivered observations")
    create_observation_table(spark, table, if_not_exists=True)
    with pytest.raises(AnalysisException):
        create_observation_table(spark, table, if_not_exists=False)
    assert [f.name for f in spark.table(table).schema.fields][:2] == ["sno", "observation_date"]
    drop_table(spark, table)
    drop_table(spark, table)


def test_temp_views_replace_or_refuse(spark):
    obs = golden(spark)
    temp_view(obs, "golden_rows")
    temp_view(obs.limit(2), "golden_rows")
    assert spark.sql("SELECT COUNT(*) FROM golden_rows").first()[0] == 2
    with pytest.raises(AnalysisException):
        temp_view(obs, "golden_rows", replace=False)


def test_whole_job_shows_its_steps(spark, capsys):
    result = jobs.monthly_new_cases(spark, data_dir("sf0.001"))
    printed = capsys.readouterr().out
    assert printed.count("+---") >= 4  # the cumulative totals, then the result
    assert "new_cases" in printed and "cum_cases" in printed
    assert result.columns == ["month", "new_cases"]


def test_tab_delimited_text_table(spark):
    from epitrends.sources.tables import create_table

    # A made-up staff table declared as tab-separated text, written and read back.
    table = "epitrends_test.staff"
    drop_table(spark, table)
    create_table(
        spark, table, "eid INT, name STRING, salary STRING, destination STRING",
        using="csv", options={"sep": "\t"}, comment="staff list, 'made up'",
    )
    rows = [(1, "Ana", "100", "North"), (2, "Bo", None, "South, East")]
    spark.createDataFrame(rows, spark.table(table).schema).write.insertInto(table, overwrite=True)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(rows)
    folder = os.path.dirname(spark.table(table).inputFiles()[0].removeprefix("file://"))
    text = "".join(
        open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder) if f.startswith("part-")
    )
    assert "1\tAna\t100\tNorth" in text
