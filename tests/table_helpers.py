"""Helpers of the tests: data folders, a DuckDB connection over them, comparable rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def normalize(value):
    """Comparable form of a cell: UTC-naive timestamps, rounded floats, NaN as text."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
