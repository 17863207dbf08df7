"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epitrends.plans import jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public job functions of ``epitrends.plans.jobs`` taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "whole_job":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def run(spark: SparkSession, name: str, data_dir: str, show: bool = False) -> DataFrame:
    """Run job ``name`` on the tables in ``data_dir`` (whole jobs print only when ``show``)."""
    fn = all_jobs()[name]
    if "show" in inspect.signature(fn).parameters:
        return fn(spark, data_dir, show=show)
    return fn(spark, data_dir)
