"""The command line lists jobs and runs one on a data folder."""

from __future__ import annotations

import os
import subprocess
import sys

from table_helpers import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def cli(*args: str) -> str:
    env = {**os.environ, "PYTHONPATH": ROOT}
    done = subprocess.run(
        [sys.executable, "-m", "epitrends", *args], capture_output=True, text=True, env=env, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_lists_jobs():
    names = cli().split()
    assert "world_monthly_cfr" in names and "dash_top_cases" in names


def test_runs_and_explains_a_job():
    out = cli("dash_top_cases", "--data", data_dir("sf0.001"), "--master", "local[2]")
    assert "country" in out and "cases" in out
    plan = cli("world_latest_cases", "--data", data_dir("sf0.001"), "--master", "local[2]", "--explain")
    assert "PushedFilters" in plan
