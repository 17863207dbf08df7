"""Command line: ``python -m epitrends NAME --data DIR`` runs one job and prints its rows."""

from __future__ import annotations

import argparse

from epitrends.plans.catalog import all_jobs, run
from epitrends.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epitrends", description=__doc__)
    parser.add_argument("name", nargs="?", help="job to run; omit to list the jobs")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--show", action="store_true", help="let whole jobs print their steps")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    args = parser.parse_args(argv)
    if not args.name:
        print("\n".join(sorted(all_jobs())))
        return
    if not args.data:
        parser.error("--data is required to run a job")
    spark = get_session(args.master)
    result = run(spark, args.name, args.data, show=args.show)
    if args.explain:
        result.explain("formatted")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
