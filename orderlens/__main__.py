"""Run one job from the command line.

    python -m orderlens <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the result is printed (first N rows); with it the result
is written there (an existing path is only replaced with ``--replace``).  ``python -m orderlens --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlens import jobs
from orderlens.sources.sinks import write_table


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--replace", action="store_true", help="replace an existing copy at --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir (see --list)")
    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out, args.format, replace=args.replace)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
