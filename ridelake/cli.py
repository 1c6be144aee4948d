"""Run one job by name from the command line.

    python -m ridelake list
    python -m ridelake run user_trip_stats /data/trips/2026 --show 20
    python -m ridelake run station_traffic /data/trips/2026 --output /out/traffic --format parquet

A job is any function ``(spark, base_dir)`` of ``ridelake.plans`` or
``ridelake.streaming.jobs``. With ``--output`` the result is written (replacing
what is there); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import documents, graph, loads, quality, reports, synth
from ridelake.streaming import jobs as streams

MODULES = [reports, documents, graph, loads, quality, synth, streams]


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public job functions whose first two parameters are ``spark`` and ``base_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake", description="Run ridelake jobs on a dataset folder.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"ridelake-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.base_dir)
    if args.output:
        options = {"header": "true"} if args.format == "csv" else {}
        result.write.mode("overwrite").format(args.format).options(**options).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
