"""Run one job from the command line.

    python -m blotter JOB TABLES_DIR [--output PATH] [--show N]

JOB is a job function of ``blotter.plans.loads``, ``blotter.plans.reports`` or
``blotter.plans.increments`` (for example ``refresh_all`` or ``offense_counts``);
TABLES_DIR holds the landed input tables as ``<table>.parquet``. The result is
written as Parquet to PATH when given, otherwise its first rows are shown.
Under ``spark-submit`` the session comes from the submit options.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from blotter.plans import increments, loads, reports

MODULES = (loads, reports, increments)


def jobs() -> dict:
    """Every public job function taking (spark, tables_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m blotter", description="Run one incident job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output path is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
