"""Run a load or report from the command line.

    python -m lendscope list
    python -m lendscope run monthly_active_lenders /data/lending --output /data/out/mal --format csv
    python -m lendscope run load_loans /data/lending --set start=100 --set target=/data/loaded

With ``spark-submit``, pass this module's path as the application. The job
reads the stored tables under the data folder; its result is shown, or
written as Parquet or as a CSV report with a header.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import lendscope.jobs
from lendscope.session import build_session
from lendscope.sinks.csv import write_report_csv


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of ``lendscope.jobs`` taking ``(spark, data_dir)``."""
    found = {}
    for info in pkgutil.iter_modules(lendscope.jobs.__path__):
        module = importlib.import_module(f"lendscope.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def job_options(fn: Callable, settings: list[str]) -> dict[str, int | str]:
    """``name=value`` texts as keyword arguments of a job."""
    known = dict(list(inspect.signature(fn).parameters.items())[2:])
    options = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"unknown option {name!r}; {fn.__name__} takes {', '.join(known) or 'none'}")
        options[name] = int(value) if "int" in str(known[name].annotation) else value
    return options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each stored table")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    run.add_argument("--output", help="where to write the result; shown when absent")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = inspect.getdoc(fn)
            print(f"{name}: {doc.splitlines()[0]}" if doc else name)
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    try:
        options = job_options(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"lendscope-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **options)
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_report_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
