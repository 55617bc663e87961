"""Run a job from the command line: ``python -m wayfarer <job> <tables folder> [<output>]``.

Under spark-submit, pass this file with the package zipped in ``--py-files``.

With an output path the job's result is written there as Parquet (replacing
what was there); without one, its row count is printed. ``--list`` prints
the job names; ``--explain`` prints the job's formatted physical plan
instead of running it (jobs that publish outputs still write them first).
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys

from pyspark.sql import SparkSession

from wayfarer.plans import jobs
from wayfarer.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wayfarer", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--name", help="country name, for jobs that select one")
    parser.add_argument("--year", type=int, help="year, for jobs that select one")
    parser.add_argument("--first-year", type=int, help="first year of a panel build")
    parser.add_argument("--last-year", type=int, help="last year of a panel build")
    parser.add_argument("--writer", help="module:function that makes the writer of narratives")
    parser.add_argument("--concurrency", type=int, help="how many writers of narratives run at a time")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the result's physical plan")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    options = {k: getattr(args, k) for k in ("name", "year", "first_year", "last_year", "concurrency")}
    options["writer_factory"] = args.writer and pkgutil.resolve_name(args.writer)
    chosen = {k: v for k, v in options.items() if v is not None}
    taken = inspect.signature(registry[args.job]).parameters
    unused = set(chosen) - set(taken)
    if unused:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unused))}")
    if "writer_factory" in taken and not args.writer:
        parser.error(f"{args.job} needs a --writer")
    spark = (
        SparkSession.builder.appName(f"wayfarer-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = registry[args.job](spark, args.folder, **chosen)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
