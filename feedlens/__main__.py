"""Run one feedlens job from the command line.

    python -m feedlens daily_slice_etl --store /data/app_events --set run_date=2025-05-01
    python -m feedlens welch_t_test --store /data/app_events --set a=1 --set b=2 --show 5
    python -m feedlens feed_report --store /data/app_events --output /reports/feed/2025-05-01

The job's result is shown (``--show``) or written as Parquet to a new folder
(``--output``; an existing folder is never replaced). Parameters are passed
as ``--set name=value``; numbers are converted, other values stay text.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("experiments", "monitoring", "resampling", "distributions", "etl", "product", "audience", "reports", "store")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"feedlens.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. daily_slice_etl")
    parser.add_argument("--store", required=True, help="folder of the event store's Parquet tables")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    from pyspark.sql import SparkSession

    args = parse(sys.argv[1:] if argv is None else argv)
    job = find_job(args.job)
    params = {}
    for item in args.set:
        key, _, value = item.partition("=")
        params[key] = _value(value)
    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    result = job(spark, args.store, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
