"""Run one job from the command line.

    python -m cohortspark list
    python -m cohortspark study_crosstab /data/cdm
    python -m cohortspark pasc_all /data/cdm --out /data/results/pasc_all
    python -m cohortspark csv_sink_job /data/cdm --rows 5

A job is any function ``(spark, data_dir) -> DataFrame`` of ``cohortspark.plans.jobs``, ``cohortspark.plans.analyses``,
``cohortspark.sources.extract`` (names ending in ``_job``) or ``cohortspark.streaming.jobs``.
The Spark session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import analyses
from .plans import jobs as batch_jobs
from .sources import extract
from .sources.extract import save_dataset
from .streaming import jobs as stream_jobs


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    params = list(inspect.signature(fn).parameters)
    return params == ["spark", "data_dir"]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function, found by signature in the job modules."""
    found = {}
    for module in (batch_jobs, analyses, stream_jobs):
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                found[name] = fn
    for name, fn in vars(extract).items():
        if name.endswith("_job") and _is_job(fn):
            found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortspark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--out", help="save the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="parquet (default) or csv")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.data_dir:
        parser.error("data_dir is required")

    spark = SparkSession.builder.appName(f"cohortspark {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        save_dataset(result, args.out, args.format)
        print(f"saved {args.job} to {args.out}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
