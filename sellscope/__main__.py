"""Run one job from the command line.

    python -m sellscope <job> <data_dir> [--out FOLDER] [--show N]

``<job>`` is ``<module>.<function>`` of :mod:`sellscope.plans` or
:mod:`sellscope.streaming` (for example ``monthly.sell_through_trend`` or
``dashboard.dashboard_refresh``). The result is shown, or written as Parquet
to ``--out`` (replacing that folder). The Spark session comes from the
environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("sellscope.plans", "sellscope.streaming")


def resolve(job: str):
    """The job function named ``module.function`` in one of the job packages."""
    module_name, _, function_name = job.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function_name):
            return getattr(module, function_name)
    raise SystemExit(f"unknown job {job!r}; use <module>.<function> from sellscope.plans or sellscope.streaming")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sellscope", description="Run one sellscope job over a data folder.")
    parser.add_argument("job", help="module.function, e.g. monthly.sell_through_trend")
    parser.add_argument("data_dir", help="folder holding sellin_lines, sellout_lines, extract_files, rate_plans")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=50, help="rows to show (default 50)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"sellscope {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
