"""Run one job from the command line and write its result as Parquet.

    python -m craftdw --list
    python -m craftdw JOB DATA_FOLDER OUTPUT_FOLDER [--run-ts "2024-01-02 10:00:00"]
    python -m craftdw nightly --feeds F --star S [--report R] --out O --run-ts T
    python -m craftdw create-tables --out O

The session takes its settings from spark-submit / spark-defaults; the
recommended settings in craftdw.session are applied on top.  The output
folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from craftdw.plans import jobs
from craftdw.session import configure


def available() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def operational(argv: list[str]) -> int:
    """The ``nightly`` and ``create-tables`` commands over explicit table locations."""
    from craftdw.plans.nightly import create_tables, nightly

    parser = argparse.ArgumentParser(prog=f"craftdw {argv[0]}")
    parser.add_argument("--feeds")
    parser.add_argument("--star")
    parser.add_argument("--report")
    parser.add_argument("--out", required=True)
    parser.add_argument("--run-ts")
    parser.add_argument("--touch", choices=["always", "changed"], default="always", help="which matched rows a load stamps")
    args = parser.parse_args(argv[1:])
    spark = configure(SparkSession.builder.appName(f"craftdw-{argv[0]}")).getOrCreate()
    if argv[0] == "create-tables":
        create_tables(spark, args.out)
        return 0
    if not (args.feeds and args.star and args.run_ts):
        parser.error("nightly needs --feeds, --star and --run-ts")
    nightly(spark, args.feeds, args.star, args.out, args.run_ts, args.report, args.touch)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in ("nightly", "create-tables"):
        return operational(argv)
    parser = argparse.ArgumentParser(prog="craftdw", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--run-ts", help="logical run time for jobs that stamp rows")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_folder or not args.output_folder:
        parser.error("give a job from --list, a data folder and an output folder")
    fn = registry[args.job]
    kwargs = {}
    if args.run_ts:
        if "run_ts" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no run time")
        kwargs["run_ts"] = args.run_ts
    spark = configure(SparkSession.builder.appName(f"craftdw-{args.job}")).getOrCreate()
    fn(spark, args.data_folder, **kwargs).write.mode("errorifexists").parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
