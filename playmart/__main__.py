"""Run one job from the command line and store its result as Parquet.

    python -m playmart top_songs /data/music /data/reports/top_songs
    python -m playmart --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from playmart import jobs


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("input", nargs="?", help="folder of <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (omit to print)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.input:
        parser.error(f"unknown job or missing input: {args.job}")
    spark = SparkSession.builder.appName(f"playmart-{args.job}").getOrCreate()
    result = table[args.job](spark, args.input)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
