"""Command line: run one job over a folder of tables and write its result.

    spark-submit --py-files cohortspark.zip -m cohortspark <job> <tables folder> <output folder>
    python -m cohortspark <job> <tables folder> <output folder> [--format parquet|csv]
    python -m cohortspark --list

The output folder is written with Spark (one file per task); an existing
folder is replaced only with ``--overwrite``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import cohort, conditions, encounters, episodes, extracts, features, labs, person, presets, studies, vitals, wearables
from .session import recommended_conf
from .streaming import daily

_MODULES = [labs, conditions, presets, encounters, vitals, person, wearables, extracts, features, cohort, studies, episodes]


def jobs() -> dict:
    """Every job function ``(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_one_table = "tuple" not in str(sig.return_annotation)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_one_table:
                found[name] = fn
    found["stream_wear_time"] = daily.stream_wear_time
    found["stream_daily_hr"] = daily.stream_daily_hr
    found["upsert_last_encounter"] = daily.stream_last_encounter
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cohortspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--plan", help="JSON file with a declared plan (cohort_table only)")
    parser.add_argument(
        "--overwrite", action="store_true", help="replace the output folder if it exists"
    )
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not (args.data_dir and args.out_dir):
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    builder = SparkSession.builder.appName(f"cohortspark-{args.job}")
    for key, value in recommended_conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.plan:
        if args.job != "cohort_table":
            parser.error("--plan applies to cohort_table")
        with open(args.plan, encoding="utf-8") as fh:
            df = cohort.cohort_table(spark, args.data_dir, cohort.load_plan(fh.read()))
    else:
        df = registry[args.job](spark, args.data_dir)
    writer = df.write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
