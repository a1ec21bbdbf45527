"""Command line: run the daily chain, or one named query into a Parquet folder.

    python -m shelfmap daily --input /data/shop --store /warehouse/shelfmap --bizdate 20261130
    python -m shelfmap query query_leaf_intent --input /data/shop --output /out/leaf_intent
    python -m shelfmap list

The Spark session takes its master and settings from the environment
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shelfmap.config import RunConfig
from shelfmap.plans import queries, request_queries
from shelfmap.plans.daily import DailyJobs
from shelfmap.sources.store import Store
from shelfmap.sources.tables import Inputs


def named_queries() -> dict:
    """Every public function of the query modules taking ``(spark, folder)``."""
    found = {}
    for module in (queries, request_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in ("plan_for", "jobs_for"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfmap", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run every job of one day into a store")
    daily.add_argument("--input", required=True, help="folder holding the input tables")
    daily.add_argument("--store", required=True, help="shared folder of the stored result tables")
    daily.add_argument("--bizdate", type=int, default=RunConfig().bizdate, help="run day as yyyyMMdd")
    one = sub.add_parser("query", help="run one named query and write its result as Parquet")
    one.add_argument("name", choices=sorted(named_queries()))
    one.add_argument("--input", required=True)
    one.add_argument("--output", required=True)
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(named_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"shelfmap-{args.command}").getOrCreate()
    if args.command == "daily":
        jobs = DailyJobs(spark, Inputs(spark, args.input), Store(spark, args.store), RunConfig(bizdate=args.bizdate))
        jobs.run_all().show(100, truncate=False)
    else:
        named_queries()[args.name](spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
