"""Warehouse runs from the command line, one Spark application each.

    python -m martline build --tables /data/tables --root /data/warehouse
    python -m martline flow --tables /data/tables --root /data/warehouse --date 2024-03-15

With spark-submit, give it this file. The last line printed is the run's result as JSON. The exit
status is 0 after a success, 1 after an error and 2 if failed checks kept the marts from refreshing.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martline.jobs import build, runs


def parser() -> argparse.ArgumentParser:
    found = argparse.ArgumentParser(prog="martline", description="Run the warehouse's jobs.")
    commands = found.add_subparsers(dest="command", required=True)
    for name, text in (("build", "build every table from the whole source history"),
                       ("correct", "bring stored facts up to date with lines corrected later"),
                       ("daily", "load one day's batch into the warehouse"),
                       ("flow", "extract, curate, load, check and refresh the marts for one day")):
        command = commands.add_parser(name, help=text, description=text)
        command.add_argument("--tables", required=True, help="folder of the input tables")
        command.add_argument("--root", required=True, help="folder of the warehouse")
        if name in ("daily", "flow"):
            command.add_argument("--date", required=True, type=dt.date.fromisoformat, help="run date, yyyy-mm-dd")
        if name == "daily":
            command.add_argument("--batch", required=True, type=int, help="extraction batch that arrived that day")
    return found


def main(arguments: Sequence[str] | None = None) -> int:
    args = parser().parse_args(arguments)
    spark = SparkSession.builder.appName(f"martline {args.command}").getOrCreate()
    if args.command in ("build", "correct"):
        job = build.build_warehouse if args.command == "build" else build.apply_sales_corrections
        print(f'{{"rows": {job(spark, args.tables, root=args.root).count()}}}')
        return 0
    if args.command == "daily":
        result = runs.daily_warehouse_run(spark, args.tables, args.date, args.batch, args.date + dt.timedelta(days=1),
                                          args.root)
    else:
        result = runs.source_to_marts_run(spark, args.tables, args.date, args.root)
    print(result.toJSON().first())
    return 0 if result.first().status == "SUCCESS" else 2


if __name__ == "__main__":
    sys.exit(main())
